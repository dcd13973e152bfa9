"""One request to the remote source, as made from inside a task."""

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

TOO_MANY_REQUESTS = 429
TIMEOUT_SECONDS = 60
# Added to the wait that the source asks for, so as not to arrive just before the limit lifts.
RATE_LIMIT_MARGIN_SECONDS = 0.5
# A token is renewed this long before it expires.
TOKEN_MARGIN_SECONDS = 30


class HttpResponse(NamedTuple):
    """What came back. The status is null if nothing did."""

    status: int | None
    body: str | None = None
    retry_after: str | None = None

    @property
    def is_success(self) -> bool:
        """Whether the status is 2xx."""
        return self.status is not None and 200 <= self.status <= 299


# Sends one request for an account id and a resource name with the given query parameters.
Transport = Callable[[int, str, Mapping[str, str]], HttpResponse]


@dataclass(frozen=True)
class RetryPolicy:
    """How often and how patiently timeouts, rate limits and server errors are tried again."""

    max_attempts: int = 5
    max_backoff_seconds: float = 60.0

    def wait_after(self, reply: HttpResponse, attempt: int) -> float | None:
        """The seconds until the next attempt, or None if this reply is final."""
        status = reply.status
        is_transient = (
            status is None or status == TOO_MANY_REQUESTS or 500 <= status <= 599
        )
        if not is_transient or attempt >= self.max_attempts:
            return None
        asked = (
            _parse_retry_after(reply.retry_after or "")
            if status == TOO_MANY_REQUESTS
            else 0
        )
        backoff = min(2 ** (attempt - 1), self.max_backoff_seconds)
        return asked + RATE_LIMIT_MARGIN_SECONDS if asked > 0 else backoff


@dataclass
class HttpTransport:
    """A `Transport` over HTTP with OAuth 2 client credentials.

    `urls` has the address of each resource. `credentials` gives an account's client id and secret.
    It is called on the executors, so secrets need not pass through any table or plan.
    """

    urls: Mapping[str, str]
    token_url: str
    credentials: Callable[[int], tuple[str, str]]
    _tokens: dict[int, tuple[str, float]] = field(
        default_factory=dict, init=False, repr=False
    )

    def __call__(
        self, account_id: int, resource: str, parameters: Mapping[str, str]
    ) -> HttpResponse:
        token, usable_until = self._tokens.get(account_id, ("", 0.0))
        if time.time() >= usable_until:
            client_id, secret = self.credentials(account_id)
            form = {
                "grant_type": "client_credentials",
                "client_id": client_id,
                "client_secret": secret,
            }
            grant = _send_request(Request(self.token_url, urlencode(form).encode()))
            if not grant.is_success:
                # Replies are landed, and whatever the token endpoint says may hold a secret.
                return grant._replace(body=None)
            try:
                issued = json.loads(grant.body)
                token, lifetime = issued["access_token"], int(issued["expires_in"])
            except (ValueError, KeyError, TypeError):
                return HttpResponse(grant.status)
            self._tokens[account_id] = (
                token,
                time.time() + lifetime - TOKEN_MARGIN_SECONDS,
            )
        request = Request(f"{self.urls[resource]}?{urlencode(parameters)}")
        request.add_header("Accept", "application/json")
        request.add_unredirected_header("Authorization", f"Bearer {token}")
        return _send_request(request)


def _send_request(request: Request) -> HttpResponse:
    try:
        try:
            response = urlopen(request, timeout=TIMEOUT_SECONDS)
        except HTTPError as refusal:
            response = refusal
        with response:
            body = response.read().decode("utf-8", "replace")
            return HttpResponse(
                response.status, body, response.headers.get("Retry-After")
            )
    except (OSError, HTTPException):
        return HttpResponse(None)


def _parse_retry_after(retry_after: str) -> float:
    """A `Retry-After` value, in seconds or as a date; 0 if it is neither."""
    if retry_after.strip().isdecimal():
        return int(retry_after)
    date = parsedate_tz(retry_after)
    return mktime_tz(date) - time.time() if date else 0
