"""Tests for fetching from a mocked source API. All URLs, secrets and tokens are fake."""

import io
import json
import time
from collections import Counter
from email.utils import formatdate
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from tests.folders import day
from tidemark import (
    HttpTransport,
    RetryPolicy,
    Tables,
    Warehouse,
    configured_feeds,
    fetch_pulls,
    plan_run,
    read_landing,
    refresh_all,
)
from tidemark.jobs.fetch import request_plan
from tidemark.resources import CONTACTS, ODOMETER
from tidemark.sources import transport
from tidemark.sources.transport import HttpResponse


def test_requests_include_scope_window_and_filters(spark, folder):
    folder.account(1, organization_id="0042", page_size=50)
    folder.steady_feed(1, CONTACTS, [{"last_change_date": day(10)}])
    folder.entry(1, "vehicles", status_codes=[3, 1])
    folder.account(2)
    folder.entry(2, "odometer")
    folder.entry(2, "contacts", incremental=True)
    folder.run(2, CONTACTS, watermark=None)

    params_by_feed = {}
    for row in request_plan(spark, folder.write()).collect():
        params_by_feed.setdefault((row.account_id, row.resource), {})[
            row.parameter
        ] = row.value
    common_params = {"lesseeCodes": "0042,ABCD", "pageSize": "50"}
    assert params_by_feed == {
        (1, "contacts"): common_params | {"lastChangeDate": "2025-01-03T00:00:00.000Z"},
        (1, "vehicles"): common_params | {"statusCodes": "3,1", "soldDateCode": "5"},
    }


def test_fetched_pages_are_landed_and_loaded_by_refresh(spark, folder, tmp_path):
    attempts = Counter()

    def fake_transport(account_id, resource, parameters):
        """Simulate the source API for three accounts.

        Account 1 grows from 3 to 4 pages and has transient failures on page 2.
        Account 2 always returns 503 and account 3 always returns 401.
        """
        page = int(parameters["pageNumber"])
        attempts[account_id, page] += 1
        if account_id > 1:
            return HttpResponse(503 if account_id == 2 else 401)
        if page == 2 and attempts[account_id, page] < 3:
            return HttpResponse([429, None][attempts[account_id, page] - 1])
        page_info = {
            "pageNumber": page,
            "pageSize": 1,
            "totalPages": 3 if page == 1 else 4,
        }
        item = {"lesseeCode": parameters["lesseeCodes"], "odometer": page}
        body = {
            "statusCode": 200,
            "totalCount": 4,
            "pageInfo": page_info,
            "items": [item],
        }
        return HttpResponse(200, json.dumps(body))

    for account_id in (1, 2, 3):
        folder.account(account_id)
        folder.entry(account_id, ODOMETER.name)
    folder.page(1, ODOMETER, 6, [], response_id=99)
    tables = Tables(spark, folder.write())
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    plan_df = plan_run(
        configured_feeds(tables.accounts, tables.resource_configs), warehouse
    )
    retry_policy = RetryPolicy(max_attempts=4, max_backoff_seconds=0)

    fetch_pulls(
        plan_df, fake_transport, tables.path("api_pages"), retry_policy, connections=2
    )

    landed_df = Tables(spark, folder.path).responses
    responses = landed_df.filter("pull_id = 7").sort("response_id").collect()
    assert Counter(row.account_id for row in responses) == {1: 6, 2: 4, 3: 1}
    assert [row.http_status for row in responses if row.page_number == 2] == [
        429,
        None,
        200,
    ]
    assert len({row.response_id for row in responses if row.response_id >= 100}) == len(
        responses
    )
    refresh_all(tables.accounts, tables.resource_configs, landed_df, warehouse)
    assert sorted(row.odometer for row in warehouse.read(ODOMETER).collect()) == [
        1,
        2,
        3,
        4,
    ]


def test_pagination_stops_early_after_failed_or_empty_page(spark, folder, tmp_path):
    def fake_transport(account_id, resource, parameters):
        """Report 500 pages; after page 1, return 503 for account 1 and empty pages for account 2."""
        page = int(parameters["pageNumber"])
        page_info = {"pageNumber": page, "pageSize": 1, "totalPages": 500}
        body = {
            "statusCode": 200,
            "totalCount": 500,
            "pageInfo": page_info,
            "items": [{}] * (page == 1),
        }
        return (
            HttpResponse(503)
            if account_id == 1 and page > 1
            else HttpResponse(200, json.dumps(body))
        )

    for account_id in (1, 2):
        folder.account(account_id)
        folder.entry(account_id, ODOMETER.name)
    tables = Tables(spark, folder.write())
    landing_path = str(tmp_path / "landing")
    feeds_df = configured_feeds(tables.accounts, tables.resource_configs)
    plan_df = plan_run(feeds_df, Warehouse.on_top_of(tables))
    fetch_pulls(
        plan_df,
        fake_transport,
        landing_path,
        RetryPolicy(max_backoff_seconds=0),
        connections=1,
    )
    request_counts_df = read_landing(spark, landing_path).groupBy("account_id").count()
    assert dict(request_counts_df.collect()) == {1: 6, 2: 3}


def test_resources_are_landed_in_separate_files(spark, folder, tmp_path):
    for account_id in range(1, 7):
        folder.account(account_id)
        for resource in ("contacts", "odometer"):
            folder.entry(account_id, resource)
    tables = Tables(spark, folder.write())
    landing_path = str(tmp_path / "landing.parquet")
    feeds_df = configured_feeds(tables.accounts, tables.resource_configs)
    plan_df = plan_run(feeds_df, Warehouse.on_top_of(tables))
    fetch_pulls(plan_df, lambda *_: HttpResponse(404), landing_path, connections=2)
    counts_by_file_df = (
        read_landing(spark, landing_path)
        .groupBy("_metadata.file_name", "resource")
        .count()
    )
    assert sorted(row[1:] for row in counts_by_file_df.collect()) == [
        ("contacts", 6),
        ("odometer", 6),
    ]


@pytest.mark.parametrize(
    ("status", "reply"), [(201, HttpResponse(200, "page")), (400, HttpResponse(400))]
)
def test_token_response_body_is_not_leaked(monkeypatch, status, reply):
    token_body = json.dumps(
        {"access_token": "made-up-token", "expires_in": 3600}
    ).encode()
    fake_responses = [
        addinfourl(io.BytesIO(b), {}, "", s)
        for b, s in ((token_body, status), (b"page", 200))
    ]
    monkeypatch.setattr(
        transport, "urlopen", lambda request, timeout: fake_responses.pop(0)
    )
    urls = {"odometer": "https://source.invalid/odometer"}
    send = HttpTransport(
        urls, "https://source.invalid/token", lambda _: ("id", "made-up-secret")
    )
    assert send(1, "odometer", {}) == reply


@pytest.mark.parametrize(
    ("reply", "attempt", "wait"),
    [
        (HttpResponse(200), 1, None),
        (HttpResponse(302), 1, None),
        (HttpResponse(404), 1, None),
        (HttpResponse(None), 1, 1),
        (HttpResponse(500), 3, 4),
        (HttpResponse(599, retry_after="9"), 4, 6),
        (HttpResponse(503), 5, None),
        (HttpResponse(429, retry_after=" 90 "), 1, 90.5),
        (HttpResponse(429, retry_after="-3"), 2, 2),
        (HttpResponse(429, retry_after="soon"), 2, 2),
        (HttpResponse(429, retry_after="Sun, 06 Nov 1994 08:49:37 GMT"), 2, 2),
    ],
)
def test_retry_policy_computes_backoff(reply, attempt, wait):
    assert RetryPolicy(max_backoff_seconds=6).wait_after(reply, attempt) == wait


def test_retry_policy_honors_retry_after_date():
    response = HttpResponse(429, retry_after=formatdate(time.time() + 100, usegmt=True))
    assert RetryPolicy().wait_after(response, 1) == pytest.approx(100, abs=5)


def test_access_token_is_cached_until_near_expiry(monkeypatch):
    def make_ok_response(body):
        return addinfourl(io.BytesIO(json.dumps(body).encode()), {}, "", 200)

    sent_requests = []
    fake_responses = [
        make_ok_response({"access_token": "short-lived", "expires_in": 30}),
        HTTPError("", 429, "", {"Retry-After": "3"}, io.BytesIO(b"slow down")),
        make_ok_response({"access_token": "long-lived", "expires_in": 3600}),
        URLError("no route"),
        make_ok_response([]),
    ]

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        response = fake_responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    monkeypatch.setattr(transport, "urlopen", fake_urlopen)
    send = HttpTransport(
        {"odometer": "https://source.invalid/odometer"},
        "https://source.invalid/token",
        lambda account_id: (f"client-{account_id}", "made-up-secret"),
    )
    responses = [send(1, "odometer", {"lesseeCodes": "A,B"}) for _ in range(3)]

    assert responses == [
        HttpResponse(429, "slow down", "3"),
        HttpResponse(None),
        HttpResponse(200, "[]"),
    ]
    assert b"client_id=client-1" in sent_requests[0].data
    assert (
        sent_requests[-1].full_url
        == "https://source.invalid/odometer?lesseeCodes=A%2CB"
    )
    assert sent_requests[-1].get_header("Authorization") == "Bearer long-lived"
