"""Find email addresses, IP addresses, card numbers and phone numbers in linear time."""

import re
from typing import NamedTuple

# If a pattern has an optional group, only matches that capture it count. The other matches consume
# long runs of letters or digits in one step, so the regex is not retried at every position.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
    "ip": re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]++)+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)

_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return the valid leftmost non-overlapping matches of each kind, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if (match.lastindex or not pattern.groups) and _is_valid(kind, match[0])
    ]


def canonicalize(kind: str, value: str) -> str:
    """Normalize an identifier to its canonical `kind:value` form."""
    return f"{kind}:{_NOT_DIGITS.sub('', value) if kind in ('card', 'phone') else value.lower()}"


def _is_valid(kind: str, value: str) -> bool:
    digits = _NOT_DIGITS.sub("", value)
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind != "phone" or 8 <= len(digits) <= 15


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
