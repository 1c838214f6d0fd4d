"""Regex patterns and match validation for PII in standard formats. All run in linear time."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

from hashmark.llm.semi_markov import Span
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_STRIP_SEPARATORS = str.maketrans("", "", " ()+-.")


def pattern_spans(text: str) -> list[Span]:
    """Return valid matches sorted by start offset, then kind. Matches of different kinds may overlap."""
    return sorted(
        (span for span in find_pattern_matches(text) if is_valid(text, span)),
        key=lambda span: span.start,
    )


def find_pattern_matches(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each kind in turn, without validating them."""
    if "@" in text:
        yield from _find_emails(text)
    if any(digit in text for digit in digits):
        for kind, pattern in _NUMBER_PATTERNS.items():
            yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


def is_valid(text: str, span: Span) -> bool:
    """Check that IP octets are at most 255, cards have 12-19 digits and pass Luhn, and phones have 9-15 digits."""
    value = text[span.start : span.end]
    if span.kind == "ip":
        return all(
            len(octet) <= 3 and int(octet or 0) <= 255
            for octet in (octet.lstrip("0") for octet in value.split("."))
        )
    number = value.translate(_STRIP_SEPARATORS)
    if span.kind == "card":
        return 12 <= len(number) <= 19 and _luhn_sum(number) % 10 == 0
    return span.kind == "email" or 9 <= len(number) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from the domain, since a forward search retries at each letter of a long word."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _luhn_sum(number: str) -> int:
    return sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(number))
    )
