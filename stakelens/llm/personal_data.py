"""Linear-time detection of PII: email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

# Matches every text that contains PII, with few false positives.
PREFILTER_PATTERN = r"@|\+[0-9]|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){13}"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span in code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]", "", number)


def _is_ip(address: str) -> bool:
    octets = [octet.lstrip("0") for octet in address.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(number: str) -> bool:
    """Return whether ``number`` has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_extract_digits(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(number: str) -> bool:
    return 10 <= len(_extract_digits(number)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backwards from each ``@``.

    A regex that starts with the local part would take quadratic time on long words.
    """
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def find_personal_data(text: str) -> list[Span]:
    """Return the leftmost matches of each PII type that pass validation, ordered by start, then by ``PII_TYPES``.

    Matches of the same type don't overlap. A match that fails validation is not retried in a shorter form.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def normalise_entity(text: str, span: Span) -> str:
    """Return a canonical ``kind:value`` key for a span, ignoring common formatting differences."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"
