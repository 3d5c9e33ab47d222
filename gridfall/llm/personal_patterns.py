"""Regex detectors for personal data (PII) that can be identified by format alone."""

import re
from collections.abc import Callable

from gridfall.llm.spans import Span

_DIGIT = re.compile(r"[0-9]")
# Each digit's contribution to the Luhn checksum when doubled.
_LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(found))]
    luhn_sum = sum(digits[::2]) + sum(
        _LUHN_DOUBLED_DIGITS[digit] for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= len(_DIGIT.findall(found)) <= 15


# To keep the search linear, a pattern that fails at the start of a run of characters is never
# retried inside that run. For example, the email pattern consumes a run even if no domain follows.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_NUMERIC_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
PATTERN_KINDS = ("email", *_NUMERIC_DETECTORS)


def pattern_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, card numbers and international phone numbers, in that order.

    For each kind, return the leftmost non-overlapping matches, excluding any that fail validation.
    """
    spans = []
    if "@" in text:
        spans += [
            Span("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if _DIGIT.search(text):
        for kind, (pattern, is_valid) in _NUMERIC_DETECTORS.items():
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans
