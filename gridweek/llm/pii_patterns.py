"""Detect PII with regex patterns and validation checks: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind is only an optimization: it avoids retrying the match at every digit of a long number.
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGITS_RE = re.compile(r"[^0-9]+")


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for the leftmost matches of each kind. Matches that fail validation are not retried."""
    spans = [("email", start, end) for start, end in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, is_card),
        ("phone", _PHONE_RE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(text: str) -> str:
    return _NON_DIGITS_RE.sub("", text)


def is_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return len(significant_digits) <= 3 and int(significant_digits or 0) <= 255


def _is_ip(text: str) -> bool:
    return all(map(is_octet, text.split(".")))


def _is_phone(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each ``@`` for the local part, which takes linear time on any input."""
    cursor = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()
