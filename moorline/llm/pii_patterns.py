"""Context-free PII detection using regular expressions and validators."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A PII match with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to (required character, regex, validator).
# The email and IP regexes deliberately consume incomplete matches, which the validator rejects.
# Otherwise the regex engine would retry from each character, taking quadratic time.
_PATTERNS_BY_KIND = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (
        ".",
        re.compile(r"[0-9][0-9]*(?:(?:\.[0-9]+){3})?"),
        lambda text: "." in text and _is_ip(text),
    ),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS_BY_KIND)
_PREFILTER_PATTERN = re.compile("[0-9@]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid, leftmost non-overlapping matches, ordered by kind and start."""
    if not _PREFILTER_PATTERN.search(text):
        return []
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _PATTERNS_BY_KIND.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
