"""Detection of known PII formats and candidate identifiers in a single text."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import xxhash

BASE_KINDS = ("email", "ip", "card", "phone")

# Lookbehinds and possessive quantifiers keep matching linear-time, even on long runs of digits or
# letters.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Fallbacks for card or phone numbers that the patterns above merge with an adjacent number.
_STANDALONE_CARD = re.compile(r"(?<![0-9.])[0-9]{13,19}(?![0-9])")
_LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?![.-]?[0-9])")
# An AWS access key id, or a value containing a digit that is assigned to a credential-like key.
_SECRET = re.compile(
    r"\b(AKIA[0-9A-Z]{16})\b"
    r"""|(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
    r"""(?=[^\s"']{0,64}[0-9])([^\s"']{8,})"""
)
# An alphanumeric token, optionally in delimited segments, containing at least one digit.
_IDENTIFIER = re.compile(r"(?a)\b(?=[\w./-]{0,64}?[0-9])\w++(?:[./-]\w++)*+")
_MIN_IDENTIFIER_LENGTH = 6
_DIGIT_OR_AT_SIGN = re.compile("[0-9@]")

# Allowed context pattern lengths, in words. Context is limited to the same line as the span.
CONTEXT_WORD_COUNTS = (1, 2, 3)

_CONTEXT_CHARS = 48
_CONTEXT_WORD = re.compile(r"\w+|[^\w\s]+|\n")
_IDENTIFIER_PREFIX = re.compile(r"[A-Za-z]{2,8}[_-]|[A-Z]{2,4}")


class Mention(NamedTuple):
    """A span with code point offsets. ``kind`` is None if the format alone can't determine it."""

    kind: str | None
    start: int
    end: int
    instance: int
    patterns: list[str]


def find_mentions(text: str) -> list[Mention]:
    """Find spans in known PII formats, plus identifier-like tokens that don't overlap them."""
    if not _DIGIT_OR_AT_SIGN.search(text) and "AKIA" not in text:
        return []
    spans = sorted(_match_known_formats(text), key=lambda span: span[1])
    starts = [start for _, start, _ in spans]
    max_ends = [0, *accumulate((end for _, _, end in spans), max)]
    for match in _IDENTIFIER.finditer(text):
        start, end = match.span()
        if (
            end - start >= _MIN_IDENTIFIER_LENGTH
            and max_ends[bisect_left(starts, end)] <= start
        ):
            spans.append((None, start, end))
    return [
        Mention(
            kind,
            start,
            end,
            _hash_instance(text[start:end]),
            _extract_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]


def context_words(text: str) -> list[str]:
    """Tokenize into lowercase words, punctuation and newlines, normalizing digit runs to ``0``."""
    return _CONTEXT_WORD.findall(re.sub("[0-9]+", "0", text.lower()))


def pattern_words(pattern: str) -> list[str]:
    """Return the words next to a pattern's ``_`` placeholder, or ``[]`` for a prefix pattern."""
    words = pattern.split(" ")
    return words[:-1] if words[-1] == "_" else words[1:]


def _match_known_formats(text: str) -> Iterator[tuple[str, int, int]]:
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos):
        yield "email", *match.span()
        pos = match.end()
    seen = set()
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
        ("identifier", _STANDALONE_CARD, _is_card),
        ("identifier", _LEADING_PHONE, _is_phone),
    ):
        spans = {
            match.span() for match in pattern.finditer(text) if is_valid(match[0])
        } - seen
        yield from ((kind, *span) for span in spans)
        seen |= spans
    for match in _SECRET.finditer(text):
        yield "secret", *match.span(match.lastindex)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits and passes the Luhn checksum."""
    digits = [int(digit) for digit in reversed(value) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


def _hash_instance(value: str) -> int:
    return int.from_bytes(xxhash.xxh3_64_digest(value.encode()), signed=True)


def _extract_patterns(text: str, start: int, end: int) -> list[str]:
    """Extract a span's left context, right context and identifier prefix patterns."""
    before = context_words(
        text[max(0, start - _CONTEXT_CHARS) : start].rpartition("\n")[2]
    )
    after = context_words(text[end : end + _CONTEXT_CHARS].partition("\n")[0])
    contexts = [[*before[-count:], "_"] for count in CONTEXT_WORD_COUNTS] + [
        ["_", *after[:2]]
    ]
    patterns = {
        " ".join(context) for context in contexts if any(map(str.isalpha, context))
    }
    if prefix := _IDENTIFIER_PREFIX.match(text, start, end):
        patterns.add(f"{prefix[0]}+{end - prefix.end()}")
    return sorted(patterns)
