"""PII detection using strict rules for definite matches and loose patterns for candidates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Every PII pattern below requires one of these, so texts without a match can be skipped.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehinds do not affect the matches; they keep the search linear on long character runs.
_NEXT_EMAIL = re.compile(rf"(?<!{_LOCAL}){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(r"[0-9+(](?<!\w.)[0-9 ()./-]{5,38}[0-9](?!\w)")
_DATE_OR_AMOUNT = re.compile(
    r"[0-9]+\.[0-9]+|[0-9]{4}([-./])[0-9]{1,2}\1[0-9]{1,2}(?: [0-9]{2})?"
    r"|[0-9]{1,2}([-./])[0-9]{1,2}\2[0-9]{4}|[12][0-9]{3} ?- ?[12][0-9]{3}"
)
_AT = re.compile(r"@|[\[(]at[\])]")
_LOOSE_EMAIL = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++(?:@| @ | ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
)
_WORD = re.compile(r"[^\W\d_]+")
_NOT_DIGIT = re.compile("[^0-9]")
# Size of the context window on each side of a mention, in characters.
_CONTEXT_CHARS = 48


class Mention(NamedTuple):
    """A PII span in code points. `kinds` has one confirmed type if `certain`, else candidate types."""

    start: int
    end: int
    kinds: list[str]
    certain: bool


def find_certain_mentions(text: str) -> Iterator[Mention]:
    """Yield the leftmost non-overlapping matches per PII type, skipping any that fail validation."""
    pos = 0 if "@" in text else len(text)
    while match := _EMAIL.match(text, pos) or _NEXT_EMAIL.search(text, pos):
        pos = match.end()
        yield Mention(*match.span(), ["email"], True)
    rules = ("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)
    for kind, pattern, is_valid in rules:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Mention(*match.span(), [kind], True)


def mentions(text: str) -> list[Mention]:
    """Return the definite PII matches, plus any candidates that do not overlap them."""
    results = list(find_certain_mentions(text))
    covered = bytearray(len(text))
    for start, end, _, _ in results:
        covered[start:end] = b"\1" * (end - start)
    candidates = [(match, _number_kinds(match[0])) for match in _NUMBER.finditer(text)]
    if any(not covered[at_sign.start()] for at_sign in _AT.finditer(text)):
        candidates += [(match, ["email"]) for match in _LOOSE_EMAIL.finditer(text)]
    for match, kinds in candidates:
        if 1 not in covered[match.start() : match.end()]:
            results.append(Mention(*match.span(), kinds, False))
    return results


def identity(text: str, mention: Mention) -> str:
    """Return the normalized identifier, so that mentions match regardless of spacing or case."""
    raw_value = text[mention.start : mention.end]
    if mention.kinds in (["email"], ["ip"]):
        return raw_value.lower().replace(" ", "")
    return _extract_digits(raw_value)


def context_patterns(text: str, mention: Mention) -> list[str]:
    """Return the unigrams and bigrams adjacent to a mention on its line, with `_` as its placeholder."""
    before = text[max(mention.start - _CONTEXT_CHARS, 0) : mention.start].rpartition(
        "\n"
    )[2]
    after = text[mention.end : mention.end + _CONTEXT_CHARS].partition("\n")[0]
    left = _WORD.findall(before.lower())[-2:]
    right = _WORD.findall(after.lower())[:2]
    return [
        *(" ".join([*left[first:], "_"]) for first in range(len(left))),
        *(" ".join(["_", *right[: last + 1]]) for last in range(len(right))),
    ]


def _extract_digits(spelled: str) -> str:
    return _NOT_DIGIT.sub("", spelled)


def _is_ip(spelled: str) -> bool:
    octets = (octet.lstrip("0") for octet in spelled.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(spelled: str) -> bool:
    digits = _extract_digits(spelled)
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_phone(spelled: str) -> bool:
    return 8 <= len(_extract_digits(spelled)) <= 15


def _number_kinds(spelled: str) -> list[str]:
    if _DATE_OR_AMOUNT.fullmatch(spelled):
        return []
    if spelled.count(".") == 3:
        return ["ip"]
    num_digits = len(_extract_digits(spelled))
    return ["card"] * (13 <= num_digits <= 19) + ["phone"] * (7 <= num_digits <= 15)
