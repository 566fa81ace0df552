"""Strict PII matching rules and high-recall candidate span generators."""

from collections.abc import Iterator
from typing import NamedTuple

import regex

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """The code point range [`start`, `end`). `kind` is an index into `KINDS`."""

    kind: int
    start: int
    end: int


EMAIL, IP, CARD, PHONE = range(len(KINDS))

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({](?:dot|\.)[\])}] ?| dot )"

# Every span contains a match of this pattern, so texts without one can be skipped. Regex engines
# define letters differently, so any non-space character is accepted as part of a domain.
PREFILTER_PATTERN = rf"[0-9@]|(?i:{_AT}[^ ]+{_DOT}[^ ])"

_NOT_DIGITS = regex.compile("[^0-9]+")


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ipv4(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    return 13 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


# One (required character, pattern, validator) tuple per kind. (*SKIP) prevents retrying from inside
# a run that already failed to match, which would take quadratic time on long runs.
_RULES = (
    (
        "@",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    (".", regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ipv4),
    ("", regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    ("+", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that validate, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in enumerate(_RULES)
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


_DOMAIN = regex.compile(
    rf"{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,5}}", regex.IGNORECASE
)
_MAILBOX = regex.compile(rf"(?r)[\w%+-]+(?:{_DOT}[\w%+-]+)*\Z", regex.IGNORECASE)
MAX_MAILBOX_LENGTH = 64

_LOOSE_IPV4 = regex.compile(
    rf"\d(?<!\d\d)\d{{0,2}}(?:{_DOT}\d{{1,3}}){{3}}(?!\d)", regex.ASCII
)
_IPV6 = regex.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)")

_DIGIT_GROUP = regex.compile(r"\+?[0-9]+|\([0-9]+\)")
_GROUP_SEPARATORS = {"", " ", "-", ".", "/", " - ", " / ", " "}
MAX_GROUPS = 7


def _find_loose_emails(text: str) -> Iterator[Span]:
    for domain in _DOMAIN.finditer(text):
        search_start = max(0, domain.start() - MAX_MAILBOX_LENGTH)
        if mailbox := _MAILBOX.match(text, search_start, domain.start()):
            yield Span(EMAIL, mailbox.start(), domain.end())


def _find_loose_ips(text: str) -> Iterator[Span]:
    yield from (
        Span(IP, *match.span()) for match in _LOOSE_IPV4.finditer(text, overlapped=True)
    )
    if ":" in text:
        yield from (
            Span(IP, *match.span())
            for match in _IPV6.finditer(text)
            if extract_digits(match[0])
        )


def _find_digit_runs(text: str) -> Iterator[Span]:
    """Yield each run of adjacent digit groups whose digit count fits a card or phone number."""
    run: list[tuple[int, int]] = []
    previous_end = 0
    for group in _DIGIT_GROUP.finditer(text):
        if (
            text[previous_end : group.start()] not in _GROUP_SEPARATORS
            or group[0][0] == "+"
        ):
            run = []
        run = [(group.start(), len(group[0].strip("+()"))), *run[: MAX_GROUPS - 1]]
        previous_end, n_digits = group.end(), 0
        for start, size in run:
            n_digits += size
            if 13 <= n_digits <= 19:
                yield Span(CARD, start, group.end())
            if 7 <= n_digits <= 15:
                yield Span(PHONE, start, group.end())


def find_candidate_spans(text: str) -> list[Span]:
    return [*_find_loose_emails(text), *_find_loose_ips(text), *_find_digit_runs(text)]
