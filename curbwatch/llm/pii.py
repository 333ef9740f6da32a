"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, URL schemes, plus signs, digits and keywords such as "iban". A
small parser expands each anchor to the match boundaries and validates the match. No parser rescans text already
consumed for its kind, so the runtime is linear even on inputs that make regular expressions backtrack.
"""

import string
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from curbwatch.llm.documents import sanitized_text
from curbwatch.llm.tasks import make_text_udf

# PII kinds detected by pattern alone, followed by those that require a URL scheme or a keyword.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "url", "iban", "account", "secret")

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_HOST_CHARS = _ALPHANUMERIC | {"-"}
_MAILBOX_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_URL_CHARS = _ALPHANUMERIC | set("-._~:/?#[]@!$&()*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | set("-_.+/=!@#$%^&*~")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")
_IBAN_LENGTHS = range(15, 35)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})
_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int>>, redacted string"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _Anchor(NamedTuple):
    """An anchor's offsets. ``used`` is the end of the text consumed by earlier matches of the same kind."""

    start: int
    end: int
    used: int


class _Match(NamedTuple):
    """A range of text consumed by a parser. It is only reported if it is valid."""

    start: int
    end: int
    is_valid: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and ``text`` redacted with placeholders such as ``<EMAIL>``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by start, then in
    ``KINDS`` order, and only spans of different kinds can overlap. Null or empty text yields no spans and an empty
    string. Rows are processed independently, so null and duplicate ids pass through.
    """
    scan_udf = make_text_udf(docs.sparkSession, _scan, _RESULT_SCHEMA)
    scanned = docs.select("doc_id", sanitized_text().alias("text")).withColumn(
        "found", scan_udf("text")
    )
    return scanned.selectExpr(
        "doc_id", "found.spans", "nvl(found.redacted, text) AS text"
    )


def find_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not shortened."""
    text = text.encode().lower().decode()
    consumed, spans = dict.fromkeys(KINDS, 0), []
    for last, (length, kinds) in _build_anchor_automaton().iter(text):
        start = last + 1 - length
        for kind in kinds:
            if start >= consumed[kind] and (
                match := _PARSERS[kind][0](
                    text, _Anchor(start, last + 1, consumed[kind])
                )
            ):
                consumed[kind] = match.end
                if match.is_valid:
                    spans.append(Span(kind, match.start, match.end))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def redact(text: str, spans: list[Span]) -> str:
    """Replace sorted spans with ``<KIND>`` placeholders. Overlapping spans are merged and use the first span's kind."""
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def _scan(texts: pa.Array) -> pa.Array:
    results = []
    for text in texts.to_pylist():
        spans = find_spans(text)
        results.append((spans, redact(text, spans) if spans else None))
    return pa.array(results, _RESULT_TYPE)


def _skip(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _skip_back(
    text: str, position: int, allowed: frozenset[str] | str, min_position: int
) -> int:
    while position > min_position and text[position - 1] in allowed:
        position -= 1
    return position


def _read_groups(
    text: str,
    start: int,
    allowed: frozenset[str],
    separators: str,
    limit: int | None = None,
) -> tuple[list[str], int]:
    """Return up to ``limit`` runs of allowed characters delimited by single separators, and their end offset."""
    groups, end = [], start
    while len(groups) != limit and (stop := _skip(text, start, allowed)) > start:
        groups.append(text[start:stop])
        end, start = stop, stop + 1
        if end == len(text) or text[end] not in separators:
            break
    return groups, end


def _parse_email(text: str, anchor: _Anchor) -> _Match | None:
    start = _skip_back(text, anchor.start, _MAILBOX_CHARS, anchor.used)
    labels, end = _read_groups(text, anchor.end, _HOST_CHARS, ".")
    return (
        _Match(start, end, True) if start < anchor.start and len(labels) > 1 else None
    )


def _parse_ip(text: str, anchor: _Anchor) -> _Match:
    octets, end = _read_groups(text, anchor.start, _DIGITS, ".", limit=4)
    is_valid = len(octets) == 4 and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
    )
    return _Match(anchor.start, end, is_valid)


def _parse_card(text: str, anchor: _Anchor) -> _Match:
    groups, end = _read_groups(text, anchor.start, _DIGITS, " -")
    digits = "".join(groups)
    return _Match(anchor.start, end, 12 <= len(digits) <= 19 and _passes_luhn(digits))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_phone(text: str, anchor: _Anchor) -> _Match | None:
    if text[anchor.end : anchor.end + 1] not in _DIGITS:
        return None
    end = _skip_back(
        text, _skip(text, anchor.end, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, anchor.end
    )
    return _Match(anchor.start, end, 9 <= _count_digits(text[anchor.end : end]) <= 15)


def _parse_url(text: str, anchor: _Anchor) -> _Match:
    """Parse a URL, excluding trailing sentence punctuation. A valid URL must have a host."""
    end = _skip_back(text, _skip(text, anchor.end, _URL_CHARS), ".,;:!?)", anchor.end)
    return _Match(
        anchor.start,
        end,
        end > anchor.end and text[anchor.end] in _ALPHANUMERIC | {"["},
    )


def _find_value_start(text: str, cue: _Anchor) -> int | None:
    """Return the offset of the value after the keyword ``cue``, or None if the keyword is not a standalone word."""
    start = _skip(text, cue.end, _KEYWORD_SEPARATORS)
    return (
        start
        if start > cue.end and not (cue.start and text[cue.start - 1].isalnum())
        else None
    )


def _parse_iban(text: str, cue: _Anchor) -> _Match | None:
    """Match the longest run of groups after the keyword with a country code, check digits and valid mod-97 checksum."""
    if (start := _find_value_start(text, cue)) is None:
        return None
    groups, end = _read_groups(text, start, _ALPHANUMERIC, " ", limit=9)
    while groups:
        iban = "".join(groups)
        is_well_formed = (
            len(iban) in _IBAN_LENGTHS and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            is_well_formed
            and int(
                "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
            )
            % 97
            == 1
        ):
            return _Match(start, end, True)
        end -= len(groups.pop()) + 1
    return None


def _parse_account(text: str, cue: _Anchor) -> _Match | None:
    if (start := _find_value_start(text, cue)) is None:
        return None
    groups, end = _read_groups(text, start, _DIGITS, " -")
    return _Match(start, end, 6 <= sum(map(len, groups)) <= 20) if groups else None


def _parse_secret(text: str, cue: _Anchor) -> _Match | None:
    """Parse a value assigned to the keyword. It must mix digits and non-digits, to avoid matching ordinary prose."""
    start = _find_value_start(text, cue)
    if start is None or not {":", "="} & set(text[cue.end : start]):
        return None
    value = text[start : _skip(text, start, _SECRET_CHARS)].rstrip(".")
    return _Match(
        start,
        start + len(value),
        len(value) >= 8 and 0 < _count_digits(value) < len(value),
    )


def _count_digits(text: str) -> int:
    return sum(map(_DIGITS.__contains__, text))


_PARSERS: dict[str, tuple[Callable[[str, _Anchor], _Match | None], list[str]]] = {
    "email": (_parse_email, ["@"]),
    "ip": (_parse_ip, list(string.digits)),
    "card": (_parse_card, list(string.digits)),
    "phone": (_parse_phone, ["+"]),
    "url": (_parse_url, ["http://", "https://", "ftp://", "sftp://", "ssh://"]),
    "iban": (_parse_iban, ["iban"]),
    "account": (
        _parse_account,
        [
            "account",
            "account no",
            "account number",
            "acct",
            "customer id",
            "passport",
            "ssn",
        ],
    ),
    "secret": (
        _parse_secret,
        ["api key", "api_key", "apikey", "password", "passwd", "secret", "token"],
    ),
}


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (_, anchors) in _PARSERS.items():
        for anchor in anchors:
            length, kinds = automaton.get(anchor, (len(anchor), ()))
            automaton.add_word(anchor, (length, (*kinds, kind)))
    automaton.make_automaton()
    return automaton
