"""Regex patterns for locating PII, and feature extraction for the matched spans.

The patterns use possessive quantifiers and lookbehinds to avoid catastrophic backtracking.
Offsets are zero-based and count code points, with the end exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    flatten,
    forall,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from tallystar.llm.expressions import bind, record, prefix_scan, total

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

_NO_WORD_BEFORE = "(?<![0-9A-Za-z])"
_NO_WORD_AFTER = "(?![0-9A-Za-z])"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Matches of these patterns are always treated as PII if they pass `is_valid`.
STRICT_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# High-recall patterns. Their matches can overlap, and many are false positives.
CANDIDATE_PATTERNS = {
    "email": (
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[(\[](?i:at)[)\]] ?[A-Za-z0-9-]++"
        r"(?:(?: ?[(\[](?i:dot)[)\]] ?|\.)[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"
    + _NO_WORD_AFTER,
    "card": _NO_WORD_BEFORE
    + r"[0-9]{4}(?:[ .-]?[0-9]{4}){2}[ .-]?[0-9]{1,4}"
    + _NO_WORD_AFTER,
    "phone": r"(?<![0-9A-Za-z+])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}"
    + _NO_WORD_AFTER,
    "ssn": _NO_WORD_BEFORE + r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}" + _NO_WORD_AFTER,
    "iban": _NO_WORD_BEFORE
    + r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+={0,2}",
}

# Keywords shortly before a match that indicate either PII or a non-sensitive number.
CONTEXT_KEYWORDS = {
    "phone": "phone|tel|call|mobile|fax|whatsapp",
    "payment": "card|visa|amex|carte|karte|tarjeta|iban|account|konto|pay",
    "identity": "ssn|social security|taxpayer|passport",
    "secret": "token|secret|key|passw|bearer|credential",
    "network": "ip|host|server|client|address",
    "harmless": "order|invoice|isbn|serial|tracking|version|commit|checksum|sha|total|date|time",
}
_CONTEXT_CHARS = 32
_CHARACTER_CLASSES = (
    "[0-9]",
    "[a-z]",
    "[A-Z]",
    "[g-zG-Z]",
    " ",
    "-",
    r"\.",
    ":",
    "/",
    r"[(\[+]",
)
_SHAPE_PATTERNS = (
    r"^[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}$",
    r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    r"^(19|20)[0-9]{2}[ ./-]|[ ./-](19|20)[0-9]{2}$",
    r"^[3-6]",
    r"^\(?0",
)


def find_strict_spans(text: Column) -> Column:
    """Return the valid leftmost non-overlapping matches of each pattern in `STRICT_PATTERNS`."""
    return _extract_spans(text, STRICT_PATTERNS, text.contains("@"), is_valid)


def candidate_spans(text: Column) -> Column:
    """Return all matches of `CANDIDATE_PATTERNS`."""
    return _extract_spans(
        text,
        CANDIDATE_PATTERNS,
        text.rlike(r"[(\[][Aa][Tt]"),
        lambda kind, value: lit(True),
    )


def is_valid(kind: str, value: Column) -> Column:
    """Return whether a `STRICT_PATTERNS` match passes its range, length or checksum validation."""
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)
    if kind == "card":
        return length(_extract_digits(value)).between(13, 19) & (
            luhn_sum(value) % 10 == 0
        )
    return (
        length(_extract_digits(value)).between(9, 15) if kind == "phone" else lit(True)
    )


def luhn_sum(value: Column) -> Column:
    """Return the Luhn sum of a string's digits, which ends in 0 for a valid card number."""

    def luhn_term(digit: Column, i: Column) -> Column:
        scaled = zeroifnull(digit.try_cast("int")) * (1 + i % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    return total(transform(split(reverse(_extract_digits(value)), ""), luhn_term))


def features(span: Column) -> Column:
    """Encode a span's kind, format and context as a feature vector of small integers."""
    value = span["value"]
    left_context = lower(span["before"])
    feature_cols = [
        *(span["kind"] == kind for kind in PII_KINDS),
        length(value),
        *(regexp_count(value, lit(char_class)) for char_class in _CHARACTER_CLASSES),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS),
        is_valid("card", value),
        *(
            left_context.rlike(f"(?<![a-z])({keywords})")
            for keywords in CONTEXT_KEYWORDS.values()
        ),
        left_context.rlike(r"""[=:] ?["']?$"""),
        left_context.rlike(r"[$€£#] ?$"),
        left_context.rlike(r"[0-9][ .,-]$") | span["after"].rlike(r"^[ .,-][0-9]"),
    ]
    return array(*(feature.cast("int") for feature in feature_cols))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _extract_spans(
    text: Column,
    patterns: dict,
    may_have_email: Column,
    validator: Callable[[str, Column], Column],
) -> Column:
    """Match all patterns. Non-email patterns are skipped for text without digits (most prose)."""

    def match_kind(kind: str) -> Column:
        return F.filter(
            _find_matches(text, kind, patterns[kind]),
            lambda s: validator(kind, s["value"]),
        )

    numeric_spans = concat(*(match_kind(kind) for kind in patterns if kind != "email"))
    span_arrays = array(
        when(may_have_email, match_kind("email")),
        when(text.rlike("[0-9]"), numeric_spans),
    )
    return flatten(array_compact(span_arrays))


def _find_matches(text: Column, kind: str, pattern: str) -> Column:
    """Return each match with its context. Offsets are prefix sums of the gap and match lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            return record(
                kind=lit(kind),
                start=end - length(matches[i]),
                end=end,
                value=matches[i],
                before=F.right(gaps[i], lit(_CONTEXT_CHARS)),
                after=F.left(gaps[i + 1], lit(_CONTEXT_CHARS)),
            )

        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, lambda left, right: left + right), to_span
        )

    def spans_or_empty(matches: Column) -> Column:
        spans = bind(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), spans_or_empty)
