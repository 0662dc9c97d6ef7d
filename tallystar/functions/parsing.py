"""Parse the feed's string columns into typed values. Unparseable values become null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

from tallystar.schemas import MONEY

# Missing-value markers written by export tools. Matched exactly: case-sensitive, no trimming.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Date formats mixed in the source data: Y is a four-digit year, M and D have one or two digits.
DATE_LAYOUTS = ("M/D/Y", "Y-M-D", "D-M-Y")

_DATE_PARTS = {"Y": r"(?!0000)(\d{4})", "M": r"(\d\d?)", "D": r"(\d\d?)"}


def _full_match_pattern(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*(?:{pattern})\p{{IsWhite_Space}}*\z"


_NUMBER_PATTERN = _full_match_pattern(
    r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"
)

# Matches zero with any exponent, and exponents of -100000 or less. Spark's decimal cast rejects
# the former and takes minutes on the latter.
_ZERO_OR_UNDERFLOW_PATTERN = _full_match_pattern(
    r"[+-]?(?:[0.]++[eE][+-]?\d++|[\d.]++[eE]-0*+\d{6,}+)"
)

_TWENTIETH_DIGIT_PATTERN = r"\A(?<head>[+-]?[0.]*+[1-9](?:\.?\d){18}\.?)\d"


def null_if_missing(cell: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    return when(~cell.isin(*markers), cell)


def parse_date(cell: Column, layouts: Sequence[str] = DATE_LAYOUTS) -> Column:
    """Parse a valid date with the first matching format in `layouts`, ignoring outer whitespace.

    A single regex normalizes all formats to ISO order. Trying each date format in turn would
    throw and catch an exception for most values in a mixed-format column.
    """
    layout_patterns = (
        "".join(_DATE_PARTS.get(c, re.escape(c)) for c in layout) for layout in layouts
    )
    pattern = _full_match_pattern("|".join(layout_patterns))
    group_parts = [part for part in "".join(layouts) if part in _DATE_PARTS]
    iso_replacement = "-".join(
        "".join(
            f"${group_index}"
            for group_index, part in enumerate(group_parts, 1)
            if part == iso_part
        )
        for iso_part in "YMD"
    )
    # Text that matches no format leaves every capture group empty, producing "--".
    iso_text = regexp_replace(cell, rf"{pattern}|\A(?s).*", iso_replacement)
    return nullif(iso_text, lit("--")).try_cast("date")


def parse_count(cell: Column) -> Column:
    """Parse a decimal number without commas as a bigint, truncating toward zero; null on overflow."""
    # The cast rounds to 19 decimal places. A bigint has at most 19 digits, so zeroing the 20th
    # preserves the integer part and stops a long run of nines from carrying into it.
    without_carry = regexp_replace(
        _extract_numeric_text(cell), _TWENTIETH_DIGIT_PATTERN, "${head}0"
    )
    truncated = without_carry.try_cast("decimal(38,19)").try_cast("bigint")
    return when(cell.rlike(r"\A\d+\z"), cell.try_cast("bigint")).otherwise(truncated)


def parse_money(cell: Column) -> Column:
    """Parse an amount, stripping `$` and commas and rounding half away from zero to cents."""
    stripped = replace(replace(cell, lit("$")), lit(","))
    text = when(stripped.rlike(r"\A[0-9.]+\z"), stripped).otherwise(
        _extract_numeric_text(stripped)
    )
    return text.try_cast(MONEY)


def _extract_numeric_text(cell: Column) -> Column:
    """Extract the trimmed ASCII number, or null if invalid. Spark's casts alone are too lenient."""
    text = when(cell.rlike(_ZERO_OR_UNDERFLOW_PATTERN), "0").otherwise(
        regexp_extract(cell, _NUMBER_PATTERN, 1)
    )
    return when(cell.rlike(_NUMBER_PATTERN), text)
