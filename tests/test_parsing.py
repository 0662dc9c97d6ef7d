"""Cell parsers and exact arithmetic. The corrupted cells are made up for the tests."""

import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tallystar.functions.arithmetic import percent, ratio
from tallystar.functions.dates import utc_date, utc_midnight
from tallystar.functions.parsing import (
    null_if_missing,
    parse_count,
    parse_date,
    parse_money,
)
from tallystar.operators.commissions import basis_points
from tests.support import parse_utc_timestamp, settings, table, collect_tuples


def parse_cells(spark, parser, cells) -> dict:
    df = table(spark, "cell string", [(cell,) for cell in cells])
    return dict(collect_tuples(df.select("cell", parser(col("cell")).alias("value"))))


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(f"{-unscaled if value < 0 else unscaled}E-{places}")


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_missing_markers_are_matched_exactly(spark):
    expected = {
        "": None,
        "NA": None,
        "#N/A N/A": None,
        None: None,
        "na": "na",
        " NA": " NA",
    }
    assert parse_cells(spark, null_if_missing, expected) == expected


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_date(spark):
    march_4 = [
        "03/04/2025",
        "3/4/2025",
        "2025-3-4",
        "4-3-2025",
        "\xa02025-03-04\t\u3000\n",
    ]
    invalid = [
        "02/30/2025",
        "13/01/2025",
        "03/04/25",
        "2025/03/04",
        "2025-03-04 10:00",
        "",
    ]
    invalid += [
        "2025-03-04T",
        "2025-03",
        "0000-01-01",
        "12025-1-1",
        "003/4/2025",
        "٣/4/2025",
    ]
    invalid += ["2023-02-29", "3/4-2025", "\u200b2025-03-04", None]
    expected = dict.fromkeys(march_4, date(2025, 3, 4)) | dict.fromkeys(invalid)
    expected |= {
        "29-02-2024": date(2024, 2, 29),
        "1/1/0001": date.min,
        "9999-12-31": date.max,
    }
    assert parse_cells(spark, parse_date, expected) == expected


def test_parse_date_accepts_custom_formats(spark):
    expected = {"4.3.2025": date(2025, 3, 4), "4x3x2025": None, "2025-03-04": None}
    assert (
        parse_cells(spark, lambda cell: parse_date(cell, ["D.M.Y"]), expected)
        == expected
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_count(spark):
    expected = {
        "12.9": 12,
        "-0.5": 0,
        "+12.": 12,
        ".5": 0,
        "1.2E3": 1200,
        "\xa0 7\t": 7,
        "0" * 40 + "5": 5,
        "9007199254740993": 2**53 + 1,
        "9223372036854775807.9999999999999999999999": 2**63 - 1,
        "-9223372036854775808.9": -(2**63),
        "0.99999999999999999999999999": 0,
        "99999999999999999999999e-22": 9,
        "0e99999999999": 0,
        "1e-99999999999": 0,
    }
    invalid = [
        "1,200",
        "inf",
        "NaN",
        "17d",
        "1_000",
        "0x1F",
        ".",
        "1e",
        "1 2",
        "--1",
        "１２",
        ".e1",
    ]
    expected |= dict.fromkeys(
        [*invalid, "9223372036854775808", "1e19", "1e99999999999", "", None]
    )
    assert parse_cells(spark, parse_count, expected) == expected


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_money(spark):
    amounts = {
        "$1,234.50": "1234.50",
        "1,2$3": "123",
        "1.005": "1.01",
        "-1.005": "-1.01",
    }
    amounts |= {
        "1e3": "1000",
        "$ 5": "5",
        "-$3": "-3",
        "9999999999.994": "9999999999.99",
    }
    amounts |= {"1.00499999999999999999999999999999999999999999": "1", "0.0e50": "0"}
    expected = {cell: Decimal(amount) for cell, amount in amounts.items()}
    expected |= dict.fromkeys(
        ["R100", "(5)", "inf", "$", "1.5f", "9999999999.995", "- 3", None]
    )
    assert parse_cells(spark, parse_money, expected) == expected


def test_numeric_parsers_match_exact_fractions(spark):
    rng = random.Random(1)

    def generate_digits() -> str:
        return "".join(
            rng.choices(rng.choice(["0459", "9", "09"]), k=rng.choice([0, 1, 3, 24]))
        )

    cells = {
        rng.choice(["", "+", "-"])
        + generate_digits()
        + rng.choice(["", "."])
        + generate_digits()
        + exponent
        for exponent in rng.choices(
            ["", "", "e2", "E-3", "e+18", "e-24", "e-40"], k=4000
        )
    }
    values = {cell: Fraction(cell) for cell in cells if re.match(r"[+-]?\.?\d", cell)}
    counts = {cell: int(v) for cell, v in values.items() if -(2**63) <= int(v) < 2**63}
    amounts = {
        cell: round_half_away_from_zero(v, 2)
        for cell, v in values.items()
        if abs(round_half_away_from_zero(v, 2)) < 10**10
    }
    assert parse_cells(spark, parse_count, cells) == dict.fromkeys(cells) | counts
    assert parse_cells(spark, parse_money, cells) == dict.fromkeys(cells) | amounts


@pytest.mark.usefixtures("either_ansi_mode")
def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    big = 10**19
    pairs = [
        (1, 8),
        (-1, 8),
        (1, -8),
        (2, 3),
        (1, 2000),
        (big // 8 - 1, big),
        (big // 8, big + 1),
    ]
    df = table(
        spark,
        "a decimal(22,2), b decimal(22,2)",
        [*pairs, (1, 0), (None, 1), (1, None)],
    )
    fractions = [Fraction(a, b) for a, b in pairs]
    expected = [
        (round_half_away_from_zero(value, 2), round_half_away_from_zero(100 * value, 1))
        for value in fractions
    ]
    ratios_df = df.select(
        ratio("a", "b", 2).alias("ratio"), percent("a", "b", 1).alias("pct")
    )
    assert collect_tuples(ratios_df) == expected + [(None, None)] * 3


def test_basis_points_match_exact_fractions(spark):
    amounts = ["0.01", "0.03", "2", "200", "33.35", "9999999999.99"]
    pairs = [
        (sign + paid, earned) for paid in amounts for earned in amounts for sign in "+-"
    ]
    df = table(spark, "paid decimal(12,2), earned decimal(12,2)", pairs)
    rates_df = df.select(basis_points(col("paid"), col("earned")).alias("rate"))
    assert collect_tuples(rates_df) == [
        (round_half_away_from_zero(10_000 * Fraction(a) / Fraction(b), 0),)
        for a, b in pairs
    ]


def test_utc_helpers_ignore_session_time_zone(spark):
    df = table(spark, "at timestamp", [("2025-03-01 00:30",), ("1969-12-31 23:59",)])
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        dates_df = df.select(
            utc_date("at").alias("day"), utc_midnight(utc_date("at")).alias("start")
        )
        assert collect_tuples(dates_df) == [
            (date(2025, 3, 1), parse_utc_timestamp("2025-03-01")),
            (date(1969, 12, 31), parse_utc_timestamp("1969-12-31")),
        ]
