"""Tests for exact decimal arithmetic and timezone-independent time functions."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from settlebook.functions import times
from settlebook.functions.numbers import percent, decimal_divide
from tests.support import column, configured


def round_half_away_from_zero(value, scale):
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


@pytest.mark.parametrize("scale", [0, 2, 12])
def test_decimal_divide_rounds_once_half_away_from_zero(spark, scale):
    rng = random.Random(scale)
    pairs = [
        (rng.randint(-9999, 9999), rng.choice([2, 3, 8, 200, 7001])) for _ in range(500)
    ]
    pairs += [(10**15 - 1, 2 * 10**17), (1, 2 * 10**12), (-1, 2 * 10**12 + 1)]
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    quotients = column(
        df.select(decimal_divide(col("a"), col("b"), 20, scale).alias("q")), "q"
    )
    assert quotients == [
        round_half_away_from_zero(Fraction(a, b), scale) for a, b in pairs
    ]


def test_percent_handles_rounding_ties_zero_denominator_and_large_values(spark):
    cases = [(201, 20_000), (0, 0), (10**13, 3 * 10**13)]
    percentages_df = spark.range(1).select(
        [percent(lit(part), lit(total)) for part, total in cases]
    )
    assert tuple(percentages_df.first()) == (Decimal("1.01"), None, Decimal("33.33"))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_functions_ignore_session_timezone(spark, zone):
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        dst_gap_time = times.local_time_literal(
            datetime(2024, 3, 10, 2, 30, 0, 200_000)
        )
        evening_before = times.local_time_literal(datetime(2024, 3, 9, 23))
        actual_df = spark.range(1).select(
            times.hour_start(dst_gap_time),
            times.hour_label(dst_gap_time),
            times.month_start(dst_gap_time),
            times.interval_to_seconds(evening_before - dst_gap_time),
            times.interval_to_days(dst_gap_time - evening_before),
            times.interval_to_days(evening_before - dst_gap_time),
            times.time_bucket(dst_gap_time, 3600)
            - times.time_bucket(evening_before, 3600),
        )
        expected = (
            datetime(2024, 3, 10, 2),
            "02",
            date(2024, 3, 1),
            Decimal("-12600.2"),
            0,
            0,
            3,
        )
        assert tuple(actual_df.first()) == expected
