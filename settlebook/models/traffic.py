"""A seasonal forecast of hourly traffic and failures."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
    when,
)

from settlebook.cluster.scratch import checkpoint
from settlebook.functions.numbers import zero_if_null
from settlebook.functions.times import (
    to_calendar_seconds,
    hour_start,
    local_time_literal,
)
from settlebook.operators.failures import aggregate_failures

_HOUR = timedelta(hours=1)
_DAY_S = 86_400


def hourly_load_forecast(
    transactions: DataFrame,
    start: datetime,
    end: datetime,
    level_days: int = 28,
    half_life_days: int = 365,
) -> DataFrame:
    """Return forecast and actual traffic and failures for each clock hour in ``[start, end)``.

    Trains on all days before ``start``, with weights that halve every ``half_life_days``. Traffic
    is the recent level, extrapolated along the long-term trend, times seasonal factors for the
    hour, weekday and day of month. Failures use the historical rate for that hour of day.
    The first aggregation reduces the data to one row per hour, regardless of input size.
    """
    if start != start.replace(minute=0, second=0, microsecond=0) or end - start < _HOUR:
        raise ValueError("a forecast starts on the hour and covers at least one")
    hourly_counts = _count_by_hour(transactions, start, end)
    hour = col("hour_start")
    day = floor(
        (to_calendar_seconds(hour) - to_calendar_seconds(local_time_literal(start)))
        / _DAY_S
    )
    is_training = day < 0
    is_recent = (day < 0) & (day >= -level_days)
    traffic = col("total")
    weight = when(is_training, F.pow(2, day / half_life_days))
    global_window = Window.partitionBy()

    def weighted_ratio(
        num: Column, denom: Column | int, window: WindowSpec = global_window
    ) -> Column:
        return try_divide(
            F.sum(num * weight).over(window), F.sum(denom * weight).over(window)
        )

    def seasonal_factor(season: Column) -> Column:
        season_mean = weighted_ratio(traffic, 1, Window.partitionBy(season))
        return coalesce(try_divide(season_mean, weighted_ratio(traffic, 1)), lit(1.0))

    seasonal = (
        seasonal_factor(F.hour(hour))
        * seasonal_factor(weekday(hour))
        * seasonal_factor(F.day(hour))
    )
    covariance = weighted_ratio(day * traffic, 1) - weighted_ratio(
        day, 1
    ) * weighted_ratio(traffic, 1)
    variance = weighted_ratio(day * day, 1) - weighted_ratio(day, 1) ** 2
    # Shrink the slope more for short histories: over a few weeks it is mostly the monthly cycle.
    trend = zero_if_null(covariance / (variance + level_days**2))
    recent_level = zero_if_null(
        weighted_ratio(when(is_recent, traffic), when(is_recent, col("seasonal")))
    )
    level = recent_level + trend * (day + (level_days + 1) / 2)
    failure_rate = zero_if_null(
        weighted_ratio(col("failed"), traffic, Window.partitionBy(F.hour(hour)))
    )
    return (
        hourly_counts.withColumn("seasonal", seasonal)
        .withColumn("forecast_txns", greatest(level, lit(0.0)) * col("seasonal"))
        .withColumn("forecast_failed", col("forecast_txns") * failure_rate)
        .filter(~is_training)
        .select(
            hour,
            col("total").alias("actual_txns"),
            col("failed").alias("actual_failed"),
            "forecast_txns",
            "forecast_failed",
        )
    )


def _count_by_hour(
    transactions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return ``total`` and ``failed`` counts for each hour before ``end``, filling gaps with zero.

    The series begins at the first transaction's hour or at ``start``, whichever is earlier.
    """
    created_at = col("created_at")
    step = lit(_HOUR)
    is_before_end = created_at < local_time_literal(end)
    observed = checkpoint(
        aggregate_failures(
            transactions.filter(is_before_end),
            hour_start(created_at).alias("hour_start"),
        )
    )
    first_hour = least(F.min("hour_start"), local_time_literal(start))
    return (
        observed.select(
            sequence(first_hour, local_time_literal(end) - step, step).alias("hours")
        )
        .select(explode("hours").alias("hour_start"))
        .join(observed, "hour_start", "left")
        .fillna(0, ["total", "failed"])
    )
