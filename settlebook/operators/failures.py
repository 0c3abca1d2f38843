"""Payment failure rates by dimension and time period.

A failure rate is the FAILED share of all rows, so pending and null statuses count as not failed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_format,
    dayofweek,
    desc,
    grouping_id,
    lit,
    row_number,
    rpad,
    to_date,
    when,
)

from settlebook.functions.numbers import sum_money, percent, decimal_divide
from settlebook.functions.rules import failed, first_match, pending, succeeded
from settlebook.functions.times import hour_label

# Peak periods as inclusive (first hour, last hour) ranges.
PEAK_HOURS = {
    "Morning Peak": (7, 10),
    "Afternoon Peak": (12, 14),
    "Evening Peak": (19, 22),
}
RUSH_HOURS = {"morning": (8, 9), "evening": (20, 21)}

# Amount band labels and their exclusive upper bounds in rupees.
AMOUNT_BANDS = {
    "< ₹1,000": 1_000,
    "₹1,000 – ₹5,000": 5_000,
    "₹5,000 – ₹10,000": 10_000,
    "₹10,000 – ₹50,000": 50_000,
    "> ₹50,000": None,
}

# Weekday names are padded to the length of the longest.
DAY_NAME_WIDTH = 9


def aggregate_failures(
    transactions: DataFrame,
    *group_cols: Column | str,
    places: int = 2,
    **measures: Column,
) -> DataFrame:
    """Compute ``total``, ``failed``, ``failure_rate_pct`` and any extra ``measures`` per group."""
    total = count("*")
    failures = count_if(failed())
    return transactions.groupBy(*group_cols).agg(
        total.alias("total"),
        failures.alias("failed"),
        percent(failures, total, places).alias("failure_rate_pct"),
        *[measure.alias(name) for name, measure in measures.items()],
    )


def explode_dimensions(
    transactions: DataFrame, dimensions: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot into ``dimension`` and ``segment`` so all dimensions can be aggregated in one scan.

    Each dimension must be a string column or 'hour'.
    """
    with_hour = transactions.withColumn("hour", hour_label(col("created_at")))
    return with_hour.unpivot(list(id_cols), list(dimensions), "dimension", "segment")


def failed_transactions(transactions: DataFrame) -> DataFrame:
    """Return failed transactions with their hour of day, sorted by time."""
    return (
        transactions.filter(failed())
        .select(
            "transaction_id",
            "user_id",
            "amount",
            "upi_app",
            "bank",
            "city",
            "created_at",
        )
        .withColumn("failure_hour", F.hour("created_at"))
        .orderBy(asc_nulls_last("created_at"), "transaction_id")
    )


def failure_rate_overall(transactions: DataFrame) -> DataFrame:
    """Compute counts by status and the overall failure rate, which is null for empty input."""
    total = count("*")
    failures = count_if(failed())
    return transactions.agg(
        total.alias("total_transactions"),
        failures.alias("failed_count"),
        count_if(succeeded()).alias("success_count"),
        count_if(pending()).alias("pending_count"),
        percent(failures, total).alias("failure_rate_pct"),
    )


def failure_rate_by_app(transactions: DataFrame) -> DataFrame:
    """Compute the failure rate per payment app, highest first."""
    return _sort_by_failure_rate(aggregate_failures(transactions, "upi_app"))


def failure_rate_by_bank(transactions: DataFrame) -> DataFrame:
    """Compute the failure rate per payer bank, highest first."""
    return _sort_by_failure_rate(aggregate_failures(transactions, "bank"))


def failure_rate_by_city(transactions: DataFrame) -> DataFrame:
    """Compute the failure rate and volume across all statuses per city, highest rate first."""
    volume = sum_money("amount")
    return _sort_by_failure_rate(
        aggregate_failures(transactions, "city", total_volume_inr=volume)
    )


def failure_rate_by_category(transactions: DataFrame) -> DataFrame:
    """Compute the failure rate (1 decimal) and successful volume per category, highest rate first."""
    volume = sum_money("amount", succeeded())
    breakdown = aggregate_failures(
        transactions, "category", places=1, successful_volume_inr=volume
    )
    return _sort_by_failure_rate(breakdown.withColumnRenamed("total", "total_txns"))


def failure_rate_by_hour(transactions: DataFrame) -> DataFrame:
    """Compute the failure rate per hour of day with its peak label, most failures first."""
    return (
        aggregate_failures(transactions, F.hour("created_at").alias("hour_of_day"))
        .withColumnsRenamed({"total": "total_transactions", "failed": "failed_count"})
        .withColumn(
            "time_segment", _part_of_day(col("hour_of_day"), PEAK_HOURS, "Off-Peak")
        )
        .orderBy(desc("failed_count"))
    )


def failure_rate_by_weekday(transactions: DataFrame) -> DataFrame:
    """Compute the failure rate per day of week, starting with Sunday (0)."""
    dow_number = (dayofweek("created_at") - 1).alias("dow_number")
    # Format one date per group to avoid formatting every row.
    day_name = rpad(
        date_format(F.min(to_date("created_at")), "EEEE"), DAY_NAME_WIDTH, " "
    )
    return (
        aggregate_failures(transactions, dow_number, day_name=day_name)
        .select("day_name", "dow_number", "total", "failed", "failure_rate_pct")
        .orderBy(asc_nulls_last("dow_number"))
    )


def amount_band(bands: Mapping[str, int | None] = AMOUNT_BANDS) -> Column:
    """Return the amount's zero-based band index. The last band is unbounded and includes nulls."""
    *bounds, _ = bands.values()
    return first_match(
        ((col("amount") < bound, i) for i, bound in enumerate(bounds)), len(bounds)
    )


def failure_by_amount_band(
    transactions: DataFrame, bands: Mapping[str, int | None] = AMOUNT_BANDS
) -> DataFrame:
    """Compute the failure rate and failed volume per amount band, lowest band first."""
    volume = sum_money("amount", failed())
    return (
        aggregate_failures(
            transactions, amount_band(bands).alias("band"), failed_volume_inr=volume
        )
        .select(lit(list(bands))[col("band")].alias("amount_bucket"), "*")
        .withColumnRenamed("total", "total_txns")
        .orderBy("band")
        .drop("band")
    )


def top_failure_segments(
    transactions: DataFrame,
    dimensions: Sequence[str] = ("upi_app", "bank", "city", "category", "hour"),
    top_n: int = 3,
) -> DataFrame:
    """Return each dimension's top segments by failure rate, breaking ties by name, nulls last."""
    rank_window = Window.partitionBy("dimension").orderBy(
        desc("failure_rate_pct"), asc_nulls_last("segment")
    )
    return (
        aggregate_failures(
            explode_dimensions(transactions, dimensions, "status"),
            "dimension",
            "segment",
        )
        .withColumn("segment_rank", row_number().over(rank_window))
        .filter(col("segment_rank") <= top_n)
        .select(
            "dimension",
            "segment_rank",
            "segment",
            "total",
            "failed",
            "failure_rate_pct",
        )
    )


def peak_hour_bank_failures(transactions: DataFrame) -> DataFrame:
    """Compare each bank's rush-hour failure rates with its other hours, in percentage points."""
    period = _part_of_day(F.hour("created_at"), RUSH_HOURS, "other").alias(
        "time_window"
    )
    rate = col("failure_rate_pct")
    baseline = F.max(when(col("time_window") == "other", rate)).over(
        Window.partitionBy("bank")
    )
    return aggregate_failures(transactions, "bank", period).withColumn(
        "excess_points", (rate - baseline).cast("decimal(5,2)")
    )


def app_failure_drilldown(
    transactions: DataFrame,
    dimensions: Sequence[str] = ("bank", "device_type", "city", "category", "hour"),
) -> DataFrame:
    """Compute excess failures per app and segment, relative to other apps' rate in that segment."""
    segment_window = Window.partitionBy("dimension", "segment")
    count_cols = ("total", "failed")
    peer_counts = {
        f"peer_{name}": F.sum(name).over(segment_window) - col(name)
        for name in count_cols
    }
    # Cast to decimal because the product of two counts can overflow a bigint.
    total, failures = (col(name).cast("decimal(17,0)") for name in count_cols)
    excess = failures * col("peer_total") - total * col("peer_failed")
    segments = explode_dimensions(transactions, dimensions, "upi_app", "status")
    return (
        aggregate_failures(segments, "upi_app", "dimension", "segment")
        .drop("failure_rate_pct")
        .withColumns(peer_counts)
        .withColumn("excess_failures", decimal_divide(excess, col("peer_total"), 18, 2))
    )


def failure_cube(
    transactions: DataFrame,
    dimensions: Sequence[str] = ("upi_app", "bank", "city", "category"),
) -> DataFrame:
    """Compute failure metrics for every subset of the dimensions.

    ``rolled_up`` is the grouping id: one bit per omitted dimension, with the first dimension as the
    most significant bit. Transactions are pre-aggregated so the cube does not expand raw rows.
    """
    pre_aggregated = aggregate_failures(
        transactions, *dimensions, volume=sum_money("amount", failed())
    )
    total, failures = F.sum("total"), F.sum("failed")
    measures = {
        "total": total,
        "failed": failures,
        "failure_rate_pct": percent(failures, total),
        "failed_volume_inr": sum_money("volume"),
    }
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("rolled_up", *dimensions, *measures)
    )


def frequent_failing_receivers(transactions: DataFrame, one_in: int = 200) -> DataFrame:
    """Return receivers with at least 1 / ``one_in`` of the failed payments that have a receiver.

    Counts are exact: partial aggregation runs before the shuffle, so a sketch would save little.
    """
    counts = (
        transactions.filter(failed() & col("receiver_upi").isNotNull())
        .groupBy("receiver_upi")
        .agg(count("*").alias("failed_estimate"))
    )
    return counts.withColumn(
        "all_failed", counts.agg(F.sum("failed_estimate")).scalar()
    ).filter(col("failed_estimate") * one_in >= col("all_failed"))


def _sort_by_failure_rate(breakdown: DataFrame) -> DataFrame:
    return breakdown.orderBy(desc("failure_rate_pct"))


def _part_of_day(
    hour: Column, periods: dict[str, tuple[int, int]], default: str
) -> Column:
    return first_match(
        ((hour.between(*hours), name) for name, hours in periods.items()), default
    )
