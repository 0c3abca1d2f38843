"""Transaction volume and failure trends over time.

The unpartitioned windows here process one row per day or month, regardless of input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    sqrt,
    to_date,
    try_multiply,
    unix_date,
    when,
    xxhash64,
)

from settlebook.functions.numbers import sum_money, percent, decimal_divide
from settlebook.functions.rules import failed, succeeded
from settlebook.functions.times import month_start
from settlebook.operators.cohorts import collect_active_months
from settlebook.operators.failures import aggregate_failures

# Decimal scale of the daily rates used to compute a rolling mean.
_RATE_SCALE = 12


def _txn_date() -> Column:
    return to_date("created_at").alias("txn_date")


def _date_window() -> WindowSpec:
    return Window.orderBy(asc_nulls_last("txn_date"))


def daily_trend(transactions: DataFrame, window_size: int = 7) -> DataFrame:
    """Return daily counts and successful volume, with a rolling mean and day-over-day change.

    Dates without transactions have no row and are skipped by both the mean and the change.
    """
    rolling_window = _date_window().rowsBetween(1 - window_size, 0)
    rolling_mean = decimal_divide(
        F.sum("total").over(rolling_window), count("*").over(rolling_window), 20, 1
    )
    prev_day_total = lag("total").over(_date_window())
    daily_stats = aggregate_failures(
        transactions,
        _txn_date(),
        successful=count_if(succeeded()),
        successful_volume_inr=sum_money("amount", succeeded()),
    )
    return daily_stats.select(
        "txn_date",
        col("total").alias("total_txns"),
        "successful",
        "failed",
        "successful_volume_inr",
        rolling_mean.alias(f"rolling_{window_size}d_avg_txns"),
        prev_day_total.alias("prev_day_txns"),
        (col("total") - prev_day_total).alias("day_over_day_change"),
    ).orderBy(asc_nulls_last("txn_date"))


def rolling_failure_rate(transactions: DataFrame, window_size: int = 7) -> DataFrame:
    """Return the daily failure rate and its rolling mean, unweighted by transaction count."""
    rolling_window = _date_window().rowsBetween(1 - window_size, 0)
    precise_rate = percent(col("failed"), col("total"), _RATE_SCALE)
    rolling_mean = decimal_divide(
        F.sum(precise_rate).over(rolling_window), count("*").over(rolling_window), 5, 2
    )
    return (
        aggregate_failures(transactions, _txn_date())
        .withColumnRenamed("failure_rate_pct", "daily_fail_pct")
        .withColumn(f"rolling_{window_size}d_fail_rate", rolling_mean)
        .orderBy(asc_nulls_last("txn_date"))
    )


def monthly_trend(transactions: DataFrame) -> DataFrame:
    """Return monthly transaction count, failure rate, successful volume, active and new users."""
    monthly_stats = aggregate_failures(
        transactions,
        month_start(col("created_at")).alias("month_start"),
        successful_volume_inr=sum_money("amount", succeeded()),
    )
    user_counts = (
        collect_active_months(transactions)
        .select("cohort", explode("months").alias("month_start"))
        .groupBy("month_start")
        .agg(
            count("*").alias("active_users"),
            count_if(col("month_start") == col("cohort")).alias("new_users"),
        )
    )
    change = col("total") - lag("total").over(Window.orderBy("month_start"))
    return (
        monthly_stats.join(user_counts, "month_start")
        .withColumn("month_over_month_change", change)
        .withColumnRenamed("total", "total_txns")
        .drop("failed")
        .orderBy("month_start")
    )


def failure_spike_days(
    transactions: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Find days when a bank's failure rate spikes.

    A spike is at least ``z_threshold`` standard deviations above the bank's trailing baseline.
    """
    baseline_window = (
        Window.partitionBy("bank")
        .orderBy(unix_date("txn_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count_type = "decimal(18,0)"
    daily_stats = aggregate_failures(transactions, "bank", _txn_date()).withColumns(
        {
            f"base_{name}": F.sum(name).over(baseline_window).cast(count_type)
            for name in ("total", "failed")
        }
    )
    # z = excess / sqrt(variance), with both scaled to integers so the threshold check is exact.
    base_total = col("base_total")
    base_failed = col("base_failed")
    excess = col("failed") * base_total - col("total") * base_failed
    variance = col("total") * base_failed * (base_total - base_failed)
    # A square that overflows 38 digits of precision always exceeds the threshold.
    is_spike = coalesce(
        try_multiply(excess, excess) >= variance * z_threshold**2, lit(True)
    )
    return daily_stats.filter((variance > 0) & (excess > 0) & is_spike).select(
        "bank",
        "txn_date",
        "total",
        "failed",
        (base_failed.cast("double") / base_total).alias("baseline_rate"),
        (excess.cast("double") / sqrt(variance)).alias("z_score"),
    )


def approx_active_users(
    transactions: DataFrame, window_days: int = 30, precision: int = 13
) -> DataFrame:
    """Estimate daily active users, plus rolling counts of active users and users with a failure.

    Each day uses HyperLogLog sketches of ``2 ** precision`` buckets (1.2% standard error at 13).
    Rolling counts merge the daily sketches, so user ids are never shuffled.
    """
    # Hash the id first because the sketch ignores empty strings.
    user_hash = xxhash64("user_id")
    rolling_window = Window.orderBy(unix_date("txn_date")).rangeBetween(
        1 - window_days, 0
    )

    def estimate_rolling_count(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col).over(rolling_window))

    sketches = transactions.groupBy(_txn_date()).agg(
        count("*").alias("total_txns"),
        hll_sketch_agg(user_hash, precision).alias("users"),
        hll_sketch_agg(when(failed(), user_hash), precision).alias("failed_users"),
    )
    return sketches.select(
        "txn_date",
        "total_txns",
        hll_sketch_estimate("users").alias("daily_users"),
        estimate_rolling_count("users").alias(f"users_{window_days}d"),
        estimate_rolling_count("failed_users").alias(f"failed_users_{window_days}d"),
    )
