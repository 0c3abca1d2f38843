"""User retention by cohort, defined by the month of the first transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    explode,
    transform,
)

from settlebook.functions.numbers import percent
from settlebook.functions.times import month_start, calendar_months_between
from settlebook.schema import TIME


def collect_active_months(transactions: DataFrame) -> DataFrame:
    """Return each user's active ``months`` and the earliest of them as ``cohort``.

    Transactions of any status count. The set is partially aggregated before the shuffle and bounded
    by the number of months, so high-volume users do not cause skew.
    """
    return (
        transactions.groupBy("user_id")
        .agg(collect_set(month_start(col("created_at"))).alias("months"))
        .withColumn("cohort", array_min("months"))
    )


def cohort_retention(transactions: DataFrame, wrap_months: bool = True) -> DataFrame:
    """Count distinct active users per cohort and month offset.

    With ``wrap_months``, the offset is taken modulo 12, so month 13 merges with month 1.
    """
    return _count_active_users(transactions, wrap_months).orderBy(
        "cohort_month", "months_since_first"
    )


def compute_retention_curves(transactions: DataFrame) -> DataFrame:
    """Compute the percentage of each cohort active per month offset, without wrapping at 12."""
    # Every user is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return _count_active_users(transactions, wrap_months=False).select(
        "cohort_month",
        "months_since_first",
        cohort_size.alias("cohort_size"),
        "active_users",
        percent(col("active_users"), cohort_size).alias("retention_pct"),
    )


def _count_active_users(transactions: DataFrame, wrap_months: bool) -> DataFrame:
    def month_offset(month: Column) -> Column:
        months = calendar_months_between(col("cohort"), month)
        return months % 12 if wrap_months else months

    offsets = array_distinct(transform("months", month_offset))
    return (
        collect_active_months(transactions.filter(col("user_id").isNotNull()))
        .select(
            col("cohort").cast(TIME).alias("cohort_month"),
            explode(offsets).alias("months_since_first"),
        )
        .groupBy("cohort_month", "months_since_first")
        .agg(count("*").alias("active_users"))
    )
