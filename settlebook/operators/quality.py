"""Data quality checks and cleaning for raw transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct

from settlebook.functions.numbers import exact_mean
from settlebook.functions.rules import first_match
from settlebook.scaling.ordering import spread_sort
from settlebook.schema import STATUSES, TIME, TRANSACTIONS

KEY_COLUMNS = ("transaction_id", "user_id", "amount", "status", "created_at")


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a clean row must satisfy, keyed by exclusion reason."""
    return {
        "null_id": col("transaction_id").isNotNull(),
        "bad_amount": col("amount") > 0,
        "bad_status": col("status").isin(*STATUSES),
    }


def is_clean() -> Column:
    """Return whether a row has an id, a positive amount and an exact match in ``STATUSES``."""
    has_id, has_valid_amount, has_valid_status = _validation_rules().values()
    return has_id & has_valid_amount & has_valid_status


def exclusion_reason() -> Column:
    """Return the name of the first validation rule a row fails, or null for a clean row."""
    return first_match(
        (~rule.eqNullSafe(True), reason) for reason, rule in _validation_rules().items()
    )


def raw_record_count(raw: DataFrame) -> DataFrame:
    return raw.agg(count("*").alias("total_raw_records"))


def null_audit(raw: DataFrame, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Return one row with the null count for each column."""
    return raw.agg(
        *[count_if(col(name).isNull()).alias(f"null_{name}") for name in columns]
    )


def status_distribution(raw: DataFrame) -> DataFrame:
    """Count rows per raw status value, most frequent first, to help spot misspellings."""
    return raw.groupBy("status").count().orderBy(desc("count"))


def amount_sanity(raw: DataFrame) -> DataFrame:
    """Count non-positive amounts and compute the min, max and mean of all amounts."""
    return raw.agg(
        count_if(col("amount") <= 0).alias("invalid_amounts"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        exact_mean("amount", 17, 2).alias("avg_amount"),
    )


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate transaction ids, most frequent first. Null ids form one group."""
    return (
        raw.groupBy("transaction_id")
        .agg(count("*").alias("dup_count"))
        .filter(col("dup_count") > 1)
        .transform(spread_sort, desc("dup_count"))
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Keep clean rows and round amounts to 2 decimals. Nothing is repaired or deduplicated."""
    conversions = {
        "amount": F.round("amount", 2),
        "created_at": col("created_at").cast(TIME),
    }
    return raw.filter(is_clean()).select(TRANSACTIONS.columns).withColumns(conversions)


def clean_status_distribution(raw: DataFrame) -> DataFrame:
    """Count clean rows per status."""
    return clean_transactions(raw).groupBy("status").count()


def quality_summary(raw: DataFrame) -> DataFrame:
    """Summarize exclusions in one scan. The two reported causes may overlap and are not exhaustive."""
    total = count("*")
    clean_count = count_if(is_clean())
    return raw.agg(
        total.alias("total_raw"),
        clean_count.alias("total_clean"),
        (total - clean_count).alias("records_excluded"),
        count_if(col("amount") <= 0).alias("zero_neg_amounts"),
        count_if(col("status").isNull()).alias("null_statuses"),
    )


def get_latest_records(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_cols`` (nulls sort lowest).

    The remaining columns break ties, so the result is deterministic across task retries. Partial
    aggregation runs before the shuffle, which keeps heavily duplicated keys cheap.
    """
    tiebreakers = [
        name for name in df.columns if name != key and name not in order_cols
    ]
    return (
        df.groupBy(key)
        .agg(F.max(struct(*order_cols, *tiebreakers)).alias("latest"))
        .select(key, "latest.*")
        .select(df.columns)
    )
