"""Constraint checks and data quality audits for the raw feeds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from settlebook.cluster.scratch import new_scratch_path
from settlebook.operators import constraints, quality
from settlebook.plans.reporting import run_audit
from settlebook.schema import PAYMENTS, TRANSACTIONS, Table
from settlebook.sources.inputs import (
    known_transaction_ids,
    payment_feed,
    transaction_feed,
)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in both feeds."""
    return _check_both_feeds(spark, data_dir, constraints.check_primary_key)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed transactions with a null user ID, amount or creation time."""
    violations = constraints.check_not_null(
        transaction_feed(spark, data_dir), TRANSACTIONS
    )
    return violations.select("transaction_id", "received_at", "column_name")


def check_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows with an invalid status in both feeds."""
    return _check_both_feeds(spark, data_dir, constraints.check_domain)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed payments that reference a transaction in neither the log nor the feed."""
    payments = payment_feed(spark, data_dir).select(PAYMENTS.columns)
    known_ids = known_transaction_ids(spark, data_dir)
    return constraints.check_foreign_key(payments, known_ids, TRANSACTIONS.key)


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in both feeds that exceed their column's maximum length or numeric range."""
    return _check_both_feeds(spark, data_dir, constraints.check_type_bounds)


def raw_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the transaction feed."""
    return quality.raw_record_count(transaction_feed(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the feed's five key columns."""
    return quality.null_audit(transaction_feed(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows by raw status value."""
    return quality.status_distribution(transaction_feed(spark, data_dir))


def amount_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's non-positive amounts and compute the min, max and mean of all amounts."""
    return quality.amount_sanity(transaction_feed(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs in the feed."""
    return quality.duplicate_ids(transaction_feed(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with a non-null ID, a positive amount and a valid status."""
    return quality.clean_transactions(transaction_feed(spark, data_dir))


def clean_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean feed rows by status."""
    return quality.clean_status_distribution(transaction_feed(spark, data_dir))


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows retained and excluded by cleaning."""
    return quality.quality_summary(transaction_feed(spark, data_dir))


def audit_and_clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all feed audits, publish the clean view and return the quality summary."""
    return run_audit(
        transaction_feed(spark, data_dir),
        output_dir or new_scratch_path(spark, "audit"),
    )


def _check_both_feeds(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    return constraints.union_table_results(
        transactions=check(transaction_feed(spark, data_dir), TRANSACTIONS),
        payments=check(payment_feed(spark, data_dir), PAYMENTS),
    )
