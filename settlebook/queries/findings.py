"""Summary metrics for management reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.operators import findings
from settlebook.operators.records import (
    inner_join_payments,
    build_settlement_records,
    get_unpaid_transactions,
)
from settlebook.sources.inputs import read_transactions_and_payments, transactions


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the transaction log."""
    return findings.dataset_overview(transactions(spark, data_dir))


def failed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of failed transactions."""
    return findings.failed_volume(transactions(spark, data_dir))


def missing_payment_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of successful transactions that were never settled."""
    return findings.missing_payment_exposure(
        get_unpaid_transactions(*read_transactions_and_payments(spark, data_dir))
    )


def processing_time_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average and maximum settlement time."""
    return findings.processing_time_overall(
        inner_join_payments(*read_transactions_and_payments(spark, data_dir))
    )


def anomaly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of valid and anomalous records."""
    return findings.anomaly_share(
        build_settlement_records(*read_transactions_and_payments(spark, data_dir))
    )


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue count and financial exposure by issue type."""
    return findings.exposure_summary(*read_transactions_and_payments(spark, data_dir))


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all summary metrics in a single row."""
    return findings.findings_report(*read_transactions_and_payments(spark, data_dir))
