"""Streaming jobs that process all available files in the data directory, then stop.

When rerun with the same ``output_dir``, a job processes only files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.cluster.scratch import new_scratch_path
from settlebook.schema import TRANSACTIONS
from settlebook.sources.inputs import stream_lines, stream_table
from settlebook.streaming.conflicts import ConflictAlerts
from settlebook.streaming.ingest import CleanIngest, CsvIngest
from settlebook.streaming.monitoring import DuplicateFlags, HourlyFailureRates
from settlebook.streaming.settlement import LiveReconciliation, SettlementTimeouts


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CSV files in ``transactions/`` and return one load record per file."""
    job = CsvIngest(spark, output_dir or new_scratch_path(spark, "csv-ingest"))
    return job.catch_up(stream_lines(spark, f"{data_dir}/{TRANSACTIONS.name}"))


def stream_clean_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and deduplicate the transaction feed, and return daily totals by outcome."""
    job = CleanIngest(spark, output_dir or new_scratch_path(spark, "clean-ingest"))
    return job.catch_up(stream_table(spark, data_dir, "raw_txns"))


def stream_duplicate_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag duplicate charges in the transaction stream."""
    job = DuplicateFlags(
        spark, output_dir or new_scratch_path(spark, "duplicate-flags")
    )
    return job.catch_up(stream_table(spark, data_dir, "gateway_txns"))


def stream_hourly_failure_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each bank's hourly failure rate from the transaction stream."""
    job = HourlyFailureRates(
        spark, output_dir or new_scratch_path(spark, "hourly-rates")
    )
    return job.catch_up(stream_table(spark, data_dir, "gateway_txns"))


def stream_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the streams, matching payments within an hour of their transaction."""
    job = LiveReconciliation(
        spark, output_dir or new_scratch_path(spark, "live-reconciliation")
    )
    return job.catch_up(*_read_input_streams(spark, data_dir))


def stream_status_conflict_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert once on each failed settlement of a successful transaction."""
    job = ConflictAlerts(
        spark, output_dir or new_scratch_path(spark, "conflict-alerts")
    )
    return job.catch_up(*_read_input_streams(spark, data_dir))


def stream_settlement_timeouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on each successful transaction that is not settled within a minute."""
    job = SettlementTimeouts(spark, output_dir or new_scratch_path(spark, "timeouts"))
    return job.catch_up(*_read_input_streams(spark, data_dir))


def _read_input_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, "gateway_txns"), stream_table(
        spark, data_dir, "payments"
    )
