"""Read and write the tables that the operations team and dashboards query by date."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from settlebook.cluster.files import exists
from settlebook.cluster.scratch import ScratchDir
from settlebook.functions.rules import DUPLICATE_WINDOW_S
from settlebook.functions.times import local_time_literal, month_start
from settlebook.operators.audit_trail import reconciliation_history
from settlebook.operators.reconcile import build_daily_mart
from settlebook.operators.records import build_settlement_records
from settlebook.operators.worklists import anomaly_flags
from settlebook.scaling.lookup import bloom_prefilter
from settlebook.scaling.skew import get_shuffle_partitions
from settlebook.sources.reports import read_report, replace_table

FLAGS_TABLE = "anomaly_flags"
MART_TABLE = "reconciliation_mart"
HISTORY_TABLE = "reconciliation_history"


def write_anomaly_flags(
    transactions: DataFrame, payments: DataFrame, output_dir: str
) -> DataFrame:
    """Rebuild and return the anomaly flags table, partitioned by date."""
    with ScratchDir(transactions.sparkSession) as scratch:
        flags = scratch.spill(anomaly_flags(transactions, payments))
        # Range partitioning gives each task a few days or part of a high-volume day, which
        # produces a small number of evenly sized files.
        repartitioned = flags.repartitionByRange(
            get_shuffle_partitions(flags), "txn_date", "transaction_id"
        )
        return replace_table(
            repartitioned, output_dir, FLAGS_TABLE, partition_by=["txn_date"]
        )


def rewrite_anomaly_day(
    transactions: DataFrame, payments: DataFrame, output_dir: str, day: date
) -> DataFrame:
    """Overwrite and return one date partition of the flags table, even if the result is empty."""
    start = datetime.combine(day, time.min)
    created_at = col("created_at")
    # Look back into the previous day to detect duplicate charges that span midnight.
    txns_in_range = transactions.filter(
        (
            created_at
            >= local_time_literal(start - timedelta(seconds=DUPLICATE_WINDOW_S))
        )
        & (created_at < local_time_literal(start + timedelta(days=1)))
    )
    candidate_payments = bloom_prefilter(payments, txns_in_range, ["transaction_id"])
    flags = anomaly_flags(txns_in_range, candidate_payments).filter(
        col("txn_date") == day
    )
    stored = replace_table(
        flags.drop("txn_date"), f"{output_dir}/{FLAGS_TABLE}", f"txn_date={day}"
    )
    return stored.withColumn("txn_date", lit(day)).select(flags.columns)


def write_mart(
    transactions: DataFrame, payments: DataFrame, output_dir: str
) -> DataFrame:
    """Rebuild and return the daily mart, partitioned by month to avoid small partitions."""
    mart = (
        build_daily_mart(build_settlement_records(transactions, payments))
        .withColumn("month_start", month_start(col("txn_date")))
        .hint("rebalance", "month_start")
        .sortWithinPartitions("month_start", "txn_date")
    )
    return replace_table(
        mart, output_dir, MART_TABLE, partition_by=["month_start"]
    ).drop("month_start")


def read_mart(
    spark: SparkSession, output_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the daily mart for an inclusive date range, pruning partitions by month."""
    return (
        read_report(spark, output_dir, MART_TABLE)
        .filter(col("month_start").between(start_date.replace(day=1), end_date))
        .filter(col("txn_date").between(start_date, end_date))
        .drop("month_start")
    )


def write_history(
    transaction_feed: DataFrame, payment_feed: DataFrame, output_dir: str
) -> DataFrame:
    """Rebuild and return the table of each transaction's reconciliation status history."""
    history = reconciliation_history(transaction_feed, payment_feed)
    # Sort each file by time so that point-in-time queries can skip later row groups.
    return replace_table(
        history.sortWithinPartitions("valid_from"), output_dir, HISTORY_TABLE
    )


def read_history(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Read the table written by ``write_history``, or return None if it does not exist."""
    table_exists = exists(spark, f"{output_dir}/{HISTORY_TABLE}")
    return read_report(spark, output_dir, HISTORY_TABLE) if table_exists else None
