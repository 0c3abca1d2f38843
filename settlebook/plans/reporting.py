"""Audit, reconciliation and failure analysis jobs. Each overwrites its report tables in a folder."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from settlebook.cluster.scratch import ScratchDir
from settlebook.functions.numbers import zero_if_null
from settlebook.operators import (
    cohorts,
    duplicates,
    failures,
    quality,
    reconcile,
    trends,
    users,
)
from settlebook.operators.constraints import union_table_results
from settlebook.operators.records import inner_join_payments, build_settlement_records
from settlebook.sources.reports import replace_table, write_reports

CLEAN_VIEW = "v_clean_transactions"

# SQL expression summed over each analysis report to compute its control total.
_CONTROL_TERMS = {
    "rfm_segments": "user_count",
    "status_conflicts": "1",
    "cohort_retention": "active_users",
    "failure_rate_by_hour": "total_transactions",
    "failure_rate_by_weekday": "total",
    "failure_by_amount_band": "total_txns",
    "failure_rate_by_city": "total",
    "failure_rate_by_category": "total_txns",
    "daily_trend": "total_txns",
    "rolling_failure_rate": "total",
}


def publish_clean_view(raw: DataFrame, view_name: str = CLEAN_VIEW) -> None:
    """Register the clean rows as a temporary view, without copying or modifying ``raw``."""
    quality.clean_transactions(raw).createOrReplaceTempView(view_name)


def run_audit(raw: DataFrame, folder: str, view_name: str = CLEAN_VIEW) -> DataFrame:
    """Write the data quality audits, publish the clean view and return the quality summary."""
    publish_clean_view(raw, view_name)
    report_builders = {
        "null_audit": lambda: quality.null_audit(raw),
        "status_distribution": lambda: quality.status_distribution(raw),
        "amount_sanity": lambda: quality.amount_sanity(raw),
        "duplicate_ids": lambda: quality.duplicate_ids(raw),
        "duplicate_pairs": lambda: duplicates.duplicate_pairs(raw),
        "clean_status_distribution": lambda: quality.clean_status_distribution(raw),
        "quality_summary": lambda: quality.quality_summary(raw),
    }
    return write_reports(raw.sparkSession, folder, report_builders)["quality_summary"]


def run_reconciliation(
    transactions: DataFrame, payments: DataFrame, folder: str
) -> DataFrame:
    """Write all fourteen reconciliation reports from one join; return the summary by class."""
    report_txns = transactions.select(*quality.KEY_COLUMNS, "upi_app", "bank", "city")
    spark = transactions.sparkSession
    with ScratchDir(spark) as scratch:
        records = scratch.spill(
            build_settlement_records(report_txns, payments.drop("payment_id"))
        )
        reports = write_reports(
            spark, folder, _reconciliation_report_builders(transactions, records)
        )
    duplicate_count = reports["suspected_duplicates"].agg(
        count("*").alias("suspected_duplicates")
    )
    replace_table(duplicate_count, folder, "suspected_duplicate_count")
    return reports["reconciliation_summary"].orderBy(desc("record_count"))


def _reconciliation_report_builders(
    transactions: DataFrame, records: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    matched = records.filter("has_payment")
    unpaid = records.filter("NOT has_payment")
    return {
        "reconciliation_report": lambda: reconcile.reconciliation_report(records),
        "suspected_duplicates": lambda: duplicates.suspected_duplicates(transactions),
        "processing_delays": lambda: reconcile.processing_delays(matched),
        "amount_mismatches": lambda: reconcile.amount_mismatches(matched),
        "missing_payments": lambda: reconcile.missing_payments(unpaid),
        "missing_payment_count": lambda: reconcile.missing_payment_count(unpaid),
        "failed_transactions": lambda: failures.failed_transactions(transactions),
        "reconciliation_summary": lambda: reconcile.reconciliation_summary(records),
        "mismatch_totals": lambda: reconcile.mismatch_totals(matched),
        "processing_time_by_app": lambda: reconcile.processing_time_by_app(matched),
        "failure_rate_overall": lambda: failures.failure_rate_overall(transactions),
        "failure_rate_by_app": lambda: failures.failure_rate_by_app(transactions),
        "failure_rate_by_bank": lambda: failures.failure_rate_by_bank(transactions),
    }


def run_failure_analysis(
    transactions: DataFrame,
    payments: DataFrame,
    folder: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the ten failure, trend and user reports, measuring user recency at ``as_of``.

    Returns the row count and control total of each written report. The control total is the number
    of transactions, users or conflicts that the report covers.
    """
    matched = inner_join_payments(transactions, payments)
    report_builders = {
        "rfm_segments": lambda: users.rfm_segments(transactions, as_of),
        "status_conflicts": lambda: reconcile.status_conflicts(matched),
        "cohort_retention": lambda: cohorts.cohort_retention(transactions),
        "failure_rate_by_hour": lambda: failures.failure_rate_by_hour(transactions),
        "failure_rate_by_weekday": lambda: failures.failure_rate_by_weekday(
            transactions
        ),
        "failure_by_amount_band": lambda: failures.failure_by_amount_band(transactions),
        "failure_rate_by_city": lambda: failures.failure_rate_by_city(transactions),
        "failure_rate_by_category": lambda: failures.failure_rate_by_category(
            transactions
        ),
        "daily_trend": lambda: trends.daily_trend(transactions),
        "rolling_failure_rate": lambda: trends.rolling_failure_rate(transactions),
    }
    totals = {
        name: report.agg(
            count("*").alias("row_count"),
            zero_if_null(F.sum(expr(_CONTROL_TERMS[name]))).alias("control_total"),
        )
        for name, report in write_reports(
            transactions.sparkSession, folder, report_builders
        ).items()
    }
    return union_table_results(**totals).withColumnRenamed("tbl", "report")
