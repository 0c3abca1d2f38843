"""Reconciliation of the transaction log with settlements: statuses, discrepancies and delays."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from settlebook.cluster.scratch import new_scratch_path
from settlebook.operators import audit_trail, feeds, reconcile
from settlebook.operators.records import (
    inner_join_payments,
    build_settlement_records,
    get_unpaid_transactions,
)
from settlebook.plans.daily import read_history, write_history, write_mart
from settlebook.plans.end_to_end import run_all
from settlebook.plans.incremental import IncrementalReconciliation
from settlebook.plans.reporting import run_reconciliation
from settlebook.queries.period import AS_OF, RUN_CUTOFFS
from settlebook.sources.inputs import (
    read_transactions_and_payments,
    payment_feed,
    transaction_feed,
)


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master report, classifying every transaction against each of its settlements."""
    return reconcile.reconciliation_report(
        build_settlement_records(*read_transactions_and_payments(spark, data_dir))
    )


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count, total amount and share for each reconciliation status."""
    return reconcile.reconciliation_summary(
        build_settlement_records(*read_transactions_and_payments(spark, data_dir))
    )


def reconciliation_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compact version of the master report, without the pending rule."""
    return reconcile.build_compact_reconciliation(
        build_settlement_records(*read_transactions_and_payments(spark, data_dir))
    )


def missing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions that were never settled."""
    return reconcile.missing_payments(
        get_unpaid_transactions(*read_transactions_and_payments(spark, data_dir))
    )


def missing_payment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful transactions that were never settled."""
    return reconcile.missing_payment_count(
        get_unpaid_transactions(*read_transactions_and_payments(spark, data_dir))
    )


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlements whose amount differs from the transaction amount."""
    return reconcile.amount_mismatches(
        inner_join_payments(*read_transactions_and_payments(spark, data_dir))
    )


def mismatch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of amount mismatches and their total variance."""
    return reconcile.mismatch_totals(
        inner_join_payments(*read_transactions_and_payments(spark, data_dir))
    )


def status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed settlements for transactions logged as successful."""
    return reconcile.status_conflicts(
        inner_join_payments(*read_transactions_and_payments(spark, data_dir))
    )


def processing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and classify the delay between each transaction and each of its settlements."""
    return reconcile.processing_delays(
        inner_join_payments(*read_transactions_and_payments(spark, data_dir))
    )


def processing_time_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean settlement time for each payment app."""
    return reconcile.processing_time_by_app(
        inner_join_payments(*read_transactions_and_payments(spark, data_dir))
    )


def late_settlement_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reconciliation statuses before and after the feed's late-arriving settlements."""
    return feeds.late_settlement_restatement(
        *read_transactions_and_payments(spark, data_dir), payment_feed(spark, data_dir)
    )


def two_way_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two feeds in both directions, including payments with no transaction."""
    raw_feeds = transaction_feed(spark, data_dir), payment_feed(spark, data_dir)
    return feeds.reconcile_feeds_two_way(*raw_feeds)


def reconciliation_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    known_at: datetime | None = None,
) -> DataFrame:
    """Write each transaction's reconciliation status history from feed records and corrections.

    If ``known_at`` is set, return only the statuses as of that time, reusing any stored history.
    """
    output_path = output_dir or new_scratch_path(spark, "history")
    history = None if known_at is None else read_history(spark, output_path)
    if history is None:
        raw_feeds = transaction_feed(spark, data_dir), payment_feed(spark, data_dir)
        history = write_history(*raw_feeds, output_path)
    return history if known_at is None else audit_trail.known_at(history, known_at)


def daily_reconciliation_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard data mart, aggregated by day, app, bank and reconciliation status."""
    return write_mart(
        *read_transactions_and_payments(spark, data_dir),
        output_dir or new_scratch_path(spark, "mart"),
    )


def reconciliation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reconciliation reports and return the summary by reconciliation status."""
    output_path = output_dir or new_scratch_path(spark, "reconciliation")
    return run_reconciliation(
        *read_transactions_and_payments(spark, data_dir), output_path
    )


def csv_to_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the full pipeline from CSV exports to reports, resuming any interrupted run."""
    return run_all(
        spark, data_dir, output_dir or new_scratch_path(spark, "reports"), as_of
    )


def incremental_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = RUN_CUTOFFS,
) -> DataFrame:
    """Update a stored reconciliation up to each cutoff and return each run's totals by status."""
    reconciliation = IncrementalReconciliation(
        spark, output_dir or new_scratch_path(spark, "incremental")
    )
    totals = []
    for run_no, cutoff in enumerate(cutoffs, 1):
        reconciliation.run(*read_transactions_and_payments(spark, data_dir), cutoff)
        totals.append(
            reconciliation.totals(cutoff).select(lit(run_no).alias("run_no"), "*")
        )
    return reduce(DataFrame.unionByName, totals)
