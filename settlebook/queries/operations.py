"""Worklists and SLA metrics for the operations team."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from settlebook.cluster.scratch import new_scratch_path
from settlebook.operators import ledger, matching, service_levels, worklists
from settlebook.operators.records import inner_join_payments
from settlebook.plans.daily import rewrite_anomaly_day, write_anomaly_flags
from settlebook.plans.disputes import (
    find_likely_dispute_users,
    get_user_payment_history,
)
from settlebook.plans.load import store_tables
from settlebook.queries.period import AS_OF
from settlebook.schema import PAYMENTS, TRANSACTIONS
from settlebook.sources.inputs import read_transactions_and_payments
from settlebook.sources.warehouse import Warehouse


def daily_anomaly_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write anomalous transactions by day. If ``day`` is set, overwrite only that day."""
    output_path = output_dir or new_scratch_path(spark, "flags")
    if day is None:
        return write_anomaly_flags(
            *read_transactions_and_payments(spark, data_dir), output_path
        )
    return rewrite_anomaly_day(
        *read_transactions_and_payments(spark, data_dir), output_path, day
    )


def manual_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-priority cases for each bank."""
    return worklists.manual_review_queue(
        *read_transactions_and_payments(spark, data_dir)
    )


def net_settlement_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are under- or over-settled after netting their settlements."""
    return worklists.net_settlement_balance(
        *read_transactions_and_payments(spark, data_dir)
    )


def daily_settlement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's daily postings with its opening and closing unsettled balances."""
    return ledger.build_daily_settlement_ledger(
        *read_transactions_and_payments(spark, data_dir)
    )


def user_dispute_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    users: Sequence[str] | None = None,
) -> DataFrame:
    """Return all transactions and settlements for ``users``.

    Defaults to the users with the largest missing payments. Both tables are written to
    ``output_dir`` unless they already exist, so subsequent lookups are read-only. Use
    ``write_table_layout`` to refresh them.
    """
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "warehouse"))
    if not (warehouse.has(TRANSACTIONS) and warehouse.has(PAYMENTS)):
        store_tables(*read_transactions_and_payments(spark, data_dir), warehouse.folder)
    return get_user_payment_history(
        warehouse, find_likely_dispute_users(warehouse) if users is None else users
    )


def open_item_ageing(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate unsettled liabilities by bank and age band."""
    return worklists.open_item_ageing(
        *read_transactions_and_payments(spark, data_dir), as_of
    )


def mismatch_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amount mismatches and leakage by cause, such as rounding, fees and refunds."""
    return worklists.mismatch_cause_attribution(
        worklists.mismatch_causes(*read_transactions_and_payments(spark, data_dir))
    )


def match_unreferenced_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each settlement with a missing transaction ID to its most likely transaction."""
    return matching.match_unreferenced_payments(
        *read_transactions_and_payments(spark, data_dir)
    )


def bank_sla_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise failures, missing settlements and settlement times by bank and month."""
    return service_levels.bank_sla_scorecard(
        *read_transactions_and_payments(spark, data_dir)
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail settlement times per app, per bank and overall."""
    return service_levels.approx_delay_percentiles(
        inner_join_payments(*read_transactions_and_payments(spark, data_dir))
    )


def settlement_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows of consecutive hours in which most successful transactions went unsettled."""
    return service_levels.settlement_outage_windows(
        *read_transactions_and_payments(spark, data_dir)
    )
