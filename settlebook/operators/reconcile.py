"""Reconciliation reports comparing transactions with payments.

The reports take pre-joined DataFrames so that a job can join once and reuse the result:
``records`` comes from ``build_settlement_records``, and its matched and unmatched subsets are
``matched`` from ``inner_join_payments`` and ``unpaid`` from ``get_unpaid_transactions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    to_date,
)

from settlebook.functions import rules
from settlebook.functions.numbers import exact_mean, sum_money, zero_if_null, percent
from settlebook.functions.times import interval_to_seconds
from settlebook.scaling.ordering import spread_sort


def reconciliation_report(records: DataFrame) -> DataFrame:
    """Return all records with variance and reconciliation status, sorted by status and time."""
    return records.select(
        "transaction_id",
        "user_id",
        col("amount").alias("txn_amount"),
        "processed_amount",
        rules.variance().alias("variance"),
        col("status").alias("txn_status"),
        "payment_status",
        "upi_app",
        "bank",
        "city",
        "created_at",
        "processed_at",
        rules.reconciliation_status(rules.REPORT_LABELS),
    ).transform(
        spread_sort,
        "reconciliation_status",
        asc_nulls_last("created_at"),
        keep_input=False,
    )


def build_compact_reconciliation(records: DataFrame) -> DataFrame:
    """Build the compact, unsorted reconciliation report.

    The pending rule is not applied, so an unpaid PENDING transaction is classified as valid.
    """
    return records.select(
        "transaction_id",
        "user_id",
        col("amount").alias("txn_amount"),
        "processed_amount",
        col("status").alias("txn_status"),
        "payment_status",
        rules.reconciliation_status(rules.COMPACT_LABELS),
    )


def aggregate_by_class(classified: DataFrame) -> DataFrame:
    """Count records and sum transaction amounts per reconciliation status.

    A transaction with two payments is counted twice.
    """
    return classified.groupBy("reconciliation_status").agg(
        count("*").alias("record_count"), sum_money("amount").alias("total_amount_inr")
    )


def reconciliation_summary(records: DataFrame) -> DataFrame:
    """Return totals and percentage of records per reconciliation status, by descending count."""
    total_records = F.sum("record_count").over(Window.partitionBy())
    return (
        aggregate_by_class(records.select("amount", rules.reconciliation_status()))
        .withColumn("pct_of_total", percent(col("record_count"), total_records))
        .orderBy(desc("record_count"))
    )


def missing_payments(unpaid: DataFrame) -> DataFrame:
    """Return successful transactions with no payment record, sorted by descending amount."""
    return (
        unpaid.filter(rules.succeeded())
        .select(
            "transaction_id",
            "user_id",
            "amount",
            col("status").alias("txn_status"),
            "upi_app",
            "bank",
            "created_at",
            lit(rules.MISSING_PAYMENT).alias("issue_type"),
        )
        .transform(spread_sort, desc_nulls_first("amount"))
    )


def missing_payment_count(unpaid: DataFrame) -> DataFrame:
    """Count the transactions reported by ``missing_payments``."""
    return unpaid.filter(rules.succeeded()).agg(
        count("*").alias("missing_payment_count")
    )


def amount_mismatches(matched: DataFrame) -> DataFrame:
    """Return payments that differ from the transaction amount, by descending absolute variance.

    Payments are compared individually, so each partial payment of a split settlement is listed.
    """
    return (
        matched.filter(rules.amounts_differ())
        .select(
            "transaction_id",
            "user_id",
            col("amount").alias("transaction_amount"),
            "processed_amount",
            rules.variance().alias("variance"),
            col("status").alias("txn_status"),
            "payment_status",
            "upi_app",
            "bank",
            "created_at",
        )
        .transform(spread_sort, F.abs("variance").desc())
    )


def mismatch_totals(matched: DataFrame) -> DataFrame:
    """Count amount mismatches and sum their absolute variances."""
    return matched.filter(rules.amounts_differ()).agg(
        count("*").alias("mismatch_count"),
        sum_money(F.abs(rules.variance())).alias("total_variance_inr"),
    )


def status_conflicts(matched: DataFrame) -> DataFrame:
    """Return failed payments of successful transactions, sorted by descending amount.

    Conflicts are reported whether or not the amounts match.
    """
    return (
        matched.filter(rules.statuses_conflict())
        .select(
            "transaction_id",
            "user_id",
            "amount",
            col("status").alias("txn_status"),
            "payment_status",
            "upi_app",
            "bank",
            "created_at",
            "processed_at",
            lit(rules.CONFLICT_ALERT).alias("alert_level"),
        )
        .transform(spread_sort, desc_nulls_first("amount"))
    )


def processing_delays(
    matched: DataFrame,
    moderate_s: float = rules.MODERATE_DELAY_S,
    high_s: float = rules.HIGH_DELAY_S,
) -> DataFrame:
    """Return each payment's processing time and delay category, descending with nulls first."""
    return matched.select(
        "transaction_id",
        "user_id",
        "amount",
        "created_at",
        "processed_at",
        interval_to_seconds(rules.settlement_interval())
        .cast("decimal(18,2)")
        .alias("processing_seconds"),
        rules.delay_category(moderate_s, high_s).alias("delay_category"),
        "upi_app",
        "bank",
    ).transform(spread_sort, desc_nulls_first("processing_seconds"))


def processing_time_by_app(matched: DataFrame) -> DataFrame:
    """Return the mean processing time per app, slowest first.

    Payments with a null processing time are included in the count but not in the mean.
    """
    return (
        matched.groupBy("upi_app")
        .agg(
            exact_mean(interval_to_seconds(rules.settlement_interval()), 18, 2).alias(
                "avg_processing_sec"
            ),
            count("*").alias("payment_count"),
        )
        .orderBy(desc_nulls_first("avg_processing_sec"))
    )


def build_daily_mart(records: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by date, app, bank and reconciliation status for dashboards."""
    group_cols = ["txn_date", "upi_app", "bank", "reconciliation_status"]
    # The join output is already partitioned by transaction, so this needs no extra shuffle.
    per_transaction = (
        records.select("*", rules.reconciliation_status())
        .withColumn("txn_date", to_date("created_at"))
        .groupBy("transaction_id", *group_cols)
        .agg(
            count("*").alias("records"),
            F.sum("amount").alias("charged"),
            F.sum("processed_amount").alias("processed"),
        )
    )
    charged = zero_if_null("charged")
    processed = zero_if_null("processed")
    return per_transaction.groupBy(group_cols).agg(
        F.sum("records").alias("record_count"),
        count("*").alias("txn_count"),
        sum_money(charged).alias("txn_amount_inr"),
        sum_money(processed).alias("processed_amount_inr"),
        sum_money(charged - processed).alias("variance_inr"),
    )
