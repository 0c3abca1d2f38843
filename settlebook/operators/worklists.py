"""Worklists for the operations team: unsettled items, review priorities and mismatch causes."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    desc,
    greatest,
    row_number,
    to_date,
    when,
)

from settlebook.functions import rules
from settlebook.functions.numbers import MONEY_TYPE, sum_money, zero_if_null, percent
from settlebook.functions.times import (
    interval_literal,
    interval_to_days,
    local_time_literal,
)
from settlebook.operators.duplicates import is_repeat, with_adjacent_charges
from settlebook.operators.records import (
    JOIN_KEY,
    inner_join_payments,
    get_unpaid_transactions,
    with_payment_aggregates,
)

# Inclusive upper bound of each age band, in days; older items fall into '91+'.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}


def _with_payment_bounds(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the per-transaction aggregates needed to detect mismatched, failed or late payments."""
    return with_payment_aggregates(
        transactions,
        payments,
        least_paid=F.min("processed_amount"),
        most_paid=F.max("processed_amount"),
        any_failed=bool_or(rules.payment_failed()),
        processed_at=F.max("processed_at"),
    )


def _max_amount_difference() -> Column:
    return greatest(col("amount") - col("least_paid"), col("most_paid") - col("amount"))


def _has_status_conflict() -> Column:
    return rules.succeeded() & col("any_failed")


def anomaly_flags(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return transactions with at least one anomaly flag.

    Unlike reconciliation statuses, the five flags are evaluated independently.
    """
    charges = with_adjacent_charges(transactions, rules.DUPLICATE_WINDOW_S, "status")
    flags = {
        "missing_payment": rules.payment_missing(),
        "amount_mismatch": _max_amount_difference() > 0,
        "status_conflict": _has_status_conflict(),
        "high_delay": rules.settlement_interval()
        > interval_literal(rules.HIGH_DELAY_S),
        "suspected_duplicate": is_repeat(),
    }
    return (
        _with_payment_bounds(charges, payments)
        .select(
            "transaction_id",
            to_date("created_at").alias("txn_date"),
            "user_id",
            "amount",
            *[flag.eqNullSafe(True).alias(name) for name, flag in flags.items()],
        )
        .filter(greatest(*flags))
    )


def manual_review_queue(
    transactions: DataFrame, payments: DataFrame, cases_per_bank: int = 100
) -> DataFrame:
    """Return each bank's top cases: status conflicts first, then by descending amount at risk.

    Spark also applies the rank limit before the shuffle, so a large bank does not cause task skew.
    """
    issue = rules.first_match(
        [
            (_has_status_conflict(), rules.STATUS_CONFLICT),
            (rules.payment_missing(), rules.MISSING_PAYMENT),
            (_max_amount_difference() > 0, rules.AMOUNT_MISMATCH),
        ]
    )
    is_mismatch = col("issue") == rules.AMOUNT_MISMATCH
    amount_at_risk = when(is_mismatch, _max_amount_difference()).otherwise(
        col("amount")
    )
    priority_window = Window.partitionBy("bank").orderBy(
        desc(col("issue") == rules.STATUS_CONFLICT),
        desc("at_risk_inr"),
        "created_at",
        "transaction_id",
    )
    return (
        _with_payment_bounds(transactions, payments)
        .withColumn("issue", issue)
        .filter(col("issue").isNotNull())
        .withColumn("at_risk_inr", amount_at_risk)
        .withColumn("queue_rank", row_number().over(priority_window))
        .filter(col("queue_rank") <= cases_per_bank)
        .select("bank", "queue_rank", "transaction_id", "issue", "at_risk_inr")
    )


def net_settlement_balance(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return transactions whose successful payments do not sum to the amount due.

    Only successful transactions have an amount due. Complete split payments net to zero, while
    duplicate settlements and settlements of failed transactions are reported.
    """
    settlement_totals = with_payment_aggregates(
        transactions,
        payments.filter(rules.payment_succeeded()),
        settlements=count("*"),
        settled=sum_money("processed_amount"),
    )
    due = when(rules.succeeded(), col("amount")).otherwise(0)
    settled = zero_if_null("settled")
    return settlement_totals.filter(due != settled).select(
        "transaction_id",
        col("status").alias("txn_status"),
        due.alias("due_inr"),
        zero_if_null("settlements").alias("settlement_count"),
        settled.alias("settled_inr"),
        (due - settled).cast(MONEY_TYPE).alias("balance_inr"),
        when(due > settled, "under_settled").otherwise("over_settled").alias("outcome"),
    )


def open_item_ageing(
    transactions: DataFrame, payments: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate successful and pending transactions unpaid at ``as_of`` by bank, status and age.

    A payment with a null ``processed_at`` is treated as processed before ``as_of``.
    """
    as_of_ts = local_time_literal(as_of)
    payable_txns = transactions.filter(
        (rules.succeeded() | rules.pending()) & (col("created_at") < as_of_ts)
    )
    prior_payments = payments.filter(
        col("processed_at").isNull() | (col("processed_at") < as_of_ts)
    )
    age_days = interval_to_days(as_of_ts - col("created_at"))
    age_band = rules.first_match(
        ((age_days <= max_days, name) for name, max_days in AGE_BANDS.items()), "91+"
    )
    return (
        get_unpaid_transactions(payable_txns, prior_payments)
        .groupBy("bank", col("status").alias("txn_status"), age_band.alias("age_band"))
        .agg(
            count("*").alias("item_count"),
            sum_money("amount").alias("open_amount_inr"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def mismatch_causes(
    transactions: DataFrame,
    payments: DataFrame,
    rounding_tolerance_inr: Decimal = Decimal("0.50"),
    max_fee_rate: Decimal = Decimal("0.03"),
) -> DataFrame:
    """Return each amount mismatch with its most likely ``cause`` and its ``leakage`` amount.

    A payment that is ``declined`` (failed) or ``unconfirmed`` (pending or null status) transfers no
    funds. A successful payment is classified by the total of its transaction's successful payments:

    - ``not_due``: the transaction did not succeed, so nothing should have been settled.
    - ``split_settlement``: the total equals the amount, so there is no leakage.
    - ``rounding``: the total is within ``rounding_tolerance_inr`` of the amount.
    - ``overpayment``: the total exceeds the amount, e.g. when a partial payment is sent twice.
    - ``incomplete_split``: the shortfall equals the sum or the maximum of the unsuccessful
      partial payments.
    - ``fee_deduction``: the shortfall is at most ``max_fee_rate`` times the amount.
    - ``refund``: the shortfall is larger, e.g. when a refund is netted off instead of recorded.

    ``leakage`` is the amount due minus the amount settled. It is attributed to the transaction's
    mismatched successful payment with the lowest ``payment_id``, and is zero for all others.
    """
    amount = col("amount")
    processed = col("processed_amount")
    is_settled = rules.payment_succeeded()
    unsettled_amount = when(
        ~is_settled.eqNullSafe(True) & rules.amounts_differ(), processed
    )
    matched = inner_join_payments(
        transactions.select(JOIN_KEY, "amount", "status"), payments
    )
    totals = (
        matched.groupBy(JOIN_KEY, "amount", "status")
        .agg(
            sum_money(processed, is_settled).alias("settled"),
            array(F.sum(unsettled_amount), F.max(unsettled_amount)).alias("stopped"),
            F.min(when(is_settled & rules.amounts_differ(), col("payment_id"))).alias(
                "bearer"
            ),
            bool_or(rules.amounts_differ()).alias("has_mismatch"),
        )
        .filter("has_mismatch")
    )
    balance = when(rules.succeeded(), amount).otherwise(0) - col("settled")
    # Reversals have a negative amount, so flip the sign of the balance to get the shortfall.
    shortfall = when(amount < 0, -balance).otherwise(balance)
    cause = rules.first_match(
        [
            (rules.payment_failed(), "declined"),
            (~is_settled.eqNullSafe(True), "unconfirmed"),
            (~rules.succeeded().eqNullSafe(True), "not_due"),
            (balance == 0, "split_settlement"),
            (F.abs(shortfall) <= rounding_tolerance_inr, "rounding"),
            (shortfall < 0, "overpayment"),
            (array_contains("stopped", balance), "incomplete_split"),
            (shortfall <= F.abs(amount) * max_fee_rate, "fee_deduction"),
        ],
        "refund",
    )
    leakage = when(col("payment_id") == col("bearer"), balance).otherwise(0)
    return (
        inner_join_payments(totals, payments)
        .filter(rules.amounts_differ())
        .select(
            JOIN_KEY,
            "payment_id",
            "amount",
            "processed_amount",
            rules.variance().alias("variance"),
            cause.alias("cause"),
            leakage.cast(MONEY_TYPE).alias("leakage"),
        )
    )


def mismatch_cause_attribution(causes: DataFrame) -> DataFrame:
    """Aggregate ``mismatch_causes`` into count, absolute variance and net leakage per cause."""
    total_mismatches = F.sum("mismatch_count").over(Window.partitionBy())
    return (
        causes.groupBy("cause")
        .agg(
            count("*").alias("mismatch_count"),
            sum_money(F.abs("variance")).alias("total_variance_inr"),
            sum_money("leakage").alias("leakage_inr"),
        )
        .withColumn(
            "pct_of_mismatches", percent(col("mismatch_count"), total_mismatches)
        )
        .orderBy(desc("leakage_inr"))
    )
