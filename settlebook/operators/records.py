"""Joins between transactions and payments.

Both tables grow over time, so neither gets a broadcast hint. Where possible, payments are
pre-aggregated to one row per transaction before the join; otherwise skewed keys are salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from settlebook.scaling.skew import grid_join, salted_join

JOIN_KEY = "transaction_id"


def inner_join_payments(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join transactions to payments, returning one row per matching pair."""
    return salted_join(payments, transactions, [JOIN_KEY])


def build_settlement_records(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join transactions to payments, flagging matched rows with ``has_payment``."""
    return _fill_payment_flag(
        salted_join(_add_payment_flag(payments), transactions, [JOIN_KEY], "right")
    )


def build_unvalidated_records(
    transactions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Like ``build_settlement_records``, but allow null or duplicate join keys in stored tables."""
    return _fill_payment_flag(
        grid_join(
            transactions, _add_payment_flag(payments.dropna(subset=JOIN_KEY)), JOIN_KEY
        )
    )


def with_payment_aggregates(
    transactions: DataFrame, payments: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return one row per transaction with ``has_payment`` and the given payment aggregates."""
    keyed_payments = payments.filter(col(JOIN_KEY).isNotNull())
    if aggregates:
        summary = keyed_payments.groupBy(JOIN_KEY).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
    else:
        summary = keyed_payments.select(JOIN_KEY).distinct()
    return _fill_payment_flag(
        transactions.join(_add_payment_flag(summary), JOIN_KEY, "left")
    )


def get_unpaid_transactions(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    """Return transactions with no matching payment."""
    return transactions.join(
        payments.select(JOIN_KEY).distinct(), JOIN_KEY, "left_anti"
    )


def unpaid_record_keys(matched: DataFrame) -> DataFrame:
    """Return the record keys (null ``payment_id``) that matched transactions had while unpaid."""
    return (
        matched.select(JOIN_KEY)
        .distinct()
        .withColumn("payment_id", lit(None).cast("string"))
    )


def _add_payment_flag(payments: DataFrame) -> DataFrame:
    return payments.withColumn("has_payment", lit(True))


def _fill_payment_flag(joined: DataFrame) -> DataFrame:
    return joined.withColumn("has_payment", col("has_payment").isNotNull())
