"""Reconciliation of unvalidated feeds, where any id may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from settlebook.cluster.scratch import spill
from settlebook.functions import rules
from settlebook.functions.numbers import sum_money, zero_if_null
from settlebook.operators.quality import clean_transactions
from settlebook.operators.records import (
    JOIN_KEY,
    build_settlement_records,
    get_unpaid_transactions,
)
from settlebook.scaling.skew import salted_join
from settlebook.schema import FAILED

UNMATCHED_PAYMENT = "Unmatched Payment"


def find_late_payments(payments: DataFrame, payment_feed: DataFrame) -> DataFrame:
    """Return the distinct feed settlements whose payment id has not been loaded yet."""
    incoming = payment_feed.filter(col("payment_id").isNotNull()).select(
        "payment_id",
        JOIN_KEY,
        "payment_status",
        F.round("processed_amount", 2).alias("processed_amount"),
    )
    loaded_ids = payments.select("payment_id")
    return salted_join(incoming, loaded_ids, ["payment_id"], "left_anti").distinct()


def late_settlement_restatement(
    transactions: DataFrame, payments: DataFrame, payment_feed: DataFrame
) -> DataFrame:
    """Compute totals per reconciliation status before and after late-arriving settlements."""
    late_payments = spill(find_late_payments(payments, payment_feed).drop("payment_id"))
    # A transaction with only late payments was previously unpaid. A placeholder for that unpaid
    # record lets a single join produce both the before and after totals.
    placeholders = spill(
        get_unpaid_transactions(late_payments.select(JOIN_KEY).distinct(), payments)
    )
    entries = (
        payments.select(*late_payments.columns, lit("loaded").alias("entry"))
        .unionByName(late_payments.withColumn("entry", lit("late")))
        .unionByName(
            placeholders.withColumn("entry", lit("stand-in")), allowMissingColumns=True
        )
    )
    before, after = (
        ~col("entry").eqNullSafe(excluded) for excluded in ("late", "stand-in")
    )
    return (
        build_settlement_records(transactions, entries)
        .withColumn("has_payment", col("has_payment") & after)
        .groupBy(rules.reconciliation_status())
        .agg(
            count_if(before).alias("records_before"),
            count_if(after).alias("records_after"),
            zero_if_null(sum_money("amount", before)).alias("amount_before_inr"),
            zero_if_null(sum_money("amount", after)).alias("amount_after_inr"),
        )
    )


def reconcile_feeds_two_way(
    transaction_feed: DataFrame, payment_feed: DataFrame
) -> DataFrame:
    """Total clean transactions and all settlements, matched or not, by reconciliation status.

    Nothing is deduplicated, so an id on m transactions and n payments represents m * n records.
    Totals are derived from each side's counts and sums without materializing those records. All
    records with both amounts are first counted as mismatches, and those with equal amounts are
    then reclassified using signed adjustments.
    """
    charges = clean_transactions(transaction_feed).select(JOIN_KEY, "status", "amount")
    # The rules only distinguish between null, FAILED and any other payment status.
    status_group = when(rules.payment_failed(), FAILED).when(
        col("payment_status").isNotNull(), "OTHER"
    )
    settlements = payment_feed.select(
        JOIN_KEY,
        status_group.alias("payment_status"),
        F.round("processed_amount", 2).alias("amount"),
    )
    all_totals = _aggregate_by_status_pair(charges, settlements, [JOIN_KEY], "full")
    amount_matches = _aggregate_by_status_pair(
        charges, settlements, [JOIN_KEY, "amount"], "inner"
    )
    sign = col("sign")
    provisional = all_totals.withColumns({"sign": lit(1), "differ": col("priced")})
    adjustments = amount_matches.withColumn("sign", explode(lit([-1, 1]))).withColumn(
        "differ", sign < 0
    )
    label = when(col("status").isNull(), UNMATCHED_PAYMENT).otherwise(
        rules.reconciliation_status(mismatch=col("differ"))
    )
    return (
        provisional.unionByName(adjustments)
        .groupBy(label.alias("reconciliation_status"))
        .agg(
            F.sum(sign * col("records")).alias("record_count"),
            sum_money(sign * col("charged")).alias("txn_amount_inr"),
            sum_money(sign * col("processed")).alias("processed_amount_inr"),
        )
        .filter(col("record_count") > 0)
    )


def _aggregate_by_status_pair(
    charges: DataFrame, settlements: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Compute the joined record count and amount sums per join key and status pair."""

    def aggregate_side(
        df: DataFrame, prefix: str, *group_cols: Column | str
    ) -> DataFrame:
        return df.groupBy(*join_keys, *group_cols).agg(
            count("*").alias(f"{prefix}_rows"), F.sum("amount").alias(f"{prefix}_sum")
        )

    has_amount = col("amount").isNotNull().alias("priced")
    left = aggregate_side(charges, "txn", "status")
    right = aggregate_side(settlements, "pay", "payment_status", has_amount)
    txn_rows = coalesce("txn_rows", lit(1))
    pay_rows = coalesce("pay_rows", lit(1))
    return left.join(right, join_keys, how).select(
        "status",
        "payment_status",
        "priced",
        col("pay_rows").isNotNull().alias("has_payment"),
        (txn_rows * pay_rows).alias("records"),
        (col("txn_sum") * pay_rows).alias("charged"),
        (col("pay_sum") * txn_rows).alias("processed"),
    )
