"""Match settlements with a null transaction id to their transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from settlebook.functions.rules import succeeded
from settlebook.functions.times import interval_to_seconds
from settlebook.operators.records import get_unpaid_transactions
from settlebook.scaling.neighbours import with_neighbours
from settlebook.scaling.ordering import with_running_totals


def match_unreferenced_payments(
    transactions: DataFrame, payments: DataFrame, window_s: int = 300
) -> DataFrame:
    """Match unreferenced settlements one-to-one with unpaid successful transactions by amount.

    A settlement can match a transaction created less than ``window_s`` seconds before it. The
    closest candidates are paired first, with ties broken by smaller payment id, then transaction id.

    Bracket matching avoids materializing candidate pairs. For each amount, in time order,
    transactions are opening brackets and settlements are closing brackets. An adjacent ``()`` is
    the best match for both sides, and removing it leaves a smaller instance of the same problem.
    A running sum gives each bracket's depth, and a settlement matches the previous bracket at the
    same depth.
    """
    transaction_events = get_unpaid_transactions(
        transactions.filter(succeeded()), payments
    ).select(
        col("transaction_id").alias("id"),
        "amount",
        col("created_at").alias("at"),
        lit(1).alias("step"),
    )
    payment_events = payments.filter(col("transaction_id").isNull()).select(
        col("payment_id").alias("id"),
        col("processed_amount").alias("amount"),
        col("processed_at").alias("at"),
        lit(-1).alias("step"),
    )
    events = transaction_events.unionByName(payment_events).dropna(
        subset=["amount", "at"]
    )

    is_payment = col("step") < 0
    # On equal timestamps, transactions sort first and the smallest id of each type nests innermost.
    sort_keys = ["amount", "at", desc("step"), when(is_payment, col("id")), desc("id")]
    running_totals = with_running_totals(
        events, sort_keys, {"open": col("step"), "position": lit(1)}
    )
    with_depth = running_totals.select(
        "amount",
        "at",
        "step",
        (col("open") + is_payment.cast("int")).alias("depth"),
        struct("position", "id").alias("bracket"),
    )
    gap = col("at") - col("previous.at")
    return (
        with_neighbours(with_depth, ["amount", "depth"], "at", "bracket", window_s)
        .filter(is_payment & col("previous").isNotNull())
        .select(
            col("bracket.id").alias("payment_id"),
            col("previous.bracket.id").alias("transaction_id"),
            "amount",
            interval_to_seconds(gap, below_s=window_s).alias("gap_seconds"),
        )
    )
