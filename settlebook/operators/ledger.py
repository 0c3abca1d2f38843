"""Daily ledger of amounts due and settled per bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    posexplode,
    to_date,
    when,
)

from settlebook.functions import rules
from settlebook.functions.numbers import MONEY_TYPE, sum_money, zero_if_null
from settlebook.operators.records import JOIN_KEY


def build_daily_settlement_ledger(
    transactions: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute each bank's running unsettled balance for every date with a ledger entry.

    A successful transaction is due on its creation date. A successful payment settles on its
    processing date, falling back to the transaction's creation date. ``open_txns`` and ``open_inr``
    cover all transactions with an outstanding balance at the end of the day, regardless of age.

    Payments are summed per transaction and day before the join, and both windows run over daily
    aggregates, so neither a transaction with many payments nor a large bank causes skew.
    """
    daily_payments = (
        payments.filter(rules.payment_succeeded())
        .dropna(subset=[JOIN_KEY, "processed_amount"])
        .groupBy(JOIN_KEY, to_date("processed_at").alias("paid_on"))
        .agg(sum_money("processed_amount").alias("paid"))
    )
    # The join output is partitioned by transaction, so there is no shuffle until grouping by bank.
    created_on = to_date("created_at")
    balance = col("balance")
    booking_dates = array(
        when(rules.succeeded(), created_on),
        when(col("paid").isNotNull(), coalesce("paid_on", created_on)),
    )
    is_settlement = col("side") == 1
    net_change = col("due_inr") - col("settled_inr")
    daily_balances = (
        transactions.join(daily_payments, JOIN_KEY, "left")
        .select("*", posexplode(booking_dates).alias("side", "book_date"))
        .dropna(subset="book_date")
        .groupBy(JOIN_KEY, "bank", "book_date")
        .agg(
            zero_if_null(F.max(when(~is_settlement, col("amount")))).alias("due_inr"),
            zero_if_null(sum_money("paid", is_settlement)).alias("settled_inr"),
        )
        .withColumn(
            "balance",
            F.sum(net_change).over(Window.partitionBy(JOIN_KEY).orderBy("book_date")),
        )
    )
    outstanding = greatest(balance, lit(0))
    prev_outstanding = greatest(balance - net_change, lit(0))
    running_window = Window.partitionBy("bank").orderBy("book_date")
    closing_balance = F.sum(net_change).over(running_window)
    return (
        daily_balances.groupBy("bank", "book_date")
        .agg(
            sum_money("due_inr").alias("due_inr"),
            sum_money("settled_inr").alias("settled_inr"),
            (count_if(outstanding > 0) - count_if(prev_outstanding > 0)).alias(
                "opened_txns"
            ),
            sum_money(outstanding - prev_outstanding).alias("opened_inr"),
        )
        .select(
            "bank",
            "book_date",
            (closing_balance - net_change).cast(MONEY_TYPE).alias("opening_inr"),
            "due_inr",
            "settled_inr",
            closing_balance.cast(MONEY_TYPE).alias("closing_inr"),
            F.sum("opened_txns").over(running_window).alias("open_txns"),
            F.sum("opened_inr").over(running_window).cast(MONEY_TYPE).alias("open_inr"),
        )
    )
