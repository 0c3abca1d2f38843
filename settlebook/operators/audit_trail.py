"""Reconciliation status history per transaction, built from feed records and their corrections.

Transaction versions are never joined to payment versions. Instead, each version contributes to a
few counters while it is current, and the status at any time is derived from their running totals.
This keeps the cost linear even for an ID that appears millions of times in both feeds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    col,
    get,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from settlebook.cluster.scratch import ScratchDir, spill
from settlebook.functions import rules
from settlebook.functions.times import local_time_literal
from settlebook.operators.quality import is_clean
from settlebook.operators.records import JOIN_KEY
from settlebook.scaling.neighbours import with_adjacent_rows
from settlebook.scaling.ordering import with_running_totals
from settlebook.scaling.skew import detect_skew
from settlebook.schema import FAILED, STATUSES, SUCCESS

# The 1-based index of the transaction's current status in STATUSES, then current payment counts.
_COUNT_COLUMNS = [
    "status_no",
    "payments",
    "priced",
    "statusless",
    "failures",
    "agreeing",
]


def reconciliation_history(
    transaction_feed: DataFrame, payment_feed: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of reconciliation status per transaction.

    Each row covers a maximal interval ``[valid_from, valid_to)`` with an unchanged status.

    A version is a clean transaction row or a payment row with an ID, and is current from its
    ``received_at`` until the next version arrives. Ties are broken by greatest status, then amount,
    then transaction ID. A reconciliation status applies if any current payment matches its rule.
    """
    transactions = transaction_feed.filter(is_clean()).select(
        col(JOIN_KEY).alias("id"), "received_at", "status", "amount", JOIN_KEY
    )
    payments = payment_feed.select(
        "payment_id", "received_at", "payment_status", "processed_amount", JOIN_KEY
    ).toDF(*transactions.columns)
    status = col("status")
    txn_counts = {
        "charges": lit(1),
        "status_no": array_position(lit(list(STATUSES)), status),
    }
    payment_counts = {
        "payments": lit(1),
        "priced": col("amount").isNotNull(),
        "statusless": status.isNull(),
        "failures": status == FAILED,
    }
    with ScratchDir(transaction_feed.sparkSession) as scratch:
        deltas = _changes(transactions, txn_counts).unionByName(
            _changes(payments, payment_counts), allowMissingColumns=True
        )
        by_amount = scratch.spill(
            _aggregate_deltas(
                deltas, [JOIN_KEY, "amount"], [*txn_counts, *payment_counts]
            )
        )
        # Change in the number of payments whose amount matches the current transaction version.
        match_delta = _after("charges") * _after("payments") - _before(
            "charges"
        ) * _before("payments")
        totals = _with_running_totals(
            by_amount, [JOIN_KEY, "amount"], ["charges", "payments"]
        )
        by_txn = scratch.spill(
            _aggregate_deltas(
                totals.withColumn("agreeing", match_delta), [JOIN_KEY], _COUNT_COLUMNS
            )
        )
        classified = _with_classification(
            _with_running_totals(by_txn, [JOIN_KEY], _COUNT_COLUMNS), _before, "former"
        )
        transitions = spill(
            _with_classification(classified, _after, "reconciliation_status")
            .filter(col("at").isNotNull())
            .filter(~col("former").eqNullSafe(col("reconciliation_status")))
            .select(JOIN_KEY, "at", "reconciliation_status")
        )
    return with_adjacent_rows(transitions, [JOIN_KEY], ["at"]).select(
        JOIN_KEY,
        col("at").alias("valid_from"),
        col("next.at").alias("valid_to"),
        "reconciliation_status",
    )


def known_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of ``reconciliation_history``, one row per transaction."""
    cutoff = local_time_literal(as_of)
    valid_to = col("valid_to")
    return history.filter(
        (col("valid_from") <= cutoff) & (valid_to.isNull() | (valid_to > cutoff))
    )


def _changes(feed: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Emit count deltas per version: positive on arrival and negative when it is superseded.

    The latest version's negative delta has a null timestamp.
    """
    valid_rows = feed.dropna(subset=["id", "received_at"])
    versions = valid_rows.groupBy("id", "received_at").agg(
        F.max(struct("status", F.round("amount", 2).alias("amount"), JOIN_KEY)).alias(
            "version"
        )
    )
    boundaries = array(
        struct(col("received_at").alias("at"), lit(1).alias("sign")),
        struct(col("next.received_at").alias("at"), lit(-1).alias("sign")),
    )
    return (
        with_adjacent_rows(versions, ["id"], ["received_at"], probe=valid_rows)
        .select("version.*", inline(boundaries))
        .dropna(subset=JOIN_KEY)
        .withColumns(
            {name: count.cast("int") * col("sign") for name, count in counts.items()}
        )
    )


def _aggregate_deltas(
    deltas: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    sums = [zeroifnull(F.sum(name)).alias(name) for name in count_cols]
    return deltas.groupBy(*keys, "at").agg(*sums)


def _with_running_totals(
    deltas: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a running total for each count column, partitioned by ``keys``."""
    terms = {f"{name}_sum": col(name) for name in count_cols}
    time_order = asc_nulls_last("at")
    window = (
        Window.partitionBy(*keys)
        .orderBy(time_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {name: F.sum(term).over(window) for name, term in terms.items()}
    skew = detect_skew(deltas, keys)
    if skew is None:
        return deltas.withColumns(sums)
    # Each key's deltas sum to zero, so a global running total equals the per-key running total.
    skewed_totals = with_running_totals(
        deltas.filter(skew > 0), [*keys, time_order], terms
    )
    return deltas.filter(skew == 0).withColumns(sums).unionByName(skewed_totals)


def _after(count: str) -> Column:
    return col(f"{count}_sum")


def _before(count: str) -> Column:
    return _after(count) - col(count)


def _with_classification(
    df: DataFrame, count: Callable[[str], Column], output_col: str
) -> DataFrame:
    """Derive the reconciliation status from the counts; null while no transaction is current."""
    # Reduce the payment statuses to the one that decides the result for this transaction status.
    effective_status = rules.first_match(
        [
            (rules.pending() & (count("statusless") > 0), None),
            (count("failures") > 0, FAILED),
        ],
        when(count("payments") > 0, SUCCESS),
    )
    rule_inputs = {
        "status": get(lit(list(STATUSES)), count("status_no").cast("int") - 1),
        "has_payment": count("payments") > 0,
    }
    label = rules.reconciliation_status(mismatch=count("priced") > count("agreeing"))
    return (
        df.withColumns(rule_inputs)
        .withColumn("payment_status", effective_status)
        .withColumn(output_col, when(col("status").isNotNull(), label))
    )
