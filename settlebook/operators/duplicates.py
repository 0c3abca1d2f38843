"""Detect duplicate charges: the same user paying the same amount again within a short window.

Detection ignores status. Equal timestamps count as duplicates, but a gap of exactly the window
length does not. Charges for each user and amount are ordered by time, then by transaction id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    last,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from settlebook.cluster.scratch import spill
from settlebook.functions import rules
from settlebook.functions.numbers import MONEY_TYPE, percent, decimal_divide
from settlebook.functions.rules import DUPLICATE_WINDOW_S
from settlebook.functions.times import (
    interval_literal,
    interval_to_seconds,
    time_bucket,
)
from settlebook.operators.records import with_payment_aggregates
from settlebook.scaling.neighbours import with_neighbours
from settlebook.scaling.ordering import spread_sort
from settlebook.scaling.skew import get_max_rows_per_key, salted_join

CHARGE_KEY_COLUMNS = ["user_id", "amount"]

# Join output is streamed without sorting, so a task can emit far more pairs than it can hold rows.
_PAIRS_PER_ROW = 100


def with_adjacent_charges(
    transactions: DataFrame, window_s: int, *extra_cols: str
) -> DataFrame:
    """Select charge columns and ``extra_cols``; add ``previous`` and ``next`` within the window."""
    charges = transactions.select(
        "transaction_id", *CHARGE_KEY_COLUMNS, "created_at", *extra_cols
    )
    return with_neighbours(
        charges, CHARGE_KEY_COLUMNS, "created_at", "transaction_id", window_s
    )


def is_repeat() -> Column:
    """Return whether a ``with_adjacent_charges`` row has a previous charge within the window."""
    return col("previous").isNotNull()


def find_chained_charges(
    transactions: DataFrame, window_s: int, *extra_cols: str
) -> DataFrame:
    """Keep charges with a duplicate on either side and add their ``window_s`` bucket, ``slot``."""
    return (
        with_adjacent_charges(transactions, window_s, *extra_cols)
        .filter(is_repeat() | col("next").isNotNull())
        .drop("previous", "next")
        .withColumn("slot", time_bucket(col("created_at"), window_s))
    )


def sessionize_charges(
    charges: DataFrame, window_s: int, **measures: Column
) -> DataFrame:
    """Aggregate chained charges per slot and add ``chain``, the session's first timestamp and id.

    A slot is one window long, so all its charges belong to the same session. Sessionization then
    runs over slots, whose count per key is bounded by the time range rather than the data volume.
    """
    slots = charges.groupBy(*CHARGE_KEY_COLUMNS, "slot").agg(
        F.min(struct("created_at", "transaction_id")).alias("first"),
        F.max("created_at").alias("last_at"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    slot_window = Window.partitionBy(*CHARGE_KEY_COLUMNS).orderBy("slot")
    same_session = col("first.created_at") - lag("last_at").over(
        slot_window
    ) < interval_literal(window_s)
    session_start = when(same_session, None).otherwise(col("first"))
    running_window = slot_window.rowsBetween(Window.unboundedPreceding, 0)
    return slots.withColumn("chain", session_start).withColumn(
        "chain", last("chain", ignorenulls=True).over(running_window)
    )


def suspected_duplicates(
    transactions: DataFrame, window_s: int = DUPLICATE_WINDOW_S
) -> DataFrame:
    """Return transactions that repeat a charge within the window, sorted by user and time."""
    gap = interval_to_seconds(col("created_at") - col("previous.created_at"))
    return (
        with_adjacent_charges(transactions, window_s, "status")
        .filter(is_repeat())
        .select(
            "transaction_id",
            *CHARGE_KEY_COLUMNS,
            "status",
            "created_at",
            col("previous.created_at").alias("prev_txn_time"),
            F.round(gap).cast("int").alias("seconds_apart"),
            lit("Suspected Duplicate").alias("flag"),
        )
        .transform(spread_sort, asc_nulls_last("user_id"), "created_at")
    )


def suspected_duplicate_count(
    transactions: DataFrame, window_s: int = DUPLICATE_WINDOW_S
) -> DataFrame:
    """Count the rows that ``suspected_duplicates`` would return."""
    duplicate_count = count_if(is_repeat()).alias("suspected_duplicates")
    return with_adjacent_charges(transactions, window_s).agg(duplicate_count)


def duplicate_pairs(
    transactions: DataFrame,
    window_s: int = DUPLICATE_WINDOW_S,
    unique_ids: bool = False,
) -> DataFrame:
    """Return every pair of duplicate charges within the window.

    The smaller id is treated as the original, so ``minutes_apart`` can be negative. A burst of n
    charges yields about n^2 / 2 pairs; ``duplicate_charge_clusters`` reports it in one row.

    An unvalidated feed can contain any number of identical rows, so these are grouped before the
    join and expanded afterwards. Set ``unique_ids`` to skip that step when ids are unique.
    """
    charges = find_chained_charges(
        transactions.dropna(subset=["transaction_id", *CHARGE_KEY_COLUMNS]), window_s
    )
    if unique_ids:
        pairs = _find_pairs_in_window(
            spill(charges.withColumn("count", lit(1))), window_s
        )
    else:
        pairs = _find_pairs_in_window(
            spill(charges.groupBy(charges.columns).count()), window_s
        )
        for copy_count in (col("one.count"), col("other.count")):
            pairs = pairs.withColumn("copy", explode(sequence(lit(1), copy_count)))
    original = least("one", "other")
    duplicate = greatest("one", "other")
    gap = interval_to_seconds(duplicate["created_at"] - original["created_at"])
    minute_digits = max(3, len(str(window_s // 60 + 1)))
    return pairs.select(
        original["transaction_id"].alias("original_txn"),
        duplicate["transaction_id"].alias("duplicate_txn"),
        *CHARGE_KEY_COLUMNS,
        original["created_at"].alias("original_time"),
        duplicate["created_at"].alias("duplicate_time"),
        decimal_divide(gap, lit(60), minute_digits + 2, 2).alias("minutes_apart"),
    ).transform(spread_sort, *CHARGE_KEY_COLUMNS)


def _find_pairs_in_window(charges: DataFrame, window_s: int) -> DataFrame:
    """Return each in-window pair of charges with different ids once, as ``one`` and ``other``.

    The self-join matches only the same slot and the next one, which keeps the work proportional
    to the output. Hot keys are salted according to the number of pairs they will produce.
    """
    charge = struct("transaction_id", "created_at", "count")
    slot = col("slot")
    later = charges.select(*CHARGE_KEY_COLUMNS, slot, charge.alias("one"))
    earlier = charges.select(
        *CHARGE_KEY_COLUMNS,
        posexplode(array(slot, slot + 1)).alias("lent", "slot"),
        charge.alias("other"),
    )
    left, right = col("one"), col("other")
    skew_threshold = math.isqrt(get_max_rows_per_key(charges) * _PAIRS_PER_ROW)
    return salted_join(
        later, earlier, [*CHARGE_KEY_COLUMNS, "slot"], max_rows=skew_threshold
    ).filter(
        ((col("lent") == 1) | (left < right))
        & (left["transaction_id"] != right["transaction_id"])
        & (left["created_at"] - right["created_at"] < interval_literal(window_s))
    )


def duplicate_charge_clusters(
    transactions: DataFrame, payments: DataFrame, window_s: int = DUPLICATE_WINDOW_S
) -> DataFrame:
    """Summarize each duplicate chain, with the amount charged beyond the first settled attempt."""
    charges = with_payment_aggregates(
        find_chained_charges(transactions, window_s, "status"),
        payments.filter(rules.payment_succeeded()),
    )
    charged_count = count_if(rules.succeeded() & col("has_payment"))
    overcharge = col("amount") * greatest(col("charged") - 1, lit(0))
    return (
        sessionize_charges(
            charges, window_s, attempts=count("*"), charged=charged_count
        )
        .groupBy(*CHARGE_KEY_COLUMNS, "chain")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
            F.sum("charged").alias("charged"),
        )
        .select(
            col("chain.transaction_id").alias("first_txn"),
            *CHARGE_KEY_COLUMNS,
            col("chain.created_at").alias("started_at"),
            "ended_at",
            "attempts",
            "charged",
            overcharge.cast(MONEY_TYPE).alias("double_charge_inr"),
        )
    )


def retry_rate_by_delay(
    transactions: DataFrame, payments: DataFrame, window_s: int = DUPLICATE_WINDOW_S
) -> DataFrame:
    """Compute the retry rate by transaction status and delay to the first settlement."""
    charges = with_payment_aggregates(
        with_adjacent_charges(transactions, window_s, "status"),
        payments,
        processed_at=F.min("processed_at"),
    )
    delay_category = when(col("processed_at").isNull(), "No Settlement Time").otherwise(
        rules.delay_category()
    )
    total, retried = count("*"), count("next")
    return charges.groupBy(
        col("status").alias("txn_status"), delay_category.alias("delay_category")
    ).agg(
        total.alias("total"),
        retried.alias("retried"),
        percent(retried, total).alias("retry_rate_pct"),
    )
