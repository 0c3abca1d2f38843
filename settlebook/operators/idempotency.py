"""Replay the transaction log with an idempotency key per user and amount.

An accepted charge holds the key for one window and blocks later charges until it expires; blocked
charges do not extend the expiry. Acceptance therefore depends on all earlier charges in a chain,
and a busy account's chain can span months. The replay is implemented as a parallel scan:

1. A chain is a sequence of *steps* ``(at, until)``: if the step at ``at`` is accepted, the next one
   accepted is the first at or after ``until``.
2. The chain is split into blocks small enough for one task. A replay can enter a block only at one
   of its first few steps, so the block is reduced to those entry points, each with the ``until``
   at which the replay exits the block.
3. The result is a much shorter chain of the same form. Replaying it recursively gives each block's
   actual entry point, and all blocks are then replayed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    zeroifnull,
)

from settlebook.cluster.scratch import spill
from settlebook.functions.numbers import integer_divide
from settlebook.functions.rules import DUPLICATE_WINDOW_S
from settlebook.functions.times import interval_literal, interval_to_seconds
from settlebook.operators.duplicates import (
    CHARGE_KEY_COLUMNS,
    sessionize_charges,
    find_chained_charges,
)
from settlebook.scaling.skew import get_max_rows_per_key, salted_join

_MICROS = 1_000_000
_CHAIN = [*CHARGE_KEY_COLUMNS, "chain"]
_BLOCK = [*_CHAIN, "block"]


def replay_idempotency_keys(
    transactions: DataFrame, window_s: int = DUPLICATE_WINDOW_S
) -> DataFrame:
    """Return transactions that would have been blocked, each with the one that held the key."""
    charges = spill(find_chained_charges(transactions, window_s, "status"))
    accepted = _replay(
        spill(_build_replay_steps(charges, window_s)), window_s * _MICROS
    )

    # Accepted charges are at least one window apart, so each slot matches at most two of them.
    slot = col("slot")
    key_holders = accepted.select(
        *CHARGE_KEY_COLUMNS,
        explode(array(slot, slot + 1)).alias("slot"),
        col("transaction_id").alias("accepted_txn"),
        col("created_at").alias("accepted_at"),
    )
    elapsed = col("created_at") - col("accepted_at")
    return (
        salted_join(charges, key_holders, [*CHARGE_KEY_COLUMNS, "slot"])
        .filter(
            (elapsed >= interval_literal(0)) & (elapsed < interval_literal(window_s))
        )
        .filter(col("transaction_id") != col("accepted_txn"))
        .select(
            "transaction_id",
            *CHARGE_KEY_COLUMNS,
            "status",
            "created_at",
            "accepted_txn",
            interval_to_seconds(elapsed, below_s=window_s).alias("seconds_after"),
        )
    )


def _build_replay_steps(charges: DataFrame, window_s: int) -> DataFrame:
    """Build blocks with one step per distinct timestamp, in microseconds from the chain's start."""
    deduplicated = charges.groupBy(*CHARGE_KEY_COLUMNS, "slot", "created_at").agg(
        F.min("transaction_id").alias("transaction_id")
    )
    slots = sessionize_charges(deduplicated, window_s, count=count("*")).select(
        *CHARGE_KEY_COLUMNS, "slot", "count", col("chain.created_at").alias("chain")
    )
    offset_us = (interval_to_seconds(col("created_at") - col("chain")) * _MICROS).cast(
        "bigint"
    )
    return salted_join(
        deduplicated, _group_into_blocks(slots, "slot"), [*CHARGE_KEY_COLUMNS, "slot"]
    ).withColumns({"at": offset_us, "until": offset_us + window_s * _MICROS})


def _group_into_blocks(parts: DataFrame, order_col: str) -> DataFrame:
    """Assign consecutive parts of each chain to blocks based on their step ``count``.

    Each part's weight is capped at half a block, so every recursion level at least halves the
    number of parts, and a burst enlarges only its own block without shrinking any other.
    """
    half_block = max(1, get_max_rows_per_key(parts) // 2)
    preceding_window = (
        Window.partitionBy(_CHAIN)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    steps_before = zeroifnull(
        F.sum(least("count", lit(half_block))).over(preceding_window)
    )
    return parts.withColumn("block", integer_divide(steps_before, 2 * half_block)).drop(
        "count"
    )


def _replay(blocks: DataFrame, window: int) -> DataFrame:
    """Return the accepted steps, recursively resolving each block's entry point."""
    first_blocks = blocks.filter("block = 0")
    later_blocks = blocks.filter("block > 0")
    if later_blocks.isEmpty():
        return _replay_within_blocks(blocks)
    long_chains = later_blocks.select(_CHAIN).distinct()
    to_collapse = later_blocks.unionByName(
        first_blocks.join(long_chains, _CHAIN, "left_semi")
    )
    collapsed = _collapse(to_collapse.select(*_BLOCK, "at", "until"), window)
    collapsed = spill(collapsed.withColumnRenamed("block", "part"))
    part_keys = [*_CHAIN, "part"]
    parent_blocks = salted_join(
        collapsed,
        _group_into_blocks(collapsed.groupBy(part_keys).count(), "part"),
        part_keys,
    )
    entry_points = (
        _replay(spill(parent_blocks), window)
        .select(*part_keys, "at")
        .toDF(*_BLOCK, "entry")
    )
    trimmed_blocks = (
        later_blocks.join(entry_points, _BLOCK)
        .filter(col("at") >= col("entry"))
        .drop("entry")
    )
    return _replay_within_blocks(first_blocks.unionByName(trimmed_blocks))


def _collapse(blocks: DataFrame, window: int) -> DataFrame:
    """Reduce each block to its candidate entry points, with ``until`` set to their exit times."""

    def find_entry_points(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        at = block["at"].to_numpy()
        until = block["until"].to_numpy()
        next_idx = np.searchsorted(at, until)
        last_idx = np.where(next_idx < len(at), next_idx, np.arange(len(at)))
        while not np.array_equal(last_idx, last_idx[last_idx]):
            last_idx = last_idx[last_idx]
        # A key acquired before the block expires within one window of the block's first step.
        num_candidates = np.searchsorted(at, at[0] + window) + 1
        exit_times = pa.array(until[last_idx[:num_candidates]])
        return (
            block.slice(0, num_candidates)
            .drop_columns("until")
            .append_column("until", exit_times)
        )

    return blocks.groupBy(_BLOCK).applyInArrow(find_entry_points, blocks.schema)


def _replay_within_blocks(blocks: DataFrame) -> DataFrame:
    """Replay each block from its first step and return the accepted steps."""

    def trace_path(start: int, next_idx: np.ndarray) -> np.ndarray:
        """Return the indexes visited by following ``next_idx``, using pointer doubling."""
        end = len(next_idx)
        path = np.array([start])
        jump = np.append(next_idx, end)
        while path[-1] < end:
            path = np.append(path, jump[path])
            jump = jump[jump]
        return path[path < end]

    def filter_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_expiry = 0
        for batch in batches:
            is_block_start, at, until = (
                np.array(batch[name]) for name in ("opens", "at", "until")
            )
            # Concatenate the batch's blocks on one monotonic timeline and link each to the next.
            timeline = np.cumsum(
                np.where(is_block_start, 1, np.diff(at, prepend=at[0]))
            )
            next_block = np.append(np.flatnonzero(is_block_start), len(at))[
                np.cumsum(is_block_start)
            ]
            next_idx = np.minimum(
                np.searchsorted(timeline, timeline + until - at), next_block
            )
            start = (
                0
                if is_block_start[0]
                else np.searchsorted(at[: next_block[0]], key_expiry)
            )
            if len(accepted_idx := trace_path(start, next_idx)):
                key_expiry = until[accepted_idx[-1]]
                yield batch.take(accepted_idx)

    block_window = Window.partitionBy(_BLOCK).orderBy("at")
    ordered = blocks.withColumn("opens", row_number().over(block_window) == 1)
    return (
        ordered.sortWithinPartitions(*_BLOCK, "at")
        .mapInArrow(filter_accepted, ordered.schema)
        .drop("opens")
    )
