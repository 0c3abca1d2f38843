"""Skew-tolerant lag/lead lookups per key within a time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lead,
    sequence,
    struct,
    when,
)

from settlebook.functions.numbers import integer_divide
from settlebook.functions.times import to_calendar_seconds, interval_literal
from settlebook.scaling.ordering import BLOCK, assign_range_blocks
from settlebook.scaling.skew import detect_skew

# Time slice length in windows. About 2 in 48 rows are replicated to an adjacent slice.
_WINDOWS_PER_SLICE = 48
_SLICE = "_slice"


def with_neighbours(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreak_col: str, window_s: int
) -> DataFrame:
    """Add ``previous`` and ``next`` for adjacent same-key rows under ``window_s`` seconds away.

    Each key's rows are ordered by ``time_col``, then ``tiebreak_col``, and both new columns are
    structs of those two. Null keys form one group, and rows with a null time have no neighbours.

    Each key is partitioned into time slices, and rows near a boundary are replicated to the
    adjacent slice, so one shuffle is enough and no task holds a key's full history. Slices that
    are still skewed, such as a batch of debits with one timestamp, are also range-partitioned.
    """
    slice_s = window_s * _WINDOWS_PER_SLICE
    time_s = to_calendar_seconds(col(time_col))
    elapsed = col("_elapsed")
    offset = col("_lent")
    sliced_df = df.withColumns(
        {_SLICE: integer_divide(time_s, slice_s), "_elapsed": time_s % slice_s}
    )
    offsets = sequence(
        when(elapsed < window_s, -1).otherwise(0),
        when(elapsed >= slice_s - window_s, 1).otherwise(0),
    )
    replicated_df = sliced_df.withColumn("_lent", explode(offsets)).withColumn(
        _SLICE, col(_SLICE) + offset
    )
    linked_df = with_adjacent_rows(
        replicated_df, [*keys, _SLICE], [time_col, tiebreak_col], probe=sliced_df
    )

    window = interval_literal(window_s)
    prev_row = col("previous")
    next_row = col("next")
    return linked_df.filter(offset == 0).select(
        *df.columns,
        when(col(time_col) - prev_row[time_col] < window, prev_row).alias("previous"),
        when(next_row[time_col] - col(time_col) < window, next_row).alias("next"),
    )


def with_adjacent_rows(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``order_cols`` per group.

    Skewed groups are range-partitioned. Pass ``probe`` to detect skew on a cheaper DataFrame.
    """
    num_tasks = detect_skew(df if probe is None else probe, group_cols)
    if num_tasks is None:
        return _link_by_window(df, group_cols, order_cols)
    return _link_by_window(
        df.filter(num_tasks == 0), group_cols, order_cols
    ).unionByName(_link_by_range(df.filter(num_tasks > 0), group_cols, order_cols))


def _link_by_window(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    # Spark sorts on a prefix of the first column, so a leading hash resolves most comparisons.
    window = Window.partitionBy(F.hash(*group_cols), *group_cols).orderBy(*order_cols)
    sort_key = struct(*order_cols)
    return df.withColumns(
        {"previous": lag(sort_key).over(window), "next": lead(sort_key).over(window)}
    )


def _link_by_range(
    df: DataFrame, group_cols: list[str], order_cols: list[str]
) -> DataFrame:
    blocks_df = assign_range_blocks(df, group_cols + order_cols)
    sort_key = struct(
        struct(*group_cols).alias("group"), struct(*order_cols).alias("place")
    )
    cross_block_window = Window.orderBy(BLOCK)
    boundaries_df = blocks_df.groupBy(BLOCK).agg(
        lag(F.max(sort_key)).over(cross_block_window).alias("_before"),
        lead(F.min(sort_key)).over(cross_block_window).alias("_after"),
    )
    block_window = Window.partitionBy(BLOCK).orderBy(*group_cols, *order_cols)
    adjacent_exprs = {
        "previous": coalesce(lag(sort_key).over(block_window), "_before"),
        "next": coalesce(lead(sort_key).over(block_window), "_after"),
    }
    same_group_exprs = {
        name: when(col(f"{name}.group") == struct(*group_cols), col(f"{name}.place"))
        for name in adjacent_exprs
    }
    # One row per block, so the broadcast is bounded by the number of shuffle partitions.
    return (
        blocks_df.join(broadcast(boundaries_df), BLOCK)
        .withColumns(adjacent_exprs)
        .withColumns(same_group_exprs)
        .drop(BLOCK, "_before", "_after")
    )
