"""Sorts, exact ranks, running totals and quantiles without moving all rows to one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    spark_partition_id,
    struct,
    zeroifnull,
)

from settlebook.cluster.scratch import checkpoint

BLOCK = "_block"


def spread_sort(
    rows: DataFrame, *order: Column | str, keep_input: bool = True
) -> DataFrame:
    """Apply a skew-tolerant ``orderBy`` to a large join, window or aggregation result.

    A plain global sort sends all ties to one task, so this breaks ties by source partition ID.
    A global sort also runs its input's last stage twice, first for sampling. ``keep_input`` adds
    a shuffle that both passes reuse, which helps when that stage reads far more than it outputs.
    """
    tagged_df = rows.withColumn("_origin", spark_partition_id())
    sort_input_df = tagged_df.hint("rebalance", "_origin") if keep_input else tagged_df
    return sort_input_df.orderBy(*order, "_origin").drop("_origin")


def assign_range_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into balanced, numbered blocks, at most one per shuffle partition.

    Spark samples the boundaries, so the result is checkpointed to keep them stable across reads.
    """
    return checkpoint(
        rows.repartitionByRange(*order).withColumn(BLOCK, spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame, order: Sequence[Column | str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each named expression in ``exprs``."""
    blocks_df = assign_range_blocks(rows, order)
    prior_blocks_window = Window.orderBy(BLOCK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_sums = [
        F.sum(F.sum(expr)).over(prior_blocks_window) for expr in exprs.values()
    ]
    offsets_df = blocks_df.groupBy(BLOCK).agg(array(*prefix_sums).alias("_sums"))
    running_window = (
        Window.partitionBy(BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(expr).over(running_window) + zeroifnull(col("_sums")[index])
        for index, (name, expr) in enumerate(exprs.items())
    }
    # One row per block, so the broadcast is bounded by the number of shuffle partitions.
    return (
        blocks_df.join(broadcast(offsets_df), BLOCK)
        .withColumns(totals)
        .drop(BLOCK, "_sums")
    )


def with_tiles(
    rows: DataFrame, scores: Mapping[str, str], tiebreak_col: str, num_tiles: int
) -> DataFrame:
    """Add exact ``ntile`` columns. ``scores`` maps each output name to a numeric input column.

    Rows are sorted ascending, nulls last, then by the unique ``tiebreak_col``. One distributed
    sort finds the tile boundaries for all scores, and each row is then compared against them.
    ``rows`` is read more than once, so pass a materialized DataFrame.
    """
    sort_keys = {
        score: struct(
            col(metric_col).isNull().alias("absent"), metric_col, tiebreak_col
        )
        for score, metric_col in scores.items()
    }
    # Each score occupies a contiguous segment of the sort, where the other score columns are null.
    segment_dfs = [rows.select(key.alias(score)) for score, key in sort_keys.items()]
    keys_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), segment_dfs
    )
    blocks_df = assign_range_blocks(keys_df, keys_df.columns)
    block_sizes = sorted(blocks_df.groupBy(BLOCK).count().collect())
    row_count = sum(size for _, size in block_sizes) // len(scores)
    base_size, remainder = divmod(row_count, num_tiles)
    tile_ends = {
        tile * base_size + min(tile, remainder) for tile in range(1, num_tiles)
    }
    positions = [
        segment * row_count + end for segment in range(len(scores)) for end in tile_ends
    ]
    boundary_rows = _get_rows_at_positions(
        blocks_df, keys_df.columns, block_sizes, positions
    )

    def assign_tile(score: str) -> Column:
        bounds = [
            struct(*map(lit, row[score]))
            for row in boundary_rows
            if row[score] is not None
        ]
        exceeds_bounds = [
            sort_keys[score] > bound.cast(keys_df.schema[score].dataType)
            for bound in bounds
        ]
        return sum((flag.cast("int") for flag in exceeds_bounds), lit(1))

    return rows.withColumns({score: assign_tile(score) for score in scores})


def _get_rows_at_positions(
    blocks_df: DataFrame,
    order: Sequence[str],
    block_sizes: Sequence[Row],
    positions: Sequence[int],
) -> list[Row]:
    """Collect the rows at a few 1-based positions, sorting only the blocks that contain them."""
    block_offsets, offset = {}, 0
    for block, size in block_sizes:
        if any(offset < position <= offset + size for position in positions):
            block_offsets[block] = offset
        offset += size
    if not block_offsets:
        return []
    offset_map = create_map(
        *[lit(number) for pair in block_offsets.items() for number in pair]
    )
    block_row_number = row_number().over(Window.partitionBy(BLOCK).orderBy(*order))
    return (
        blocks_df.filter(col(BLOCK).isin(*block_offsets))
        .withColumn(
            "_position", offset_map[col(BLOCK)].cast("bigint") + block_row_number
        )
        .filter(col("_position").isin(*positions))
        .select(*order)
        .collect()
    )


def exact_percentile(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str, pct: int
) -> DataFrame:
    """Return the exact nearest-rank ``pct`` percentile of ``value_col`` for each group.

    ``counts_df`` has one row per group and decimal value, with its ``count``. A histogram with
    0.1%-wide bins locates the bin containing the percentile, and only that bin's values are sorted.
    Both windows are bounded by the range and scale of the values, not by the number of rows.
    """
    log_bin = floor(signum(value_col) * log1p(F.abs(value_col)) * 1000)
    counts_df = counts_df.select(
        struct(*group_cols).alias("_group"), log_bin.alias("_bin"), value_col, "count"
    )
    group_window = Window.partitionBy("_group")
    running_count = F.sum("count").over(group_window.orderBy("_bin"))
    # Scale ranks by 100 to keep them integers.
    rank_in_bin = (
        F.sum("count").over(group_window) * pct - (running_count - col("count")) * 100
    )
    target_bins_df = (
        counts_df.groupBy("_group", "_bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("_needed", rank_in_bin)
        .filter(col("_needed").between(1, col("count") * 100))
        .drop("count")
    )
    return (
        counts_df.join(target_bins_df, ["_group", "_bin"])
        .withColumn(
            "_reached", F.sum("count").over(group_window.orderBy(value_col)) * 100
        )
        .filter(col("_reached") >= col("_needed"))
        .groupBy("_group")
        .agg(F.min(value_col).alias(value_col))
        .select("_group.*", value_col)
    )
