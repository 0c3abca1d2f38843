"""Skew detection and joins for hot keys, which have too many rows for a single task.

Skew detection only affects how rows are partitioned across tasks. It never changes results.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from settlebook.cluster.files import count_parquet_rows
from settlebook.cluster.scratch import checkpoint
from settlebook.functions.rules import first_match

ROWS_PER_KEY_SETTING = "spark.settlebook.maxRowsPerKey"
DEFAULT_ROWS_PER_KEY = 500_000

# Expected number of sampled rows for a key at the skew threshold.
_SAMPLE_HITS = 50
# Up to this many files, reading row counts from Parquet footers is cheaper than sampling.
_MAX_FOOTERS = 32
# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8
_SALT = "_salt"


def estimated_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's size from optimizer statistics, without running a job."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    scanned_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    # Cap the estimate, as the optimizer sizes a join as the product of its inputs.
    return min(scanned_bytes, int(plan.stats().sizeInBytes()))


def _estimate_scanned_rows(df: DataFrame) -> float:
    """Estimate rows scanned from the plan or a few Parquet footers. Return infinity if unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = 0
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() in ("LocalRelation", "Range"):
            total += int(leaf.stats().rowCount().get())
        elif (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().toString() == "parquet"
        ):
            paths = leaf.relation().inputFiles()
            if len(paths) > _MAX_FOOTERS:
                return math.inf
            total += sum(count_parquet_rows(df.sparkSession, path) for path in paths)
        else:
            return math.inf
    return total


def get_max_rows_per_key(df: DataFrame) -> int:
    """Return the session's limit on rows per key in a single task."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_KEY_SETTING, str(DEFAULT_ROWS_PER_KEY))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _max_salted_keys(df: DataFrame) -> int:
    """Return the cap on salted keys. Any key beyond it has under half an average task's rows."""
    return max(2_000, 2 * get_shuffle_partitions(df))


def detect_skew(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> Column | None:
    """Return a column with the task count for each row's key, or None if there are no hot keys.

    Keys with fewer than about ``max_rows`` rows get 0. Hot keys share the shuffle partitions in
    proportion to their row counts, so the total task count is bounded regardless of data size.
    Detection reads only the key columns and shuffles a small sample of them. It is skipped only
    when the input is known to be too small to contain a hot key.
    """
    max_rows = max_rows or get_max_rows_per_key(df)
    if _estimate_scanned_rows(df) < max_rows:
        return None
    is_atomic_key = len(keys) == 1 and isinstance(
        df.schema[keys[0]].dataType, AtomicType
    )
    key = col(keys[0]) if is_atomic_key else xxhash64(*keys)
    hit_threshold = min(max_rows, _SAMPLE_HITS)
    hot_key_hits = dict(
        df.select(*keys)
        .sample(hit_threshold / max_rows, seed=0)
        .groupBy(key.alias("key"))
        .count()
        .filter(col("count") >= hit_threshold)
        .orderBy(desc("count"))
        .take(_max_salted_keys(df))
    )
    if not hot_key_hits:
        return None

    hits_per_task = max(
        hit_threshold, sum(hot_key_hits.values()) / get_shuffle_partitions(df)
    )
    # Round task counts up to powers of two so each row needs only a few set lookups.
    tiers = defaultdict(list)
    for value, hits in hot_key_hits.items():
        tiers[2 ** max(0, math.ceil(math.log2(hits / hits_per_task)))].append(value)
    return first_match(
        (
            (_null_safe_isin(key, values), num_tasks)
            for num_tasks, values in tiers.items()
        ),
        0,
    )


def _null_safe_isin(key: Column, values: list[object]) -> Column:
    non_null_values = [value for value in values if value is not None]
    return when(key.isNull(), None in values).otherwise(key.isin(non_null_values))


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join two DataFrames, salting the hot keys of ``left_df`` to spread them across tasks.

    ``how`` is 'inner', 'left', 'left_semi', 'left_anti' or, on a single key, 'right'. Adaptive
    query execution is not a substitute: it cannot split the nullable side of an outer join, a join
    with an aggregate, or bucketed tables. Falls back to a regular join if there are no hot keys.
    The salt is a hash of the ``salt_by`` columns, which default to all columns of ``left_df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") and (
        how,
        len(join_keys),
    ) != ("right", 1):
        raise ValueError(f"cannot spread a {how} join on {list(join_keys)}")
    if how not in ("left", "left_anti"):
        for key in join_keys:
            left_df = left_df.filter(col(key).isNotNull())
    num_tasks = detect_skew(left_df, join_keys, max_rows)
    if num_tasks is None:
        return left_df.join(right_df, list(join_keys), how)

    num_salts = greatest(num_tasks * _SALTS_PER_TASK, lit(1))
    # Column values spread distinct rows and the partition ID spreads exact duplicates. Unlike a
    # random salt, both are deterministic across task retries.
    salt = pmod(F.hash(*(salt_by or left_df.columns), spark_partition_id()), num_salts)
    salted_df = left_df.withColumns({_SALT: salt, "_met": lit(True)})
    replicated_df = right_df.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    joined_df = salted_df.join(replicated_df, [*join_keys, _SALT], how)
    if how == "right":
        # A hot key always has matches on the left, so its unmatched replicas are redundant.
        joined_df = joined_df.filter(col("_met").isNotNull() | (num_tasks == 0))
    return joined_df.drop(_SALT, "_met")


def grid_join(left_df: DataFrame, right_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join two materialized tables that may both contain duplicate join keys.

    A key with m left rows and n right rows produces m * n rows, which can overload a task even if
    neither input is skewed. That output is partitioned into a grid of roughly square cells, and
    each side is replicated along one axis.
    """
    m = col("m").cast("double")
    n = coalesce("n", lit(1))
    num_tasks = least(
        ceil(m * n / get_max_rows_per_key(left_df)),
        lit(get_shuffle_partitions(left_df)),
    )
    num_cells = num_tasks * _SALTS_PER_TASK
    grid_height = least(ceil(sqrt(num_cells * m / n)), num_cells)
    grids_df = checkpoint(
        left_df.groupBy(join_key)
        .agg(count("*").alias("m"))
        .join(right_df.groupBy(join_key).agg(count("*").alias("n")), join_key, "left")
        .filter(m * n > get_max_rows_per_key(left_df))
        .orderBy(desc(m * n))
        .limit(_max_salted_keys(left_df))
        .select(
            col(join_key).alias("_key"),
            col("n").isNotNull().alias("_has_partners"),
            grid_height.alias("_rows"),
            ceil(num_cells / grid_height).alias("_columns"),
        )
    )
    if grids_df.isEmpty():
        return left_df.join(right_df, join_key, "left")

    def assign_cells(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        num_salts, num_replicas = (
            coalesce(f"{axis}s", lit(1)) for axis in (salt_axis, replica_axis)
        )
        # A row's position in its file distinguishes exact duplicates and is stable across retries.
        return (
            df.withColumn(salt_axis, xxhash64(monotonically_increasing_id()))
            .join(broadcast(grids_df), col(join_key).eqNullSafe(col("_key")), "left")
            .withColumn(salt_axis, pmod(salt_axis, num_salts))
            .withColumn(replica_axis, explode(sequence(lit(0), num_replicas - 1)))
            .select(*df.columns, "_row", "_column", "_has_partners")
        )

    right_cells_df = assign_cells(right_df, "_column", "_row").withColumnRenamed(
        "_has_partners", "_met"
    )
    joined_df = assign_cells(left_df, "_row", "_column").join(
        right_cells_df, [join_key, "_row", "_column"], "left"
    )
    # A replica with no match in its cell is redundant if its key has matches in other cells.
    is_redundant = col("_has_partners").eqNullSafe(True) & col("_met").isNull()
    return joined_df.filter(~is_redundant).drop(
        "_row", "_column", "_has_partners", "_met"
    )
