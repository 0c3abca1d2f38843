"""Exact deduplication using a binomial tree merge of sorted runs of text digests.

Each partition sorts its digests into a run. Each shuffle merges the runs of ``fan_in`` adjacent
partition groups and keeps the entry with the smallest row id for each text. A single tree would end
in one task, so the digests are range-partitioned into lanes, each with its own tree. Lanes narrow
as the groups grow, which keeps the merge size constant, and even a text with a billion duplicates
contributes only one entry per run. The text itself is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    lower,
    sha2,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from settlebook.cluster.scratch import spill
from settlebook.llm.arrays import flatten_bytes, to_list_array, find_run_offsets
from settlebook.llm.blocks import Columns, ddl_to_arrow_schema, map_blocks
from settlebook.llm.identity import assign_row_ids, select_original_rows
from settlebook.llm.words import text_or_empty
from settlebook.scaling.skew import salted_join

_ENTRY_SCHEMA = (
    "proof: binary, digest: long, keeper: long, keep_id: long, group_size: long"
)
_RUNS_SCHEMA = f"holder long, lane long, run array<struct<{_ENTRY_SCHEMA}>>"


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = 4,
    merge_rows: int = 500_000,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Each group of identical texts keeps its smallest id, or its largest with ``keep_largest``. Runs
    are sorted by the 64-bit ``digest``. Every merge also compares SHA-256 hashes, so digest
    collisions cause no false matches. A merge combines ``fan_in`` runs with about ``merge_rows``
    entries in total; a fan-in of 4 covers two binomial steps in one shuffle.

    Texts are never truncated, and null is treated as empty. Exactly one row per group is kept, even
    with duplicate rows or ids, and a null id is kept only if the group has no non-null id. Other
    columns are ignored, and empty input returns no rows.
    """
    return _resolve_duplicates(
        assign_row_ids(docs, keep_largest), fan_in, merge_rows, digest
    ).drop("row")


def drop_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    fan_in: int = 4,
    merge_rows: int = 500_000,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all original columns."""
    indexed_docs = assign_row_ids(docs, keep_largest)
    return select_original_rows(
        indexed_docs,
        _resolve_duplicates(indexed_docs, fan_in, merge_rows, xxhash64).filter("kept"),
    )


def _resolve_duplicates(
    indexed_docs: DataFrame,
    fan_in: int,
    merge_rows: int,
    digest: Callable[[Column], Column],
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    sha256 = unhex(sha2(text_or_empty(), 256)).alias("proof")
    digests = spill(
        indexed_docs.select(
            sha256,
            digest(text_or_empty()).cast("long").alias("digest"),
            "row",
            "doc_id",
        )
    )
    duplicate_groups = _tree_merge_digests(digests, fan_in, merge_rows).filter(
        col("group_size") > 1
    )
    is_unique = col("keeper").isNull()
    return salted_join(
        digests.drop("digest"), duplicate_groups, ["proof"], "left"
    ).select(
        "row",
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("keeper") == col("row"))).alias("kept"),
        lower(F.hex("proof")).alias("text_sha256"),
    )


def _tree_merge_digests(digests: DataFrame, fan_in: int, merge_rows: int) -> DataFrame:
    """Merge the digests level by level into one entry per distinct text."""
    leaves = digests.select(
        "proof",
        "digest",
        col("row").alias("keeper"),
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        spark_partition_id().alias("holder"),
    )
    max_partition_id, max_partition_rows = (
        leaves.groupBy("holder").count().agg(F.max("holder"), F.max("count")).first()
    )
    n_partitions = (max_partition_id or 0) + 1

    def get_lane_count(span: int) -> int:
        return math.ceil((max_partition_rows or 1) / merge_rows) * min(
            span, n_partitions
        )

    leaves = leaves.withColumn("holder", col("holder") % n_partitions)
    runs = map_blocks(
        leaves, partial(_build_leaf_runs, fan_in, get_lane_count(fan_in)), _RUNS_SCHEMA
    )
    span = 1
    # Even a single partition produces one run per block, so at least one merge is needed.
    while span < max(n_partitions, 2):
        span *= fan_in
        merge_fn = _make_run_merger(fan_in, get_lane_count(span * fan_in))
        runs = runs.groupBy("holder", "lane").applyInArrow(merge_fn, _RUNS_SCHEMA)
    return runs.select(inline("run"))


def _build_leaf_runs(fan_in: int, lanes: int, block: pa.RecordBatch) -> Columns:
    entries = block.drop_columns("holder").to_struct_array()
    return _partition_run(_merged(entries), block["holder"][0].as_py() // fan_in, lanes)


def _make_run_merger(fan_in: int, lanes: int) -> Callable[[pa.Table], pa.Table]:
    schema = ddl_to_arrow_schema(_RUNS_SCHEMA)

    def merge_runs(runs: pa.Table) -> pa.Table:
        run = _merged(runs["run"].combine_chunks().flatten())
        return pa.table(
            _partition_run(run, runs["holder"][0].as_py() // fan_in, lanes),
            schema=schema,
        )

    return merge_runs


def _merged(entries: pa.StructArray) -> pa.StructArray:
    """Merge concatenated runs into a single sorted run with one entry per distinct text."""
    keys = np.empty(len(entries), [("digest", ">u8"), ("proof", "S32")])
    keys["digest"] = entries.field("digest").to_numpy().view(np.uint64)
    keys["proof"] = flatten_bytes(entries.field("proof"))[0].view("S32")
    # NumPy's stable sort detects presorted runs in its input and merges them.
    order = np.argsort(keys.view("S40"), kind="stable")
    group_offsets = find_run_offsets(keys.view("S40")[order])

    row_ids = entries.field("keeper").to_numpy()[order]
    min_row_ids = np.repeat(
        np.minimum.reduceat(row_ids, group_offsets[:-1]), np.diff(group_offsets)
    )
    *fields, _ = entries.take(order[row_ids == min_row_ids]).flatten()
    group_sizes = np.add.reduceat(
        entries.field("group_size").to_numpy()[order], group_offsets[:-1]
    )
    return pa.StructArray.from_arrays(
        [*fields, group_sizes], [field.name for field in entries.type]
    )


def _partition_run(run: pa.StructArray, group_id: int, lanes: int) -> Columns:
    """Range-partition a sorted run by digest into the lanes of the next merge level."""
    lane_ids = (run.field("digest").to_numpy().view(np.uint64) >> 32) * lanes >> 32
    lane_offsets = find_run_offsets(lane_ids)
    return [
        np.full(len(lane_offsets) - 1, group_id),
        lane_ids[lane_offsets[:-1]],
        to_list_array(run, lane_offsets),
    ]
