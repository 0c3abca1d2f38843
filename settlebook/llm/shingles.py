"""Build shingle sets and order their shingles globally by document frequency.

A shingle is a 64-bit hash of a word n-gram. For any given pair of 1,000-word documents, the
probability of a shingle or bundle hash collision is below 1 in 10^9, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, shiftright

from settlebook.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from settlebook.llm.blocks import (
    Columns,
    with_block_columns,
    ddl_to_arrow_schema,
    map_blocks,
)
from settlebook.llm.words import WHITESPACE, split_words
from settlebook.scaling.skew import get_max_rows_per_key, get_shuffle_partitions

# Shingles grouped by document. Document IDs are delta-encoded in `steps` to compress well.
_POSTINGS_SCHEMA = (
    "slice int, shingles array<long>, steps array<long>, sizes array<int>"
)
_BUNDLES_SCHEMA = "member long, bundle long, weight long"

# Target number of postings that a task sorts at once.
_POSTINGS_PER_SLICE = 1 << 20
# Expected sample count for a shingle at the rows-per-key limit.
_TARGET_SAMPLE_HITS = 50
# Cap on hot shingles sent to tasks. Any beyond it accounts for under a millionth of all postings.
_MAX_HOT_SHINGLES = 1 << 20
# The high bits of a bundle ID hold its log document frequency, so rare bundles sort first.
_STEPS_PER_DOUBLING = 16
_FREQUENCY_SHIFT = 53


class _HotShingles(NamedTuple):
    """Shingles too frequent for a single task, sorted ascending, with their estimated counts."""

    shingles: np.ndarray
    counts: np.ndarray

    def includes(self, shingles: np.ndarray) -> np.ndarray:
        return self.shingles.searchsorted(
            shingles, "right"
        ) > self.shingles.searchsorted(shingles)


def with_shingle_stats(df: DataFrame, n: int) -> DataFrame:
    """Add ``n_shingles``, ``set_digest`` and a small ``sample`` of each text's shingle set."""
    stats_schema = "n_shingles long, set_digest binary, sample array<long>"
    return with_block_columns(
        df, partial(_compute_shingle_stats, n, _sample_rate(df)), stats_schema
    )


def build_shared_bundles(df: DataFrame, stats_df: DataFrame, n: int) -> DataFrame:
    """Return ``(member, bundle, weight)`` for the shingles each numbered row shares with another.

    Shingles that occur in exactly the same documents are interchangeable when computing overlap,
    so they form one bundle whose ``weight`` is the shingle count. Bundle IDs define the global
    order, rarest first. Among rows with identical sets, only the lowest ID is guaranteed to appear.

    Postings are partitioned into hash-range slices, whose number grows with the corpus.
    ``stats_df``, from ``with_shingle_stats``, identifies shingles too frequent for a single task.
    Their postings are salted across all slices, and each such shingle forms its own bundle.
    """
    num_partitions = get_shuffle_partitions(df)
    total_postings = stats_df.agg(F.sum("n_shingles")).first()[0] or 1
    slices = num_partitions * math.ceil(
        total_postings / _POSTINGS_PER_SLICE / num_partitions
    )
    hot_shingles = _find_hot_shingles(stats_df)
    return (
        map_blocks(
            df.select("text", "row"),
            partial(_build_postings, n, slices, hot_shingles),
            _POSTINGS_SCHEMA,
        )
        .repartitionById(num_partitions, "slice")
        .groupBy("slice")
        .applyInArrow(_make_bundler(hot_shingles), _BUNDLES_SCHEMA)
        .groupBy("member", "bundle")
        .agg(F.sum("weight").alias("weight"))
    )


def log_frequency(bundle: Column) -> Column:
    """Extract the log-scaled document frequency from a bundle ID."""
    return shiftright(bundle, _FREQUENCY_SHIFT)


def _sample_rate(df: DataFrame) -> float:
    return min(1, _TARGET_SAMPLE_HITS / get_max_rows_per_key(df))


def _find_hot_shingles(stats_df: DataFrame) -> _HotShingles:
    counts_df = (
        stats_df.select(explode("sample").alias("shingle")).groupBy("shingle").count()
    )
    hot_df = counts_df.filter(
        col("count") >= min(_TARGET_SAMPLE_HITS, get_max_rows_per_key(stats_df))
    )
    top_shingles = hot_df.orderBy(desc("count")).limit(_MAX_HOT_SHINGLES).toArrow()
    shingles, indices = np.unique(
        top_shingles["shingle"].to_numpy().view(np.uint64), return_index=True
    )
    return _HotShingles(
        shingles, top_shingles["count"].to_numpy()[indices] / _sample_rate(stats_df)
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijective 64-bit mixer, using its standard constants."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
    words = split_words(texts, WHITESPACE)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    offsets = lengths_to_offsets(shingle_counts)

    # Pad each text so that one with fewer than n words still yields a single shingle.
    padded = np.insert(words.codes, np.repeat(words.bounds[1:], n - 1), len(hashes))
    starts = concat_ranges(
        words.bounds[:-1] + (n - 1) * np.arange(len(word_counts)), shingle_counts
    )
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(n):
        hashes = _splitmix64(hashes)
        shingles += np.append(hashes, np.uint64(0))[padded[starts + position]]

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def _hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def _compute_shingle_stats(n: int, rate: float, block: pa.RecordBatch) -> Columns:
    shingles, offsets = _build_shingle_sets(block["text"], n)
    sample_indices = np.flatnonzero(
        np.random.default_rng(len(shingles)).random(len(shingles)) < rate
    )
    sample = to_list_array(
        shingles[sample_indices].view(np.int64),
        np.searchsorted(sample_indices, offsets),
    )
    return np.diff(offsets), _hash_sets(shingles, offsets), sample


def _build_postings(
    n: int, slices: int, crowded: _HotShingles, block: pa.RecordBatch
) -> Columns:
    """Build a block's postings, one row per slice, keeping the lowest row ID per distinct set."""
    shingles, offsets = _build_shingle_sets(block["text"], n)
    row_ids = block["row"].to_numpy()
    digests = _hash_sets(shingles, offsets)
    unique_indices = np.sort(
        list({digests[i]: i for i in np.argsort(row_ids)[::-1]}.values())
    )
    sizes = np.diff(offsets)[unique_indices]
    shingles = shingles[concat_ranges(offsets[unique_indices], sizes)]
    members = np.repeat(row_ids[unique_indices], sizes)

    partition_keys = shingles.copy()
    is_hot = crowded.includes(shingles)
    partition_keys[is_hot] += _splitmix64(members[is_hot].view(np.uint64))
    slice_ids = ((partition_keys >> 32) * slices >> 32).astype(
        np.min_scalar_type(slices)
    )
    order = np.argsort(slice_ids, kind="stable")
    slice_ids = slice_ids[order]
    members = members[order]
    slice_offsets = find_run_offsets(slice_ids)
    run_starts = np.flatnonzero(run_start_mask(slice_ids) | run_start_mask(members))
    deltas = np.where(
        run_start_mask(slice_ids[run_starts]),
        members[run_starts],
        np.diff(members[run_starts], prepend=0),
    )
    return (
        slice_ids[slice_offsets[:-1]].astype(np.int32),
        to_list_array(shingles[order].view(np.int64), slice_offsets),
        to_list_array(deltas, run_starts.searchsorted(slice_offsets)),
        to_list_array(
            np.diff(run_starts, append=len(slice_ids)),
            run_starts.searchsorted(slice_offsets),
        ),
    )


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode postings into parallel arrays of shingles and member IDs."""
    shingles, deltas, sizes = (
        pc.list_flatten(postings[name]).to_numpy()
        for name in ("shingles", "steps", "sizes")
    )
    prefix_sums = lengths_to_offsets(deltas)
    doc_counts = pc.list_value_length(postings["steps"]).to_numpy()
    members = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(doc_counts)[:-1]], doc_counts
    )
    return shingles.view(np.uint64), np.repeat(members, sizes)


def _make_bundler(crowded: _HotShingles) -> Callable[[pa.Table], pa.Table]:
    schema = ddl_to_arrow_schema(_BUNDLES_SCHEMA)

    def bundle_slice(postings: pa.Table) -> pa.Table:
        shingles, members = _unpack_postings(postings)
        order = np.argsort(shingles)
        run_offsets = find_run_offsets(shingles[order])
        shingles = shingles[order[run_offsets[:-1]]]
        counts = np.diff(run_offsets)

        is_hot = crowded.includes(shingles)
        is_shared = is_hot | (counts > 1)
        shingles = shingles[is_shared]
        counts = counts[is_shared]
        is_hot = is_hot[is_shared]
        members = members[order[concat_ranges(run_offsets[:-1][is_shared], counts)]]
        offsets = lengths_to_offsets(counts)

        member_set_hashes = np.add.reduceat(
            _splitmix64(members.view(np.uint64)), offsets[:-1]
        )
        bundle_hashes = (
            np.where(is_hot, shingles, member_set_hashes) >> 64 - _FREQUENCY_SHIFT
        ).view(np.int64)
        counts[is_hot] = crowded.counts[crowded.shingles.searchsorted(shingles[is_hot])]
        # Unlike a true logarithm, this approximation rounds identically on every machine.
        mantissa, exponent = np.frexp(counts)
        log_counts = (_STEPS_PER_DOUBLING * (exponent + 2 * mantissa - 2)).astype(
            np.int64
        )
        bundle_ids = log_counts << _FREQUENCY_SHIFT | bundle_hashes
        memberships = pa.table(
            {"member": members, "bundle": bundle_ids[offsets_to_row_indices(offsets)]}
        )
        weights = memberships.group_by(
            memberships.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        return (
            weights.rename_columns({"count_all": "weight"})
            .select(schema.names)
            .cast(schema)
        )

    return bundle_slice
