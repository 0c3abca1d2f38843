"""Detect benchmark contamination in training text, using one FM-index per shard.

Each task splits its documents into shards, indexes the words of each shard, searches the index for
all benchmark windows and merges the matches into removal spans. The corpus is never shuffled, so
duplicates and common passages cannot cause partition skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    length,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from settlebook.cluster.scratch import spill
from settlebook.llm.arrays import (
    flatten_bytes,
    to_list_array,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from settlebook.llm.blocks import BLOCK_BYTES, Columns, with_block_columns
from settlebook.llm.fm_index import FMIndex
from settlebook.llm.words import NON_ALPHANUMERIC, TokenizedTexts, split_words

_SPAN_FIELDS = ["first_word", "end_word", "first_byte", "end_byte"]
_SPANS_TYPE = f"array<struct<{', '.join(f'{field}: int' for field in _SPAN_FIELDS)}>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)

# End-of-document symbol, which prevents matches across documents. Word symbols start above it.
_BREAK = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    shard_bytes: int = BLOCK_BYTES,
    benchmark_bytes: int = 16 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to every row.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each item is split into sliding windows
    (n-grams) of ``window`` words; a shorter item forms a single window. ``n_hit`` counts the words
    covered by a matching window, and a document is contaminated if at least ``threshold_pct``
    percent of its words match. ``item_ids`` holds the distinct ids of the matched items, sorted as
    strings. ``spans`` holds the maximal runs of matched words, as half-open word and UTF-8 byte
    ranges.

    The benchmark size is computed first, and tasks receive it in batches of about
    ``benchmark_bytes``. A larger benchmark takes several passes over the corpus, with the same
    result.

    Each row is evaluated independently and without truncation, regardless of its id or length, so
    duplicate rows get identical results. Null or empty text has no words and is never contaminated,
    and an empty benchmark flags nothing. An item with a null id still matches but is omitted from
    ``item_ids``. Existing columns with the same names as the outputs are replaced, and empty input
    gives an empty result.
    """
    items_df = benchmark.select(col("item_id").cast("string"), "text").filter(
        col("text") != ""
    )
    item_bytes = octet_length("text") + zeroifnull(octet_length("item_id"))
    num_passes = (
        items_df.agg(F.sum(item_bytes)).first()[0] or 0
    ) // benchmark_bytes + 1

    result_df = docs.withColumns(
        {"item_ids": array().cast("array<string>"), "spans": array().cast(_SPANS_TYPE)}
    )
    for i in range(num_passes):
        batch_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_passes) == i
        ).distinct()
        search = partial(
            _search_shard, _BenchmarkWindows.of(batch_df.toArrow(), window)
        )
        input_df = spill(result_df) if i else result_df
        result_df = with_block_columns(
            input_df,
            search,
            _CONTAMINATION_SCHEMA,
            ["text", "item_ids", "spans"],
            shard_bytes,
        )

    n_hit = col("n_hit")
    return result_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))
    )


def remove_contaminated_spans(df: DataFrame) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from ``text``. Null text stays null."""
    content = col("text").cast("binary")
    starts = concat(array(lit(0)), col("spans.end_byte"))
    ends = concat(col("spans.first_byte"), array(length(content)))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return df.withColumn(
        "text", when(content.isNotNull(), array_join(clean_segments, ""))
    )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Sliding windows over a batch of benchmark items, stored as word ranges."""

    words: TokenizedTexts
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkWindows:
        words = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        word_counts = np.diff(words.bounds)
        window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        item_indices = np.repeat(np.arange(len(word_counts)), window_counts)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        lengths = np.minimum(word_counts, window)[item_indices]
        return cls(words, starts, lengths, item_indices, items["item_id"].to_pylist())


def _search_shard(windows: _BenchmarkWindows, shard: pa.RecordBatch) -> Columns:
    words = split_words(shard["text"], NON_ALPHANUMERIC)
    index = FMIndex(np.insert(words.codes + _BREAK + 1, words.bounds[1:], _BREAK))
    codes = windows.words.places_in(words.vocabulary)
    symbols = np.where(codes < 0, -1, codes + _BREAK + 1)
    first_rows, counts = index.search(symbols, windows.starts, windows.lengths)

    # Identical windows share the same index rows, so deduplicate them and locate each phrase once.
    matched_windows = np.flatnonzero(counts)
    phrase_keys = windows.lengths[matched_windows] << 32 | first_rows[matched_windows]
    matched_windows = matched_windows[np.argsort(phrase_keys)]
    phrase_offsets = find_run_offsets(np.sort(phrase_keys))
    unique_windows = matched_windows[phrase_offsets[:-1]]

    positions = index.locate(
        concat_ranges(first_rows[unique_windows], counts[unique_windows])
    )
    phrase_indices = np.repeat(np.arange(len(unique_windows)), counts[unique_windows])
    doc_indices = np.searchsorted(words.bounds[1:] + np.arange(len(shard)), positions)
    starts = positions - doc_indices

    item_ids = shard["item_ids"].to_pylist()
    hit_docs, hit_phrases = np.divmod(
        np.unique(doc_indices * len(unique_windows) + phrase_indices),
        len(unique_windows) or 1,
    )
    for start, end in pairwise(find_run_offsets(hit_docs)):
        lows = phrase_offsets[hit_phrases[start:end]]
        highs = phrase_offsets[hit_phrases[start:end] + 1]
        item_indices = np.unique(
            windows.items[matched_windows[concat_ranges(lows, highs - lows)]]
        )
        matched_ids = {windows.item_ids[i] for i in item_indices}.union(
            item_ids[hit_docs[start]]
        )
        item_ids[hit_docs[start]] = sorted(matched_ids - {None})

    n_hit, spans = _merge_spans(
        shard, words, starts, starts + windows.lengths[unique_windows][phrase_indices]
    )
    return np.diff(words.bounds), n_hit, item_ids, spans


def _merge_spans(
    shard: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Merge word ranges with prior spans. Return matched word counts and spans per document."""
    prior_spans = shard["spans"].flatten()
    offsets = np.repeat(words.bounds[:-1], shard["spans"].value_lengths())
    starts = np.append(starts, prior_spans.field("first_word").to_numpy() + offsets)
    ends = np.append(ends, prior_spans.field("end_word").to_numpy() + offsets)

    sort_order = np.argsort(starts)
    starts = starts[sort_order]
    max_ends = np.maximum.accumulate(ends[sort_order])
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    gap_counts = np.cumsum(starts > np.append(0, max_ends)[:-1])
    run_offsets = find_run_offsets(gap_counts + doc_indices)
    starts = starts[run_offsets[:-1]]
    ends = max_ends[run_offsets[1:] - 1]
    doc_indices = doc_indices[run_offsets[:-1]]

    word_base = words.bounds[doc_indices]
    byte_base = flatten_bytes(shard["text"])[1][doc_indices]
    fields = [starts - word_base, ends - word_base]
    fields += [words.starts[starts] - byte_base, words.ends[ends - 1] - byte_base]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(shard) + 1))
    n_hit = np.bincount(
        offsets_to_row_indices(span_offsets), ends - starts, len(shard)
    ).astype(np.int64)
    return n_hit, to_list_array(
        pa.StructArray.from_arrays(fields, _SPAN_FIELDS), span_offsets
    )
