"""Deduplicate lines across documents with a single range-partitioned sort of their hashes.

Occurrences are sorted by hash, document and position, and each partition is streamed to keep each
duplicate line only in its first document. Partitioning uses the full sort key, so a hot key, such
as a line found in a third of all documents, is spread across many tasks. The result is a run-length
encoded keep bitmap per document; the text itself is not shuffled until ``apply_bitmaps``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    asc_nulls_last,
    btrim,
    col,
    collect_set,
    desc_nulls_last,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from settlebook.cluster.scratch import ScratchDir, checkpoint
from settlebook.llm.arrays import run_start_mask, flatten_bytes, find_run_offsets
from settlebook.llm.words import WHITESPACE, lower_ascii, text_or_empty
from settlebook.scaling.skew import salted_join

_HASH_BYTES = 16


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, keep_largest: bool = False
) -> DataFrame:
    """Return ``(doc_id, fingerprint, n_lines, n_dropped, keep_bitmap)`` for every document.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least
    ``min_chars`` characters that appears in ``min_docs`` or more documents is kept only in the one
    with the smallest id (largest if ``keep_largest``), which retains all of its occurrences. The
    bitmap stores runs of kept lines as ``(start, length)``, with zero-based line numbers.

    Rows with the same id and text count as one document, and ``fingerprint`` is a hash of both.
    Ties on id are broken by fingerprint, and null ids sort last. Null or empty text counts as one
    empty line, and text is never truncated. Other columns are ignored, and empty input returns no
    rows.
    """
    doc_lines = docs.select(
        "doc_id", _fingerprint().alias("fingerprint"), _split_lines().alias("lines")
    )
    id_order = desc_nulls_last("doc_id") if keep_largest else asc_nulls_last("doc_id")
    sort_keys = ["hash", id_order, "fingerprint", "position"]
    with ScratchDir(docs.sparkSession) as scratch:
        # Materialize the input because Spark scans it an extra time to sample range boundaries.
        occurrences = scratch.spill(_extract_line_occurrences(doc_lines, min_chars))
        partitioned = occurrences.repartitionByRange(*sort_keys, "origin").drop(
            "origin"
        )
        sorted_lines = checkpoint(partitioned.sortWithinPartitions(*sort_keys))

    find_duplicates = partial(
        _find_duplicate_occurrences,
        min_docs,
        _resolve_boundary_duplicates(sorted_lines, min_docs),
    )
    duplicates = sorted_lines.mapInArrow(
        find_duplicates, sorted_lines.drop("hash").schema
    )
    line_counts = doc_lines.select(
        "doc_id", "fingerprint", size("lines").alias("n_lines")
    )
    return (
        line_counts.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("doc_id", "fingerprint")
        .agg(
            F.max("n_lines").alias("n_lines"), collect_set("position").alias("dropped")
        )
        .select(
            "doc_id",
            "fingerprint",
            col("n_lines").cast("long"),
            size("dropped").cast("long").alias("n_dropped"),
            _find_kept_runs(sort_array("dropped"), col("n_lines")).alias("keep_bitmap"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's ``text`` to its kept lines and add ``n_lines`` and ``n_dropped``.

    Rows with no bitmap, or whose text changed after the bitmap was built, keep their text and get
    null counts. Null text and duplicate rows are preserved. Existing count columns are overwritten.
    """
    keyed_docs = docs.drop("n_lines", "n_dropped").select(
        struct("doc_id", _fingerprint().alias("fingerprint")).alias("document"),
        struct("*").alias("row"),
    )
    bitmaps = bitmaps.withColumn("document", struct("doc_id", "fingerprint"))
    # Bind the lines to the lambda's argument to split the text once rather than once per run.
    kept_lines = transform(
        array(split("row.text", "\n")),
        lambda lines: flatten(
            transform(
                "keep_bitmap", lambda run: F.slice(lines, run.start + 1, run.length)
            )
        ),
    )[0]
    has_dropped_lines = (col("n_dropped") > 0) & col("row.text").isNotNull()
    text = when(has_dropped_lines, array_join(kept_lines, "\n")).otherwise(
        col("row.text")
    )
    row = col("row").withField("text", text)
    row = row.withField("n_lines", col("n_lines")).withField(
        "n_dropped", col("n_dropped")
    )
    joined = salted_join(
        keyed_docs, bitmaps, ["document"], "left", salt_by=["document"]
    )
    return joined.select(inline(array(row)))


def _fingerprint() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _extract_line_occurrences(doc_lines: DataFrame, min_chars: int) -> DataFrame:
    """Hash lines of at least ``min_chars``. ``origin`` lets identical rows span partitions."""
    trimmed_line = btrim("line", lit(WHITESPACE))
    line_hash = substring(unhex(sha2(lower_ascii(trimmed_line), 256)), 1, _HASH_BYTES)
    return (
        doc_lines.select(
            "doc_id", "fingerprint", posexplode("lines").alias("position", "line")
        )
        .filter(length(trimmed_line) >= min_chars)
        .withColumns({"hash": line_hash, "origin": spark_partition_id()})
        .drop("line")
    )


def _find_kept_runs(dropped_positions: Column, n_lines: Column) -> Column:
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev, end: struct(
            (prev + 1).alias("start"), (end - prev - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)


def _resolve_boundary_duplicates(
    sorted_lines: DataFrame, min_docs: int
) -> dict[bytes, int]:
    """Map each duplicate line hash at a partition boundary to its first document's fingerprint.

    Only a partition's first and last hashes can span partitions, so each partition reports at most
    two hashes, with up to ``min_docs`` documents each.
    """
    boundaries = (
        sorted_lines.select("hash", "fingerprint")
        .mapInArrow(
            partial(_summarize_partition_boundaries, min_docs),
            "hash binary, documents array<long>",
        )
        .withColumn("range", spark_partition_id())
    )
    docs_by_hash = defaultdict(list)
    for boundary in sorted(boundaries.collect(), key=lambda boundary: boundary.range):
        docs_by_hash[bytes(boundary.hash)] += boundary.documents
    return {
        line_hash: docs[0]
        for line_hash, docs in docs_by_hash.items()
        if len(set(docs)) >= min_docs
    }


def _summarize_partition_boundaries(
    min_docs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    docs_by_hash: dict[bytes, list[int]] = {}
    for batch in batches:
        first, last = (
            next(iter(docs_by_hash), batch["hash"][0].as_py()),
            batch["hash"][-1].as_py(),
        )
        docs_by_hash = {
            line_hash: docs_by_hash.get(line_hash, []) for line_hash in (first, last)
        }
        for line_hash, seen_docs in docs_by_hash.items():
            batch_docs = (
                batch["fingerprint"]
                .filter(pc.equal(batch["hash"], line_hash))
                .unique()[:min_docs]
            )
            docs_by_hash[line_hash] = list(
                dict.fromkeys(seen_docs + batch_docs.to_pylist())
            )[:min_docs]
    if docs_by_hash:
        yield pa.record_batch(
            {"hash": list(docs_by_hash), "documents": list(docs_by_hash.values())}
        )


def _find_duplicate_occurrences(
    min_docs: int, at_borders: dict[bytes, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a sorted partition and yield the line occurrences to drop.

    Only the last line's rows are buffered between batches, until it reaches ``min_docs`` documents.
    """
    canonical_by_hash, pending = dict(at_borders), []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        hashes = flatten_bytes(rows["hash"])[0].view(f"S{_HASH_BYTES}")
        fingerprints = rows["fingerprint"].to_numpy()
        run_offsets = find_run_offsets(hashes)
        starts = run_offsets[:-1]
        lengths = np.diff(run_offsets)
        doc_counts = np.add.reduceat(
            run_start_mask(hashes) | run_start_mask(fingerprints),
            starts,
            dtype=np.int64,
        )
        is_duplicate = doc_counts >= min_docs
        canonical_docs = fingerprints[starts]
        for boundary in (0, -1):
            if (line_hash := rows["hash"][boundary].as_py()) in canonical_by_hash:
                is_duplicate[boundary], canonical_docs[boundary] = (
                    True,
                    canonical_by_hash[line_hash],
                )
        if is_duplicate[-1]:
            canonical_by_hash[rows["hash"][-1].as_py()] = canonical_docs[-1]
        pending = [] if is_duplicate[-1] else [rows.slice(starts[-1])]
        drop_mask = np.repeat(is_duplicate, lengths) & (
            fingerprints != np.repeat(canonical_docs, lengths)
        )
        yield rows.drop_columns("hash").filter(drop_mask)
