"""Score document likelihood under a subword lattice model and a word unigram baseline.

Spark counts the distinct words in the corpus, and each word's lattice is evaluated once. A
size-limited lookup table of the most frequent words is shipped to the tasks, which score most
tokens map-side. Only rare words are joined to the vocabulary, so frequent words cannot skew the
shuffle.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    length,
    lit,
    log10,
    log2,
    signum,
    when,
    zeroifnull,
)

from settlebook.cluster.scratch import ScratchDir, spill
from settlebook.llm.arrays import offsets_to_row_indices
from settlebook.llm.blocks import Columns, with_block_columns, map_blocks
from settlebook.llm.identity import assign_row_ids
from settlebook.llm.lattice import END_PIECE, PieceModel
from settlebook.llm.words import WHITESPACE, split_words

# Bytes per lookup table slot. Long words take several, so the slot limit caps both bytes and rows.
_SLOT_BYTES = 64
_TERMS = ["n_known", "base_score", "score"]
_PARTS = (
    "row long, doc_id long, training boolean, word binary, n_tokens long, "
    "own_n_known double, own_base_score double, own_score double"
)


def score_documents(
    docs: DataFrame,
    pieces: PieceModel,
    training: Column,
    em_steps: int = 1,
    prior_weight: float = 10_000,
    common_words: int = 1 << 18,
) -> DataFrame:
    """Return ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row.

    Tokens are lowercased, whitespace-delimited words followed by an end token. ``score`` is their
    log10 probability, marginalised over all segmentations into ``pieces``. The subword vocabulary
    is fixed. Its scores act as a prior worth ``prior_weight`` observations and are adapted to the
    ``training`` rows by ``em_steps`` iterations of expectation maximisation (0 leaves them
    unchanged). ``base_score`` is the log10 probability under an add-one smoothed unigram model of
    the training rows. ``train_tokens`` is the total number of training tokens, and ``n_known``
    counts the document's tokens that were seen in training.

    Each row, including duplicates, is counted and scored separately and in full, regardless of id
    or length. Null or empty text has only the end token. Rows where ``training`` is null are held
    out, and without training rows every base score is 0. Other columns are ignored, and empty input
    returns no rows.
    """
    flagged_docs = docs.select(
        "doc_id", "text", coalesce(training, lit(False)).alias("training")
    )
    rows = assign_row_ids(flagged_docs).select(
        "text", "row", "doc_id", "original.training"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        word_counts = scratch.spill(
            map_blocks(rows, _count_words, "word binary, trained long, seen long")
            .groupBy("word")
            .agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen"))
        )
        train_vocab = word_counts.filter(col("trained") > 0)
        train_tokens, vocab_size = train_vocab.agg(
            zeroifnull(F.sum("trained")), count("*")
        ).first()
        model = pieces
        for _ in range(em_steps):
            model = pieces.updated(
                _compute_expected_counts(train_vocab, model), prior_weight
            )
        vocabulary = spill(
            _with_score_terms(word_counts, model, train_tokens + vocab_size + 1)
        )

    common = _commonest(vocabulary, common_words)
    partial_scores = map_blocks(rows, partial(_score_common_words, common), _PARTS)
    # Subtotal rows have a null word. To avoid skew, give each a unique key that matches no word.
    join_key = coalesce(
        "word", concat(lit(" "), col("row").cast("string")).cast("binary")
    )
    totals = {term: F.sum(coalesce(f"own_{term}", term)) for term in _TERMS}
    return (
        partial_scores.withColumn("word", join_key)
        .join(vocabulary.select("word", *_TERMS), "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            (~F.max("training")).alias("held_out"),
            F.sum("n_tokens").alias("n_tokens"),
            totals["n_known"].cast("long").alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            totals["base_score"].alias("base_score"),
            totals["score"].alias("score"),
        )
        .drop("row")
    )


def _count_words(block: pa.RecordBatch) -> Columns:
    words = split_words(block["text"], WHITESPACE)
    training = np.array(block["training"])
    vocab_size = len(words.vocabulary)
    train_counts = np.bincount(
        words.codes[np.repeat(training, np.diff(words.bounds))], minlength=vocab_size
    )
    return (
        pa.concat_arrays([words.vocabulary, pa.array([END_PIECE], pa.large_binary())]),
        np.append(train_counts, training.sum()),
        np.append(np.bincount(words.codes, minlength=vocab_size), len(block)),
    )


def _compute_expected_counts(train_vocab: DataFrame, model: PieceModel) -> np.ndarray:
    """Run the E-step over all training words and return the expected count for each trie node."""

    def compute_block_counts(block: pa.RecordBatch) -> Columns:
        train_counts = block["trained"].to_numpy()
        is_end = np.array(block["is_end"])
        expected = model.expected_counts(block["word"], train_counts * ~is_end)
        expected[0] = train_counts[is_end].sum()
        return np.flatnonzero(expected), expected[expected != 0]

    words = train_vocab.select(
        "word", "trained", (col("word") == END_PIECE).alias("is_end")
    )
    partial_sums = map_blocks(words, compute_block_counts, "node long, expected double")
    nodes, expected = (
        partial_sums.groupBy("node").agg(F.sum("expected")).toArrow().columns
    )
    return np.bincount(nodes.to_numpy(), expected.to_numpy(), len(model.scores))


def _with_score_terms(
    word_counts: DataFrame, model: PieceModel, smoothed_total: int
) -> DataFrame:
    """Add the ``_TERMS`` columns with each token's contribution per occurrence."""

    def score_block(block: pa.RecordBatch) -> Columns:
        return [model.log_likelihoods(block["word"])]

    scored_words = with_block_columns(
        word_counts, score_block, "score double", ["word"]
    )
    score = when(col("word") == END_PIECE, model.end_score).otherwise(col("score"))
    return scored_words.withColumns(
        {
            "n_known": signum("trained"),
            "base_score": log10((col("trained") + 1) / smoothed_total),
            "score": score / math.log(10),
        }
    )


def _commonest(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the end token followed by the most frequent words per slot, up to ``limit`` slots.

    The frequency cutoff comes from a histogram to avoid a global sort.
    """
    is_end = col("word") == END_PIECE
    slots = floor(length("word") / _SLOT_BYTES) + 1
    frequency_bucket = floor(4 * log2(col("seen") / slots))
    histogram = (
        vocabulary.filter(~is_end).groupBy(frequency_bucket).agg(F.sum(slots)).collect()
    )
    min_bucket, total_slots = math.inf, 0
    for bucket, bucket_slots in sorted(histogram, reverse=True):
        total_slots += bucket_slots
        if total_slots <= limit:
            min_bucket = bucket
    common = vocabulary.filter(is_end | (frequency_bucket >= min_bucket)).select(
        "word", *_TERMS
    )
    return common.toArrow().sort_by("word").combine_chunks()


def _score_common_words(common: pa.Table, block: pa.RecordBatch) -> Columns:
    """Emit a subtotal row per document (common words and end token), then a row per rare token."""
    words = split_words(block["text"], WHITESPACE)
    lookup_indices = words.places_in(common["word"].chunk(0))
    doc_indices = offsets_to_row_indices(words.bounds)
    rare_indices = np.flatnonzero(lookup_indices < 0)

    def pad_with_nulls(values: np.ndarray | pa.Array) -> pa.Array:
        values = pa.array(values)
        return pa.concat_arrays([values, pa.nulls(len(rare_indices), values.type)])

    def compute_subtotals(term: str) -> pa.Array:
        values = np.append(common[term].to_numpy(), 0)
        return pad_with_nulls(
            np.bincount(doc_indices, values[lookup_indices], len(block)) + values[0]
        )

    null_words = pa.nulls(len(block), pa.large_binary())
    return (
        pa.concat_arrays([block["row"], block["row"].take(doc_indices[rare_indices])]),
        pad_with_nulls(block["doc_id"]),
        pad_with_nulls(block["training"]),
        pa.concat_arrays(
            [null_words, words.vocabulary.take(words.codes[rare_indices])]
        ),
        pad_with_nulls(np.diff(words.bounds) + 1),
        *map(compute_subtotals, _TERMS),
    )
