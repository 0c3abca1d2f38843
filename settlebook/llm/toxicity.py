"""Score toxicity severity with cumulative-link ordinal regression on words and word stems.

Spark counts all terms in a bounded sample of labeled documents and selects those associated with
higher grades. The model is fitted to their sparse counts, then scores each full document within
its partition. Neither training nor scoring shuffles the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    pmod,
    sqrt,
    stddev_pop,
    when,
    xxhash64,
)

from settlebook.cluster.scratch import ScratchDir
from settlebook.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    find_run_offsets,
)
from settlebook.llm.blocks import Columns, with_block_columns, map_blocks
from settlebook.llm.ordinal import (
    SparseMatrix,
    exceedance_probabilities,
    fit_cumulative_link,
)
from settlebook.llm.words import NON_ALPHANUMERIC, split_words, text_or_empty

# Word prefixes of these byte lengths are also features, so inflected forms share weights.
_STEM_LENGTHS = (4, 5, 6, 7)
# Term counts are normalized by the square root of text length. The factor is 1 at this word count.
_SHORT_TEXT_WORDS = 50
# To select a term, its documents' mean grade must exceed the overall mean by this many standard
# errors and standard deviations, respectively. Very common words pass only the first test.
_MIN_ASSOCIATION = 3.0
_MIN_EFFECT_SIZE = 0.3


@dataclass(frozen=True)
class SeverityModel:
    """Per-term weights and the thresholds between consecutive ``grades`` (sorted ascending)."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def train_severity_model(
    docs_df: DataFrame,
    grades_df: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    penalty: float = 0.3,
    num_steps: int = 400,
) -> SeverityModel:
    """Fit on up to ``max_examples`` labeled documents and the ``max_terms`` most predictive terms.

    ``grades_df`` has ``doc_id`` and an integer ``grade`` on any ascending scale where 0 is harmless.
    Weights are non-negative, so other words cannot cancel out a toxic term.

    Null IDs and grades are dropped, as are IDs shared by different texts, since their label is
    ambiguous. An ID with multiple grades takes the highest, and duplicate examples count once.
    With a single distinct grade the model always predicts it; with none it predicts 0.
    """
    labels_df = (
        grades_df.select("doc_id", col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    # Downsample first so that the final sort receives few rows beyond the sample itself.
    id_hash = xxhash64("doc_id")
    num_labels = max(labels_df.count(), 1)
    labels_df = (
        labels_df.filter(pmod(id_hash, num_labels) < 2 * max_examples)
        .orderBy(id_hash)
        .limit(max_examples)
    )
    has_one_text = F.min(xxhash64("text")) == F.max(xxhash64("text"))
    with ScratchDir(docs_df.sparkSession) as scratch:
        examples_df = scratch.spill(
            docs_df.select("doc_id", text_or_empty().alias("text"))
            .join(broadcast(labels_df), "doc_id")
            .groupBy("doc_id", "grade")
            .agg(F.min("text").alias("text"), has_one_text.alias("has_one_text"))
            .filter("has_one_text")
            .select("text", "grade")
            .distinct()
        )
        terms = _select_predictive_terms(examples_df, max_terms)
        features_schema = "grade int, columns array<int>, values array<float>"
        table = map_blocks(
            examples_df, partial(_vectorize_examples, terms), features_schema
        ).toArrow()

    unique_grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    features = SparseMatrix(
        offsets_to_row_indices(
            lengths_to_offsets(pc.list_value_length(table["columns"]).to_numpy())
        ),
        pc.list_flatten(table["columns"]).to_numpy().astype(np.intp),
        pc.list_flatten(table["values"]).to_numpy(),
        (len(levels), len(terms)),
    )
    weights, thresholds = fit_cumulative_link(features, levels, penalty, num_steps)
    nonzero_indices = np.flatnonzero(weights)
    unique_grades = unique_grades if len(unique_grades) else np.zeros(1, np.int32)
    return SeverityModel(
        terms.take(nonzero_indices), weights[nonzero_indices], thresholds, unique_grades
    )


def score_severity(
    docs_df: DataFrame, model: SeverityModel, toxic_threshold: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and ``toxic``.

    ``toxic_probability`` is P(grade > 0); a document is toxic at or above ``toxic_threshold``.
    Rows are scored independently of their ID and of each other, without truncation, so duplicates
    get identical results. Null or empty text has no terms and gets the lowest score. Existing
    columns with an output name are overwritten, and empty input returns an empty DataFrame.
    """
    scores_schema = "expected_severity double, grade int, toxic_probability double"
    scored_df = with_block_columns(docs_df, partial(_score_block, model), scores_schema)
    return scored_df.withColumn("toxic", col("toxic_probability") >= toxic_threshold)


def _select_predictive_terms(examples_df: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms whose documents' mean grade most significantly exceeds the overall mean."""
    mean, stddev = examples_df.agg(avg("grade"), stddev_pop("grade")).first()
    if not stddev:
        return pa.array([], pa.large_binary())
    doc_freq = F.sum("holders")
    effect_size = (F.sum("grades") / doc_freq - mean) / stddev
    association = when(
        (doc_freq > 1) & (effect_size >= _MIN_EFFECT_SIZE), effect_size * sqrt(doc_freq)
    )
    top_terms_df = (
        map_blocks(
            examples_df,
            _aggregate_term_grades,
            "term binary, holders long, grades double",
        )
        .groupBy("term")
        .agg(association.alias("association"))
        .filter(col("association") >= _MIN_ASSOCIATION)
        .orderBy(desc("association"), "term")
        .limit(max_terms)
    )
    return top_terms_df.toArrow()["term"].combine_chunks().cast(pa.large_binary())


def _extract_features(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[SparseMatrix, pa.Array]:
    """Return length-normalized term counts per text and the terms used (by default, all found)."""
    words = split_words(texts, NON_ALPHANUMERIC)
    stems = [pc.binary_slice(words.vocabulary, 0, length) for length in _STEM_LENGTHS]
    # Prefix stems with a dash, which no word contains, so they cannot collide with whole words.
    candidates = [
        words.vocabulary,
        *(pc.binary_replace_slice(stem, 0, 0, b"-") for stem in stems),
    ]
    candidates = pa.concat_arrays(candidates)
    terms = candidates.unique() if terms is None else terms
    term_indices = np.array(pc.index_in(candidates, value_set=terms).fill_null(-1))
    term_indices = term_indices.reshape(len(stems) + 1, len(words.vocabulary))
    term_indices[1:][
        np.array(pc.binary_length(words.vocabulary)) < np.c_[list(_STEM_LENGTHS)]
    ] = -1

    token_terms = term_indices[:, words.codes]
    packed_coords = np.sort(
        (offsets_to_row_indices(words.bounds) << 32 | token_terms)[token_terms >= 0]
    )
    run_offsets = find_run_offsets(packed_coords)
    rows, columns = np.divmod(packed_coords[run_offsets[:-1]], 1 << 32)
    length_norm = np.sqrt(
        2 * _SHORT_TEXT_WORDS / (np.diff(words.bounds) + _SHORT_TEXT_WORDS)
    )
    return (
        SparseMatrix(
            rows,
            columns,
            np.diff(run_offsets) * length_norm[rows],
            (len(texts), len(terms)),
        ),
        terms,
    )


def _aggregate_term_grades(block: pa.RecordBatch) -> Columns:
    features, terms = _extract_features(block["text"])
    doc_freq = np.bincount(features.columns, minlength=len(terms))
    grade_sums = np.bincount(
        features.columns, block["grade"].to_numpy()[features.rows], len(terms)
    )
    return terms.filter(doc_freq > 0), doc_freq[doc_freq > 0], grade_sums[doc_freq > 0]


def _vectorize_examples(terms: pa.Array, block: pa.RecordBatch) -> Columns:
    features, _ = _extract_features(block["text"], terms)
    offsets = np.searchsorted(features.rows, np.arange(len(block) + 1))
    return (
        block["grade"],
        to_list_array(features.columns, offsets),
        to_list_array(features.values, offsets),
    )


def _score_block(model: SeverityModel, block: pa.RecordBatch) -> Columns:
    features, _ = _extract_features(block["text"], model.terms)
    exceedance_probs = exceedance_probabilities(
        features.times(model.weights), model.thresholds
    )
    grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
    median_grade = model.grades[(exceedance_probs >= 0.5).sum(axis=1)]
    return (
        grade_probs @ model.grades,
        median_grade,
        (grade_probs @ (model.grades > 0)).clip(0, 1),
    )
