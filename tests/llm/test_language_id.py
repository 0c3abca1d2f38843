"""Tests for language ID: gradient correctness, full-text scoring and held-out accuracy."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from settlebook.llm import inputs, queries
from settlebook.llm.language_id import (
    ByteConvNet,
    identify_language,
    train_language_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, corpus, with_conflicting_columns
from tests.support import to_multiset

# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"ab": ["abc", "def"], "ba": ["cba", "fed"]}


def generate_language_text(language, num_words, seed=0):
    return " ".join(random.Random(seed).choices(SYLLABLES[language], k=num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(lang, 40, seed), lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "xx"), ("123", "yy"), ("abc", None)]
    return spark.createDataFrame(rows, ["text", "lang"])


@pytest.fixture(scope="module")
def network(labelled):
    return train_language_model(labelled, max_windows=100, steps=60)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = ByteConvNet.untrained(["a", "b", "c"], rng)
    network = ByteConvNet(
        initial.languages, *(weights.astype(float) for weights in initial.weights)
    )
    network = replace(network, output=rng.normal(size=network.output.shape))
    windows = rng.integers(257, size=(6, 12))
    labels = rng.integers(3, size=6)

    def loss():
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        delta = 1e-7 * rng.normal(size=weights.shape)
        loss_before = loss()
        if weights is network.filters:
            delta *= weights != 0
        weights += delta
        assert loss() - loss_before == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).filter("held_out")
    rows = predictions_df.join(inputs.documents(spark, sample_dir), "doc_id").collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_training_uses_only_labelled_texts_with_letters_and_is_partition_invariant(
    labelled, network
):
    assert network.languages == ["ab", "ba"]
    retrained = train_language_model(labelled.repartition(5), max_windows=100, steps=60)
    assert np.array_equal(retrained.filters, network.filters)


def test_long_text_is_scored_without_truncation(spark, network):
    docs = corpus(
        spark,
        [
            (
                1,
                f"{generate_language_text('ab', 30_000)} {generate_language_text('ba', 70_000)}",
            )
        ],
    )
    (row,) = identify_language(docs, network).collect()
    assert (row.lang_pred, row.score) == ("ba", pytest.approx(0.7, abs=0.02))


def test_language_is_undetermined_iff_text_has_no_letters(spark, network):
    for row in identify_language(
        corpus(spark, enumerate([*EDGE_CASE_TEXTS, "😀 12"])), network
    ).collect():
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == (row.score > 0) == has_letter


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, network):
    rows = [(doc_id, generate_language_text("ab", 20)) for doc_id in (None, 1, 1)]
    result_df = identify_language(
        with_conflicting_columns(corpus(spark, rows), "lang score lang_pred"), network
    )
    assert to_multiset(result_df.select("doc_id", "lang_pred")) == to_multiset(
        (row[0], "ab") for row in rows
    )


def test_handles_empty_input_and_single_language(spark, labelled, network):
    assert identify_language(corpus(spark, []), network).isEmpty()
    for lang in ("und", "ba"):
        constant_model = train_language_model(labelled.filter(col("lang") == lang))
        assert (
            identify_language(corpus(spark, [(1, "abc")]), constant_model)
            .first()
            .lang_pred
            == lang
        )
