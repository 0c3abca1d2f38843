"""Tests for the ordinal toxicity model: parameter recovery, severity order and held-out accuracy.

The toxic words in these texts are synthetic test data.
"""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from settlebook.llm import inputs
from settlebook.llm.identity import in_fold
from settlebook.llm.ordinal import SparseMatrix, fit_cumulative_link
from settlebook.llm.toxicity import score_severity, train_severity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, column

TOXIC_WORDS_BY_GRADE = {0: "", 1: "dolt", 2: "dolt knave", 5: "dolt knave blackguard"}


def make_comment(seed, grade):
    return f"{generate_text(seed, 40, vocabulary=60)} {TOXIC_WORDS_BY_GRADE[grade]}"


def grades(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, grade int")


@pytest.fixture(scope="module")
def model(spark):
    labels = dict(enumerate([0, 0, 0, 1, 2, 5] * 60))
    docs = corpus(
        spark,
        [(n, make_comment(n, grade)) for n, grade in labels.items()] + [(None, "dolt")],
    )
    edge_case_labels = [(None, 5), (0, None), (5, 0), (999, 1)]
    return train_severity_model(
        with_conflicting_columns(docs, "grade"),
        grades(spark, [*labels.items(), *edge_case_labels]),
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, 0.7, 0.0]
    thresholds = [0.5, 1.5, 3.0]
    dense = rng.poisson(0.6, size=(100_000, 3))
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(*dense.nonzero(), dense[dense > 0], dense.shape)
    fitted = fit_cumulative_link(features, levels, penalty=0.3, steps=400)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.04)


def test_shared_weights_predict_every_grade_on_unseen_texts(spark, model):
    assert model.grades.tolist() == list(TOXIC_WORDS_BY_GRADE)
    assert (np.diff(model.thresholds) > 0).all()
    scored_df = score_severity(
        corpus(spark, [(g, make_comment(1_000 + g, g)) for g in TOXIC_WORDS_BY_GRADE]),
        model,
    )
    for row in scored_df.collect():
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert row.expected_severity == pytest.approx(row.doc_id, abs=0.3)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_sample_dir):
    docs = inputs.documents(spark, large_sample_dir)
    labels_df = inputs.read_severity_grades(spark, large_sample_dir)
    model = train_severity_model(docs, labels_df.filter(~in_fold(0, 4)))
    held_out_df = docs.join(
        labels_df.filter(in_fold(0, 4)).withColumnRenamed("grade", "given"), "doc_id"
    )
    rejection_rate = avg(col("toxic").cast("int")).alias("rejected")
    rate_by_grade = dict(
        score_severity(held_out_df, model)
        .groupBy("given")
        .agg(rejection_rate)
        .collect()
    )
    assert rate_by_grade[0] <= 0.005
    assert rate_by_grade[1] >= 0.9


def test_flags_long_text_with_toxic_suffix_but_not_edge_case_texts(spark, model):
    long_text = generate_text(0, 200_000, vocabulary=60)
    docs = corpus(
        spark,
        enumerate([long_text + " dolt knave" * 2_000, long_text, *EDGE_CASE_TEXTS]),
    )
    assert column(score_severity(docs, model).filter("toxic"), "doc_id") == [0]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        corpus(spark, [(None, "dolt"), (1, "w1"), (1, "w1")]), "toxic grade"
    )
    result_df = score_severity(docs, model).select("doc_id", "toxic")
    assert to_multiset(result_df) == to_multiset([(None, True), (1, False), (1, False)])


def test_training_sample_is_capped_at_max_examples(spark):
    docs = corpus(spark, [(n, f"text{n}") for n in range(40)])
    model = train_severity_model(
        docs, grades(spark, [(n, n) for n in range(40)]), max_examples=9
    )
    assert len(model.grades) == 9


def test_id_with_conflicting_texts_is_excluded_from_training_sample(spark):
    rows = [(0, f"text{n}") for n in range(200)] + [
        (1, "mild"),
        (2, "dolt"),
        (2, "dolt"),
    ]
    model = train_severity_model(
        corpus(spark, rows), grades(spark, [(0, 7), (1, 0), (2, 1)])
    )
    assert model.grades.tolist() == [0, 1]


def test_handles_empty_input_and_single_grade(spark, model):
    assert score_severity(corpus(spark, []), model).isEmpty()
    docs = corpus(spark, [(1, "dolt"), (2, None)])
    for labels, expected in [([], 0), ([(1, 3)], 3)]:
        constant_model = train_severity_model(docs, grades(spark, labels))
        assert (
            column(score_severity(docs, constant_model), "expected_severity")
            == [expected] * 2
        )
