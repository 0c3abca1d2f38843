"""Exact deduplication tests: texts are grouped if and only if identical, for any merge tree shape."""

import hashlib
import random

import pytest
from pyspark.sql.functions import length

from settlebook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import SKEW_CONF, to_multiset, configured, final_plan

# Read each file as a separate partition, so that each is a leaf of the merge tree.
MANY_PARTITIONS_SETTINGS = {"spark.sql.files.openCostInBytes": "1g"}


def reference_dedup(rows, select_id):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, select_id(group_ids), len(group_ids), doc_id == select_id(
            group_ids
        ), digest


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    long_text = generate_text(0, 200_000)
    texts = (
        ["hot"] * 150
        + [f"text {rng.randrange(120)}" for _ in range(300)]
        + EDGE_CASE_TEXTS * 2
    )
    texts += ["Hot", "hot ", long_text, long_text, f"{long_text}."]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    return list(zip(ids, texts))


@pytest.mark.parametrize(("fan_in", "merges", "choose"), [(2, 4, min), (4, 2, max)])
def test_merge_levels_preserve_canonical_id_and_total_count(
    spark, rows, fan_in, merges, choose
):
    with configured(spark, SKEW_CONF | MANY_PARTITIONS_SETTINGS):
        result = find_exact_duplicates(
            corpus(spark, rows, 11), choose is max, fan_in, merge_rows=25
        )
        assert to_multiset(result) == to_multiset(reference_dedup(rows, choose))
        assert final_plan(result).count("FlatMapGroupsInArrow") == merges


def test_hash_collisions_do_not_merge_distinct_texts(spark, rows):
    result = find_exact_duplicates(
        corpus(spark, rows), digest=lambda text: length(text) % 2
    )
    assert to_multiset(result) == to_multiset(reference_dedup(rows, min))


@pytest.mark.parametrize("keep_largest", [False, True])
def test_keeps_one_row_per_text_with_duplicate_rows_and_null_ids(spark, keep_largest):
    rows = [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "c"), (None, "c")]
    result = find_exact_duplicates(corpus(spark, rows), keep_largest).drop(
        "text_sha256"
    )
    expected = [(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (1, 1, 1, True)]
    assert to_multiset(result) == to_multiset(
        [*expected, (None, None, 2, True), (None, None, 2, False)]
    )


def test_deduplication_preserves_conflicting_columns(spark):
    docs = with_conflicting_columns(
        corpus(spark, enumerate("aab")), "row original kept proof digest"
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated) == to_multiset(docs.filter("doc_id != 1"))


def test_empty_table_has_no_duplicates(spark):
    assert find_exact_duplicates(corpus(spark, [])).isEmpty()
