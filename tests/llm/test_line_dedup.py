"""Tests that line deduplication matches a reference regardless of range and batch boundaries."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from settlebook.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SMALL_BATCH_SETTINGS,
    corpus,
    ascii_lower,
    with_conflicting_columns,
)
from tests.support import SKEW_CONF, to_multiset, configured, collect_as_dict

LINE = "twenty characters ok"


def drop_repeated_lines_reference(texts, min_chars, min_docs, choose_owner):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: choose_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize(
    ("min_chars", "min_docs", "choose", "settings"),
    [
        (3, 3, max, {}),
        (
            3,
            3,
            max,
            SKEW_CONF | SMALL_BATCH_SETTINGS | {"spark.sql.shuffle.partitions": "23"},
        ),
        (0, 2, min, SKEW_CONF | SMALL_BATCH_SETTINGS),
    ],
)
def test_deduplicated_text_matches_reference(
    spark, min_chars, min_docs, choose, settings
):
    rng = random.Random(0)

    def generate_line():
        rare_line = f"line {rng.randrange(50)}"
        return rng.choice(["hot line", " HOT line\r", "ab", "𝒳𝒳", "", rare_line])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 25)))
        for _ in range(60)
    ]
    texts += (
        ["only twice\n" * 20] * 2 + ["just thrice\n" * 20] * 3 + EDGE_CASE_TEXTS * 3
    )
    texts = dict(enumerate(texts))
    docs = corpus(spark, texts.items())
    with configured(spark, settings):
        actual = to_multiset(
            apply_bitmaps(
                docs, build_keep_bitmaps(docs, min_chars, min_docs, choose is max)
            )
        )
    assert actual == to_multiset(
        drop_repeated_lines_reference(texts, min_chars, min_docs, choose)
    )


def test_long_text_bitmap_is_run_length_encoded(spark):
    unique_lines = "\n".join(f"{LINE} {n}" for n in range(30_000))
    docs = corpus(
        spark, enumerate([LINE, f"{LINE}\n{unique_lines}\n{LINE}\n{LINE}\nend", LINE])
    )
    assert collect_as_dict(build_keep_bitmaps(docs), "doc_id", "keep_bitmap") == {
        0: [(0, 1)],
        1: [(1, 30_000), (30_003, 1)],
        2: [],
    }


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    other_line = LINE.replace("ok", "no")
    rows = [
        (1, LINE),
        (1, LINE),
        (2, LINE),
        (None, other_line),
        (3, other_line),
        (4, other_line),
    ]
    docs = with_conflicting_columns(
        corpus(spark, rows), "n_lines row document hash lines fingerprint"
    )
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [*rows[:3], (None, ""), (3, other_line), (4, "")]
    )
    assert set(to_multiset(deduped_df.select("n_lines", "row", "`a.b`"))) == {
        (1, "extra", "extra")
    }


def test_existing_count_columns_are_replaced_case_insensitively(spark, tmp_path):
    docs = with_conflicting_columns(corpus(spark, [(1, LINE)]), "N_Lines N_DROPPED")
    apply_bitmaps(docs, build_keep_bitmaps(docs)).write.parquet(f"{tmp_path}/kept")
    deduped_df = spark.read.parquet(f"{tmp_path}/kept")
    assert deduped_df.columns == ["doc_id", "text", "a.b", "n_lines", "n_dropped"]
    assert deduped_df.collect() == [(1, LINE, "extra", 1, 0)]


def test_stale_bitmap_is_not_applied_to_changed_text(spark):
    bitmaps = build_keep_bitmaps(corpus(spark, enumerate([LINE] * 3)))
    assert apply_bitmaps(corpus(spark, [(2, "new")]), bitmaps).collect() == [
        (2, "new", None, None)
    ]


def test_empty_input_produces_no_bitmaps(spark):
    assert build_keep_bitmaps(corpus(spark, [])).isEmpty()


def test_bitmap_join_spreads_hot_key_across_partitions(spark):
    footer = "the same footer under every text"
    rows = [(n, f"own {n}\n{footer}") for n in [0, 1, *[2] * 400]]
    with configured(spark, SKEW_CONF):
        docs = corpus(spark, rows, partitions=16)
        deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs))
        actual = deduped_df.select("doc_id", "text", spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        [rows[0], (1, "own 1"), *[(2, "own 2")] * 400]
    )
    assert max(to_multiset(row[2:] for row in actual).values()) < 200
