"""Decontamination tests: FM-index search matches brute force, and spans cover exactly the matched words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm.decontamination import remove_contaminated_spans, find_contamination
from settlebook.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, column, collect_as_dict

SYMBOLS = st.lists(st.integers(1, 5), min_size=1, max_size=200)


def items(spark, rows):
    return corpus(spark, rows, key="item_id")


def reference_search(text, benchmark, window):
    words = alphanumeric_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item = alphanumeric_words(item)
        size = min(window, len(item))
        ngrams = {tuple(item[n : n + size]) for n in range(len(item) - size + 1)} - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@given(SYMBOLS)
@settings(database=None, deadline=None)
def test_suffixes_are_sorted(symbols):
    terminated = [*symbols, 0]
    expected = sorted(range(len(terminated)), key=lambda start: terminated[start:])
    assert list(build_suffix_array(np.array(terminated))) == expected


@given(SYMBOLS, st.data(), st.sampled_from([1, 3, 16]))
@settings(database=None, deadline=None)
def test_fm_index_locates_all_occurrences(symbols, data, sample_every):
    pattern = data.draw(
        st.lists(st.sampled_from([*symbols, -1]), min_size=1, max_size=4)
    )
    index = FMIndex(np.array(symbols), sample_every)
    (start,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        n for n in range(len(symbols)) if symbols[n : n + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 300, "benchmark_bytes": 150}])
def test_hits_match_brute_force_regardless_of_shard_and_pass_size(spark, limits):
    rng = random.Random(1)
    texts = [
        generate_text(n, rng.randrange(60), vocabulary=6) for n in range(80)
    ] + EDGE_CASE_TEXTS
    benchmark = [
        (n, generate_text(-n, rng.randrange(2, 9), vocabulary=6)) for n in range(1, 14)
    ]
    benchmark += [(None, "X"), (20, None), (21, "?"), (9, "b")]
    benchmark += [(22, "ab AB ab ab ab"), (22, "École")]
    docs = corpus(spark, enumerate(texts))
    result = find_contamination(
        docs, items(spark, benchmark * 2), window=4, **limits
    ).collect()
    assert len(result) == len(texts)
    for row in result:
        n_words, hit_positions, item_ids = reference_search(row.text, benchmark, 4)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [span.first_word for span in row.spans] == sorted(
            n for n in hit_positions if n - 1 not in hit_positions
        )
        assert [span.end_word for span in row.spans] == sorted(
            {n + 1 for n in hit_positions} - hit_positions
        )


def test_applies_five_percent_threshold_and_matches_at_end_of_long_text(spark):
    passage = " ".join(f"test{n}" for n in range(13))
    docs = corpus(
        spark,
        [(size, f"{generate_text(0, size)} {passage}") for size in (247, 248, 300_000)],
    )
    result = find_contamination(docs, items(spark, [(1, passage)]))
    assert to_multiset(result.select("doc_id", "n_hit", "contaminated")) == to_multiset(
        [(247, 13, True), (248, 13, False), (300_000, 13, False)]
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = corpus(spark, enumerate(["b a", "b a", "", "b a"]), partitions=1)
    assert (
        column(find_contamination(docs, items(spark, [(1, "a b")])), "n_hit") == [0] * 4
    )


def test_removing_spans_preserves_remaining_text(spark):
    docs = corpus(
        spark, enumerate(["Où? Two, WORDS; é two words", "two words", "clean", None])
    )
    cleaned = remove_contaminated_spans(
        find_contamination(docs, items(spark, [(1, "two words")]))
    )
    assert collect_as_dict(cleaned, "doc_id", "text") == {
        0: "Où? ; é ",
        1: "",
        2: "clean",
        3: None,
    }


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        corpus(spark, [(None, "a b"), (1, "a"), (1, "a")]), "N_HIT spans item_id"
    )
    result = find_contamination(docs, items(spark, [(1, "a")]))
    assert to_multiset(
        result.select("doc_id", "n_hit", "item_id", "`a.b`")
    ) == to_multiset((doc_id, 1, "extra", "extra") for doc_id in (None, 1, 1))


def test_empty_tables(spark):
    assert find_contamination(corpus(spark, []), items(spark, [(1, "a")])).isEmpty()
    empty_benchmark_result = find_contamination(
        corpus(spark, [(1, "a"), (2, None)]), items(spark, [])
    )
    assert column(empty_benchmark_result, "contaminated") == [False, False]
