"""Jaccard similarity tests: the vertical join returns the same pairs as an all-pairs comparison."""

import random
from itertools import combinations

import pytest

from settlebook.llm import jaccard
from settlebook.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from settlebook.scaling.skew import ROWS_PER_KEY_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    whitespace_words,
    with_conflicting_columns,
)
from tests.support import SKEW_CONF, to_multiset, column, configured, collect_as_dict


def shingles(text, n):
    words = whitespace_words(text)
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def reference_similar_pairs(shingle_sets, threshold_pct):
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            yield left_id, right_id, len(left & right), len(left & right) / len(
                left | right
            )


def reference_components(shingle_sets, threshold_pct):
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, *_ in reference_similar_pairs(shingle_sets, threshold_pct):
        merged = components[left_id] | components[right_id]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(members), len(members))
        for doc_id, members in components.items()
    ]


def families(seed):
    """Generate texts by successive small edits, so that many pairs are near any similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(seed * 100 + n, rng.randrange(1, 90), vocabulary=40).split()
        for n in range(12)
    ]
    for _ in range(220):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(3)] = rng.choices(
                "Aab", k=rng.randrange(3)
            )
        texts.append(words)
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return dict(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("n", "percent", "fragments", "settings"),
    [(5, 75, 4, {}), (2, 60, 7, {**SKEW_CONF, ROWS_PER_KEY_SETTING: "12"})],
)
def test_components_match_brute_force(
    spark, monkeypatch, n, percent, fragments, settings
):
    monkeypatch.setattr(jaccard, "_TILE", 3)
    texts = families(n)
    with configured(spark, settings):
        result = cluster_near_duplicates(
            corpus(spark, texts.items()), n, percent, fragments
        )
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    assert to_multiset(result) == to_multiset(
        reference_components(shingle_sets, percent)
    )


def test_similar_pairs_of_distinct_shingle_sets_match_brute_force(spark):
    texts, set_ids = families(3), {}
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    for doc_id, ngrams in shingle_sets.items():
        set_ids.setdefault(ngrams, doc_id if ngrams else None)
    pairs, membership = find_similar_pairs(corpus(spark, texts.items()))
    assert to_multiset(pairs) == to_multiset(
        reference_similar_pairs(
            {set_id: ngrams for ngrams, set_id in set_ids.items()}, 75
        )
    )
    assert to_multiset(membership) == to_multiset(
        (doc_id, len(ngrams), set_ids[ngrams])
        for doc_id, ngrams in shingle_sets.items()
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    prefix = generate_text(0, 60_000)
    texts = ["a b c d e f g", "A  b c d e f g\nh", "p q r s t u", "p q r s t u v"]
    texts += [
        prefix,
        f"{prefix} {generate_text(1, 19_000)}",
        f"{prefix} {generate_text(2, 21_000)}",
    ]
    result = cluster_near_duplicates(corpus(spark, enumerate(texts)))
    assert collect_as_dict(result, "doc_id", "component_id") == dict(
        enumerate([0, 0, 2, 3, 4, 4, 6])
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs in each overlap computation."""
    pair_counts = []
    count_overlaps = jaccard._VerticalJoin._links

    def record_pair_count(join, pairs):
        pair_counts.append(pairs.count())
        return count_overlaps(join, pairs)

    monkeypatch.setattr(jaccard._VerticalJoin, "_links", record_pair_count)
    return pair_counts


def test_near_duplicate_cluster_needs_about_one_comparison_per_document(
    spark, compared
):
    words, size = generate_text(0, 120).split(), 2_000
    texts = [
        " ".join([*words[: n % 120], f"own{n}", *words[n % 120 :]]) for n in range(size)
    ]
    assert set(
        column(cluster_near_duplicates(corpus(spark, enumerate(texts))), "component_id")
    ) == {0}
    assert sum(compared) < 2 * size


def test_cluster_selects_new_hub_when_first_hub_is_dissimilar(spark, compared):
    prefix = generate_text(0, 60)
    suffix = generate_text(1, 20)
    boilerplate = generate_text(2, 20)
    size = 1_500
    texts = [f"{prefix} {suffix} own{n} and more" for n in range(size)] + [
        f"{prefix} {boilerplate}"
    ]
    texts += [
        f"{generate_text(n, 30)} {boilerplate} {suffix * (n < 300)}"
        for n in range(10, 4_000)
    ]
    result = cluster_near_duplicates(corpus(spark, enumerate(texts)))
    assert to_multiset(result.select("component_size")) == {
        (size,): size,
        (1,): len(texts) - size,
    }
    assert len(compared) == 3
    assert sum(compared) < 3 * size


def test_keeps_one_row_per_cluster_with_duplicate_rows_null_ids_and_conflicting_columns(
    spark,
):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "A b"),
        (2, "c"),
        (None, "d"),
        (3, None),
        (3, None),
    ]
    docs = with_conflicting_columns(
        corpus(spark, rows), "row member n_shingles sample size"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        [(2, "a b"), *rows[3:]]
    )


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(corpus(spark, [])).isEmpty()
