"""Tests for license detection by diagonal voting: exact name matches and fuzzy notice matches."""

import random
import re

import pytest

from settlebook.llm import queries
from settlebook.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from settlebook.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    corpus,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, column, final_plan, collect_as_dict


def reference_search(doc_id, text):
    words = alphanumeric_words(text)
    positions = []
    labels = set()
    for label, name, _ in FAMILY_NAMES:
        name = alphanumeric_words(name)
        match_starts = [
            n for n in range(len(words)) if words[n : n + len(name)] == name
        ]
        positions += match_starts
        labels |= {label} if match_starts else set()
    bounds = min(positions, default=None), max(positions, default=None)
    return doc_id, len(words), len(positions), *bounds, ",".join(sorted(labels))


def test_family_name_detection_matches_reference_search(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    parts = [
        "GNU general",
        "public",
        "public license",
        "License",
        "cc",
        "BY",
        "mit",
        "apache",
        "é",
    ]
    texts = [rng.choice(" -_\n").join(rng.choices(parts, k=30)) for _ in range(100)]
    texts += [*EDGE_CASE_TEXTS, "cc by " * 3_000, "gnu general public"]
    texts += [f"{generate_text(0, 200_000)} MIT license"]
    texts += [text for (text,) in read_rows(sample_dir, "documents", "text")]
    corpus(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.document_licenses(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian", final_plan(result_df)
    )
    rows = result_df.collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        reference_search(*row) for row in enumerate(texts)
    )
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == bool(row.labels)


def test_adjacent_diagonals_merge_into_one_span_within_edit_limit(spark):
    words = [f"t{n}" for n in range(40)]
    texts = {
        "exact": words,
        "inserted": [*words[:10], "x", "y", *words[10:30], "z", *words[30:]],
        "deleted and changed": [*words[:10], *words[13:25], "x", *words[26:]],
        "twice": [*words, *words],
        "at the limit": [*words[:16], *["x"] * 8, *words[24:]],
        "past the limit": [*words[:16], *["x"] * 9, *words[25:]],
        "halves swapped": [*words[20:], *words[:20]],
    }
    docs = corpus(
        spark, enumerate(" ".join(["a", "b", *text, "c"]) for text in texts.values())
    )
    matches = collect_as_dict(
        scan_licenses(docs, [Template("t", " ".join(words), 20)]), "doc_id", "matches"
    )
    spans = [
        [(m.first_word, m.end_word, m.similarity) for m in matches[n]]
        for n in sorted(matches)
    ]
    assert dict(zip(texts, spans)) == {
        "exact": [(2, 42, 1)],
        "inserted": [(2, 45, pytest.approx(37 / 40))],
        "deleted and changed": [(2, 39, pytest.approx(36 / 40))],
        "twice": [(2, 42, 1), (42, 82, 1)],
        "at the limit": [(2, 42, pytest.approx(32 / 40))],
        "past the limit": [],
        "halves swapped": [],
    }


def test_detects_each_standard_notice_when_reworded(spark):
    reworded = [notice.text.replace(" ", " really ", 1).upper() for notice in NOTICES]
    matches = collect_as_dict(
        scan_licenses(corpus(spark, enumerate(reworded)), NOTICES), "doc_id", "matches"
    )
    assert {n: [match.template for match in matches[n]] for n in matches} == {
        n: [n] for n in matches
    }


def min_edit_distance(template, words, anywhere):
    """Return the edit distance to ``words``, or to its closest contiguous span if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(words) + 1)]
    for i, template_word in enumerate(template, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != template_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def edited_words(rng, words, num_edits):
    """Apply random edits, then randomly pad with fragments of ``words`` to add spurious votes."""
    result = list(words)
    for _ in range(num_edits):
        position, (num_deleted, num_inserted) = rng.randrange(len(result)), rng.choice(
            [(0, 1), (1, 1), (1, 0)]
        )
        result[position : position + num_deleted] = ["x"] * num_inserted
    return [
        *words[: rng.choice([0, 0, 3, 5])],
        *result,
        *words[rng.choice([99, 99, -3, -5]) :],
    ]


def test_spans_within_edit_limit_match_at_minimum_distance(spark):
    rng = random.Random(0)
    templates = [*NOTICES, Template("loose", "p q r s t u v w", 50)]
    template_words = [alphanumeric_words(template.text) for template in templates]
    max_edits = [
        len(words) * template.edit_percent // 100
        for words, template in zip(template_words, templates)
    ]
    template_ids = [*range(len(templates))] * 100
    texts = [
        edited_words(rng, template_words[n], rng.randrange(max_edits[n] + 3))
        for n in template_ids
    ]
    result_df = scan_licenses(corpus(spark, enumerate(map(" ".join, texts))), templates)
    for doc_id, matches in collect_as_dict(result_df, "doc_id", "matches").items():
        n, words = template_ids[doc_id], texts[doc_id]
        template_matches = [match for match in matches if match.template == n]
        distances = [
            round((1 - match.similarity) * len(template_words[n]))
            for match in template_matches
        ]
        spans = [words[match.first_word : match.end_word] for match in template_matches]
        assert distances == [
            min_edit_distance(template_words[n], span, anywhere=False) for span in spans
        ]
        min_distance = min_edit_distance(template_words[n], words, anywhere=True)
        assert min(distances, default=None) == (
            min_distance if min_distance <= max_edits[n] else None
        )
        assert len(set(template_matches)) == len(template_matches)


def test_detects_every_occurrence_of_repeated_notice(spark):
    result_df = scan_licenses(
        corpus(spark, enumerate(f"{n.text} " * 500 for n in NOTICES)), NOTICES
    )
    for doc_id, n_words, matches in result_df.collect():
        assert [
            (match.first_word, match.template, match.similarity) for match in matches
        ] == [
            (first_word, doc_id, 1) for first_word in range(0, n_words, n_words // 500)
        ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "cc by"), (1, "cc by"), (1, "cc by"), (1, "by cc")]
    result_df = scan_licenses(
        with_conflicting_columns(corpus(spark, rows), "words matches row template gram")
    )
    assert to_multiset(
        (row.doc_id, len(row.matches)) for row in result_df.collect()
    ) == to_multiset([(None, 1), (1, 1), (1, 1), (1, 0)])


def test_handles_empty_input_and_template_without_words(spark):
    assert scan_licenses(corpus(spark, [])).isEmpty()
    wordless_templates = [Template("none", "?")]
    assert column(
        scan_licenses(corpus(spark, [(1, "a")]), wordless_templates), "matches"
    ) == [[]]
