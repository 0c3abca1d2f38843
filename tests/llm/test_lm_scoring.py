"""Tests for lattice sums over all segmentations and document scoring from corpus-wide counts."""

import math
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from settlebook.llm import inputs, lm_scoring, queries
from settlebook.llm.identity import in_fold
from settlebook.llm.lattice import END_PIECE, PieceModel
from settlebook.llm.lm_scoring import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    read_rows,
    whitespace_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, column, collect_as_dict

WEIGHTS = {bytes([byte]): 1 for byte in range(256)}
WEIGHTS |= {
    END_PIECE: 9,
    b" ": 30,
    b"a": 40,
    b" a": 20,
    b"ab": 25,
    b"aba": 7,
    b" w1": 5,
    "é".encode(): 3,
}
PIECE_PROBABILITIES = {
    piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}
MODEL = PieceModel.from_scores(
    {piece: math.log(weight) for piece, weight in WEIGHTS.items()}
)


def segmentations(word_bytes):
    if not word_bytes:
        yield []
    for end in range(1, len(word_bytes) + 1):
        if word_bytes[:end] in PIECE_PROBABILITIES:
            yield from (
                [word_bytes[:end], *rest] for rest in segmentations(word_bytes[end:])
            )


def chance(pieces):
    return math.prod(PIECE_PROBABILITIES[piece] for piece in pieces)


def word_probability(word):
    return sum(map(chance, segmentations(f" {word}".encode())))


def score_unigrams_reference(rows, is_held_out):
    tokens_by_doc = {doc_id: [*whitespace_words(text), None] for doc_id, text in rows}
    counts = Counter(
        t
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for t in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        num_in_vocab = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ), num_in_vocab, total, pytest.approx(base_score)


def test_forward_algorithm_sums_over_all_segmentations():
    words = ["a", "abababa", "aabéba", "zzz", "日本"]
    expected = [math.log(word_probability(word)) for word in words]
    assert MODEL.log_likelihoods(pa.array(words)) == pytest.approx(expected)


def write_sentencepiece_model(path, probabilities):
    """Write a synthetic SentencePiece protobuf with each piece's text, score and type."""
    unknown_type, normal_type = 2, 1
    pieces = [(b"<unk>", 0, unknown_type)]
    pieces += [
        (text.encode(), math.log(p), normal_type) for text, p in probabilities.items()
    ]
    entries = [
        b"\x0a%c%b\x15%b\x18%c"
        % (len(text), text, struct.pack("<f", score), piece_type)
        for text, score, piece_type in pieces
    ]
    path.write_bytes(b"".join(b"\x0a%c%b" % (len(entry), entry) for entry in entries))
    return str(path)


def test_segmentations_are_weighted_by_unigram_model_scores(tmp_path):
    probabilities = {"▁": 0.3, "▁a": 0.1, "a": 0.25, "b": 0.15, "ab": 0.2, "z": 1e-12}
    model = PieceModel.from_sentencepiece(
        write_sentencepiece_model(tmp_path / "unigram.model", probabilities)
    )
    expected = 0.3 * 0.25 * 0.15 + 0.3 * 0.2 + 0.1 * 0.15
    assert model.log_likelihoods(pa.array(["ab"])) == pytest.approx(
        [math.log(expected)]
    )


def test_multi_megabyte_word_is_scored_without_truncation():
    unit_probability = sum(map(chance, segmentations(b"zababa")))
    expected = math.log(PIECE_PROBABILITIES[b" "]) + 400_000 * math.log(
        unit_probability
    )
    assert MODEL.log_likelihoods(pa.array(["zababa" * 400_000])) == pytest.approx(
        [expected]
    )


def test_long_unsplittable_word_does_not_underflow():
    (log_likelihood,) = MODEL.log_likelihoods(pa.array(["ab" * 10_000]))
    assert 10_000 * math.log(PIECE_PROBABILITIES[b"ab"]) < log_likelihood < -10_000


def test_expected_counts_weight_segmentations_by_posterior():
    expected = Counter()
    for word, count in [("ababa", 3), ("ba", 2)]:
        for pieces in segmentations(f" {word}".encode()):
            for piece in pieces:
                expected[piece] += count * chance(pieces) / word_probability(word)
    actual = MODEL.expected_counts(pa.array(["ababa", "ba"]), np.array([3, 2]))
    assert sorted(actual[actual > 0]) == pytest.approx(sorted(expected.values()))


@pytest.mark.parametrize("common_words", [0, 5, 1_000])
def test_scores_are_independent_of_broadcast_vocabulary(spark, common_words):
    rows = list(
        enumerate(
            [generate_text(n, n, vocabulary=n + 1) for n in range(40)] + EDGE_CASE_TEXTS
        )
    )
    rows.append((99, "aba w1 " * 100_000))
    is_training = col("doc_id") % 3 != 0
    actual = score_documents(
        corpus(spark, rows), MODEL, is_training, 0, common_words=common_words
    )
    actual = sorted(actual.collect())
    assert [row[:6] for row in actual] == list(
        score_unigrams_reference(rows, lambda doc_id: doc_id % 3 == 0)
    )
    for row, (_, text) in zip(actual, rows):
        word_counts = Counter(whitespace_words(text))
        terms = [
            count * math.log10(word_probability(word))
            for word, count in word_counts.items()
        ]
        assert row.score == pytest.approx(
            sum(terms) + math.log10(PIECE_PROBABILITIES[END_PIECE])
        )


def test_frequent_long_word_is_broadcast_within_size_limit(spark, monkeypatch):
    broadcast_tables = []
    original_commonest = lm_scoring._commonest

    def spy_commonest(vocabulary, limit):
        broadcast_tables.append(original_commonest(vocabulary, limit))
        return broadcast_tables[-1]

    monkeypatch.setattr(lm_scoring, "_commonest", spy_commonest)
    long_word = "-" * 200
    oversized_word = "z" * 50_000
    docs = corpus(
        spark,
        [(n, f"{long_word} a own{n} {oversized_word * (n < 20)}") for n in range(60)],
    )
    broadcast_df, baseline_df = (
        score_documents(docs, MODEL, lit(True), 0, common_words=n) for n in (8, 0)
    )
    assert broadcast_tables[0]["word"].to_pylist() == [
        END_PIECE,
        long_word.encode(),
        b"a",
    ]
    assert collect_as_dict(broadcast_df, "doc_id", "score") == pytest.approx(
        collect_as_dict(baseline_df, "doc_id", "score")
    )


def test_job_uses_corpus_wide_counts_and_em_improves_held_out_scores(spark, sample_dir):
    adapted_df = queries.document_likelihoods(spark, sample_dir)
    rows = sorted(read_rows(sample_dir, "documents", "doc_id", "text"))
    expected = score_unigrams_reference(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert [row[:6] for row in sorted(adapted_df.collect())] == list(expected)

    model = PieceModel.from_sentencepiece(
        inputs.get_tokenizer_path(inputs.SUBWORD_MODEL_FILE)
    )
    baseline_df = score_documents(
        inputs.documents(spark, sample_dir), model, ~in_fold(2, 7), em_steps=0
    )
    before, after = (
        sum(column(df.filter("held_out"), "score")) for df in (baseline_df, adapted_df)
    )
    assert 0.9 * before < after < 0


def test_held_out_texts_do_not_leak_into_training(spark):
    def score_training_doc(held_out_text):
        docs = corpus(spark, [(0, "ab aba"), (1, held_out_text)])
        return to_multiset(
            score_documents(docs, MODEL, col("doc_id") == 0).filter("doc_id = 0")
        )

    assert score_training_doc("ab") == score_training_doc("zz a a a")


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        corpus(spark, [(1, "a"), (1, "a"), (None, "b")]), "training word score row"
    )
    result_df = score_documents(docs, MODEL, col("doc_id") > 0).drop(
        "base_score", "score"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, False, 2, 2, 4), (1, False, 2, 2, 4), (None, True, 2, 1, 4)]
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(corpus(spark, [(1, "a b")]), MODEL, lit(False))
    assert untrained_df.drop("score").collect() == [(1, True, 3, 0, 0, 0.0)]
    assert score_documents(corpus(spark, []), MODEL, lit(True)).isEmpty()
