"""Byte-level BPE tests: token IDs match tiktoken, offsets match tokenizers, and decoding is lossless."""

import base64
import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from settlebook.llm import byte_bpe
from settlebook.llm.byte_bpe import ByteBPE, decode, encode
from settlebook.llm.inputs import BPE_RANKS_FILE, get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

# The pre-tokenization regex that corresponds to the rank file.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x1c\x85\xa0\N{LINE SEPARATOR}\N{MONGOLIAN VOWEL SEPARATOR}'aé1",
    "  ",
    "'s",
]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBPE.from_rank_file(get_tokenizer_path(BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split, Path(get_tokenizer_path(BPE_RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
@settings(database=None, deadline=None, max_examples=500, derandomize=True)
def test_chunking_preserves_tokens(vocabulary, expected_ids, text):
    ids, _ = vocabulary.encode(pa.array([text]))
    assert ids.tolist() == expected_ids(text)


def ids_by_text(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_chunk_boundaries_are_correct_for_all_ascii_pairs(vocabulary, expected_ids):
    pairs = map("".join, product(map(chr, range(128)), repeat=2))
    texts = [
        template % pair
        for pair in pairs
        for template in ("%s", "we'%se'll", " %s  1", "é%ss")
    ]
    assert ids_by_text(vocabulary, texts) == list(map(expected_ids, texts))


def test_chunk_cache_respects_size_limit_and_preserves_tokens(
    monkeypatch, expected_ids
):
    monkeypatch.setattr(byte_bpe, "_MEMORY_BYTES", 6_000)
    vocabulary = ByteBPE.from_rank_file(get_tokenizer_path(BPE_RANKS_FILE))
    cache_sizes = []
    for seed in range(30):
        texts = [
            generate_text(seed, 60, vocabulary=400),
            "",
            "z" * 7_000 * (seed == 20),
        ]
        assert ids_by_text(vocabulary, texts) == list(map(expected_ids, texts))
        cache_sizes.append(vocabulary._remembered.nbytes)
    assert 4_000 < max(cache_sizes) <= 6_000
    assert cache_sizes != sorted(cache_sizes)


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, sample_dir, vocabulary, expected_ids
):
    texts = [text for (text,) in read_rows(sample_dir, "documents", "text")]
    texts += [*EDGE_CASE_TEXTS, "<|endoftext|>", "z" * 5_000, generate_text(0, 400_000)]
    rows = encode(
        corpus(spark, enumerate(texts)), vocabulary, decode_again=True
    ).toArrow()
    assert len(rows) == len(texts)
    for row in rows.select(["text", "ids", "n_tokens", "decoded"]).to_pylist():
        assert row["ids"] == expected_ids(row["text"] or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["ids"]),
            (row["text"] or "").encode(),
        )


def test_offsets_match_huggingface_tokenizers(spark, vocabulary):
    rng = random.Random(0)
    reference = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = [
        "".join(rng.choices([*EDGE_CASE_FRAGMENTS, "𝒳", "語", " word"], k=30))
        for _ in range(50)
    ]
    for row in encode(
        corpus(spark, enumerate(texts + EDGE_CASE_TEXTS)), vocabulary
    ).collect():
        assert (
            list(zip(row.starts, row.ends)) == reference.encode(row.text or "").offsets
        )


def test_decode_replaces_truncated_characters_and_invalid_ids(
    spark, vocabulary, expected_ids
):
    ids = expected_ids("a𝒳")
    rows = [(ids,), (ids[:-1],), ([ids[0], None, -5, 10**9],), ([],), (None,)]
    result = decode(spark.createDataFrame(rows, "ids array<int>"), vocabulary).collect()
    assert [row.text for row in result] == [
        "a𝒳",
        "a\ufffd",
        "a\ufffd\ufffd\ufffd",
        "",
        "",
    ]
    assert result[1].decoded == "a𝒳".encode()[:-1]


def test_invalid_utf8_is_encoded_as_replacement_character(
    spark, vocabulary, expected_ids
):
    # Synthetic input containing an invalid UTF-8 byte.
    docs = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    assert encode(docs, vocabulary).select("ids").first().ids == expected_ids("a\ufffd")


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark, vocabulary
):
    rows = [(None, "a"), (1, "a b"), (1, "a b")]
    docs = with_conflicting_columns(corpus(spark, rows), "ids n_tokens decoded")
    result = decode(encode(docs, vocabulary).drop("text"), vocabulary)
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        docs.select("doc_id", "text")
    )
    assert encode(corpus(spark, []), vocabulary).isEmpty()
