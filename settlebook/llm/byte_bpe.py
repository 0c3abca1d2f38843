"""Byte-level BPE encoding and decoding over Arrow blocks, using the ``tokenizers`` library.

The library operates on characters, so each byte is mapped to a printable character, and decoding
reverses the mapping. Text is split into chunks at boundaries where the pre-tokenizer always splits.
Each task keeps a bounded cache of token ids per chunk, so few chunks are encoded twice. No shuffle
is required.
"""

from __future__ import annotations

import base64
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from settlebook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    find_run_offsets,
)
from settlebook.llm.blocks import Columns, with_block_columns

# Printable Latin-1 bytes map to themselves. The rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHARACTER = {byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
# Encoding allocates several per-token arrays, so blocks are smaller than the default.
_BLOCK_BYTES = 2 << 20
# The tokenizer uses a few hundred bytes of memory per token, so limit the text passed per call.
_CALL_BYTES = 32 << 10
# When the chunk cache exceeds this size, only the entries hit by the latest block are retained.
_MEMORY_BYTES = 24 << 20

_ENCODED = "n_tokens long, ids array<int>, starts array<int>, ends array<int>"


class ByteBPE:
    """A byte-level BPE tokenizer with the standard word, number, symbol and whitespace split."""

    def __init__(self, ranks: dict[bytes, int]):
        """``ranks`` maps each token to its id, which is also its merge rank."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        token_to_id = {
            token.decode("latin-1").translate(_BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(token_to_id, key=token_to_id.get)
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        ]
        self._tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

        # Reserve one extra entry for out-of-vocabulary ids.
        id_to_bytes = [_REPLACEMENT] * (max(token_to_id.values()) + 2)
        for token, rank in self._tokenizer.get_vocab().items():
            id_to_bytes[rank] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
        self._spelled = pa.array(id_to_bytes, pa.large_binary())
        self._lengths = np.array([len(token) for token in id_to_bytes], np.int32)
        self._remembered = self._encode_chunks(pa.array([], pa.large_binary()))

    @classmethod
    def from_rank_file(cls, path: str) -> ByteBPE:
        """Load a file with one Base64 token and rank per line. Executors need no access to it."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and their row offsets."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        first_chunks = np.searchsorted(chunk_offsets, text_offsets)
        return (
            ids.flatten().to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[first_chunks],
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, calling the tokenizer only for cache misses."""
        matches = (
            pc.index_in(self._remembered["chunk"], value_set=chunks)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        hits = np.flatnonzero(matches >= 0)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._remembered) + np.arange(len(misses))
        cache = pa.concat_batches(
            [self._remembered, self._encode_chunks(chunks.take(misses))]
        )
        self._remembered = cache if cache.nbytes <= _MEMORY_BYTES else cache.take(hits)
        return cache["ids"].take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.RecordBatch:
        _, chunk_offsets = flatten_bytes(chunks)
        texts, ids = chunks.cast(pa.large_string()), []
        for start, end in pairwise(find_run_offsets(chunk_offsets[:-1] // _CALL_BYTES)):
            batch = [texts[start:end].to_pylist()]
            ids += self._tokenizer.encode_batch_fast(batch, is_pretokenized=True)[0].ids
        ids = np.array(ids, np.int32)
        offsets = np.searchsorted(lengths_to_offsets(self._lengths[ids]), chunk_offsets)
        return pa.record_batch({"chunk": chunks, "ids": to_list_array(ids, offsets)})

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, row_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end character offsets of each token within its text."""
        data, text_offsets = flatten_bytes(texts)
        char_counts = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=char_counts[1:])
        token_offsets = lengths_to_offsets(self._lengths[ids])
        base = np.repeat(char_counts[text_offsets[:-1]], np.diff(row_offsets))
        return (
            char_counts[1:][token_offsets[:-1]] - 1 - base,
            char_counts[token_offsets[1:]] - base,
        )

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        unknown_id = len(self._spelled) - 1
        tokens = self._spelled.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, token_offsets = flatten_bytes(tokens)
        return to_binary_array(data, token_offsets[row_offsets])


def encode(
    docs: DataFrame, vocabulary: ByteBPE, decode_again: bool = False
) -> DataFrame:
    """Add ``n_tokens``, ``ids``, and each token's character offsets ``starts`` and ``ends``.

    If a character is split across tokens, each of them spans that character. No special tokens are
    added, and special token strings in the input are encoded as ordinary text. ``decode_again``
    also adds the ``decoded`` bytes, so the round trip can be verified in the same pass.

    Each row is encoded independently and without truncation, regardless of its id or length. Null
    or empty text yields no tokens, and invalid UTF-8 is treated as U+FFFD. Existing columns with
    the same names as the outputs are replaced, and empty input gives an empty result.
    """
    ddl = f"{_ENCODED}, decoded binary" if decode_again else _ENCODED
    encode_func = partial(_encode_block, vocabulary, decode_again)
    return with_block_columns(
        docs, encode_func, ddl, [make_valid_utf8("text").alias("text")], _BLOCK_BYTES
    )


def decode(df: DataFrame, vocabulary: ByteBPE) -> DataFrame:
    """Decode the ``ids`` column, adding the result as ``decoded`` (bytes) and ``text`` (string).

    Tokens are concatenated as bytes, so a character split across tokens is reassembled. An
    incomplete character, such as at the edge of a truncated sequence, keeps its raw bytes in
    ``decoded`` and becomes U+FFFD in ``text``. A null or unknown id decodes to U+FFFD, and a null
    list to an empty value. Existing columns with the same names as the outputs are replaced.
    """
    ids = col("ids").cast("array<long>").alias("ids")
    decoded_df = with_block_columns(
        df, partial(_decode_block, vocabulary), "decoded binary", [ids]
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("decoded").cast("string")))


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of safe split points between ASCII characters.

    A pre-tokenizer match never continues from a visible character into whitespace, or from a
    letter into a non-letter, so splitting there does not change the tokens.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = (data == 0x20) | (data == 0x0A)
    is_letter = (data | 0x20 >= ord("a")) & (data | 0x20 <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & (is_visible & ~is_letter)[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_block(
    vocabulary: ByteBPE, decode_again: bool, block: pa.RecordBatch
) -> Columns:
    ids, offsets = vocabulary.encode(block["text"])
    starts, ends = vocabulary.offsets(block["text"], ids, offsets)
    encoded = [
        np.diff(offsets),
        to_list_array(ids, offsets),
        to_list_array(starts, offsets),
        to_list_array(ends, offsets),
    ]
    return [*encoded, vocabulary.decode(ids, offsets)] if decode_again else encoded


def _decode_block(vocabulary: ByteBPE, block: pa.RecordBatch) -> Columns:
    offsets = lengths_to_offsets(block["ids"].value_lengths().fill_null(0).to_numpy())
    return [vocabulary.decode(block["ids"].flatten().fill_null(-1).to_numpy(), offsets)]
