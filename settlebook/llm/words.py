"""Words of a text, as column expressions and over Arrow blocks.

Only A-Z is lower-cased and only ASCII separates words. Results thus depend on no locale or Unicode
version, and UTF-8 can be split without being decoded.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
)

from settlebook.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

WHITESPACE = " \t\n\v\f\r"
NON_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_ALPHANUMERIC_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def text_or_empty() -> Column:
    """The ``text`` column, with null as empty."""
    return coalesce(col("text"), lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def alphanumeric_words(text: Column) -> Column:
    """The lower-cased words between ``NON_ALPHANUMERIC`` characters."""
    return regexp_extract_all(lower_ascii(text), lit(_ALPHANUMERIC_WORD_PATTERN), 0)


def alphanumeric_word_count(text: Column) -> Column:
    """The number of ``alphanumeric_words``."""
    return regexp_count(text, lit(_ALPHANUMERIC_WORD_PATTERN)).cast("long")


@dataclass(frozen=True)
class TokenizedTexts:
    """All words of a block of texts, in order. Text ``i`` has ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    # Where each word lies among the bytes of the whole block.
    starts: np.ndarray
    ends: np.ndarray

    def places_in(self, known: pa.Array) -> np.ndarray:
        """For each word its index in ``known``, or -1."""
        places = pc.index_in(self.vocabulary, value_set=known.cast(pa.large_binary()))
        return places.fill_null(-1).to_numpy()[self.codes]


def split_words(texts: pa.Array, separators: str) -> TokenizedTexts:
    """Split texts at any of the ASCII ``separators`` and lower-case them. A null has no words."""
    data, text_bounds = flatten_bytes(texts)
    lowered = data.tobytes().lower()
    in_word = bytes(chr(code) not in separators for code in range(256))
    inside = np.frombuffer(lowered.translate(in_word), bool)

    # Whether the bytes on both sides of each gap belong to one word.
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[:-1] & inside[1:]
    joined[text_bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1

    packed = np.frombuffer(lowered.translate(None, separators.encode()), np.uint8)
    coded = to_binary_array(
        packed, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        coded.dictionary, coded.indices.to_numpy(), bounds, starts, ends
    )
