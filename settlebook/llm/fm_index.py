"""An FM-index over one shard of integer symbols, with batched phrase queries.

The index follows Ferragina and Manzini, "Opportunistic Data Structures with Applications"
(FOCS 2000). Its wavelet tree is stored level by level without pointers, as in Claude and Navarro,
"The Wavelet Matrix" (SPIRE 2012), which suits large alphabets such as word vocabularies.
"""

from __future__ import annotations

import numpy as np

from settlebook.llm.arrays import lengths_to_offsets, find_run_offsets


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """Supports rank queries on a symbol sequence, using one bit vector per symbol bit.

    Levels split on the least significant bit first, so the leaves are in symbol order. A descent
    therefore returns the symbol's rank plus the count of all smaller symbols, which is the
    FM-index's LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to the leaves of ``symbols``, defaulting to the symbol at each position."""
        for bit, level in enumerate(self._levels):
            go_right = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(go_right, level.zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase index over positive symbols that stores neither the input nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_interval == 0
        self._rows = len(terminated)
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each phrase ``symbols[start : start + length]``.

        Uses backward search and skips a phrase as soon as its row range is empty. Symbols must
        come from the index's alphabet, with negative values for out-of-vocabulary symbols.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._rows)
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (low[active] < high[active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            low[active] = self._preceding.descend(low[active], query_symbols)
            high[active] = self._preceding.descend(high[active], query_symbols)
            high[active[query_symbols < 0]] = low[active[query_symbols < 0]]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            steps += 1
        return positions


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end with a unique sentinel.

    Each pass sorts only the suffixes that are still tied, so the extra cost of a long repeat
    depends on its length rather than that of the whole sequence.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    radix = max(size, int(symbols.max()) + 1)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes] * radix
            + rank[np.minimum(suffixes + prefix_length, size - 1)]
        )
        key_order = np.argsort(keys)
        group_offsets = find_run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        suffix_array[tied] = suffixes = suffixes[key_order]
        rank[suffixes] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        prefix_length *= 2
    return suffix_array
