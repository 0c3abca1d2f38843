"""A unigram language model over subword pieces, and the segmentation lattice of a word.

The model follows Kudo, "Subword Regularization" (ACL 2018): pieces are sampled independently until
the end-of-text piece is drawn. Each word is prefixed with a space, and pieces never cross word
boundaries, so the lattice of a text is the concatenation of its word lattices.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from settlebook.llm.arrays import (
    flatten_bytes,
    offsets_to_row_indices,
    find_run_offsets,
)

# The empty piece marks the end of a text.
END_PIECE = b""
# Subtracted from the lowest score to score any byte or end piece missing from the vocabulary.
_FALLBACK_PENALTY = 2.0
# Approximate input size per lattice, since each byte needs a few hundred bytes of working memory.
_LATTICE_BYTES = 256 << 10


@dataclass(frozen=True)
class PieceModel:
    """A unigram model stored as a byte trie, whose root represents the end piece.

    ``edges`` holds ``parent * 256 + byte`` in ascending order, and edge ``i`` leads to node
    ``i + 1``. ``scores`` holds each node's natural log probability, or -inf where no piece ends.
    """

    edges: np.ndarray
    scores: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> PieceModel:
        """Build a normalised model from log scores, with byte fallback so any word can be segmented."""
        fallback = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        scores = (
            {END_PIECE: fallback}
            | {bytes([byte]): fallback for byte in range(256)}
            | dict(scores)
        )
        prefixes = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        nodes = {prefix: node for node, prefix in enumerate(sorted_prefixes)}
        edges = np.array(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in sorted_prefixes[1:]]
        )
        log_weights = np.array(
            [scores.get(prefix, -np.inf) for prefix in sorted_prefixes]
        )
        return cls(edges, log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceModel:
        """Load pieces and scores from a SentencePiece file. Executors do not need access to it.

        Unigram scores are log probabilities and are used directly. BPE scores are integers that
        only rank the pieces, so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id)
            .replace("▁", " ")
            .encode(): model.get_score(piece_id)
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -np.log(rank) for rank, piece in enumerate(ranked_pieces, 1)
            }
        return cls.from_scores(scores)

    @property
    def end_score(self) -> float:
        return float(self.scores[0])

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all its segmentations."""
        log_probs = np.zeros(len(words))
        for word_indices, lattice in self._lattices(words):
            np.add.at(log_probs, word_indices, lattice.forward()[lattice.finals])
        return log_probs

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each node's piece, weighting words by ``word_counts``."""
        piece_counts = np.zeros(len(self.scores))
        for word_indices, lattice in self._lattices(words):
            forward = lattice.forward()
            backward = lattice.backward()
            arc_log_probs = (
                forward[lattice.sources] + lattice.scores + backward[lattice.targets]
            )
            posterior = np.exp(
                arc_log_probs - forward[lattice.finals][lattice.stretches]
            )
            np.add.at(
                piece_counts,
                lattice.pieces,
                posterior * word_counts[word_indices][lattice.stretches],
            )
        return piece_counts

    def updated(self, piece_counts: np.ndarray, prior_weight: float) -> PieceModel:
        """Return a model with the same pieces and scores re-estimated from ``piece_counts``.

        The current distribution acts as a prior with a total pseudo-count of ``prior_weight``.
        """
        is_piece = np.isfinite(self.scores)
        log_counts = np.log(
            piece_counts,
            where=is_piece & (piece_counts > 0),
            out=np.full(len(piece_counts), -np.inf),
        )
        log_weights = np.logaddexp(log_counts, self.scores + np.log(prior_weight))
        return replace(self, scores=log_weights - np.logaddexp.reduce(log_weights))

    def _lattices(self, words: pa.Array) -> Iterator[tuple[np.ndarray, _Lattice]]:
        """Yield lattices over independent spans of the words, with the word index of each span.

        If two bytes are never adjacent within a piece, every segmentation has a boundary between
        them. Splitting there preserves the probabilities and breaks a multi-megabyte word into
        many short spans.
        """
        parents, last_bytes = np.divmod(self.edges, 256)
        adjacent = np.zeros((256, 256), bool)
        adjacent[last_bytes[parents[parents > 0] - 1], last_bytes[parents > 0]] = True

        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        is_boundary = np.pad(~adjacent[data[:-1], data[1:]], 1)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for start, end in pairwise(find_run_offsets(boundaries[:-1] // _LATTICE_BYTES)):
            span_offsets = boundaries[start : end + 1]
            word_indices = np.searchsorted(offsets, span_offsets[:-1], side="right") - 1
            yield word_indices, _Lattice(
                self,
                data[span_offsets[0] : span_offsets[-1]],
                span_offsets - span_offsets[0],
            )


class _Lattice:
    """A lattice over a batch of spans, with one state per byte boundary and one arc per piece match."""

    def __init__(self, model: PieceModel, data: np.ndarray, offsets: np.ndarray):
        byte_to_span = offsets_to_row_indices(offsets)
        span_indices = np.arange(len(offsets) - 1)
        starts, lengths, self.pieces = _find_piece_matches(
            model, data, offsets[byte_to_span + 1]
        )
        self.stretches, self.scores = byte_to_span[starts], model.scores[self.pieces]
        self.sources = starts + self.stretches
        self.targets = self.sources + lengths
        self.initials = offsets[:-1] + span_indices
        self.finals = offsets[1:] + span_indices

    def forward(self) -> np.ndarray:
        """Return each state's log probability over all paths from the start of its span."""
        return self._sweep(self.initials, self.sources, self.targets)

    def backward(self) -> np.ndarray:
        """Return each state's log probability over all paths to the end of its span."""
        return self._sweep(self.finals, self.targets, self.sources)

    def _sweep(
        self, start_states: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Accumulate path log probabilities for all spans, one byte position at a time.

        Arcs in the same step never share a target state, so the vectorised update is safe.
        """
        depths = np.abs(sources - start_states[self.stretches])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        scores = self.scores[order]
        log_probs = np.full(self.finals[-1] + 1, -np.inf)
        log_probs[start_states] = 0
        for start, end in pairwise(find_run_offsets(depths[order]).tolist()):
            next_states = targets[start:end]
            path_scores = log_probs[sources[start:end]] + scores[start:end]
            log_probs[next_states] = np.logaddexp(log_probs[next_states], path_scores)
        return log_probs


def _find_piece_matches(
    model: PieceModel, data: np.ndarray, span_ends: np.ndarray
) -> list[np.ndarray]:
    """Walk the trie from each byte and return the start, length and node of every piece match."""
    starts = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    matches = []
    is_piece = np.isfinite(model.scores)
    for length in count(1):
        edge_keys = nodes * 256 + data[starts + length - 1]
        edge_indices = np.searchsorted(model.edges, edge_keys)
        has_edge = model.edges.take(edge_indices, mode="clip") == edge_keys
        starts = starts[has_edge]
        nodes = edge_indices[has_edge] + 1
        is_terminal = is_piece[nodes]
        matches.append(
            (
                starts[is_terminal],
                np.full(is_terminal.sum(), length),
                nodes[is_terminal],
            )
        )
        has_more = starts + length < span_ends[starts]
        starts, nodes = starts[has_more], nodes[has_more]
        if not len(starts):
            return [np.concatenate(column) for column in zip(*matches)]
