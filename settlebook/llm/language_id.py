"""Language identification with a small byte-level convolutional network.

Bytes are embedded, convolved with filters of several widths, max-pooled over a fixed-length window
and classified with softmax. The network is trained in NumPy on a bounded sample of windows.
Inference scores every window of every text within its partition, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from settlebook.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    offsets_to_row_indices,
)
from settlebook.llm.blocks import Columns, with_block_columns

UNDETERMINED = "und"

_KERNEL_WIDTHS = (2, 3, 5)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_DIM = 8
_WINDOW_BYTES = 64
# Windows overlap just enough for the widest filter to cover every position in a text.
_STRIDE = _WINDOW_BYTES - max(_KERNEL_WIDTHS) + 1
_PADDING_ID = 256
_BATCH_SIZE = 128
# The top N languages by size get their own sampling rate; the rest use the highest of those rates.
_MAX_STRATIFIED_LANGUAGES = 1_000
_SAMPLING_RANGE = 1 << 52


@dataclass(frozen=True)
class ByteConvNet:
    """Weights of the byte-level CNN. Narrow filters are right-padded with zeros to full width."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> ByteConvNet:
        mask = _filter_mask()
        weights = (
            rng.normal(size=(_PADDING_ID + 1, _EMBEDDING_DIM)),
            rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(scale=0.01, size=(mask.shape[1], len(languages))),
            np.zeros(len(languages)),
        )
        return cls(languages, *(param.astype(np.float32) for param in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the predicted language probabilities for each window."""
        return self._classify(self._responses(_extract_patches(windows)).max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each array in ``weights``."""
        patches = _extract_patches(windows)
        batch_indices = np.arange(len(windows))
        feature_maps = self._responses(patches)
        pooled, logits_grad = self._classify(feature_maps.max(axis=0))
        logits_grad[batch_indices, labels] -= 1
        logits_grad /= len(windows)
        pooled_grad = logits_grad @ self.output.T * (pooled > 0)

        # Max pooling backpropagates the gradient to one patch per window and filter.
        max_patches = patches[feature_maps.argmax(axis=0), batch_indices[:, None]]
        embedded = self.embedding[max_patches].reshape(*pooled.shape, -1)
        filters_grad = np.einsum("bfi,bf->if", embedded, pooled_grad) * _filter_mask()
        byte_grad = (pooled_grad[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_DIM
        )
        embedding_grad = [
            np.bincount(max_patches.ravel(), dim_grad, _PADDING_ID + 1)
            for dim_grad in byte_grad.T
        ]
        return [
            np.array(embedding_grad).T,
            filters_grad,
            pooled_grad.sum(0),
            pooled.T @ logits_grad,
            logits_grad.sum(0),
        ]

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(patches, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, max_responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_responses + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame, max_windows: int = 40_000, steps: int = 600, seed: int = 0
) -> ByteConvNet:
    """Train on ``text`` and ``lang`` with Adam, using a sample of at most ``max_windows`` windows.

    Windows are sampled from anywhere in the texts and roughly balanced across languages. Sampling
    uses content hashes, so it is independent of ids and partitioning. Rows with a null label or no
    letters are skipped, and duplicates count once. If no rows remain, the model has no languages.
    """
    sample = _sample_windows(labelled_docs, max_windows, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteConvNet.untrained(languages.tolist(), rng)
    if len(languages) < 2:
        return network

    data, offsets = flatten_bytes(sample["window"].combine_chunks())
    first_moments = [np.zeros_like(param) for param in network.weights]
    second_moments = [np.zeros_like(param) for param in network.weights]
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        grads = network.gradients(
            _extract_windows(data, offsets[batch], offsets[batch + 1]), labels[batch]
        )
        learning_rate = (
            0.02 * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network.weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def identify_language(docs: DataFrame, network: ByteConvNet) -> DataFrame:
    """Add ``lang_pred`` and ``score``: the most likely language and its mean probability.

    Probabilities are averaged over all windows of the text, weighted by byte count, and ties are
    broken alphabetically. Text that is null or has no letters gets ``und`` with score 0, as does
    all text if the network has no languages. Only ``text`` is read, so duplicate rows get identical
    results. Existing output columns are overwritten, and empty input returns no rows.
    """
    return with_block_columns(
        docs, partial(_identify_block, network), "lang_pred string, score double"
    )


def _sample_windows(labelled_docs: DataFrame, max_windows: int, seed: int) -> pa.Table:
    texts = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(col("lang").cast("string"), col("text").cast("binary"))
    n_windows = ceil(length("text") / _STRIDE).cast("int")
    lang_sizes = texts.groupBy("lang").agg(F.sum(n_windows).alias("size"))
    lang_sizes = dict(
        lang_sizes.orderBy(desc("size"), "lang").take(_MAX_STRATIFIED_LANGUAGES)
    )
    stratified_languages = lit(list(lang_sizes)).cast("array<string>")
    lang_size = map_from_arrays(stratified_languages, lit(list(lang_sizes.values())))[
        col("lang")
    ]
    stratum_size = coalesce(lang_size, lit(min(lang_sizes.values(), default=1)))
    texts_with_rates = texts.withColumns(
        {
            "rate": max_windows / max(len(lang_sizes), 1) / stratum_size,
            "seed": xxhash64("text", lit(seed)),
        }
    )
    sampled_indices = F.filter(
        sequence(lit(0), n_windows - 1),
        lambda index: pmod(xxhash64("seed", index), _SAMPLING_RANGE)
        < col("rate") * _SAMPLING_RANGE,
    )
    windows = transform(
        sampled_indices,
        lambda index: substring("text", index * _STRIDE + 1, _WINDOW_BYTES),
    )
    distinct_windows = texts_with_rates.select(
        "lang", explode(windows).alias("window")
    ).distinct()
    return (
        distinct_windows.orderBy(xxhash64("window", "lang"))
        .limit(max_windows)
        .toArrow()
    )


def _identify_block(network: ByteConvNet, block: pa.RecordBatch) -> Columns:
    if not network.languages:
        return [UNDETERMINED] * len(block), np.zeros(len(block))
    data, offsets = flatten_bytes(block["text"])
    has_letter = np.array(
        pc.match_substring_regex(block["text"], r"\pL").fill_null(False)
    )
    window_counts = -(-np.diff(offsets) // _STRIDE) * has_letter
    row_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
    starts = offsets[row_indices] + _STRIDE * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    ends = offsets[row_indices + 1]
    window_weights = np.minimum(ends - starts, _STRIDE) / (ends - offsets[row_indices])

    mean_probs = np.zeros((len(block), len(network.languages)))
    for batch_start in range(0, len(starts), _BATCH_SIZE):
        batch = slice(batch_start, batch_start + _BATCH_SIZE)
        probabilities = network.probabilities(
            _extract_windows(data, starts[batch], ends[batch])
        )
        np.add.at(
            mean_probs, row_indices[batch], probabilities * window_weights[batch, None]
        )
    predictions = np.where(
        has_letter, mean_probs.argmax(axis=1), len(network.languages)
    )
    return pa.array([*network.languages, UNDETERMINED]).take(
        predictions
    ), mean_probs.max(axis=1).clip(0, 1)


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts[:, None] + np.arange(_WINDOW_BYTES)
    return np.where(
        positions < ends[:, None],
        data.take(positions, mode="clip"),
        np.intp(_PADDING_ID),
    )


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return byte patches of the widest kernel, indexed by position then window for fast pooling."""
    return sliding_window_view(windows.T, max(_KERNEL_WIDTHS), axis=0)


def _filter_mask() -> np.ndarray:
    input_sizes = np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING_DIM
    return np.arange(max(_KERNEL_WIDTHS) * _EMBEDDING_DIM)[:, None] < input_sizes
