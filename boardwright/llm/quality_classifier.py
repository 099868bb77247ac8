"""Text quality scoring with a byte-level convolutional neural network.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a 1D
convolution, global max pooling and a small dense layer. The document logit is the mean of its chunk
logits, so a single bad line does not dominate the score of a long text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwright.llm.arrays import flatten_bytes, expand_counts, lengths_to_offsets
from boardwright.llm.documents import add_batch_columns, text_bytes
from boardwright.llm.training import (
    NUM_SYMBOLS,
    Weights,
    optimize_with_adam,
    balanced_sample,
    count_by_label,
    collect_examples,
    sample_balanced_batch,
    excerpt,
    sigmoid,
    sum_by_group,
    build_padded_rows,
)

# The chunk overlap exceeds the filter width, so every filter window fits entirely within a chunk.
CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 4

_EMBEDDING_DIM = 8
_HIDDEN_DIM = 16
_TRAIN_BATCH_DOCUMENTS = 32
_CHUNKS_PER_DOCUMENT = 3
_INFERENCE_BATCH_CHUNKS = 32
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A classifier trained on balanced classes; ``prior`` is the class log-odds before balancing."""

    weights: Weights
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, using all of its chunks."""
        data, offsets = flatten_bytes(texts)
        starts, sizes, chunk_counts = compute_chunk_bounds(offsets)
        pooled = np.empty((len(starts), self.weights["filters"].shape[1]), np.float32)
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_CHUNKS):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_CHUNKS)
            symbols = build_padded_rows(
                data, starts[batch_slice], sizes[batch_slice], CHUNK_BYTES
            )
            pooled[batch_slice] = _convolve(self.weights, symbols)[1].max(axis=0)
        logit_sums = np.bincount(
            expand_counts(chunk_counts)[0],
            _classify_chunks(self.weights, pooled)[2],
            len(chunk_counts),
        )
        return sigmoid(logit_sums / chunk_counts + self.prior)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_example_bytes: int = 4096,
    filters: int = 32,
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train a model on ``labels``, which maps ``doc_id`` to ``label`` (1 for good, 0 for bad).

    Training uses at most ``max_examples`` texts and an excerpt of at most ``max_example_bytes`` from
    anywhere in each. Other label values, including null, are ignored. A duplicate id contributes
    one example per text. Unless both classes have examples, the model scores every text with the
    smoothed positive label rate.
    """
    valid_labels_df = labels.select("doc_id", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    label_counts = count_by_label(valid_labels_df)
    sampled_labels_df = F.broadcast(
        balanced_sample(valid_labels_df, label_counts, max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    examples_df = labelled_df.select(excerpt(max_example_bytes), "label")
    texts, targets = collect_examples(examples_df, max_examples)
    prior = math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
    steps = steps if len(set(targets)) == 2 else 0
    return QualityModel(fit(texts, np.array(targets), filters, steps, seed), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` from 0 to 1, computed over the full text. Higher is better.

    Null text is scored as empty text, which is a single chunk of padding. Only ``text`` is read,
    so duplicate rows and nulls in other columns do not affect the score.
    """
    return add_batch_columns(
        docs,
        text_bytes(),
        lambda texts: [pa.array(model.scores(texts))],
        score="double",
    )


def compute_chunk_bounds(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's start offset and size, and the number of chunks per text."""
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 + -(-last_starts // CHUNK_STRIDE)
    doc_indices, chunk_indices = expand_counts(chunk_counts)
    starts = offsets[doc_indices] + np.minimum(
        chunk_indices * CHUNK_STRIDE, last_starts[doc_indices]
    )
    return starts, np.minimum(lengths, CHUNK_BYTES)[doc_indices], chunk_counts


def fit(
    texts: pa.Array, targets: np.ndarray, filters: int, steps: int, seed: int
) -> Weights:
    """Train on random mini-batches, sampling a few chunks per document at each step."""
    rng = np.random.default_rng(seed)
    data, offsets = flatten_bytes(texts)
    starts, sizes, chunk_counts = compute_chunk_bounds(offsets)
    chunk_offsets = lengths_to_offsets(chunk_counts)

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_indices = sample_balanced_batch(rng, targets, _TRAIN_BATCH_DOCUMENTS)
        doc_indices = batch_indices.repeat(_CHUNKS_PER_DOCUMENT)
        chunk_indices = chunk_offsets[doc_indices] + rng.integers(
            chunk_counts[doc_indices]
        )
        symbols = build_padded_rows(
            data, starts[chunk_indices], sizes[chunk_indices], CHUNK_BYTES
        )
        return loss_and_gradients(weights, symbols, targets[batch_indices])[1]

    fan_in = FILTER_BYTES * _EMBEDDING_DIM
    initial_weights = {
        "embedding": rng.normal(0, 1, (NUM_SYMBOLS, _EMBEDDING_DIM)),
        "filters": rng.normal(0, fan_in**-0.5, (fan_in, filters)),
        # Approximately the max-pooled activation of a randomly initialized filter.
        "centre": np.full(filters, 2.0),
        "dense": rng.normal(0, filters**-0.5, (filters, _HIDDEN_DIM)),
        "dense_bias": np.zeros(_HIDDEN_DIM),
        "output": np.zeros(_HIDDEN_DIM),
        "output_bias": np.zeros(1),
    }
    return optimize_with_adam(
        initial_weights, compute_batch_gradients, steps, _LEARNING_RATE
    )


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, targets: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean logistic loss over the documents, and its gradients.

    Every document must have the same number of chunks, stored consecutively in ``symbols``.
    """
    patches, activations = _convolve(weights, symbols)
    chunk_indices = np.arange(len(symbols))[:, None]
    max_positions = activations.argmax(axis=0)
    centred, hidden, chunk_logits = _classify_chunks(weights, activations.max(axis=0))
    doc_logits = chunk_logits.reshape(len(targets), -1).mean(axis=1)

    errors = (sigmoid(doc_logits) - targets).astype(chunk_logits.dtype)
    grad_logits = errors.repeat(len(symbols) // len(targets)) / len(symbols)
    grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
    grad_pooled = grad_hidden @ weights["dense"].T
    # Max pooling backpropagates only to the position of each filter's maximum activation.
    grad_embedded = (grad_pooled[:, :, None] * weights["filters"].T).reshape(
        -1, _EMBEDDING_DIM
    )
    max_symbols = sliding_window_view(symbols, FILTER_BYTES, axis=1)[
        chunk_indices, max_positions
    ]
    return np.mean(np.logaddexp(0, doc_logits) - targets * doc_logits), {
        "embedding": sum_by_group(max_symbols.ravel(), grad_embedded, NUM_SYMBOLS),
        "filters": np.einsum(
            "cfi,cf->if", patches[max_positions, chunk_indices], grad_pooled
        ),
        "centre": -grad_pooled.sum(axis=0),
        "dense": centred.T @ grad_hidden,
        "dense_bias": grad_hidden.sum(axis=0),
        "output": grad_logits @ hidden,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def _convolve(weights: Weights, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input patches and filter activations, both indexed by position, then chunk."""
    fan_in, n_filters = weights["filters"].shape
    embedded = weights["embedding"].take(symbols, axis=0).reshape(len(symbols), -1)
    patches = sliding_window_view(embedded, fan_in, axis=1)[
        :, ::_EMBEDDING_DIM
    ].swapaxes(0, 1)
    activations = np.ascontiguousarray(patches).reshape(-1, fan_in) @ weights["filters"]
    return patches, activations.reshape(-1, len(symbols), n_filters)


def _classify_chunks(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dense layer's input and output, and the logit of each chunk."""
    centred = pooled - weights["centre"]
    hidden = np.maximum(centred @ weights["dense"] + weights["dense_bias"], 0)
    return centred, hidden, hidden @ weights["output"] + weights["output_bias"]
