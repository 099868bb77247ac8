"""Language identification with a byte-level bidirectional GRU.

As in Kocmi and Bojar, "LanideNN: Multilingual Language Identification on Character Window" (2017),
a text is processed in consecutive windows. A forward and a backward GRU run over each window, and
their hidden states are combined into language probabilities at every position. Document-level
probabilities are the mean over all positions, so they reflect each language's share of mixed text.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.llm.arrays import flatten_bytes, expand_counts
from boardwright.llm.documents import add_batch_columns, text_bytes
from boardwright.llm.training import (
    PADDING_ID,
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

UNDETERMINED = "und"
WINDOW_BYTES = 128

_TRAIN_BATCH_WINDOWS = 32
_INFERENCE_BATCH_WINDOWS = 384
_LEARNING_RATE = 0.06

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language label of each output class."""

    languages: tuple[str, ...]
    weights: Weights

    def label_positions(self, text: bytes) -> np.ndarray:
        """Return the language probabilities at every byte position of a single text."""
        batch_probs = [
            probs.T for _text_indices, probs in self._label(pa.array([text]))
        ]
        window_probs = np.concatenate(
            [np.empty((0, WINDOW_BYTES, len(self.languages))), *batch_probs]
        )
        return window_probs.reshape(-1, len(self.languages))[: len(text)]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities of each full text, or all zeros for an empty text."""
        totals = np.zeros((len(texts), len(self.languages)))
        if self.languages:
            for text_indices, probs in self._label(texts):
                np.add.at(totals, text_indices, probs.sum(axis=1).T)
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 0.5)

    def _label(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and :func:`_classify` probabilities for each batch of windows."""
        data, offsets = flatten_bytes(texts)
        text_indices, window_indices = expand_counts(
            -(-np.diff(offsets) // WINDOW_BYTES)
        )
        starts = offsets[text_indices] + window_indices * WINDOW_BYTES
        sizes = np.minimum(offsets[text_indices + 1] - starts, WINDOW_BYTES)
        for batch_start in range(0, len(starts), _INFERENCE_BATCH_WINDOWS):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_WINDOWS)
            symbols = build_padded_rows(
                data, starts[batch_slice], sizes[batch_slice], WINDOW_BYTES
            )
            states = [
                step.state
                for step in _run_gru_steps(self.weights, _bidirectional_inputs(symbols))
            ]
            yield text_indices[batch_slice], _classify(
                self.weights, _flatten_states(states), symbols
            )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    max_example_bytes: int = 2048,
    hidden_size: int = 12,
    steps: int = 120,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns using backpropagation through time.

    Samples at most ``max_examples`` distinct texts, balanced across languages, and uses an excerpt
    of at most ``max_example_bytes`` from anywhere in each. Rows with no label or no letters are
    ignored. The default ``hidden_size`` and ``steps`` suit a few languages; raise both for more.
    """
    labeled = docs.select("text", F.col("lang").cast("string").alias("label"))
    labeled = labeled.where("label IS NOT NULL")
    examples = labeled.where(_has_letter()).select(excerpt(max_example_bytes), "label")
    sampled = balanced_sample(examples, count_by_label(labeled), max_examples)
    texts, labels = collect_examples(sampled, max_examples)
    if not labels:
        _log.warning(
            "no text has a language to learn from, so all will be undetermined"
        )
        return LanguageModel((), {})
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    return LanguageModel(
        tuple(languages), fit(texts, class_ids, hidden_size, steps, seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's predicted language (``lang_pred``) and its probability (``score``).

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the
    model had no training data. Ties are broken by language name. Only ``text`` is read, so
    duplicate rows and nulls in other columns have no effect.
    """

    def predict_batch(texts: pa.Array) -> list[pa.Array]:
        probs = np.pad(model.probabilities(texts), ((0, 0), (1, 0)))
        labels = pa.array([UNDETERMINED, *model.languages])
        return [labels.take(probs.argmax(axis=1)), pa.array(probs.max(axis=1))]

    input_col = F.when(_has_letter(), text_bytes()).otherwise(F.lit(b""))
    return add_batch_columns(
        docs, input_col, predict_batch, lang_pred="string", score="double"
    )


def fit(
    texts: pa.Array, class_ids: np.ndarray, hidden_size: int, steps: int, seed: int
) -> Weights:
    """Train on randomly sampled windows, labeling every position with the class of its text."""
    rng = np.random.default_rng(seed)
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)

    def compute_minibatch_gradients(weights: Weights) -> Weights:
        batch_indices = sample_balanced_batch(rng, class_ids, _TRAIN_BATCH_WINDOWS)
        sizes = np.minimum(lengths[batch_indices], WINDOW_BYTES)
        starts = offsets[batch_indices] + rng.integers(
            lengths[batch_indices] - sizes + 1
        )
        symbols = build_padded_rows(data, starts, sizes, WINDOW_BYTES)
        return loss_and_gradients(weights, symbols, class_ids[batch_indices])[1]

    # Axis 0 indexes the reset gate, update gate and candidate state; axis 1 is the direction.
    input_weights = rng.normal(0, 0.1, (3, 2, NUM_SYMBOLS, hidden_size))
    input_weights[1] += 1
    # Saturate the update gate on padding so that it preserves the state and gets zero gradient.
    input_weights[1, :, PADDING_ID] = 50
    initial_weights = {
        "input": input_weights,
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
        ),
        "output": rng.normal(
            0, hidden_size**-0.5, (2, class_ids.max() + 1, hidden_size)
        ),
        "output_bias": np.zeros((class_ids.max() + 1, 1)),
    }
    return optimize_with_adam(
        initial_weights, compute_minibatch_gradients, steps, _LEARNING_RATE
    )


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, class_ids: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean per-position cross-entropy loss and its gradients for a batch of windows."""
    inputs = _bidirectional_inputs(symbols)
    activations = list(_run_gru_steps(weights, inputs))
    states = _flatten_states([step.state for step in activations])
    probs = _classify(weights, states, symbols)
    targets = (np.arange(len(probs))[:, None, None] == class_ids) & (
        symbols.T != PADDING_ID
    )
    grad_logits = (probs - targets).reshape(len(probs), -1) / int(targets.sum())

    hidden_size = states.shape[-1]
    grad_forward, grad_backward = (grad_logits.T @ weights["output"]).reshape(
        2, len(activations), -1, hidden_size
    )
    grad_states = np.stack([grad_forward, grad_backward[::-1]], axis=1)
    grad_inputs = np.empty((3, *grad_states.shape), states.dtype)
    grad_recurrent = np.zeros_like(weights["recurrent"])
    grad_hidden = 0
    for t, (
        prev_state,
        reset_gate,
        update_gate,
        hidden_proj,
        candidate,
        _state,
    ) in reversed([*enumerate(activations)]):
        grad_hidden = grad_hidden + grad_states[t]
        grad_candidate = grad_hidden * (1 - update_gate) * (1 - candidate**2)
        grad_reset = grad_candidate * hidden_proj * reset_gate * (1 - reset_gate)
        grad_update = (
            grad_hidden * (prev_state - candidate) * update_gate * (1 - update_gate)
        )
        grad_inputs[:, t] = grad_reset, grad_update, grad_candidate
        grad_hidden_proj = np.array(
            [grad_reset, grad_update, grad_candidate * reset_gate]
        )
        grad_recurrent += prev_state.mT @ grad_hidden_proj
        grad_hidden = grad_hidden * update_gate + (
            grad_hidden_proj @ weights["recurrent"].mT
        ).sum(axis=0)

    gate_grads = grad_inputs.reshape(3, -1, hidden_size)
    grads_by_symbol = [
        sum_by_group(inputs.ravel(), grad, 2 * NUM_SYMBOLS) for grad in gate_grads
    ]
    return -np.log(probs[targets] + 1e-30).mean(), {
        "input": np.reshape(grads_by_symbol, weights["input"].shape),
        "recurrent": grad_recurrent,
        "output": grad_logits @ states,
        "output_bias": grad_logits.sum(axis=1, keepdims=True),
    }


class _StepActivations(NamedTuple):
    """Activations of one GRU time step, each with shape (direction, window, hidden unit)."""

    previous: np.ndarray
    reset: np.ndarray
    keep: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def _bidirectional_inputs(symbols: np.ndarray) -> np.ndarray:
    """Build input ids with shape (step, direction, window). Each direction has its own id range."""
    return np.stack([symbols.T, symbols.T[::-1] + NUM_SYMBOLS], axis=1).astype(
        np.intp, order="C"
    )


def _run_gru_steps(weights: Weights, inputs: np.ndarray) -> Iterator[_StepActivations]:
    embeddings = weights["input"].reshape(3, 2 * NUM_SYMBOLS, -1)
    state = np.zeros((*inputs.shape[1:], embeddings.shape[-1]), embeddings.dtype)
    for symbols in inputs:
        input_proj = embeddings.take(symbols, axis=1)
        hidden_proj = state @ weights["recurrent"]
        reset_gate, update_gate = sigmoid(input_proj[:2] + hidden_proj[:2])
        candidate = np.tanh(input_proj[2] + reset_gate * hidden_proj[2])
        prev_state = state
        state = candidate + update_gate * (state - candidate)
        yield _StepActivations(
            prev_state, reset_gate, update_gate, hidden_proj[2], candidate, state
        )


def _flatten_states(states: list[np.ndarray]) -> np.ndarray:
    """Flatten each direction's hidden states to one row per (position, window) pair."""
    rows = [state[0] for state in states] + [state[1] for state in reversed(states)]
    return np.concatenate(rows).reshape(2, -1, rows[0].shape[-1])


def _classify(weights: Weights, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return softmax probabilities with shape (language, position, window), zeroed at padding."""
    logits = (weights["output"] @ states.mT).sum(axis=0) + weights["output_bias"]
    probs = np.exp(logits - logits.max(axis=0))
    probs *= (symbols.T != PADDING_ID).ravel() / probs.sum(axis=0)
    return probs.reshape(len(probs), *symbols.T.shape)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")
