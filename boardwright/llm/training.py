"""Shared utilities for the two byte-level networks: bounded sampling, inputs and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.llm.arrays import byte_matrix, length_mask
from boardwright.llm.documents import text_bytes

Weights = dict[str, np.ndarray]

# The input vocabulary is the 256 byte values plus a padding symbol used past the end of a text.
PADDING_ID = 256
NUM_SYMBOLS = 257

MAX_CLASSES = 1000


def count_by_label(df: DataFrame) -> dict:
    """Return the row count for each ``label``."""
    label_counts = df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")
    return dict(sorted(label_counts))


def balanced_sample(df: DataFrame, label_counts: dict, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, roughly balanced by ``label``.

    Sampling by row hash is independent of partitioning and filters out most rows at the scan.
    """
    if not label_counts:
        return df.limit(0)
    class_size = F.create_map(
        *(F.lit(value) for pair in label_counts.items() for value in pair)
    )[F.col("label")]
    hash_fraction = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    expected_rank = hash_fraction * class_size * len(label_counts)
    return (
        df.where(expected_rank < max_rows)
        .distinct()
        .orderBy(expected_rank)
        .limit(max_rows)
    )


def excerpt(max_bytes: int) -> Column:
    """Return a text's bytes, cropping longer texts to ``max_bytes`` at a hash-derived offset."""
    text = text_bytes()
    num_start_positions = F.greatest(F.length(text) - max_bytes + 1, F.lit(1))
    start = F.pmod(F.xxhash64(text), num_start_positions).cast("int") + 1
    return F.substring(text, start, max_bytes).alias("excerpt")


def collect_examples(df: DataFrame, max_rows: int) -> tuple[pa.Array, list]:
    """Collect ``excerpt`` and ``label`` for up to ``max_rows`` distinct rows, in a fixed order."""
    rows = (
        df.distinct().orderBy(F.xxhash64("excerpt", "label")).limit(max_rows).collect()
    )
    return pa.array([row.excerpt for row in rows], pa.binary()), [
        row.label for row in rows
    ]


def sample_balanced_batch(
    rng: np.random.Generator, class_ids: np.ndarray, batch_size: int
) -> np.ndarray:
    """Sample example indices with replacement, giving every class equal probability."""
    sample_weights = 1 / np.bincount(class_ids)[class_ids]
    return rng.choice(
        len(class_ids), batch_size, p=sample_weights / sample_weights.sum()
    )


def build_padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Slice ``data`` into rows by ``starts`` and ``lengths``, padding each to ``width``."""
    return np.where(
        length_mask(lengths, width),
        byte_matrix(data, starts, width),
        np.int16(PADDING_ID),
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` for each of ``num_groups`` groups."""
    column_sums = [np.bincount(group_ids, column, num_groups) for column in values.T]
    return np.stack(column_sums, axis=1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def optimize_with_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    num_steps: int,
    learning_rate: float,
) -> Weights:
    """Optimise weights with Adam (Kingma and Ba, 2015) and linear learning rate decay to zero."""
    weights = {name: value.astype(np.float32) for name, value in weights.items()}
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
