"""Shared training utilities for the learned filters: bounded sampling of labelled texts and an optimiser."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from fleetscope.llm.batches import sanitize_text


def sample_per_class(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_per_class: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return ``(label, text)`` for up to ``max_per_class`` ids per label (0 and 1), sampled by hash.

    Other labels and null ids are ignored. Duplicate ids keep their maximum label and minimum text.
    The sampled ids are broadcast, which is safe because their count is bounded.
    """
    id_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    valid_labels = (
        id_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    negatives, positives = (
        valid_labels.filter(col("label") == label)
        .orderBy(xxhash64("id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sampled = texts.join(broadcast(negatives.union(positives)), "id")
    return (
        sampled.groupBy("id", "label")
        .agg(F.min(sanitize_text("text")).alias("text"))
        .drop("id")
    )


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    rate: float,
    steps: int,
    floor=-np.inf,
) -> np.ndarray:
    """Run Adam, decaying the learning rate linearly to zero over ``steps``, with ``floor`` as a parameter lower bound."""
    params = initial_params.astype(float)
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-9)
        )
        params = np.maximum(params - rate * (1 - step / steps) * direction, floor)
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + e^-x) without overflow."""
    return np.exp(-np.logaddexp(0, -values))
