"""Training utilities for model-based filters: bounded sampling, held-out folds and the optimiser."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.frames import create_small_df
from salesmart.llm.corpus import select_id_and_text
from salesmart.llm.texts import Texts

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes of a training sample. Texts are not truncated."""

    documents: int
    text_bytes: int


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text is ``fold`` modulo ``num_folds``. False if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % num_folds == fold, F.lit(False))


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label``, dropping rows whose label is null or not 0 or 1."""
    return labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "label IN (0, 1)"
    )


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[Texts, np.ndarray]:
    """Collect a deterministic sample of texts and labels, regardless of row order or partitioning.

    ``labels`` has ``doc_id`` and ``label``. Null ids, null labels and ids with conflicting labels
    are excluded. Documents are deduplicated by id, keeping the lexicographically greatest text.
    """
    docs = select_id_and_text(docs)
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter("label = greatest")
    )
    sizes = docs.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size"))
    candidates = consistent_labels.join(sizes, "doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    label_by_id = {}
    remaining_bytes = limits.text_bytes
    for row in candidates.limit(limits.documents).collect():
        if row.size <= remaining_bytes:
            label_by_id[row.doc_id], remaining_bytes = (
                row.label,
                remaining_bytes - row.size,
            )
    sample_ids = create_small_df(docs.sparkSession, zip(label_by_id), "doc_id long")
    sample = docs.join(F.broadcast(sample_ids), "doc_id", "left_semi")
    sample = (
        sample.groupBy("doc_id")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return Texts.of(sample["text"]), np.array(
        [label_by_id[doc_id] for doc_id in sample["doc_id"].to_pylist()]
    )


def with_prediction(scores: DataFrame) -> DataFrame:
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimize_with_adam(
    weights: Weights,
    compute_gradients: Callable[[], Weights],
    steps: int,
    rate: float,
    after_step: Callable[[], object] = lambda: None,
) -> None:
    """Update the weights in place with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly over the second half of the steps.
    """
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        learning_rate = rate * min(1, 2 * (steps - step + 1) / steps)
        for name, gradient in compute_gradients().items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient * gradient - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= (
                learning_rate / (1 - 0.9**step) * first_moments[name] / denominator
            )
        after_step()
