"""Document quality classifier based on a byte-level convolutional network.

Learned filters are convolved over the whole document. Their activations are max-pooled over chunks
with 50% overlap and passed through a hidden layer. Mean and max pooling over all chunks then feed a
single output probability: the mean captures how much of a text is low quality, and the max captures
how bad its worst part is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.arrays import is_run_start
from salesmart.llm.corpus import map_texts, read_table
from salesmart.llm.learning import (
    SampleLimits,
    Weights,
    binary_labels,
    optimize_with_adam,
    in_fold,
    sigmoid,
    collect_training_sample,
    with_prediction,
)
from salesmart.llm.texts import PADDING, Texts

SAMPLE_LIMITS = SampleLimits(documents=6000, text_bytes=24 << 20)

_NUM_FILTERS = 32
_KERNEL_BYTES = 4
_HALF_CHUNK = 64
_HIDDEN_UNITS = 16
_CONV_BATCH_SIZE = 32
_TEXTS_PER_STEP = 24


@dataclass(frozen=True)
class _ForwardPass:
    """Activations for a batch of texts. Chunk ``i`` spans half chunks ``i`` and ``partner[i]``."""

    text: np.ndarray
    partner: np.ndarray
    halves: np.ndarray
    matched: np.ndarray | None
    chunks: np.ndarray
    hidden: np.ndarray
    pooled: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityModel:
        """Initialise random filters and a zero output layer, so that every text scores 0.5."""
        weights = {
            "filters": rng.normal(0, 0.2, (_KERNEL_BYTES, PADDING + 1, _NUM_FILTERS)),
            "mixing": rng.normal(0, _NUM_FILTERS**-0.5, (_NUM_FILTERS, _HIDDEN_UNITS)),
            "mixing_bias": np.full(_HIDDEN_UNITS, 0.5),
            "output": np.zeros(2 * _HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls, texts: Texts, labels: np.ndarray, steps: int = 400, seed: int = 0
    ) -> QualityModel:
        """Minimise cross-entropy on whole texts, using mini-batches stratified by class."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(rng)
        class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]

        def compute_gradients() -> Weights:
            batch = np.concatenate(
                [rng.choice(idx, _TEXTS_PER_STEP // 2) for idx in class_indices]
            )
            priors = np.repeat(
                [len(idx) / len(labels) for idx in class_indices], _TEXTS_PER_STEP // 2
            )
            return model.gradients(
                texts.take(batch), labels[batch], priors / priors.sum()
            )

        optimize_with_adam(
            model.weights, compute_gradients, steps if class_indices else 0, rate=0.02
        )
        return model

    def probabilities(self, texts: Texts) -> np.ndarray:
        return self._forward(texts).probabilities

    def gradients(
        self, texts: Texts, labels: np.ndarray, sample_weights: np.ndarray
    ) -> Weights:
        """Return the gradients of the cross-entropy loss, weighted by ``sample_weights``."""
        weights = self.weights
        layers = self._forward(texts, remember_matches=True)
        d_logit = sample_weights * (layers.probabilities - labels)
        d_mean, d_max = np.hsplit(np.outer(d_logit, weights["output"]), 2)
        is_max = layers.hidden == layers.pooled[layers.text, _HIDDEN_UNITS:]
        d_max /= np.add.reduceat(
            is_max, np.flatnonzero(is_run_start(layers.text)), dtype=int
        )
        d_mean /= np.bincount(layers.text)[:, None]
        d_hidden = (d_mean[layers.text] + is_max * d_max[layers.text]) * (
            layers.hidden > 0
        )
        d_chunk = d_hidden @ weights["mixing"].T * (layers.chunks > 0)

        max_in_own_half = layers.halves >= layers.halves[layers.partner]
        argmax_bytes = np.where(
            max_in_own_half, layers.matched, layers.matched[:, layers.partner]
        )
        flat_indices = (argmax_bytes * _NUM_FILTERS + np.arange(_NUM_FILTERS)).reshape(
            _KERNEL_BYTES, -1
        )
        table_size = weights["filters"][0].size
        d_filters = [
            np.bincount(idx, d_chunk.ravel(), table_size) for idx in flat_indices
        ]
        return {
            "filters": np.reshape(d_filters, weights["filters"].shape),
            "mixing": layers.chunks.T @ d_hidden,
            "mixing_bias": d_hidden.sum(axis=0),
            "output": d_logit @ layers.pooled,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _forward(self, texts: Texts, remember_matches: bool = False) -> _ForwardPass:
        weights = self.weights
        text_idx, starts = texts.strides(_HALF_CHUNK)
        halves, argmax_bytes = self._strongest_responses(
            texts, text_idx, starts, remember_matches
        )
        is_first = is_run_start(text_idx)
        partner = np.arange(len(text_idx)) + np.where(
            np.roll(is_first, -1), is_first - 1, 1
        )
        chunks = np.maximum(np.maximum(halves, halves[partner]), 0)
        hidden = np.maximum(chunks @ weights["mixing"] + weights["mixing_bias"], 0)
        first_idx = np.flatnonzero(is_first)
        mean = (
            np.add.reduceat(hidden, first_idx, dtype=np.float64)
            / np.bincount(text_idx)[:, None]
        )
        pooled = np.hstack([mean, np.maximum.reduceat(hidden, first_idx)])
        probabilities = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _ForwardPass(
            text_idx,
            partner,
            halves,
            argmax_bytes,
            chunks,
            hidden,
            pooled,
            probabilities,
        )

    def _strongest_responses(
        self,
        texts: Texts,
        text_idx: np.ndarray,
        starts: np.ndarray,
        remember_matches: bool,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Max-pool each filter per half chunk and, for training, record the bytes at the argmax."""
        filters = self.weights["filters"]
        maxima = np.empty((len(text_idx), _NUM_FILTERS), filters.dtype)
        argmax_bytes = (
            np.empty((_KERNEL_BYTES, *maxima.shape), np.intp)
            if remember_matches
            else None
        )
        for offset in range(0, len(text_idx), _CONV_BATCH_SIZE):
            batch = slice(offset, offset + _CONV_BATCH_SIZE)
            inputs = texts.padded(
                text_idx[batch], starts[batch], _HALF_CHUNK + _KERNEL_BYTES - 1
            )
            # With one-hot bytes, convolution reduces to summing one table lookup per kernel position.
            activations = filters[0].take(inputs[:_HALF_CHUNK], axis=0)
            for shift in range(1, _KERNEL_BYTES):
                activations += filters[shift].take(
                    inputs[shift : shift + _HALF_CHUNK], axis=0
                )
            maxima[batch] = activations.max(axis=0)
            if remember_matches:
                max_idx = np.flatnonzero(activations == maxima[batch])
                pos, half_idx, filter_idx = np.unravel_index(max_idx, activations.shape)
                for shift in range(_KERNEL_BYTES):
                    argmax_bytes[shift, offset + half_idx, filter_idx] = inputs[
                        pos + shift, half_idx
                    ]
        return maxima, argmax_bytes


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample: SampleLimits = SAMPLE_LIMITS
) -> QualityModel:
    """Fit on a bounded sample of the documents that have a ``quality`` of 0 or 1 in ``labels``.

    If there are no such documents, the model scores every text 0.5.
    """
    return QualityModel.fit(
        *collect_training_sample(docs, binary_labels(labels, "quality"), sample)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row.

    ``score`` is the probability of good quality, and ``predicted`` is 1 if it is at least 0.5.
    Texts are never truncated, and null text is scored as an empty string. Duplicate rows and rows
    with a null id are also scored. Other columns are ignored.
    """
    scores = map_texts(
        docs, lambda texts: {"score": model.probabilities(texts)}, "score double"
    )
    return with_prediction(scores)


def query_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, holding out a third of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
