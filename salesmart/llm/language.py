"""Language identification with a byte-level bidirectional GRU.

Each text is split into fixed-length chunks, and two GRUs (Cho et al., 2014) process each chunk, one
forwards and one backwards. Their hidden states give per-byte language probabilities, which are
averaged over the document. Chunks are processed in parallel, each from a zero initial state, so the
number of time steps does not depend on the text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.corpus import map_texts, read_table
from salesmart.llm.learning import (
    SampleLimits,
    Weights,
    optimize_with_adam,
    in_fold,
    collect_training_sample,
)
from salesmart.llm.texts import PADDING, Texts

SAMPLE_LIMITS = SampleLimits(documents=8000, text_bytes=32 << 20)
UNDETERMINED = "und"

_CHUNK_LENGTH = 64
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 96
_UPDATE, _RESET, _CANDIDATE = range(3)


@dataclass(frozen=True)
class LanguageModel:
    """Bidirectional GRU language classifier.

    The ``input`` and ``recurrent`` weights are indexed by gate and direction, and the ``output``
    weights by direction.
    """

    languages: tuple[str, ...]
    weights: Weights

    @classmethod
    def untrained(
        cls, languages: tuple[str, ...], hidden_size: int, rng: np.random.Generator
    ) -> LanguageModel:
        weights = {
            "input": rng.normal(0, 0.3, (3, 2, PADDING + 1, hidden_size)),
            "recurrent": rng.normal(
                0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)
            ),
            "output": rng.normal(0, 0.3, (2, len(languages), hidden_size)),
            "output_bias": np.zeros(len(languages)),
        }
        # Force the update gate to zero on padding, so it changes no state and gets no gradient.
        weights["input"][_UPDATE, :, PADDING] = -1e4
        return cls(
            languages,
            {name: values.astype(np.float32) for name, values in weights.items()},
        )

    @classmethod
    def fit(
        cls,
        texts: Texts,
        labels: np.ndarray,
        hidden_size: int = 8,
        steps: int = 400,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on uniformly sampled documents, using the document's label for each of its bytes."""
        rng = np.random.default_rng(seed)
        languages, label_ids = np.unique(labels, return_inverse=True)
        model = cls.untrained(tuple(languages.tolist()), hidden_size, rng)
        eligible_idx = np.flatnonzero(_has_letter(texts))
        sizes = texts.sizes

        def compute_batch_gradients() -> Weights:
            text_idx = rng.choice(eligible_idx, _TRAINING_BATCH_SIZE)
            starts = rng.integers(sizes[text_idx]) // _CHUNK_LENGTH * _CHUNK_LENGTH
            return model.gradients(
                texts.padded(text_idx, starts, _CHUNK_LENGTH), label_ids[text_idx]
            )

        optimize_with_adam(
            model.weights,
            compute_batch_gradients,
            steps if len(eligible_idx) else 0,
            rate=0.04,
        )
        return model

    def label_bytes(self, values: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (language, position, chunk), given one chunk per column."""
        return self._probabilities(self._read(_bidirectional_indices(values))) * (
            values != PADDING
        )

    def pool(self, texts: Texts) -> np.ndarray:
        """Mean-pool the per-byte language probabilities of each text. Empty texts get all zeros."""
        text_idx, starts = texts.strides(_CHUNK_LENGTH)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            byte_probs = self.label_bytes(
                texts.padded(text_idx[batch], starts[batch], _CHUNK_LENGTH)
            )
            np.add.at(
                totals, text_idx[batch], byte_probs.sum(axis=1, dtype=np.float64).T
            )
        return np.minimum(totals / np.maximum(texts.sizes, 1)[:, None], 1)

    def gradients(self, values: np.ndarray, label_ids: np.ndarray) -> Weights:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        weights = self.weights
        input_ids = _bidirectional_indices(values)
        cache = []
        states = self._read(input_ids, cache)
        grad_logits = self._probabilities(states)
        grad_logits[label_ids, :, np.arange(len(label_ids))] -= 1
        grad_logits *= (values != PADDING) / np.count_nonzero(values != PADDING)
        grad_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]]).transpose(
            2, 0, 3, 1
        )
        grad_from_output = grad_by_direction @ weights["output"]

        grad_step_inputs = np.empty(
            (len(input_ids), 3, *states.shape[1:]), states.dtype
        )
        grad_recurrent = np.zeros_like(weights["recurrent"])
        grad_state = 0
        for step in reversed(range(len(input_ids))):
            (update, reset, candidate), hidden_proj = cache[step]
            grad_state = grad_state + grad_from_output[step]
            grad_gates = grad_step_inputs[step]
            grad_gates[_CANDIDATE] = grad_state * update * (1 - candidate * candidate)
            grad_gates[_UPDATE] = (
                grad_state * (candidate - states[step]) * update * (1 - update)
            )
            grad_gates[_RESET] = (
                grad_gates[_CANDIDATE] * hidden_proj * reset * (1 - reset)
            )
            grad_hidden_proj = grad_gates.copy()
            grad_hidden_proj[_CANDIDATE] *= reset
            grad_recurrent += states[step].mT @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ weights["recurrent"].mT
            ).sum(axis=0)

        weight_idx = np.arange(weights["input"].size).reshape(3, -1, states.shape[-1])
        used_idx = weight_idx.take(input_ids, axis=1).swapaxes(0, 1)
        grad_input_weights = np.bincount(
            used_idx.ravel(), grad_step_inputs.ravel(), weight_idx.size
        )
        return {
            "input": grad_input_weights.reshape(weights["input"].shape),
            "recurrent": grad_recurrent,
            "output": (grad_by_direction.mT @ states[1:]).sum(axis=0),
            "output_bias": grad_logits.sum(axis=(1, 2)),
        }

    def _read(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return hidden states of shape (step, direction, chunk, unit), the zero state first."""
        recurrent = self.weights["recurrent"]
        embeddings = self.weights["input"].reshape(3, -1, recurrent.shape[-1])
        states = np.zeros(
            (len(input_ids) + 1, *input_ids.shape[1:], embeddings.shape[-1]),
            embeddings.dtype,
        )
        for step_ids, state, next_state in zip(input_ids, states, states[1:]):
            gates = embeddings.take(step_ids, axis=1)
            hidden_proj = state @ recurrent
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            _apply_scaled_sigmoid(sigmoid_gates, 1)
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            # tanh(x) = 2 * sigmoid(2x) - 1, at half the cost of np.tanh.
            _apply_scaled_sigmoid(candidate, 2)
            candidate -= 1
            np.subtract(candidate, state, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += state
            if cache is not None:
                cache.append((gates, hidden_proj[_CANDIDATE]))
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        direction_logits = self.weights["output"] @ states[1:].mT
        logits = (direction_logits[:, 0] + direction_logits[::-1, 1]).swapaxes(0, 1)
        logits += self.weights["output_bias"][:, None, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits / exp_logits.sum(axis=0)


@np.errstate(over="ignore")
def _apply_scaled_sigmoid(values: np.ndarray, scale: int) -> None:
    """Replace each x with ``scale * sigmoid(scale * x)`` in place."""
    values *= -scale
    np.exp(values, out=values)
    values += 1
    np.divide(scale, values, out=values)


def _bidirectional_indices(values: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, direction, chunk)."""
    return np.stack([values, values[::-1] + PADDING + 1], axis=1)


def _has_letter(texts: Texts) -> np.ndarray:
    strings = texts.arrow().view(pa.large_string())
    return pc.match_substring_regex(strings, r"\p{L}").to_numpy(zero_copy_only=False)


def fit_language_model(
    docs: DataFrame, limits: SampleLimits = SAMPLE_LIMITS, hidden_size: int = 8
) -> LanguageModel:
    """Fit the model on a bounded sample of the documents that have a ``lang``.

    A ``hidden_size`` of 8 per direction suits a handful of languages; increase it for more.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    return LanguageModel.fit(
        *collect_training_sample(docs, labels, limits), hidden_size
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and probability ``score``.

    Texts are never truncated, and ties go to the first language in sorted order. A text that is
    null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Duplicate rows and rows with a null id are labelled like any other. Other columns
    are ignored.
    """
    lang_codes = np.array([UNDETERMINED, *model.languages], object)

    def predict_batch(texts: Texts) -> dict[str, np.ndarray]:
        scores = np.zeros((len(texts), len(lang_codes)))
        if model.languages:
            scores[:, 1:] = model.pool(texts) * _has_letter(texts)[:, None]
        return {
            "lang_pred": lang_codes[scores.argmax(axis=1)],
            "score": scores.max(axis=1),
        }

    return map_texts(docs, predict_batch, "lang_pred string, score double")


def query_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
