"""Toxicity detection by multiple-instance learning: train on document labels, score sentences.

Each sentence gets a probability from its words and their prefixes, which approximate stems. A
document is toxic if any sentence is, so its probability is their noisy-or, 1 - prod(1 - p).
Training through that formula attributes the label to the sentences that distinguish toxic
documents from clean ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.arrays import distinct_pairs, is_run_start, sizes_to_segment_ids
from salesmart.llm.corpus import (
    select_id_and_text,
    map_texts,
    deduplicate_by_id,
    read_table,
    repartition_if_small,
    exclude_ids,
)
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
from salesmart.llm.tasks import arrow_schema, map_batches
from salesmart.llm.texts import Texts, blocks
from salesmart.llm.words import Words

SAMPLE = SampleLimits(documents=12_000, text_bytes=40 << 20)

_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8, 10)
_NUM_FEATURE_KINDS = len(_PREFIX_LENGTHS) + 1
_HASH_BUCKET_BITS = 22
_SENTENCE_ENDS = b".!?\n"
_BIAS = -2.0
# Each weight w is regularised by penalty * log(1 + w), which favours a few strong features. There
# is one penalty per prefix length and one for whole words, decreasing so longer features win ties.
_PENALTIES = np.array([3.5, 2.8, 2.3, 2.0, 1.8, 1.7, 1.6, 1.5])
# Noisy-or leak: the expected fraction of documents labelled toxic without evidence in the text.
_LEAK_PROBABILITY = 0.03
_HIDDEN_SHARE = 0.5


@dataclass(frozen=True)
class _Sentences:
    """Sentences of a block. Sentence ``i`` is in text ``text[i]`` and starts at word ``firsts[i]``.

    ``sentence`` and ``entry`` hold distinct (sentence, vocabulary index) pairs, so a word repeated
    within a sentence counts once.
    """

    words: Words
    firsts: np.ndarray
    text: np.ndarray
    sentence: np.ndarray
    entry: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> _Sentences:
        words = Words.of(texts)
        is_start = np.append(is_run_start(words.text), False)
        is_start[
            np.searchsorted(words.starts, np.flatnonzero(texts.among(_SENTENCE_ENDS)))
        ] = True
        first_word_idx = np.flatnonzero(is_start[:-1])
        pairs = distinct_pairs(np.cumsum(is_start[:-1]) - 1, words.entry)
        return cls(words, first_word_idx, words.text[first_word_idx], *pairs)


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes of each lowercase word's prefixes and of the whole word.

    The lowest bits encode the feature kind. Prefixes longer than the word are set to 0.
    """
    parts = [
        *(pc.utf8_slice_codeunits(vocabulary, 0, size) for size in _PREFIX_LENGTHS),
        vocabulary,
    ]
    hashes = np.stack(
        [
            Texts.of(part).hashes() * _NUM_FEATURE_KINDS + kind
            for kind, part in enumerate(parts)
        ]
    )
    hashes[:-1][
        np.array(_PREFIX_LENGTHS)[:, None] > pc.utf8_length(vocabulary).to_numpy()
    ] = 0
    return hashes


def _feature_buckets(features: np.ndarray) -> np.ndarray:
    return (features >> (64 - _HASH_BUCKET_BITS)).astype(np.intp)


def _hazards(evidence: np.ndarray) -> np.ndarray:
    """Return each sentence's negative log-probability of being clean, so that noisy-or is a sum.

    The toxicity probability is logistic in the evidence, rescaled to be 0 at zero evidence. Clean
    sentences therefore never add up to a toxic document, regardless of its length.
    """
    return np.logaddexp(0, _BIAS + evidence) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model over hashed ``features``. Weights are non-negative, so no word lowers a score."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, texts: Texts, labels: np.ndarray, steps: int = 600, seed: int = 0
    ) -> ToxicityModel:
        """Maximise the noisy-or likelihood of the document labels, with a sparsity penalty.

        One toxic word can explain a document's label, so the others in it would never be learned.
        Features significantly associated with the label are therefore trained with word dropout.
        """
        if not (labels == 1).any():
            return cls(np.zeros(0, np.uint64), np.zeros(0))
        bags = _Bags.of(texts, labels == 1)
        weights = np.zeros(len(bags.features))
        rng = np.random.default_rng(seed)
        penalties = _PENALTIES[bags.features % _NUM_FEATURE_KINDS]
        is_significant = bags.association() > np.log(100 * (1 + len(weights)))

        def compute_gradients() -> Weights:
            draws = rng.random(len(bags.sentence))
            dropout_grad, full_grad = (
                bags.gradient(weights, draws >= dropout)
                for dropout in (_HIDDEN_SHARE, 0)
            )
            return {
                "features": np.where(is_significant, dropout_grad, full_grad)
                + penalties / (1 + weights)
            }

        optimize_with_adam(
            {"features": weights},
            compute_gradients,
            steps,
            rate=0.2,
            after_step=lambda: np.maximum(weights, 0, out=weights),
        )
        return cls(bags.features[weights > 0], weights[weights > 0])

    def probabilities(self, texts: Texts) -> np.ndarray:
        sentences = _Sentences.of(texts)
        hazards = np.bincount(
            sentences.text, _hazards(self._evidence(sentences)), len(texts)
        )
        return 1 - np.exp(-hazards)

    def sentence_probabilities(self, texts: Texts) -> dict[str, np.ndarray]:
        """Return each sentence's ``text`` index, ``start`` and ``end`` byte offsets and ``score``."""
        sentences = _Sentences.of(texts)
        words = sentences.words
        text_offsets = texts.offsets[sentences.text]
        return {
            "text": sentences.text,
            "start": words.starts[sentences.firsts] - text_offsets,
            "end": words.ends[np.roll(sentences.firsts, -1) - 1] - text_offsets,
            "score": 1 - np.exp(-_hazards(self._evidence(sentences))),
        }

    def _evidence(self, sentences: _Sentences) -> np.ndarray:
        features = _hash_features(sentences.words.vocabulary)
        feature_idx = np.searchsorted(self.features, features)
        is_known = np.pad(self.features, (0, 1))[feature_idx] == features
        vocab_weights = (is_known * np.pad(self.weights, (0, 1))[feature_idx]).sum(
            axis=0
        )
        return np.bincount(
            sentences.sentence, vocab_weights[sentences.entry], len(sentences.firsts)
        )


@dataclass(frozen=True)
class _Bags:
    """Labelled texts represented as nested bags of sentences, words and features.

    ``word`` maps each ``feature`` occurrence to its word, ``sentence`` each word to its sentence,
    and ``text`` each sentence to its text. Features that are not markedly more frequent in toxic
    texts would keep a weight of 0, so they are pruned, along with words and sentences left empty.
    """

    features: np.ndarray
    feature: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    toxic: np.ndarray

    @classmethod
    def of(cls, texts: Texts, is_toxic: np.ndarray) -> _Bags:
        is_toxic_bucket = _find_toxic_buckets(texts, is_toxic)
        candidates = []
        feature_counts = []
        sentence_ids = []
        text_ids = []
        sentence_offset = 0
        for block_start, sentences, features in _parse_blocks(texts):
            is_candidate = is_toxic_bucket[_feature_buckets(features)]
            has_candidate = is_candidate.any(axis=0)[sentences.entry]
            vocab_idx = sentences.entry[has_candidate]
            candidates.append(features.T[vocab_idx][is_candidate.T[vocab_idx]])
            feature_counts.append(is_candidate.sum(axis=0)[vocab_idx])
            sentence_ids.append(sentence_offset + sentences.sentence[has_candidate])
            text_ids.append(block_start + sentences.text)
            sentence_offset += len(sentences.firsts)
        features, feature_idx = np.unique(
            np.concatenate(candidates), return_inverse=True
        )
        unique_sentence_ids, sentence_idx = np.unique(
            np.concatenate(sentence_ids), return_inverse=True
        )
        word_idx = sizes_to_segment_ids(np.concatenate(feature_counts))
        return cls(
            features,
            feature_idx,
            word_idx,
            sentence_idx,
            np.concatenate(text_ids)[unique_sentence_ids],
            is_toxic,
        )

    def association(self) -> np.ndarray:
        """Return each feature's log-likelihood ratio against independence from the label."""
        feature_idx, text_idx = distinct_pairs(
            self.feature, self.text[self.sentence[self.word]]
        )
        ratios = np.zeros(len(self.features))
        doc_freq = np.bincount(feature_idx)
        for has_label in (self.toxic, ~self.toxic):
            observed = np.bincount(feature_idx, has_label[text_idx])
            ratios += observed * np.log(
                (observed + 1e-9) / (doc_freq * has_label.mean() + 1e-9)
            )
        return ratios

    def gradient(self, weights: np.ndarray, word_mask: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient, using the words ``word_mask`` selects."""
        word_weights = word_mask * np.bincount(
            self.word, weights[self.feature], len(word_mask)
        )
        evidence = np.bincount(self.sentence, word_weights, len(self.text))
        hazards = _LEAK_PROBABILITY + np.bincount(
            self.text, _hazards(evidence), len(self.toxic)
        )
        hazard_grad = np.where(self.toxic, -1 / np.expm1(np.minimum(hazards, 50)), 1)
        word_grad = (
            word_mask
            * (hazard_grad[self.text] * sigmoid(_BIAS + evidence))[self.sentence]
        )
        return np.bincount(self.feature, word_grad[self.word], len(self.features))


def _find_toxic_buckets(texts: Texts, is_toxic: np.ndarray) -> np.ndarray:
    """Flag hash buckets whose count in toxic texts is over twice that expected from clean texts."""
    clean_counts, toxic_counts = np.zeros((2, 1 << _HASH_BUCKET_BITS), np.float32)
    for block_start, sentences, features in _parse_blocks(texts):
        text_idx, vocab_idx = distinct_pairs(
            sentences.text[sentences.sentence], sentences.entry
        )
        for counts, mask in (
            (toxic_counts, is_toxic[block_start + text_idx]),
            (clean_counts, ~is_toxic[block_start + text_idx]),
        ):
            doc_freq = np.bincount(vocab_idx[mask], minlength=features.shape[1]).astype(
                np.float32
            )
            np.add.at(
                counts,
                _feature_buckets(features).ravel(),
                np.tile(doc_freq, _NUM_FEATURE_KINDS),
            )
    clean_counts[0] = toxic_counts[0] = 0
    return (
        toxic_counts
        >= 2 * clean_counts * (toxic_counts.sum() / max(clean_counts.sum(), 1)) + 2
    )


def _parse_blocks(texts: Texts) -> Iterator[tuple[int, _Sentences, np.ndarray]]:
    """Yield the first text index, the sentences and the vocabulary features of each block."""
    block_start = 0
    for _, block in blocks([pa.record_batch({"text": texts.arrow()})]):
        sentences = _Sentences.of(block)
        yield block_start, sentences, _hash_features(sentences.words.vocabulary)
        block_start += len(block)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample: SampleLimits = SAMPLE
) -> ToxicityModel:
    """Fit a model on a bounded sample of documents whose ``toxic`` value in ``labels`` is 0 or 1.

    If there are no toxic examples, the model scores every text 0.
    """
    return ToxicityModel.fit(
        *collect_training_sample(docs, binary_labels(labels, "toxic"), sample)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` and ``predicted`` (1 if ``score >= 0.5``).

    Texts are never truncated, and those that are null or have no words score 0. Duplicate rows and
    rows with a null id are scored like any other. Other columns are ignored.
    """
    scores_df = map_texts(
        docs, lambda texts: {"score": model.probabilities(texts)}, "score double"
    )
    return with_prediction(scores_df)


def find_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Return each ``sentence`` with ``score >= min_score``, with its ``doc_id`` and byte span.

    The span runs from the ``start`` of the first word to the ``end`` of the last. Input rows are
    handled as in `score_toxicity`.
    """
    schema = "doc_id long, start long, end long, score double, sentence string"

    def extract_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            columns = model.sentence_probabilities(texts)
            columns = {
                name: values[columns["score"] >= min_score]
                for name, values in columns.items()
            }
            text_idx = columns.pop("text")
            spans = zip(
                texts.offsets[text_idx] + columns["start"],
                texts.offsets[text_idx] + columns["end"],
            )
            columns["sentence"] = [
                texts.data[start:end].tobytes() for start, end in spans
            ]
            columns["doc_id"] = batch["doc_id"].take(text_idx)
            yield pa.RecordBatch.from_pydict(columns, arrow_schema(schema))

    return map_batches(
        repartition_if_small(select_id_and_text(docs)), extract_sentences, schema
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out documents predicted to be toxic, preserving all columns.

    Rows with a null id are dropped. The rest are deduplicated by id, keeping the greatest text.
    """
    docs = deduplicate_by_id(docs)
    return exclude_ids(docs, score_toxicity(docs, model).filter("predicted = 1"))


def query_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores_df = score_toxicity(docs, model)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
