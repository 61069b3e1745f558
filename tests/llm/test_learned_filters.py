"""Test the quality, toxicity and language models: gradients, held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from salesmart.frames import create_small_df
from salesmart.llm import language, quality, toxicity
from salesmart.llm.corpus import read_table
from salesmart.llm.learning import SampleLimits, collect_training_sample
from salesmart.llm.texts import PADDING, Texts
from tests.llm.examples import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
    words,
)

# Made-up insults that share a stem.
INSULTS = ["zorbling", "zorblers", "zorblish", "zorblo"]
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, None),
    (2, ""),
    (3, "12 + 3"),
    (4, "twice"),
    (4, "twice"),
]


def make_texts(*strings: str) -> Texts:
    return Texts.of(pa.array(strings, pa.string()))


def assert_gradients_match_loss(weights: dict, gradients: dict, loss_fn) -> None:
    """Check each gradient against a central finite difference along a random direction."""
    for name, values in weights.items():
        delta = 1e-6 * np.random.default_rng(1).normal(size=values.shape)
        values += delta
        loss_plus = loss_fn()
        values -= 2 * delta
        loss_minus = loss_fn()
        values += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4
        ), name


def test_convolution_gradients():
    rng = np.random.default_rng(0)
    initial_weights = quality.QualityModel.untrained(rng).weights
    model = quality.QualityModel(
        {name: rng.normal(0, 0.2, w.shape) for name, w in initial_weights.items()}
    )
    texts = make_texts(generate_text(60, 0), "", "é!", "ab " * 99)
    labels = np.array([1, 0, 1, 0])

    def compute_loss() -> float:
        return -np.log(abs(1 - labels - model.probabilities(texts))).mean()

    assert_gradients_match_loss(
        model.weights, model.gradients(texts, labels, np.full(4, 0.25)), compute_loss
    )


def test_backpropagation_through_time():
    initial_model = language.LanguageModel.untrained(
        ("a", "b", "c"), 5, np.random.default_rng(0)
    )
    weights = {
        name: values.astype(np.float64)
        for name, values in initial_model.weights.items()
    }
    model = language.LanguageModel(initial_model.languages, weights)
    labels = np.array([2, 0])
    inputs = make_texts("a longer stretch", "é!").padded(
        np.arange(2), np.zeros(2, int), 12
    )

    def compute_loss() -> float:
        return -np.log(
            model.label_bytes(inputs)[labels, :, [0, 1]][inputs.T != PADDING]
        ).mean()

    assert_gradients_match_loss(weights, model.gradients(inputs, labels), compute_loss)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, {doc_id: generate_text(doc_id, doc_id) for doc_id in range(1, 60)}
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(50)]
    label_rows += [(None, 1), (51, None), (52, 0), (52, 1), (3, 1)]
    labels_df = create_small_df(spark, label_rows, "doc_id long, label int")
    assert (
        len(collect_training_sample(docs_df, labels_df, SampleLimits(100, 10**6))[0])
        == 49
    )
    texts, _ = collect_training_sample(docs_df, labels_df, SampleLimits(20, 2000))
    repartitioned_texts, _ = collect_training_sample(
        docs_df.repartition(3), labels_df, SampleLimits(20, 2000)
    )
    assert (
        list(texts) == list(repartitioned_texts)
        and 5 < len(texts) <= 20
        and len(texts.data) <= 2000
    )


def test_quality_model_does_not_truncate_long_text():
    clean_texts = [generate_text(40, seed) for seed in range(80)]
    texts = make_texts(*clean_texts, *(f"{text} {'$#! ' * 20}" for text in clean_texts))
    model = quality.QualityModel.fit(texts, np.repeat([1, 0], 80), steps=80)
    long_text = generate_text(200_000, 99)
    clean_score, noisy_score = model.probabilities(
        make_texts(long_text, long_text + "$#! " * 100_000)
    )
    assert clean_score > 0.5 > noisy_score
    assert model.probabilities(texts)[3] == pytest.approx(
        model.probabilities(make_texts(clean_texts[3]))[0]
    )


@pytest.fixture(scope="module")
def insult_model() -> toxicity.ToxicityModel:
    rng, texts = random.Random(0), []
    for seed in range(300):
        sentences = [generate_text(8, 10 * seed + i) for i in range(6)]
        if seed % 5 == 0:
            sentences[rng.randrange(6)] += f" {rng.choice(INSULTS)}"
        texts.append(". ".join(sentences))
    return toxicity.ToxicityModel.fit(
        make_texts(*texts), (np.arange(300) % 5 == 0).astype(int)
    )


def test_locates_toxic_sentence_using_only_document_labels(spark, insult_model):
    clean_text = ". ".join(words(200_000, 1))
    docs_df = documents(
        spark, {1: f"{clean_text}. Thé “ZORBLESQUE” one! Bye.", 2: clean_text, 3: None}
    )
    (toxic_row,) = toxicity.find_toxic_sentences(docs_df, insult_model).collect()
    assert (toxic_row.doc_id, toxic_row.sentence) == (1, "Thé “ZORBLESQUE” one")
    assert toxic_row.start == len(clean_text.encode()) + 2
    clean_df = toxicity.drop_toxic(with_clashing_columns(docs_df), insult_model)
    assert {
        doc_id: row.score for doc_id, row in collect_by_doc_id(clean_df).items()
    } == {2: "score", 3: "score"}


def test_document_score_is_noisy_or_of_sentence_scores(insult_model):
    scaled_model = toxicity.ToxicityModel(
        insult_model.features, insult_model.weights / 8
    )
    texts = make_texts("You zorblo. Fine day. Zorbling\nzorblers zorblers")
    scores = scaled_model.sentence_probabilities(texts)["score"]
    assert len(scores) == 4 and scores[1] == 0 < scores[0] < 0.9
    assert scaled_model.probabilities(texts)[0] == pytest.approx(
        1 - np.prod(1 - scores)
    )


def test_language_model_labels_each_byte_and_aggregates_over_full_text(spark):
    alphabets = {"north": "abcdefgh", "south": "efghijkł"}
    labels = np.array(list(alphabets) * 30)
    texts = make_texts(
        *(
            " ".join(words(30, seed, alphabets[lang]))
            for seed, lang in enumerate(labels)
        )
    )
    model = language.LanguageModel.fit(texts, labels, steps=40)
    north, south = (
        " ".join(words(20_000, 99, alphabet)) for alphabet in alphabets.values()
    )
    byte_probs = model.label_bytes(
        make_texts(north, south).padded(np.arange(2), np.zeros(2, int), 64)
    )
    assert (byte_probs.argmax(axis=0) == [0, 1]).all()

    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (5, north + south * 2), (6, south + north * 2)]
    )
    predictions_df = language.identify_languages(with_clashing_columns(docs_df), model)
    rows = collect_by_doc_id(predictions_df)
    assert predictions_df.count() == 8 and (rows[5].lang_pred, rows[6].lang_pred) == (
        "south",
        "north",
    )
    assert {tuple(rows[doc_id])[1:] for doc_id in (1, 2, 3)} == {("und", 0)}


@pytest.mark.parametrize(
    "labelled", [[], [(1, 1, 1), (2, 0, 0), (4, 1, None), (None, 0, 1)]]
)
def test_scores_all_edge_case_rows(spark, labelled):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    labels_df = create_small_df(spark, labelled, "doc_id long, quality int, toxic int")
    for fit_fn, score_fn, untrained_score in (
        (quality.fit_quality, quality.score_quality, 0.5),
        (toxicity.fit_toxicity, toxicity.score_toxicity, 0),
    ):
        model = fit_fn(docs_df, with_clashing_columns(labels_df))
        rows = score_fn(docs_df, model).collect()
        assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
        assert all(
            0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
        )
        assert rows[1].score == pytest.approx(rows[2].score)
        assert labelled or {row.score for row in rows} == {untrained_score}
        assert score_fn(docs_df.limit(0), model).isEmpty()


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS).selectExpr("*", "string(NULL) AS lang")
    rows = language.identify_languages(
        docs_df, language.fit_language_model(docs_df)
    ).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("und", 0)] * len(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    ("query", "fold", "table", "truth", "answer", "recall"),
    [
        (quality.query_quality_scores, (3, 1), "labels", "quality", "predicted", 0.97),
        (toxicity.query_toxicity_scores, (5, 0), "labels", "toxic", "predicted", 0.8),
        (language.query_languages, (4, 2), "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_held_out_accuracy(
    spark, large_sample_dir, query, fold, table, truth, answer, recall
):
    labels_df = read_table(spark, large_sample_dir, table).select("doc_id", truth)
    results_pdf = query(spark, large_sample_dir).join(labels_df, "doc_id").toPandas()
    fold_ids = [
        zlib.crc32(str(doc_id).encode()) % fold[0] for doc_id in results_pdf.doc_id
    ]
    assert list(results_pdf.held_out) == [fold_id == fold[1] for fold_id in fold_ids]
    held_out_pdf = results_pdf[results_pdf.held_out]
    is_correct = held_out_pdf[truth] == held_out_pdf[answer]
    assert (
        is_correct.mean() > 0.97
        and is_correct.groupby(held_out_pdf[truth]).mean().min() > recall
    )
