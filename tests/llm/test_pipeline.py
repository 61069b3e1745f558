"""Tests for the corpus pipeline stages run in sequence. The insult in the test data is made up."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.frames import create_small_df
from salesmart.sources.scratch import materialize
from tests.llm.examples import (
    collect_by_doc_id,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_packing import assert_packed, reference_token_ids

CLEAN_DOCS = {doc_id: f"You {generate_text(60, doc_id)}" for doc_id in range(100, 160)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(30, doc_id)}. You zorbling. {generate_text(30, -doc_id - 0.5)}"
    for doc_id in range(200, 220)
}
ESSAY = generate_text(20_000, 1)
PASSAGE = generate_text(55, 2)
QUESTION = generate_text(20, 3)
EDGE_CASE_DOCS = {
    1: None,
    2: "",
    3: ESSAY,
    4: ESSAY,
    5: f"{ESSAY} indeed",
    6: f"{generate_text(60, 6)}({PASSAGE})",
    7: f"{generate_text(60, 7)}[{PASSAGE}]",
    8: f"{generate_text(60, 8)} {QUESTION}",
    9: "An unlabelled zorbling",
}


def write_tables(spark, folder, rows: list[tuple]) -> str:
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text")
    )
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    tables = {
        "documents": docs,
        "labels": create_small_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_small_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, tmp_path
):
    expected = CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS
    data_dir = write_tables(
        spark, tmp_path, [*expected.items(), (None, "no id"), (6, EDGE_CASE_DOCS[6])]
    )
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_changes = [
        ({9, *TOXIC_DOCS}, {}),
        ({2, 4, 5}, {}),
        ((), {7: f"{generate_text(60, 7)}[]"}),
        ({8}, {}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, data_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        assert docs.dtypes == input_docs.dtypes and docs.count() == len(expected)
        assert {
            doc_id: row.text for doc_id, row in collect_by_doc_id(docs).items()
        } == expected
        assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert_packed(pieces, list(expected.items()), 1024)


def test_final_stage_returns_token_ids_for_every_piece(spark, tmp_path):
    texts = {1: generate_text(900, 1), 2: "A short one", 3: None}
    pieces = corpus_pipeline.STAGES[-1][1](
        spark, documents(spark, texts), str(tmp_path)
    ).collect()
    for (doc_id, _), token_ids in zip(
        texts.items(), reference_token_ids(list(texts.values()))
    ):
        token_bytes = b"".join(
            piece.ids for piece in sorted(pieces) if piece.doc_id == doc_id
        )
        assert np.frombuffer(token_bytes, "<u4").tolist() == [*token_ids, 2]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


def test_written_sequences_contain_tokens_of_retained_documents(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [(1, None), (2, "a"), (3, "A")])
    corpus_pipeline.write_sequences(spark, data_dir, str(tmp_path / "sequences"))
    (sequence,) = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *reference_token_ids(["a"])[0],
        2,
        2,
    ]
