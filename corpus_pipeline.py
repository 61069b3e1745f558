"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.

Whichever stage runs first drops rows with a null ``doc_id`` and deduplicates on ``doc_id``, keeping
the maximum text value. Null and empty texts are never flagged as toxic or contaminated. They are
treated as duplicates of each other, and the retained one is packed as a single end-of-document
token.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.corpus import read_table
from salesmart.llm.decontamination import drop_contaminated
from salesmart.llm.packing import (
    default_tokenizer_file,
    pack_documents,
    build_training_sequences,
)
from salesmart.llm.simhash import drop_near_duplicates
from salesmart.llm.suffixes import remove_repeated_text
from salesmart.llm.toxicity import drop_toxic, fit_toxicity
from salesmart.session import build_session
from salesmart.sources.scratch import IterationCheckpointer


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def without_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings of at least 100 bytes and recompute ``n_chars`` if present."""
    deduplicated = remove_repeated_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that overlaps a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ``ids`` and position in a 1,024-token sequence."""
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_text),
    ("benchmark_decontamination", without_benchmark_text),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages and return the tokens and sequence position of each remaining chunk."""
    return _run_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the chunks from `run` to a new Parquet directory, one row of token ids per sequence."""
    build_training_sequences(run(spark, sf_dir)).write.parquet(output_dir)


def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, checkpointing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in stages:
        docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences as Parquet")
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.tables, arguments.output)
