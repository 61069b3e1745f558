"""Helpers for document DataFrames with ``doc_id``, ``text`` and any additional columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart import sizing
from salesmart.llm.tasks import arrow_schema, map_batches, settle
from salesmart.llm.texts import Texts, blocks


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(col: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid collisions with temporary columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_cols = {col.lower() for col in df.columns}
    while name in existing_cols:
        name += "_"
    return name


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition inputs of up to two splits across all cores. Larger inputs are not shuffled."""
    if sizing.estimated_bytes(df) > 2 * sizing.split_size(df.sparkSession):
        return df
    num_partitions = sizing.partitions_for(df)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(1, len(df.inputFiles()))
        else df
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[Texts], Mapping[str, np.ndarray | pa.Array]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of texts, returning each row's ``doc_id`` and computed columns."""
    schema = f"doc_id long, {schema}"

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            output_cols = {"doc_id": batch.column("doc_id"), **func(texts)}
            yield pa.RecordBatch.from_pydict(output_cols, arrow_schema(schema))

    return map_batches(
        repartition_if_small(select_id_and_text(docs)), process_batches, schema
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Deduplicate on ``key``, for operators whose results reference other rows by ID.

    Rows with a null key are dropped. Among rows that share a key, the one with the greatest
    ``content`` value is kept. The check for duplicates shuffles only the keys.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = settle(duplicate_ids)
    struct_df = df.select(key, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(f"row.{content}", F.to_json("row"))).alias("row")
    deduped_df = (
        struct_df.join(duplicate_ids, key, "left_semi").groupBy(key).agg(max_row)
    )
    return (
        struct_df.join(duplicate_ids, key, "left_anti")
        .unionByName(deduped_df)
        .select("row.*")
    )


def join_by_id(docs: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents to materialized results that have one row per ``doc_id``.

    Uses a broadcast or shuffle hash join when the results fit, to avoid sorting the texts.
    """
    if sizing.fits_broadcast(results_df):
        results_df = F.broadcast(results_df)
    elif sizing.fits_hash_tables(results_df):
        results_df = results_df.hint("shuffle_hash")
    joined_df = docs.join(results_df, "doc_id", how)
    output_cols = dict.fromkeys([*docs.columns, *joined_df.columns])
    return joined_df.select(
        *("`" + col.replace("`", "``") + "`" for col in output_cols)
    )


def exclude_ids(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` appears in ``rejected_df``, preserving all columns."""
    return join_by_id(
        docs, settle(rejected_df.select("doc_id").distinct()), "left_anti"
    )
