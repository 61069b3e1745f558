"""Operations on spans: zero-based, half-open ``[start, end)`` ranges of a text's UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.corpus import (
    select_id_and_text,
    join_by_id,
    unique_column_name,
    sanitize_text,
)
from salesmart.llm.tasks import settle
from salesmart.sources.files import ManagedFolder


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per ``doc_id``."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.select(
            "doc_id", "start", "end", (F.col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("span", F.count_if("after_gap").over(running_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of merged spans, or 0 if ``spans`` is null."""
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return F.coalesce(total, zero)


def with_excerpts(
    spans: DataFrame, docs: DataFrame, scratch: ManagedFolder
) -> DataFrame:
    """Add each span's bytes as ``excerpt``, joining each text once regardless of its span count."""
    span_cols = ["start", *spans.drop("doc_id", "start").columns]
    spans_by_doc = spans.repartition("doc_id").groupBy("doc_id")
    spans_by_doc = spans_by_doc.agg(
        F.sort_array(F.collect_list(F.struct(*span_cols))).alias("spans")
    )
    binary_docs = select_id_and_text(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    excerpt = _slice_bytes(F.col("text"), F.col("start"), F.col("end"))
    return (
        join_by_id(binary_docs, settle(spans_by_doc, scratch), "inner")
        .select("doc_id", "text", F.inline("spans"))
        .select("doc_id", *span_cols, excerpt.alias("excerpt"))
    )


def bytes_outside(content: Column, spans: Column) -> Column:
    """Concatenate the bytes not covered by any span. Return ``content`` if ``spans`` is null."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(content))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: _slice_bytes(content, start, end).cast("string"),
    )
    return F.when(spans.isNull(), content).otherwise(
        F.array_join(gaps, "").cast("binary")
    )


def remove_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Remove materialized, merged spans from ``text``, preserving all other columns.

    Partially covered characters are removed entirely, so the text remains valid UTF-8.
    """
    spans_col = unique_column_name(docs, "spans")
    content_col = unique_column_name(docs, "content")
    joined = join_by_id(
        docs, merged_spans.withColumnRenamed("spans", spans_col), "left"
    )
    aligned_spans = F.transform(
        spans_col,
        lambda span: F.struct(
            _utf8_boundary(F.col(content_col), span["start"], -1).alias("start"),
            _utf8_boundary(F.col(content_col), span["end"], 1).alias("end"),
        ),
    )
    remaining_text = bytes_outside(F.col(content_col), F.col(spans_col)).cast("string")
    return (
        joined.withColumn(content_col, sanitize_text().cast("binary"))
        .withColumn(spans_col, aligned_spans)
        .withColumn(
            "text",
            F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(remaining_text),
        )
        .drop(spans_col, content_col)
    )


def _slice_bytes(content: Column, start: Column, end: Column) -> Column:
    return F.substring(content, start + 1, end - start)


def _utf8_boundary(content: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``direction``, at most three bytes away."""
    boundary = offset + 3 * direction
    for distance in (2, 1, 0):
        candidate = offset + distance * direction
        is_continuation = F.substring(content, candidate + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation, boundary).otherwise(candidate)
    return boundary
