"""Standardize labels that differ only in case, leading/trailing spaces or Unicode normalization.

Reports group by exact string match, so without cleanup ``Norte``, ``NORTE`` and ``Norte `` appear
as three separate rows.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.frames import union_all
from salesmart.functions.measures import measures, money_total, total
from salesmart.operators.joins import lookup_join_all
from salesmart.schema import CUSTOMERS, MEMBER_DIMENSIONS, PRODUCTS, SELLERS, TableSpec
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_star_schema
from salesmart.sources.warehouse import Warehouse

LABEL_COLUMNS = {
    CUSTOMERS: ("city", "customer_region", "customer_segment"),
    PRODUCTS: ("category", "subcategory", "brand"),
    SELLERS: ("seller_region", "seller_zone"),
}

_SPELLING_COLUMNS = ["column_name", "spelling"]


def standard_labels(star: StarSchema) -> DataFrame:
    """Map each column's spellings to a ``standard_label``, with row counts in ``member_rows``.

    The standard label is the most frequent spelling, trimmed and NFC-normalized. Ties are broken
    by ascending code point order. Nulls and blank strings are ignored.
    """

    # Spark has no built-in NFC normalization. The UDF runs once per distinct spelling, not per row.
    @F.udf("tidied string, folded string", useArrow=True)
    def normalize_label(spelling: str) -> tuple[str, str]:
        normalized = unicodedata.normalize("NFC", spelling.strip(" "))
        return normalized, normalized.lower()

    spellings_df = union_all(
        _unpivot_spellings(star[spec], spec).select(*_SPELLING_COLUMNS)
        for spec in LABEL_COLUMNS
    )
    label_window = Window.partitionBy("column_name", "forms.folded")
    standard_label = F.first("forms.tidied").over(
        label_window.orderBy(F.desc("member_rows"), "spelling")
    )
    return (
        spellings_df.groupBy(*_SPELLING_COLUMNS)
        .agg(F.count("*").alias("member_rows"))
        .withColumn("forms", normalize_label("spelling"))
        .select(
            *_SPELLING_COLUMNS, standard_label.alias("standard_label"), "member_rows"
        )
    )


def with_standard_labels(
    dim_df: DataFrame, spec: TableSpec, mapping_df: DataFrame
) -> DataFrame:
    """Replace a dimension's spellings with standard labels, leaving other values unchanged."""
    lookups = {
        name: mapping_df.filter(F.col("column_name") == name)
        .filter("spelling <> standard_label")
        .selectExpr(f"spelling AS {name}", f"standard_label AS standard_{name}")
        for name in LABEL_COLUMNS[spec]
    }
    cleaned_cols = {name: F.coalesce(f"standard_{name}", name) for name in lookups}
    joined_df = lookup_join_all(dim_df, lookups, spread_by=spec.key)
    return joined_df.withColumns(cleaned_cols).select(*dim_df.columns)


def clean_labels(warehouse: Warehouse) -> DataFrame:
    """Write the standardized dimensions as a full load and return the `standard_labels` mapping."""
    star = warehouse.extract()
    mapping_df = materialize(standard_labels(star))
    cleaned_star = StarSchema(
        lambda spec: with_standard_labels(star[spec], spec, mapping_df)
    )
    warehouse.store(cleaned_star, LABEL_COLUMNS)
    return mapping_df


def sales_by_spelling(star: StarSchema) -> DataFrame:
    """Aggregate transactions and revenue by label column and spelling."""

    def aggregate_by_member(spec: TableSpec) -> DataFrame:
        totals_df = star.sales.groupBy(spec.key).agg(
            *measures("transactions", "total_revenue")
        )
        unpivoted_df = _unpivot_spellings(
            star[spec].join(totals_df, spec.key, "left"), spec
        )
        return unpivoted_df.select(*_SPELLING_COLUMNS, "transactions", "total_revenue")

    aggs = total("transactions"), money_total("total_revenue")
    spellings_df = union_all(map(aggregate_by_member, LABEL_COLUMNS))
    return (
        spellings_df.groupBy(*_SPELLING_COLUMNS).agg(*aggs).toDF(*spellings_df.columns)
    )


def _unpivot_spellings(dim_df: DataFrame, spec: TableSpec) -> DataFrame:
    id_cols = dim_df.drop(*LABEL_COLUMNS[spec]).columns
    return dim_df.unpivot(id_cols, LABEL_COLUMNS[spec], *_SPELLING_COLUMNS).filter(
        "trim(spelling) <> ''"
    )


def query_label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a copy of the dimensions and return the label mapping with sales per spelling."""
    star = read_star_schema(spark, data_dir)
    mapping_df = clean_labels(Warehouse.temporary_copy(star, MEMBER_DIMENSIONS))
    return mapping_df.join(sales_by_spelling(star), _SPELLING_COLUMNS)
