"""Parse a delivery's raw text records into typed warehouse rows.

A record is valid if no field is malformed and no required field is missing. Values are never
corrected or derived from other fields; reporting such issues is left to the audits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.fields import is_malformed_sql, parse_field_sql
from salesmart.schema import (
    CUSTOMERS,
    DATES,
    PRODUCTS,
    ROW_NO,
    SALES,
    SELLERS,
    TableSpec,
)
from salesmart.sources.delivery import BROKEN_RECORD, Delivery
from salesmart.sources.scratch import allocate_scratch_folder
from salesmart.sources.tables import read_raw_tables

ORIGINAL_COLUMN = "original"
ERROR_COLUMN = "fault"

MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"


def parse_records(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast the table's fields to their schema types. Malformed values become null.

    Adds ``original``, a struct of the raw values, and ``fault``, which is null for a valid row and
    otherwise ``malformed`` or ``missing_required``. Other columns pass through.
    """
    typed_df = raw_df.selectExpr(
        *(f"`{name}`" for name in raw_df.columns if name not in spec.columns),
        *(f"{parse_field_sql(field)} AS {field.name}" for field in spec.fields),
        f"struct({', '.join(spec.columns)}) AS {ORIGINAL_COLUMN}",
    )
    malformed = [
        is_malformed_sql(f"{ORIGINAL_COLUMN}.{name}", name) for name in spec.columns
    ]
    if BROKEN_RECORD in raw_df.columns:
        malformed.append(f"{BROKEN_RECORD} IS NOT NULL")
    missing = [f"{field.name} IS NULL" for field in spec.fields if field.required]
    is_malformed, is_incomplete = (
        F.expr(" OR ".join(checks)) for checks in (malformed, missing)
    )
    error = F.when(is_malformed, MALFORMED).when(is_incomplete, MISSING_REQUIRED)
    return typed_df.withColumn(ERROR_COLUMN, error)


def is_sound() -> Column:
    return F.col(ERROR_COLUMN).isNull()


def conform(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one typed row per record, with ``row_no`` and the validity flag ``is_sound``."""
    return parse_records(raw_df, spec).select(
        ROW_NO, *spec.columns, is_sound().alias("is_sound")
    )


def first_valid_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse and deduplicate raw records, keeping the first valid record per key."""
    # Filtering for valid rows beforehand would make Spark parse every field twice.
    first_valid = F.min_by(
        F.struct(*spec.attributes), F.when(is_sound(), F.col(ROW_NO))
    )
    return (
        parse_records(raw_df, spec)
        .groupBy(spec.key)
        .agg(first_valid.alias("first"))
        .filter(F.col("first").isNotNull())
        .select(spec.key, "first.*")
    )


def _read_archived_delivery(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    """Write an archived raw table to CSV and read it back as a regular delivery."""
    delivery = Delivery(spark, allocate_scratch_folder(spark, "delivery").path)
    delivery.write(spec, read_raw_tables(spark, data_dir, extra_fields=True)[spec])
    return delivery.read(spec)


def query_csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales file as unparsed string columns, selected by header name."""
    return _read_archived_delivery(spark, data_dir, SALES).select(
        ROW_NO, *SALES.columns
    )


def query_conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw customer file to the warehouse schema and flag valid rows."""
    return conform(_read_archived_delivery(spark, data_dir, CUSTOMERS), CUSTOMERS)


def query_conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw product file to the warehouse schema and flag valid rows."""
    return conform(_read_archived_delivery(spark, data_dir, PRODUCTS), PRODUCTS)


def query_conform_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw seller file to the warehouse schema and flag valid rows."""
    return conform(_read_archived_delivery(spark, data_dir, SELLERS), SELLERS)


def query_conform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw calendar file to the warehouse schema and flag valid rows."""
    return conform(_read_archived_delivery(spark, data_dir, DATES), DATES)


def query_conform_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw sales file to the warehouse schema and flag valid rows."""
    return conform(_read_archived_delivery(spark, data_dir, SALES), SALES)
