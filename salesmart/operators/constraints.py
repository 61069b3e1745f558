"""Audit a raw delivery against the warehouse constraints, which files do not enforce.

Each violation includes its ``first_row_no`` so that the data provider can locate the record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.frames import union_all
from salesmart.functions.fields import (
    is_non_empty_sql,
    is_malformed_sql,
    parse_field_sql,
)
from salesmart.functions.labels import any_of
from salesmart.operators.joins import lookup_join_all
from salesmart.schema import DIMENSIONS, ROW_NO, TableSpec
from salesmart.sizing import fits_broadcast
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import StarSchema, read_raw_tables


def check_primary_keys(raw: StarSchema) -> DataFrame:
    """Report duplicate, missing and unparseable primary keys in each table.

    Keys are compared as numbers, so ``12`` and ``0012`` are duplicates.
    """
    ids = union_all(
        df.selectExpr(
            f"'{spec.raw_name}' AS source_table", f"{_id_sql(spec)} AS id", ROW_NO
        )
        for spec, df in raw.items()
    )
    key_value = F.coalesce(F.col("id").cast("string"), F.lit("missing"))
    return (
        ids.groupBy("source_table", "id")
        .agg(*_occurrence_aggregates())
        .filter("row_count > 1 OR id IS NULL")
        .select(
            "source_table", key_value.alias("key_value"), "row_count", "first_row_no"
        )
    )


def check_foreign_keys(raw: StarSchema) -> DataFrame:
    """Report foreign keys in the raw sales that have no match in the raw dimensions."""
    key_exprs = {
        spec: (f"'{spec.key}' AS column_name", f"{_id_sql(spec)} AS missing_id")
        for spec in DIMENSIONS
    }
    references = ", ".join(
        f"struct({name}, {value})" for name, value in key_exprs.values()
    )
    foreign_keys = (
        raw.sales.selectExpr(ROW_NO, f"inline(array({references}))")
        .filter("missing_id IS NOT NULL")
        .groupBy("column_name", "missing_id")
        .agg(*_occurrence_aggregates())
    )
    dimension_keys = union_all(
        raw[spec].selectExpr(*exprs) for spec, exprs in key_exprs.items()
    )
    return foreign_keys.join(
        dimension_keys.distinct(), ["column_name", "missing_id"], "left_anti"
    )


def check_not_null(raw: StarSchema) -> DataFrame:
    """Count null or empty values in each required non-key column."""
    audits = []
    for spec in DIMENSIONS:
        required_cols = (field.name for field in spec.fields[1:] if field.required)
        rules = {
            name: ("true", f"NOT {is_non_empty_sql(name)}") for name in required_cols
        }
        audits.append(_audit_columns(raw[spec], spec, rules))
    return union_all(audits).withColumnsRenamed(
        {"checked": "rows_checked", "failed": "null_rows"}
    )


def check_domains(raw: StarSchema) -> DataFrame:
    """Count non-empty values that violate each warehouse column's type or length limit."""
    audits = []
    for spec, df in raw.items():
        rules = {
            field.name: (
                is_non_empty_sql(field.name),
                is_malformed_sql(field.name, parse_field_sql(field)),
            )
            for field in spec.fields
        }
        audits.append(_audit_columns(df, spec, rules))
    renames = {"checked": "filled_rows", "failed": "malformed_rows"}
    return union_all(audits).withColumnsRenamed(renames)


def flag_unknown_references(
    sales: DataFrame, dimensions: Mapping[TableSpec, DataFrame], output_col: str
) -> DataFrame:
    """Flag each materialized sale with a non-null foreign key that is missing from its dimension.

    Dimension keys must be unique. If a dimension is too large to broadcast, the orphan keys are
    computed first. A typical delivery has few of them, which avoids shuffling the sales.
    """
    lookups, orphan_checks = {}, []
    for spec, dimension_df in dimensions.items():
        key, marker_col = spec.key, f"_{spec.key}_listed"
        keys_df = dimension_df.select(key)
        if fits_broadcast(keys_df):
            orphan_checks.append(F.col(key).isNotNull() & F.col(marker_col).isNull())
        else:
            keys_df = materialize(
                sales.select(key).distinct().join(keys_df, key, "left_anti")
            )
            orphan_checks.append(F.col(marker_col).isNotNull())
        lookups[key] = keys_df.withColumn(marker_col, F.lit(True))
    return lookup_join_all(sales, lookups).select(
        *sales.columns, any_of(orphan_checks).alias(output_col)
    )


def _id_sql(spec: TableSpec) -> str:
    return parse_field_sql(spec.field(spec.key))


def _occurrence_aggregates() -> list[Column]:
    return [F.count("*").alias("row_count"), F.min(ROW_NO).alias("first_row_no")]


def _audit_columns(
    df: DataFrame, spec: TableSpec, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count the checked and failed rows for each column's rule in a single scan."""
    flagged_df = df.selectExpr(
        "*",
        *(
            f"if({fails}, {ROW_NO}, NULL) AS {name}_fails"
            for name, (_, fails) in rules.items()
        ),
    )
    results = ", ".join(
        f"""struct('{spec.raw_name}' AS source_table, '{name}' AS column_name,
                   count_if({applies}) AS checked, count({name}_fails) AS failed,
                   min({name}_fails) AS first_row_no)"""
        for name, (applies, _) in rules.items()
    )
    audit_df = flagged_df.selectExpr(f"array({results}) AS results").select(
        F.inline("results")
    )
    return audit_df.withColumn("passed", F.col("failed") == 0)


def query_check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and missing primary keys in the raw delivery."""
    return check_primary_keys(read_raw_tables(spark, data_dir))


def query_check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan foreign keys in the raw delivery's sales."""
    return check_foreign_keys(read_raw_tables(spark, data_dir))


def query_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing names and calendar dates in the raw delivery."""
    return check_not_null(read_raw_tables(spark, data_dir))


def query_check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed raw values for all 41 warehouse columns."""
    return check_domains(read_raw_tables(spark, data_dir))
