"""Dry runs of setup, load and extract against a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.frames import union_all
from salesmart.schema import CUSTOMERS, SALES, TableSpec
from salesmart.sources.tables import StarSchema, read_star_schema
from salesmart.sources.warehouse import Warehouse


def control_totals(star: StarSchema) -> DataFrame:
    """Compute per-table control totals for reconciling copies of a star schema after a transfer."""

    def compute_totals(spec: TableSpec, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum(F.count(name) for name in spec.columns).alias("filled_values"),
            F.min(spec.key).alias("lowest_id"),
            F.max(spec.key).alias("highest_id"),
        )

    return union_all(compute_totals(spec, df) for spec, df in star.items())


def query_warehouse_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse, load the customers, rerun the setup, and describe every column."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(CUSTOMERS, read_star_schema(spark, data_dir).customers)
    return (
        Warehouse.create(spark, warehouse.name, warehouse.location)
        .describe()
        .drop("text_limit")
    )


def query_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, rerun the setup, and list the tables with their keys and sizes."""
    warehouse = Warehouse.temporary(spark)
    warehouse.store(read_star_schema(spark, data_dir))
    columns_df = Warehouse.create(spark, warehouse.name, warehouse.location).describe()
    return columns_df.groupBy("table_name", "row_count").agg(
        F.max(F.when(F.col("is_primary_key"), F.col("column_name"))).alias(
            "primary_key"
        ),
        F.count("*").alias("column_count"),
        F.count("refers_to").alias("foreign_keys"),
    )


def query_table_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales table twice to check idempotency, then read it through the catalog."""
    warehouse = Warehouse.temporary(spark)
    sales_df = read_star_schema(spark, data_dir).sales
    for _ in range(2):
        warehouse.replace(SALES, sales_df)
    return spark.table(f"{warehouse.name}.{SALES.name}")


def query_warehouse_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, extract all five tables in full, and return their control totals."""
    warehouse = Warehouse.temporary(spark)
    warehouse.store(read_star_schema(spark, data_dir))
    return control_totals(warehouse.extract())
