"""The star schema as a set of DataFrames, with readers for a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.schema import (
    CUSTOMER_FEED,
    CUSTOMERS,
    DATES,
    PRODUCTS,
    SALE_FEED,
    SALES,
    SELLERS,
    TABLES,
    TableSpec,
)
from salesmart.sources.files import HadoopPath
from salesmart.sources.keyed import drop_tombstones
from salesmart.sources.versioned import VersionedTable


class StarSchema:
    """The sales fact table and its four dimensions. Each table is loaded lazily on first access."""

    def __init__(self, load_table: Callable[[TableSpec], DataFrame]):
        self._open_table = cache(load_table)

    @classmethod
    def of(cls, tables: Mapping[TableSpec, DataFrame]) -> StarSchema:
        return cls(tables.__getitem__)

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return self._open_table(spec)

    @property
    def sales(self) -> DataFrame:
        return self[SALES]

    @property
    def customers(self) -> DataFrame:
        return self[CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[PRODUCTS]

    @property
    def sellers(self) -> DataFrame:
        return self[SELLERS]

    @property
    def dates(self) -> DataFrame:
        return self[DATES]

    def items(self) -> list[tuple[TableSpec, DataFrame]]:
        """Return (spec, DataFrame) pairs for all five tables, in load order."""
        return [(spec, self[spec]) for spec in TABLES]

    def with_sales(self, sales_df: DataFrame) -> StarSchema:
        """Return a copy with the same dimensions and another fact table, e.g. one period's sales."""
        return StarSchema(lambda spec: sales_df if spec == SALES else self[spec])


class StarSchemaSource(Protocol):
    """A source of star schema tables, such as a warehouse, a database or a folder."""

    def extract(self) -> StarSchema: ...


class TableFolder:
    """A folder that stores each table as the Parquet file or dataset ``<name>.parquet``.

    Warehouse folders are also supported, so analyses can run directly on the output of a load.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = HadoopPath(spark, data_dir)

    def extract(self) -> StarSchema:
        return StarSchema(lambda spec: self.read(spec.name, spec.struct))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        parquet_path = self.folder / f"{name}.parquet"
        if parquet_path.exists():
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            return reader.parquet(parquet_path.path)
        df = drop_tombstones(
            VersionedTable(self.spark, (self.folder / name).path).read()
        )
        return df.select(*schema.names) if schema else df


def read_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    return TableFolder(spark, data_dir).extract()


def read_raw_tables(
    spark: SparkSession, data_dir: str, extra_fields: bool = False
) -> StarSchema:
    """Read an archived delivery: ``row_no`` and warehouse fields as strings, or optionally all fields."""
    folder = TableFolder(spark, data_dir)
    return StarSchema(
        lambda spec: folder.read(
            spec.raw_name, None if extra_fields else spec.raw_struct
        )
    )


def read_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("sale_feed", SALE_FEED)


def read_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("customer_feed", CUSTOMER_FEED)
