"""Helpers for creating, unioning, counting and filtering DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of status or metadata rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


class RowCounter:
    """Counts rows with an ``Observation`` as ``self.rows`` is written, avoiding an extra pass."""

    def __init__(self, df: DataFrame):
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.count(F.lit(1)).alias("rows"))

    def count(self) -> int:
        return self._observation.get["rows"]


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, a single-column DataFrame of distinct keys.

    A min/max key filter lets Parquet skip row groups outside the key range. Note that ``keys_df``
    is evaluated twice.
    """
    (join_key,) = keys_df.columns
    min_key, max_key = keys_df.agg(F.min(join_key), F.max(join_key)).first()
    in_range_df = df.where(F.col(join_key).between(F.lit(min_key), F.lit(max_key)))
    return in_range_df.join(keys_df, join_key, "left_semi")
