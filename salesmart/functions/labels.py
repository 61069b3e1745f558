"""Label column helpers. Empty strings are treated as null; all other strings compare exactly."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.schema import TEXT


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*cols: str) -> Column:
    """Check that none of the columns is null. Unlike ``dropna``, this pushes down to the scan."""
    return F.expr(" AND ".join(f"`{col}` IS NOT NULL" for col in cols))


def null_if_empty(col: str | Column) -> Column:
    return F.nullif(col, F.lit(""))


def select_labels(df: DataFrame, *cols: str) -> DataFrame:
    """Select columns, converting empty strings to null."""
    string_cols = {field.name for field in df.schema if field.dataType == TEXT}
    return df.selectExpr(
        *(
            f"nullif(`{col}`, '') AS `{col}`" if col in string_cols else f"`{col}`"
            for col in cols
        )
    )


def select_complete_labels(df: DataFrame, *cols: str) -> DataFrame:
    """Select columns, dropping rows where any of them is null or empty."""
    return select_labels(df, *cols).filter(all_not_null(*cols))
