"""Date and time expressions that are independent of the session's locale and time zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.labels import as_column

# Spanish month and weekday names, starting with January and Monday.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")

# Seasonal plan: the daily weight for each month in hundredths, starting with January.
MONTH_WEIGHTS = (6, 5, 7, 7, 8, 7, 7, 8, 8, 9, 11, 12)


def lookup_by_position(values: Sequence, position: Column) -> Column:
    """Return the value at a 1-based position, or null if it is out of range."""
    return F.when(position > 0, F.try_element_at(F.lit(list(values)), position))


def plan_weight(month: str | Column) -> Column:
    """Return the seasonal plan's daily weight for the given month, in hundredths."""
    return lookup_by_position(MONTH_WEIGHTS, as_column(month))


def date_key(date_col: str | Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return (F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)).cast(
        "bigint"
    )


def year_month(date_col: str | Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(month_start(date_col), "yyyy-MM")


def month_start(date_col: str | Column) -> Column:
    return F.trunc(date_col, "month")


def month_index(date_col: str | Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def week_start(timestamp_col: str | Column) -> Column:
    """Return the Monday on or before a date or ``timestamp_ntz`` value."""
    return F.trunc(as_column(timestamp_col).cast("date"), "week")


def hour_start(timestamp_col: str | Column) -> Column:
    """Truncate a ``timestamp_ntz`` value to the hour."""
    midnight = as_column(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp_col))
