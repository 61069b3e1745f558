"""Exact monetary arithmetic and aggregate measures for reports.

Booked amounts are summed as cents in 64-bit integers, which is as exact as summing decimals
and several times faster. A single total may reach 92 quadrillion before Spark reports overflow.
All sums ignore nulls, include negative values and return 0 when there are no values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.labels import as_column
from salesmart.schema import MONEY_TOTAL, PERCENT


def _hundredths_sql(amount: str) -> str:
    return f"bigint(rint(double({amount}) * 100))"


def _amount_sql(hundredths: str) -> str:
    return f"cast(cast({hundredths} AS decimal(19,0)) * 0.01 AS {MONEY_TOTAL.simpleString()})"


def _total_sql(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)"


def _booked_total_sql(amount: str) -> str:
    return _amount_sql(_total_sql(_hundredths_sql(amount)))


# Per-sale margin in basis points, rounded half-even. Both operands are integers of at most 1e14,
# so the floating-point quotient is a rounding tie if and only if the exact quotient is.
_MARGIN_SQL = f"bigint(rint(try_divide({_hundredths_sql('profit')} * 10000, {_hundredths_sql('revenue')})))"

# Means are stored as a sum and a count so that every measure is additive and can be rolled up.
_MEASURES = {
    "total_revenue": _booked_total_sql("revenue"),
    "total_profit": _booked_total_sql("profit"),
    "total_cost": _booked_total_sql("cost"),
    "revenue_cents": _total_sql(_hundredths_sql("revenue")),
    "profit_cents": _total_sql(_hundredths_sql("profit")),
    "units": _total_sql("quantity"),
    "transactions": "count(*)",
    "loss_sales": "count_if(profit < 0)",
    "revenue_count": "count(revenue)",
    "margin_sum": _amount_sql(_total_sql(_MARGIN_SQL)),
    "margin_count": "count_if(profit IS NOT NULL AND revenue <> 0)",
    "discount_sum": _booked_total_sql("discount"),
    "discount_count": "count(discount)",
}
_CENTS_TO_TOTAL_COLUMNS = {
    "revenue_cents": "total_revenue",
    "profit_cents": "total_profit",
}


def measures(*names: str) -> list[Column]:
    """Return aggregate expressions for the named sales measures."""
    return [F.expr(f"{_MEASURES[name]} AS {name}") for name in names]


def subtotals(totals: DataFrame, *cols: str) -> list[Column]:
    """Return expressions that sum pre-aggregated columns, preserving their names and types."""
    dtypes = dict(totals.dtypes)
    return [
        F.expr(f"cast({_total_sql(col)} AS {dtypes[col]}) AS {col}") for col in cols
    ]


def roll_up(
    totals: DataFrame, group_cols: Sequence[str | Column], *measure_cols: str
) -> DataFrame:
    """Roll up pre-aggregated columns to a coarser grain."""
    return totals.groupBy(*group_cols).agg(*subtotals(totals, *measure_cols))


def in_money(totals: DataFrame) -> DataFrame:
    """Convert ``revenue_cents`` and ``profit_cents`` to ``total_revenue`` and ``total_profit``.

    Aggregates with nearly as many rows as the sales table stay in cents until the final roll-up.
    """
    cents_cols = (col for col in totals.columns if col in _CENTS_TO_TOTAL_COLUMNS)
    amounts_df = totals.withColumns(
        {col: F.expr(_amount_sql(col)) for col in cents_cols}
    )
    return amounts_df.withColumnsRenamed(_CENTS_TO_TOTAL_COLUMNS)


def to_hundredths(amount: str) -> Column:
    """Convert a decimal with scale 2 and precision up to 15 to integer hundredths."""
    return F.expr(_hundredths_sql(amount))


def total(col: str | Column) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))


def booked_total(amount: str) -> Column:
    """Sum per-sale booked amounts, given as a column name or SQL expression."""
    return F.expr(_booked_total_sql(amount))


def money_total(subtotal: str | Column) -> Column:
    """Sum pre-aggregated monetary amounts."""
    return total(subtotal).cast(MONEY_TOTAL)


def margin_pct() -> Column:
    """Return a sale's profit margin percentage to two decimals; null if revenue is 0 or null."""
    return F.expr(_amount_sql(_MARGIN_SQL)).cast(PERCENT)


def had_discount() -> Column:
    """Return whether the sale was discounted. A null discount counts as no discount."""
    return F.expr("coalesce(discount > 0, false)")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the unrounded quotient, or null when the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def rounded_mean(sum_col: str, count_col: str) -> Column:
    """Compute a mean from its exact sum and count, rounded half-even to two decimals."""
    return F.bround(F.try_divide(sum_col, count_col), 2).cast("decimal(18,2)")


def prorated(amount: str, numerator: Column, denominator: str) -> Column:
    """Compute ``amount * numerator / denominator``, rounded half-even to cents.

    ``numerator`` and ``denominator`` must be integers, with ``denominator > 0``. At this precision
    Spark's decimal division has scale 6 and would cause double rounding, so the result is derived
    from the remainder instead.
    """
    scaled_cents = (F.col(amount) * 100).cast("decimal(20,0)") * numerator
    remainder = F.pmod(scaled_cents, F.col(denominator))
    quotient = ((scaled_cents - remainder) / F.col(denominator)).cast("decimal(30,0)")
    excess = 2 * remainder - F.col(denominator)
    rounds_up = (excess > 0) | ((excess == 0) & (quotient % 2 != 0))
    return ((quotient + rounds_up.cast("int")) * F.expr("0.01")).cast("decimal(30,2)")
