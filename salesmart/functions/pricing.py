"""The company's pricing rules, in exact decimals with half-even rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions.labels import as_column
from salesmart.schema import FRACTION

# Allowed (min, max) discount per customer segment. All other customers use the default band.
DISCOUNT_BANDS = {
    "Corporativo": (Decimal("0.05"), Decimal("0.20")),
    "PYME": (Decimal("0.02"), Decimal("0.10")),
}
DEFAULT_DISCOUNT_BAND = (Decimal("0.00"), Decimal("0.05"))

# Minimum and maximum markup on cost.
MARKUP_RANGE = (Decimal("0.20"), Decimal("0.60"))

# Enough precision to hold any quantity * price * discount without overflow.
LINE_AMOUNT_TYPE = "decimal(24,2)"


def line_revenue(unit_price: str | Column) -> Column:
    """Compute line revenue as quantity times unit price, net of the sale's discount."""
    unrounded_revenue = (
        F.col("quantity") * as_column(unit_price) * (1 - F.col("discount"))
    )
    return F.bround(unrounded_revenue, 2).cast(LINE_AMOUNT_TYPE)


def line_cost(unit_cost: str | Column) -> Column:
    """Compute line cost as quantity times unit cost."""
    return (F.col("quantity") * as_column(unit_cost)).cast(LINE_AMOUNT_TYPE)


def apply_markup(unit_cost: str | Column, markup: Decimal | Column) -> Column:
    """Compute the unit price by applying a markup to the unit cost."""
    return F.bround(as_column(unit_cost) * (F.lit(markup) + 1), 2).cast("decimal(12,2)")


def discount_band(segment: str | Column) -> dict[str, Column]:
    """Return the bounds of the segment's discount band as ``band_low`` and ``band_high``."""

    def get_bound(index: int) -> Column:
        bound = F.lit(DEFAULT_DISCOUNT_BAND[index])
        for segment_name, band in DISCOUNT_BANDS.items():
            bound = F.when(as_column(segment) == segment_name, band[index]).otherwise(
                bound
            )
        return bound.cast(FRACTION)

    return {"band_low": get_bound(0), "band_high": get_bound(1)}
