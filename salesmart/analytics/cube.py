"""Dashboard metrics for every combination of year, region, category and segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.labels import all_of
from salesmart.functions.measures import roll_up, in_money, measures, subtotals
from salesmart.operators.wide import join_dimensions, wide_attributes
from salesmart.schema import CUSTOMERS, DATES, PRODUCTS
from salesmart.sources.tables import StarSchema, read_star_schema

CUBE_DIMENSIONS = ["cal_year", "customer_region", "category", "customer_segment"]

_SALE_DIMENSIONS = ["cal_year", "category"]
_CUSTOMER_DIMENSIONS = ["customer_region", "customer_segment"]
_MEASURES = ("revenue_cents", "profit_cents", "units", "transactions")
_ALL_MEASURES = (*_MEASURES, "unique_customers")


def sales_cube(star: StarSchema) -> DataFrame:
    """Compute totals and exact distinct customer counts for all 16 grouping sets.

    A null dimension value means "all". A naive cube with a distinct count would shuffle every sale
    16 times. Each customer has one region and one segment, so customer counts are additive across
    those dimensions. Only year and category are cubed per customer; region and segment are cubed
    on the small aggregated result.
    """
    sales = join_dimensions(star.sales, star, [DATES, PRODUCTS])
    customer_totals = sales.groupBy("customer_id", *_SALE_DIMENSIONS).agg(
        *measures(*_MEASURES)
    )
    # Pre-aggregation removes the skew, so the cube and the join can share one shuffle by customer.
    customer_cube = (
        _aggregate_cube(
            customer_totals.repartition("customer_id"),
            ["customer_id"],
            _SALE_DIMENSIONS,
            _MEASURES,
        )
        .withColumn("unique_customers", F.col("customer_id").isNotNull().cast("bigint"))
        .join(wide_attributes(star, CUSTOMERS), "customer_id", "left")
    )
    cells = roll_up(customer_cube, CUBE_DIMENSIONS, *_ALL_MEASURES)
    # Add an all-null row so that the grand total is emitted even when there are no sales.
    placeholder_row = cells.sparkSession.range(1, numPartitions=1).select()
    cells = cells.unionByName(placeholder_row, allowMissingColumns=True)
    cube = _aggregate_cube(cells, _SALE_DIMENSIONS, _CUSTOMER_DIMENSIONS, _ALL_MEASURES)
    return in_money(cube.select(*CUBE_DIMENSIONS, *_ALL_MEASURES))


def _aggregate_cube(
    totals: DataFrame,
    group_cols: list[str],
    cube_cols: list[str],
    measure_names: tuple[str, ...],
) -> DataFrame:
    """Cube the measures over two dimensions. Null dimension values only count towards "all"."""
    first, second = cube_cols
    grouping_sets = [
        [*group_cols, first, second],
        [*group_cols, first],
        [*group_cols, second],
        group_cols,
    ]

    def is_subtotal_or_not_null(column: str) -> Column:
        return (F.grouping(column) == 1) | F.col(column).isNotNull()

    return (
        totals.groupingSets(grouping_sets, *group_cols, *cube_cols)
        .agg(
            *subtotals(totals, *measure_names),
            all_of(map(is_subtotal_or_not_null, cube_cols)).alias("is_labelled"),
        )
        .filter("is_labelled")
        .drop("is_labelled")
    )


def query_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard cube with all subtotals."""
    return sales_cube(read_star_schema(spark, data_dir))
