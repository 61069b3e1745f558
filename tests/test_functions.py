"""Tests for monetary arithmetic, raw field parsing and calendar expressions."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from salesmart.frames import create_small_df
from salesmart.functions.dates import hour_start, week_start
from salesmart.functions.fields import parse_field_sql
from salesmart.functions.measures import booked_total, margin_pct, prorated
from salesmart.functions.pricing import line_revenue
from salesmart.operators.calendar import build_calendar
from salesmart.schema import CUSTOMERS, DATES, SALES
from tests.examples import format_rows, table

MAX_CENTS = 10**10 - 1


def money(cents: int) -> Decimal:
    return Decimal(f"{cents}e-2")


def column(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


def test_margin_pct_matches_exact_quotient_rounded_half_even(spark):
    rng = random.Random(0)
    pairs = [(1, 800), (3, 800), (-1, 800), (MAX_CENTS, 1), (1, -MAX_CENTS)]
    for _ in range(3000):
        revenue = rng.randint(1, MAX_CENTS)
        near_tie_profit = (2 * rng.randrange(9_999) + 1) * revenue // 20_000
        pairs += [
            (near_tie_profit, revenue),
            (rng.randint(-MAX_CENTS, MAX_CENTS), rng.randint(1, 64)),
        ]
    sales_df = create_small_df(
        spark,
        [tuple(map(money, pair)) for pair in pairs],
        "profit decimal(10,2), revenue decimal(10,2)",
    )
    expected = [
        money(round(Fraction(10_000 * profit, revenue))) for profit, revenue in pairs
    ]
    assert column(sales_df, margin_pct()) == expected


def test_margin_pct_is_null_for_null_inputs_or_zero_revenue(spark):
    sales_df = table(spark, SALES.struct, "profit,revenue\n1,0\n,5\n5,")
    assert column(sales_df, margin_pct()) == [None] * 3


def test_booked_total_matches_decimal_sum(spark):
    rng = random.Random(1)
    amounts = [money(rng.randint(-MAX_CENTS // 9, MAX_CENTS)) for _ in range(20_000)]
    df = create_small_df(
        spark, [(amount,) for amount in amounts], "revenue decimal(10,2)"
    )
    assert column(df, booked_total("revenue")) == [sum(amounts)]


def test_proration_rounds_once(spark):
    ties = [(1, 1, 2), (3, 1, 2), (-3, 1, 2), (5, -1, 2)]
    cases = [*ties, (3, 10**9, 2 * 10**9 + 1), (10**17, 10**9, 7)]
    df = create_small_df(
        spark,
        [(money(cents), part, whole) for cents, part, whole in cases],
        "amount decimal(20,2), part bigint, whole bigint",
    )
    expected = [
        money(round(Fraction(cents * part, whole))) for cents, part, whole in cases
    ]
    assert column(df, prorated("amount", F.col("part"), "whole")) == expected


def test_line_revenue_rounds_half_even_without_overflow(spark):
    sales_df = table(
        spark,
        SALES.struct,
        """
        quantity,unit_price,discount
        1,12.50,0.03
        1,12.50,0.01
        2147483647,99999999.99,-999.99
        """,
    )
    max_revenue = money(round(Fraction(2147483647 * MAX_CENTS * 100_099, 100)))
    assert column(sales_df, line_revenue("unit_price")) == [
        money(1212),
        money(1238),
        max_revenue,
    ]


# The malformed values below are synthetic.
@pytest.mark.parametrize(
    ("field", "readable", "malformed"),
    [
        (
            SALES.field("sale_id"),
            {
                " 12 ": 12,
                "+12": 12,
                "0" * 40 + "12": 12,
                "-9223372036854775808": -(2**63),
            },
            ["9223372036854775808", "1.0", "1e3", "\t1", "1\n", " ", "١٢", "+"],
        ),
        (SALES.field("quantity"), {"2147483647": 2**31 - 1}, ["2147483648", "2.5"]),
        (
            SALES.field("revenue"),
            {
                "1.005": money(101),
                "-1.005": money(-101),
                "1.004" + "9" * 60: money(100),
                " 7": 7,
            },
            [
                "100000000.00",
                "99999999.995",
                "12,75",
                "12.",
                ".5",
                "1e2",
                "$5",
                "NaN",
                "9" * 60,
            ],
        ),
        (
            DATES.field("cal_date"),
            {" 2024-02-29 ": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2023-02-30",
                "2023-2-3",
                "0000-01-01",
                "2023",
                "2023-01-01 00:00",
                "31/12/2019",
            ],
        ),
        (
            DATES.field("is_weekend"),
            {"TRUE": True, " false ": False, "1": True},
            ["yes", "t", "falſe"],
        ),
        (
            CUSTOMERS.field("phone"),
            {"NA": "NA", "0012": "0012", " ": " ", "😀" * 20: "😀" * 20},
            ["😀" * 21, "1" * 20 + " "],
        ),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_parse_field_casts_valid_values_and_nulls_malformed(
    spark, field, readable, malformed
):
    raw_values = [*readable, *malformed, "", None]
    df = create_small_df(spark, [(raw,) for raw in raw_values], f"{field.name} string")
    assert column(df, F.expr(parse_field_sql(field))) == [
        readable.get(raw) for raw in raw_values
    ]


def test_calendar_uses_calendar_year_with_iso_week(spark):
    calendar_df = build_calendar(spark, date(2023, 1, 1), date(2024, 12, 31))
    assert calendar_df.agg(F.count("*"), F.count_if("is_weekend")).first() == (731, 209)
    assert format_rows(
        calendar_df.filter("date_id IN (20230101, 20240229, 20241230)")
    ) == [
        "20230101,2023-01-01,2023,1,1,Enero,52,Domingo,True",
        "20240229,2024-02-29,2024,1,2,Febrero,9,Jueves,False",
        "20241230,2024-12-30,2024,4,12,Diciembre,1,Lunes,False",
    ]


def test_calendar_is_empty_for_reversed_date_range(spark):
    assert build_calendar(spark, date(2024, 1, 5), date(2024, 1, 1)).isEmpty()


def test_hour_and_week_truncation_ignores_daylight_saving_time(spark, as_if_large):
    timestamp_df = create_small_df(
        spark, [(datetime(2022, 3, 13, 2, 30),)], "at timestamp_ntz"
    )
    assert column(timestamp_df, hour_start("at")) == [datetime(2022, 3, 13, 2)]
    assert column(timestamp_df, week_start("at")) == [date(2022, 3, 7)]
