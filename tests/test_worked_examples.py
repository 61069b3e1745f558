"""Tests that each query in ``worked`` returns the hand-calculated rows and expected schema.

In those files, ``= name`` starts a query's example, ``< table`` defines an input as CSV with a
header, and ``> columns`` defines the expected result. Omitted tables are empty and omitted columns
are null, except that the date dimension defaults to 2023 and 2024. Floats are rounded to four
decimal places. Lines starting with ``#`` describe the edge cases an example covers. All people,
contact details and data errors are synthetic.
"""

import csv
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.functions.dates import DAY_NAMES
from salesmart.registry import discover_queries
from salesmart.schema import CUSTOMER_FEED, SALE_FEED, TABLES

TABLE_SCHEMAS = {
    **{spec.name: spec.struct for spec in TABLES},
    **{spec.raw_name: spec.raw_struct for spec in TABLES},
    "sale_feed": SALE_FEED,
    "customer_feed": CUSTOMER_FEED,
}
DAYS = [date(2023, 1, 1) + timedelta(days=offset) for offset in range(731)]
CALENDAR = [
    "date_id,cal_date,cal_year,cal_month,day_name",
    *(
        f"{day:%Y%m%d},{day},{day.year},{day.month},{DAY_NAMES[day.weekday()]}"
        for day in DAYS
    ),
]


def read_examples() -> dict[str, dict[str, list[str]]]:
    """Parse the example files into ``{query name: {section heading: lines}}``."""
    examples = {}
    for file in sorted(Path(__file__).with_name("worked").glob("*.txt")):
        text = re.sub(
            r"^(#.*)?\n", "", file.read_text(encoding="utf-8"), flags=re.MULTILINE
        )
        for section in re.split(
            r"^(?=[=<>] )", text.replace("\n>  ", " "), flags=re.MULTILINE
        )[1:]:
            heading, *lines = section.splitlines()
            if heading.startswith("="):
                example = examples[heading[2:]] = {"< dim_date": CALENDAR}
            else:
                example[heading] = lines
    return examples


EXAMPLES = read_examples()


def shown(value) -> str:
    if isinstance(value, float):
        return f"{round(value, 4) + 0:g}"
    return "" if value is None else str(value)


def check(spark, name: str, folder: Path) -> None:
    *inputs, (expected_schema, expected) = EXAMPLES[name].items()
    assert {heading[2:] for heading, _ in inputs} <= TABLE_SCHEMAS.keys()
    for table, schema in TABLE_SCHEMAS.items():
        records = list(csv.DictReader(dict(inputs).get(f"< {table}", [])))
        raw_data = {
            column: [row.get(column) or None for row in records]
            for column in schema.names
        }
        pq.write_table(
            pa.table(raw_data).cast(to_arrow_schema(schema)),
            folder / f"{table}.parquet",
        )

    result = discover_queries()[name](spark.newSession(), str(folder))
    assert "> " + ", ".join(map(" ".join, result.dtypes)) == expected_schema
    assert sorted(list(map(shown, row)) for row in result.collect()) == sorted(
        csv.reader(expected)
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    tests = (test for test in request.session.items if test.module is request.module)
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(check, spark, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(outcomes, name):
    outcomes[name].result()
