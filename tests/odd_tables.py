"""Small edge-case versions of all tables. All names, contacts and malformed fields are synthetic.

The data includes negative and 64-bit IDs, orphaned and null foreign keys, a date dimension with gaps
and duplicate dates, ties, extreme amounts and special characters. It is also skewed: one customer,
product, seller and date each account for a third of the sales.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from salesmart import schema

EDGE_CASE_STRINGS = [
    "NA",
    " padded ",
    "Peña",
    "Peña",
    'a "quoted", b',
    "back\\slash\\",
    "two\nlines",
    "cr\rlf\r\n",
    "😀",
    "0012",
    "#hash",
    "ﬁn",
]
MALFORMED_VALUES = [
    "",
    " ",
    "2.5",
    "12,75",
    "15%",
    "1e3",
    "12.",
    ".5",
    "-0.005",
    "99999999.995",
    "2147483648",
    "9223372036854775808",
    "\t7",
    "7\n",
    "١٢",
    "2023-02-30",
    "2023-2-3",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "yes",
    "TRUE",
    "x" * 101,
    "😀" * 20,
    "😀" * 21,
]

FIRST_DAY = date(2020, 11, 20)
# Daylight saving time starts in New York on this date, so clocks jump from 02:00 to 03:00.
FIRST_EVENT_TIME = datetime(2022, 3, 13)


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.customer_ids = [-(2**62), -3, 0, *range(5, 200, 3), 2**40, 2**62]
        self.product_ids = [-1, *range(10, 100), 2**35]
        self.seller_ids = [0, 2, 3, 5, 8, 13, 2**33]
        offsets = [offset for offset in range(0, 520, 2) if not 130 < offset < 200]
        self.days = {
            1000 + offset: FIRST_DAY + timedelta(days=offset) for offset in offsets
        }
        self.days[7] = FIRST_DAY + timedelta(days=4)

    def maybe(self, value, null_probability: float = 0.06):
        return None if self.random.random() < null_probability else value

    def label(self, *common_values: str):
        return self.maybe(
            self.random.choice(
                [*common_values * 8, "", self.random.choice(EDGE_CASE_STRINGS)]
            )
        )

    def reference(self, ids):
        ids = list(ids)
        hot_key = ids[1]
        random_key = self.random.choice(ids)
        orphan_key = 999_999
        return self.maybe(
            self.random.choices([hot_key, random_key, orphan_key], [8, 15, 1])[0]
        )

    def money(self):
        random_cents = self.random.randint(-5_000, 90_000)
        cents = self.random.choices(
            [random_cents, 0, 1250, 800, 9_999_999_999], [60, 4, 20, 15, 1]
        )[0]
        return self.maybe(Decimal(cents).scaleb(-2))

    def customer(self, customer_id: int) -> tuple:
        rng = self.random
        email_template = rng.choice(
            [" a{}@x.example", "A{}@X.example", "É{}@x.example", "none@x.example", ""]
        )
        phone_template = rng.choice(["555-{}", "(555) {}", "n/a"])
        return (
            customer_id,
            rng.choice(["Ana", "Luis", *EDGE_CASE_STRINGS]),
            self.maybe(email_template.format(rng.randrange(25))),
            self.maybe(phone_template.format(rng.randrange(60))),
            self.label("Town"),
            self.label("North", "South"),
            self.label("Corporativo", "PYME", "Personal"),
            self.maybe(date(2020, 1, 1) + timedelta(days=rng.randrange(600))),
        )

    def product(self, product_id: int) -> tuple:
        name = self.random.choice(
            ["Lamp KX-204", "xab-1234 CD-567", "ÑX-123", *EDGE_CASE_STRINGS]
        )
        labels = (
            self.label("Light", "Garden"),
            self.label("Small", "Large"),
            self.label("Acme"),
        )
        return (product_id, name, *labels, self.money(), self.money())

    def seller(self, seller_id: int) -> tuple:
        name = self.random.choice(["Eva", *EDGE_CASE_STRINGS])
        return (
            seller_id,
            name,
            None,
            self.label("North", "South"),
            self.label("A"),
            date(1, 1, 1),
        )

    def day(self, date_id: int) -> tuple:
        day = self.days[date_id]
        month = self.random.choice([day.month] * 20 + [0, -1, 13])
        quarter = (day.month + 2) // 3
        is_weekend = day.weekday() > 4
        attributes = (day.year, quarter, month, "Mes", 1, f"{day:%A}", is_weekend)
        return (date_id, day, *(self.maybe(value, 0.03) for value in attributes))

    def sale(self, sale_id: int) -> tuple:
        dimension_ids = (
            self.days,
            self.customer_ids,
            self.product_ids,
            self.seller_ids,
        )
        quantity = self.maybe(self.random.choice([-2, 0, 1, 1, 1, 2, 3, 8, 20]))
        percent = self.random.choice([-5, 0, 2, 3, 5, 10, 11, 20, 21, 150])
        discount = self.maybe(Decimal(percent) / 100)
        price, cost, revenue, profit = (self.money() for _ in range(4))
        foreign_keys = map(self.reference, dimension_ids)
        return (
            sale_id,
            *foreign_keys,
            quantity,
            price,
            discount,
            cost,
            revenue,
            profit,
        )

    def sales(self) -> list[tuple]:
        sale_ids = [-(2**63), *range(-9_000, 27_000, 12), 2**63 - 1]
        rows = [self.sale(sale_id) for sale_id in sale_ids]
        for index in range(0, len(rows), 15):
            rows[index] = (rows[index][0], *self.random.choice(rows[1:40])[1:])
        sale_with_unique_customer_and_product = (
            1,
            1000,
            31_337,
            31_337,
            *self.sale(1)[4:],
        )
        return [*rows, sale_with_unique_customer_and_product]

    def feed(self, payloads: list[tuple]) -> list[tuple]:
        rng = self.random
        events = []
        for event_id, payload in zip(
            rng.sample(range(10_000), len(payloads)), payloads
        ):
            changed_at = FIRST_EVENT_TIME + timedelta(
                days=rng.choice([0, 0, 1, 2, 7, 8, 20]),
                minutes=30 * rng.randrange(48),
                microseconds=rng.choice([0, 0, 0, 1, -1]),
            )
            delay = timedelta(seconds=rng.choice([0, 5, 3600, 3601, 900_000]))
            events.append((event_id, changed_at, changed_at + delay, *payload))
        return rng.sample(events + events[::7], len(events + events[::7]))

    def sale_event(self) -> tuple:
        event_type = self.random.choice(
            ["new"] * 6 + ["amend", "amend", "void", "void", "VOID", "new "]
        )
        sale = self.sale(self.random.choice([48, self.random.randrange(0, 1500, 6)]))
        return (
            (event_type, sale[0], *[None] * 10)
            if event_type == "void"
            else (event_type, *sale)
        )

    def raw(self, rows: list[tuple]) -> list[tuple]:
        def to_raw_string(value):
            if self.random.random() < 0.03:
                return self.random.choice(MALFORMED_VALUES)
            if type(value) is int and value >= 0:
                return self.random.choice(["{}", "{}", " {} ", "+{}", "00{}"]).format(
                    value
                )
            return None if value is None else str(value)

        records = self.random.sample(rows + rows[::5], len(rows + rows[::5]))
        return [
            (3 * index + 1, *map(to_raw_string, row))
            for index, row in enumerate(records)
        ]

    def build(self) -> dict[str, tuple[StructType, list[tuple]]]:
        rows_by_spec = {
            schema.CUSTOMERS: [self.customer(key) for key in self.customer_ids],
            schema.PRODUCTS: [self.product(key) for key in self.product_ids],
            schema.SELLERS: [self.seller(key) for key in self.seller_ids],
            schema.DATES: [self.day(key) for key in self.days],
            schema.SALES: self.sales(),
        }
        tables = {spec.name: (spec.struct, rows) for spec, rows in rows_by_spec.items()}
        for spec, rows in rows_by_spec.items():
            extra_columns = (
                ["notes"] if spec in (schema.CUSTOMERS, schema.SALES) else []
            )
            string_fields = [
                StructField(name, schema.TEXT) for name in spec.columns + extra_columns
            ]
            rows_with_notes = [
                (*row, *[self.maybe("a\nnote", 0.9) for _ in extra_columns])
                for row in rows
            ]
            raw_schema = StructType([StructField("row_no", schema.ID), *string_fields])
            tables[spec.raw_name] = raw_schema, self.raw(rows_with_notes)
        updated_customer_ids = [
            self.reference(self.customer_ids) or 4242 for _ in range(240)
        ]
        customer_updates = [self.customer(key) for key in updated_customer_ids]
        tables["customer_feed"] = schema.CUSTOMER_FEED, self.feed(customer_updates)
        tables["sale_feed"] = schema.SALE_FEED, self.feed(
            [self.sale_event() for _ in range(500)]
        )
        return tables


def write_table(
    folder: Path, name: str, table_schema: StructType, rows: list[tuple]
) -> None:
    records = [dict(zip(table_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(table_schema))
    pq.write_table(table, folder / f"{name}.parquet")


def write_edge_case_tables(
    folder: Path, seed: int = 1, max_rows: int | None = None
) -> str:
    for name, (table_schema, rows) in EdgeCaseTableGenerator(seed).build().items():
        write_table(folder, name, table_schema, rows[:max_rows])
    return str(folder)
