"""Tests for loading CSV deliveries. All names, contact details and data errors are synthetic."""

import codecs

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.plans.load import (
    DeliveryRejected,
    load_strict,
    load_with_quarantine,
    query_star_load,
)
from salesmart.schema import CUSTOMERS, PRODUCTS, SALES, TABLES
from salesmart.session import overridden
from salesmart.sources.csv_files import MissingColumnsError
from salesmart.sources.delivery import Delivery
from tests.comparing import rows_read_by_stage
from tests.examples import (
    SALES_HEADER,
    format_rows,
    build_example_star,
    write_spanish_delivery,
)


def row_counts(warehouse) -> list[int]:
    return [warehouse.read(spec).count() for spec in TABLES]


@pytest.fixture
def deliver(spark, tmp_path):
    def create_delivery(**extra_lines):
        return Delivery(
            spark, write_spanish_delivery(tmp_path / "delivery", **extra_lines)
        )

    return create_delivery


def test_strict_load_maps_spanish_headers_and_is_idempotent(deliver, warehouse):
    for _ in range(2):
        report = load_strict(deliver(), warehouse)
    assert (
        [table.rows_read for table in report]
        == row_counts(warehouse)
        == [2, 1, 1, 1, 2]
    )
    assert format_rows(warehouse.read(CUSTOMERS).orderBy("customer_id")) == [
        '1,Núñez, "Ana",,0012,,NA,PYME,2020-01-05',
        "2,Luis,,,,Sur,,",
    ]
    assert (
        warehouse.read(SALES).dtypes == build_example_star(warehouse.spark).sales.dtypes
    )


def test_byte_order_mark_is_stripped_from_header(deliver, warehouse, tmp_path):
    delivery = deliver()
    sales_path = tmp_path / "delivery" / "ventas.csv"
    sales_path.write_bytes(codecs.BOM_UTF8 + sales_path.read_bytes())
    assert load_strict(delivery, warehouse)[-1].rows_read == 2


def test_strict_load_stops_at_first_invalid_table(spark, deliver, warehouse):
    warehouse.store(build_example_star(spark))
    delivery = deliver(productos=["+1,Again,,,,,"], ventas=["3,20230101,99,1,1,,,,,,"])
    with pytest.raises(DeliveryRejected, match="dim_product") as exc_info:
        load_strict(delivery, warehouse)
    assert [(table.status, table.bad_rows) for table in exc_info.value.report] == [
        ("loaded", 0),
        ("rejected", 2),
        ("skipped", 0),
        ("skipped", 0),
        ("skipped", 1),
    ]
    assert row_counts(warehouse) == [2, 3, 2, 731, 6]
    assert warehouse.table(PRODUCTS).obsolete_paths() == []


def test_valid_sales_file_is_scanned_once(spark, deliver, warehouse):
    delivery = deliver(ventas=[f"{sale_id},,,,,,,,,," for sale_id in range(3, 1001)])
    with rows_read_by_stage(spark) as counts:
        assert load_strict(delivery, warehouse)[-1].rows_read == 1000
    assert counts.count(1001) == 1


@pytest.mark.parametrize(
    ("lines", "rows_read", "bad_rows"),
    [
        (["", SALES_HEADER, '"3",,,,,,,,,,', "2,,,,,,,,,,", ",,,,,,,,,,", " "], 6, 4),
        (['3,,,,,"1', "4,,,,,,,,,,", '",,,,,', "5,,,,,,,,,,"], 4, 1),
    ],
)
def test_rejected_sales_are_counted_by_record_and_leave_no_staged_files(
    deliver, warehouse, lines, rows_read, bad_rows
):
    with pytest.raises(DeliveryRejected, match=f"{bad_rows} of its {rows_read} rows"):
        load_strict(deliver(ventas=lines), warehouse)
    assert warehouse.table(SALES).obsolete_paths() == []


@pytest.mark.parametrize("tasks", ["1", "8"])
def test_sales_part_file_must_start_with_header(
    spark, deliver, warehouse, tmp_path, tasks
):
    delivery = deliver(ventas=None)
    parts_dir = tmp_path / "delivery" / "ventas.csv"
    parts_dir.mkdir()
    (parts_dir / "a.csv").write_text(f"{SALES_HEADER}\n1,,,,,,,,,,\n2,,,,,,,,,,\n")
    (parts_dir / "b.csv").write_text(f"3,,,,,,,,,,\n{SALES_HEADER}\n")
    with overridden(spark, {"spark.sql.files.minPartitionNum": tasks}):
        with pytest.raises(ValueError, match="header does not conform.*b.csv"):
            load_strict(delivery, warehouse)
    assert row_counts(warehouse) == [0] * 5
    assert warehouse.table(SALES).obsolete_paths() == []


def test_load_report_counts_and_sums_sales_in_one_scan(spark, tmp_path):
    for spec, df in build_example_star(spark).items():
        df.write.parquet(str(tmp_path / f"{spec.name}.parquet"))
    report_df = query_star_load(spark, str(tmp_path)).select(
        "position", "row_count", "total_revenue"
    )
    with rows_read_by_stage(spark) as counts:
        assert sorted(format_rows(report_df)) == [
            "1,4,",
            "2,3,",
            "3,2,",
            "4,731,",
            "5,6,902.12",
        ]
    assert counts.count(6) == 1


def test_missing_column_or_file_leaves_warehouse_unchanged(
    spark, deliver, warehouse, tmp_path
):
    delivery = deliver()
    (tmp_path / "delivery" / "ventas.csv").write_text("VentaID\n1\n")
    with pytest.raises(MissingColumnsError, match="revenue"):
        load_strict(delivery, warehouse)
    with pytest.raises(FileNotFoundError, match="clientes.csv"):
        load_strict(Delivery(spark, str(tmp_path / "nowhere")), warehouse)
    assert row_counts(warehouse) == [0] * 5


@pytest.mark.parametrize("split_size", ["128m", "64"])
def test_quarantine_stores_raw_values_and_rejection_reason(
    spark, deliver, warehouse, split_size
):
    extra_lines = [
        "3,20230101,1,1,1,2.5,,,,,",
        ",20230101,1,1,1,,,,,,",
        "01,20230101,99,1,1,,,,,,",
        "4,20230101,99,1,1,,,,,,",
        "3,,,,,,,,,,",
        "5,20230101,1,1,1,1,12,75,0,0,0,0",
    ]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        load_with_quarantine(deliver(ventas=extra_lines), warehouse)
    quarantine_df = warehouse.quarantine(SALES).read().orderBy("row_no")
    actual_df = quarantine_df.select(
        "row_no", "reason", "sale_id", "quantity", "broken_record"
    )
    assert format_rows(actual_df) == [
        "3,malformed,3,2.5,",
        "4,missing_required,,,",
        "5,duplicate_key,01,,",
        "6,unknown_reference,4,,",
        f"8,malformed,5,1,{extra_lines[-1]}",
    ]
    assert sorted(row.sale_id for row in warehouse.read(SALES).collect()) == [1, 2, 3]


def test_records_are_numbered_across_part_files_and_splits(spark, warehouse, tmp_path):
    delivery_dir = tmp_path / "delivery"
    write_spanish_delivery(delivery_dir, ventas=None)
    (delivery_dir / "ventas.csv").mkdir()
    for name, ids in (("a.csv", range(1, 11)), ("b.csv", [*range(11, 2001), 5, 1500])):
        lines = [SALES_HEADER, *(f"{sale_id},,,,,,,,,," for sale_id in ids)]
        (delivery_dir / "ventas.csv" / name).write_text("\n".join(lines))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        load_with_quarantine(Delivery(spark, str(delivery_dir)), warehouse)
    quarantine_df = warehouse.quarantine(SALES).read().orderBy("row_no")
    assert format_rows(quarantine_df.select("row_no", "sale_id")) == [
        "2001,5",
        "2002,1500",
    ]


def test_source_row_numbers_are_used_only_for_ordering(
    spark, warehouse, tmp_path, caplog
):
    delivery_dir = tmp_path / "delivery"
    write_spanish_delivery(delivery_dir, ventas=None)
    (delivery_dir / "ventas.csv").mkdir()
    part_files = {
        "a.csv": ["1,7,,,,,1,,,,,", ",8,,99,,,,,,,,", "9,9,,,,,1,,,,,", "END OF FILE"],
        "b.csv": ["1,7,,,,,2,,,,,", ",10,,,,,,,,,,", "2,9,,,,,2,,,,,"],
    }
    for name, lines in part_files.items():
        (delivery_dir / "ventas.csv" / name).write_text(
            "\n".join([f"row_no,{SALES_HEADER}", *lines])
        )
    assert load_with_quarantine(Delivery(spark, str(delivery_dir)), warehouse)[-1] == (
        "fact_sales",
        3,
        4,
    )
    loaded_df = warehouse.read(SALES).select("sale_id", "quantity").orderBy("sale_id")
    assert format_rows(loaded_df) == ["7,1", "9,2", "10,"]
    quarantine_df = (
        warehouse.quarantine(SALES).read().select("row_no", "reason", "sale_id")
    )
    assert sorted(format_rows(quarantine_df)) == [
        ",malformed,",
        ",unknown_reference,8",
        "1,duplicate_key,7",
        "9,duplicate_key,9",
    ]
    assert "fact_sales: 3 rows loaded, 4 set aside" in caplog.text


def test_interrupted_load_resumes_from_failed_table(spark, deliver, warehouse):
    warehouse.store(build_example_star(spark))
    delivery = deliver()

    def inject_failure(sales_df):
        return sales_df.withColumn(
            "quantity", F.raise_error("executor lost").cast("int")
        )

    with pytest.raises(PySparkException, match="executor lost"):
        load_with_quarantine(delivery, warehouse, transforms={SALES: inject_failure})
    assert row_counts(warehouse) == [2, 1, 1, 1, 6]
    assert load_with_quarantine(delivery, warehouse, resume=True) == [
        ("fact_sales", 2, 0)
    ]
    assert row_counts(warehouse) == [2, 1, 1, 1, 2]
    assert load_with_quarantine(delivery, warehouse, resume=True) == []
    updated_delivery = deliver(productos=["2,New,,,,,"])
    assert len(load_with_quarantine(updated_delivery, warehouse, resume=True)) == 5
