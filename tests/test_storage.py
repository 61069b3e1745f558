"""Tests for versioned tables, keyed tables, the warehouse and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.frames import create_small_df
from salesmart.schema import CUSTOMERS, SALES
from salesmart.sources import versioned
from salesmart.sources.files import HadoopPath
from salesmart.sources.keyed import KeyedTable
from salesmart.sources.scratch import (
    IterationCheckpointer,
    materialize,
    allocate_scratch_folder,
)
from salesmart.sources.tables import read_star_schema
from salesmart.sources.versioned import VersionedTable
from salesmart.sources.warehouse import Warehouse, WarehouseError
from tests.examples import build_example_star


def ids(df) -> list[int]:
    return sorted(row[0] for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        F.expr("if(id = 99, raise_error('lost'), id) AS id")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert ids(table.read()) == [0, 1, 2]


def test_replace_preserves_reader_snapshots_and_existing_files(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not the table's")
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    snapshot_paths = table.data_paths()
    table.replace(snapshot_df.filter("id > 0"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [1, 2])
    assert table.obsolete_paths() == snapshot_paths
    assert (tmp_path / "keep.txt").exists()


def test_partitions_are_overwritten_cleared_and_appended_independently(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), partition_by=F.expr("string(id div 10)")
    )
    table.replace(spark.range(0, 30, 5))
    unchanged_files = table.read({"0"}).inputFiles()
    table.replace_partitions({"1", "2"}, spark.range(11, 12))
    table.append(spark.range(12, 13))
    assert ids(table.read()) == [0, 5, 11, 12]
    assert table.partitions() == {"0", "1"}
    assert table.read({"0"}).inputFiles() == unchanged_files
    assert [Path(path).name for path in table.obsolete_paths()] == ["part=1", "part=2"]


def make_change_events(
    spark, event_id: int, upserted: list[int], voided: list[int] = ()
):
    rows = [(key, key in voided) for key in (*upserted, *voided)]
    changes = create_small_df(spark, rows, "id long, is_void boolean")
    return changes.selectExpr(
        "*", f"{event_id}L AS event_id", "TIMESTAMP_NTZ '2025' AS changed_at"
    )


def test_merge_rewrites_only_affected_key_ranges(
    spark, tmp_path, small_ranges, any_size
):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(spark.range(-20, 20))
    table.merge(make_change_events(spark, 1, [2**62]))
    paths_before = set(table.data_paths())
    table.merge(make_change_events(spark, 2, [2**62 + 1], voided=[-20]))
    assert len(paths_before) == 4 and len(paths_before - set(table.data_paths())) == 2
    assert ids(table.read()) == [*range(-19, 20), 2**62, 2**62 + 1]
    assert ids(table.changes_since(table.current().number - 1)) == [-20, 2**62 + 1]


def test_repeated_merges_do_not_grow_manifest_or_row_count(
    spark, tmp_path, small_ranges
):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace_in_ranges(spark.range(30))
    for event_id in range(1, 7):
        table.merge(make_change_events(spark, event_id, [5 * event_id - 1], voided=[0]))
    assert (
        len(table.data_paths()) == 3
        and spark.read.parquet(*table.data_paths()).count() == 30
    )
    latest_version = table.current()
    table.merge(make_change_events(spark, 5, [0]))
    assert table.current() == latest_version and ids(table.read()) == list(range(1, 30))


def test_repeated_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_MAX_APPENDED_FOLDERS", 3)
    table = VersionedTable(spark, str(tmp_path))
    table.create(spark.range(0).schema)
    for row_id in range(9):
        table.append(spark.range(row_id, row_id + 1))
    assert ids(table.read()) == list(range(9))
    assert len(table.data_paths()) == 3


def test_publish_fails_on_concurrent_write_conflict(spark, tmp_path):
    slow_writer, fast_writer = (VersionedTable(spark, str(tmp_path)) for _ in range(2))
    draft = slow_writer.draft(spark.range(1))
    fast_writer.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        slow_writer.publish(draft)
    assert ids(slow_writer.read()) == [0, 1]


def test_published_file_is_never_overwritten(spark, tmp_path):
    manifest = HadoopPath(spark, str(tmp_path / "1.json"))
    manifest.publish_text("first")
    with pytest.raises(FileExistsError):
        manifest.publish_text("second")
    assert manifest.read_text() == "first"


def test_reopening_warehouse_restores_catalog_from_storage(spark, warehouse):
    warehouse.store(build_example_star(spark))
    reopened = Warehouse.create(spark, f"{warehouse.name}_reopened", warehouse.location)
    assert spark.table(f"{reopened.name}.fact_sales").count() == 6
    metadata = (
        reopened.describe().filter("table_name = 'dim_customer'").orderBy("position")
    )
    assert [row.text_limit for row in metadata.collect()] == [
        None,
        100,
        100,
        20,
        50,
        50,
        30,
        None,
    ]


def test_sql_view_reflects_table_overwrite(spark, warehouse):
    view_name = f"{warehouse.name}.fact_sales"
    sales = build_example_star(spark).sales
    assert spark.table(view_name).count() == 0
    assert warehouse.replace(SALES, sales) == spark.table(view_name).count() == 6
    warehouse.replace(SALES, sales, transform=lambda df: df.filter("profit < 0"))
    assert ids(spark.table(view_name)) == [2]


@pytest.mark.parametrize("stored", [30, 100])
def test_sql_view_reflects_merges_without_definition_growth(
    spark, warehouse, small_ranges, stored
):
    view_name = f"{warehouse.name}.fact_sales"
    sale = build_example_star(spark).sales.limit(1)
    warehouse.replace(
        SALES, sale.withColumn("sale_id", F.expr(f"explode(sequence(1, {stored}))"))
    )
    view_text_lengths = set()
    for event_id in (1, 2, 3):
        changes = make_change_events(
            spark, event_id, [stored + event_id], voided=[event_id]
        )
        warehouse.table(SALES).merge(changes.withColumnRenamed("id", "sale_id"))
        view = (
            spark.sql(f"DESCRIBE EXTENDED {view_name}")
            .filter("col_name = 'View Text'")
            .first()
        )
        view_text_lengths.add(len(view.data_type))
    assert (
        ids(spark.table(view_name)) == list(range(4, stored + 4))
        and len(view_text_lengths) == 1
    )
    assert ids(read_star_schema(spark, warehouse.location).sales) == ids(
        spark.table(view_name)
    )


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse.create(spark, "awkward_folder", str(tmp_path / "año 2024's"))
    warehouse.replace(SALES, build_example_star(spark).sales)
    reopened = Warehouse.create(spark, warehouse.name, warehouse.location)
    assert (
        reopened.read(SALES).count()
        == spark.table("awkward_folder.fact_sales").count()
        == 6
    )


def test_create_warehouse_rejects_conflicting_or_invalid_name(
    spark, warehouse, tmp_path
):
    with pytest.raises(WarehouseError, match="already lies at"):
        Warehouse.create(spark, warehouse.name, str(tmp_path / "elsewhere"))
    with pytest.raises(WarehouseError, match="not a valid"):
        Warehouse.create(spark, "a`; DROP", str(tmp_path))


def test_publish_rejects_schema_with_missing_columns(spark, warehouse):
    draft = warehouse.table(CUSTOMERS).draft(
        build_example_star(spark).customers.drop("phone")
    )
    with pytest.raises(WarehouseError, match="phone"):
        warehouse.table(CUSTOMERS).publish(draft)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(cluster_session, "table")


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    first_file = HadoopPath(spark, first_df.inputFiles()[0])
    assert ids(checkpointer.advance(first_df.filter("id > 0"))) == [1, 2]
    assert not first_file.exists()
