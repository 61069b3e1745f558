"""Full refreshes of the warehouse from a delivery of five CSV files.

Both load modes parse each file once, replace each table atomically, and publish dimensions before
sales. They differ in how they handle invalid rows: ``load_strict`` fails, whereas
``load_with_quarantine`` quarantines them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.frames import RowCounter, create_small_df, union_all
from salesmart.functions.fields import parse_valid_field_sql, parse_field_sql
from salesmart.functions.measures import booked_total, total
from salesmart.operators.conform import (
    ERROR_COLUMN,
    ORIGINAL_COLUMN,
    is_sound,
    parse_records,
)
from salesmart.operators.constraints import flag_unknown_references
from salesmart.operators.joins import lookup_join
from salesmart.schema import DIMENSIONS, ROW_NO, SALES, TABLES, TableSpec
from salesmart.session import run_concurrently
from salesmart.sources.csv_records import LINE
from salesmart.sources.delivery import (
    BROKEN_RECORD,
    Delivery,
    add_row_numbers,
    record_order,
    temporary_delivery,
)
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import materialize, allocate_scratch_folder
from salesmart.sources.tables import StarSchema, read_raw_tables, read_star_schema
from salesmart.sources.versioned import StagedWrite
from salesmart.sources.warehouse import Transform, Warehouse

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"

DUPLICATE_KEY = "duplicate_key"
UNKNOWN_REFERENCE = "unknown_reference"

_DELIVERY_NOTE = "delivery"


class StrictLoadResult(NamedTuple):
    """Audit counts and load status for one table in a strict load."""

    position: int
    table_name: str
    rows_read: int
    bad_rows: int
    status: str


class LenientLoadResult(NamedTuple):
    """Loaded and quarantined row counts for one table in a lenient load."""

    table_name: str
    rows_loaded: int
    rows_quarantined: int


class DeliveryRejected(RuntimeError):
    """Raised when a strict load finds invalid rows. ``report`` covers all five tables."""

    def __init__(self, report: Sequence[StrictLoadResult]):
        self.report = report
        rejected = next(result for result in report if result.status == REJECTED)
        super().__init__(
            f"{rejected.table_name} was rejected: "
            f"{rejected.bad_rows} of its {rejected.rows_read} rows break a constraint"
        )


def load_strict(delivery: Delivery, warehouse: Warehouse) -> list[StrictLoadResult]:
    """Audit the whole delivery, then replace tables in order, stopping at the first invalid one.

    A row is invalid if it has a malformed field, a missing required value, a duplicate primary key
    or, for sales, a foreign key missing from the delivered dimension. The first table with such a
    row and all later tables are left unchanged, and ``DeliveryRejected`` is raised.

    The audit reads the staged rows in their final location, so a valid table is written only once.
    """
    staged_writes: dict[TableSpec, StagedWrite] = {}

    def stage_table(spec: TableSpec) -> DataFrame:
        table = warehouse.table(spec)

        def parse_and_stage(raw_df: DataFrame) -> StagedWrite:
            parsed_df = parse_records(raw_df, spec)
            return table.draft(
                parsed_df.select(*spec.columns, is_sound().alias("is_sound"))
            )

        if line_read := delivery.read_by_line(spec):
            staged_writes[spec] = parse_and_stage(line_read.rows)
            if not line_read.confirm():
                staged_writes.pop(spec).discard()
        if spec not in staged_writes:
            with allocate_scratch_folder(warehouse.spark, "lines") as lines_dir:
                staged_writes[spec] = parse_and_stage(delivery.read(spec, lines_dir))
        return table.read_draft(staged_writes[spec])

    report: list[StrictLoadResult] = []
    try:
        staged_dfs = run_concurrently(warehouse.spark, stage_table, TABLES)
        audits = run_concurrently(
            warehouse.spark, lambda spec: _audit(spec, staged_dfs), TABLES
        )
        for spec, (rows_read, bad_rows) in audits.items():
            if report and report[-1].status != LOADED:
                status = SKIPPED
            elif bad_rows:
                status = REJECTED
            else:
                status = LOADED
                warehouse.table(spec).publish(staged_writes.pop(spec))
            report.append(
                StrictLoadResult(
                    len(report) + 1, spec.name, rows_read, bad_rows, status
                )
            )
            log.info("%s %s: %d rows, %d bad", spec.name, status, rows_read, bad_rows)
    finally:
        for unpublished in staged_writes.values():
            unpublished.discard()
    if report[-1].status != LOADED:
        raise DeliveryRejected(report)
    return report


def _audit(
    spec: TableSpec, staged_dfs: Mapping[TableSpec, DataFrame]
) -> tuple[int, int]:
    """Return the total and invalid row counts of a staged table."""
    df = staged_dfs[spec]
    is_invalid = ~F.col("is_sound")
    if spec == SALES:
        dimension_keys = {
            dim: staged_dfs[dim].select(dim.key).distinct() for dim in DIMENSIONS
        }
        df = flag_unknown_references(df, dimension_keys, UNKNOWN_REFERENCE)
        is_invalid |= F.col(UNKNOWN_REFERENCE)
    counts_df = df.groupBy(spec.key).agg(
        F.count("*").alias("rows"), F.count_if(is_invalid).alias("bad")
    )
    invalid_count = F.when(F.col("rows") > 1, F.col("rows")).otherwise(F.col("bad"))
    return tuple(counts_df.agg(total("rows"), total(invalid_count)).first())


def load_with_quarantine(
    delivery: Delivery,
    warehouse: Warehouse,
    resume: bool = False,
    transforms: Mapping[TableSpec, Transform] | None = None,
) -> list[LenientLoadResult]:
    """Load valid rows and quarantine the rest with their raw values.

    A row is quarantined with the first reason that applies: ``malformed``, ``missing_required``,
    ``duplicate_key`` (an earlier well-formed row has the same key) or ``unknown_reference`` (a sale
    with a foreign key missing from the loaded dimension). ``transforms`` are applied to each
    table's valid rows before they are written.

    Each table records the fingerprint of its delivery. With ``resume``, tables already loaded from
    this delivery are skipped, completing an interrupted load. Returns one result per table loaded.
    """
    spark = warehouse.spark
    fingerprint = delivery.fingerprint()
    pending = [
        spec
        for spec in TABLES
        if not resume or warehouse.table(spec).note(_DELIVERY_NOTE) != fingerprint
    ]
    with allocate_scratch_folder(spark, "staging") as staging_dir:

        def split_and_stage(
            spec: TableSpec,
        ) -> tuple[StagedWrite, StagedWrite, LenientLoadResult]:
            classified_df = _classify(records[spec], spec, warehouse, staging_dir)
            valid_df = _valid_rows(classified_df, spec)
            rejected_df = _rejected_rows(classified_df, records[spec])
            transform = (transforms or {}).get(spec)
            return _draft_table_and_quarantine(
                transform(valid_df) if transform else valid_df,
                rejected_df,
                spec,
                warehouse,
            )

        records = run_concurrently(
            spark, lambda spec: _stage(delivery, spec, staging_dir), pending
        )
        report = []
        for tables in (DIMENSIONS, [SALES]):
            staged = run_concurrently(
                spark, split_and_stage, (spec for spec in tables if spec in pending)
            )
            for spec, (table_write, quarantine_write, result) in staged.items():
                warehouse.quarantine(spec).publish(quarantine_write)
                warehouse.table(spec).publish(
                    table_write, notes={_DELIVERY_NOTE: fingerprint}
                )
                level = logging.WARNING if result.rows_quarantined else logging.INFO
                log.log(level, "%s: %d rows loaded, %d set aside", *result)
                report.append(result)
    return report


def _stage(
    delivery: Delivery, spec: TableSpec, staging_dir: ManagedFolder
) -> DataFrame:
    """Materialize a table's raw records with their parsed keys and row-level errors."""
    non_key_columns = (field.name for field in spec.fields[1:] if not field.refers_to)
    with allocate_scratch_folder(delivery.spark, "lines") as lines_dir:
        records_df = parse_records(delivery.read(spec, lines_dir), spec).drop(
            *non_key_columns
        )
        return materialize(records_df, staging_dir)


def _classify(
    records_df: DataFrame,
    spec: TableSpec,
    warehouse: Warehouse,
    staging_dir: ManagedFolder,
) -> DataFrame:
    """Add a rejection ``reason`` column to the staged records, null for valid rows."""
    # A lookup of only the duplicate keys is usually small enough to avoid shuffling the records.
    well_formed_df = records_df.filter(is_sound())
    duplicate_keys_df = materialize(
        well_formed_df.groupBy(spec.key).count().filter("count > 1"), staging_dir
    )
    duplicates_df = lookup_join(
        well_formed_df, duplicate_keys_df, spec.key, "inner", spread_by=LINE
    )
    order = record_order(records_df)
    first_seen_df = materialize(
        duplicates_df.groupBy(spec.key).agg(F.min(order).alias("first")), staging_dir
    )
    reasons = [F.col(ERROR_COLUMN), F.when(order > F.col("first"), DUPLICATE_KEY)]
    flagged_df = records_df
    if spec == SALES:
        dimensions = {dimension: warehouse.read(dimension) for dimension in DIMENSIONS}
        flagged_df = flag_unknown_references(records_df, dimensions, UNKNOWN_REFERENCE)
        reasons.append(F.when(F.col(UNKNOWN_REFERENCE), UNKNOWN_REFERENCE))
    flagged_df = lookup_join(
        flagged_df, first_seen_df, spec.key, spread_by=LINE, profile=records_df
    )
    return flagged_df.withColumn("reason", F.coalesce(*reasons))


def _valid_rows(classified_df: DataFrame, spec: TableSpec) -> DataFrame:
    parse_exprs = (
        f"{parse_valid_field_sql(field)} AS {field.name}" for field in spec.fields
    )
    return (
        classified_df.filter("reason IS NULL")
        .select(f"{ORIGINAL_COLUMN}.*")
        .selectExpr(*parse_exprs)
    )


def _rejected_rows(classified_df: DataFrame, records_df: DataFrame) -> DataFrame:
    numbered_df = add_row_numbers(
        classified_df.filter("reason IS NOT NULL"), records_df
    )
    return numbered_df.select(ROW_NO, "reason", f"{ORIGINAL_COLUMN}.*", BROKEN_RECORD)


def _draft_table_and_quarantine(
    valid_df: DataFrame, rejected_df: DataFrame, spec: TableSpec, warehouse: Warehouse
) -> tuple[StagedWrite, StagedWrite, LenientLoadResult]:
    """Stage the table and quarantine writes (both or neither) and count the rows written."""
    valid_counter = RowCounter(valid_df)
    rejected_counter = RowCounter(rejected_df)
    quarantine_write = warehouse.quarantine(spec).draft(rejected_counter.rows)
    try:
        table_write = warehouse.table(spec).draft(valid_counter.rows)
    except Exception:
        quarantine_write.discard()
        raise
    return (
        table_write,
        quarantine_write,
        LenientLoadResult(spec.name, valid_counter.count(), rejected_counter.count()),
    )


def reconcile_load(
    before: StarSchema, warehouse: Warehouse, report: Sequence[LenientLoadResult]
) -> DataFrame:
    """Reconcile row counts, keys and revenue for each table just replaced by a lenient load."""

    def reconcile_table(spec: TableSpec) -> DataFrame:
        revenue_expr = (
            "revenue" if spec == SALES else "CAST(NULL AS decimal(10,2)) AS revenue"
        )
        old_df = before[spec].selectExpr(f"{spec.key} AS old_id", revenue_expr)
        new_df = warehouse.read(spec).selectExpr(f"{spec.key} AS new_id", revenue_expr)
        joined_df = old_df.alias("old").join(
            new_df.alias("new"), F.expr("old_id = new_id"), "full"
        )
        return joined_df.select(
            F.lit(spec.name).alias("table_name"),
            F.count("old_id").alias("rows_before"),
            F.count_if(F.isnull("old_id")).alias("ids_added"),
            F.count_if(F.isnull("new_id")).alias("ids_removed"),
            booked_total("old.revenue").alias("revenue_before"),
            booked_total("new.revenue").alias("revenue_loaded"),
        )

    parsed_revenue_expr = f"{parse_field_sql(SALES.field('revenue'))} AS revenue"
    quarantined_df = warehouse.quarantine(SALES).read().selectExpr(parsed_revenue_expr)
    amounts = {
        "revenue_before": F.col("revenue_before"),
        "revenue_loaded": F.col("revenue_loaded"),
        "revenue_quarantined": quarantined_df.select(booked_total("revenue")).scalar(),
    }
    schema = "table_name string, rows_loaded bigint, rows_quarantined bigint"
    counts_df = create_small_df(warehouse.spark, report, schema)
    is_sales = F.col("table_name") == SALES.name
    return counts_df.join(union_all(map(reconcile_table, TABLES)), "table_name").select(
        "table_name",
        "rows_before",
        F.expr("rows_loaded + rows_quarantined AS rows_read"),
        "rows_loaded",
        "rows_quarantined",
        "ids_added",
        "ids_removed",
        *(F.when(is_sales, amount).alias(name) for name, amount in amounts.items()),
    )


def quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Return the source table, row number and rejection reason of every quarantined row."""

    def read_quarantine(spec: TableSpec) -> DataFrame:
        source_table = F.lit(spec.raw_name).alias("source_table")
        return warehouse.quarantine(spec).read().select(source_table, ROW_NO, "reason")

    return union_all(map(read_quarantine, TABLES))


def _attempt_strict_load(
    delivery: Delivery, warehouse: Warehouse
) -> Sequence[StrictLoadResult]:
    try:
        return load_strict(delivery, warehouse)
    except DeliveryRejected as exc:
        log.warning("%s", exc)
        return exc.report


def _with_row_counts(
    report: Sequence[StrictLoadResult], warehouse: Warehouse, *sales_totals: Column
) -> DataFrame:
    schema = "position int, table_name string, rows_read bigint, bad_rows bigint, status string"
    counts_df = warehouse.row_counts(*sales_totals)
    return create_small_df(warehouse.spark, report, schema).join(
        counts_df, "table_name"
    )


def query_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema and load it twice into a new warehouse to verify export and load."""
    warehouse = Warehouse.temporary(spark)
    with temporary_delivery(spark, read_star_schema(spark, data_dir)) as delivery:
        for _ in range(2):
            report = _attempt_strict_load(delivery, warehouse)
    report_df = _with_row_counts(
        report, warehouse, booked_total("revenue").alias("total_revenue")
    )
    return report_df.select(
        "position", "table_name", "status", "row_count", "total_revenue"
    )


def query_star_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load of the raw delivery on a copy of the warehouse and report the results."""
    warehouse = Warehouse.temporary_copy(read_star_schema(spark, data_dir))
    with temporary_delivery(
        spark, read_raw_tables(spark, data_dir, extra_fields=True)
    ) as delivery:
        report = _attempt_strict_load(delivery, warehouse)
    report_df = _with_row_counts(report, warehouse)
    return report_df.select(
        *StrictLoadResult._fields, F.col("row_count").alias("rows_after")
    )


def query_star_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery into a new warehouse and list the quarantined rows with reasons."""
    warehouse = Warehouse.temporary(spark)
    with temporary_delivery(
        spark, read_raw_tables(spark, data_dir, extra_fields=True)
    ) as delivery:
        load_with_quarantine(delivery, warehouse)
    return quarantined_rows(warehouse)


def query_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw delivery into a copy of the warehouse and reconcile row counts and revenue."""
    warehouse = Warehouse.temporary_copy(read_star_schema(spark, data_dir))
    before = warehouse.extract()
    with temporary_delivery(
        spark, read_raw_tables(spark, data_dir, extra_fields=True)
    ) as delivery:
        return reconcile_load(
            before, warehouse, load_with_quarantine(delivery, warehouse)
        )
