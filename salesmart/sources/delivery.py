"""Read and write deliveries: folders with a CSV file or part-file folder for each of the five tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.ordering import Ordering
from salesmart.schema import ROW_NO, TABLES, TEXT, TableSpec
from salesmart.session import run_concurrently
from salesmart.sizing import ensure_parallelism
from salesmart.sources.csv_files import (
    build_field_select_exprs,
    get_spanish_header_mapping,
    write_csv,
)
from salesmart.sources.csv_records import LINE, SPLIT, CsvInput, SpeculativeRead
from salesmart.sources.files import HadoopPath, ManagedFolder, list_data_files
from salesmart.sources.scratch import allocate_scratch_folder
from salesmart.sources.tables import StarSchema

# Raw text of a malformed record whose field count differs from the header's; null otherwise.
BROKEN_RECORD = "broken_record"


class Delivery:
    """Reads and writes the files of a delivery.

    A table's file is named after the warehouse table, the raw table or the Spanish file name, so
    customers may arrive as ``dim_customer.csv``, ``raw_customers.csv`` or ``clientes.csv``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopPath(spark, folder)

    def locate(self, spec: TableSpec) -> str:
        """Return the path of the table's file. Exactly one matching file must exist."""
        candidate_names = [
            f"{stem}.csv" for stem in (spec.name, spec.raw_name, spec.spanish_file)
        ]
        matches = [name for name in candidate_names if (self.folder / name).exists()]
        if not matches:
            raise FileNotFoundError(
                f"{self.folder.path} holds none of {', '.join(candidate_names)}"
            )
        if len(matches) > 1:
            raise ValueError(
                f"{self.folder.path} holds {spec.name} twice: {', '.join(matches)}"
            )
        return (self.folder / matches[0]).path

    def read(self, spec: TableSpec, within: ManagedFolder | None = None) -> DataFrame:
        """Read the table's fields as raw strings, selected by header name, with record positions.

        Extra columns are dropped and missing columns raise an error. A source ``row_no`` column is
        kept, with non-numeric values set to null. Scratch data is written to the folder ``within``.
        """
        source = CsvInput(self.spark, self.locate(spec))
        select_exprs = _build_select_exprs(source, spec)
        return source.records(within).selectExpr(*select_exprs)

    def read_by_line(self, spec: TableSpec) -> SpeculativeRead | None:
        """Speculatively read the table like `read`, skipping the scan for multiline records.

        Returns None if the file has text or extra columns, where valid records could span lines.
        """
        if any(field.dtype == TEXT for field in spec.fields):
            return None
        source = CsvInput(self.spark, self.locate(spec))
        if len(source.header) > len(spec.fields):
            return None
        records_df, confirm = source.records_by_line()
        return SpeculativeRead(
            records_df.selectExpr(*_build_select_exprs(source, spec)), confirm
        )

    def write(self, spec: TableSpec, df: DataFrame, spanish: bool = False) -> None:
        """Write one table as CSV, optionally with the Spanish file name and headers."""
        if spanish:
            df = df.withColumnsRenamed(get_spanish_header_mapping(spec.fields))
        stem = spec.spanish_file if spanish else spec.name
        write_csv(ensure_parallelism(df), f"{self.folder.path}/{stem}.csv")

    def write_all(self, tables: StarSchema, spanish: bool = False) -> None:
        run_concurrently(
            self.spark, lambda spec: self.write(spec, tables[spec], spanish), TABLES
        )

    def fingerprint(self) -> int:
        """Return a hash of file metadata that changes when a file is added, removed or rewritten."""
        files_df = list_data_files(self.spark, *map(self.locate, TABLES))
        return files_df.agg(
            F.zeroifnull(F.bit_xor(F.xxhash64(*files_df.columns)))
        ).first()[0]


def _build_select_exprs(source: CsvInput, spec: TableSpec) -> list[str]:
    select_exprs = [SPLIT, LINE, *build_field_select_exprs(source, spec.fields)]
    field_count_matches = f"array_size(fields) = {len(source.header)}"
    select_exprs.append(f"if({field_count_matches}, NULL, record) AS {BROKEN_RECORD}")
    if ROW_NO in source.header:
        row_no_index = source.header.index(ROW_NO)
        select_exprs.append(
            f"try_cast(get(fields, {row_no_index}) AS bigint) AS {ROW_NO}"
        )
    return select_exprs


def add_row_numbers(subset_df: DataFrame, all_records_df: DataFrame) -> DataFrame:
    """Add a global, 1-based ``row_no`` to a subset of the materialized records, unless it has one.

    Part files are ordered by name. For records outside the subset, only positions are shuffled.
    """
    if ROW_NO in subset_df.columns:
        return subset_df
    split_ordering = Ordering([SPLIT])
    split_counts_df = split_ordering.sliced(all_records_df.groupBy(SPLIT).count())
    split_counts_df = split_ordering.with_running_totals(
        split_counts_df, so_far=F.col("count")
    )
    reverse_row_number = F.row_number().over(
        Window.partitionBy(SPLIT).orderBy(F.desc(LINE))
    )
    positions_df = all_records_df.select(SPLIT, LINE).join(split_counts_df, SPLIT)
    row_numbers_df = positions_df.select(
        SPLIT, LINE, (F.col("so_far") + 1 - reverse_row_number).alias(ROW_NO)
    )
    return subset_df.join(row_numbers_df, [SPLIT, LINE])


def record_order(records_df: DataFrame) -> Column:
    """Return a unique sort key: ``row_no`` if present (nulls last), then the record's position."""
    row_no_keys = (
        [F.isnull(ROW_NO).alias("unnumbered"), ROW_NO]
        if ROW_NO in records_df.columns
        else []
    )
    return F.struct(*row_no_keys, SPLIT, LINE)


@contextmanager
def temporary_delivery(spark: SparkSession, tables: StarSchema) -> Iterator[Delivery]:
    """Write the five tables unchanged to a temporary delivery that is deleted on exit."""
    with allocate_scratch_folder(spark, "delivery") as folder:
        delivery = Delivery(spark, folder.path)
        delivery.write_all(tables)
        yield delivery
