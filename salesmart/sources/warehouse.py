"""Store the five star schema tables under one location and expose them in the Spark catalog."""

from __future__ import annotations

import dataclasses
import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.frames import RowCounter, create_small_df, union_all
from salesmart.schema import DIMENSIONS, SALES, TABLES, TableSpec
from salesmart.session import run_concurrently
from salesmart.sources.files import HadoopPath
from salesmart.sources.keyed import IS_VOID, KeyedTable
from salesmart.sources.scratch import allocate_scratch_folder
from salesmart.sources.tables import StarSchema
from salesmart.sources.versioned import StagedWrite, TableVersion, VersionedTable

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_MAX_SCANS_PER_VIEW = 8
_LOAD_METADATA_KEY = "loaded_in"
_DEFINITION_FILE = "_definition.json"
_DEFINITION_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, "
    "is_primary_key boolean, is_required boolean, refers_to string, text_limit int"
)


class WarehouseError(RuntimeError):
    """Raised when warehouse setup fails or an operation is invalid."""


class Warehouse:
    """A named star schema stored at a given location.

    The files are the source of truth, so a new session can open the warehouse without a
    metastore. The catalog database of the same name lets SQL users read ``<name>.fact_sales``.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise WarehouseError(f"{name!r} is not a valid warehouse name")
        self.spark = spark
        self.name = name
        self.location = HadoopPath(spark, location).uri
        self._tables = {spec: StarTable(self, spec) for spec in TABLES}

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str) -> Warehouse:
        """Open or create the warehouse and add any missing tables. Existing data is unchanged."""
        warehouse = cls(spark, name, location)
        warehouse._create_database()
        run_concurrently(spark, lambda spec: warehouse.table(spec).set_up(), TABLES)
        return warehouse

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse for dry runs, scoped to the Spark application."""
        scratch_dir = allocate_scratch_folder(spark, "warehouse")
        return cls.create(spark, scratch_dir.name, scratch_dir.path)

    @classmethod
    def temporary_copy(
        cls, star: StarSchema, specs: Sequence[TableSpec] = TABLES
    ) -> Warehouse:
        """Create a temporary warehouse populated with the given star schema tables."""
        warehouse = cls.temporary(star[specs[0]].sparkSession)
        warehouse.store(star, specs)
        return warehouse

    def table(self, spec: TableSpec) -> StarTable:
        return self._tables[spec]

    def quarantine(self, spec: TableSpec) -> VersionedTable:
        """Return the quarantine table of rows rejected by this table's latest lenient load."""
        return VersionedTable(self.spark, f"{self.location}/quarantine/{spec.raw_name}")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read().selectExpr(*spec.columns)

    def extract(self) -> StarSchema:
        """Return a snapshot of all five tables. Later loads don't affect the result."""
        return StarSchema.of({spec: self.read(spec) for spec in TABLES})

    def replace(
        self, spec: TableSpec, df: DataFrame, transform: Transform | None = None
    ) -> int:
        """Atomically overwrite a table after an optional transform and return the row count."""
        df = df.transform(transform) if transform else df
        casts = (
            f"cast({field.name} AS {field.dtype.simpleString()})"
            for field in spec.fields
        )
        counter = RowCounter(df.selectExpr(*casts).toDF(*spec.columns))
        self.table(spec).replace(counter.rows)
        log.info("%s replaced with %d rows", spec.name, counter.count())
        return counter.count()

    def store(
        self, star: StarSchema, specs: Iterable[TableSpec] = TABLES
    ) -> dict[str, int]:
        """Write the given star schema tables without auditing them and return their row counts."""
        counts = run_concurrently(
            self.spark, lambda spec: self.replace(spec, star[spec]), specs
        )
        return {spec.name: count for spec, count in counts.items()}

    def row_counts(self, *sales_aggs: Column) -> DataFrame:
        """Return one row per table with ``table_name`` and ``row_count``.

        ``sales_aggs`` are computed in the scan that counts the sales, and are null for dimensions.
        """
        star = self.extract()

        def count_rows(spec: TableSpec, *aggs: Column) -> DataFrame:
            table_name = F.lit(spec.name).alias("table_name")
            return star[spec].select(table_name, F.count("*").alias("row_count"), *aggs)

        dim_counts = union_all(map(count_rows, DIMENSIONS))
        return dim_counts.unionByName(
            count_rows(SALES, *sales_aggs), allowMissingColumns=True
        )

    def describe(self) -> DataFrame:
        """Return one row per column with its stored type, constraints and table row count."""
        columns = (
            column.values()
            for spec in TABLES
            for column in self.table(spec).definition()
        )
        definitions = create_small_df(self.spark, columns, _DEFINITION_SCHEMA)
        return definitions.join(self.row_counts(), "table_name")

    def _create_database(self) -> None:
        escaped = self.location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION '{escaped}'"
        )
        actual_location = self.spark.catalog.getDatabase(self.name).locationUri
        if self.location not in (actual_location, unquote(actual_location)):
            raise WarehouseError(
                f"The database {self.name} already lies at {actual_location}"
            )


class StarTable(KeyedTable):
    """A warehouse table with an enforced schema and a catalog view of its current version."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse.spark, f"{warehouse.location}/{spec.name}", spec.key)
        self.spec = spec
        self.view = f"`{warehouse.name}`.{spec.name}"

    def set_up(self) -> None:
        """Create the table and its definition file if missing, and register its view."""
        version = self.current()
        if version:
            self._point_view(version)
            return
        if self.spark.catalog.tableExists(self.view):
            raise WarehouseError(f"{self.view} exists but is no warehouse table")
        definition_path = self.location / _DEFINITION_FILE
        if not definition_path.exists():
            definition_path.publish_text(json.dumps(_definition(self.spec), indent=1))
        self.create(self.spec.struct)

    def definition(self) -> list[dict]:
        """Return the columns, keys, length limits and foreign keys recorded at table creation."""
        return json.loads((self.location / _DEFINITION_FILE).read_text())

    def publish(self, staged: StagedWrite, notes: Mapping | None = None) -> None:
        """Validate and commit a staged write. Columns outside the table schema stay hidden."""
        dtypes = {field.name: field.dataType for field in staged.schema}
        mismatched = [
            field.name
            for field in self.spec.fields
            if dtypes.get(field.name) != field.dtype
        ]
        if mismatched:
            raise WarehouseError(
                f"{self.view} would lose or change the columns {', '.join(mismatched)}"
            )
        notes = {**(notes or {}), _LOAD_METADATA_KEY: staged.number}
        super().publish(dataclasses.replace(staged, schema=self.spec.struct), notes)

    def loaded_in(self) -> int:
        """Return the version number of the latest full load, or 0 if there was none."""
        return self.note(_LOAD_METADATA_KEY) or 0

    def _record(self, version: TableVersion) -> None:
        super()._record(version)
        self._point_view(version)

    def _point_view(self, version: TableVersion) -> None:
        # Avoid CREATE OR REPLACE, which briefly drops the view.
        command = "ALTER" if self.spark.catalog.tableExists(self.view) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.view} AS {self._select_sql(version)}")

    def _select_sql(self, version: TableVersion) -> str:
        folders = list(version.folders)
        if not folders:
            types = (
                (field.name, field.dtype.simpleString()) for field in self.spec.fields
            )
            null_columns = ", ".join(
                f"cast(NULL AS {dtype}) AS {name}" for name, dtype in types
            )
            return f"SELECT {null_columns} WHERE false"
        if len(folders) > _MAX_SCANS_PER_VIEW:
            # A single glob is faster to plan than many scans, though Spark logs a warning for it.
            folders = ["{" + ",".join(folders) + "}"]
        location = self.location.path.replace("`", "``")
        void_filter = (
            f" WHERE {IS_VOID} IS NOT TRUE" if IS_VOID in version.schema.names else ""
        )
        return " UNION ALL ".join(
            f"SELECT {', '.join(self.spec.columns)} FROM parquet.`{location}/{folder}`{void_filter}"
            for folder in folders
        )


def _definition(spec: TableSpec) -> list[dict]:
    return [
        {
            "table_name": spec.name,
            "column_name": field.name,
            "position": position,
            "data_type": field.dtype.simpleString(),
            "is_primary_key": field.name == spec.key,
            "is_required": field.required,
            "refers_to": field.refers_to,
            "text_limit": field.limit,
        }
        for position, field in enumerate(spec.fields, start=1)
    ]
