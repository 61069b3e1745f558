"""CSV in the RFC 4180 dialect: comma-separated UTF-8 with a header and doubled quotes.

Strings round-trip exactly, except that empty strings are read back as null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from salesmart.schema import TEXT, Field
from salesmart.sources.csv_records import CsvInput
from salesmart.sources.files import HadoopPath, ManagedFolder

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Many readers, including `read_written_csv`, read each part file in a single task.
_RECORDS_PER_PART = 500_000

_SCHEMA_FILE = "_schema.ddl"
_MANAGED_FILE_PREFIXES = ("part-", "_SUCCESS", _SCHEMA_FILE)
_RETIRED = "_retired"


class MissingColumnsError(ValueError):
    """Raised when a file or table is missing required columns."""


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new directory of CSV part files, each with a header.

    Part files are small, so reads stay parallel even with a non-splittable ``compression`` codec
    such as ``gzip``.
    """
    writer = df.write.options(**_DIALECT, maxRecordsPerFile=_RECORDS_PER_PART)
    writer.csv(
        path,
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output. Its part files are small and need no record boundary detection."""
    reader = spark.read.options(**_DIALECT, multiLine=True, enforceSchema=False)
    return reader.csv(path, schema=schema, mode="FAILFAST", pathGlobFilter="part-*")


class CsvExport:
    """A directory of CSV part files at a fixed path, readable by any CSV reader.

    New data is staged and then renamed into place, so a failed write leaves the previous export
    intact. Replaced exports move to the hidden sibling directory ``_retired``; nothing is deleted.
    """

    def __init__(self, location: HadoopPath):
        self.location = location
        self._retired = location.parent / _RETIRED

    def exists(self) -> bool:
        return (self.location / _SCHEMA_FILE).exists()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the export with ``df``, preserving any unmanaged files in the directory."""
        if self.location.exists() and not self.exists():
            raise FileExistsError(f"{self.location.path} is not an export of this job")
        with ManagedFolder(self._retired, "draft") as staging_dir:
            write_csv(df, staging_dir.path)
            (staging_dir / _SCHEMA_FILE).publish_text(df.schema.toNullable().toDDL())
            archive_dir = ManagedFolder(self._retired, "export")
            if self.exists():
                self.location.rename(archive_dir)
            staging_dir.rename(self.location)
        for name in archive_dir.names():
            if not name.startswith(_MANAGED_FILE_PREFIXES):
                (archive_dir / name).rename(self.location / name)

    def read(self) -> DataFrame:
        schema = (self.location / _SCHEMA_FILE).read_text()
        return read_written_csv(self.location.spark, self.location.path, schema)

    def obsolete_paths(self) -> list[str]:
        """List the paths of previous exports for retention cleanup.

        The list also includes the staging directory of any in-progress write.
        """
        return [(self._retired / name).path for name in self._retired.names()]


def match_columns(
    header: Sequence[str], fields: Sequence[Field], source_name: str
) -> dict[str, Field]:
    """Map header columns to fields, matching by field name or else by Spanish header."""
    matches = {
        field.name if field.name in header else field.header: field for field in fields
    }
    missing = [field.name for name, field in matches.items() if name not in header]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )
    return matches


def build_field_select_exprs(source: CsvInput, fields: Sequence[Field]) -> list[str]:
    """Build SQL expressions that select each field as a string, aliased to its field name."""
    return [
        f"nullif(get(fields, {source.header.index(name)}), '') AS {field.name}"
        for name, field in match_columns(source.header, fields, source.path).items()
    ]


def read_typed_csv(
    spark: SparkSession, path: str, fields: Sequence[Field]
) -> DataFrame:
    """Read fields from any CSV by header name and cast them to their declared types.

    Integers may end in ``.0``, as written by tools that store nullable integer columns as floats.
    Fails on values that cannot be cast and on records with too few or too many fields.
    """
    source = CsvInput(spark, path)
    select_exprs = build_field_select_exprs(source, fields)
    field_count_matches = f"array_size(fields) = {len(source.header)}"
    validation_expr = f"if({field_count_matches}, fields, raise_error('Broken record: ' || record)) AS fields"
    raw_df = source.records().selectExpr(validation_expr).selectExpr(*select_exprs)
    return raw_df.selectExpr(
        *(f"{_build_cast_sql(field)} AS {field.name}" for field in fields)
    )


def _build_cast_sql(field: Field) -> str:
    value_expr = name = field.name
    if field.dtype == TEXT:
        return value_expr
    if isinstance(field.dtype, IntegralType):
        value_expr = (
            f"if(endswith({name}, '.0'), left({name}, length({name}) - 2), {name})"
        )
    error_expr = (
        f"if({name} IS NULL, NULL, raise_error('Unreadable {name}: ' || {name}))"
    )
    return f"coalesce(try_cast({value_expr} AS {field.dtype.simpleString()}), {error_expr})"


def get_spanish_header_mapping(fields: Sequence[Field]) -> Mapping[str, str]:
    """Return a mapping from column names to their Spanish headers."""
    return {field.name: field.header for field in fields}
