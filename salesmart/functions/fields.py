"""Parse raw string fields into typed values.

The helpers return Spark SQL expression strings over columns named after the fields, so the
expressions for an entire table can be passed to Spark in a few calls.
"""

from __future__ import annotations

from salesmart.schema import TEXT, Field

# Accepted format for each type. Spark's casts also accept exponents, partial dates and
# words such as "yes", which indicate a broken export when they appear in source data.
_TYPE_PATTERNS = {
    "integer": r"[+-]?[0-9]+",
    "long": r"[+-]?[0-9]+",
    "decimal": r"[+-]?[0-9]+(?:\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false|1|0)",
}


def parse_field_sql(field: Field) -> str:
    """Return SQL that parses the field, yielding null if it is empty or malformed.

    Strings are kept verbatim and must fit the length limit. Other types ignore leading and
    trailing spaces, and decimals are rounded half-up (ties away from zero) to their scale.
    """
    raw_col = field.name
    if field.dtype == TEXT:
        return f"if({raw_col} <> '' AND length({raw_col}) <= {field.limit}, {raw_col}, NULL)"
    well_formed = (
        rf"{raw_col} RLIKE r'\A *{_TYPE_PATTERNS[field.dtype.typeName()]} *\z'"
    )
    return (
        f"if({well_formed}, try_cast({raw_col} AS {field.dtype.simpleString()}), NULL)"
    )


def parse_valid_field_sql(field: Field) -> str:
    """Return SQL that casts an already validated field, yielding null if it is empty."""
    return f"try_cast(nullif({field.name}, '') AS {field.dtype.simpleString()})"


def is_non_empty_sql(raw_col: str) -> str:
    """Return a SQL predicate for a non-null, non-empty raw field. Spaces count as content."""
    return f"coalesce({raw_col} <> '', false)"


def is_malformed_sql(raw_col: str, parsed_col: str) -> str:
    """Return a SQL predicate for a non-empty raw field that failed to parse."""
    return f"({is_non_empty_sql(raw_col)} AND {parsed_col} IS NULL)"
