"""Infer column names and types from CSV records that have no declared schema."""

from pyspark.sql import DataFrame

from pitchlake.entities import Entity
from pitchlake.functions.csv_text import split_fields_sql, well_quoted_sql
from pitchlake.functions.expressions import exprs
from pitchlake.functions.typed_text import SAFE_TYPE_PATTERNS, matches_sql, parse_sql
from pitchlake.sources.csv_records import filter_entity_records

# One bit per type. A column is assigned the first type compatible with all of its values.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}

_COMPATIBLE_TYPES_SQL = f"""
    CASE
        WHEN {matches_sql("text", SAFE_TYPE_PATTERNS["bigint"])} THEN {_TYPE_BITS["bigint"] | _TYPE_BITS["double"]}
        WHEN {matches_sql("text", SAFE_TYPE_PATTERNS["double"])} THEN {_TYPE_BITS["double"]}
        WHEN {parse_sql("text", "date")} IS NOT NULL THEN {_TYPE_BITS["date"] | _TYPE_BITS["timestamp"]}
        WHEN {parse_sql("text", "timestamp")} IS NOT NULL THEN {_TYPE_BITS["timestamp"]}
        ELSE 0
    END"""


class MissingHeaderError(ValueError):
    """Raised when none of an entity's files has a usable header."""


def detect_columns(records: DataFrame) -> DataFrame:
    """Infer each entity's column names from its first header and types from all of its data.

    Records with invalid quoting or a different field count than the header are ignored. Each value
    yields a bitmask of compatible types; a column's masks are intersected before the shuffle.
    """
    field_key = ["entity", "width", "place"]
    first_headers = (
        records.filter(f"record_no = 0 AND {well_quoted_sql('body')}")
        .groupBy("entity")
        .agg(*exprs(body="min_by(body, record_id)"))
    )
    field_stats = (
        _explode_fields(records.filter("record_no != 0"))
        .filter("text != ''")
        .groupBy(*field_key)
        .agg(*exprs(filled="count(*)", fitting=f"bit_and({_COMPATIBLE_TYPES_SQL})"))
    )
    type_cases = " ".join(
        f"WHEN (fitting & {bit}) > 0 THEN '{data_type}'"
        for data_type, bit in _TYPE_BITS.items()
    )
    columns = _explode_fields(first_headers).join(field_stats, field_key, "left")
    return columns.selectExpr(
        "entity",
        "place + 1L AS field_no",
        "text AS column_name",
        f"CASE {type_cases} ELSE 'string' END AS inferred_type",
        "coalesce(filled, 0) AS filled_values",
    )


def detect_entity(records: DataFrame, name: str) -> Entity:
    """Build an entity with a schema inferred from its records and no cleaning rules."""
    inferred_df = detect_columns(filter_entity_records(records, name))
    header = sorted(
        inferred_df.select("field_no", "column_name", "inferred_type").collect()
    )
    columns = {column: data_type for _, column, data_type in header}
    if not header:
        raise MissingHeaderError(f"the {name} files have no header")
    if len(columns) < len(header):
        raise ValueError(f"the {name} files need a header with distinct column names")
    return Entity(name, columns)


def _explode_fields(records: DataFrame) -> DataFrame:
    return (
        records.selectExpr("entity", f"{split_fields_sql('body')} AS fields")
        .selectExpr("entity", "size(fields) AS width", "fields")
        .selectExpr("entity", "width", "posexplode_outer(fields) AS (place, text)")
    )
