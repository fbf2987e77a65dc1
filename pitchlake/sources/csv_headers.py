"""Validate CSV headers and load fields by column name.

Column names are lowercased, trimmed and stripped of any byte order mark before comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.entities import ENTITIES, Entity
from pitchlake.functions.csv_text import split_fields_sql
from pitchlake.functions.expressions import exprs, literal, quoted
from pitchlake.functions.typed_text import cast_sql
from pitchlake.operators.joins import join_lookup
from pitchlake.sources import files
from pitchlake.sources.csv_records import (
    DRIFTING_RECORDS,
    RECORDS,
    entity_case_sql,
    first_error_sql,
    read_records,
    filter_entity_records,
    get_records_path,
    select_records_with_errors,
)

FILE_KEY = ["entity", "file_name", "delivered_on"]

# Above this many undeclared columns, an entity's headers are considered corrupt and its load fails.
MAX_UNDECLARED_COLUMNS = 1_000

_HEADER_STATUS_SQL = """
    CASE
        WHEN declared IS NULL THEN 'unknown_entity'
        WHEN header IS NULL OR NOT arrays_overlap(names, declared) THEN 'no_header'
        WHEN names IS NULL OR names != array_distinct(array_remove(names, '')) THEN 'bad_header'
        WHEN size(array_except(required, names)) > 0 THEN 'missing_required'
        WHEN names = declared THEN 'ok'
        WHEN array_sort(names) = array_sort(declared) THEN 'reordered'
        ELSE 'changed'
    END"""
_IS_USABLE_SQL = "status IN ('ok', 'reordered', 'changed')"


def detect_file_layouts(records: DataFrame) -> DataFrame:
    """Return each file's header `names`, `declared` column names and validation `status`.

    The status is 'no_header' if the first record contains no declared column, and 'bad_header' if
    it has invalid quoting or an empty or duplicate name. Only files with status 'ok', 'reordered'
    or 'changed' are usable.
    """
    headers = (
        records.filter("record_no = 0")
        .groupBy(*FILE_KEY)
        .agg(*exprs(header=r"regexp_replace(min_by(body, record_id), '^\uFEFF', '')"))
    )
    record_counts = records.groupBy(*FILE_KEY).agg(
        *exprs(data_records="count_if(record_no != 0)")
    )
    columns = exprs(
        names=f"transform({split_fields_sql('header')}, name -> lower(trim(name)))",
        declared=entity_case_sql(
            ENTITIES, lambda entity: literal(entity.columns.keys())
        ),
        required=entity_case_sql(ENTITIES, lambda entity: literal(entity.required)),
    )
    layouts = record_counts.join(headers, FILE_KEY, "left").select("*", *columns)
    return layouts.select(
        *record_counts.columns, "names", "declared", *exprs(status=_HEADER_STATUS_SQL)
    )


def read_in_declared_layout(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Read an entity's records for jobs that map fields by position.

    Raises `ValueError` if a CSV header has a declared column in a different position, since its
    values could silently load into the wrong column. A records table uses the declared layout by
    definition.
    """
    records = read_records(spark, data_dir, entity)
    if files.exists(spark, get_records_path(data_dir)):
        return records
    misplaced_columns = "filter(names, (name, place) -> array_position(declared, name) NOT IN (0, place + 1))"
    if (
        mismatch := detect_file_layouts(records.filter("record_no = 0"))
        .filter(f"size({misplaced_columns}) > 0")
        .first()
    ):
        raise ValueError(
            f"{mismatch.file_name} has the columns {mismatch.names}; load it by header instead"
        )
    return records


def read_in_any_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records in a directory, preferring the schema drift records table if it exists."""
    has_drift_table = files.exists(spark, get_records_path(data_dir, DRIFTING_RECORDS))
    return read_records(
        spark, data_dir, table=DRIFTING_RECORDS if has_drift_table else RECORDS
    )


def get_undeclared_columns(layouts: DataFrame, entity: Entity) -> list[str]:
    """Return the sorted names of undeclared columns in an entity's usable files."""
    usable_layouts = filter_entity_records(layouts, entity.name).filter(_IS_USABLE_SQL)
    names_df = usable_layouts.select(
        F.explode(F.array_except("names", "declared"))
    ).distinct()
    name_rows = names_df.limit(MAX_UNDECLARED_COLUMNS + 1).collect()
    if len(name_rows) > MAX_UNDECLARED_COLUMNS:
        raise ValueError(
            f"the {entity.name} files have over {MAX_UNDECLARED_COLUMNS} new columns"
        )
    return sorted(name for (name,) in name_rows)


def split_by_header(
    records: DataFrame,
    layouts: DataFrame,
    entity: Entity,
    undeclared_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split an entity's records into valid raw rows and malformed records in `MALFORMED_SCHEMA`.

    Valid rows have the declared columns followed by `undeclared_columns` as strings. Columns missing
    from a file are null. Records from an unusable file are rejected with its status as the reason.
    """
    declared_type = (
        f"get({literal(entity.columns.values())}, array_position(declared, name) - 1)"
    )
    columns = {**entity.columns, **dict.fromkeys(undeclared_columns, "string")}
    entity_layouts = filter_entity_records(layouts, entity.name).selectExpr(
        *FILE_KEY,
        "status",
        "names",
        f"transform(names, name -> coalesce({declared_type}, 'string')) AS types",
        f"transform({literal(columns.keys())}, name -> array_position(names, name) - 1) AS places",
    )
    joined_df = join_lookup(
        filter_entity_records(records, entity.name).filter("record_no != 0"),
        entity_layouts,
        FILE_KEY,
    )
    header_error_sql = "struct(status AS col1, NULL AS col2)"
    error_sql = (
        f"if({_IS_USABLE_SQL}, {first_error_sql('names', 'types')}, {header_error_sql})"
    )
    column_exprs = (
        cast_sql(f"nullif(get(fields, places[{index}]), '')", data_type)
        + f" AS {quoted(name)}"
        for index, (name, data_type) in enumerate(columns.items())
    )
    valid_df = joined_df.filter(f"{error_sql} IS NULL").withColumn(
        "fields", F.expr(split_fields_sql("body"))
    )
    return valid_df.selectExpr(*column_exprs), select_records_with_errors(
        joined_df, error_sql
    )
