"""Parse valid CSV records into typed rows and report malformed ones.

A record is one unparsed CSV row together with its source metadata (`RECORD_SCHEMA`). Record 0 of a
file is its header. Every other record is returned by either `parse_valid_records` or
`find_malformed_records`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.entities import ENTITIES, Entity
from pitchlake.functions.csv_text import split_fields_sql, fast_validation_sql
from pitchlake.functions.expressions import literal, quoted
from pitchlake.functions.typed_text import TYPE_PATTERNS, cast_sql, parse_sql
from pitchlake.sources import files
from pitchlake.sources.csv_files import read_csv_files

RECORD_SCHEMA = (
    "record_id bigint, entity string, file_name string, delivered_on date, record_no bigint, "
    "body string"
)
MALFORMED_SCHEMA = f"{RECORD_SCHEMA}, reason string, column_name string"
RECORD_COLUMNS = [column.split()[0] for column in RECORD_SCHEMA.split(",")]

# Records tables for files in the declared layout and for files with schema drift, respectively.
RECORDS = "csv_records"
DRIFTING_RECORDS = "csv_drift_records"


def get_records_path(data_dir: str, table: str = RECORDS) -> str:
    """Return the path of the optional CSV records table in an input directory."""
    return f"{data_dir}/{table}.parquet"


def read_records(
    spark: SparkSession,
    data_dir: str,
    entity: Entity | None = None,
    table: str = RECORDS,
) -> DataFrame:
    """Read records for one or all entities from a records table, falling back to CSV files.

    The result includes `file_version`, which is null for records read from a table.
    """
    if not files.exists(spark, path := get_records_path(data_dir, table)):
        return read_csv_files(spark, data_dir, entity and entity.name)
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    records = records.withColumn("file_version", F.lit(None).cast("string"))
    return filter_entity_records(records, entity.name) if entity else records


def filter_entity_records(records: DataFrame, entity_name: str) -> DataFrame:
    """Filter records to a single entity."""
    return records.filter(f"entity = {literal(entity_name)}")


def parse_valid_records(
    records: DataFrame, entity: Entity, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse an entity's valid records into raw rows, appending the record columns in `keep`.

    Empty fields become null; all other text is left unchanged.
    """
    is_valid = (
        f"{_fast_validation_sql(entity)} OR {_entity_error_sql([entity])} IS NULL"
    )
    column_exprs = (
        cast_sql(f"nullif(get(fields, {index}), '')", data_type) + f" AS {quoted(name)}"
        for index, (name, data_type) in enumerate(entity.columns.items())
    )
    return (
        filter_entity_records(records, entity.name)
        .filter(f"record_no != 0 AND ({is_valid})")
        .selectExpr(f"{split_fields_sql('body')} AS fields", *keep)
        .selectExpr(*column_exprs, *keep)
    )


def find_malformed_records(
    records: DataFrame, entity: Entity | None = None
) -> DataFrame:
    """Return the malformed records of one or all entities, in `MALFORMED_SCHEMA`.

    The reason is the first match among 'unknown_entity', 'bad_quoting', 'field_count' and
    'bad_value'. For 'bad_value', `column_name` is the leftmost column that fails type validation.
    """
    entities = [entity] if entity else ENTITIES
    entity_records = filter_entity_records(records, entity.name) if entity else records
    needs_full_check = f"{entity_case_sql(entities, _fast_validation_sql)} IS NOT TRUE"
    return select_records_with_errors(
        entity_records.filter(f"record_no != 0 AND {needs_full_check}"),
        _entity_error_sql(entities),
    )


def select_records_with_errors(records: DataFrame, error_sql: str) -> DataFrame:
    """Return records for which `error_sql` yields a reason and column, in `MALFORMED_SCHEMA`."""
    error_columns = f"inline(array({error_sql})) AS (reason, column_name)"
    return records.selectExpr(*RECORD_COLUMNS, error_columns).filter(
        "reason IS NOT NULL"
    )


def _fast_validation_sql(entity: Entity) -> str:
    return fast_validation_sql("body", entity.columns.values())


def entity_case_sql(
    entities: Sequence[Entity], build_sql: Callable[[Entity], str]
) -> str:
    """Build a SQL CASE expression on the `entity` column that is null for unlisted entities."""
    branches = (
        f"WHEN {literal(entity.name)} THEN {build_sql(entity)}" for entity in entities
    )
    return f"CASE entity {' '.join(branches)} END"


def _entity_error_sql(entities: Sequence[Entity]) -> str:
    return first_error_sql(
        names=entity_case_sql(entities, lambda entity: literal(entity.columns.keys())),
        types=entity_case_sql(
            entities, lambda entity: literal(entity.columns.values())
        ),
    )


def first_error_sql(names: str, types: str) -> str:
    """Build SQL for the reason and column of a record's first error, given name and type arrays.

    This checks every field, so prefer using it only on records that fail fast validation. The
    single-element `transform` just binds `fields`, so that the record is split only once.
    """
    parse_error_cases = " ".join(
        f"WHEN '{data_type}' THEN {parse_sql('text', data_type)} IS NULL"
        for data_type in TYPE_PATTERNS
    )
    is_invalid = (
        f"(text, kind) -> text != '' AND CASE kind {parse_error_cases} ELSE false END"
    )
    first_invalid_pos = (
        f"int(array_position(zip_with(fields, {types}, {is_invalid}), true))"
    )
    return f"""
        transform(array({split_fields_sql("body")}), fields -> CASE
            WHEN {types} IS NULL THEN struct('unknown_entity', NULL)
            WHEN fields IS NULL THEN struct('bad_quoting', NULL)
            WHEN size(fields) != size({types}) THEN struct('field_count', NULL)
            WHEN {first_invalid_pos} > 0 THEN struct('bad_value', element_at({names}, {first_invalid_pos}))
        END)[0]"""
