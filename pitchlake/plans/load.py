"""Raw layer: load delivered CSV records into typed tables without cleaning them."""

import logging

from pyspark.sql import DataFrame

from pitchlake.concurrency import run_concurrently
from pitchlake.entities import ENTITIES, Entity
from pitchlake.functions.expressions import literal
from pitchlake.sources.csv_headers import split_by_header, get_undeclared_columns
from pitchlake.sources.csv_records import (
    MALFORMED_SCHEMA,
    find_malformed_records,
    filter_entity_records,
    parse_valid_records,
    select_records_with_errors,
)
from pitchlake.sources.csv_schemas import MissingHeaderError, detect_entity
from pitchlake.sources.lake import Lake

log = logging.getLogger(__name__)


def publish_raw(lake: Lake, entity: Entity, records: DataFrame) -> int:
    """Overwrite an entity's raw and malformed-record tables, and return the malformed count.

    A missing delivery never truncates a table. To truncate one, deliver a header-only file.
    """
    valid_df = parse_valid_records(records, entity)
    malformed_df = find_malformed_records(records, entity)
    return _publish(lake, entity, records, valid_df, malformed_df)


def publish_detected(lake: Lake, entity: Entity, records: DataFrame) -> int:
    """Like `publish_raw`, but infer column names and types from the records.

    If no file has a header, all records are quarantined and the table is written empty.
    """
    try:
        return publish_raw(lake, detect_entity(records, entity.name), records)
    except MissingHeaderError:
        data_records = filter_entity_records(records, entity.name).filter(
            "record_no != 0"
        )
        malformed_df = select_records_with_errors(
            data_records, "struct('no_header', string(NULL))"
        )
        return _publish(
            lake,
            entity,
            records,
            parse_valid_records(records.limit(0), entity),
            malformed_df,
        )


def publish_by_header(
    lake: Lake, entity: Entity, records: DataFrame, layouts: DataFrame
) -> int:
    """Like `publish_raw`, but map fields to columns using each file's header."""
    undeclared_columns = get_undeclared_columns(layouts, entity)
    return _publish(
        lake,
        entity,
        records,
        *split_by_header(records, layouts, entity, undeclared_columns),
    )


def quarantine_unknown_entities(lake: Lake, records: DataFrame) -> int:
    """Overwrite the error table for records of unknown entities, and return their count."""
    is_known_sql = (
        f"array_contains({literal(entity.name for entity in ENTITIES)}, entity)"
    )
    unknown_df = records.filter(f"record_no != 0 AND NOT {is_known_sql}")
    error_table = lake.errors("deliveries", "unknown_entity", MALFORMED_SCHEMA)
    return error_table.replace(
        select_records_with_errors(unknown_df, "struct('unknown_entity', string(NULL))")
    )


def _publish(
    lake: Lake,
    entity: Entity,
    records: DataFrame,
    valid_df: DataFrame,
    malformed_df: DataFrame,
) -> int:
    raw_table = lake.raw(entity)
    if (
        raw_table.exists()
        and filter_entity_records(records, entity.name).isEmpty()
        and not raw_table.read().isEmpty()
    ):
        raise FileNotFoundError(f"nothing was delivered for {entity.name}")
    error_table = lake.errors(entity.name, "malformed", MALFORMED_SCHEMA)
    writes = [
        lambda: raw_table.replace(valid_df),
        lambda: error_table.replace(malformed_df),
    ]
    loaded_count, malformed_count = run_concurrently(lake.spark, writes)
    log.info(
        "%s: loaded %d rows, set aside %d malformed records",
        entity.name,
        loaded_count,
        malformed_count,
    )
    return malformed_count
