"""Streaming ingestion into the raw and stage layers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchlake.concurrency import run_concurrently
from pitchlake.entities import ENTITIES, Entity
from pitchlake.functions.expressions import exprs
from pitchlake.operators.cleaning import (
    filter_complete_rows,
    filter_incomplete_rows,
    apply_stage_transforms,
)
from pitchlake.operators.dedupe import sort_key_struct
from pitchlake.operators.rows import union_all
from pitchlake.sources.csv_records import (
    MALFORMED_SCHEMA,
    find_malformed_records,
    parse_valid_records,
)
from pitchlake.sources.lake import Lake
from pitchlake.sources.rejects import RejectFolder
from pitchlake.sources.tables import LINEAGE_COLUMN
from pitchlake.streaming.feeds import for_each_batch, write_updates

STREAMED_NULL_KEYS = "streamed_null_keys"


def _get_malformed_folder(lake: Lake) -> RejectFolder:
    return lake.errors("deliveries", "streamed_malformed", MALFORMED_SCHEMA)


def load_records(lake: Lake, records: DataFrame) -> DataStreamWriter:
    """Append valid CSV records to the raw tables with their delivery date; quarantine the rest.

    Raises ValueError for batch-loaded raw tables, since it cannot know which records they hold.
    """
    if batch_loaded := [
        entity.name for entity in ENTITIES if lake.raw(entity).was_replaced()
    ]:
        raise ValueError(
            f"the raw tables {batch_loaded} are from a batch load; stream into another lake"
        )

    def write_batch(batch: DataFrame, label: str) -> None:
        def load_entity(entity: Entity) -> None:
            with_lineage = batch.withColumn(LINEAGE_COLUMN, F.struct("delivered_on"))
            lake.raw(entity).append(
                parse_valid_records(with_lineage, entity, keep=[LINEAGE_COLUMN]), label
            )

        def quarantine_malformed() -> None:
            _get_malformed_folder(lake).append(find_malformed_records(batch), label)

        batch.persist()
        try:
            run_concurrently(
                lake.spark,
                [
                    quarantine_malformed,
                    *(partial(load_entity, entity) for entity in ENTITIES),
                ],
            )
        finally:
            batch.unpersist()

    return for_each_batch(records, lake, "deliveries", write_batch)


def count_rows_by_delivery(lake: Lake) -> DataFrame:
    """Count the rows loaded and quarantined by `load_records`, per entity and delivery date."""
    outputs = [
        lake.raw(e)
        .read(lineage=True)
        .select(F.lit(e.name).alias("entity"), f"{LINEAGE_COLUMN}.*")
        for e in ENTITIES
    ]
    outputs.append(
        _get_malformed_folder(lake).read().select("entity", "delivered_on", "reason")
    )
    return (
        union_all(outputs)
        .groupBy("entity", "delivered_on")
        .agg(
            *exprs(loaded_rows="count_if(reason IS NULL)", faulty_rows="count(reason)")
        )
    )


def stage_rows(
    lake: Lake, entity: Entity, raw_stream: DataFrame
) -> list[DataStreamWriter]:
    """Upsert rows into a keyed entity's stage table, and quarantine rows with null keys.

    Streaming state holds the minimum version of each key, so a batch never reads the stored table.
    """
    sort_columns = entity.columns_up_to()
    versions = filter_complete_rows(raw_stream, entity).groupBy(*entity.key)
    deduped = versions.agg(F.min(sort_key_struct(sort_columns)).alias("_row")).select(
        "_row.*"
    )
    staged = apply_stage_transforms(deduped.select(*sort_columns), entity)
    rejects = lake.rejects(entity, STREAMED_NULL_KEYS)
    incomplete = filter_incomplete_rows(raw_stream, entity)
    return [
        write_updates(staged, lake, lake.stage(entity), entity.key),
        for_each_batch(incomplete, lake, f"{entity.name}_rejects", rejects.append),
    ]
