"""Readers for job input tables.

An input directory either contains raw tables as `<entity>_raw.parquet` files or directories, or is
the root of a lake. Jobs running on a lake read its published stage tables to avoid cleaning the
data again.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchlake.concurrency import run_concurrently
from pitchlake.entities import Entity
from pitchlake.operators.cleaning import clean, conform_to_schema
from pitchlake.sources.lake import Lake


def get_raw_path(data_dir: str, entity: Entity) -> str:
    """Return the path of an entity's raw table in an input directory."""
    return f"{data_dir}/{entity.name}_raw.parquet"


def read_as_stored(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw table with its stored schema."""
    table = Lake(spark, data_dir).raw(entity)
    return (
        table.read()
        if table.exists()
        else spark.read.parquet(get_raw_path(data_dir, entity))
    )


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read the raw rows that conform to an entity's schema. Fail fast if a column is missing."""
    df = conform_to_schema(read_as_stored(spark, data_dir, entity), entity)
    return df if len(df.columns) == len(entity.columns) else df.select(*entity.columns)


def read_raw_tables(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity]
) -> dict[Entity, DataFrame]:
    """Read the raw tables of several entities, listing their files concurrently."""
    tables = run_concurrently(
        spark, [partial(read_raw, spark, data_dir, e) for e in entities]
    )
    return dict(zip(entities, tables, strict=True))


def read_staged(
    spark: SparkSession, data_dir: str, entity: Entity, up_to: str | None = None
) -> DataFrame:
    """Read an entity's stage table through column `up_to`, or clean its raw rows if unpublished."""
    stage_table = Lake(spark, data_dir).stage(entity)
    if stage_table.exists():
        columns = [
            name for name in entity.columns_up_to(up_to) if name not in entity.dropped
        ]
        return stage_table.read().select(*columns)
    return clean(read_raw(spark, data_dir, entity), entity, up_to)
