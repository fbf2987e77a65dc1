"""Streaming jobs that process all available data in `data_dir` and return the resulting table.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files.
Without `output_dir` it starts from scratch in a new directory under `spark.checkpoint.dir`. Each
micro-batch reads up to `batch_bytes` per feed, regardless of the backlog size.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchlake.concurrency import run_concurrently
from pitchlake.entities import (
    APPEARANCES,
    GAME_EVENTS,
    GAME_LINEUPS,
    PLAYER_VALUATIONS,
    Entity,
)
from pitchlake.sources.csv_records import RECORD_SCHEMA, get_records_path
from pitchlake.sources.lake import Lake
from pitchlake.sources.raw import get_raw_path
from pitchlake.streaming import ingest, live_tables
from pitchlake.streaming.feeds import (
    BATCH_BYTES,
    catch_up,
    read_parquet_stream,
    small_chunks,
)


def _read_raw_stream(
    lake: Lake, data_dir: str, entity: Entity, batch_bytes: int
) -> DataFrame:
    return read_parquet_stream(
        lake, get_raw_path(data_dir, entity), entity.schema, batch_bytes
    )


def stream_csv_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Load incoming CSV records into the raw tables and return row counts per delivery."""
    lake = Lake(spark, output_dir)
    records = read_parquet_stream(
        lake, get_records_path(data_dir), RECORD_SCHEMA, batch_bytes
    )
    catch_up(ingest.load_records(lake, records))
    return ingest.count_rows_by_delivery(lake)


def stream_stage_game_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Clean and deduplicate incoming raw game events into the stage table."""
    lake = Lake(spark, output_dir)
    catch_up(
        *ingest.stage_rows(
            lake,
            GAME_EVENTS,
            _read_raw_stream(lake, data_dir, GAME_EVENTS, batch_bytes),
        )
    )
    return lake.stage(GAME_EVENTS).read()


def stream_player_season_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Update each player's season totals, counting duplicate and revised appearances once."""
    lake = Lake(spark, output_dir)
    catch_up(
        live_tables.write_season_totals(
            lake, _read_raw_stream(lake, data_dir, APPEARANCES, batch_bytes)
        )
    )
    return lake.analytics(live_tables.SEASON_TOTALS).read()


def stream_weekly_club_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count each club's goals, cards and substitutions per week from the event feed."""
    lake = Lake(spark, output_dir)
    catch_up(
        live_tables.write_weekly_club_events(
            lake, _read_raw_stream(lake, data_dir, GAME_EVENTS, batch_bytes)
        )
    )
    return lake.analytics(live_tables.WEEKLY_EVENTS).read()


def stream_goals_with_lineups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join the stream of goals with the stream of lineups."""
    lake = Lake(spark, output_dir)
    readers = [
        partial(_read_raw_stream, lake, data_dir, e, batch_bytes)
        for e in (GAME_EVENTS, GAME_LINEUPS)
    ]
    with small_chunks(spark):
        catch_up(
            live_tables.write_scorer_roles(lake, *run_concurrently(spark, readers))
        )
    return lake.analytics(live_tables.SCORER_ROLES).read()


def stream_latest_valuation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each player's latest market value from valuations that arrive out of order."""
    lake = Lake(spark, output_dir)
    valuations = _read_raw_stream(lake, data_dir, PLAYER_VALUATIONS, batch_bytes)
    catch_up(live_tables.write_latest_valuations(lake, valuations))
    return lake.analytics(live_tables.LATEST_VALUATIONS).read()


def stream_player_active_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize each player's incoming appearances into runs separated by long absences."""
    lake = Lake(spark, output_dir)
    catch_up(
        live_tables.write_active_runs(
            lake, _read_raw_stream(lake, data_dir, APPEARANCES, batch_bytes)
        )
    )
    return lake.analytics(live_tables.ACTIVE_RUNS).read()
