"""Jobs that publish and update the raw, stage and analytics layers.

Every job reads from `data_dir`, writes to the lake at `output_dir` and returns its output, read
back from storage. Without `output_dir` it writes to a new folder under `spark.checkpoint.dir`.
Analytics and merge jobs use the lake's stage tables, and first stage any that are missing.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchlake import entities
from pitchlake.concurrency import run_concurrently
from pitchlake.entities import Entity
from pitchlake.operators.rows import union_all
from pitchlake.plans import analytics, drift, export, incremental, refresh, user_sql
from pitchlake.plans.load import publish_raw
from pitchlake.plans.stage import publish_stage, stage_if_missing
from pitchlake.sources.csv_headers import read_in_declared_layout
from pitchlake.sources.csv_records import read_records
from pitchlake.sources.csv_schemas import detect_entity
from pitchlake.sources.lake import Lake
from pitchlake.sources.raw import read_as_stored, read_staged


def _load(lake: Lake, data_dir: str, entity: Entity) -> DataFrame:
    publish_raw(lake, entity, read_in_declared_layout(lake.spark, data_dir, entity))
    return lake.raw(entity).read()


def _stage(lake: Lake, data_dir: str, entity: Entity) -> DataFrame:
    publish_stage(lake, entity, read_as_stored(lake.spark, data_dir, entity))
    return lake.stage(entity).read()


def _run_analytics_job(
    lake: Lake, data_dir: str, table: analytics.AnalyticsTable
) -> DataFrame:
    stage_if_missing(lake, data_dir, table.inputs)
    table.publish(lake)
    return lake.analytics(table.name).read()


def load_appearances_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw appearances table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.APPEARANCES)


def load_club_games_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw club games table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.CLUB_GAMES)


def load_clubs_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw clubs table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.CLUBS)


def load_competitions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw competitions table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.COMPETITIONS)


def load_game_events_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw game events table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.GAME_EVENTS)


def load_game_lineups_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw game lineups table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.GAME_LINEUPS)


def load_games_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw games table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.GAMES)


def load_player_valuations_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw player valuations table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.PLAYER_VALUATIONS)


def load_players_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw players table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.PLAYERS)


def load_transfers_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw transfers table with the delivered CSV records."""
    return _load(Lake(spark, output_dir), data_dir, entities.TRANSFERS)


def load_with_detected_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entity: str = "games",
) -> DataFrame:
    """Load an entity that has no declared schema, inferring column types from the data."""
    lake = Lake(spark, output_dir)
    records = read_records(spark, data_dir)
    inferred_entity = detect_entity(records, entity)
    publish_raw(lake, inferred_entity, records)
    return lake.raw(inferred_entity).read()


def import_raw_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    entity: Entity = entities.PLAYER_VALUATIONS,
) -> DataFrame:
    """Overwrite a raw table with data delivered as Parquet."""
    table = Lake(spark, output_dir).raw(entity)
    table.replace(read_as_stored(spark, data_dir, entity))
    return table.read()


def stage_appearances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one row per appearance, dropping the player's name and current club."""
    return _stage(Lake(spark, output_dir), data_dir, entities.APPEARANCES)


def stage_club_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one club's record per game, with defaults for positions and managers."""
    return _stage(Lake(spark, output_dir), data_dir, entities.CLUB_GAMES)


def stage_clubs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one row per club, dropping the unreliable squad statistics."""
    return _stage(Lake(spark, output_dir), data_dir, entities.CLUBS)


def stage_competitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one row per competition, marking those without a country as international."""
    return _stage(Lake(spark, output_dir), data_dir, entities.COMPETITIONS)


def stage_game_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one row per event, with cleaned descriptions and defaults for missing players."""
    return _stage(Lake(spark, output_dir), data_dir, entities.GAME_EVENTS)


def stage_game_lineups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one row per lineup entry, with defaults for role, position, number and captain flag."""
    return _stage(Lake(spark, output_dir), data_dir, entities.GAME_LINEUPS)


def stage_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one row per game, with defaults for managers, stadium, attendance and referee."""
    return _stage(Lake(spark, output_dir), data_dir, entities.GAMES)


def stage_player_valuations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage every complete valuation, without deduplicating."""
    return _stage(Lake(spark, output_dir), data_dir, entities.PLAYER_VALUATIONS)


def stage_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one row per player, filling defaults and casting contract expiration to a timestamp."""
    return _stage(Lake(spark, output_dir), data_dir, entities.PLAYERS)


def stage_transfers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage every complete transfer, without deduplicating. Unknown amounts default to -1."""
    return _stage(Lake(spark, output_dir), data_dir, entities.TRANSFERS)


def stage_club_games_both_sides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage both clubs' records for each game in a separate table."""
    lake = Lake(spark, output_dir)
    club_games = read_as_stored(spark, data_dir, entities.CLUB_GAMES)
    publish_stage(lake, entities.CLUB_GAME_SIDES, club_games)
    return lake.stage(entities.CLUB_GAME_SIDES).read()


def club_season_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each club's matches, goals, results and win rate per season."""
    return _run_analytics_job(Lake(spark, output_dir), data_dir, analytics.CLUBS_STATS)


def club_transfers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each club's transfer balance and its counts of national and foreign players."""
    return _run_analytics_job(
        Lake(spark, output_dir), data_dir, analytics.CLUBS_TRANSFERS
    )


def player_season_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each player's stats per club and season, along with career totals."""
    return _run_analytics_job(Lake(spark, output_dir), data_dir, analytics.PLAYER_STATS)


def transfers_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every transfer with the player's name and highest fee."""
    return _run_analytics_job(
        Lake(spark, output_dir), data_dir, analytics.TRANSFERS_SUMMARY
    )


def sql_view_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = user_sql.HOME_ADVANTAGE_SQL,
    table_name: str = "home_advantage",
) -> DataFrame:
    """Publish the result of a SQL query on the stage tables (default: home advantage per season)."""
    lake = Lake(spark, output_dir)
    stage_if_missing(lake, data_dir, user_sql.find_referenced_entities(statement))
    user_sql.publish_statement(lake, table_name, statement)
    return lake.analytics(table_name).read()


def ordered_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all transfers with line numbers, sorted across files by player and then newest first."""
    transfers = read_staged(spark, data_dir, entities.TRANSFERS)
    players = read_staged(spark, data_dir, entities.PLAYERS, up_to="last_name")
    table = Lake(spark, output_dir).analytics("transfer_history")
    table.replace(
        export.transfer_history(analytics.transfers_summary(transfers, players))
    )
    return table.read()


def _run_refresh(lake: Lake, *layers: list[refresh.Step]) -> DataFrame:
    steps = [step for layer in layers for step in layer]
    run = refresh.RefreshRun(lake)
    run.attempt(steps)
    return run.report(steps).drop("attempt")


def run_all_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the CSV deliveries through all three layers and report on the 24 published tables."""
    lake = Lake(spark, output_dir)
    load_steps = refresh.raw_steps(lake, data_dir)
    report = _run_refresh(
        lake,
        load_steps,
        refresh.build_stage_steps(lake),
        refresh.build_analytics_steps(lake),
    )
    return report.drop("text_columns", "unfit_rows")


def refresh_with_detected_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all layers using inferred raw schemas, quarantining rows with type mismatches."""
    lake = Lake(spark, output_dir)
    load_steps = refresh.detecting_raw_steps(lake, data_dir)
    return _run_refresh(
        lake,
        load_steps,
        refresh.build_stage_steps(lake),
        refresh.build_analytics_steps(lake),
    )


def load_deliveries_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load files in any layout by header name, and return stats for every loaded column."""
    lake = Lake(spark, output_dir)
    load_counts = _run_refresh(
        lake, refresh.raw_steps_by_header(lake, data_dir)
    ).selectExpr("table_name AS entity", "row_count AS loaded_rows", "rejected_rows")
    column_stats = drift.compute_column_stats(
        {entity: lake.raw(entity).read() for entity in entities.ENTITIES}
    )
    return column_stats.join(load_counts, "entity").select(
        "entity",
        "column_name",
        "declared",
        *load_counts.columns[1:],
        "filled_values",
        "distinct_values"
    )


def stage_undeclared_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all entities by header, stage them, and return the values of undeclared columns."""
    lake = Lake(spark, output_dir)
    steps = refresh.raw_steps_by_header(lake, data_dir) + refresh.build_stage_steps(
        lake
    )
    refresh.RefreshRun(lake).attempt(steps)
    return union_all(
        drift.extract_undeclared_values(e, lake.stage(e).read())
        for e in entities.ENTITIES
    )


def resume_interrupted_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stage and analytics in two attempts, and report which attempt wrote each table.

    The first attempt stops after the stage layer. The second receives all steps and relies only
    on the persisted completion markers to skip those that have finished.
    """
    lake = Lake(spark, output_dir)
    stage_steps = refresh.build_stage_steps(
        lake, partial(read_as_stored, spark, data_dir)
    )
    steps = [*stage_steps, *refresh.build_analytics_steps(lake)]
    interrupted_run = refresh.RefreshRun(lake)
    interrupted_run.attempt(stage_steps)
    resumed_run = refresh.RefreshRun(lake, interrupted_run.id)
    resumed_run.attempt(steps)
    return resumed_run.report(steps).select(
        "layer", "table_name", "row_count", "attempt"
    )


def _read_changes(
    lake: Lake, data_dir: str, entity: Entity, prepare_target: Callable[[], object]
) -> DataFrame:
    """Read an entity's changes while `prepare_target` concurrently sets up the target table."""
    records = read_in_declared_layout(lake.spark, data_dir, entity)
    accept_changes = partial(incremental.accept_changes, lake, entity, records)
    return run_concurrently(lake.spark, [accept_changes, prepare_target])[0]


def upsert_stage_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered games into the stage table, and return each row with its origin."""
    lake = Lake(spark, output_dir)
    prepare_target = partial(stage_if_missing, lake, data_dir, [entities.GAMES])
    incremental.merge_games(
        lake, _read_changes(lake, data_dir, entities.GAMES, prepare_target)
    )
    return incremental.read_games_with_origin(lake)


def incremental_club_season_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered games, and update stats for only the affected club seasons."""
    lake = Lake(spark, output_dir)
    stats_table = lake.analytics(analytics.CLUBS_STATS.name)

    def prepare_target() -> None:
        if not stats_table.exists():
            _run_analytics_job(lake, data_dir, analytics.CLUBS_STATS)

    incremental.merge_games(
        lake, _read_changes(lake, data_dir, entities.GAMES, prepare_target)
    )
    return stats_table.read()


def player_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered players into an SCD Type 2 history of their clubs and market values."""
    lake = Lake(spark, output_dir)
    history = incremental.PlayerHistory(lake)

    def prepare_target() -> None:
        if not history.versions.exists():
            history.start(read_staged(spark, data_dir, entities.PLAYERS))

    history.merge(_read_changes(lake, data_dir, entities.PLAYERS, prepare_target))
    return history.versions.read()


def merge_appearances_by_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered appearances into the affected partitions, and summarize every season."""
    lake = Lake(spark, output_dir)
    appearances = incremental.AppearancesBySeason(lake)

    def prepare_target() -> None:
        if not appearances.table.exists():
            appearances.start(read_staged(spark, data_dir, entities.APPEARANCES))

    return appearances.merge(
        _read_changes(lake, data_dir, entities.APPEARANCES, prepare_target)
    )
