"""Previews of individual cleaning steps on raw data, for checking a rule before publishing."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.entities import (
    APPEARANCES,
    CLUBS,
    GAME_EVENTS,
    GAME_LINEUPS,
    GAMES,
    PLAYERS,
)
from pitchlake.operators.cleaning import (
    apply_fixes,
    filter_complete_rows,
    drop_unused_columns,
    fill_defaults,
)
from pitchlake.operators.dedupe import deduplicate_by_key
from pitchlake.sources.raw import read_raw


def complete_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw appearances with no null keys, including duplicates."""
    return filter_complete_rows(read_raw(spark, data_dir, APPEARANCES), APPEARANCES)


def winning_lineup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw row that deduplication retains for each lineup id, with all columns."""
    lineups = filter_complete_rows(
        read_raw(spark, data_dir, GAME_LINEUPS), GAME_LINEUPS
    )
    return deduplicate_by_key(lineups, GAME_LINEUPS.key)


def games_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw games with nulls replaced by string and numeric defaults."""
    return fill_defaults(read_raw(spark, data_dir, GAMES), GAMES)


def clubs_without_unused_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the raw clubs with only the staged columns."""
    return drop_unused_columns(read_raw(spark, data_dir, CLUBS), CLUBS)


def contract_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each player's contract expiration date as a raw string and as the staged timestamp."""
    expiration_dates = read_raw(spark, data_dir, PLAYERS).selectExpr(
        "player_id",
        "contract_expiration_date AS delivered_text",
        "contract_expiration_date",
    )
    return apply_fixes(fill_defaults(expiration_dates, PLAYERS), PLAYERS)


def tidied_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw event's description before and after stripping its leading comma."""
    descriptions = read_raw(spark, data_dir, GAME_EVENTS).selectExpr(
        "game_event_id", "description AS delivered_text", "description"
    )
    return apply_fixes(descriptions, GAME_EVENTS)
