"""Report jobs. `data_dir` is a lake or a directory of raw tables that are cleaned on read."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchlake.entities import (
    APPEARANCES,
    CLUBS,
    COMPETITIONS,
    GAME_EVENTS,
    GAME_LINEUPS,
    GAMES,
    PLAYER_VALUATIONS,
    PLAYERS,
    TRANSFERS,
)
from pitchlake.reports import (
    clubs,
    competitions,
    events,
    players,
    stints,
    transfers,
    valuations,
)
from pitchlake.sources.lake import Lake
from pitchlake.sources.raw import read_raw, read_staged


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standings for every domestic league and season."""
    return competitions.compute_league_standings(
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals"),
        read_staged(spark, data_dir, COMPETITIONS, up_to="type"),
    )


def competition_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up games, clubs, goals and attendance from competition seasons to a grand total."""
    return competitions.build_season_rollup(
        read_staged(spark, data_dir, GAMES, up_to="attendance"),
        read_staged(spark, data_dir, COMPETITIONS, up_to="confederation"),
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten scorers of every competition and season."""
    return competitions.rank_top_scorers(read_staged(spark, data_dir, APPEARANCES))


def approx_distinct_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per competition and season, then use them to estimate distinct players."""
    sketch_table = Lake(spark, output_dir).analytics("player_sketches")
    sketch_table.replace(
        competitions.build_player_sketches(read_raw(spark, data_dir, APPEARANCES))
    )
    return competitions.estimate_distinct_players(sketch_table.read())


def club_form_last_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each club's games with its form and days of rest before each game."""
    return clubs.recent_form(
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals")
    )


def club_longest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each club's longest winning, unbeaten and losing streaks."""
    return clubs.compute_longest_streaks(
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals")
    )


def manager_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each club's games into spells under one manager."""
    return clubs.manager_spells(
        read_staged(spark, data_dir, GAMES, up_to="away_club_manager_name")
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time record of every pair of clubs that have played each other."""
    return clubs.head_to_head(
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals")
    )


def club_squad_profile(
    spark: SparkSession, data_dir: str, day: date = date(2012, 7, 1)
) -> DataFrame:
    """Summarize each club's squad as of the reporting date `day`."""
    return clubs.build_squad_profile(
        read_staged(spark, data_dir, CLUBS, up_to="club_id"),
        read_staged(spark, data_dir, PLAYERS),
        day,
    )


def goal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each game's goals with the running score."""
    return events.build_goal_timeline(
        read_staged(spark, data_dir, GAME_EVENTS, up_to="event_minute"),
        read_staged(spark, data_dir, GAMES, up_to="away_club_id"),
    )


def club_comebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points that each club won after trailing and dropped after leading, per season."""
    return events.compute_comebacks(
        read_staged(spark, data_dir, GAME_EVENTS, up_to="event_minute"),
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals"),
    )


def referee_card_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute card rates for each referee."""
    return events.compute_referee_card_rates(
        read_staged(spark, data_dir, GAMES),
        read_staged(spark, data_dir, GAME_EVENTS, up_to="event_type"),
    )


def assist_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each club's top three pairs of assist provider and scorer."""
    return events.rank_assist_partnerships(
        read_staged(spark, data_dir, GAME_EVENTS, up_to="player_assist_id")
    )


def player_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the goals scored and conceded while each player was on the pitch."""
    return stints.compute_plus_minus(
        read_staged(spark, data_dir, GAME_LINEUPS, up_to="type"),
        read_staged(spark, data_dir, GAME_EVENTS, up_to="player_in_id"),
    )


def player_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running career totals at every appearance."""
    return players.compute_running_totals(read_staged(spark, data_dir, APPEARANCES))


def player_lineup_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lineup usage per club and player."""
    return players.compute_lineup_usage(
        read_staged(spark, data_dir, GAME_LINEUPS),
        read_staged(spark, data_dir, APPEARANCES, up_to="player_id"),
    )


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of players who often started together, and how often they won."""
    return players.find_teammate_pairs(
        read_staged(spark, data_dir, GAME_LINEUPS, up_to="type"),
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals"),
    )


def dedupe_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records of the same transfer."""
    return transfers.deduplicate_transfers(read_staged(spark, data_dir, TRANSFERS))


def club_transfer_balance_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's transfer balance by season."""
    return transfers.compute_balance_by_season(
        read_staged(spark, data_dir, CLUBS, up_to="name"),
        read_staged(spark, data_dir, TRANSFERS),
    )


def transfer_flows_between_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer counts and fees by season, origin country and destination country."""
    return transfers.compute_flows_between_countries(
        read_staged(spark, data_dir, TRANSFERS),
        read_staged(spark, data_dir, CLUBS, up_to="domestic_competition_id"),
        read_staged(spark, data_dir, COMPETITIONS, up_to="country_name"),
    )


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's club spells from their transfers."""
    return transfers.build_club_spells(
        read_staged(spark, data_dir, TRANSFERS),
        read_staged(spark, data_dir, APPEARANCES, up_to="goals"),
    )


def valuation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's market value history."""
    return valuations.compute_valuation_changes(
        read_staged(spark, data_dir, PLAYER_VALUATIONS)
    )


def transfer_fee_vs_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paid transfer's fee with the player's market value as of the transfer date."""
    return valuations.fees_against_valuations(
        read_staged(spark, data_dir, TRANSFERS),
        read_staged(spark, data_dir, PLAYER_VALUATIONS),
    )


def starting_eleven_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each starting lineup's total market value as of the game date."""
    return valuations.compute_starting_lineup_values(
        read_staged(spark, data_dir, GAME_LINEUPS, up_to="type"),
        read_staged(spark, data_dir, GAMES, up_to="date"),
        read_staged(spark, data_dir, PLAYER_VALUATIONS),
    )


def value_by_age_and_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles of market value by age and position."""
    return valuations.compute_value_curve(
        read_staged(spark, data_dir, PLAYER_VALUATIONS),
        read_staged(spark, data_dir, PLAYERS, up_to="main_position"),
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of market value per league and year."""
    return valuations.estimate_league_value_quantiles(
        read_raw(spark, data_dir, PLAYER_VALUATIONS)
    )
