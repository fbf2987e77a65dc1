"""Extracts and aggregates for dashboard tiles and drill-downs, from the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.entities import (
    APPEARANCES,
    CLUBS,
    COMPETITIONS,
    GAMES,
    PLAYERS,
    TRANSFERS,
)
from pitchlake.functions.expressions import exprs
from pitchlake.functions.ratios import rounded_ratio
from pitchlake.functions.seasons import season_label, season_start_year
from pitchlake.operators.joins import (
    join_on_either_key,
    join_lookup,
    with_group_aggregates,
)
from pitchlake.plans.analytics import (
    aggregate_fees_by_club_name,
    explode_games_by_club,
    get_player_names,
)
from pitchlake.reports.results import club_results
from pitchlake.reports.transfers import TRANSFER_KEY
from pitchlake.sources.raw import read_staged


def club_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the home and away games of each club in `clubs`: the detail rows for `clubs_stats`."""
    games = read_staged(spark, data_dir, GAMES, up_to="away_club_id")
    clubs = read_staged(spark, data_dir, CLUBS, up_to="name")
    return join_on_either_key(
        games, "home_club_id", "away_club_id", clubs, "club_id"
    ).selectExpr(
        "club_id",
        "name AS club_name",
        "game_id",
        "date",
        "home_club_id",
        "away_club_id",
    )


def club_dealings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transfers whose seller or buyer matches a club name in `clubs`."""
    transfers = read_staged(spark, data_dir, TRANSFERS)
    clubs = read_staged(spark, data_dir, CLUBS, up_to="name")
    club_transfers = join_on_either_key(
        transfers, "from_club_name", "to_club_name", clubs, "name"
    )
    return club_transfers.select("club_id", *TRANSFER_KEY, "transfer_fee")


def appearances_with_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List appearances for clubs in `clubs`, enriched with the club name and league country."""
    leagues = read_staged(
        spark, data_dir, COMPETITIONS, up_to="country_name"
    ).selectExpr("competition_id AS domestic_competition_id", "country_name")
    clubs = read_staged(spark, data_dir, CLUBS, up_to="domestic_competition_id")
    clubs = join_lookup(clubs, leagues, ["domestic_competition_id"]).selectExpr(
        "club_id AS player_club_id", "name AS club_name", "country_name"
    )
    appearances = read_staged(spark, data_dir, APPEARANCES, up_to="player_club_id")
    return join_lookup(appearances, clubs, ["player_club_id"]).select(
        *appearances.columns, "club_name", "country_name"
    )


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every player's ID and full name."""
    return get_player_names(read_staged(spark, data_dir, PLAYERS, up_to="last_name"))


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's label, first and last game dates, and game count."""
    return (
        read_staged(spark, data_dir, GAMES, up_to="date")
        .groupBy(*exprs(season=season_start_year("date"), label=season_label("date")))
        .agg(*exprs(first_date="min(date)", last_date="max(date)", games="count(*)"))
    )


def appearance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the appearances for each club per competition and season."""
    return (
        read_staged(spark, data_dir, APPEARANCES, up_to="date")
        .groupBy(
            "competition_id",
            *exprs(season=season_start_year("date"), club_id="player_club_id"),
        )
        .agg(*exprs(appearances="count(*)"))
    )


def competition_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each competition's home wins, draws, away wins and games with a missing score."""
    goal_diff_sql = "home_club_goals - away_club_goals"
    return (
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals")
        .groupBy("competition_id")
        .agg(
            *exprs(
                home_wins=f"count_if({goal_diff_sql} > 0)",
                draws=f"count_if({goal_diff_sql} = 0)",
                away_wins=f"count_if({goal_diff_sql} < 0)",
                without_score=f"count(*) - count({goal_diff_sql})",
            )
        )
    )


def club_goals_home_and_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the goals that each club has scored at home and away."""
    return (
        explode_games_by_club(
            read_staged(spark, data_dir, GAMES, up_to="away_club_goals")
        )
        .groupBy("club_id")
        .agg(
            *exprs(
                home_goals="sum(if(club_id = home_club_id, home_club_goals, 0))",
                away_goals="sum(if(club_id = away_club_id, away_club_goals, 0))",
            )
        )
    )


def club_win_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's win rate in completed games, rounded to two decimal places."""
    return (
        club_results(read_staged(spark, data_dir, GAMES, up_to="away_club_goals"))
        .groupBy("club_id")
        .agg(*exprs(games="count(*)", wins="count_if(outcome = 'W')"))
        .withColumn("win_share", rounded_ratio("wins", "games"))
    )


def scoring_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's goals per match and, if they have scored, minutes per goal."""
    return (
        read_staged(spark, data_dir, APPEARANCES)
        .groupBy("player_id")
        .agg(
            *exprs(
                goals_per_match=rounded_ratio("sum(goals)", "count(*)"),
                minutes_per_goal=rounded_ratio("sum(minutes_played)", "sum(goals)"),
            )
        )
    )


def season_and_career_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's matches and goals per season, along with their career totals."""
    season_totals = (
        read_staged(spark, data_dir, APPEARANCES, up_to="goals")
        .groupBy("player_id", *exprs(season=season_start_year("date")))
        .agg(*exprs(matches="count(*)", goals="sum(goals)"))
    )
    # Each player has one row per season, which bounds the window partition size.
    career_window = "OVER (PARTITION BY player_id)"
    return season_totals.select(
        "*",
        *exprs(
            career_matches=f"sum(matches) {career_window}",
            career_goals=f"sum(goals) {career_window}",
        ),
    )


def goals_by_citizenship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players with at least one appearance and sum their goals by country of citizenship."""
    career_goals = (
        read_staged(spark, data_dir, APPEARANCES, up_to="goals")
        .groupBy("player_id")
        .agg(*exprs(goals="coalesce(sum(goals), 0)"))
    )
    return (
        read_staged(spark, data_dir, PLAYERS, up_to="country_of_citizenship")
        .join(career_goals, "player_id")
        .groupBy("country_of_citizenship")
        .agg(*exprs(players="count(*)", goals="sum(goals)"))
    )


def fees_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paid transfers and sum fees per season, excluding free transfers and unknown fees."""
    return (
        read_staged(spark, data_dir, TRANSFERS)
        .filter("transfer_fee > 0")
        .groupBy(*exprs(season=season_start_year("transfer_date")))
        .agg(*exprs(paid_transfers="count(*)", fees="sum(transfer_fee)"))
    )


def balances_by_club_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales, purchases and net balance per club name in paid transfers, in `clubs` or not."""
    return aggregate_fees_by_club_name(
        read_staged(spark, data_dir, TRANSFERS)
    ).selectExpr(
        "name AS club_name", "sales", "acquisitions", "sales - acquisitions AS net"
    )


def transfers_beside_buyer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every transfer with the highest fee that the buying club has paid."""
    transfers = read_staged(spark, data_dir, TRANSFERS, up_to="transfer_fee")
    return with_group_aggregates(
        transfers, ["to_club_name"], record_fee="max(transfer_fee)"
    )
