"""The four analytics tables, each a function of stage tables.

Facts are aggregated before they meet a dimension, so joins see one row per group and an umbrella
club costs no more than any other.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.entities import (
    APPEARANCES,
    CLUBS,
    COMPETITIONS,
    GAMES,
    PLAYERS,
    TRANSFERS,
    Entity,
)
from pitchlake.functions.expressions import exprs
from pitchlake.functions.ratios import rounded_ratio
from pitchlake.functions.seasons import season_label, season_start_year
from pitchlake.functions.text import full_name
from pitchlake.operators.joins import explode_join_keys, join_lookup
from pitchlake.sources.lake import Lake

_PLAYER_MEASURES = ("goals", "assists", "yellow_cards", "red_cards", "minutes_played")


def explode_games_by_club(games: DataFrame) -> DataFrame:
    """Each game once for each of its clubs, as `club_id`; a club's game against itself once."""
    return explode_join_keys(games, "home_club_id", "away_club_id", "club_id")


def club_season_stats(clubs: DataFrame, games: DataFrame) -> DataFrame:
    """Each listed club's matches, goals, results and win share per season, home and away.

    Three column names mislead, and stay because dashboards use them: `goals_conceded_as_away` is
    what visitors scored at the club's ground, `goals_conceded_as_home` what hosts scored against
    it, and `win_percentage_total` is a fraction of 1. A game without a score has no result, and a
    game of a club against itself has one on each side.
    """
    return summarize_club_seasons(clubs, explode_games_by_club(games))


def summarize_club_seasons(clubs: DataFrame, club_games: DataFrame) -> DataFrame:
    """`club_season_stats` for rows of `games_by_club`, which may cover only some club seasons."""
    sides = club_games.selectExpr(
        "club_id",
        "season",
        "club_id = home_club_id AS at_home",
        "club_id = away_club_id AS away",
        "home_club_goals AS home_goals",
        "away_club_goals AS away_goals",
    )
    measures = {
        "total_matches": "count(*)",
        "goals_scored_as_away": "sum(if(away, away_goals, 0))",
        "goals_scored_as_home": "sum(if(at_home, home_goals, 0))",
        "total_goals_scored": "sum(if(away, away_goals, home_goals))",
        "goals_conceded_as_away": "sum(if(at_home, away_goals, 0))",
        "goals_conceded_as_home": "sum(if(away, home_goals, 0))",
        "total_goals_conceded": "sum(if(at_home, away_goals, home_goals))",
    }
    for result, sign in {"won": ">", "draw": "=", "lost": "<"}.items():
        measures |= {
            f"matches_{result}_as_home": f"count_if(at_home AND home_goals {sign} away_goals)",
            f"matches_{result}_as_away": f"count_if(away AND away_goals {sign} home_goals)",
        }
    seasons = sides.groupBy("club_id", "season").agg(*exprs(**measures))
    win_share = rounded_ratio(
        "matches_won_as_home + matches_won_as_away", "total_matches"
    )
    names = clubs.selectExpr("club_id", "name AS club_name")
    return names.join(seasons, "club_id").withColumn("win_percentage_total", win_share)


def aggregate_fees_by_club_name(transfers: DataFrame, *within: str) -> DataFrame:
    """The `sales` and `acquisitions` of every club `name` in paid transfers, per `within`."""
    sides = explode_join_keys(
        transfers.filter("transfer_fee > 0"), "from_club_name", "to_club_name", "name"
    )
    return sides.groupBy("name", *within).agg(
        *exprs(
            sales="sum(if(name = from_club_name, transfer_fee, 0))",
            acquisitions="sum(if(name = to_club_name, transfer_fee, 0))",
        )
    )


def club_transfers(
    clubs: DataFrame, competitions: DataFrame, players: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Each club's sales, purchases and balance, with its counts of national and foreign players.

    Transfers know clubs by name only, so namesakes share their fees. A club without a paid
    transfer, a known competition or a player is left out.
    """
    countries = competitions.selectExpr(
        "competition_id AS domestic_competition_id", "country_name"
    )
    traders = clubs.join(aggregate_fees_by_club_name(transfers), "name")
    traders = join_lookup(traders, countries, ["domestic_competition_id"])
    citizens = players.groupBy(
        *exprs(club_id="current_club_id"), "country_of_citizenship"
    ).count()
    is_national = "country_of_citizenship = country_name"
    return (
        citizens.join(traders, "club_id")
        .groupBy("club_id", "name", "sales", "acquisitions")
        .agg(*exprs(nationals=f"sum(if({is_national}, count, 0))", squad="sum(count)"))
        .selectExpr(
            "club_id",
            "name AS club_name",
            "nationals AS national_players_count",
            "squad - nationals AS foreign_players_count",
            "sales AS total_sales",
            "acquisitions AS total_acquisitions",
            "sales - acquisitions AS net_transfers",
        )
    )


def get_player_names(players: DataFrame) -> DataFrame:
    """Every player's id and full name."""
    return players.select("player_id", *exprs(player_name=full_name()))


def player_season_stats(
    appearances: DataFrame, clubs: DataFrame, players: DataFrame
) -> DataFrame:
    """Each player's goals, assists, cards and minutes per club and season, beside career totals.

    Only listed players and clubs count, and clubs of one name count as one. `temporada` is the
    season's label, null for undated appearances.
    """
    sums = {measure: f"sum({measure})" for measure in _PLAYER_MEASURES}
    by_club_id = appearances.groupBy(
        "player_id", *exprs(club_id="player_club_id", season=season_start_year("date"))
    ).agg(*exprs(**sums, matches_played="count(*)", first_day="min(date)"))
    seasons = (
        join_lookup(
            by_club_id, clubs.selectExpr("club_id", "name AS club"), ["club_id"]
        )
        # By now a player has one row per club and season at most, so one shuffle serves the rest.
        .repartition("player_id")
        .groupBy("player_id", "club", *exprs(temporada=season_label("first_day")))
        .agg(*exprs(**sums, matches_played="sum(matches_played)"))
    )
    totals = {
        f"total_{name}": f"{sql} OVER (PARTITION BY player_id)"
        for name, sql in sums.items()
    }
    return seasons.join(get_player_names(players), "player_id").select(
        "player_id",
        "club",
        "temporada",
        "player_name",
        *exprs(**{f"{measure}_per_club": measure for measure in _PLAYER_MEASURES}),
        "matches_played",
        *exprs(avg_goals_per_match=rounded_ratio("goals", "matches_played")),
        *exprs(**totals),
    )


def transfers_summary(transfers: DataFrame, players: DataFrame) -> DataFrame:
    """Every transfer of a listed player, with the player's name and highest fee.

    An unknown fee is -1, so a player with unknown fees only has -1 as the highest.
    """
    transfers = transfers.selectExpr("*", "player_id AS mover_id")
    highest = transfers.groupBy("mover_id").agg(
        *exprs(max_transfer_fee="max(transfer_fee)")
    )
    per_player = get_player_names(players).join(highest, F.expr("player_id = mover_id"))
    # With both ids in the join, a filter on one player reaches all three scans.
    return join_lookup(transfers, per_player, ["player_id", "mover_id"]).selectExpr(
        "player_id",
        "player_name",
        "transfer_date",
        "from_club_name AS from_club",
        "to_club_name AS to_club",
        "transfer_fee",
        "max_transfer_fee",
    )


@dataclass(frozen=True)
class AnalyticsTable:
    """An analytics table: its name, its function, and the stage tables that the function takes."""

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple[Entity, ...]

    def publish(self, lake: Lake) -> None:
        """Replace the table, from the lake's stage tables."""
        staged = [lake.stage(e).read().select(*e.staged_columns) for e in self.inputs]
        lake.analytics(self.name).replace(self.build(*staged))


CLUBS_STATS = AnalyticsTable("clubs_stats", club_season_stats, (CLUBS, GAMES))
CLUBS_TRANSFERS = AnalyticsTable(
    "clubs_transfers", club_transfers, (CLUBS, COMPETITIONS, PLAYERS, TRANSFERS)
)
PLAYER_STATS = AnalyticsTable(
    "player_stats", player_season_stats, (APPEARANCES, CLUBS, PLAYERS)
)
TRANSFERS_SUMMARY = AnalyticsTable(
    "transfers_summary", transfers_summary, (TRANSFERS, PLAYERS)
)

ANALYTICS_TABLES = (CLUBS_STATS, CLUBS_TRANSFERS, PLAYER_STATS, TRANSFERS_SUMMARY)
