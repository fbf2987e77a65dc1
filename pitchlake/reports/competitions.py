"""Competition and season reports: standings, top scorers and rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs
from pitchlake.functions.ratios import ratio
from pitchlake.functions.seasons import season_start_year
from pitchlake.operators.joins import explode_join_keys, join_lookup
from pitchlake.operators.ordered import OrderedGroups
from pitchlake.reports.results import club_results

# 2^14 HyperLogLog registers: 8 KB per sketch, and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def compute_league_standings(games: DataFrame, competitions: DataFrame) -> DataFrame:
    """Rank clubs in each domestic league and season by points, goal difference and goals scored."""
    leagues = competitions.filter("type = 'domestic_league'").select("competition_id")
    club_totals = (
        club_results(games.filter("season IS NOT NULL"))
        .groupBy("competition_id", "season", "club_id")
        .agg(
            *exprs(
                played="count(*)",
                won="count_if(outcome = 'W')",
                drawn="count_if(outcome = 'D')",
                lost="count_if(outcome = 'L')",
                goals_for="sum(goals_for)",
                goals_against="sum(goals_against)",
                points="sum(points)",
            )
        )
    )
    sort_keys = {
        "by_points": "-points",
        "by_difference": "goals_against - goals_for",
        "by_goals": "-goals_for",
    }
    league_totals = join_lookup(club_totals, leagues, ["competition_id"]).select(
        "*", *exprs(**sort_keys)
    )
    standings = OrderedGroups.of(
        league_totals, ["competition_id", "season"], list(sort_keys)
    )
    return standings.rank("place").rows.drop(*sort_keys)


def build_season_rollup(games: DataFrame, competitions: DataFrame) -> DataFrame:
    """Roll up games, clubs, goals and attendance by season, competition, confederation and overall.

    Games are pre-aggregated to one row per club, competition and season, so the rollup expands only
    those rows across the four grains. Each game is counted under its home club.
    """
    is_home = "club_id = home_club_id"
    club_totals = (
        explode_join_keys(games, "home_club_id", "away_club_id", "club_id")
        .groupBy("competition_id", "season", "club_id")
        .agg(
            *exprs(
                hosted=f"count_if({is_home})",
                goals=f"sum(if({is_home}, home_club_goals + away_club_goals, 0))",
                spectators=f"sum(if({is_home} AND attendance >= 0, attendance, 0))",
                counted_games=f"count_if({is_home} AND attendance >= 0)",
            )
        )
    )
    confederations = competitions.select("competition_id", "confederation")
    grains = "array('season', 'competition', 'confederation', 'total')"
    dimensions = ["confederation", "competition_id", "season"]
    measures = {
        "games": "sum(hosted)",
        "clubs": "count(DISTINCT club_id)",
        "goals": "coalesce(sum(goals), 0)",
        "avg_attendance": ratio("sum(spectators)", "sum(counted_games)"),
    }
    return (
        join_lookup(club_totals, confederations, ["competition_id"])
        .rollup(*dimensions)
        .agg(*exprs(grain=f"{grains}[bit_count(grouping_id())]", **measures))
        .select("grain", *dimensions, *measures)
    )


def rank_top_scorers(appearances: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank top scorers per competition and season, breaking ties by assists, then fewer minutes.

    Spark also applies the rank limit before the shuffle, so only the top candidates of a large
    league are shuffled.
    """
    totals = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("goals", "assists", "minutes_played")
    }
    rank_window = Window.partitionBy("competition_id", "season").orderBy(
        F.desc("goals"), F.desc("assists"), "minutes_played"
    )
    return (
        appearances.filter("date IS NOT NULL")
        .groupBy(
            "competition_id", *exprs(season=season_start_year("date")), "player_id"
        )
        .agg(*exprs(**totals))
        .filter("goals > 0")
        .withColumn("place", F.rank().over(rank_window))
        .filter(f"place <= {top_n}")
        .selectExpr(
            "competition_id", "season", "player_id", "bigint(place) AS place", *totals
        )
        .withColumn("goals_per_90", ratio("90 * goals", "minutes_played"))
    )


def build_player_sketches(appearances: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct players in each competition and season.

    Duplicates do not affect a sketch, so the appearances can be raw or staged.
    """
    is_complete = (
        "player_id IS NOT NULL AND competition_id IS NOT NULL AND date IS NOT NULL"
    )
    return (
        appearances.filter(is_complete)
        .groupBy("competition_id", *exprs(season=season_start_year("date")))
        .agg(*exprs(sketch=f"hll_sketch_agg(player_id, {_SKETCH_PRECISION})"))
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct players by season, competition and overall from `build_player_sketches`."""
    grain = "array('season', 'competition', 'total')[bit_count(grouping_id())]"
    return (
        sketches.rollup("competition_id", "season")
        .agg(*exprs(grain=grain, players="hll_sketch_estimate(hll_union_agg(sketch))"))
        .select("grain", "competition_id", "season", "players")
    )
