"""Players' careers, roles and partners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.entities import UNKNOWN_TEXT
from pitchlake.functions.expressions import exprs
from pitchlake.operators.cooccurrence import find_cooccurring_pairs
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.ordered import OrderedGroups
from pitchlake.reports.results import club_results


def compute_running_totals(appearances: DataFrame) -> DataFrame:
    """Every dated appearance with its number in the career, goals so far and recent workload."""
    dated = appearances.filter("date IS NOT NULL").select(
        "appearance_id", "player_id", "date", "goals", "minutes_played"
    )
    careers = (
        OrderedGroups.of(dated.fillna(0), ["player_id"], ["date", "appearance_id"])
        .running_sum(career_no="1", career_goals="goals")
        .trailing_sum("minutes_last_90_days", "minutes_played", day="date", days=90)
    )
    return careers.rows.drop("goals", "minutes_played")


def compute_lineup_usage(lineups: DataFrame, appearances: DataFrame) -> DataFrame:
    """How each club used each player, counted in games, and the position listed most often."""
    member = ["club_id", "player_id"]
    roles = lineups.groupBy(*member, "game_id").agg(
        *exprs(
            started="any(type = 'starter')",
            benched="any(type = 'bench') AND NOT any(type = 'starter')",
            captained="any(team_captain = 1)",
        )
    )
    played = (
        appearances.select("game_id", "player_id")
        .distinct()
        .withColumn("played", F.lit(True))
    )
    usage = (
        roles.join(played, ["game_id", "player_id"], "left")
        .groupBy(*member)
        .agg(
            *exprs(
                named="count(*)",
                starts="count_if(started)",
                bench_used="count_if(benched AND played)",
                bench_unused="count_if(benched AND played IS NULL)",
                captaincies="count_if(captained)",
            )
        )
    )
    positions = (
        lineups.filter(f"position != '{UNKNOWN_TEXT}'")
        .groupBy(*member, "position")
        .agg(*exprs(games="count(DISTINCT game_id)"))
        .groupBy(*member)
        .agg(*exprs(usual_position="min(struct(-games, position)).position"))
    )
    return usage.join(positions, member, "left")


def find_teammate_pairs(
    lineups: DataFrame, games: DataFrame, min_starts: int = 5
) -> DataFrame:
    """Pairs of players who started at least `min_starts` decided games side by side."""
    sheets = club_results(games).selectExpr(
        "game_id", "club_id", "outcome = 'W' AS won"
    )
    starters = join_lookup(
        lineups.filter("type = 'starter'"), sheets, ["game_id", "club_id"]
    )
    return (
        find_cooccurring_pairs(starters, sheets.columns, "player_id", min_starts)
        .groupBy(*exprs(player_a="first", player_b="second"))
        .agg(
            *exprs(
                starts_together="count(*)",
                wins_together="count_if(won)",
                clubs_together="count(DISTINCT club_id)",
            )
        )
        .filter(f"starts_together >= {min_starts}")
    )
