"""Opponent-adjusted club ratings using the Elo and Colley methods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs, literal, stack
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.rows import coalesce_for_workload
from pitchlake.operators.sparse_systems import solve_diagonally_dominant
from pitchlake.reports.results import club_results
from pitchlake.scratch import materialize, release

ELO_START, ELO_STEP, ELO_SPREAD = 1500, 32, 400

# Colley's method gives every club a prior of one win and one loss.
_PRIOR_GAMES = 2

_MONTHS_PER_QUERY = 6
_ALL_MONTHS_SENTINEL = "every"


def compute_elo_ratings(games: DataFrame) -> DataFrame:
    """Return each club's final and peak Elo rating, updated at the end of every month.

    All games in a month use the start-of-month ratings, and each update is proportional to the
    club's mean residual (actual minus expected score). Months are therefore processed sequentially
    and the games within a month in parallel. Matchups are materialized in month order so that each
    month's scan can skip the other months' data.
    """
    matchups = materialize(
        _aggregate_monthly_matchups(games).orderBy("month", "club_id", "opponent_id")
    )
    rows_by_month = dict(matchups.groupBy("month").count().collect())
    workload = rows_by_month.pop(_ALL_MONTHS_SENTINEL, 0) + max(
        rows_by_month.values(), default=0
    )
    months = sorted(rows_by_month)
    clubs = matchups.filter(F.col("month") == _ALL_MONTHS_SENTINEL).select(
        "club_id", "games"
    )
    schedule = matchups.withColumn(
        "games", F.expr("if(club_id = opponent_id, 0, games)")
    )
    schedule = coalesce_for_workload(schedule, workload)
    ratings = clubs.selectExpr(
        "club_id", f"{ELO_START}D AS rating", f"{ELO_START}D AS peak_rating"
    )
    for start in range(0, len(months), _MONTHS_PER_QUERY):
        previous_ratings = ratings
        ratings = coalesce_for_workload(ratings, workload)
        for month in months[start : start + _MONTHS_PER_QUERY]:
            ratings = _update_monthly_ratings(
                ratings,
                schedule.filter(F.col("month").isin(month, _ALL_MONTHS_SENTINEL)),
            )
        ratings = materialize(ratings)
        release(previous_ratings)
    return clubs.join(ratings, "club_id")


def _aggregate_monthly_matchups(games: DataFrame) -> DataFrame:
    """Aggregate `games` and `score` by `month`, club and opponent.

    Each club also gets a sentinel self-matchup row that holds its totals and applies to every
    month. That row carries the club's rating forward, including through months with no games.
    """
    opponent_row = "string(trunc(date, 'month')), opponent_id"
    sentinel_row = f"{literal(_ALL_MONTHS_SENTINEL)}, club_id"
    matchup_keys = stack([opponent_row, sentinel_row], "month, opponent_id")
    return (
        club_results(games)
        .select("club_id", "goals_for", "goals_against", matchup_keys)
        .groupBy("month", "club_id", "opponent_id")
        .agg(
            *exprs(
                games="count(*)", score="sum(signum(goals_for - goals_against) + 1) / 2"
            )
        )
    )


def _update_monthly_ratings(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Compute each club pair's score residual for one month and update both clubs' ratings.

    `ratings` is read only once. Joining it once per side would double the plan size every month.
    """
    pair_key = exprs(
        first="least(club_id, opponent_id)", second="greatest(club_id, opponent_id)"
    )
    rating_diff = "sum(if(club_id > opponent_id, rating, -rating))"
    first_expected = f"max(games) / (1 + pow(10, {rating_diff} / {ELO_SPREAD}))"
    pairs = (
        join_lookup(matchups, ratings, ["club_id"])
        .groupBy(*pair_key)
        .agg(
            *exprs(
                games="max(games)",
                surprise=f"sum(if(club_id < opponent_id, score, 0)) - {first_expected}",
                own_rating="max(if(club_id = opponent_id, rating, NULL))",
                own_peak="max(if(club_id = opponent_id, peak_rating, NULL))",
            )
        )
    )
    total_residual = "sum(if(club_id = first, surprise, -surprise))"
    new_rating = (
        f"max(own_rating) + {ELO_STEP} * {total_residual} / greatest(sum(games), 1)"
    )
    return (
        pairs.selectExpr("*", "explode(array(first, second)) AS club_id")
        .groupBy("club_id")
        .agg(
            *exprs(
                rating=new_rating, peak_rating=f"greatest(max(own_peak), {new_rating})"
            )
        )
    )


def compute_colley_ratings(games: DataFrame) -> DataFrame:
    """Return each club's Colley rating per season: win rate adjusted for strength of schedule.

    Ratings average 0.5 within a season. All seasons are solved as one sparse linear system.
    """

    def club_season_sql(club_column: str) -> str:
        return f"struct(season, {club_column} AS club_id)"

    stats = {
        "games": "count(*)",
        "wins": "count_if(outcome = 'W')",
        "losses": "count_if(outcome = 'L')",
    }
    results = club_results(games.filter("season IS NOT NULL"))
    by_matchup = results.groupBy("season", "club_id", "opponent_id")
    matchups = materialize(by_matchup.agg(*exprs(**stats)))
    records = matchups.groupBy("season", "club_id").agg(
        *exprs(**{c: f"sum({c})" for c in stats})
    )
    equations = records.select(
        *exprs(
            node=club_season_sql("club_id"),
            diagonal=f"{_PRIOR_GAMES} + games",
            total=f"({_PRIOR_GAMES} + wins - losses) / 2",
        )
    )
    edges = matchups.select(
        *exprs(
            source=club_season_sql("opponent_id"),
            target=club_season_sql("club_id"),
            weight="games",
        )
    )
    ratings = solve_diagonally_dominant(equations, edges, margin=_PRIOR_GAMES)
    return records.join(
        ratings.selectExpr("node.*", "value AS rating"), ["season", "club_id"]
    )
