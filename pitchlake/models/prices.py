"""Regression models for market values and transfer fees.

Both models fit the log price and predict out of fold, so a large gap between an estimate and a
known price is a meaningful anomaly signal.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs, literal
from pitchlake.functions.seasons import DAYS_PER_YEAR
from pitchlake.models.outcomes import PRIOR_GAMES
from pitchlake.models.styles import MIN_MINUTES
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.regression import predict_out_of_fold
from pitchlake.reports.results import club_results
from pitchlake.reports.transfers import TRANSFER_KEY, deduplicate_transfers
from pitchlake.reports.valuations import with_valuation
from pitchlake.scratch import materialize_with_metrics

_YOUNGEST, _PEAK_AGE, _OLDEST = 15, 26, 42

# Prices rise towards the peak age and fall after it, at a level that depends on the position.
_AGE_AND_POSITION_FEATURES = (
    "past_peak IS NULL",
    "past_peak",
    "past_peak * past_peak",
    "greatest(past_peak - 3, 0)",
    "least(past_peak + 3, 0)",
    "main_position = 'Goalkeeper'",
    "main_position = 'Midfield'",
    "main_position = 'Attack'",
)

# Per-90 rates are smoothed with prior minutes so that small samples do not inflate them.
_PERFORMANCE_FEATURES = (
    "matches IS NULL",
    "log1p(matches)",
    "log1p(minutes)",
    "log1p(recent_minutes)",
    "least(minutes / matches, 120)",
    f"90 * goals / (minutes + {MIN_MINUTES})",
    f"90 * assists / (minutes + {MIN_MINUTES})",
    "strength",
    "past_strength",
)

# Use the market value quoted with the transfer, falling back to the latest valuation, then to age.
_LOG_MARKET_VALUE = "coalesce(quoted, ln(valuation))"
_VALUE_AT_TRANSFER_FEATURES = (
    _LOG_MARKET_VALUE,
    f"{_LOG_MARKET_VALUE} IS NULL",
    "quoted IS NULL",
    "ln(valuation) - quoted",
    f"if({_LOG_MARKET_VALUE} IS NULL, past_peak, 0)",
    f"if({_LOG_MARKET_VALUE} IS NULL, past_peak * past_peak, 0)",
)


def _with_years_past_peak(players: DataFrame, as_of_sql: str) -> DataFrame:
    """Add `past_peak`, clamping age to a career range so bad birth dates cannot distort the fit."""
    age = f"datediff({as_of_sql}, date_of_birth) / {DAYS_PER_YEAR}D"
    past_peak = f"least(greatest({age}, {_YOUNGEST}), {_OLDEST}) - {_PEAK_AGE}"
    return players.withColumn(
        "past_peak", F.expr(f"if(date_of_birth IS NULL, NULL, {past_peak})")
    )


def estimate_market_values(
    players: DataFrame, appearances: DataFrame, games: DataFrame
) -> DataFrame:
    """Return each player's known and estimated market value.

    The estimate is based on age, position, performance and club strength.
    """
    clubs, as_of_date = _compute_club_strengths(games)
    current_clubs = clubs.selectExpr("club_id AS current_club_id", "strength")
    profiles = players.join(
        _aggregate_career_stats(appearances, clubs, as_of_date), "player_id", "left"
    )
    profiles = join_lookup(profiles, current_clubs, ["current_club_id"], "left")
    profiles = _with_years_past_peak(profiles, literal(as_of_date)).withColumn(
        "known_value", F.expr("if(market_value_in_eur > 0, market_value_in_eur, NULL)")
    )
    features = (*_AGE_AND_POSITION_FEATURES, *_PERFORMANCE_FEATURES)
    estimates = predict_out_of_fold(
        profiles, "ln(known_value)", features, fold_by="player_id"
    )
    return estimates.selectExpr(
        "player_id", "known_value", "exp(estimate) AS estimated_value"
    )


def _compute_club_strengths(games: DataFrame) -> tuple[DataFrame, date]:
    """Return each club's smoothed goal difference per game, and the as-of date of the data.

    The as-of date is the mean of the clubs' last match dates, so a few bad dates barely affect it.
    """
    aggregates = exprs(
        strength=f"sum(goals_for - goals_against) / (count(*) + {PRIOR_GAMES})",
        last_game="max(date)",
    )
    clubs, metrics = materialize_with_metrics(
        club_results(games).groupBy("club_id").agg(*aggregates),
        today="coalesce(date_from_unix_date(int(avg(unix_date(last_game)))), current_date())",
    )
    return clubs, metrics["today"]


def _aggregate_career_stats(
    appearances: DataFrame, clubs: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each player's career totals and match-weighted club strength (`past_strength`)."""
    minutes = "greatest(minutes_played, 0)"
    recency_weight = (
        f"exp(-abs(datediff({literal(as_of_date)}, date)) / {DAYS_PER_YEAR}D)"
    )
    measures = {
        "matches": "count(*)",
        "minutes": f"sum({minutes})",
        "recent_minutes": f"sum({minutes} * {recency_weight})",
        "goals": "sum(goals)",
        "assists": "sum(assists)",
    }
    by_player_club = appearances.groupBy("player_id", *exprs(club_id="player_club_id"))
    totals = {name: f"sum({name})" for name in measures}
    return (
        join_lookup(by_player_club.agg(*exprs(**measures)), clubs, ["club_id"], "left")
        .groupBy("player_id")
        .agg(*exprs(**totals, past_strength="sum(strength * matches) / sum(matches)"))
    )


def estimate_transfer_fees(
    transfers: DataFrame, players: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Return each non-free transfer with its known fee and an estimate from market value and age.

    Folds are grouped by player to prevent target leakage, because the same transfer may be
    reported twice with different spellings of the club names.
    """
    amounts = exprs(
        known_fee="if(transfer_fee > 0, transfer_fee, NULL)",
        quoted="ln(market_value_in_eur)",
    )
    paid = (
        deduplicate_transfers(transfers)
        .filter("transfer_fee != 0")
        .select(*TRANSFER_KEY, *amounts)
    )
    valued = with_valuation(
        paid, "transfer_date", valuations.filter("market_value_in_eur > 0")
    )
    bios = players.select("player_id", "date_of_birth", "main_position")
    dataset = _with_years_past_peak(
        join_lookup(valued, bios, ["player_id"], "left"), "transfer_date"
    )
    features = (*_AGE_AND_POSITION_FEATURES, *_VALUE_AT_TRANSFER_FEATURES)
    estimates = predict_out_of_fold(
        dataset, "ln(known_fee)", features, fold_by="player_id"
    )
    return estimates.selectExpr(
        *TRANSFER_KEY, "known_fee", "exp(estimate) AS estimated_fee"
    )
