"""Market value reports: valuation history and point-in-time values of players and teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs
from pitchlake.functions.ratios import ratio
from pitchlake.functions.seasons import DAYS_PER_YEAR
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.ordered import as_of_join
from pitchlake.operators.quantiles import compute_exact_quantiles
from pitchlake.reports.transfers import TRANSFER_KEY

# The rank error of `percentile_approx` is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000


def get_daily_valuations(valuations: DataFrame) -> DataFrame:
    """Return the maximum market value per player and `valuation_date` as `valuation`."""
    return valuations.groupBy("player_id", *exprs(valuation_date="date")).agg(
        *exprs(valuation="max(market_value_in_eur)")
    )


def with_valuation(facts: DataFrame, date_col: str, valuations: DataFrame) -> DataFrame:
    """Add the player's latest `valuation` and `valuation_date` as of `date_col` to each row."""
    return as_of_join(
        facts, date_col, get_daily_valuations(valuations), "valuation_date", "player_id"
    )


def compute_valuation_changes(valuations: DataFrame) -> DataFrame:
    """Return each player's valuation history with the change, running peak and `is_latest` flag."""
    # Daily valuations have one row per player and date, which bounds the window partition size.
    player_window = "OVER (PARTITION BY player_id ORDER BY valuation_date)"
    previous_value = f"lag(valuation) {player_window}"
    return get_daily_valuations(valuations).select(
        "player_id",
        *exprs(
            date="valuation_date",
            market_value="valuation",
            previous_value=previous_value,
            change_ratio=ratio(f"valuation - {previous_value}", previous_value),
            peak_value=f"max(valuation) {player_window}",
            is_latest=f"lead(valuation_date) {player_window} IS NULL",
        ),
    )


def fees_against_valuations(transfers: DataFrame, valuations: DataFrame) -> DataFrame:
    """Compare each paid transfer's fee with the player's market value as of the transfer date."""
    paid_transfers = transfers.filter("transfer_fee > 0").select(
        *TRANSFER_KEY, "transfer_fee"
    )
    valued_transfers = with_valuation(paid_transfers, "transfer_date", valuations)
    return valued_transfers.withColumn("fee_ratio", ratio("transfer_fee", "valuation"))


def compute_starting_lineup_values(
    lineups: DataFrame, games: DataFrame, valuations: DataFrame
) -> DataFrame:
    """Compute each starting lineup's total market value as of the game date."""
    starters = lineups.filter("type = 'starter'").select(
        "game_id", "club_id", "player_id"
    )
    dated_starters = join_lookup(
        starters.distinct(), games.select("game_id", "date"), ["game_id"]
    )
    aggregations = exprs(
        starters="count(*)",
        valued_starters="count(valuation)",
        total_value="sum(valuation)",
    )
    starter_valuations = with_valuation(dated_starters, "date", valuations)
    return starter_valuations.groupBy("game_id", "club_id", "date").agg(*aggregations)


def compute_value_curve(valuations: DataFrame, players: DataFrame) -> DataFrame:
    """Compute the exact quartiles of market value by position and age in whole years."""
    player_lookup = players.select("player_id", "date_of_birth", "main_position")
    age_sql = (
        f"floor(datediff(valuation_date, date_of_birth) / {DAYS_PER_YEAR}D) AS age"
    )
    valuations_with_age = (
        join_lookup(
            get_daily_valuations(valuations.filter("market_value_in_eur > 0")),
            player_lookup,
            ["player_id"],
        )
        .filter("date_of_birth <= valuation_date")
        .selectExpr("main_position", age_sql, "valuation")
    )
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    curve = compute_exact_quantiles(
        valuations_with_age, ["main_position", "age"], "valuation", quartiles
    )
    return curve.withColumnRenamed("count", "valuations")


def estimate_league_value_quantiles(raw_valuations: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of market value per league and calendar year.

    Takes raw valuations because staging drops the league column.
    """
    is_valid = "player_id IS NOT NULL AND date IS NOT NULL AND market_value_in_eur > 0"
    group_cols = exprs(
        competition_id="player_club_domestic_competition_id",
        valuation_year="bigint(year(date))",
    )
    percentiles = F.percentile_approx(
        "market_value_in_eur", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    return (
        raw_valuations.filter(is_valid)
        .groupBy(*group_cols)
        .agg(
            *exprs(
                valuations="count(*)",
                p50=percentiles[0],
                p90=percentiles[1],
                p99=percentiles[2],
            )
        )
    )
