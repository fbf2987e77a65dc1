"""Rating, graph and prediction jobs. `data_dir` is a data lake or a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchlake.entities import (
    APPEARANCES,
    CLUBS,
    GAMES,
    PLAYER_VALUATIONS,
    PLAYERS,
    TRANSFERS,
)
from pitchlake.models import networks, outcomes, prices, ratings, styles
from pitchlake.sources.raw import read_raw, read_staged


def club_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings over each club's full history, updated monthly."""
    return ratings.compute_elo_ratings(
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals")
    )


def club_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Colley ratings per club and season, adjusted for opponent strength."""
    return ratings.compute_colley_ratings(
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals")
    )


def transfer_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs as sellers by their PageRank in the transfer fee graph."""
    return networks.rank_sellers(read_staged(spark, data_dir, TRANSFERS))


def transfer_market_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of clubs that transfer players mostly among themselves."""
    return networks.detect_trading_communities(read_staged(spark, data_dir, TRANSFERS))


def club_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group club ids that are linked through shared names."""
    return networks.find_alias_groups(
        read_raw(spark, data_dir, CLUBS), read_raw(spark, data_dir, TRANSFERS)
    )


def resolve_transfer_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each side of every transfer to at most one known club, by id, name or alias."""
    return networks.resolve_clubs(
        read_raw(spark, data_dir, TRANSFERS), read_raw(spark, data_dir, CLUBS)
    )


def teammate_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's degrees of separation from the player with the most appearances."""
    return networks.compute_teammate_separation(
        read_staged(spark, data_dir, APPEARANCES, up_to="player_club_id")
    )


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each regular player's five nearest neighbours by playing style."""
    return styles.find_similar_players(read_staged(spark, data_dir, APPEARANCES))


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into six playing styles."""
    return styles.cluster_players_by_style(read_staged(spark, data_dir, APPEARANCES))


def match_outcome_model(
    spark: SparkSession, data_dir: str, first_day: date = date(2011, 7, 1)
) -> DataFrame:
    """Train on games before `first_day` and predict outcome probabilities for the rest."""
    games = read_staged(spark, data_dir, GAMES, up_to="away_club_goals")
    return outcomes.predict_outcome_probabilities(games, first_day)


def market_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every player's market value from the known values of other players."""
    return prices.estimate_market_values(
        read_staged(spark, data_dir, PLAYERS, up_to="market_value_in_eur"),
        read_staged(spark, data_dir, APPEARANCES),
        read_staged(spark, data_dir, GAMES, up_to="away_club_goals"),
    )


def transfer_fee_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute undisclosed transfer fees from the known fees of paid transfers."""
    return prices.estimate_transfer_fees(
        read_staged(spark, data_dir, TRANSFERS),
        read_staged(spark, data_dir, PLAYERS, up_to="main_position"),
        read_staged(spark, data_dir, PLAYER_VALUATIONS),
    )
