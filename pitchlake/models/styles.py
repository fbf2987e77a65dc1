"""Playing-style similarity and clustering based on goals, assists, cards and minutes played."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs, literal
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.neighbours import nearest_neighbours
from pitchlake.scratch import materialize_with_metrics

MIN_MINUTES = 450

_STYLE_FEATURES = {
    "goals_per_90": "90 * coalesce(sum(goals), 0) / sum(minutes_played)",
    "assists_per_90": "90 * coalesce(sum(assists), 0) / sum(minutes_played)",
    "yellows_per_90": "90 * coalesce(sum(yellow_cards), 0) / sum(minutes_played)",
    "avg_minutes": "avg(minutes_played)",
}


def build_style_features(appearances: DataFrame) -> DataFrame:
    """Return career features and z-scores (`style`) for players with at least `MIN_MINUTES`."""
    eligible_players = (
        appearances.filter("minutes_played > 0")
        .groupBy("player_id")
        .agg(*exprs(**_STYLE_FEATURES, minutes="sum(minutes_played)"))
        .filter(f"minutes >= {MIN_MINUTES}")
        .drop("minutes")
    )
    moments = {
        c: f"array(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 0))"
        for c in _STYLE_FEATURES
    }
    eligible_players, metrics = materialize_with_metrics(eligible_players, **moments)
    z_scores = (
        f"({feature} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for feature, (mean, stddev) in metrics.items()
    )
    return eligible_players.withColumn("style", F.expr(f"array({', '.join(z_scores)})"))


def find_similar_players(appearances: DataFrame, k: int = 5) -> DataFrame:
    """Return each eligible player's `k` nearest neighbours by style, ranked by distance."""
    return nearest_neighbours(
        build_style_features(appearances), "player_id", "style", k
    )


def cluster_players_by_style(
    appearances: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Return eligible players with their style features and a k-means `cluster_no`."""
    players = build_style_features(appearances)
    styles, metrics = materialize_with_metrics(
        players.groupBy("style").count(), styles="count(*)"
    )
    if metrics["styles"] <= num_clusters:
        # K-means needs more points than centroids. Here the optimum is one cluster per point.
        cluster_no = "row_number() OVER (ORDER BY style) - 1 AS cluster_no"
        clustered = join_lookup(
            players, styles.selectExpr("style", cluster_no), ["style"]
        )
    else:
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            predictionCol="cluster_no",
            maxIter=100,
            tol=0.01,
            seed=0,
        )
        features = array_to_vector(F.col("style"))
        model = kmeans.fit(styles.withColumn("features", features))
        clustered = model.transform(players.withColumn("features", features))
    return clustered.selectExpr(
        "player_id", *_STYLE_FEATURES, "bigint(cluster_no) AS cluster_no"
    )
