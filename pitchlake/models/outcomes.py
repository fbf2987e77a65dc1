"""Match outcome prediction: probabilities of a home win, a draw and an away win."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs, literal
from pitchlake.operators.joins import join_lookup
from pitchlake.reports.results import club_results, filter_completed_games
from pitchlake.scratch import materialize

OUTCOMES = ("home", "draw", "away")

# Club strength is smoothed with this many synthetic draws to shrink estimates based on few games.
PRIOR_GAMES = 5

_MIN_PROBABILITY = 0.001


def predict_outcome_probabilities(games: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on completed games before `cutoff_date` and predict probabilities for the rest.

    The model is a multinomial logistic regression on the gap between the clubs' goal differences
    per game, using only results from before each game's date. Intercepts capture home advantage.
    """
    examples = materialize(_build_labelled_examples(games))
    # Add one synthetic game per outcome so that all three classes appear in any training set.
    synthetic_examples = games.sparkSession.range(len(OUTCOMES), numPartitions=1)
    train_df = synthetic_examples.selectExpr(
        "int(id) AS label", "0D AS gap"
    ).unionByName(
        examples.filter(f"date < DATE '{cutoff_date}'").select("label", "gap")
    )
    features = array_to_vector(F.array("gap"))
    regression = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4)
    model = regression.fit(train_df.withColumn("features", features))
    scoring_df = examples.filter(f"date >= DATE '{cutoff_date}'").withColumn(
        "features", features
    )
    probability_scale = 1 - len(OUTCOMES) * _MIN_PROBABILITY
    return (
        model.transform(scoring_df)
        .withColumn("chances", vector_to_array("probability"))
        .selectExpr(
            "game_id",
            f"{literal(OUTCOMES)}[label] AS outcome",
            *(
                f"{_MIN_PROBABILITY}D + {probability_scale}D * chances[{label}] AS p_{outcome}"
                for label, outcome in enumerate(OUTCOMES)
            ),
        )
    )


def _build_labelled_examples(games: DataFrame) -> DataFrame:
    """Return each completed game's `label` (index into `OUTCOMES`) and pre-game strength `gap`."""
    # Aggregating to one row per club per day bounds the size of each window partition.
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    history_window = f"OVER (PARTITION BY club_id ORDER BY date {window_frame})"
    strength_expr = f"coalesce(sum(margin) {history_window} / (sum(games) {history_window} + {PRIOR_GAMES}), 0)"
    strengths = (
        club_results(games)
        .groupBy("club_id", "date")
        .agg(*exprs(games="count(*)", margin="sum(goals_for - goals_against)"))
        .selectExpr("club_id", "date", strength_expr)
    )
    examples = filter_completed_games(games)
    for side in ("home", "away"):
        side_strengths = strengths.toDF(f"{side}_club_id", "date", f"{side}_strength")
        examples = join_lookup(examples, side_strengths, [f"{side}_club_id", "date"])
    return examples.selectExpr(
        "game_id",
        "date",
        "1 - int(signum(home_club_goals - away_club_goals)) AS label",
        "home_strength - away_strength AS gap",
    )
