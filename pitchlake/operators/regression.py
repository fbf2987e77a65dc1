"""Ridge regression with out-of-fold predictions to avoid label leakage.

Rows are hashed into folds, and each fold is scored by a model trained on the other folds. Sums of
cross products are sufficient statistics for a linear model, so one aggregation fits all the models.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from pitchlake.functions.expressions import exprs, quoted
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.rows import create_literal_df
from pitchlake.scratch import materialize

NUM_FOLDS = 5

# The ridge penalty, as a number of pseudo-observations in which a feature has no effect.
_RIDGE_PENALTY = 2.0
_MIN_VARIANCE = 1e-9


class _LinearModel(NamedTuple):
    """One weight per term, and the range of the training labels."""

    weights: list[float]
    lowest: float
    highest: float


def predict_out_of_fold(
    df: DataFrame, label: str, features: Sequence[str], fold_by: str
) -> DataFrame:
    """Add an out-of-fold `estimate` of the label, clipped to the range of the training labels.

    `label` and `features` are SQL expressions. Rows with a null label are scored but excluded from
    training, null features are treated as 0, and rows with equal `fold_by` share a fold.
    """
    terms = ["1D", *(f"coalesce(double({feature}), 0)" for feature in features)]
    model_inputs = exprs(
        _fold=f"pmod(xxhash64({quoted(fold_by)}), {NUM_FOLDS})",
        _terms=f"array({', '.join(terms)})",
        _label=f"double({label})",
    )
    examples = materialize(df.select("*", *model_inputs))
    stats = _compute_cross_products(examples, len(terms))
    models = create_literal_df(
        df.sparkSession,
        [
            (k, *_fit([s for s in stats if s.fold != k], len(terms)))
            for k in range(NUM_FOLDS)
        ],
        "_fold bigint, _weights array<double>, _lowest double, _highest double",
    )
    prediction_sql = " + ".join(
        f"_terms[{i}] * _weights[{i}]" for i in range(len(terms))
    )
    return join_lookup(examples, models, ["_fold"]).select(
        *df.columns,
        *exprs(estimate=f"least(greatest({prediction_sql}, _lowest), _highest)"),
    )


def _compute_cross_products(examples: DataFrame, num_terms: int) -> list[Row]:
    """Return one row per fold and term, with its summed products with every term and the label."""
    factors = [*(f"_terms[{i}]" for i in range(num_terms)), "_label"]
    products = ", ".join(f"sum(term * {factor})" for factor in factors)
    stats = (
        examples.filter("_label IS NOT NULL")
        .selectExpr(
            "_fold AS fold", "_terms", "_label", "posexplode(_terms) AS (term_no, term)"
        )
        .groupBy("fold", "term_no")
        .agg(
            *exprs(
                products=f"array({products})",
                lowest="min(_label)",
                highest="max(_label)",
            )
        )
    )
    return sorted(stats.collect())


def _fit(stats: list[Row], num_terms: int) -> _LinearModel:
    """Solve the ridge normal equations built from the training folds' cross products."""
    if not stats:
        return _LinearModel([0.0] * num_terms, 0.0, 0.0)
    totals = np.zeros((num_terms, num_terms + 1))
    for row in stats:
        totals[row.term_no] += row.products
    gram, moments = totals[:, :-1], totals[:, -1]
    row_count = gram[0, 0]
    variances = np.diag(gram) / row_count - (gram[0] / row_count) ** 2
    # Scale penalties by feature variance (1 for constant features). The intercept is not penalized.
    penalties = _RIDGE_PENALTY * np.where(variances > _MIN_VARIANCE, variances, 1.0)
    penalties[0] = 0.0
    weights = np.linalg.lstsq(gram + np.diag(penalties), moments)[0]
    return _LinearModel(
        weights.tolist(), min(s.lowest for s in stats), max(s.highest for s in stats)
    )
