"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pitchlake.functions.expressions import exprs, quoted
from pitchlake.operators.ordered import OrderedGroups


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the `count` and linearly interpolated quantiles of each group's non-null values.

    Spark's `percentile` holds all distinct values of a group in memory. This instead maps each
    distinct value to its sorted positions with a cumulative count, then selects the required ones.
    """
    counts = (
        df.filter(f"{quoted(value_col)} IS NOT NULL")
        .groupBy(*keys, *exprs(_value=quoted(value_col)))
        .agg(*exprs(_times="count(*)"))
    )
    ranked = (
        OrderedGroups.of(counts, keys, ["_value"])
        .running_sum(_end="_times")
        .sum(_all="_times")
    )

    def value_at(position: str) -> str:
        return f"double(min(if(_end > {position}, _value, NULL)))"

    def build_quantile_sql(quantile: float) -> str:
        position = f"{quantile}D * (_all - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * (max({position}) % 1)"

    quantile_exprs = {
        name: build_quantile_sql(quantile) for name, quantile in quantiles.items()
    }
    return ranked.rows.groupBy(*keys).agg(*exprs(count="max(_all)", **quantile_exprs))
