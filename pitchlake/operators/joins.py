"""Equi-join helpers. Spark broadcasts a side only if it is small."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs, quoted


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on identically named columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    AQE splits a skewed key across tasks only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Grouping by the key just before or after
    the join would silently disable this. Adding a constant join key that adjacent operators do not
    share prevents both cases, and filters are still pushed down to both scans.
    """
    join_id = crc32(repr((facts.columns, lookup.columns, how)).encode())
    # A plain literal would be removed by constant folding.
    dummy_key = f"_join_{join_id}"
    constant = F.expr(f"(hash({quoted(on[0])}) & 0) + {join_id}L")
    facts, lookup = (side.withColumn(dummy_key, constant) for side in (facts, lookup))
    keys = [*on, dummy_key]
    joined = (
        join_null_safe(facts, lookup, keys, how)
        if null_safe
        else facts.join(lookup, keys, how)
    )
    return joined.drop(dummy_key)


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform a null-safe left semi join on `key`. `right` should have few rows per key."""
    return join_lookup(left, right.select(*key), key, "left_semi", null_safe=True)


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Perform a null-safe left anti join on `key`."""
    return join_null_safe(left, right.select(*key), key, "left_anti")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: str | Column
) -> DataFrame:
    """Add group-level aggregates to every row.

    Equivalent to `aggregate OVER (PARTITION BY keys)`, without shuffling a whole group to one task.
    """
    return join_lookup(
        df, df.groupBy(*keys).agg(*exprs(**aggregates)), keys, null_safe=True
    )


def explode_join_keys(
    df: DataFrame, first_col: str, second_col: str, output_col: str
) -> DataFrame:
    """Emit each row once per distinct non-null value of two columns, stored in `output_col`.

    Joining on `first_col = key OR second_col = key` requires a nested loop join. An equi-join on
    `output_col = key` gives the same result and allows aggregating before the join.
    """
    explode_sql = f"explode(array({quoted(first_col)}, nullif({quoted(second_col)}, {quoted(first_col)})))"
    return df.withColumn(output_col, F.expr(explode_sql)).filter(
        f"{quoted(output_col)} IS NOT NULL"
    )


def join_on_either_key(
    facts: DataFrame, first_col: str, second_col: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Inner join `facts` to `lookup` on `first_col = key OR second_col = key`."""
    return join_lookup(
        explode_join_keys(facts, first_col, second_col, key), lookup, [key]
    )
