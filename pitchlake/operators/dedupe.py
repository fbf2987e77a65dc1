"""Deterministic deduplication by key, with tracking of the dropped duplicates."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import column_list, quoted
from pitchlake.operators.joins import join_lookup
from pitchlake.scratch import materialize_with_metrics

# A key with more rows than this is treated as hot and spread across tasks.
MIN_HOT_ROWS = 20_000


def dedupe_order_sql(columns: Sequence[str], key: Sequence[str]) -> str:
    """Return the SQL sort order for rows that share a key: left to right, nulls last."""
    sort_cols = [name for name in columns if name not in key] or key
    return ", ".join(f"{quoted(name)} NULLS LAST" for name in sort_cols)


def keep_first(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key in the given SQL sort order.

    Spark also applies the limit before the shuffle, so each task emits at most one row per key.
    """
    return _with_row_number(df, key, order_by).filter("_place = 1").drop("_place")


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key, sorting ascending by columns left to right with nulls last."""
    return keep_first(df, key, dedupe_order_sql(df.columns, key))


def sort_key_struct(columns: Sequence[str]) -> Column:
    """Build a struct that sorts in `deduplicate_by_key` order, for use with `min` in streams."""
    fields = (
        f"{quoted(c)} IS NULL AS {quoted('_no_' + c)}, {quoted(c)}" for c in columns
    )
    return F.expr(f"struct({', '.join(fields)})")


@dataclass(frozen=True)
class DuplicateCandidates:
    """Rows with a duplicate key, plus rare false positives from hash collisions."""

    rows: DataFrame
    key: Sequence[str]
    has_hot_keys: bool

    @classmethod
    def among(cls, df: DataFrame, key: Sequence[str], also: str = "false") -> Self:
        """Find duplicate keys by shuffling only their hashes.

        The hashes are materialized so Spark knows when it can broadcast them instead of shuffling
        `df`. Rows matching the predicate `also` are included in the same scan, regardless of key.
        """
        key_hash = F.expr(f"xxhash64({column_list(key)})").alias("_key_hash")
        duplicate_hashes, metrics = materialize_with_metrics(
            df.filter(f"NOT {also}").groupBy(key_hash).count().filter("count > 1"),
            hot_keys=f"count_if(count > {MIN_HOT_ROWS})",
        )
        duplicate_hashes = duplicate_hashes.withColumnRenamed("count", "_rivals")
        flagged = join_lookup(
            df.select("*", key_hash), duplicate_hashes, ["_key_hash"], "left"
        )
        candidates = flagged.filter(f"_rivals IS NOT NULL OR {also}").drop(
            *duplicate_hashes.columns
        )
        return cls(candidates, key, has_hot_keys=metrics["hot_keys"] > 0)

    def winners(self) -> DataFrame:
        """Return the rows that `deduplicate_by_key` keeps."""
        return deduplicate_by_key(self.rows, self.key)

    def losers(self) -> DataFrame:
        """Return the rows that `deduplicate_by_key` drops.

        With hot keys, rows are first ranked per key and input partition, and only the top row of
        each is ranked globally. Even a heavily skewed key is therefore never sent to a single task.
        """
        key = self.key
        order_by = dedupe_order_sql(self.rows.columns, self.key)
        if not self.has_hot_keys:
            return (
                _with_row_number(self.rows, key, order_by)
                .filter("_place > 1")
                .drop("_place")
            )
        salted = self.rows.withColumn("_heat", F.spark_partition_id())
        locally_ranked = _with_row_number(salted, [*key, "_heat"], order_by)
        flagged = locally_ranked.withColumn(
            "_lost_heat", F.expr("if(_place > 1, _heat, NULL)")
        )
        return (
            _with_row_number(flagged, [*key, "_lost_heat"], order_by)
            .filter("_lost_heat IS NOT NULL OR _place > 1")
            .drop("_heat", "_lost_heat", "_place")
        )


def _with_row_number(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {column_list(key)} ORDER BY {order_by})"
    )
    return df.withColumn("_place", row_number)
