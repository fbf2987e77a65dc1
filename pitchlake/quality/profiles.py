"""Profiling metrics for raw tables, used to design cleaning rules and monitor their effect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from pitchlake.entities import Entity
from pitchlake.functions.expressions import exprs, literal, quoted, stack
from pitchlake.functions.ratios import ratio
from pitchlake.operators.cleaning import (
    is_incomplete_sql,
    is_missing_sql,
    deduplicate_complete_rows,
)
from pitchlake.operators.rows import create_literal_df, union_all

# This many counters keep the sketch's count error per id below 0.1% of the total count.
_SKETCH_COUNTERS = 4096


def count_rejects(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count each entity's rows that are staged, rejected for null keys or dropped as duplicates."""
    counts = union_all(
        _count_entity_rejects(df, entity) for entity, df in raw_tables.items()
    )
    return counts.select(
        "entity",
        "raw_rows",
        "null_key_rows",
        *exprs(duplicate_rows="raw_rows - null_key_rows - stage_rows"),
        "stage_rows",
        *exprs(reject_rate=ratio("raw_rows - stage_rows", "raw_rows")),
    )


def _count_entity_rejects(df: DataFrame, entity: Entity) -> DataFrame:
    groups = df.groupBy(
        *entity.key, *exprs(_incomplete=is_incomplete_sql(entity))
    ).count()
    stage_rows_per_group = "1" if entity.key else "count"
    return groups.selectExpr(
        f"{literal(entity.name)} AS entity",
        "coalesce(sum(count), 0) AS raw_rows",
        "coalesce(sum(if(_incomplete, count, 0)), 0) AS null_key_rows",
        f"coalesce(sum(if(_incomplete, 0, {stage_rows_per_group})), 0) AS stage_rows",
    )


def profile_columns(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute the row, null and exact distinct counts of each raw column.

    String columns also get a blank count and a maximum length. Each table is scanned once, and
    value counts are partially aggregated before the shuffle.
    """
    columns = [(entity, name) for entity in raw_tables for name in entity.columns]
    unpivoted = union_all(
        _unpivot_columns(
            df, {name: i for i, (owner, name) in enumerate(columns) if owner is entity}
        )
        for entity, df in raw_tables.items()
    )
    column_stats = (
        unpivoted.groupBy("column_no", "number", "text")
        .count()
        .groupBy("column_no")
        .agg(
            *exprs(
                row_count="sum(count)",
                null_count="sum(if(number IS NULL AND text IS NULL, count, 0))",
                distinct_count="count(number) + count(text)",
                blank_count="sum(if(trim(text) = '', count, 0))",
                max_length="bigint(max(length(text)))",
            )
        )
    )
    column_metadata = create_literal_df(
        unpivoted.sparkSession,
        [
            (i, e.name, name, e.columns[name] == "string")
            for i, (e, name) in enumerate(columns)
        ],
        "column_no int, entity string, column_name string, is_text boolean",
    )
    return column_metadata.join(column_stats, "column_no", "left").select(
        "entity",
        "column_name",
        *exprs(
            row_count="coalesce(row_count, 0)",
            null_count="coalesce(null_count, 0)",
            distinct_count="coalesce(distinct_count, 0)",
            blank_count="if(is_text, coalesce(blank_count, 0), NULL)",
            max_length="if(is_text, max_length, NULL)",
        ),
    )


def _unpivot_columns(df: DataFrame, column_indices: Mapping[str, int]) -> DataFrame:
    """Unpivot to one row per cell, with the value in either `number` or `text`.

    Bigints and dates use `number`, because integers aggregate faster than strings.
    """

    def encode_value_sql(column: str, dtype: str) -> str:
        if dtype == "bigint":
            return f"{column}, string(NULL)"
        if dtype == "date":
            return f"bigint(unix_date({column})), string(NULL)"
        if dtype == "double":
            # Add 0 to normalise -0.0 to 0.0, so both count as the same value.
            return f"bigint(NULL), string({column} + 0)"
        return f"bigint(NULL), string({column})"

    stack_exprs = [
        f"{column_indices[c]}, {encode_value_sql(quoted(c), dtype)}"
        for c, dtype in df.dtypes
    ]
    return df.select(stack(stack_exprs, "column_no, number, text"))


def count_default_fills(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count the staged rows filled with each column's default and those that already equal it."""
    counts = union_all(
        _count_entity_default_fills(df, e) for e, df in raw_tables.items() if e.defaults
    )
    return counts.withColumn("filled_share", ratio("filled_rows", "stage_rows"))


def _count_entity_default_fills(df: DataFrame, entity: Entity) -> DataFrame:
    count_exprs = [
        f"{literal(name)}, count(*), count_if({is_missing_sql(entity, name)}), "
        f"count_if({quoted(name)} = {literal(default)})"
        for name, default in entity.defaults.items()
    ]
    return deduplicate_complete_rows(df, entity).select(
        *exprs(entity=literal(entity.name)),
        stack(count_exprs, "column_name, stage_rows, filled_rows, lookalike_rows"),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.015
) -> DataFrame:
    """Find ids whose estimated share of a column's non-null values is at least `min_share`.

    A single scan builds a fixed-size frequent-items sketch per column, avoiding a shuffle by id.
    """
    top_k = int(1 / min_share) + 1
    sketch_exprs = [
        f"{literal(name)}, count({quoted(name)}), "
        f"approx_top_k({quoted(name)}, {top_k}, {_SKETCH_COUNTERS})"
        for name in columns
    ]
    return (
        df.select(stack(sketch_exprs, "column_name, filled_rows, top"))
        .selectExpr("column_name", "inline(top) AS (id, estimated_rows)", "filled_rows")
        .filter(
            f"id IS NOT NULL AND estimated_rows >= {literal(min_share)} * filled_rows"
        )
    )
