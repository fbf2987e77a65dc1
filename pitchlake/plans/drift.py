"""Schema drift reports for tables with columns that their entity does not declare."""

from pyspark.sql import DataFrame

from pitchlake.entities import Entity
from pitchlake.functions.expressions import exprs, literal, quoted, stack
from pitchlake.operators.rows import create_literal_df, union_all


def compute_column_stats(tables: dict[Entity, DataFrame]) -> DataFrame:
    """Return each column's non-null and distinct value counts, and whether it is declared."""
    spark = next(iter(tables.values())).sparkSession
    metadata = [
        (e.name, c, c in e.columns) for e, df in tables.items() for c in df.columns
    ]
    columns = create_literal_df(
        spark, metadata, "entity string, column_name string, declared boolean"
    )
    unpivoted = union_all(_unpivot_columns(entity, df) for entity, df in tables.items())
    counts = unpivoted.groupBy("entity", "column_name").agg(
        *exprs(
            filled_values="count(column_value)",
            distinct_values="count(DISTINCT column_value)",
        )
    )
    return columns.join(counts, ["entity", "column_name"], "left").fillna(0)


def extract_undeclared_values(entity: Entity, df: DataFrame) -> DataFrame:
    """Unpivot non-null undeclared values, keyed by the first column. Rows with none appear once."""
    undeclared = [name for name in df.columns if name not in entity.columns]
    values = ", ".join(f"string({quoted(name)})" for name in undeclared)
    value_map = f"map_from_arrays({literal(undeclared)}::array<string>, array({values})::array<string>)"
    non_null_map = f"map_filter({value_map}, (name, value) -> value IS NOT NULL)"
    return df.selectExpr(
        f"{literal(entity.name)} AS entity",
        f"string({quoted(df.columns[0])}) AS row_key",
        f"explode_outer({non_null_map}) AS (column_name, column_value)",
    )


def _unpivot_columns(entity: Entity, df: DataFrame) -> DataFrame:
    row_exprs = [
        f"{literal(entity.name)}, {literal(c)}, string({quoted(c)})" for c in df.columns
    ]
    return df.select(stack(row_exprs, "entity, column_name, column_value"))
