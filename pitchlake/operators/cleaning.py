"""Raw-to-stage cleaning steps, driven by the entity definitions."""

from pyspark.sql import DataFrame

from pitchlake.entities import Entity
from pitchlake.functions.expressions import exprs, quoted
from pitchlake.functions.typed_text import convert_sql
from pitchlake.operators.dedupe import deduplicate_by_key


def conform_to_schema(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast columns to their declared types and drop rows with type mismatches (see `unfit_rows`).

    Declared columns come first, followed by any extra columns sorted by name. A column that the
    entity marks as dropped is null if it is absent or its value cannot be cast.
    """
    if df.dtypes == list(entity.columns.items()):
        return df
    valid_rows = df.filter(f"NOT ({_has_type_mismatch_sql(df, entity) or 'false'})")
    extra_cols = sorted(
        name for name in df.columns if name.lower() not in entity.columns
    )
    return valid_rows.select(
        *exprs(**_column_conversions_sql(df, entity)), *map(quoted, extra_cols)
    )


def unfit_rows(df: DataFrame, entity: Entity) -> DataFrame | None:
    """Return rows with a type mismatch in a staged column, or None if no mismatch is possible."""
    has_mismatch = _has_type_mismatch_sql(df, entity)
    return df.filter(has_mismatch) if has_mismatch else None


def _column_conversions_sql(df: DataFrame, entity: Entity) -> dict[str, str]:
    raw_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing := [name for name in entity.staged_columns if name not in raw_types]:
        raise ValueError(f"the raw {entity.name} rows lack the columns {missing}")
    return {
        name: (
            convert_sql(quoted(name), raw_types[name], dtype)
            if name in raw_types
            else f"{dtype}(NULL)"
        )
        for name, dtype in entity.columns.items()
    }


def _has_type_mismatch_sql(df: DataFrame, entity: Entity) -> str:
    casts = _column_conversions_sql(df, entity)
    cast_cols = [name for name in entity.staged_columns if casts[name] != quoted(name)]
    return " OR ".join(
        f"{quoted(c)} IS NOT NULL AND {casts[c]} IS NULL" for c in cast_cols
    )


def is_missing_sql(entity: Entity, column: str) -> str:
    """Return a SQL predicate that is true when the column is null or NaN."""
    name = quoted(column)
    if entity.columns[column] in ("float", "double"):
        return f"({name} IS NULL OR isnan({name}))"
    return f"{name} IS NULL"


def is_incomplete_sql(entity: Entity) -> str:
    """Return a SQL predicate that is true when any required value is missing.

    Unlike `dropna`, it can be pushed down to the scan.
    """
    return (
        "("
        + (" OR ".join(is_missing_sql(entity, c) for c in entity.required) or "false")
        + ")"
    )


def filter_incomplete_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that are missing a required value."""
    return raw.filter(is_incomplete_sql(entity))


def filter_complete_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that have all required values."""
    return raw.filter(f"NOT {is_incomplete_sql(entity)}")


def deduplicate_complete_rows(
    raw: DataFrame, entity: Entity, up_to: str | None = None
) -> DataFrame:
    """Deduplicate complete rows by key, returning raw values for the columns through `up_to`.

    Rows are compared left to right, so later columns cannot affect the earlier values of the
    retained row. They are pruned from the scan and shuffle, an optimisation Spark cannot infer.
    Undeclared columns come last; if there are any and `up_to` is unset, all columns are compared.
    """
    complete = filter_complete_rows(raw, entity)
    if up_to or set(raw.columns) <= set(entity.columns):
        complete = complete.selectExpr(*map(quoted, entity.columns_up_to(up_to)))
    return deduplicate_by_key(complete, entity.key) if entity.key else complete


def fill_defaults(df: DataFrame, entity: Entity) -> DataFrame:
    """Replace nulls with the entity's default values."""
    defaults = {
        name: value for name, value in entity.defaults.items() if name in df.columns
    }
    return df.fillna(defaults) if defaults else df


def apply_fixes(df: DataFrame, entity: Entity) -> DataFrame:
    """Apply the entity's per-column cleanup and conversion functions."""
    fixed_cols = {
        name: fix(name) for name, fix in entity.fixes.items() if name in df.columns
    }
    return df.withColumns(fixed_cols) if fixed_cols else df


def drop_unused_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Drop the columns that are not staged."""
    return df.drop(*entity.dropped)


def apply_stage_transforms(df: DataFrame, entity: Entity) -> DataFrame:
    """Drop unused columns, fill defaults and apply fixes to rows selected for the stage table."""
    return apply_fixes(fill_defaults(drop_unused_columns(df, entity), entity), entity)


def clean(raw: DataFrame, entity: Entity, up_to: str | None = None) -> DataFrame:
    """Return the entity's stage rows, limited to columns up to and including `up_to` if given."""
    return apply_stage_transforms(deduplicate_complete_rows(raw, entity, up_to), entity)
