"""Validation of CSV deliveries before they are loaded or merged."""

from pyspark.sql import DataFrame

from pitchlake.entities import Entity
from pitchlake.functions.expressions import exprs, literal, quoted, stack
from pitchlake.plans.incremental import get_latest_changes
from pitchlake.sources.csv_headers import FILE_KEY, detect_file_layouts


def audit_headers(records: DataFrame) -> DataFrame:
    """Return each delivered file's header status and its missing and unexpected columns."""

    def column_diff_sql(left: str, right: str) -> str:
        names = f"array_join(array_sort(array_except({left}, {right})), ',')"
        return f"if(status IN ('no_header', 'bad_header'), NULL, {names})"

    differences = exprs(
        missing_columns=column_diff_sql("declared", "names"),
        unexpected_columns=column_diff_sql("names", "declared"),
    )
    return detect_file_layouts(records).select(
        *FILE_KEY, "data_records", "status", *differences
    )


def find_overwritten_values(
    target: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    """Return one row per target value that the latest change for its key would overwrite.

    The old and new values are both cast to string.
    """
    stack_exprs = [
        f"{literal(name)}, string(old.{quoted(name)}), string(new.{quoted(name)})"
        for name in entity.staged_columns
        if name not in entity.key
    ]
    key = list(entity.key)
    return (
        target.alias("old")
        .join(get_latest_changes(changes, key).alias("new"), key)
        .select(
            *key,
            "new.delivered_on",
            stack(stack_exprs, "column_name, old_value, new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
