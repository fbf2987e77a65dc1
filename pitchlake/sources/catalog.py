"""Spark catalog views that let dashboards query tables without this library."""

from itertools import groupby

from pitchlake.functions.expressions import column_list, quoted
from pitchlake.sources.tables import DELETED_COLUMN, Table


def create_or_replace_view(table: Table, database: str, name: str) -> None:
    """Create or replace a view of the table's current snapshot. No rows are read or rewritten."""
    view = f"{quoted(database)}.{quoted(name)}"
    table.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    table.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {_current_rows_sql(table)}")


def _current_rows_sql(table: Table) -> str:
    """Build SQL that unions the table's folders, with upserts superseding earlier rows by key."""
    columns, queries = table.read().columns, []
    folder_names = [folder.rpartition("/")[2] for folder in table.folders()]
    for _, folder_group in groupby(
        folder_names, key=lambda name: name.split("-")[1] == "append" or name
    ):
        path_glob = f"{table.path}/{{{','.join(folder_group)}}}"
        source, schema = (
            f"parquet.{quoted(path_glob)}",
            table.spark.read.parquet(path_glob).schema,
        )
        if DELETED_COLUMN in schema.names:
            key_cols = map(quoted, schema[DELETED_COLUMN].metadata["key"])
            join_condition = " AND ".join(
                f"old.{column} <=> new.{column}" for column in key_cols
            )
            anti_join = f"({' UNION ALL '.join(queries)}) old LEFT ANTI JOIN {source} new ON {join_condition}"
            queries = queries and [f"SELECT {column_list(columns)} FROM {anti_join}"]
            source += f" WHERE NOT {DELETED_COLUMN}"
        select_exprs = (
            quoted(c) if c in schema.names else f"NULL AS {quoted(c)}" for c in columns
        )
        queries.append(f"SELECT {', '.join(select_exprs)} FROM {source}")
    return " UNION ALL ".join(queries)
