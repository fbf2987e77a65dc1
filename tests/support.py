"""Helpers for building rows and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext

from pitchlake.definitions import build_definition_query
from pitchlake.operators.rows import create_literal_df


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def small_groups_treated_as_hot(spark):
    """Lower the size thresholds so that small inputs exercise the skew-handling code paths."""
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with pytest.MonkeyPatch.context() as patch, settings(spark, no_coalesce_conf):
        patch.setattr("pitchlake.operators.dedupe.MIN_HOT_ROWS", 2)
        patch.setattr("pitchlake.operators.ordered.MIN_HOT_ROWS", 2)
        patch.setattr("pitchlake.operators.rows.ROWS_PER_TASK", 2)
        patch.setattr("pitchlake.operators.cooccurrence.MAX_DIRECT_SIZE", 4)
        patch.setattr("pitchlake.operators.cooccurrence.TILE_SIZE", 3)
        yield


def create_raw_df(spark, entity, *rows):
    """Create a raw DataFrame from tuples, padding missing trailing columns with nulls."""
    padded = [(*row, *[None] * (len(entity.columns) - len(row))) for row in rows]
    return create_literal_df(spark, padded, entity.schema)


def collect_rows(df):
    """Collect a DataFrame as tuples, converting timestamps to naive UTC datetimes."""

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [tuple(map(to_naive_utc, row)) for row in df.collect()]


def query_duckdb(data_dir, query):
    """Return the DuckDB relation for a query over the tables in an input folder."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        source = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{source}'")
    return connection.sql(query)


def get_reference_rows(data_dir, name, columns="*"):
    """Run a reference SQL definition against an input folder and return its rows."""
    return query_duckdb(
        data_dir, f"SELECT {columns} FROM ({build_definition_query(name)})"
    ).fetchall()


def _sort_rows(rows):
    def sort_key(value):
        rounded = float(f"{value:.9g}") if isinstance(value, float) else value
        return (value is None, 0 if value is None else rounded)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(value, wanted):
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = _sort_rows(collect_rows(df))
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:9]}"
    for row, wanted in zip(actual, expected, strict=True):
        assert len(row) == len(wanted) and all(
            map(_values_match, row, wanted)
        ), f"{row} is not {wanted}"


def assert_matches_reference(df, data_dir, name):
    """Assert that the DataFrame's columns and rows match a reference SQL definition."""
    reference = query_duckdb(data_dir, build_definition_query(name))
    assert df.columns == list(reference.columns)
    assert_rows_equal(df, reference.fetchall())


def get_physical_plan(df):
    """Return the physical plan as text. After `collect`, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_join_output_rows(df):
    """Sum the output rows of all joins. The DataFrame must have been collected with AQE off."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if "Join" in node.nodeName():
            row_count += node.metrics().apply("numOutputRows").value()
    return row_count


def edit_distance(left, right):
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def inject_task_failures(df):
    """Return the same rows, but fail each task's first attempt after it emits its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is lost")

    return df.repartition(3).mapInArrow(fail_once, df.schema)
