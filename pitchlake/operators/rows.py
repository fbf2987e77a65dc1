"""Helpers for creating, unioning and coalescing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ROWS_PER_TASK = 200_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def coalesce_for_workload(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to at most the number of partitions needed to process `row_count` rows.

    Iterative algorithms use this to avoid nearly empty tasks and shuffles in every iteration.
    """
    return df.coalesce(1 + row_count // ROWS_PER_TASK)
