"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession

from pitchlake.functions.expressions import exprs
from pitchlake.sources import files

# Directories created by this module, tracked per `tidying_up` scope and per materialized DataFrame.
# Only these directories are ever deleted.
_owned_folders: ContextVar[list[str]] = ContextVar("own_copies")
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/pitchlake/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read the result back, so that it is computed only once.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the planner accurate
    size statistics, so that a join broadcasts it exactly when it is small.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.parquet(folder, mode="errorifexists")
    _owned_folders.get([]).append(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _folder_by_df[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame | None) -> None:
    """Delete the files backing `materialize` results that later iterations no longer need.

    Other DataFrames are ignored, including those derived from a materialized result.
    """
    for df in filter(None, dfs):
        if folder := _folder_by_df.pop(df, None):
            _delete_folder(df.sparkSession, folder)


def materialize_with_metrics(
    rows: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *exprs(**metric_exprs)))
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and collect the row count in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, rows="count(*)")
    return materialized_df, metrics["rows"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, preserving partitioning and the order within each partition."""
    sc = rows.sparkSession.sparkContext
    folder = shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    checkpointed_df = rows.checkpoint()
    _owned_folders.get([]).append(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data that was materialized or checkpointed inside the block.

    A job's result may still depend on that data, so write it out inside the block.
    """
    scratch_folders: list[str] = []
    token = _owned_folders.set(scratch_folders)
    try:
        yield
    finally:
        _owned_folders.reset(token)
        for folder in scratch_folders:
            _delete_folder(spark, folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    fs, path = files.resolve_hadoop_path(spark, folder)
    fs.delete(path, True)
