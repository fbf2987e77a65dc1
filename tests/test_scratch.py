"""Tests for the storage location and cleanup of intermediate results."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from pitchlake.concurrency import run_concurrently
from pitchlake.operators.communities import detect_communities
from pitchlake.scratch import (
    checkpoint,
    materialize,
    release,
    shared_folder,
    tidying_up,
)


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_cluster_requires_checkpoint_dir():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs:///scratch")) == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))


def test_cleanup_removes_only_data_materialized_in_scope(spark, lake):
    existing_file = get_first_input_file(materialize(spark.range(3)))
    with tidying_up(spark):
        materialized_df = materialize(spark.range(5))
        scoped_file = get_first_input_file(materialized_df)
        lake.analytics("kept").replace(materialized_df)
    assert existing_file.exists() and not scoped_file.exists()
    assert lake.analytics("kept").read().count() == 5


def test_cleanup_covers_own_worker_threads_but_not_other_jobs(spark):
    def create_scratch_file():
        return get_first_input_file(materialize(spark.range(3)))

    with ThreadPoolExecutor(1) as other_job:
        other_job.submit(create_scratch_file).result()
        with tidying_up(spark):
            (own_file,), other_file = (
                run_concurrently(spark, [create_scratch_file]),
                other_job.submit(create_scratch_file).result(),
            )
    assert other_file.exists() and not own_file.exists()


def test_cleanup_removes_checkpoints(spark):
    def list_checkpoints():
        return set(Path(urlparse(shared_folder(spark)).path).rglob("rdd-*"))

    existing_checkpoints = list_checkpoints()
    with tidying_up(spark):
        assert (
            checkpoint(spark.range(3)).count() == 3
            and list_checkpoints() > existing_checkpoints
        )
    assert list_checkpoints() == existing_checkpoints


def test_release_deletes_only_directly_materialized_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(spark.range(3))
    release(external_df, materialized_df.filter("id > 0"), None)
    assert (
        get_first_input_file(external_df).exists()
        and get_first_input_file(materialized_df).exists()
    )
    release(materialized_df)
    assert not get_first_input_file(materialized_df).exists()


def test_iterative_algorithm_cleans_up_intermediate_results(spark, steps):
    ring_df = spark.range(12).selectExpr(
        "id AS source", "(id + 1) % 12 AS target", "1 AS weight"
    )
    result_dir = get_first_input_file(detect_communities(ring_df)).parent
    assert set(steps.glob("*")) == {result_dir}
