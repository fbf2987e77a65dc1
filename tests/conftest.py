import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitchlake import scratch
from pitchlake.session import STARTUP_SETTINGS
from pitchlake.sources.lake import Lake
from tests import samples
from tests.support import small_groups_treated_as_hot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data():
    return sample_data("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return sample_data("sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory):
    return samples.write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return samples.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def steps(tmp_path, monkeypatch):
    """Return this test's directory for intermediate tables, isolated from other Spark sessions."""
    monkeypatch.setattr(scratch, "shared_folder", lambda spark: str(tmp_path))
    return tmp_path / "pitchlake"


@pytest.fixture
def small_groups_are_hot(spark):
    with small_groups_treated_as_hot(spark):
        yield
