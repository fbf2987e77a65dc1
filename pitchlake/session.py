"""Spark session setup for the CLI. Library functions work with any session passed to them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A refresh exceeds the default codegen cache size of 100 classes; raise it to avoid recompilation.
STARTUP_SETTINGS = {"spark.sql.codegen.cache.maxEntries": "2000"}


def get_session() -> SparkSession:
    """Get or create a session, defaulting to UTC unless a time zone is already configured."""
    spark = (
        SparkSession.builder.appName("pitchlake")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    apply_default_settings(spark, {"spark.sql.session.timeZone": "UTC"})
    return spark


def apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting that is not already explicitly set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def preferring(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set defaults with `apply_default_settings`, reverting them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
