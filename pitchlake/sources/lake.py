"""Directory layout of the data lake."""

from functools import partial

from pyspark.sql import SparkSession

from pitchlake.entities import Entity
from pitchlake.scratch import new_scratch_path
from pitchlake.sources import files
from pitchlake.sources.catalog import create_or_replace_view
from pitchlake.sources.rejects import RejectFolder
from pitchlake.sources.tables import Table

RAW = "raw"
STAGE = "stage"
ANALYTICS = "analytics"
LAYERS = (RAW, STAGE, ANALYTICS)
BY_SEASON = "stage_by_season"
ERRORS = "errors"
OLD_ERRORS = "old_errors"
STATE = "state"

_CATALOG = "catalog"


class Lake:
    """Access to all job outputs under a single root directory.

        raw/<entity>_raw         source records, typed but not cleaned
        stage/<entity>_stage     cleaned tables
        stage_by_season/<name>   cleaned tables partitioned by season
        analytics/<name>         tables for dashboards
        errors/<entity>/<kind>   rejected rows, as CSV
        old_errors/...           archived rejects from previous runs
        state/<name>             state of incremental and streaming jobs

    The root defaults to a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "lake")).rstrip("/")
        self._tables: dict[str, Table] = {}

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join((self.root, *parts))

    def table(self, area: str, name: str) -> Table:
        """Return the named table in a layer or other area. The table need not exist yet."""
        path = self.path(area, name)
        table = Table(self.spark, path, on_write=partial(self._update_view, area, name))
        return self._tables.setdefault(path, table)

    def published(self, area: str) -> dict[str, Table]:
        """Return the existing tables in an area, keyed by name."""
        names = files.list_names(self.spark, self.path(area))
        return {
            name: table for name in names if (table := self.table(area, name)).exists()
        }

    def raw(self, entity: Entity) -> Table:
        """Return an entity's raw table."""
        return self.table(RAW, f"{entity.name}_raw")

    def stage(self, entity: Entity) -> Table:
        """Return an entity's stage table."""
        return self.table(STAGE, f"{entity.name}_stage")

    def analytics(self, name: str) -> Table:
        """Return the named analytics table."""
        return self.table(ANALYTICS, name)

    def state(self, name: str) -> Table:
        """Return a table that persists a job's state between runs."""
        return self.table(STATE, name)

    def errors(self, dataset: str, error_type: str, schema: str) -> RejectFolder:
        """Return the reject folder for a dataset (usually an entity) and error type."""
        path, archive = (
            self.path(area, dataset, error_type) for area in (ERRORS, OLD_ERRORS)
        )
        return RejectFolder(self.spark, path, archive, schema)

    def rejects(self, entity: Entity, error_type: str) -> RejectFolder:
        """Return a reject folder that stores complete raw rows so they can be replayed."""
        return self.errors(entity.name, error_type, entity.schema)

    def register(self, prefix: str = "") -> list[str]:
        """Give the tables of all layers catalog names, such as `analytics.clubs_stats`.

        The lake remembers this, and from then on every write updates its table's view. `prefix`
        goes in front of the database names. Returns the names of the tables that exist so far.
        """
        registrations = files.list_names(self.spark, self.path(_CATALOG))
        files.write_text(
            self.spark, self.path(_CATALOG, f"{len(registrations):08d}"), prefix
        )
        tables = [(layer, name) for layer in LAYERS for name in self.published(layer)]
        for layer, name in tables:
            self._update_view(layer, name)
        return [f"{prefix}{layer}.{name}" for layer, name in tables]

    def superseded(self) -> list[str]:
        """List the superseded table and reject directories that a retention job may expire."""
        tables = [
            t
            for area in (*LAYERS, BY_SEASON, STATE)
            for t in self.published(area).values()
        ]
        archive_dirs = [self.path(OLD_ERRORS)]
        for _ in ("subject", "kind", "run"):
            archive_dirs = [
                f"{parent}/{name}"
                for parent in archive_dirs
                for name in files.list_names(self.spark, parent)
            ]
        replaced_dirs = [
            folder for folder in archive_dirs if folder.endswith("-replaced")
        ]
        return [
            folder for table in tables for folder in table.superseded()
        ] + replaced_dirs

    def _update_view(self, area: str, name: str) -> None:
        registrations = filter(
            str.isdigit, files.list_names(self.spark, self.path(_CATALOG))
        )
        if area in LAYERS and (latest := max(registrations, default=None)):
            prefix = files.read_text(self.spark, self.path(_CATALOG, latest))
            create_or_replace_view(self.table(area, name), prefix + area, name)
