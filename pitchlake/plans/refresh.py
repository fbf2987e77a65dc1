"""Resumable, layer-by-layer refresh of the lake."""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.concurrency import run_concurrently, run_all_to_completion
from pitchlake.entities import ENTITIES, Entity
from pitchlake.operators.rows import create_literal_df, union_all
from pitchlake.plans import load
from pitchlake.plans.analytics import ANALYTICS_TABLES, AnalyticsTable
from pitchlake.plans.stage import publish_stage
from pitchlake.scratch import materialize
from pitchlake.session import preferring
from pitchlake.sources import files
from pitchlake.sources.csv_headers import (
    detect_file_layouts,
    read_in_any_layout,
    read_in_declared_layout,
)
from pitchlake.sources.csv_records import read_records
from pitchlake.sources.lake import ANALYTICS, LAYERS, RAW, STAGE, Lake
from pitchlake.sources.tables import Table

REPORT_SCHEMA = (
    "layer string, table_name string, row_count bigint, text_columns bigint, rejected_rows bigint, "
    "unfit_rows bigint, attempt bigint"
)

# Only the DataSource V2 Parquet reader can push a count down to the footers and avoid a row scan.
_FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}

log = logging.getLogger(__name__)


class RejectCounts(NamedTuple):
    """The number of rows a step rejected, and how many of those had a type mismatch."""

    rejected_rows: int = 0
    unfit_rows: int = 0


@dataclass(frozen=True)
class Step:
    """A job that publishes one table."""

    layer: str
    table_name: str
    table: Table
    run: Callable[[], RejectCounts]
    needs: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The qualified `layer.table_name` that dependent steps list in `needs`."""
        return f"{self.layer}.{self.table_name}"


def raw_steps(lake: Lake, data_dir: str) -> list[Step]:
    """Build the ten load steps for CSV deliveries in the declared layout."""

    def publish(entity: Entity) -> int:
        return load.publish_raw(
            lake, entity, read_in_declared_layout(lake.spark, data_dir, entity)
        )

    return _build_load_steps(lake, publish)


def detecting_raw_steps(lake: Lake, data_dir: str) -> list[Step]:
    """Build the ten load steps that infer column names and types from the deliveries."""

    def publish(entity: Entity) -> int:
        return load.publish_detected(
            lake, entity, read_records(lake.spark, data_dir, entity)
        )

    return _build_load_steps(lake, publish)


def raw_steps_by_header(lake: Lake, data_dir: str) -> list[Step]:
    """Build the ten load steps for files in any layout, eagerly validating all headers first."""
    records = read_in_any_layout(lake.spark, data_dir)
    layouts = materialize(detect_file_layouts(records))
    load.quarantine_unknown_entities(lake, records)
    return _build_load_steps(
        lake, lambda entity: load.publish_by_header(lake, entity, records, layouts)
    )


def _build_load_steps(lake: Lake, publish: Callable[[Entity], int]) -> list[Step]:
    def run(entity: Entity) -> RejectCounts:
        return RejectCounts(publish(entity))

    return [Step(RAW, e.name, lake.raw(e), partial(run, e)) for e in ENTITIES]


def build_stage_steps(
    lake: Lake, read_raw: Callable[[Entity], DataFrame] | None = None
) -> list[Step]:
    """Build the ten stage steps, reading from `read_raw` if given or else the lake's raw tables."""

    def run(entity: Entity) -> RejectCounts:
        raw_df = read_raw(entity) if read_raw else lake.raw(entity).read()
        counts = publish_stage(lake, entity, raw_df)
        return RejectCounts(counts.rejected, counts.unfit)

    return [
        Step(STAGE, e.name, lake.stage(e), partial(run, e), needs=(f"{RAW}.{e.name}",))
        for e in ENTITIES
    ]


def build_analytics_steps(lake: Lake) -> list[Step]:
    """Build the four analytics steps, which read the lake's stage tables."""

    def run(table: AnalyticsTable) -> RejectCounts:
        table.publish(lake)
        return RejectCounts()

    return [
        Step(
            ANALYTICS,
            table.name,
            lake.analytics(table.name),
            partial(run, table),
            needs=tuple(f"{STAGE}.{entity.name}" for entity in table.inputs),
        )
        for table in ANALYTICS_TABLES
    ]


def select_steps(
    steps: Iterable[Step],
    layers: Collection[str] = LAYERS,
    tables: Collection[str] | None = None,
) -> list[Step]:
    """Filter steps by layer and, if `tables` is given, by table name."""
    selected_steps = [
        s for s in steps if s.layer in layers and (not tables or s.table_name in tables)
    ]
    if unknown_tables := sorted(
        set(tables or ()) - {step.table_name for step in selected_steps}
    ):
        raise ValueError(f"the layers {list(layers)} have no tables {unknown_tables}")
    if not selected_steps:
        raise ValueError(f"there is nothing to do in the layers {list(layers)}")
    return selected_steps


class RefreshError(RuntimeError):
    """Raised when steps fail. Their downstream steps are skipped; all others are published."""

    def __init__(
        self, refresh_id: str, failed: dict[str, BaseException], skipped: list[str]
    ):
        super().__init__(
            f"refresh {refresh_id}: failed {sorted(failed)}, skipped {skipped}"
        )
        self.failed = failed
        self.skipped = skipped


class RefreshRun:
    """A single refresh of the lake, which may span several attempts.

    Each finished step writes a completion marker under `refreshes/<refresh_id>`. A later attempt
    with the same ID, from any process, runs only the steps without a marker.
    """

    def __init__(self, lake: Lake, refresh_id: str | None = None):
        self.spark = lake.spark
        self.id = refresh_id or uuid4().hex
        self._folder = lake.path("refreshes", self.id)

    def attempt(self, steps: Sequence[Step]) -> None:
        """Run the pending steps one layer at a time, concurrently within each layer."""
        attempt_number = self._begin_attempt()
        pending_steps = [
            step for step in steps if not files.exists(self.spark, self._record(step))
        ]
        failed: dict[str, BaseException] = {}
        skipped: list[str] = []
        for layer in LAYERS:
            layer_steps = [step for step in pending_steps if step.layer == layer]
            skipped += [
                step.name
                for step in layer_steps
                if {*failed, *skipped} & set(step.needs)
            ]
            runnable_steps = [step for step in layer_steps if step.name not in skipped]
            futures = run_all_to_completion(
                self.spark,
                [partial(self._run, step, attempt_number) for step in runnable_steps],
            )
            for step, future in zip(runnable_steps, futures, strict=True):
                if error := future.exception():
                    log.error("%s failed", step.name, exc_info=error)
                    failed[step.name] = error
        if failed:
            raise RefreshError(self.id, failed, skipped) from next(
                iter(failed.values())
            )

    def report(self, steps: Sequence[Step]) -> DataFrame:
        """Return one row per finished step with its stored table size, reject counts and attempt."""
        with preferring(self.spark, _FOOTER_COUNT_SETTINGS):
            table_dfs = run_concurrently(
                self.spark, [step.table.read for step in steps]
            )
            count_dfs = (
                df.select(F.lit(step.name).alias("step"), F.count("*").alias("rows"))
                for step, df in zip(steps, table_dfs, strict=True)
            )
            row_counts = dict(union_all(count_dfs).collect())
        report_rows = []
        for step, df in zip(steps, table_dfs, strict=True):
            marker = json.loads(files.read_text(self.spark, self._record(step)))
            # A footer-based count returns null for an empty table.
            table_stats = row_counts[step.name] or 0, sum(
                dtype == "string" for _, dtype in df.dtypes
            )
            run_stats = (
                marker["rejected_rows"],
                marker.get("unfit_rows", 0),
                marker["attempt"],
            )
            report_rows.append((step.layer, step.table_name, *table_stats, *run_stats))
        return create_literal_df(self.spark, report_rows, REPORT_SCHEMA)

    def _begin_attempt(self) -> int:
        attempt_number = 1 + len(
            files.list_names(self.spark, f"{self._folder}/attempts")
        )
        files.make_folder(self.spark, f"{self._folder}/attempts/{attempt_number}")
        log.info("refresh %s, attempt %d", self.id, attempt_number)
        return attempt_number

    def _run(self, step: Step, attempt: int) -> None:
        marker = {**step.run()._asdict(), "attempt": attempt}
        files.write_text(self.spark, self._record(step), json.dumps(marker))

    def _record(self, step: Step) -> str:
        return f"{self._folder}/finished/{step.name}.json"
