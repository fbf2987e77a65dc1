"""Stage layer: publish cleaned tables and quarantine every rejected row."""

import logging
from collections.abc import Iterable
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame

from pitchlake.concurrency import run_concurrently
from pitchlake.entities import Entity
from pitchlake.operators import cleaning
from pitchlake.operators.cleaning import clean, conform_to_schema
from pitchlake.operators.dedupe import DuplicateCandidates
from pitchlake.operators.joins import semi_join, anti_join
from pitchlake.scratch import materialize, tidying_up
from pitchlake.sources.lake import Lake
from pitchlake.sources.raw import read_as_stored

NULL_KEYS = "null_keys"
DUPLICATES = "duplicates"
UNFIT = "unfit"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCounts:
    """Row counts by staging outcome, which sum to the input row count."""

    staged: int
    null_keys: int
    duplicates: int = 0
    unfit: int = 0

    @property
    def rejected(self) -> int:
        """The number of rows written to an errors folder instead of the stage table."""
        return self.null_keys + self.duplicates + self.unfit


def publish_stage(lake: Lake, entity: Entity, raw_df: DataFrame) -> StageCounts:
    """Overwrite an entity's stage and reject tables, counting rows as they are written.

    Columns are resolved by name and cast to their declared types; undeclared columns pass through
    unchanged. Reject tables are written even when empty, so that a clean run clears the previous
    run's rejects.
    """
    type_mismatch_df, conformed_df = cleaning.unfit_rows(
        raw_df, entity
    ), conform_to_schema(raw_df, entity)
    # Undeclared columns can have arbitrary names, so use positional aliases until the write.
    original_names = {
        f"_{i}": name
        for i, name in enumerate(conformed_df.columns[len(entity.columns) :])
    }
    conformed_df = conformed_df.toDF(*entity.columns, *original_names)

    def restore_column_names(df: DataFrame) -> DataFrame:
        return df.toDF(*(original_names.get(name, name) for name in df.columns))

    def write_rejects(reason: str, df: DataFrame | None) -> int:
        return lake.rejects(entity, reason).replace(df and restore_column_names(df))

    def write_key_rejects() -> list[int]:
        with tidying_up(lake.spark):
            reject_groups = zip(
                (NULL_KEYS, DUPLICATES), _find_key_rejects(conformed_df, entity)
            )
            return run_concurrently(
                lake.spark, [partial(write_rejects, *group) for group in reject_groups]
            )

    staged_count, key_reject_counts, type_mismatch_count = run_concurrently(
        lake.spark,
        [
            lambda: lake.stage(entity).replace(
                restore_column_names(clean(conformed_df, entity))
            ),
            write_key_rejects,
            lambda: lake.rejects(entity, UNFIT).replace(type_mismatch_df),
        ],
    )
    counts = StageCounts(staged_count, *key_reject_counts, type_mismatch_count)
    message = "%s: %d rows staged, %d with null keys, %d duplicates, %d unfit"
    log.info(message, entity.name, *astuple(counts))
    return counts


def _find_key_rejects(
    df: DataFrame, entity: Entity
) -> tuple[DataFrame, DataFrame | None]:
    """Return the null-key rows and the duplicates, using one key-only scan and one full scan."""
    if not entity.key:
        return cleaning.filter_incomplete_rows(df, entity), None
    candidates = DuplicateCandidates.among(
        df, entity.key, also=cleaning.is_incomplete_sql(entity)
    )
    candidates_df = materialize(candidates.rows)
    complete_candidates = replace(
        candidates, rows=cleaning.filter_complete_rows(candidates_df, entity)
    )
    return (
        cleaning.filter_incomplete_rows(candidates_df, entity),
        complete_candidates.losers(),
    )


def stage_if_missing(lake: Lake, data_dir: str, needed: Iterable[Entity]) -> None:
    """Publish any missing stage tables from the raw tables in `data_dir`."""

    def publish(entity: Entity) -> None:
        if not lake.stage(entity).exists():
            publish_stage(lake, entity, read_as_stored(lake.spark, data_dir, entity))
        elif data_dir.rstrip("/") != lake.root:
            log.warning(
                "%s: using the lake's stage table, not rows from %s",
                entity.name,
                data_dir,
            )

    run_concurrently(lake.spark, [partial(publish, entity) for entity in needed])


def replay_rejects(lake: Lake, entity: Entity, corrected_df: DataFrame) -> None:
    """Stage corrected raw rows whose keys are not staged yet. Replays are idempotent."""
    if not entity.key:
        raise ValueError(
            f"{entity.name} has no key by which a replayed row could be recognised"
        )
    table = lake.stage(entity)
    cleaned_df = clean(conform_to_schema(corrected_df, entity), entity)
    table.append(
        anti_join(
            cleaned_df, semi_join(table.read(), cleaned_df, entity.key), entity.key
        )
    )
