"""Tests for layer job outputs and refresh behaviour after an interruption or failure."""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pitchlake.entities import CLUBS, ENTITIES, GAME_EVENTS, GAMES, Entity
from pitchlake.operators.cleaning import clean
from pitchlake.operators.rows import create_literal_df, union_all
from pitchlake.plans import analytics, jobs, refresh, user_sql
from pitchlake.plans.stage import (
    DUPLICATES,
    NULL_KEYS,
    StageCounts,
    publish_stage,
    stage_if_missing,
)
from pitchlake.sources.lake import Lake
from pitchlake.sources.raw import read_raw
from tests.samples import write_table
from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    get_reference_rows,
    get_physical_plan,
    create_raw_df,
    collect_rows,
)

DAY = date(2011, 8, 1)
ANALYTICS_DEFINITIONS = {
    "clubs_stats": "club_season_stats",
    "clubs_transfers": "club_transfers",
    "player_stats": "player_season_stats",
    "transfers_summary": "transfers_summary",
}


@pytest.mark.parametrize("hot", [False, True])
def test_every_raw_row_is_staged_or_quarantined_intact(
    spark, lake, messy_data, request, hot
):
    if hot:
        request.getfixturevalue("small_groups_are_hot")
    raw_df = read_raw(spark, messy_data, GAME_EVENTS)
    counts = publish_stage(lake, GAME_EVENTS, raw_df)
    valid_rows = get_reference_rows(messy_data, "kept_game_events")
    null_keys = collect_rows(lake.rejects(GAME_EVENTS, NULL_KEYS).read())
    duplicates = collect_rows(lake.rejects(GAME_EVENTS, DUPLICATES).read())
    assert counts == StageCounts(len(valid_rows), len(null_keys), len(duplicates))
    assert_rows_equal(raw_df, valid_rows + null_keys + duplicates)


def test_clean_rerun_leaves_no_stale_rejects(spark, lake):
    club = (1, "Alba", "L1")
    assert (
        publish_stage(
            lake, CLUBS, create_raw_df(spark, CLUBS, club, club, (2,))
        ).rejected
        == 2
    )
    assert publish_stage(lake, CLUBS, create_raw_df(spark, CLUBS, club)).rejected == 0
    assert_rows_equal(lake.stage(CLUBS).read(), [(*club, None, None, "Unknown")])
    for kind in (NULL_KEYS, DUPLICATES):
        rejects_dir = lake.path("errors/clubs", kind)
        assert spark.read.csv(rejects_dir, header=True).columns == list(CLUBS.columns)
        assert spark.read.csv(
            rejects_dir, header=True, recursiveFileLookup=True
        ).isEmpty()
    assert spark.read.csv(lake.superseded()[1:], header=True).count() == 2


def test_staging_scans_raw_data_three_times(spark, lake):
    scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scans.add(1)
        yield from batches

    raw_df = create_raw_df(
        spark, CLUBS, (1, "Alba", "L1"), (1, "Oro", "L1"), (2,)
    ).coalesce(1)
    assert publish_stage(
        lake, CLUBS, raw_df.mapInArrow(count_scans, raw_df.schema)
    ) == StageCounts(1, 1, 1)
    assert scans.value == 3


def test_missing_column_fails_staging_before_any_write(spark, lake):
    with pytest.raises(ValueError, match="coach_name"):
        publish_stage(lake, CLUBS, create_raw_df(spark, CLUBS).drop("coach_name"))
    assert not Path(lake.root).exists()


def test_entity_rules_must_reference_declared_columns():
    with pytest.raises(ValueError, match="trainer"):
        replace(CLUBS, defaults={"trainer": "Unknown"})


def test_nan_in_required_column_is_quarantined(spark, lake):
    readings = Entity("readings", {"value": "double"}, required=("value",))
    raw_df = create_raw_df(spark, readings, (1.5,), (float("nan"),), (None,))
    assert publish_stage(lake, readings, raw_df) == StageCounts(1, 2, 0)


def test_same_club_game_counts_once_and_null_score_has_no_result(spark):
    clubs_df = clean(create_raw_df(spark, CLUBS, (1, "Alba", "L1")), CLUBS)
    games_df = create_raw_df(
        spark, GAMES, (1, "L1", DAY, 1, 1, 2011, 3, 1), (2, "L1", DAY, 1, 2, None)
    )
    assert_rows_equal(
        analytics.club_season_stats(clubs_df, clean(games_df, GAMES)),
        [
            (1, "Alba", 2011, 1, 1, 3, 1, 1, 3, 1, 1, 0, 0, 0, 0, 1, 1.0),
            (1, "Alba", None, 1, 0, None, None, None, 0, None, 0, 0, 0, 0, 0, 0, 0.0),
        ],
    )


def test_run_all_layers_matches_reference(spark, lake, messy_data, tmp_path):
    report_df = jobs.run_all_layers(spark, messy_data, lake.root)
    loaded_dir, expected = tmp_path / "loaded", []
    malformed = get_reference_rows(messy_data, "csv_malformed_records", "entity")
    for entity in ENTITIES:
        loaded_rows = get_reference_rows(messy_data, f"load_{entity.name}_csv")
        write_table(
            loaded_dir / f"{entity.name}_raw.parquet", entity.columns, loaded_rows
        )
        staged_count = len(get_reference_rows(loaded_dir, f"stage_{entity.name}"))
        expected.append(
            ("raw", entity.name, len(loaded_rows), malformed.count((entity.name,)))
        )
        expected.append(
            ("stage", entity.name, staged_count, len(loaded_rows) - staged_count)
        )
    for table, name in ANALYTICS_DEFINITIONS.items():
        assert_matches_reference(lake.analytics(table).read(), loaded_dir, name)
        expected.append(
            ("analytics", table, len(get_reference_rows(loaded_dir, name)), 0)
        )
    assert_rows_equal(report_df, expected)


def test_failure_skips_only_downstream_steps_and_resume_runs_only_incomplete_steps(
    spark, lake, small_data
):
    def build_steps(raw_reader):
        all_steps = refresh.build_stage_steps(
            lake, raw_reader
        ) + refresh.build_analytics_steps(lake)
        table_names = [
            "clubs",
            "games",
            "players",
            "transfers",
            "clubs_stats",
            "transfers_summary",
        ]
        return refresh.select_steps(all_steps, tables=table_names)

    broken_steps = build_steps(
        lambda entity: read_raw(spark, small_data, entity).drop("referee")
    )
    with pytest.raises(refresh.RefreshError) as exc_info:
        refresh.RefreshRun(lake, "monday").attempt(broken_steps)
    assert list(exc_info.value.failed) == ["stage.games"]
    assert exc_info.value.skipped == ["analytics.clubs_stats"]
    assert list(lake.published("analytics")) == ["transfers_summary"]

    fixed_steps = build_steps(partial(read_raw, spark, small_data))
    resumed_run = refresh.RefreshRun(lake, "monday")
    resumed_run.attempt(fixed_steps)
    retried_df = (
        resumed_run.report(fixed_steps).filter("attempt = 2").select("table_name")
    )
    assert_rows_equal(retried_df, [("games",), ("clubs_stats",)])
    assert lake.superseded() == []
    assert_matches_reference(
        lake.analytics("clubs_stats").read(), small_data, "club_season_stats"
    )


def create_completed_refresh(lake, writers):
    """Run a refresh with one step per table writer and return the run and its steps."""

    def run_step(name):
        writers[name](lake.analytics(name))
        return refresh.RejectCounts()

    steps = [
        refresh.Step("analytics", n, lake.analytics(n), partial(run_step, n))
        for n in writers
    ]
    completed_run = refresh.RefreshRun(lake)
    completed_run.attempt(steps)
    return completed_run, steps


def test_report_uses_count_pushdown_for_replaced_tables(spark, lake, monkeypatch):
    completed_run, steps = create_completed_refresh(
        lake, {"ids": lambda table: table.replace(spark.range(500))}
    )
    unions = []

    def spy_union_all(dfs):
        unions.append(union_all(dfs))
        return unions[-1]

    monkeypatch.setattr(refresh, "union_all", spy_union_all)
    original_conf = spark.conf.getAll
    assert_rows_equal(completed_run.report(steps).select("row_count"), [(500,)])
    assert "PushedAggregation: [COUNT(*)]" in get_physical_plan(unions[0])
    assert spark.conf.getAll == original_conf


def test_report_counts_handle_nulls_duplicates_empty_tables_and_later_writes(
    spark, lake
):
    df = create_literal_df(
        spark, [(None, None), (1, ""), (1, ""), (2, None)], "k long, text string"
    )
    writers = dict.fromkeys(
        ["odd", "appended", "upserted"], lambda table: table.replace(df)
    )
    writers["empty"] = lambda table: table.replace(df.limit(0))
    completed_run, steps = create_completed_refresh(lake, writers)
    lake.analytics("appended").append(df)
    lake.analytics("upserted").upsert(df.distinct(), ["k"])
    assert_rows_equal(
        completed_run.report(steps).select("table_name", "row_count", "text_columns"),
        [("odd", 4, 1), ("appended", 8, 1), ("upserted", 3, 1), ("empty", 0, 1)],
    )


def test_user_sql_tables_are_readable_through_catalog(spark, lake, small_data):
    statement = "SELECT club_id, upper(name) AS shout FROM clubs_stage"
    expected = get_reference_rows(small_data, "stage_clubs", "club_id, upper(name)")
    assert_rows_equal(
        jobs.sql_view_query(spark, small_data, lake.root, statement, "shouts"), expected
    )
    views = lake.register(prefix="football_")
    assert views == ["football_stage.clubs_stage", "football_analytics.shouts"]
    assert_rows_equal(spark.table("football_analytics.shouts"), expected)


def test_stage_table_names_are_scoped_to_each_query(spark, lake, tmp_path):
    publish_stage(lake, CLUBS, create_raw_df(spark, CLUBS, (1, "Alba", "L1")))
    statement = (
        "WITH own AS (FROM clubs_stage) SELECT name || '{}' FROM own -- braces and all"
    )
    assert_rows_equal(user_sql.query_stage(lake, statement), [("Alba{}",)])
    with pytest.raises(AnalysisException, match="clubs_stage"):
        user_sql.query_stage(Lake(spark, str(tmp_path / "other")), statement)


def test_stage_if_missing_logs_when_reusing_existing_table(
    spark, lake, small_data, caplog
):
    publish_stage(lake, CLUBS, create_raw_df(spark, CLUBS))
    stage_if_missing(lake, small_data, [CLUBS])
    assert f"not rows from {small_data}" in caplog.text


def test_export_preserves_line_order_across_sorted_files(
    spark, lake, small_data, small_groups_are_hot
):
    line_count = jobs.ordered_history(spark, small_data, lake.root).count()
    (output_dir,) = lake.analytics("transfer_history").folders()
    files = sorted(Path(output_dir).glob("*.parquet"))
    assert len(files) > 1
    line_numbers = [
        n for file in files for n in pq.read_table(file)["line_no"].to_pylist()
    ]
    assert line_numbers == list(range(1, line_count + 1))
