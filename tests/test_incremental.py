"""Test that merges produce the same tables for combined, separate, out-of-order or replayed batches."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from pitchlake.concurrency import run_concurrently
from pitchlake.entities import APPEARANCES, CLUBS, GAMES, PLAYERS
from pitchlake.operators.cleaning import clean
from pitchlake.plans import analytics, incremental, jobs
from pitchlake.plans.stage import publish_stage
from pitchlake.sources.csv_records import MALFORMED_SCHEMA, read_records
from pitchlake.sources.raw import read_staged
from tests.samples import csv_line
from tests.support import assert_matches_reference, assert_rows_equal, create_raw_df

DAY = date(2011, 8, 1)


def get_out_of_order_batches(lake, data_dir, entity):
    changes_df = incremental.accept_changes(
        lake, entity, read_records(lake.spark, data_dir)
    )
    return [
        changes_df.filter(f"month(delivered_on) = {month}") for month in (6, 4, 5, 4)
    ]


def create_changes_df(spark, entity, *rows):
    staged_df = clean(create_raw_df(spark, entity, *rows), entity)
    metadata_exprs = (
        "DATE '2012-04-01' AS delivered_on",
        "'a.csv' AS file_version",
        "1L AS record_id",
    )
    return staged_df.selectExpr("*", *metadata_exprs)


def write_input_folder(folder, file_no, *files):
    """Write one CSV per `(entity, *rows)` entry under a fixed date and return the input folder."""
    (date_dir := folder / f"inbox-{file_no}" / "2012-04-01").mkdir(parents=True)
    for entity, *rows in files:
        num_columns = len(entity.columns)
        lines = [
            entity.columns,
            *(row + (None,) * (num_columns - len(row)) for row in rows),
        ]
        (date_dir / f"{entity.name}-{file_no}.csv").write_text(
            "\n".join(map(csv_line, lines))
        )
    return str(date_dir.parent)


def test_latest_file_wins_across_inboxes_and_replay_writes_no_tables(
    spark, lake, tmp_path
):
    def write_batch(file_no, value, num_rows):
        game = (1, "L1", DAY, 1, 2, 2011, value, 0)
        player = (1, "Ana", "Ost", "Arvia", value)
        appearance = ("a", 1, 1, 1, "L1", DAY, value)
        rows = {GAMES: game, PLAYERS: player, APPEARANCES: appearance}
        return write_input_folder(
            tmp_path,
            file_no,
            *([entity, *[row] * num_rows] for entity, row in rows.items()),
        )

    def run_merges(folder):
        column_by_job = {
            jobs.incremental_club_season_stats: "total_goals_scored",
            jobs.player_version_history: "current_club_id",
            jobs.merge_appearances_by_season: "goals_after",
        }
        results = run_concurrently(
            spark, [partial(job, spark, folder, lake.root) for job in column_by_job]
        )
        return [
            result.first()[column]
            for result, column in zip(results, column_by_job.values())
        ]

    publish_stage(lake, CLUBS, create_raw_df(spark, CLUBS, (1, "Alba", "L1")))
    publish_stage(lake, GAMES, create_raw_df(spark, GAMES))
    incremental.PlayerHistory(lake).start(clean(create_raw_df(spark, PLAYERS), PLAYERS))
    incremental.AppearancesBySeason(lake).start(
        clean(create_raw_df(spark, APPEARANCES), APPEARANCES)
    )
    initial_dir = write_batch(0, value=1, num_rows=3)
    correction_dir = write_batch(1, value=5, num_rows=1)
    assert (run_merges(initial_dir), run_merges(correction_dir)) == (
        [1, 1, 1],
        [5, 5, 5],
    )

    files_before_replay = set(Path(lake.root).rglob("*.parquet"))
    assert run_merges(correction_dir) == [5, 5, 5]
    assert (
        jobs.upsert_stage_games(spark, initial_dir, lake.root).first().home_club_goals
        == 5
    )
    assert set(Path(lake.root).rglob("*.parquet")) == files_before_replay
    assert lake.stage(GAMES).read().columns == GAMES.staged_columns


def test_every_delivered_record_is_accepted_or_quarantined(spark, lake, messy_data):
    records_df = read_records(spark, messy_data, GAMES)
    output_counts = [
        incremental.accept_changes(lake, GAMES, records_df).count(),
        lake.errors("games", "malformed_changes", MALFORMED_SCHEMA).read().count(),
        lake.rejects(GAMES, "null_key_changes").read().count(),
    ]
    assert (
        all(output_counts)
        and sum(output_counts) == records_df.filter("record_no > 0").count()
    )


def test_correction_writes_only_affected_club_seasons_on_retry(
    spark, lake, monkeypatch
):
    publish_stage(
        lake,
        CLUBS,
        create_raw_df(
            spark, CLUBS, *((club_id, "Alba", "L1") for club_id in range(1, 6))
        ),
    )
    games = [(1, "L1", DAY, 1, 2, None, 1, 0), (2, "L1", DAY, 4, 5, 2011, 0, 0)]
    publish_stage(lake, GAMES, create_raw_df(spark, GAMES, *games))
    analytics.CLUBS_STATS.publish(lake)
    correction_df = create_changes_df(spark, GAMES, (1, "L1", DAY, 1, 3, 2011, 1, 0))

    def fail_upsert(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(lake.stage(GAMES), "upsert", fail_upsert)
        incremental.merge_games(lake, correction_df)
    incremental.merge_games(lake, correction_df)

    stats_table = lake.analytics("clubs_stats")
    matches_df = stats_table.read().select("club_id", "season", "total_matches")
    assert_rows_equal(matches_df, [(club_id, 2011, 1) for club_id in (1, 3, 4, 5)])
    written_df = spark.read.parquet(stats_table.folders()[-1]).select(
        "club_id", "season"
    )
    assert_rows_equal(written_df, [(1, None), (2, None), (1, 2011), (3, 2011)])


def test_player_history_is_independent_of_batch_order(spark, lake, messy_data):
    history = incremental.PlayerHistory(lake)
    history.start(read_staged(spark, messy_data, PLAYERS))
    for batch_df in get_out_of_order_batches(lake, messy_data, PLAYERS):
        history.merge(batch_df)
    assert_matches_reference(
        history.versions.read(), messy_data, "player_version_history"
    )


def test_merge_preserves_unaffected_partitions_and_replay_writes_nothing(spark, lake):
    existing_rows = [
        ("a", 1, 1, 1, "L1", date(2009, 7, 1), 2),
        ("b", 2, 1, 1, "L1", None, 1),
    ]
    appearances = incremental.AppearancesBySeason(lake)
    appearances.start(
        clean(create_raw_df(spark, APPEARANCES, *existing_rows), APPEARANCES)
    )
    unaffected_files = {
        name for name in appearances.table.read().inputFiles() if "season=2009" in name
    }
    changes_df = create_changes_df(spark, APPEARANCES, ("b", 2, 1, 1, "L1", DAY, 3))

    affected_seasons = [(None, 1, 0, 0, True), (2011, 0, 1, 3, True)]
    assert_rows_equal(
        appearances.merge(changes_df), [(2009, 1, 1, 2, False), *affected_seasons]
    )
    files_after_merge = set(appearances.table.read().inputFiles())
    assert unaffected_files and unaffected_files < files_after_merge

    assert_rows_equal(
        appearances.merge(changes_df), [(2009, 1, 1, 2, False), (2011, 1, 1, 3, True)]
    )
    assert set(appearances.table.read().inputFiles()) == files_after_merge
