"""Tests that streaming jobs produce the expected tables across stops, failures and restarts."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pitchlake.entities import GAME_EVENTS, GAME_LINEUPS, GAMES
from pitchlake.operators.rows import create_literal_df, union_all
from pitchlake.registry import JOBS
from pitchlake.sources.tables import Table
from pitchlake.streaming import feeds, jobs
from pitchlake.streaming.feeds import MIN_BATCHES
from pitchlake.streaming.ingest import STREAMED_NULL_KEYS
from tests.samples import write_table
from tests.support import (
    assert_matches_reference,
    assert_rows_equal,
    get_physical_plan,
    settings,
)

STREAMING_JOBS = [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]


def write_feed_batch(data_dir, feed_dir, offset):
    """Write every second row of each table, starting at `offset`, to a new file in its feed."""
    for source in Path(data_dir).glob("*.parquet"):
        table = pq.read_table(source)
        (feed_dir / source.name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table[offset::2], feed_dir / source.name / f"half-{offset}.parquet"
        )


def test_single_file_is_split_into_batches_and_ingested_once(spark, lake, messy_data):
    for _ in range(2):
        jobs.stream_stage_game_events(spark, messy_data, lake.root)
    assert len(lake.stage(GAME_EVENTS).folders()) == MIN_BATCHES
    quarantined_df = lake.rejects(GAME_EVENTS, STREAMED_NULL_KEYS).read()
    assert_matches_reference(quarantined_df, messy_data, "reject_csv_roundtrip")


@pytest.mark.parametrize(
    "name", ["stream_player_season_totals", "stream_goals_with_lineups"]
)
def test_state_persists_in_rocksdb_across_micro_batches(spark, lake, messy_data, name):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        result_df = JOBS[name](spark, messy_data, lake.root, batch_bytes=800)
    assert_matches_reference(result_df, messy_data, name)
    assert len(list(Path(lake.root).glob("checkpoints/*/commits/[0-9]*"))) >= 10
    assert any(Path(lake.root).glob("checkpoints/*/state/**/*.changelog"))


def test_stream_rejects_appending_to_batch_loaded_tables(spark, lake, messy_data):
    JOBS["load_games_csv"](spark, messy_data, lake.root)
    with pytest.raises(ValueError, match="batch load"):
        jobs.stream_csv_deliveries(spark, messy_data, lake.root)
    assert_matches_reference(lake.raw(GAMES).read(), messy_data, "load_games_csv")


def test_scorer_listed_for_every_club_does_not_cause_join_explosion(spark, tmp_path):
    clubs = range(50_000)
    goals = [(str(club), 1, club, 7, "goal", *[None] * 5) for club in clubs]
    lineups = [(str(club), 1, club, 7, "starter", *[None] * 5) for club in clubs]
    write_table(tmp_path / "game_events_raw.parquet", GAME_EVENTS.columns, goals)
    write_table(tmp_path / "game_lineups_raw.parquet", GAME_LINEUPS.columns, lineups)
    roles_df = jobs.stream_goals_with_lineups(spark, str(tmp_path))
    assert_rows_equal(
        roles_df.groupBy("own_goal").count(), [(False, len(clubs)), (True, len(clubs))]
    )


def write_feed_rows(feed_dir, entity, file_stem, rows):
    """Write rows to a new file in an entity's feed, padding missing trailing columns with nulls."""
    entity_dir = feed_dir / f"{entity.name}_raw.parquet"
    entity_dir.mkdir(exist_ok=True)
    padded_rows = [(*row, *[None] * (len(entity.columns) - len(row))) for row in rows]
    write_table(entity_dir / f"{file_stem}.parquet", entity.columns, padded_rows)


def write_feed_events(feed_dir, file_stem, events):
    """Write (id, club, type, date) tuples to a new file in the event feed."""
    rows = [
        (event_id, 1, club, 7, kind, *[None] * 4, day)
        for event_id, club, kind, day in events
    ]
    write_feed_rows(feed_dir, GAME_EVENTS, file_stem, rows)


def test_shuffles_one_partial_aggregate_per_event(spark, tmp_path, monkeypatch):
    event_types = ["goal", "yellow", "red", "substitution"] * 50
    write_feed_events(
        tmp_path,
        "all",
        [("id", i, t, date(2011, 8, 1)) for i, t in enumerate(event_types)],
    )
    shuffle_record_counts = []

    def run_and_capture_metrics(writer):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        node = query._jsq.streamingQuery().lastExecution().executedPlan()
        while node.nodeName() != "Exchange":
            node = node.children().head()
        shuffle_record_counts.append(
            node.metrics().apply("shuffleRecordsWritten").value()
        )

    monkeypatch.setattr(jobs, "catch_up", run_and_capture_metrics)
    jobs.stream_weekly_club_events(spark, str(tmp_path))
    assert shuffle_record_counts == [len(event_types)]


def test_deduplicates_event_ids_per_club_week_and_metric_across_batches(
    spark, lake, tmp_path
):
    monday = date(2011, 8, 1)
    sunday = date(2011, 8, 7)
    next_monday = date(2011, 8, 8)
    initial = [
        ("a", 1, "goal", monday),
        ("b", 1, "yellow", monday),
        ("", 1, None, sunday),
    ]
    resent = [
        ("a", 1, "substitution", sunday),
        ("b", 1, "red", sunday),
        ("", 1, "Goal", monday),
    ]
    rekeyed = [("a", 2, "goal", monday), ("a", 1, "shootout", next_monday)]
    null_keys = [
        (None, 1, "goal", monday),
        ("c", None, "goal", monday),
        ("c", 1, "goal", None),
    ]
    for run, events in enumerate(
        [initial * 2, [], initial + resent + rekeyed + null_keys]
    ):
        write_feed_events(tmp_path, run, events)
        weekly_df = jobs.stream_weekly_club_events(spark, str(tmp_path), lake.root)
    assert_rows_equal(
        weekly_df,
        [
            (1, monday, 3, 1, 1, 1),
            (2, monday, 1, 1, 0, 0),
            (1, next_monday, 1, 0, 0, 0),
        ],
    )


def test_non_scoring_players_do_not_add_state_rows(spark, tmp_path, monkeypatch):
    games, players = range(50), range(1, 41)
    goals = [(str(game), game, 1, 7, "goal") for game in games]
    lineups = [
        ("id", game, player % 2, player, "bench")
        for player in players
        for game in games
    ]
    write_feed_rows(tmp_path, GAME_EVENTS, "all", goals)
    write_feed_rows(tmp_path, GAME_LINEUPS, "all", lineups)
    progress = []

    def run_and_capture_progress(writer):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        progress.extend(query.recentProgress)

    monkeypatch.setattr(jobs, "catch_up", run_and_capture_progress)
    roles_df = jobs.stream_goals_with_lineups(spark, str(tmp_path))
    assert_rows_equal(
        roles_df, [(str(game), game, 7, "bench", "Unknown", False) for game in games]
    )
    rows_updated = sum(
        op.numRowsUpdated for batch in progress for op in batch.stateOperators
    )
    assert len(goals) <= rows_updated <= 6 * len(goals)


def test_goals_join_small_and_large_lineups_in_any_arrival_order(spark, lake, tmp_path):
    for run, (role, num_players) in enumerate(
        [("bench", 3), ("starter", 300), (None, 3)]
    ):
        lineups = [
            ("id", 1, player % 3, player, role, "Striker")
            for player in range(num_players)
        ]
        lineups += [("id", 1, club, 1, role, "Goalkeeper") for club in (-1, 0, 1)]
        goals = [
            (f"{run}-{c}", 1, c, p, "goal")
            for c in (0, 1, 5)
            for p in (0, 1, 2, 299, 300)
        ]
        write_feed_rows(tmp_path, GAME_EVENTS, run, goals)
        write_feed_rows(tmp_path, GAME_LINEUPS, run, lineups * 2)
        roles_df = jobs.stream_goals_with_lineups(spark, str(tmp_path), lake.root)
        assert_matches_reference(roles_df, tmp_path, "stream_goals_with_lineups")


def test_pack_by_key_colocates_rare_key_and_spreads_hot_key_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(feeds, "BLOCK_BYTES", 200_000)
    df = spark.range(0, 120_000, 1, 4).selectExpr(
        "id % 10000 > 0 AS hot", "id", "-id AS negated"
    )
    keyed_df = df.withColumn("hot", df.hot.cast("long"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        packed_df = feeds.pack_by_key(keyed_df, "hot", 100)
        packs = packed_df.selectExpr("*", "spark_partition_id() AS task").collect()
    unpacked_rows = [
        (pack.hot, *row) for pack in packs for row in zip(pack.id, pack.negated)
    ]
    assert_rows_equal(keyed_df, unpacked_rows)
    assert max(len(pack.id) for pack in packs) <= feeds.MAX_PACK_SIZE
    assert len({pack.task for pack in packs if not pack.hot}) == 1
    assert len({pack.task for pack in packs if pack.hot}) >= 4


def test_pack_by_key_merges_without_exploding_arrays(spark):
    packed_df = feeds.pack_by_key(
        spark.range(10).selectExpr("id % 3 AS k", "id"), "k", 100
    )
    assert "Generate" not in get_physical_plan(packed_df)


def test_pack_by_key_preserves_nulls_and_deduplicates_rows(spark):
    left = [
        (None, 1, "a"),
        (1, None, None),
        (1, 2, ""),
        (2, 5, "alone"),
        (2, 5, "alone"),
    ]
    right = [(None, 1, "a"), (None, 2, None), (1, None, None), (3, None, "alone")]
    schema = "k long, n long, text string"
    df = union_all(
        create_literal_df(spark, rows, schema).coalesce(1) for rows in (left, right)
    )
    with settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        assert df.rdd.getNumPartitions() == 2
        packed_df = feeds.pack_by_key(df, "k", 100)
        assert_rows_equal(packed_df.select("k"), [(None,), (1,), (2,), (3,)])
        assert_rows_equal(
            packed_df.selectExpr("k", "inline(arrays_zip(n, text))"), {*left, *right}
        )
        assert feeds.pack_by_key(df.filter("n > 9"), "k", 100).isEmpty()


def test_small_chunks_limits_arrow_batch_size_only_inside_context(spark):
    def get_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    def get_max_batch_bytes():
        df = spark.range(0, 500, 1, 1).selectExpr("array_repeat(id, 1000)")
        return max(
            row.size for row in df.mapInArrow(get_batch_sizes, "size long").collect()
        )

    with feeds.small_chunks(spark):
        assert get_max_batch_bytes() < 2 * feeds.CHUNK_BYTES
    assert get_max_batch_bytes() > 2 * feeds.CHUNK_BYTES


def test_replaced_single_file_source_raises(spark, lake, messy_data, empty_data):
    jobs.stream_latest_valuation(spark, empty_data, lake.root)
    with pytest.raises(ValueError, match="replaced"):
        jobs.stream_latest_valuation(spark, messy_data, lake.root)
