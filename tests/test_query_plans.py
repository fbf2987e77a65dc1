"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from pitchlake.entities import CLUBS, GAME_EVENTS, GAMES, PLAYERS, TRANSFERS
from pitchlake.operators.joins import join_lookup, with_group_aggregates
from pitchlake.plans import analytics
from pitchlake.registry import JOBS, writes_tables
from pitchlake.reports import jobs as reports
from pitchlake.sources.raw import read_staged
from tests.support import get_physical_plan, settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}
REPORTS = [
    n
    for n, job in JOBS.items()
    if ".reports." in job.__module__ and not writes_tables(n)
]
AUDITS = [
    n
    for n, job in JOBS.items()
    if ".quality." in job.__module__ and not writes_tables(n)
]


def test_cleaning_pushes_down_filters_and_prunes_trailing_columns(spark, small_data):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            read_staged(spark, small_data, GAME_EVENTS, up_to="event_type")
        )
    assert "IsNotNull(player_id)" in re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert re.search(r"ReadSchema: struct<(.*?)>", plan)[1].endswith(
        "event_type:string"
    )


def test_partial_deduplication_runs_before_single_shuffle(spark, small_data):
    plan = get_physical_plan(read_staged(spark, small_data, GAMES))
    assert re.findall(r"Final$|Exchange|Partial$", plan, re.M) == [
        "Final",
        "Exchange",
        "Partial",
    ]


def test_top_scorers_applies_partial_rank_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"rank.*, 10, Partial",
        get_physical_plan(reports.top_scorers(spark, small_data)),
    )


def test_club_season_stats_aggregates_before_join_and_scans_games_once(
    spark, small_data
):
    staged_dfs = [read_staged(spark, small_data, entity) for entity in (CLUBS, GAMES)]
    plan = get_physical_plan(analytics.club_season_stats(*staged_dfs))
    assert plan.index("Join") < plan.index("HashAggregate")
    assert plan.count("FileScan") == 2


def test_join_key_filter_is_pushed_down_to_every_scan(spark, small_data):
    staged_dfs = [
        read_staged(spark, small_data, entity) for entity in (TRANSFERS, PLAYERS)
    ]
    with settings(spark, NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            analytics.transfers_summary(*staged_dfs).where("player_id = 7")
        )
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert len(pushed_filters) == 3 and all(
        "EqualTo(player_id,7)" in filters for filters in pushed_filters
    )


def test_career_totals_need_no_second_scan(spark, small_data):
    plan = get_physical_plan(JOBS["season_and_career_goals"](spark, small_data))
    assert plan.count("FileScan") == 1
    staged_dfs = [
        read_staged(spark, small_data, entity)
        for entity in analytics.PLAYER_STATS.inputs
    ]
    assert (
        get_physical_plan(analytics.player_season_stats(*staged_dfs)).count("FileScan")
        == 3
    )


@pytest.mark.parametrize("name", REPORTS)
def test_reports_use_equi_joins_and_no_python_udfs(spark, small_data, name):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(JOBS[name](spark, small_data))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|Python|Pandas", plan
    )


@pytest.mark.parametrize("name", AUDITS)
def test_audits_use_equi_joins_and_no_python_udfs(spark, small_data, name):
    with settings(spark, NO_BROADCAST):
        plan = get_physical_plan(JOBS[name](spark, small_data))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Pandas", plan)


@pytest.mark.parametrize(
    "join",
    [
        lambda df: with_group_aggregates(df, ["k"], best="max(v)"),
        lambda df: join_lookup(df, df.groupBy("k").count(), ["k"])
        .groupBy("k", "v")
        .sum(),
    ],
    ids=["after grouping", "between groupings"],
)
def test_skewed_join_key_is_split_across_tasks(spark, join):
    ids_df = spark.range(60_000, numPartitions=8)
    facts_df = ids_df.selectExpr("if(id % 3 = 0, id, 0) AS k", "xxhash64(id) AS v")
    with settings(spark, NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        joined_df = join(facts_df)
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)
