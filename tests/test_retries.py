"""Test that retries after mid-task failures do not change output rows, numbering or counts."""

import pytest

from pitchlake.entities import GAME_EVENTS, GAMES, PLAYER_VALUATIONS, PLAYERS, TRANSFERS
from pitchlake.plans import analytics, export
from pitchlake.plans.stage import publish_stage
from pitchlake.reports import clubs, valuations
from pitchlake.sources.raw import read_raw, read_staged
from tests.support import assert_matches_reference, inject_task_failures


def transfer_history(transfers, players):
    return export.transfer_history(analytics.transfers_summary(transfers, players))


def test_staging_counts_and_writes_rows_exactly_once_with_retries(
    spark, lake, messy_data
):
    raw_df = read_raw(spark, messy_data, GAME_EVENTS)
    baseline_counts = publish_stage(lake, GAME_EVENTS, raw_df)
    assert (
        publish_stage(lake, GAME_EVENTS, inject_task_failures(raw_df))
        == baseline_counts
    )
    assert_matches_reference(
        lake.stage(GAME_EVENTS).read(), messy_data, "stage_game_events"
    )


@pytest.mark.parametrize(
    ("name", "build", "inputs"),
    [
        ("ordered_history", transfer_history, [TRANSFERS, PLAYERS]),
        ("club_form_last_five", clubs.recent_form, [GAMES]),
        (
            "transfer_fee_vs_valuation",
            valuations.fees_against_valuations,
            [TRANSFERS, PLAYER_VALUATIONS],
        ),
    ],
)
def test_retries_preserve_ordered_results(
    spark, messy_data, small_groups_are_hot, name, build, inputs
):
    staged_dfs = [
        inject_task_failures(read_staged(spark, messy_data, entity))
        for entity in inputs
    ]
    assert_matches_reference(build(*staged_dfs), messy_data, name)
