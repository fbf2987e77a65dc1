"""Tests for data quality audits and repairs. All rows, names and headers are synthetic."""

from datetime import date

import pytest

from pitchlake.entities import (
    APPEARANCES,
    GAME_LINEUPS,
    GAMES,
    PLAYER_VALUATIONS,
    TRANSFERS,
)
from pitchlake.operators.rows import create_literal_df
from pitchlake.plans.stage import publish_stage, replay_rejects
from pitchlake.quality import audits, deliveries, jobs, rejects
from pitchlake.sources.csv_records import RECORD_SCHEMA
from tests.support import assert_rows_equal, get_reference_rows, create_raw_df

DAY = date(2011, 8, 1)


def test_headers_are_validated_against_declared_columns(spark):
    declared = list(PLAYER_VALUATIONS.columns)
    expected_by_header = {
        ",".join(f'"{name}"' for name in declared): ("ok", "", ""),
        ",".join(reversed(declared)): ("reordered", "", ""),
        "\ufeff" + ", ".join(declared).upper(): ("ok", "", ""),
        ",".join([*declared[:4], "agent"]): ("changed", declared[4], "agent"),
        ",".join(["id", *declared[1:], "agent"]): (
            "missing_required",
            "player_id",
            "agent,id",
        ),
        ",".join([*declared, "DATE"]): ("bad_header", None, None),
        '"player_id,date': ("bad_header", None, None),
        "7,2012-01-31,500,,": ("no_header", None, None),
    }
    headers = [
        (i, "player_valuations", body, DAY, 0, body)
        for i, body in enumerate(expected_by_header)
    ]
    audit_df = deliveries.audit_headers(
        create_literal_df(spark, headers, RECORD_SCHEMA)
    )
    assert_rows_equal(
        audit_df.select("file_name", "status", "missing_columns", "unexpected_columns"),
        [(header, *expected) for header, expected in expected_by_header.items()],
    )


def test_transfer_gap_audit_flags_missing_transfers_and_ignores_case_and_whitespace(
    spark,
):
    transfers = [
        (1, date(2009, 7, 1), "Alba", "Emet"),
        (1, date(2009, 7, 1), "Alba", "Emet"),
        (1, date(2010, 7, 1), " EMET", "Oro"),
        (1, date(2011, 7, 1), "Zet", "Alba"),
        (2, date(2012, 7, 1), "Oro", "Zet"),
    ]
    gaps_df = audits.find_transfer_chain_gaps(
        create_raw_df(spark, TRANSFERS, *transfers)
    )
    assert_rows_equal(gaps_df, [(*transfers[3], date(2010, 7, 1), "Oro")])


def test_keys_are_recovered_only_when_sources_agree(spark):
    rejected_rows = [
        ("1_7", None, None, None, None),
        (None, 1, 8, None, "CUP"),
        ("1_7\n", None, 7, 3),
    ]
    lineups_df = create_raw_df(
        spark, GAME_LINEUPS, ("a", 1, 3, 7), ("b", 1, 3, 8), ("c", 1, 4, 8)
    )
    games_df = create_raw_df(spark, GAMES, (1, "L1"))
    repaired_df = rejects.repair_appearances(
        create_raw_df(spark, APPEARANCES, *rejected_rows), games_df, lineups_df
    )
    assert_rows_equal(
        repaired_df.select(*APPEARANCES.required, "repaired"),
        [
            ("1_7", 1, 7, 3, "L1", True),
            ("1_8", 1, 8, None, "CUP", False),
            ("1_7\n", None, 7, 3, None, False),
        ],
    )


def test_repaired_and_unrepaired_rows_are_stored_separately_in_full(
    spark, lake, messy_data
):
    jobs.repair_rejected_appearances(spark, messy_data, lake.root)
    expected = get_reference_rows(messy_data, "mended_appearances")
    for kind, expected_flag in {jobs.REPAIRED: True, jobs.UNREPAIRED: False}.items():
        stored_df = (
            lake.rejects(APPEARANCES, kind).read().select(APPEARANCES.staged_columns)
        )
        assert_rows_equal(
            stored_df, [row for *row, repaired in expected if repaired == expected_flag]
        )


def test_replay_is_idempotent_and_inserts_only_new_keys(spark, lake):
    def create_appearances_df(*goals_by_id):
        rows = [
            (appearance_id, 1, 7, 3, "L1", DAY, goals)
            for appearance_id, goals in goals_by_id
        ]
        return create_raw_df(spark, APPEARANCES, *rows)

    publish_stage(lake, APPEARANCES, create_appearances_df(("a", 2)))
    for _ in range(2):
        replay_rejects(
            lake, APPEARANCES, create_appearances_df(("a", 0), ("b", 3), ("b", 1))
        )
    staged_df = lake.stage(APPEARANCES).read()
    assert_rows_equal(staged_df.select("appearance_id", "goals"), [("a", 2), ("b", 1)])


def test_replay_raises_for_entity_without_key(spark, lake):
    with pytest.raises(ValueError, match="no key"):
        replay_rejects(lake, TRANSFERS, create_raw_df(spark, TRANSFERS))
