"""Tests for report business rules, using games small enough to verify by hand."""

from datetime import date

import pytest

from pitchlake.entities import APPEARANCES, GAME_EVENTS, GAME_LINEUPS, GAMES, TRANSFERS
from pitchlake.models.ratings import compute_elo_ratings
from pitchlake.reports import events, stints, transfers
from tests.support import assert_rows_equal, create_raw_df

HOSTS, VISITORS = 1, 2
DAY = date(2011, 8, 1)


@pytest.fixture
def turned_game(spark):
    """Return events for a home comeback win. Player 12 replaces 11 in the equaliser's minute."""
    return create_raw_df(
        spark,
        GAME_EVENTS,
        ("a", 1, VISITORS, 21, "goal", 10),
        ("b", 1, HOSTS, 11, "substitution", 60, 12),
        ("c", 1, HOSTS, 10, "goal", 60),
        ("d", 1, VISITORS, 21, "red", 70),
        ("e", 1, HOSTS, 12, "goal", 90),
        ("f", 1, VISITORS, 22, "goal", None),
    )


def test_goal_in_substitution_minute_counts_for_outgoing_player(spark, turned_game):
    starters = [(HOSTS, 10), (HOSTS, 11), (VISITORS, 21), (VISITORS, 22)]
    lineups_df = create_raw_df(
        spark, GAME_LINEUPS, *(("x", 1, *s, "starter") for s in starters)
    )
    assert_rows_equal(
        stints.compute_plus_minus(lineups_df, turned_game).select(
            "player_id", "goals_for", "goals_against"
        ),
        [(10, 2, 1), (11, 1, 1), (12, 1, 0), (21, 1, 1), (22, 1, 2)],
    )


@pytest.mark.parametrize(
    ("score", "expected"),
    [((2, 1), [(HOSTS, 2011, 1, 3, 1, 0), (VISITORS, 2011, 1, 0, 1, 3)]), ((3, 1), [])],
)
def test_comebacks_require_goal_events_to_match_final_score(
    spark, turned_game, score, expected
):
    games_df = create_raw_df(
        spark, GAMES, (1, "L1", DAY, HOSTS, VISITORS, 2011, *score)
    )
    assert_rows_equal(events.compute_comebacks(turned_game, games_df), expected)


def test_appearance_on_transfer_date_belongs_to_new_club_spell(spark):
    start_date = date(2010, 7, 1)
    transfers_df = create_raw_df(
        spark, TRANSFERS, (7, start_date, "A", "B", 100), (7, DAY, "B", "C", 250)
    )
    game_dates = [date(2009, 9, 1), date(2011, 7, 31), DAY, None]
    appearances_df = create_raw_df(
        spark, APPEARANCES, *(("x", 1, 7, 1, "L1", day, 2) for day in game_dates)
    )
    assert_rows_equal(
        transfers.build_club_spells(transfers_df, appearances_df),
        [(7, 1, "B", start_date, DAY, 1, 2, 150), (7, 2, "C", DAY, None, 1, 2, None)],
    )


def test_two_wins_in_same_month_change_elo_rating_as_much_as_one(spark):
    wins = [
        (day, "L1", date(2011, 8, day), HOSTS, VISITORS, 2011, 1, 0) for day in (1, 31)
    ]
    assert_rows_equal(
        compute_elo_ratings(create_raw_df(spark, GAMES, *wins)),
        [(HOSTS, 2, 1516.0, 1516.0), (VISITORS, 2, 1484.0, 1500.0)],
    )
