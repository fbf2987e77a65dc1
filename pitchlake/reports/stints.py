"""Goals for and against per stint, which is a player's time on the pitch in one game.

A stint runs from kick-off or the player's entry to their substitution or red card. Its goals are
the cumulative count at its end minus that at its start, which avoids a range join against goals.
"""

from pyspark.sql import DataFrame

from pitchlake.entities import UNKNOWN_NUMBER
from pitchlake.functions.expressions import exprs, stack
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.ordered import OrderedGroups
from pitchlake.operators.rows import union_all

_GAME_KEY = ["game_id"]
_GAME_CLUB_KEY = ["game_id", "club_id"]

# Partition keys for each cumulative goal counter.
_GOAL_COUNTER_KEYS = {"all_goals": _GAME_KEY, "club_goals": _GAME_CLUB_KEY}


def compute_plus_minus(lineups: DataFrame, events: DataFrame) -> DataFrame:
    """Sum goals for and against while each player was on the pitch, in games with timed events."""
    timeline = _with_cumulative_goals(events)
    stints = _build_stints(lineups, timeline)
    stints = join_lookup(stints, _get_counter_bounds(timeline, "all_goals"), _GAME_KEY)
    stints = join_lookup(
        stints, _get_counter_bounds(timeline, "club_goals"), _GAME_CLUB_KEY, "left"
    )
    totals = stints.groupBy("player_id").agg(
        *exprs(
            stints="count(*)",
            goals_for=f"sum({_stint_delta_sql('club_goals')})",
            goals_against=f"sum({_stint_delta_sql('all_goals')} - {_stint_delta_sql('club_goals')})",
        )
    )
    return totals.selectExpr("*", "goals_for - goals_against AS plus_minus")


def _with_cumulative_goals(events: DataFrame) -> DataFrame:
    """Return events that have an `event_minute`, with both cumulative goal counters added.

    Goals sort first within a minute, so they count for a player who leaves in that same minute.
    """
    timeline = events.filter("event_minute IS NOT NULL").selectExpr(
        *_GAME_CLUB_KEY,
        "player_id",
        "player_in_id",
        "event_type",
        "event_minute",
        "event_type IS DISTINCT FROM 'goal' AS follows_goals",
        "monotonically_increasing_id() AS turn",
    )
    for counter, partition_keys in _GOAL_COUNTER_KEYS.items():
        ordered_events = OrderedGroups.of(
            timeline, partition_keys, ["event_minute", "follows_goals", "turn"]
        )
        timeline = ordered_events.running_sum(
            **{counter: "int(NOT follows_goals)"}
        ).rows
    return timeline


def _build_stints(lineups: DataFrame, timeline: DataFrame) -> DataFrame:
    """Build one row per stint, with a `starts` flag and each counter's entry and exit values."""
    player_in_sql = (
        f"if(event_type = 'substitution', nullif(player_in_id, {UNKNOWN_NUMBER}), NULL)"
    )
    unpivot_expr = stack(
        [f"{player_in_sql}, 'entry'", "player_id, 'exit'"], "player_id, moment"
    )
    lineup_changes = timeline.filter("event_type IN ('substitution', 'red')")
    lineup_changes = lineup_changes.select(
        *_GAME_CLUB_KEY, *_GOAL_COUNTER_KEYS, unpivot_expr
    ).filter("player_id IS NOT NULL")
    starters = lineups.filter("type = 'starter'").selectExpr(
        *_GAME_CLUB_KEY, "player_id", "true AS starts"
    )
    # Counters never decrease, so the minimum is the value at the earliest entry or exit.
    boundary_aggs = {
        f"{counter}_at_{boundary}": f"min(if(moment = '{boundary}', {counter}, NULL))"
        for counter in _GOAL_COUNTER_KEYS
        for boundary in ("entry", "exit")
    }
    return (
        union_all([starters, lineup_changes])
        .groupBy(*_GAME_CLUB_KEY, "player_id")
        .agg(*exprs(starts="any(starts)", **boundary_aggs))
        .filter("starts OR all_goals_at_entry IS NOT NULL")
    )


def _get_counter_bounds(timeline: DataFrame, counter: str) -> DataFrame:
    aggregations = {
        f"{counter}_at_kick_off": "count_if(event_type = 'goal' AND event_minute <= 0)",
        f"{counter}_at_end": "count_if(event_type = 'goal')",
    }
    return timeline.groupBy(*_GOAL_COUNTER_KEYS[counter]).agg(*exprs(**aggregations))


def _stint_delta_sql(counter: str) -> str:
    """Return SQL for a counter's increase during a stint; 0 if the stint ends before it starts."""
    start = f"if(starts, {counter}_at_kick_off, {counter}_at_entry)"
    end = f"coalesce({counter}_at_exit, {counter}_at_end)"
    return f"greatest({end} - {start}, 0)"
