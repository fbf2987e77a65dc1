"""Analytics tables updated incrementally from raw streams. Each batch writes only changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchlake.entities import APPEARANCES, GAME_EVENTS, GAME_LINEUPS, PLAYER_VALUATIONS
from pitchlake.functions.expressions import exprs
from pitchlake.functions.seasons import season_start_year
from pitchlake.operators.cleaning import filter_complete_rows, fill_defaults
from pitchlake.operators.dedupe import sort_key_struct
from pitchlake.operators.joins import semi_join
from pitchlake.operators.rows import union_all
from pitchlake.scratch import materialize
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import DELETED_COLUMN, Table
from pitchlake.streaming.feeds import (
    pre_aggregate_by_key,
    deduplicate_stream,
    for_each_batch,
    pack_by_key,
    configure_join_state,
    configure_large_state,
    write_updates,
)

LATEST_VALUATIONS = "latest_valuations"
ACTIVE_RUNS = "player_active_runs"
WEEKLY_EVENTS = "weekly_club_events"
SCORER_ROLES = "scorer_roles"
SEASON_TOTALS = "player_season_totals"

# Lineups of up to this many entries are scanned for each goal; larger ones are joined by player.
MAX_LINEUP_SIZE = 128

_SCORER_KEY = ["game_id", "player_id"]
_SCOPE_KEY = ["game_id", "by_player", "by_club"]
_ROLE_COLUMNS = {"lineup_type": "type", "lineup_position": "position"}
_LINEUP_ENTRY_COLUMNS = {"club": "club_id", **_ROLE_COLUMNS, "player": "player_id"}


def write_latest_valuations(lake: Lake, valuations: DataFrame) -> DataStreamWriter:
    """Upsert each player's latest and peak market value."""
    latest_expr = "max(struct(date, market_value_in_eur))"
    latest_valuations = (
        filter_complete_rows(valuations, PLAYER_VALUATIONS)
        .groupBy("player_id")
        .agg(
            *exprs(
                latest_date=f"{latest_expr}.date",
                latest_value=f"{latest_expr}.market_value_in_eur",
                peak_value="max(market_value_in_eur)",
            )
        )
    )
    return write_updates(
        latest_valuations, lake, lake.analytics(LATEST_VALUATIONS), ["player_id"]
    )


def write_active_runs(
    lake: Lake, appearances: DataFrame, max_gap_days: int = 60
) -> DataStreamWriter:
    """Sessionize each player's match days into runs with no gap longer than `max_gap_days`.

    The state is a player's set of match days, so it is bounded by the number of calendar days. A
    late-arriving date may merge two runs, so all runs of an affected player are replaced together.
    """
    match_days = (
        filter_complete_rows(appearances, APPEARANCES)
        .filter("date IS NOT NULL")
        .groupBy("player_id")
        .agg(*exprs(days="sort_array(collect_set(date))"))
    )
    is_boundary = f"i -> coalesce(datediff(get(days, i), get(days, i - 1)) > {max_gap_days}, true)"
    runs = (
        match_days.withColumn(
            "borders", F.expr(f"filter(sequence(0, size(days)), {is_boundary})")
        )
        .selectExpr(
            "*", "posexplode(slice(borders, 2, size(borders))) AS (run_no, run_end)"
        )
        .selectExpr(
            "player_id",
            "days[borders[run_no]] AS first_date",
            "days[run_end - 1] AS last_date",
            "bigint(run_end - borders[run_no]) AS match_days",
        )
    )
    return write_updates(runs, lake, lake.analytics(ACTIVE_RUNS), ["player_id"])


def write_weekly_club_events(lake: Lake, events: DataFrame) -> DataStreamWriter:
    """Count each club's events, goals, cards and substitutions per calendar week, distinct by id.

    Streams do not support `count(DISTINCT)`, so each event is exploded into one row per counter it
    increments, and those rows are deduplicated. An event's rows go to the same partition, so they
    compress well in the shuffle and are aggregated into one partial count.
    """
    configure_large_state(lake.spark)
    counters = {"events": 1, "goals": 2, "cards": 3, "substitutions": 4}
    type_counter_expr = f"""
        CASE
            WHEN event_type = 'goal' THEN {counters["goals"]}
            WHEN event_type IN ('yellow', 'red') THEN {counters["cards"]}
            WHEN event_type = 'substitution' THEN {counters["substitutions"]}
        END"""
    exploded = (
        filter_complete_rows(events, GAME_EVENTS)
        .filter("date IS NOT NULL")
        .selectExpr(
            "club_id",
            "date_sub(date, weekday(date)) AS week_start",
            "game_event_id",
            f"explode(array({counters['events']}, {type_counter_expr})) AS counter",
        )
        .filter("counter IS NOT NULL")
    )
    group_key = ["club_id", "week_start"]
    count_exprs = {
        name: f"count_if(counter = {counter_id})"
        for name, counter_id in counters.items()
    }
    weekly_counts = (
        deduplicate_stream(exploded, tag="counter")
        .groupBy(*group_key)
        .agg(*exprs(**count_exprs))
    )
    return write_updates(weekly_counts, lake, lake.analytics(WEEKLY_EVENTS), group_key)


def write_scorer_roles(
    lake: Lake, events: DataFrame, lineups: DataFrame
) -> DataStreamWriter:
    """Join each goal to its scorer's lineup role and position, regardless of arrival order.

    Both sides are buffered in keyed state, so a batch looks up only its own games. State has a
    per-row cost and few players score, so a game's lineup entries are packed into arrays. Lineups
    too large to scan, such as those of a placeholder game, are split into narrower join scopes.
    Each goal is replicated to every scope: game, game and scorer, and game, scorer and club.
    """
    configure_join_state(lake.spark)
    goals = filter_complete_rows(events, GAME_EVENTS).filter("event_type = 'goal'")
    goals = deduplicate_stream(goals.select("game_event_id", *_SCORER_KEY, "club_id"))
    entries = fill_defaults(filter_complete_rows(lineups, GAME_LINEUPS), GAME_LINEUPS)
    packed_lineups = pack_by_key(
        entries.select("game_id", *exprs(**_LINEUP_ENTRY_COLUMNS)),
        "game_id",
        MAX_LINEUP_SIZE,
    )
    is_oversized = F.size("player") > MAX_LINEUP_SIZE
    # Zero is a wildcard. A real id of zero only adds candidates, which are checked after the join.
    small_lineups = packed_lineups.filter(~is_oversized).select(
        "*", *exprs(by_player="0L", by_club="0L")
    )
    scopes_expr = (
        "stack(3, 0L, 0L, player_id, 0L, player_id, club_id) AS (by_player, by_club)"
    )
    role_exprs = {name: f"{name}[place]" for name in _ROLE_COLUMNS}
    scorer_roles = (
        goals.selectExpr("*", scopes_expr)
        .join(
            _split_by_player(packed_lineups.filter(is_oversized)).unionByName(
                small_lineups
            ),
            _SCOPE_KEY,
        )
        .selectExpr("*", "posexplode(player) AS (place, listed_player)")
        .filter("listed_player = player_id")
        .select(
            "game_event_id",
            *_SCORER_KEY,
            *exprs(**role_exprs, own_goal="club[place] != club_id"),
        )
    )
    return write_updates(
        scorer_roles.dropDuplicates(), lake, lake.analytics(SCORER_ROLES)
    )


def _split_by_player(packed_lineups: DataFrame) -> DataFrame:
    """Split lineups into small packs per player and role, in two scopes: per club and any club.

    In the any-club scope, the min and max club ids show whether any club differs from the goal's,
    so the clubs that list a placeholder scorer are pre-aggregated before the join with its goals.
    """
    # The `any_club` flag prevents a real club id of zero from being merged with the wildcard.
    key = [*_SCOPE_KEY, "any_club", *_ROLE_COLUMNS]
    entries = (
        packed_lineups.select("game_id", F.inline(F.arrays_zip(*_LINEUP_ENTRY_COLUMNS)))
        .selectExpr("*", "stack(2, false, club, true, 0L) AS (any_club, by_club)")
        .select(
            "*", *exprs(by_player="player", least_club="club", greatest_club="club")
        )
    )
    roles = pre_aggregate_by_key(entries, key, least_club="min", greatest_club="max")
    return roles.dropDuplicates().select(
        *_SCOPE_KEY,
        *exprs(
            player="array_repeat(by_player, 2)", club="array(least_club, greatest_club)"
        ),
        *exprs(**{name: f"array_repeat({name}, 2)" for name in _ROLE_COLUMNS}),
    )


def write_season_totals(lake: Lake, appearances: DataFrame) -> DataStreamWriter:
    """Sum each player's matches, goals, assists and minutes per season over distinct appearances.

    Keyed state holds the `first` counted and the `least` (minimum) version of every appearance,
    each with its batch timestamp. A batch adds its new minimum versions and retracts the ones they
    supersede: the first version, or one from the small table of earlier revisions.
    """
    totals = lake.analytics(SEASON_TOTALS)
    revisions = lake.state("revised_appearances")
    key = list(APPEARANCES.key)
    version = sort_key_struct(APPEARANCES.columns_up_to())
    updates = (
        filter_complete_rows(appearances, APPEARANCES)
        .select(*key, *exprs(version=version, batch="current_timestamp()"))
        .groupBy(*key)
        .agg(
            *exprs(
                first="min(struct(batch, version))", least="min(struct(version, batch))"
            )
        )
        .filter("least.batch = current_timestamp()")
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        batch = materialize(batch)
        revised = batch.filter("first.batch < least.batch")
        superseded = revised.select(*key, "first.version")
        if revisions.exists():
            prior_versions = superseded.union(semi_join(revisions.read(), revised, key))
            superseded = prior_versions.groupBy(*key).agg(
                *exprs(version="min(version)")
            )
        added = batch.select("least.version.*")
        retracted = superseded.select("version.*")
        deltas = union_all(
            [_compute_season_deltas(added, +1), _compute_season_deltas(retracted, -1)]
        )
        # Write the totals first, so that a replayed batch never retracts its own revisions.
        _add_to_totals(totals, deltas, label)
        revisions.upsert(revised.select(*key, "least.version"), key, label)

    return for_each_batch(updates, lake, SEASON_TOTALS, write_batch, "update")


def _add_to_totals(totals: Table, deltas: DataFrame, label: str) -> None:
    """Apply deltas to the stored totals, deleting player-season rows left with no matches."""
    key = ["player_id", "season"]
    sum_exprs = exprs(
        **{name: f"sum({name})" for name in deltas.columns if name not in key}
    )
    updated = deltas.groupBy(*key).agg(*sum_exprs)
    if totals.exists():
        net_deltas = materialize(updated)
        updated = (
            semi_join(totals.read(), net_deltas, key)
            .unionByName(net_deltas)
            .groupBy(*key)
            .agg(*sum_exprs)
        )
    totals.upsert(updated.withColumn(DELETED_COLUMN, F.col("matches") == 0), key, label)


def _compute_season_deltas(appearances: DataFrame, sign: int) -> DataFrame:
    delta_exprs = {
        c: f"{sign} * coalesce({c}, 0)" for c in ("goals", "assists", "minutes_played")
    }
    return appearances.select(
        "player_id",
        *exprs(season=season_start_year("date"), matches=f"{sign}L", **delta_exprs),
    )
