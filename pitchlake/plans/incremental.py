"""Incremental merges of CSV deliveries into existing tables, without a full rebuild.

Each merged row tracks its source delivery, file and record (`ARRIVAL_COLUMNS`), and only a later
record overwrites it. Merges are therefore idempotent, and deliveries can be merged individually or
in batches, in any order and from any folder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.concurrency import run_concurrently
from pitchlake.entities import APPEARANCES, CLUBS, GAMES, Entity
from pitchlake.functions.expressions import column_list, exprs
from pitchlake.functions.seasons import season_start_year
from pitchlake.operators.cleaning import (
    filter_complete_rows,
    filter_incomplete_rows,
    apply_stage_transforms,
)
from pitchlake.operators.dedupe import keep_first
from pitchlake.operators.joins import join_null_safe, semi_join, anti_join
from pitchlake.plans.analytics import (
    CLUBS_STATS,
    explode_games_by_club,
    summarize_club_seasons,
)
from pitchlake.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from pitchlake.sources.csv_records import (
    MALFORMED_SCHEMA,
    find_malformed_records,
    parse_valid_records,
)
from pitchlake.sources.lake import BY_SEASON, Lake
from pitchlake.sources.tables import (
    DELETED_COLUMN,
    LINEAGE_COLUMN,
    PartitionedTable,
    Table,
)

ARRIVAL_COLUMNS = {
    "delivered_on": "date",
    "file_version": "string",
    "record_id": "bigint",
}

_ARRIVAL_STRUCT_SQL = f"struct({column_list(ARRIVAL_COLUMNS)})"
_ARRIVAL_TYPE = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in ARRIVAL_COLUMNS.items())}>"
_LINEAGE_TYPE = f"struct<arrival: {_ARRIVAL_TYPE}, origin: string>"
_CLUB_SEASON_KEY = ["club_id", "season"]
_FIXTURE_COLUMNS = ["home_club_id", "away_club_id", "season"]


def parse_change_records(records: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's valid, complete records in the stage schema, plus `ARRIVAL_COLUMNS`.

    IDs of file-based records restart in every input folder, so the line number is used instead.
    """
    stable_id = F.expr("if(file_version IS NULL, record_id, record_no)")
    parsed_df = parse_valid_records(
        records.withColumn("record_id", stable_id), entity, keep=list(ARRIVAL_COLUMNS)
    )
    return apply_stage_transforms(filter_complete_rows(parsed_df, entity), entity)


def accept_changes(lake: Lake, entity: Entity, records: DataFrame) -> DataFrame:
    """Return the result of `parse_change_records`, writing rejects to the entity's errors folder."""
    malformed_table = lake.errors(entity.name, "malformed_changes", MALFORMED_SCHEMA)
    null_key_table = lake.rejects(entity, "null_key_changes")
    changes, *_ = run_concurrently(
        lake.spark,
        [
            lambda: materialize(parse_change_records(records, entity)),
            lambda: malformed_table.replace(find_malformed_records(records, entity)),
            lambda: null_key_table.replace(
                filter_incomplete_rows(parse_valid_records(records, entity), entity)
            ),
        ],
    )
    return changes


def get_latest_changes(changes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest change per key, ranked by delivery date, file version and record ID."""
    return keep_first(
        changes, key_columns, ", ".join(f"{name} DESC" for name in ARRIVAL_COLUMNS)
    )


def _with_lineage(df: DataFrame) -> DataFrame:
    """Add null lineage if missing. Full-load rows have none, so they rank older than any delivery."""
    null_lineage = F.lit(None).cast(_LINEAGE_TYPE)
    return (
        df
        if LINEAGE_COLUMN in df.columns
        else df.withColumn(LINEAGE_COLUMN, null_lineage)
    )


def _compare_with_stored(
    changes: DataFrame,
    stored_df: DataFrame,
    key_columns: list[str],
    *extra_columns: str,
) -> DataFrame:
    """Return the latest change per key, its lineage, and whether it `is_newer` than the stored row.

    The `stored` struct holds that row's `extra_columns`, or is null for a new key. The table is
    filtered to the changed keys first, so that a small delivery does not shuffle all of it.
    """
    latest_changes = get_latest_changes(changes, key_columns)
    matched_df = _with_lineage(stored_df).join(latest_changes, key_columns, "left_semi")
    stored_versions = matched_df.select(
        *key_columns, F.struct(f"{LINEAGE_COLUMN}.*", *extra_columns).alias("stored")
    )
    origin_sql = "if(stored IS NULL, 'inserted', coalesce(stored.origin, 'replaced'))"
    derived_columns = {
        LINEAGE_COLUMN: F.expr(
            f"struct({_ARRIVAL_STRUCT_SQL} AS arrival, {origin_sql} AS origin)"
        ),
        "is_newer": F.expr(f"coalesce({_ARRIVAL_STRUCT_SQL} > stored.arrival, true)"),
    }
    return (
        latest_changes.join(stored_versions, key_columns, "left")
        .withColumns(derived_columns)
        .drop(*ARRIVAL_COLUMNS)
    )


def _apply_changes(
    stored_df: DataFrame, changes: DataFrame, key_columns: list[str]
) -> DataFrame:
    return anti_join(stored_df, changes, key_columns).unionByName(
        changes.select(*stored_df.columns)
    )


def read_games_with_origin(lake: Lake) -> DataFrame:
    """Read staged games with their `origin`: 'kept' from the full load, 'replaced' or 'inserted'."""
    games = _with_lineage(lake.stage(GAMES).read(lineage=True))
    return games.withColumn(
        "origin", F.expr(f"coalesce({LINEAGE_COLUMN}.origin, 'kept')")
    ).drop(LINEAGE_COLUMN)


def merge_games(lake: Lake, changes: DataFrame) -> None:
    """Upsert changes into the games stage table, and update `clubs_stats` if it exists.

    Nothing is written if there are no new changes. The stage table is written last, so after a
    failure the changes still count as new and the next merge recomputes their club seasons.
    """
    stored_df = lake.stage(GAMES).read(lineage=True)
    new_changes, metrics = materialize_with_metrics(
        _compare_with_stored(changes, stored_df, ["game_id"], *_FIXTURE_COLUMNS).filter(
            "is_newer"
        ),
        moves="collect_set(array(if(stored IS NULL, season, stored.season), season))",
    )
    if not metrics["moves"]:
        return
    if (stats_table := lake.analytics(CLUBS_STATS.name)).exists():
        affected_seasons = {
            season for transition in metrics["moves"] for season in transition
        }
        games = stored_df.filter(_build_season_filter(affected_seasons))
        stats_table.upsert(
            _recompute_affected_club_seasons(
                lake.stage(CLUBS).read(), games, new_changes
            ),
            _CLUB_SEASON_KEY,
        )
    lake.stage(GAMES).upsert(new_changes.drop("stored", "is_newer"), GAMES.key)


def _recompute_affected_club_seasons(
    clubs: DataFrame, games: DataFrame, changes: DataFrame
) -> DataFrame:
    """Recompute stats for the club seasons in the old or new version of each changed game.

    Stats are re-aggregated from those seasons' games, because a nullable sum cannot be reversed
    by subtraction. A club season with no remaining games is marked as deleted.
    """
    game_versions = changes.select(*_FIXTURE_COLUMNS).union(
        changes.select("stored.*").select(*_FIXTURE_COLUMNS)
    )
    affected_keys = materialize(
        explode_games_by_club(game_versions).select(*_CLUB_SEASON_KEY).distinct()
    )
    game_results = games.select(
        "game_id", *_FIXTURE_COLUMNS, "home_club_goals", "away_club_goals"
    )
    club_games = explode_games_by_club(
        _apply_changes(game_results, changes, ["game_id"])
    )
    season_stats = summarize_club_seasons(
        clubs, semi_join(club_games, affected_keys, _CLUB_SEASON_KEY)
    )
    updates = join_null_safe(affected_keys, season_stats, _CLUB_SEASON_KEY, "left")
    return updates.withColumn(DELETED_COLUMN, F.expr("total_matches IS NULL"))


class PlayerHistory:
    """SCD Type 2 history of each player's club and market value.

    Every delivered state is stored alongside the history, even if it changed nothing. This allows
    a late-arriving delivery to be inserted in order between two existing ones.
    """

    _TRACKED = ("current_club_id", "market_value_in_eur")

    def __init__(self, lake: Lake):
        self.versions: Table = lake.analytics("player_history")
        self._states = lake.state("player_states")

    def start(self, players: DataFrame) -> None:
        """Initialize the history with one undated version per staged player."""
        null_arrival_exprs = (
            f"{dtype}(NULL) AS {name}" for name, dtype in ARRIVAL_COLUMNS.items()
        )
        self._states.replace(
            players.selectExpr("player_id", *self._TRACKED, *null_arrival_exprs)
        )
        self.versions.replace(self._versions_of(self._states.read()))

    def merge(self, changes: DataFrame) -> None:
        """Rebuild and upsert the versions of only those players with a new state.

        States are written last, so that they still count as new on a retry after a failure.
        """
        stored_states = self._states.read()
        matched_states = semi_join(
            stored_states, changes.select("player_id").distinct(), ["player_id"]
        )
        combined_states = matched_states.selectExpr("*", "false AS is_new").unionByName(
            changes.selectExpr(*stored_states.columns, "true AS is_new")
        )
        order_by = "file_version DESC, record_id DESC, is_new"
        latest_states = keep_first(
            combined_states, ["player_id", "delivered_on"], order_by
        )
        has_new_state = F.expr("any(is_new) OVER (PARTITION BY player_id)")
        states, row_count = materialize_with_count(
            latest_states.withColumn("is_new", has_new_state)
            .filter("is_new")
            .drop("is_new")
        )
        if row_count:
            self.versions.upsert(self._versions_of(states), ["player_id"])
            self._states.upsert(states, ["player_id"])

    def _versions_of(self, states: DataFrame) -> DataFrame:
        # Each player has one state per delivery date, which bounds the window partition size.
        window_sql = "OVER (PARTITION BY player_id ORDER BY delivered_on NULLS FIRST)"
        tracked_sql = f"struct({column_list(self._TRACKED)})"
        is_unchanged = F.expr(f"{tracked_sql} <=> lag({tracked_sql}) {window_sql}")
        return (
            states.withColumn("unchanged", is_unchanged)
            .filter("NOT unchanged")
            .selectExpr(
                "player_id",
                f"bigint(row_number() {window_sql}) AS version",
                *self._TRACKED,
                "delivered_on AS valid_from",
                f"lead(delivered_on) {window_sql} AS valid_to",
            )
        )


class AppearancesBySeason:
    """Staged appearances partitioned by season, so a merge rewrites only affected partitions."""

    def __init__(self, lake: Lake):
        staged_types = {
            name: APPEARANCES.columns[name] for name in APPEARANCES.staged_columns
        }
        column_types = staged_types | {
            LINEAGE_COLUMN: _LINEAGE_TYPE,
            "season": "bigint",
        }
        schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
        path = lake.path(BY_SEASON, "appearances_stage")
        self.table = PartitionedTable(lake.spark, path, schema, "season")

    def start(self, appearances: DataFrame) -> None:
        """Initialize the table with staged appearances."""
        self.table.replace(
            _with_lineage(appearances).withColumn("season", season_start_year("date"))
        )

    def merge(self, changes: DataFrame) -> DataFrame:
        """Merge changes and return each season's before and after row counts and `touched` flag.

        A season is `touched` if a change belongs to it or moves a row out of it. Its partition is
        rewritten only if such a change is newer than the stored row.
        """
        before_df = self.table.read(lineage=True)
        changes = changes.withColumn("season", season_start_year("date"))
        old_season_sql = "if(stored IS NULL, season, stored.season)"
        compared_df, metrics = materialize_with_metrics(
            _compare_with_stored(changes, before_df, ["appearance_id"], "season"),
            moves=f"collect_set(struct(array({old_season_sql}, season) AS seasons, is_newer))",
        )
        transitions = metrics["moves"]
        affected_seasons = {
            season for transition in transitions for season in transition.seasons
        }
        stale_seasons = {
            season
            for transition in transitions
            if transition.is_newer
            for season in transition.seasons
        }
        if stale_seasons:
            stored_df = before_df.filter(_build_season_filter(stale_seasons))
            merged_df = _apply_changes(
                stored_df, compared_df.filter("is_newer"), ["appearance_id"]
            )
            self.table.replace_partitions(merged_df, stale_seasons)
        summary_df = _summarize_season_changes(before_df, self.table.read())
        return summary_df.withColumn(
            "touched", F.coalesce(_build_season_filter(affected_seasons), F.lit(False))
        )


def _summarize_season_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    combined_df = before_df.selectExpr("season", "goals", "false AS is_after").union(
        after_df.selectExpr("season", "goals", "true AS is_after")
    )
    return combined_df.groupBy("season").agg(
        *exprs(
            rows_before="count_if(NOT is_after)",
            rows_after="count_if(is_after)",
            goals_after="coalesce(sum(if(is_after, goals, 0)), 0)",
        )
    )


def _build_season_filter(seasons: set[int | None]) -> Column:
    in_seasons = F.col("season").isin(list(seasons - {None}))
    return in_seasons | F.isnull("season") if None in seasons else in_seasons
