"""Stage-layer audits for data quality issues that per-table cleaning cannot detect."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.entities import (
    APPEARANCES,
    CLUBS,
    COMPETITIONS,
    GAME_EVENTS,
    GAME_LINEUPS,
    GAMES,
    PLAYER_VALUATIONS,
    PLAYERS,
    TRANSFERS,
    Entity,
)
from pitchlake.functions.expressions import exprs, stack
from pitchlake.functions.text import normalise_name
from pitchlake.operators.ordered import OrderedGroups
from pitchlake.operators.rows import create_literal_df, union_all
from pitchlake.operators.similar_text import find_similar_pairs
from pitchlake.reports.transfers import TRANSFER_KEY


class ForeignKey(NamedTuple):
    """A column that references the key of a parent entity."""

    entity: Entity
    column: str
    parent: Entity


FOREIGN_KEYS = (
    ForeignKey(APPEARANCES, "game_id", GAMES),
    ForeignKey(APPEARANCES, "player_id", PLAYERS),
    ForeignKey(APPEARANCES, "player_club_id", CLUBS),
    ForeignKey(APPEARANCES, "competition_id", COMPETITIONS),
    ForeignKey(CLUBS, "domestic_competition_id", COMPETITIONS),
    ForeignKey(GAME_EVENTS, "game_id", GAMES),
    ForeignKey(GAME_EVENTS, "club_id", CLUBS),
    ForeignKey(GAME_EVENTS, "player_id", PLAYERS),
    ForeignKey(GAME_LINEUPS, "game_id", GAMES),
    ForeignKey(GAME_LINEUPS, "club_id", CLUBS),
    ForeignKey(GAME_LINEUPS, "player_id", PLAYERS),
    ForeignKey(GAMES, "competition_id", COMPETITIONS),
    ForeignKey(GAMES, "home_club_id", CLUBS),
    ForeignKey(GAMES, "away_club_id", CLUBS),
    ForeignKey(PLAYER_VALUATIONS, "player_id", PLAYERS),
    ForeignKey(PLAYERS, "current_club_id", CLUBS),
    ForeignKey(TRANSFERS, "player_id", PLAYERS),
)


def count_orphan_keys(
    stage_tables: Mapping[Entity, DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count the orphan rows and distinct orphan values per foreign key, which inner joins drop.

    Each table is scanned once for all its foreign keys, and only distinct values are joined to the
    parent keys.
    """
    fk_metadata = create_literal_df(
        stage_tables[foreign_keys[0].entity].sparkSession,
        [(fk.entity.name, fk.column, fk.parent.name) for fk in foreign_keys],
        "entity string, column_name string, parent string",
    )
    value_counts = union_all(
        _count_foreign_key_values(
            stage_tables[entity], [fk for fk in foreign_keys if fk.entity is entity]
        )
        for entity in dict.fromkeys(fk.entity for fk in foreign_keys)
    )
    parent_keys = union_all(
        stage_tables[parent].select(
            *exprs(
                parent=F.lit(parent.name),
                value=f"string({parent.key[0]})",
                listed="true",
            )
        )
        for parent in dict.fromkeys(fk.parent for fk in foreign_keys)
    )
    counts = (
        value_counts.join(parent_keys, ["parent", "value"], "left")
        .groupBy(*fk_metadata.columns)
        .agg(
            *exprs(
                checked_rows="sum(count)",
                orphan_rows="sum(if(listed, 0, count))",
                orphan_keys="count_if(listed IS NULL)",
            )
        )
    )
    return fk_metadata.join(counts, fk_metadata.columns, "left").fillna(0)


def _count_foreign_key_values(
    df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the rows per distinct non-null `value` of a table's foreign keys, cast to string."""
    columns = [fk.column for fk in foreign_keys]
    counts = df.groupingSets([[column] for column in columns], *columns).count()
    fk_structs = (
        F.struct(
            F.lit(fk.entity.name).alias("entity"),
            F.lit(fk.column).alias("column_name"),
            F.lit(fk.parent.name).alias("parent"),
            F.col(fk.column).cast("string").alias("value"),
        )
        for fk in foreign_keys
    )
    return counts.select("count", F.inline(F.array(*fk_structs))).filter(
        "value IS NOT NULL"
    )


def audit_club_name_matches(transfers: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return the total fees, number of matching clubs and match status per club name in transfers.

    Fees for an 'ambiguous' name are attributed to multiple clubs. Fees for a 'misspelt' name (one
    that matches only after trimming and ignoring case) or an 'unknown' name are attributed to none.
    """
    transfer_names = (
        transfers.selectExpr(
            "explode(array(from_club_name, to_club_name)) AS club_name", "*"
        )
        .groupBy("club_name")
        .agg(*exprs(mentions="count(*)", fees="sum(greatest(transfer_fee, 0))"))
        .withColumn("loose_name", normalise_name("club_name"))
    )
    exact_counts = clubs.groupBy(*exprs(club_name="name")).agg(
        *exprs(exact_clubs="count(*)")
    )
    normalised_counts = clubs.groupBy(*exprs(loose_name=normalise_name("name"))).agg(
        *exprs(loose_clubs="count(*)")
    )
    status = """
        CASE
            WHEN exact_clubs = 1 THEN 'matched'
            WHEN exact_clubs > 1 THEN 'ambiguous'
            WHEN loose_clubs > 0 THEN 'misspelt'
            ELSE 'unknown'
        END AS status"""
    return (
        transfer_names.join(exact_counts, "club_name", "left")
        .join(normalised_counts, "loose_name", "left")
        .fillna(0)
        .selectExpr(
            "club_name", "mentions", "fees", "exact_clubs", "loose_clubs", status
        )
    )


def find_transfer_chain_gaps(transfers: DataFrame) -> DataFrame:
    """Find transfers whose selling club is not the buying club of the player's previous transfer.

    A gap means that a transfer is missing or that a club has two names. Names are compared ignoring
    case and surrounding spaces. Transfers on the same date are ordered by club name.
    """
    distinct_transfers = transfers.select(*TRANSFER_KEY).distinct()
    by_player = OrderedGroups.of(distinct_transfers, TRANSFER_KEY[:1], TRANSFER_KEY[1:])
    lagged = by_player.preceding(
        "before", "struct(transfer_date, to_club_name)", 1
    ).rows
    with_previous = lagged.selectExpr(
        *TRANSFER_KEY, "inline(before) AS (previous_date, previous_club_name)"
    )
    return with_previous.filter(
        normalise_name("previous_club_name") != normalise_name("from_club_name")
    )


def reconcile_scores(
    games: DataFrame,
    events: DataFrame,
    appearances: DataFrame,
    club_game_sides: DataFrame,
) -> DataFrame:
    """Reconcile each side's score with the goals in events, appearances and club games.

    Missing data in a source is not a conflict. Player goals may sum to less than the score, since
    own goals are not credited to any player.
    """
    side_key = ["game_id", "club_id"]
    side_exprs = [
        "'home', home_club_id, home_club_goals",
        "'away', away_club_id, away_club_goals",
    ]
    sides = games.select("game_id", stack(side_exprs, "side, club_id, score"))
    event_goals = events.groupBy(*side_key).agg(
        *exprs(goal_events="count_if(event_type = 'goal')")
    )
    event_coverage = event_goals.groupBy("game_id").agg(
        *exprs(has_events="count(goal_events) > 0")
    )
    player_goals = appearances.groupBy("game_id", *exprs(club_id="player_club_id")).agg(
        *exprs(player_goals="sum(goals)")
    )
    club_goals = club_game_sides.selectExpr(*side_key, "own_goals AS listed_goals")
    has_conflict = (
        "event_goals != score OR listed_goals != score OR player_goals > score"
    )
    return (
        sides.join(event_coverage, "game_id", "left")
        .join(event_goals, side_key, "left")
        .join(player_goals, side_key, "left")
        .join(club_goals, side_key, "left")
        .withColumn(
            "event_goals", F.expr("if(has_events, coalesce(goal_events, 0), NULL)")
        )
        .select(*sides.columns, "event_goals", "player_goals", "listed_goals")
        .withColumn("conflict", F.expr(f"coalesce({has_conflict}, false)"))
    )


def validate_lineups(lineups: DataFrame) -> DataFrame:
    """Check each lineup for 11 starters, one goalkeeper, one captain and no duplicate players."""
    players = lineups.groupBy("game_id", "club_id", "player_id").agg(
        *exprs(
            starts="any(type = 'starter')",
            keeps_goal="any(type = 'starter' AND position = 'Goalkeeper')",
            is_captain="any(team_captain = 1)",
            entries="count(*)",
        )
    )
    lineup_counts = players.groupBy("game_id", "club_id").agg(
        *exprs(
            starters="count_if(starts)",
            goalkeepers="count_if(keeps_goal)",
            captains="count_if(is_captain)",
            repeated_players="count_if(entries > 1)",
        )
    )
    is_valid = (
        "starters = 11 AND goalkeepers = 1 AND captains = 1 AND repeated_players = 0"
    )
    return lineup_counts.withColumn("is_valid", F.expr(is_valid))


def find_duplicate_players(players: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find candidate duplicate player pairs by exact date of birth and fuzzy name match."""
    match_name = F.concat_ws(
        " ", normalise_name("first_name"), normalise_name("last_name")
    )
    with_match_name = players.withColumn("match_name", match_name)
    pairs = find_similar_pairs(
        with_match_name, "player_id", "date_of_birth", "match_name", max_edits
    )
    return pairs.toDF("player_id", "other_player_id", "date_of_birth", "name_distance")
