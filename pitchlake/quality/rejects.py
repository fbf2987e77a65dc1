"""Classification and repair of rows rejected during staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.entities import APPEARANCES, Entity
from pitchlake.functions.expressions import column_list, exprs, literal
from pitchlake.operators.cleaning import (
    filter_complete_rows,
    filter_incomplete_rows,
    is_incomplete_sql,
    is_missing_sql,
)
from pitchlake.operators.dedupe import DuplicateCandidates
from pitchlake.operators.joins import join_lookup, semi_join
from pitchlake.scratch import materialize

# An appearance id has the format `<game_id>_<player_id>`.
_APPEARANCE_ID_PATTERN = r"\A([0-9]{1,18})_([0-9]{1,18})\z"


def find_null_key_rejects(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return raw rows with missing required values, listing those columns in `null_columns`."""
    name_exprs = (
        f"if({is_missing_sql(entity, c)}, {literal(c)}, NULL)" for c in entity.required
    )
    null_columns = F.concat_ws(",", *map(F.expr, name_exprs))
    return filter_incomplete_rows(raw_df, entity).withColumn(
        "null_columns", null_columns
    )


def find_duplicate_rejects(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the raw rows dropped when deduplicating by key.

    `reject_reason` is 'copy' for an exact duplicate of the retained row, and 'conflict' for a row
    that differs from it.
    """
    candidates = DuplicateCandidates.among(
        filter_complete_rows(raw_df, entity), entity.key
    )
    row_struct = f"struct({column_list(raw_df.columns)})"
    retained = candidates.winners().select(*entity.key, *exprs(_kept=row_struct))
    joined = join_lookup(candidates.losers(), retained, entity.key)
    reason = f"if({row_struct} = _kept, 'copy', 'conflict')"
    return joined.select(*raw_df.columns, *exprs(reject_reason=reason))


def repair_appearances(
    rejects: DataFrame, games: DataFrame, lineups: DataFrame
) -> DataFrame:
    """Backfill missing keys in rejected appearances and flag completed rows as `repaired`.

    Game and player ids are derived from the appearance id, and vice versa. The competition is
    looked up in games, and the club in lineups if it is unambiguous. Existing values are never
    overwritten.
    """

    def fill_from_appearance_id(column: str, group_index: int) -> Column:
        extracted = f"try_cast(regexp_extract(appearance_id, r'{_APPEARANCE_ID_PATTERN}', {group_index}) AS BIGINT)"
        return F.expr(f"coalesce({column}, {extracted})")

    rebuilt_id = F.expr(
        "coalesce(appearance_id, concat(string(game_id), '_', string(player_id)))"
    )
    with_ids = materialize(
        rejects.withColumns(
            {
                "game_id": fill_from_appearance_id("game_id", 1),
                "player_id": fill_from_appearance_id("player_id", 2),
                "appearance_id": rebuilt_id,
            }
        )
    )
    join_keys = ["game_id", "player_id"]
    missing_club_keys = (
        with_ids.filter("player_club_id IS NULL").select(*join_keys).distinct()
    )
    club_lookup = (
        semi_join(lineups, missing_club_keys, join_keys)
        .groupBy(*join_keys)
        .agg(*exprs(listed_club="if(min(club_id) = max(club_id), min(club_id), NULL)"))
    )
    competition_lookup = games.selectExpr(
        "game_id", "competition_id AS listed_competition"
    )
    with_competition = join_lookup(with_ids, competition_lookup, ["game_id"], "left")
    filled = join_lookup(with_competition, club_lookup, join_keys, "left").withColumns(
        {
            "competition_id": F.coalesce("competition_id", "listed_competition"),
            "player_club_id": F.coalesce("player_club_id", "listed_club"),
        }
    )
    return filled.select(
        *rejects.columns, *exprs(repaired=f"NOT {is_incomplete_sql(APPEARANCES)}")
    )
