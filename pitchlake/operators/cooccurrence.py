"""Find frequently co-occurring members without generating all pairs in oversized groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import column_list, exprs, quoted
from pitchlake.operators.joins import join_lookup
from pitchlake.scratch import materialize, materialize_with_count

# Groups up to this size are expanded into pairs directly, which bounds the fan-out per row.
MAX_DIRECT_SIZE = 32

# After prefix filtering, oversized groups are self-joined in tiles of this many members per side.
TILE_SIZE = 256


def find_cooccurring_pairs(
    memberships: DataFrame, group_cols: Sequence[str], member_col: str, min_shared: int
) -> DataFrame:
    """Return member pairs (`first` < `second`), with one row per shared group.

    Pairs that share at least `min_shared` groups are returned with all of those groups; pairs below
    the threshold may be omitted. Duplicate memberships count once.
    """
    group_cols = list(group_cols)
    members = materialize(
        memberships.select(*group_cols, *exprs(member=quoted(member_col)))
    )
    sizes = members.groupBy(*group_cols).agg(*exprs(size="count(*)"))
    oversized, oversized_count = materialize_with_count(
        sizes.filter(f"size > {MAX_DIRECT_SIZE}")
    )
    if not oversized_count:
        return _generate_pairs_within_groups(members, group_cols)
    direct = _generate_pairs_within_groups(
        members.join(oversized, group_cols, "left_anti"), group_cols
    )
    oversized_rows = materialize(join_lookup(members.distinct(), oversized, group_cols))
    candidates = direct.select("first", "second").union(
        _candidates(oversized_rows, group_cols, min_shared)
    )
    return direct.unionByName(
        _find_shared_oversized_groups(candidates.distinct(), oversized_rows, group_cols)
    )


def _find_shared_oversized_groups(
    pairs: DataFrame, members: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return one row per pair and shared oversized group.

    The join starts from the member with fewer groups, so a member of very many groups does not
    increase the fan-out for its partners.
    """
    group_counts = members.groupBy("member").count()
    for side in ("first", "second"):
        pairs = join_lookup(pairs, group_counts.toDF(side, f"{side}_groups"), [side])
    rarer_first = (
        "if(first_groups <= second_groups, array(first, second), array(second, first))"
    )
    pairs = pairs.selectExpr(
        f"{rarer_first}[0] AS member", f"{rarer_first}[1] AS other"
    )
    probes = join_lookup(pairs, members.select(*group_cols, "member"), ["member"])
    shared = join_lookup(
        probes,
        members.selectExpr(*group_cols, "member AS other"),
        [*group_cols, "other"],
    )
    ordered_pair = exprs(first="least(member, other)", second="greatest(member, other)")
    return shared.select(*group_cols, *ordered_pair)


def _generate_pairs_within_groups(
    members: DataFrame, group_cols: list[str]
) -> DataFrame:
    return (
        members.groupBy(*group_cols)
        .agg(*exprs(members="sort_array(collect_set(member))"))
        .selectExpr("*", "posexplode(members) AS (place, first)")
        .selectExpr(
            *group_cols,
            "first",
            "explode(slice(members, place + 2, size(members))) AS second",
        )
    )


def _candidates(
    members: DataFrame, group_cols: list[str], min_shared: int
) -> DataFrame:
    """Return candidate pairs that may reach `min_shared` in oversized groups alone.

    Uses prefix filtering: a qualifying pair's smallest shared group is not among either member's
    `min_shared - 1` largest groups. Those groups, which would produce most pairs, can be pruned.
    """
    largest_first = f"PARTITION BY member ORDER BY size DESC, {column_list(group_cols)}"
    ranked = members.withColumn("place", F.expr(f"row_number() OVER ({largest_first})"))
    prefix = members.join(
        ranked.filter(f"place < {min_shared}"), [*group_cols, "member"], "left_anti"
    )
    num_buckets = f"ceil(size / {TILE_SIZE})"
    bucket = f"pmod(xxhash64(member), {num_buckets})"
    all_buckets = f"explode(sequence(0, {num_buckets} - 1))"
    left = prefix.select(
        *group_cols, *exprs(first="member", row=bucket, column=all_buckets)
    )
    right = prefix.select(
        *group_cols, *exprs(second="member", row=all_buckets, column=bucket)
    )
    pairs = left.join(right.hint("merge"), [*group_cols, "row", "column"])
    return pairs.filter("first < second").select("first", "second")
