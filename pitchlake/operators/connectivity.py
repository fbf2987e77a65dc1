"""Graph connectivity through shared groups, without generating all pairs within a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import stack
from pitchlake.operators.joins import join_lookup, with_group_aggregates
from pitchlake.operators.rows import coalesce_for_workload, union_all
from pitchlake.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# Compact completed BFS levels into one table at this interval to keep the final query plan small.
LEVELS_PER_TABLE = 32


def connected_components(
    memberships: DataFrame, member: str, group_col: str
) -> DataFrame:
    """Label each member with its `component`: the smallest member reachable via shared groups.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014), so the number of
    iterations grows logarithmically rather than linearly with path length.
    """
    members = memberships.select(F.col(member).alias("child"), group_col)
    edges = with_group_aggregates(members, [group_col], parent="min(child)")
    previous_edges = fingerprint = None
    while True:
        edges, metrics = materialize_with_metrics(
            edges.filter("child != parent").select("child", "parent").distinct(),
            edges="count(*)",
            checksum="bit_xor(xxhash64(child, parent))",
        )
        release(previous_edges)
        if metrics == fingerprint:
            break
        previous_edges, fingerprint = edges, metrics
        edges = _small_star(_large_star(coalesce_for_workload(edges, metrics["edges"])))
    with_roots = members.select("child").distinct().join(edges, "child", "left")
    return with_roots.select("child", F.coalesce("parent", "child")).toDF(
        member, "component"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric = edges.select(
        stack(["child, parent", "parent, child"], "node, neighbour")
    )
    neighbours = with_group_aggregates(
        symmetric, ["node"], parent="least(min(neighbour), node)"
    )
    return neighbours.filter("neighbour > node").selectExpr(
        "neighbour AS child", "parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = with_group_aggregates(edges, ["child"], least="min(parent)")
    return neighbours.selectExpr(
        "if(parent = least, child, parent) AS child", "least AS parent"
    )


def compute_hop_distances(
    sources: DataFrame, memberships: DataFrame, member: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return members reachable from `sources` and their minimum `hops`, by breadth-first search.

    Members that share a group are one hop apart. `memberships` is read twice per level, so it
    should be materialized.
    """
    frontier = materialize(
        sources.select(member).withColumn("hops", F.lit(0).cast("bigint"))
    )
    levels = [frontier]
    hops = 0
    while True:
        hops += 1
        groups = (
            join_lookup(memberships, frontier, [member], "left_semi")
            .select(*group_cols)
            .distinct()
        )
        neighbours = (
            join_lookup(memberships, groups, group_cols, "left_semi")
            .select(member)
            .distinct()
        )
        # The graph is undirected, so any visited neighbour is in one of the last two levels.
        unvisited = neighbours.join(union_all(levels[-2:]), member, "left_anti")
        frontier, size = materialize_with_count(
            unvisited.withColumn("hops", F.lit(hops).cast("bigint"))
        )
        if not size:
            return union_all(levels)
        if len(levels) > LEVELS_PER_TABLE:
            *completed_levels, _ = levels
            levels = [materialize(union_all(completed_levels)), levels[-1]]
            release(*completed_levels)
        levels.append(frontier)
