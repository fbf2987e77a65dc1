"""Community detection using a parallel Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain. Once modularity
stops improving, each community is collapsed into a single node and the process repeats.
"""

import math
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame

from pitchlake.functions.expressions import exprs, literal, stack
from pitchlake.operators.joins import join_lookup, with_group_aggregates
from pitchlake.operators.rows import coalesce_for_workload
from pitchlake.scratch import materialize, materialize_with_metrics, release

# Only this percentage of nodes may move per pass; otherwise neighbours would keep swapping labels.
MOVING_PERCENT = 70
MIN_GAIN = 0.005
MAX_PASSES_WITHOUT_GAIN = 3


class _Graph(NamedTuple):
    """A symmetric edge list in which each edge has the `degree` of its source node."""

    stored: DataFrame
    size: int
    total_weight: float

    @property
    def edges(self) -> DataFrame:
        return coalesce_for_workload(self.stored, self.size)


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign a `community` to each `node` of an undirected graph.

    `edges` has the columns `source`, `target` and a positive `weight`. Community labels are node
    IDs, and the result is deterministic.
    """
    both_directions = stack(["source, target", "target, source"], "source, target")
    graph = _build_graph(edges.select(both_directions, "weight"))
    assignments = materialize(_init_singleton_communities(graph).drop("degree"))
    while graph.size and (best := _move_nodes(graph)):
        stale = (assignments, graph.stored, best)
        labels = coalesce_for_workload(best, graph.size)
        assignments = materialize(_relabel(assignments, "community", labels))
        graph = _build_graph(
            _relabel(_relabel(graph.edges, "source", labels), "target", labels)
        )
        release(*stale)
    release(graph.stored)
    return assignments


def _build_graph(edges: DataFrame) -> _Graph:
    """Merge parallel edges and add self-loops so each node's own community is a candidate."""
    with_self_loop = "stack(2, target, double(weight), source, 0D) AS (target, weight)"
    merged = edges.selectExpr("source", with_self_loop).groupBy("source", "target")
    merged = merged.agg(*exprs(weight="sum(weight)"))
    materialized, metrics = materialize_with_metrics(
        with_group_aggregates(merged, ["source"], degree="sum(weight)"),
        size="count(*)",
        total_weight="sum(weight)",
    )
    return _Graph(materialized, **metrics)


def _init_singleton_communities(graph: _Graph) -> DataFrame:
    self_loops = graph.edges.filter("source = target")
    return self_loops.selectExpr("source AS node", "degree", "source AS community")


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    labels = labels.selectExpr(f"node AS {column}", "community AS _label")
    return (
        join_lookup(df, labels, [column])
        .drop(column)
        .withColumnRenamed("_label", column)
    )


def _move_nodes(graph: _Graph) -> DataFrame | None:
    """Run the local moving phase and return the labelling with the highest modularity.

    Return None if it does not improve on singleton communities by at least `MIN_GAIN`.
    """
    labels = best = _init_singleton_communities(graph)
    history: list[float] = []
    for iteration in count():
        current = coalesce_for_workload(
            labels.select("node", "degree", "community"), graph.size
        )
        proposed, metrics = materialize_with_metrics(
            _propose_moves(graph, current, iteration),
            modularity="sum(modularity)",
            possible_gain="sum(possible_gain)",
        )
        is_best = metrics["modularity"] > max(history, default=-math.inf)
        best, discarded = (labels, best) if is_best else (best, labels)
        release(discarded)
        labels = proposed
        history.append(metrics["modularity"])
        recent_gain = max(history) - max(
            history[:-MAX_PASSES_WITHOUT_GAIN], default=-math.inf
        )
        if min(recent_gain, metrics["possible_gain"]) < MIN_GAIN:
            break
    has_improved = max(history) >= history[0] + MIN_GAIN
    release(labels, None if has_improved else best)
    return best if has_improved else None


def _propose_moves(graph: _Graph, labels: DataFrame, iteration: int) -> DataFrame:
    """Return each node's next community and its contribution to the current `modularity`."""
    total = literal(graph.total_weight)
    nodes = with_group_aggregates(labels, ["community"], volume="sum(degree)")
    candidates = (
        join_lookup(
            graph.edges,
            nodes.selectExpr("node AS target", "community", "volume"),
            ["target"],
        )
        .groupBy("source", "degree", "community", "volume")
        .agg(
            *exprs(
                tie="sum(if(source != target, weight, 0))",
                tie_with_loop="sum(weight)",
                is_own="any(source = target)",
            )
        )
        .selectExpr(
            "*", f"tie - degree * (volume - if(is_own, degree, 0)) / {total} AS fit"
        )
    )
    may_move = f"pmod(xxhash64(source, 'pass {iteration}'), 100) < {MOVING_PERCENT}"
    return candidates.groupBy(*exprs(node="source"), "degree").agg(
        *exprs(
            community=f"max(struct(is_own OR {may_move}, fit, is_own, community)).community",
            modularity=f"sum(if(is_own, tie_with_loop - degree * volume / {total}, 0)) / {total}",
            possible_gain=f"2 * (max(fit) - max(if(is_own, fit, NULL))) / {total}",
        )
    )
