"""Iterative solvers for large sparse linear systems, with one join and aggregation per iteration.

The solution vector stays distributed. Only a few aggregates reach the driver to check convergence.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs, literal, stack
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.rows import coalesce_for_workload, union_all
from pitchlake.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

ITERATIONS_PER_QUERY = 10
MAX_QUERIES = 1000

# Second-order Richardson momentum, tuned for edge weights that sum to 95% of the diagonal.
_MOMENTUM = 1.5

# Lower bound on magnitudes, because a relative tolerance cannot be met for a value of 0.
_EPSILON = 1e-9


class _FixedPointSolver:
    """Iterates toward the fixed point of `value = constant + weighted sum of neighbor values`.

    Edges are (`source`, `target`, `weight`) rows. Each node also gets a self-loop with a null
    weight that propagates its own state. Each iteration therefore reads the state only once, and
    the query plan grows linearly with the number of iterations.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame, momentum: float = 1.0):
        self_loops = nodes.selectExpr("node AS source", "node AS target")
        all_edges, self._size = materialize_with_count(union_all([edges, self_loops]))
        self._links = coalesce_for_workload(all_edges, self._size)
        state = {
            c: f"max(if(weight IS NULL, {c}, NULL))"
            for c in ("constant", "value", "previous")
        }
        rhs = "sum(coalesce(weight * value, constant))"
        self._next_state = exprs(
            constant=state["constant"],
            value=f"{state['previous']} + {literal(momentum)} * ({rhs} - {state['previous']})",
            previous=state["value"],
            shortfall=f"{rhs} - {state['value']}",
        )

    def improve(self, estimates: DataFrame) -> DataFrame:
        """Run one batch of iterations, starting from each `node`'s `constant` and `value`.

        `shortfall` is the residual: the equation's right-hand side minus the returned value.
        """
        state = coalesce_for_workload(
            estimates.selectExpr("*", "value AS previous"), self._size
        )
        for _ in range(ITERATIONS_PER_QUERY):
            messages = join_lookup(
                self._links, state.withColumnRenamed("node", "source"), ["source"]
            )
            state = messages.groupBy(*exprs(node="target")).agg(*self._next_state)
        # The residual lags by one iteration, so return the previous value to match it.
        return state.selectExpr("node", "constant", "previous AS value", "shortfall")


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each `node`'s PageRank `score` from edges (`source`, `target`, positive `weight`).

    Teleportation and dangling nodes add the same constant to every node. That constant only scales
    the solution, so each query adjusts it to fit the current values, and scores are normalized at
    the end. Each score's relative error is within `tolerance`.
    """
    edges = materialize(
        edges.groupBy("source", "target").agg(*exprs(weight="sum(double(weight))"))
    )
    endpoints = edges.select(stack(["source, weight", "target, 0D"], "node, outgoing"))
    nodes, count = materialize_with_count(
        endpoints.groupBy("node").agg(*exprs(outgoing="sum(outgoing)"))
    )
    if not count:
        return nodes.selectExpr("node", "0D AS score")
    transitions = join_lookup(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).selectExpr(
        "source", "target", f"{literal(damping)} * weight / outgoing AS weight"
    )
    solver = _FixedPointSolver(transitions, nodes)

    # Relative residuals accumulate along random walks into a node; this bounds their mean length.
    walk_length = (1 + math.log(count / (1 - damping))) / (1 - damping)
    previous_state = None
    state = nodes.selectExpr("node", "1D AS constant", "1D AS value")
    for _ in range(MAX_QUERIES):
        state, metrics = materialize_with_metrics(
            solver.improve(state),
            worst="max(abs(shortfall) / value)",
            total="sum(value)",
            suitable="avg(constant - shortfall)",
        )
        release(previous_state)
        if metrics["worst"] * walk_length <= tolerance:
            return state.selectExpr(
                "node", f"value / {literal(metrics['total'])} AS score"
            )
        previous_state = state
        state = state.withColumn("constant", F.lit(metrics["suitable"]))
    raise RuntimeError("PageRank did not converge")


def solve_diagonally_dominant(
    equations: DataFrame, edges: DataFrame, margin: float, tolerance: float = 5e-4
) -> DataFrame:
    """Solve a symmetric, strictly diagonally dominant system for each `node`'s `value`.

    Each row of `equations` (`node`, `diagonal`, `total`) states that `diagonal` times the node's
    value, minus the weighted sum over its incoming `edges` (`source`, `target`, `weight`), equals
    `total`. Every diagonal must exceed the sum of its edge weights by at least `margin`.

    Fixed-point iteration converges slowly on small, tightly coupled clusters, so it is used as a
    conjugate gradient preconditioner. The error is bounded by the maximum residual divided by the
    margin (Varah, 1975). The solver stops once that bound is at most `tolerance` times the smallest
    absolute value.
    """
    equations = materialize(equations)
    scaled = join_lookup(
        edges, equations.withColumnRenamed("node", "target"), ["target"]
    ).selectExpr("source", "target", "weight / diagonal AS weight")
    preconditioner = _FixedPointSolver(scaled, equations, _MOMENTUM)
    state = equations.selectExpr(
        "node",
        "diagonal",
        "0D AS solution",
        "total AS residual",
        "0D AS step",
        "0D AS step_effect",
    )
    previous_state = None
    for _ in range(MAX_QUERIES):
        proposed, metrics = materialize_with_metrics(
            _propose_correction(state, preconditioner),
            worst="coalesce(max(abs(residual - effect)), 0)",
            smallest=f"greatest(min(abs(solution + correction)), {literal(_EPSILON)})",
            slope="sum(correction * residual)",
            curvature="sum(correction * effect)",
            overlap="sum(correction * step_effect)",
            step_curvature="sum(step * step_effect)",
        )
        release(previous_state)
        if metrics["worst"] / margin <= tolerance * metrics["smallest"]:
            return proposed.selectExpr("node", "solution + correction AS value")
        previous_state = proposed
        state = _apply_conjugate_step(proposed, metrics)
    raise RuntimeError("the linear system did not converge")


def _propose_correction(
    state: DataFrame, preconditioner: _FixedPointSolver
) -> DataFrame:
    """Add a proposed `correction` and its `effect`, the amount it would reduce the residual by."""
    residual_system = state.selectExpr(
        "node", "residual / diagonal AS constant", "0D AS value"
    )
    return state.join(preconditioner.improve(residual_system), "node").selectExpr(
        *state.columns,
        "value AS correction",
        "residual - shortfall * diagonal AS effect",
    )


def _apply_conjugate_step(proposed: DataFrame, metrics: dict[str, float]) -> DataFrame:
    """Take a conjugate gradient step that combines the proposed correction and previous step."""
    beta = (
        -metrics["overlap"] / metrics["step_curvature"]
        if metrics["step_curvature"]
        else 0.0
    )
    step_size = metrics["slope"] / (metrics["curvature"] + beta * metrics["overlap"])
    step = f"{literal(step_size)} * (correction + {literal(beta)} * step)"
    effect = f"{literal(step_size)} * (effect + {literal(beta)} * step_effect)"
    updated_columns = exprs(
        solution=f"solution + {step}",
        residual=f"residual - {effect}",
        step=step,
        step_effect=effect,
    )
    return proposed.select("node", "diagonal", *updated_columns)
