"""Hamming-distance search over 64-bit fingerprints, using a tree in Gray-code order.

This is the HA-Index of Tang et al. (EDBT 2015). When sorted by Gray rank, adjacent fingerprints
share many bits. Each tree node stores the masked bit pattern common to all its fingerprints, so the
distance accumulated from the root is a lower bound for the whole subtree. A node is pruned as soon
as that bound exceeds the maximum distance.

The lower levels of the tree are fixed-size blocks, searched in NumPy. The upper levels are
DataFrames, traversed with joins. Blocks are split by rank, so a dense cluster of similar
fingerprints cannot overload a task, and nothing is collected or broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs
from pitchlake.operators.ordered import add_row_numbers
from pitchlake.scratch import materialize_with_count

BLOCK_SIZE = 1 << 15

_FANOUT = 4
_MAX_FRONTIER = 1 << 15
_SHIFTS = (1, 2, 4, 8, 16, 32)


def find_linked_groups(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (`fingerprint`, `group`) edges with the same connected components as the link graph.

    Two of the distinct `fingerprints` are linked if at most `max_distance` bits differ. Each block
    search reduces its links to groups, so a dense cluster yields a row per member, not per pair.
    """
    blocks, n_blocks = materialize_with_count(_build_blocks(fingerprints, block_size))
    targets = blocks.selectExpr("node AS other", "ones", "zeros")
    within_distance = f"bit_count(probe & zeros | ~probe & ones) <= {max_distance}"
    block_probes = (
        _find_candidate_block_pairs(blocks, n_blocks, max_distance)
        .join(targets, "other")
        .join(blocks.selectExpr("node AS one", "members"), "one")
        .selectExpr(
            "other AS node", f"filter(members, probe -> {within_distance}) AS probes"
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_pair in zip(batch["probes"], batch["members"]):
                matches = _search_block(
                    *(side.values.to_numpy() for side in block_pair), max_distance
                )
                yield pa.record_batch(list(matches), ["fingerprint", "group"])

    # Searches are CPU-heavy for their input size, so AQE must not coalesce these partitions.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_members = blocks.select("node", "members").hint("shuffle_hash")
    joined = block_probes.repartition(n_partitions, "node").join(block_members, "node")
    return joined.mapInArrow(search_partition, "fingerprint bigint, group bigint")


def _build_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Build blocks of `members` in Gray order, with masks of their shared `ones` and `zeros`."""
    ranked = fingerprints.selectExpr("fingerprint", "fingerprint AS rank")
    for shift in _SHIFTS:
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    unsigned_sort_key = F.expr("rank ^ shiftleft(1L, 63)")
    numbered = add_row_numbers(
        ranked.withColumn("rank", unsigned_sort_key), ["rank"], "place"
    )
    return numbered.groupBy(*exprs(node=f"(place - 1) div {block_size}")).agg(
        *exprs(
            ones="bit_and(fingerprint)",
            zeros="bit_and(~fingerprint)",
            members="sort_array(collect_list(struct(rank, fingerprint))).fingerprint",
        )
    )


def _find_candidate_block_pairs(
    nodes: DataFrame, n_nodes: int, max_distance: int
) -> DataFrame:
    """Return a level's node pairs (`one <= other`) whose shared bits do not rule out a link."""
    if n_nodes <= 1:
        return nodes.selectExpr("node AS one", "node AS other")
    parent_sql = f"node div {_FANOUT}"
    parents = nodes.groupBy(*exprs(node=parent_sql)).agg(
        *exprs(ones="bit_and(ones)", zeros="bit_and(zeros)")
    )
    pairs = _find_candidate_block_pairs(*materialize_with_count(parents), max_distance)
    for join_key, child_alias in (("one", "a"), ("other", "b")):
        children = nodes.select(
            *exprs(**{join_key: parent_sql, child_alias: "struct(node, ones, zeros)"})
        )
        pairs = pairs.join(children, join_key)
    lower_bound_sql = "bit_count(a.ones & b.zeros | a.zeros & b.ones)"
    candidates = pairs.filter(
        f"a.node <= b.node AND {lower_bound_sql} <= {max_distance}"
    )
    return candidates.selectExpr("a.node AS one", "b.node AS other")


class GrayTree:
    """A search tree over Gray-ordered fingerprints. A node's mask omits bits fixed by its parent."""

    def __init__(self, fingerprints: np.ndarray):
        self.size = len(fingerprints)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones, zeros = fingerprints, ~fingerprints
        while len(ones) > 1:
            padding = (0, -len(ones) % _FANOUT)
            child_ones = np.pad(ones, padding, "edge").reshape(-1, _FANOUT)
            child_zeros = np.pad(zeros, padding, "edge").reshape(-1, _FANOUT)
            ones = np.bitwise_and.reduce(child_ones, 1)
            zeros = np.bitwise_and.reduce(child_zeros, 1)
            self.levels.insert(
                0, ((child_ones | child_zeros) & ~(ones | zeros)[:, None], child_ones)
            )
        self.levels.insert(0, ((ones | zeros)[:, None], ones[:, None]))

    def near(
        self, probes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the indices of probe-fingerprint pairs within `max_distance`, in bounded batches."""
        probe_indices = np.arange(len(probes))
        stack = [
            (
                0,
                probe_indices,
                np.zeros_like(probe_indices),
                np.zeros(len(probes), np.uint8),
            )
        ]
        while stack:
            depth, probe_indices, nodes, distances = stack.pop()
            if depth == len(self.levels):
                yield probe_indices[nodes < self.size], nodes[nodes < self.size]
                continue
            # Padding nodes lead to indices beyond the last fingerprint.
            masks, patterns = (
                table.take(nodes, 0, mode="clip") for table in self.levels[depth]
            )
            increments = np.bitwise_count(
                (probes[probe_indices, None] ^ patterns) & masks
            )
            child_distances = (distances[:, None] + increments).ravel()
            frontier = np.flatnonzero(child_distances <= max_distance)
            for start in range(0, len(frontier), _MAX_FRONTIER):
                chunk = frontier[start : start + _MAX_FRONTIER]
                rows, child_offsets = np.divmod(chunk, masks.shape[1])
                children = nodes[rows] * _FANOUT + child_offsets
                stack.append(
                    (depth + 1, probe_indices[rows], children, child_distances[chunk])
                )


def _search_block(probes: np.ndarray, block: np.ndarray, max_distance: int) -> tuple:
    """Return the fingerprints linked across two blocks, each with its component's minimum."""
    members, member_indices = np.unique(
        np.concatenate([probes, block]), return_inverse=True
    )
    roots = np.arange(len(members))
    tree = GrayTree(block.view(np.uint64))
    for probe_indices, match_indices in tree.near(probes.view(np.uint64), max_distance):
        roots = _union_pairs(
            roots,
            member_indices[probe_indices],
            member_indices[len(probes) + match_indices],
        )
    is_linked = np.bincount(roots)[roots] > 1
    return members[is_linked], members[roots[is_linked]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the pairs with union-find and return each member's root, the minimum of its set."""
    while (roots[left] != roots[right]).any():
        min_roots, max_roots = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
