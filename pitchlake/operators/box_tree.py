"""A balanced k-d tree over a NumPy array, used by the nearest-neighbour search tasks."""

import numpy as np

_LEAF_SIZE = 16
_QUERIES_PER_BLOCK = 2048


class BoxTree:
    """A k-d tree that splits at the median of the highest-variance axis.

    Splitting continues while both halves have at least `leaf_size` points. Each box is a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.depth = max(len(points) // leaf_size, 1).bit_length() - 1
        self.boxes = [np.arange(len(points))]
        axes, split_values = [], []
        for _ in range(self.depth):
            children = []
            for indices in self.boxes:
                axis = points[indices].var(axis=0).argmax()
                left, right = np.array_split(
                    indices[points[indices, axis].argsort()], 2
                )
                axes.append(axis)
                split_values.append(points[left[-1], axis])
                children += [left, right]
            self.boxes = children
        self._axes = np.array(axes)
        self._cuts = np.array(split_values)

    def box_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = (
                2 * node + 1 + (points[point_idx, self._axes[node]] > self._cuts[node])
            )
        return node - len(self._axes)

    def boxes_near(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, leaf) index pairs that include every leaf within each point's radius."""
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            offset = points[point_idx, self._axes[node]] - self._cuts[node]
            go_left = offset <= radii[point_idx]
            go_right = offset >= -radii[point_idx]
            point_idx = np.concatenate([point_idx[go_left], point_idx[go_right]])
            node = np.concatenate([2 * node[go_left] + 1, 2 * node[go_right] + 2])
        return point_idx, node - len(self._axes)


def find_k_nearest(
    points: np.ndarray, queries: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's `count` nearest points (all, if fewer)."""
    count = min(count, len(points))
    tree = BoxTree(points, max(_LEAF_SIZE, count))
    # Pad the leaves to equal size with a sentinel point at infinity.
    padded = np.vstack([points, np.full(points.shape[1], np.inf)])
    leaves = np.full((len(tree.boxes), len(tree.boxes[0])), len(points))
    for leaf, members in zip(leaves, tree.boxes, strict=True):
        leaf[: len(members)] = members

    indices, distances = [], []
    for block in np.array_split(queries, len(queries) // _QUERIES_PER_BLOCK + 1):
        local_dists = np.linalg.norm(
            padded[leaves[tree.box_of(block)]] - block[:, None], axis=2
        )
        radii = np.sort(local_dists, axis=1)[:, count - 1]
        query_idx, leaf = tree.boxes_near(block, radii)
        candidate_dists = np.linalg.norm(
            padded[leaves[leaf]] - block[query_idx, None], axis=2
        )
        pair_idx, slot_idx = np.nonzero(candidate_dists <= radii[query_idx, None])
        order = np.lexsort((candidate_dists[pair_idx, slot_idx], query_idx[pair_idx]))
        query_starts = np.searchsorted(
            query_idx[pair_idx][order], np.arange(len(block))
        )
        top_k = order[query_starts[:, None] + np.arange(count)]
        indices.append(leaves[leaf[pair_idx[top_k]], slot_idx[top_k]])
        distances.append(candidate_dists[pair_idx[top_k], slot_idx[top_k]])
    return np.vstack(indices), np.vstack(distances)
