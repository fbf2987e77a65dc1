"""Exact k-nearest-neighbour search for low-dimensional vectors, without a cross join.

Points are partitioned into cells with roughly equal counts. A search within each point's own cell
gives an upper bound on its neighbour distances, and only cells within that radius are then probed.
"""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs, quoted
from pitchlake.operators import box_tree
from pitchlake.operators.joins import join_lookup
from pitchlake.scratch import materialize_with_count

SITES_PER_CELL = 2000

# Cell boundaries are fitted to a bounded sample. They affect only performance, not results.
_SAMPLES_PER_CELL = 32
_MAX_SAMPLES = 500_000

# Pickle the tree module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(box_tree)


def nearest_neighbours(
    points: DataFrame, id_col: str, vector_col: str, count: int
) -> DataFrame:
    """Return each point's `count` nearest neighbours as `place`, `neighbour_id` and `distance`.

    Distances are Euclidean. IDs must be bigint and vectors must be arrays of finite doubles. Points
    with identical vectors share one search, and only `count + 1` of them are indexed, since the
    rest could only tie with those.
    """
    points = points.select(*exprs(id=quoted(id_col), spot=quoted(vector_col)))
    duplicate_rank = F.expr("row_number() OVER (PARTITION BY spot ORDER BY id)")
    index_points, total = materialize_with_count(
        points.withColumn("copy_no", duplicate_rank).where(f"copy_no <= {count + 1}")
    )
    candidates = _search_cells(index_points, total, count + 1)
    distance_rank = F.expr(
        "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id)"
    )
    top_k = (
        candidates.withColumn("nearness", distance_rank)
        .where(f"nearness <= {count + 1}")
        .groupBy("id")
        .agg(*exprs(closest="sort_array(collect_list(struct(distance, neighbour_id)))"))
    )
    neighbours_sql = (
        f"slice(filter(closest, other -> other.neighbour_id != id), 1, {count})"
    )
    return (
        join_lookup(
            points, index_points.join(top_k, "id").select("spot", "closest"), ["spot"]
        )
        .selectExpr("id", f"posexplode({neighbours_sql}) AS (place, other)")
        .selectExpr("id", "place + 1L AS place", "other.neighbour_id", "other.distance")
        .withColumnRenamed("id", id_col)
    )


def _search_cells(points: DataFrame, total: int, count: int) -> DataFrame:
    """Return a superset of the `count` nearest points for the first point with each vector."""
    fraction = min(
        _SAMPLES_PER_CELL / SITES_PER_CELL, _MAX_SAMPLES / max(total, 1), 1.0
    )
    sample = np.array(
        [row.spot for row in points.select("spot").sample(fraction, seed=0).collect()]
    )
    tree = box_tree.BoxTree(sample, _SAMPLES_PER_CELL)

    @F.pandas_udf("bigint")
    def assign_cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(tree.box_of(np.stack(vectors)))

    def route_queries(cell_points: pd.DataFrame) -> pd.DataFrame:
        queries = cell_points.loc[cell_points["copy_no"] == 1, ["id", "spot"]]
        vectors = np.stack(queries["spot"])
        _, distances = box_tree.find_k_nearest(
            np.stack(cell_points["spot"]), vectors, count
        )
        radii = (
            distances[:, -1]
            if len(cell_points) >= count
            else np.full(len(vectors), np.inf)
        )
        query_idx, cell_idx = tree.boxes_near(vectors, radii)
        return queries.iloc[query_idx].assign(cell=cell_idx)

    def search_cell(cell_rows: pd.DataFrame) -> pd.DataFrame:
        is_indexed = cell_rows["copy_no"].notna()
        cell_points = cell_rows[is_indexed].sort_values("id")
        queries = cell_rows[~is_indexed]
        if cell_points.empty:
            return pd.DataFrame()
        indices, distances = box_tree.find_k_nearest(
            np.stack(cell_points["spot"]), np.stack(queries["spot"]), count
        )
        return pd.DataFrame(
            {
                "id": queries["id"].to_numpy().repeat(indices.shape[1]),
                "neighbour_id": cell_points["id"].to_numpy()[indices.ravel()],
                "distance": distances.ravel(),
            }
        )

    points_with_cell = points.withColumn("cell", assign_cell("spot"))
    routed_queries = points_with_cell.groupBy("cell").applyInPandas(
        route_queries, "id bigint, spot array<double>, cell bigint"
    )
    points_and_queries = points_with_cell.unionByName(
        routed_queries, allowMissingColumns=True
    )
    return points_and_queries.groupBy("cell").applyInPandas(
        search_cell, "id bigint, neighbour_id bigint, distance double"
    )
