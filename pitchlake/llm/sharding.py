"""Sharding with guaranteed balance, using consistent hashing with bounded loads.

As in Mirrokni et al. (SODA 2018), each shard owns many virtual nodes on a hash ring. A document is
assigned to the first shard with spare capacity, probing clockwise from the hash of its text. Adding
a shard or some documents therefore reassigns few existing documents.

All documents in one arc of the ring share a probe sequence, so allocation is computed once per arc
from its document count. One distributed sort of the keys then gives each document its position in
the allocation order.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchlake.llm.columns import document_key, text_key, join_document_results
from pitchlake.operators.joins import with_group_aggregates
from pitchlake.operators.ordered import add_row_numbers
from pitchlake.scratch import materialize, materialize_with_count

VIRTUAL_NODES = 1024


def build_hash_ring(
    num_shards: int, virtual_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ring points and the shard that owns each. A shard's points never change."""
    node_names = (
        f"{shard}/{node}".encode()
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    points = np.fromiter(map(xxh64_intdigest, node_names), np.uint64).view(np.int64)
    order = np.argsort(points)
    return points[order], order // virtual_nodes


def compute_shard_capacities(num_docs: int, num_shards: int, slack: float) -> list[int]:
    """Split a total capacity of `ceil(num_docs * (1 + slack))` as evenly as possible."""
    base_capacity, remainder = divmod(
        ceil(num_docs * (1 + Fraction(str(slack)))), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add `shard`, `slot` (contiguous from 0 per shard) and `home_shard` (the first shard probed).

    No shard exceeds `1 + slack` times the average load, rounded up. With zero slack, shard sizes
    differ by at most one; with more slack, fewer documents overflow from their home shard.

    Duplicate texts hash to the same point and are assigned before all unique texts, so they share a
    shard unless duplicates alone fill it. Null and empty texts are treated as equal, and null is a
    valid id. Rows with the same id and text count as one document and share a slot.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    points, owners = build_hash_ring(num_shards, virtual_nodes)

    @F.arrow_udf("bigint")
    def find_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(points, hashes.to_numpy()) % len(points))

    keys = docs.select(document_key().alias("key"), text_key().alias("content"))
    keys, num_docs = materialize_with_count(keys.distinct())
    keys = with_group_aggregates(keys, ["content"], is_unique="count(*) = 1")
    keys = materialize(
        keys.select("key", "is_unique", find_arc(F.xxhash64("content")).alias("arc"))
    )
    numbered_keys = add_row_numbers(keys, ["is_unique", "arc", "key"], "turn")
    # Safe to collect: there are at most two rows per ring point.
    arc_counts = sorted(keys.groupBy("is_unique", "arc").count().collect())
    runs = _allocate_arcs_to_shards(
        [row[1:] for row in arc_counts],
        owners,
        compute_shard_capacities(num_docs, num_shards, slack),
    )

    @F.arrow_udf("shard int, slot bigint, home_shard int")
    def find_assignment(row_numbers: pa.Array) -> pa.Array:
        row_numbers = row_numbers.to_numpy()
        first_row, shard, first_slot, home_shard = runs[
            :, np.searchsorted(runs[0], row_numbers, "right") - 1
        ]
        fields = [
            shard.astype(np.int32),
            first_slot + row_numbers - first_row,
            home_shard.astype(np.int32),
        ]
        return pa.StructArray.from_arrays(fields, ["shard", "slot", "home_shard"])

    assignments = numbered_keys.select("key", find_assignment("turn").alias("place"))
    field_names = find_assignment.returnType.names
    return join_document_results(
        docs,
        document_key(),
        assignments,
        lambda row: {n: row.place[n] for n in field_names},
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new `output_dir` as Parquet, partitioned by `shard`.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir, mode="errorifexists")


def _allocate_arcs_to_shards(
    arc_counts: list[tuple[int, int]], owners: np.ndarray, capacities: list[int]
) -> np.ndarray:
    """Allocate each arc's documents to shards with spare capacity, probing clockwise.

    Returns one column per contiguous run of documents: first row number, shard, first slot and
    home shard.
    """
    loads = [0] * len(capacities)
    runs = []
    row_number = 1
    available_points = np.arange(len(owners))
    for arc, remaining in arc_counts:
        while remaining:
            shard = owners[
                available_points[
                    np.searchsorted(available_points, arc) % len(available_points)
                ]
            ]
            allocated = min(remaining, capacities[shard] - loads[shard])
            if allocated:
                runs.append((row_number, shard, loads[shard], owners[arc]))
            else:
                available_points = available_points[owners[available_points] != shard]
            loads[shard] += allocated
            row_number += allocated
            remaining -= allocated
    return np.array(runs, np.int64).reshape(-1, 4).T.copy()
