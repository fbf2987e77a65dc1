"""Tests that shard assignment matches sequential consistent hashing with bounded loads."""

from bisect import bisect_left
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from pitchlake.llm import jobs, sharding
from pitchlake.llm.columns import document_key, text_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    stored,
)
from tests.support import settings

UNIQUE_TEXTS = [f"text {number}" for number in range(3_000)]


def assert_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assigns_documents_to_next_shard_on_ring_with_capacity(
    spark, small_groups_are_hot, slack
):
    docs = make_documents(spark, [*UNIQUE_TEXTS[:500], *EDGE_CASE_TEXTS, *["copy"] * 9])
    keyed_df = docs.withColumns({"key": document_key(), "content": text_key()})
    hashed_df = keyed_df.selectExpr("*", "xxhash64(content) AS point")
    rows = sharding.assign_shards(hashed_df, 7, slack, virtual_nodes=3).collect()

    points, owners = (array.tolist() for array in sharding.build_hash_ring(7, 3))
    capacities = sharding.compute_shard_capacities(len(rows), 7, slack)
    loads = Counter()
    content_counts = Counter(row.content for row in rows)

    def get_ring_index(row):
        return bisect_left(points, row.point) % len(points)

    for row in sorted(
        rows,
        key=lambda row: (
            content_counts[row.content] == 1,
            get_ring_index(row),
            row.key,
        ),
    ):
        probe_order = owners[get_ring_index(row) :] + owners
        shard = next(shard for shard in probe_order if loads[shard] < capacities[shard])
        assert (row.home_shard, row.shard, row.slot) == (
            probe_order[0],
            shard,
            loads[shard],
        )
        loads[shard] += 1
    assert any(row.shard != row.home_shard for row in rows)


@pytest.mark.parametrize(
    "texts",
    [UNIQUE_TEXTS[:3], UNIQUE_TEXTS[:1000] + ["hot"] * 500],
    ids=["few rows", "a third are copies"],
)
def test_shard_row_counts_differ_by_at_most_one(spark, texts):
    assert_balanced_and_contiguous(
        sharding.assign_shards(make_documents(spark, texts), 16).collect(), 16
    )


def test_adding_a_shard_reassigns_few_documents(spark):
    before, after = (
        collect_sorted_by_id(
            sharding.assign_shards(make_documents(spark, UNIQUE_TEXTS), n)
        )
        for n in (16, 17)
    )
    assert (
        sum(old.shard != new.shard for old, new in zip(before, after))
        < len(UNIQUE_TEXTS) * 2 / 17
    )


def test_only_rows_with_the_same_id_and_text_share_a_slot(spark):
    docs = make_documents(spark, ["a", "a", "b", "a", "b"], ids=[1, 1, 1, None, None])
    slot_counts = Counter(row.slot for row in sharding.assign_shards(docs, 1).collect())
    assert sorted(slot_counts) == [0, 1, 2, 3] and sorted(slot_counts.values()) == [
        1,
        1,
        1,
        2,
    ]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded_df = sharding.assign_shards(make_documents(spark, UNIQUE_TEXTS[:300]), 3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    texts = []
    for shard in range(3):
        parts = map(
            pq.ParquetFile, sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        )
        rows = [row for part in parts for row in part.read().to_pylist()]
        assert [row["slot"] for row in rows] == list(range(100))
        texts += [row["text"] for row in rows]
    assert sorted(texts) == sorted(UNIQUE_TEXTS[:300])


def test_job_balances_shards_and_colocates_duplicates(spark, medium_data):
    texts, rows = stored(medium_data, "documents", "text"), jobs.shard_manifest(
        spark, medium_data
    )
    rows = collect_sorted_by_id(rows)
    assert_balanced_and_contiguous(rows, 16)
    assert [(row.doc_id, row.size, row.text_crc32) for row in rows] == [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
