"""Tests that SimHash fingerprints and near-duplicate groups match brute-force implementations."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pitchlake.llm import gray_index, jobs, simhash
from pitchlake.operators.rows import create_literal_df
from pitchlake.scratch import materialize_with_count
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    stored,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, is_linked):
    """Return the lowest index in each fingerprint's connected component."""
    component_ids = [None] * len(fingerprints)
    for start in range(len(fingerprints)):
        stack = [start]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = start
                stack += [
                    i
                    for i, fp in enumerate(fingerprints)
                    if is_linked(fingerprints[node], fp)
                ]
    return component_ids


def within_hamming_distance(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def make_clustered_fingerprints(count):
    rng = random.Random(1)
    fingerprints = [
        0,
        1 << 63,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(count // 3)),
    ]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


def test_fingerprints_match_brute_force_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of four", prose(1, 150_000)]
    rows = collect_sorted_by_id(simhash.with_fingerprints(make_documents(spark, texts)))
    assert [row.fingerprint % 2**64 for row in rows] == list(map(fingerprint, texts))


@pytest.mark.parametrize(
    ("block_size", "distance"), [(16, 2), (50, 3), (10_000, 2), (50, 0)]
)
def test_index_components_match_all_pairs_comparison(spark, block_size, distance):
    fingerprints = make_clustered_fingerprints(600)
    fingerprints_df = create_literal_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )
    groups_by_fp = {fp: set() for fp in fingerprints}
    for member, group in gray_index.find_linked_groups(
        fingerprints_df, distance, block_size
    ).collect():
        groups_by_fp[member].add(group)
    actual = find_connected_components(
        fingerprints, lambda left, right: groups_by_fp[left] & groups_by_fp[right]
    )
    assert actual == find_connected_components(
        fingerprints, within_hamming_distance(distance)
    )


def test_upper_index_levels_prune_most_block_pairs(spark):
    fingerprints_df = spark.range(16_000).selectExpr("xxhash64(id) AS fingerprint")
    blocks_df, n_blocks = materialize_with_count(
        gray_index._build_blocks(fingerprints_df, 16)
    )
    assert (
        gray_index._find_candidate_block_pairs(blocks_df, n_blocks, 2).count()
        < n_blocks**2 / 2 / 4
    )


def test_skewed_group_uses_min_doc_id_as_component_id(spark):
    original = prose(0, 3_000)
    duplicates = [original] * 50 + [
        f"{original} {prose(seed, 2)}" for seed in range(50)
    ]
    texts = [*(prose(seed, 30) for seed in range(1, 200)), *duplicates, None, "", " \n"]
    rows = collect_sorted_by_id(
        simhash.near_duplicate_groups(make_documents(spark, texts), block_size=32)
    )
    expected = find_connected_components(
        list(map(fingerprint, texts)), within_hamming_distance(2)
    )
    assert [row.component_id for row in rows] == expected
    assert expected.count(199) > 90 and expected[-3:] == [299] * 3


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, "a b c", "y"),
        (5, "a b c", "x"),
        (7, "A  B C", "w"),
        (None, "a b c", "v"),
    ]
    rows += [
        (5, "other words here", "u"),
        (None, "no id at all", "t"),
        (None, "no id at all", "t"),
    ]
    docs = create_literal_df(
        spark, rows, "doc_id bigint, text string, source string"
    ).repartition(3)
    assert sorted(
        row.source for row in simhash.drop_near_duplicates(docs).collect()
    ) == list("tux")


def test_job_returns_hex_fingerprints_and_component_ids(spark, medium_data):
    texts = stored(medium_data, "documents", "text")
    fingerprints = list(map(fingerprint, texts.values()))
    doc_ids = list(texts)
    assert collect_sorted_by_id(jobs.near_duplicates(spark, medium_data)) == [
        (doc_id, f"{fp:016x}", doc_ids[root])
        for doc_id, fp, root in zip(
            doc_ids,
            fingerprints,
            find_connected_components(fingerprints, within_hamming_distance(2)),
        )
    ]
