"""Tests that automaton matches agree with brute force and spans index into the original text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from pitchlake.llm import decontamination, jobs
from pitchlake.llm.decontamination import BenchmarkMatcher, find_contamination
from pitchlake.llm.words import Words
from pitchlake.operators.rows import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
)
from tests.support import assert_rows_equal, get_physical_plan, query_duckdb


def make_benchmark(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window_words=13):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(window_words, len(item))
        windows = {
            tuple(item[start : start + size]) for start in range(len(item) - size + 1)
        }
        for start in range(len(words)) if size else ():
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "max_text_bytes", [400, 1 << 19], ids=["several passes", "one pass"]
)
def test_contamination_matches_brute_force(spark, max_text_bytes):
    rng = random.Random(0)
    items = [
        (i, prose(i, size))
        for i, size in [(2, 30), (10, 13), (11, 12), (7, 40), (7, 20)]
    ]
    items += [
        (3, items[0][1]),
        (4, None),
        (5, "?!"),
        (None, "one two"),
        (6, "again again"),
    ]
    texts = [*EDGE_CASE_TEXTS, "one", "two", f"{prose(50, 50_000)} {items[1][1]}"]
    for seed in range(100, 160):
        _, item = rng.choice(items[:5])
        passage = item.split()[rng.randrange(3) : rng.randrange(10, 40)]
        texts.append(f"{prose(seed, rng.randrange(400))} {' - '.join(passage).title()}")
    docs = make_documents(spark, texts)
    benchmark_df = make_benchmark(spark, items)
    rows = collect_sorted_by_id(
        find_contamination(docs, benchmark_df, max_text_bytes=max_text_bytes)
    )
    assert [(r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows] == [
        brute_force_contamination(text, items) for text in texts
    ]
    assert {(r.n_hit > 0, r.contaminated) for r in rows} == {(0, 0), (1, 0), (1, 1)}


@pytest.mark.parametrize("window_words", [1, 2, 5, 8, 13])
def test_window_matches_at_every_offset(spark, window_words):
    long_item_words = prose(1, 45).split()
    short_item = prose(2, -(-window_words // 2))
    items = [
        (1, " ".join(long_item_words)),
        (2, short_item),
        (3, f"{short_item} {prose(3, 20)}"),
    ]
    windows = [
        long_item_words[start : start + window_words - trim]
        for start in range(45)
        for trim in (0, 1)
    ]
    texts = (
        [" ".join(window) for window in windows]
        + [f"x {' '.join(window)} y" for window in windows]
        + [short_item]
    )
    result_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, items),
        window_words=window_words,
    )
    assert [
        (r.n_words, r.n_hit, r.item_ids, r.contaminated)
        for r in collect_sorted_by_id(result_df)
    ] == [brute_force_contamination(text, items, window_words) for text in texts]


def test_automaton_size_is_bounded_by_benchmark_size():
    items = [Row(item_id=str(i), text=prose(i, 60)) for i in range(50)]
    n_nodes = BenchmarkMatcher.of(items, 13).automaton.get_stats()["nodes_count"]
    assert n_nodes < 1.1 * sum(len(item.text.encode()) for item in items)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(decontamination, "_digest", lambda passage: np.uint64(0))
    matcher = BenchmarkMatcher.of(
        [Row(item_id="1", text="a b c d"), Row(item_id="2", text="a b e")], 3
    )
    assert list(matcher.find(Words.of(pa.array(["a b x a b e"])))) == [(3, 6, {"2"})]


def test_multiple_passes_leave_one_materialized_copy_of_corpus(spark, steps):
    benchmark_df = make_benchmark(spark, [(i, prose(i, 20)) for i in range(4)])
    result_df = find_contamination(
        make_documents(spark, [prose(3, 20)]), benchmark_df, max_text_bytes=120
    )
    assert result_df.first().item_ids == ["3"]
    assert len(list(steps.iterdir())) == 1


def test_question_and_answer_spans_use_original_character_offsets(spark):
    schema = "item_id string, question string, answer string"
    benchmark_df = create_literal_df(
        spark, [("q1", "Où est la gare?", "Près du café")], schema
    )
    text = '🙂 Il dit: "Où  EST\nla gare"... puis --- près, du café!'
    (row,) = find_contamination(
        make_documents(spark, [text]), benchmark_df, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.stop] for span in row.spans] == [
        "Où  EST\nla gare",
        "près, du café",
    ]
    assert [(span.first_word, span.n_words) for span in row.spans] == [(3, 4), (8, 3)]


def test_matches_respect_word_and_document_boundaries(spark):
    docs = make_documents(
        spark, ["someone two", "one twofold", "so one", "two more"], partitions=1
    )
    sorted_df = docs.sortWithinPartitions("doc_id")
    result_df = find_contamination(sorted_df, make_benchmark(spark, [(1, "one two")]))
    assert [row.n_hit for row in result_df.collect()] == [0, 0, 0, 0]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    docs = make_documents(spark, ["hit" + " x" * 19, "hit" + " x" * 20])
    rows = collect_sorted_by_id(
        find_contamination(docs, make_benchmark(spark, [(1, "hit")]))
    )
    assert [row.contaminated for row in rows] == [True, False]


def test_empty_benchmark_flags_no_documents(spark):
    (row,) = find_contamination(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_job_matches_reference_sql_in_one_pass_without_shuffle(spark, small_data):
    result_df = jobs.benchmark_overlap(spark, small_data)
    assert_rows_equal(
        result_df.drop("spans"),
        query_duckdb(small_data, jobs.BENCHMARK_OVERLAP_SQL).fetchall(),
    )
    plan = get_physical_plan(result_df.filter("contaminated"))
    assert result_df.filter("contaminated").count() > 0
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
