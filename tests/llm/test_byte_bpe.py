"""Byte-level BPE token ids match tiktoken and decode back to the original text."""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm import byte_bpe, jobs, packing
from pitchlake.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from pitchlake.operators.rows import create_literal_df
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    stored,
)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(jobs.vocabulary_file(jobs.BYTE_RANKS))


def make_reference_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("block_bytes", [200, byte_bpe.BLOCK_BYTES])
def test_edge_case_and_long_texts_round_trip(spark, ranks, block_bytes):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000)]
    encoded = byte_bpe.encode(
        make_documents(spark, texts), ranks, block_bytes=block_bytes
    )
    with_ids_copy = encoded.selectExpr("*", "ids AS kept")
    rows = collect_sorted_by_id(
        byte_bpe.decode(with_ids_copy, byte_bpe.build_token_table(spark, ranks))
    )
    expected = make_reference_encoding(ranks).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert [row.kept for row in rows] == expected
    assert [row.id_bytes for row in rows] == [
        np.array(ids, "<u4").tobytes() for ids in expected
    ]
    assert [row.decoded.decode() for row in rows] == [text or "" for text in texts]


def test_custom_split_pattern_propagates_to_tasks(spark, ranks):
    pattern = r"\d{1,3}|\D"
    texts = ["12345 and so on", ""]
    encoded = collect_sorted_by_id(
        byte_bpe.encode(make_documents(spark, texts), ranks, pattern)
    )
    assert [row.ids for row in encoded] == make_reference_encoding(
        ranks, pattern
    ).encode_ordinary_batch(texts)


def test_null_and_empty_texts_have_no_ids(spark, ranks):
    encoded = byte_bpe.encode(make_documents(spark, [None, ""]), ranks)
    assert [row.ids for row in encoded.collect()] == [[], []]


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\d{1,3}|\D"])
def test_splitter_matches_regex_findall(pattern):
    split = make_splitter(pattern)
    fragments = [*"  ''\n\xa0stmdrvel7.é", "'re", "'ll", "'ve"]
    text_strategy = st.lists(
        st.sampled_from(fragments) | st.characters(codec="utf-8")
    ).map("".join)

    @settings(deadline=None, database=None, derandomize=True, max_examples=500)
    @given(st.lists(text_strategy, max_size=8))
    def check_split(texts):
        words, offsets = split(pa.array(texts, pa.string()))
        actual = [
            words[start:stop].cast("string").to_pylist()
            for start, stop in pairwise(offsets)
        ]
        assert actual == [regex.findall(pattern, text) for text in texts]

    check_split()


def test_merge_matches_tiktoken(ranks):
    whole_word_encoding = make_reference_encoding(ranks, "(?s).+")

    @settings(deadline=None, database=None, derandomize=True, max_examples=500)
    @given(
        st.text(st.sampled_from("aaeet .=0") | st.characters(codec="utf-8"), min_size=1)
    )
    def check_merge(word):
        assert byte_bpe.merge(
            word.encode(), ranks
        ) == whole_word_encoding.encode_ordinary(word)

    check_merge()


def test_each_distinct_word_is_merged_once_per_job(spark, ranks, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(byte_bpe, "merge", lambda word, ranks: calls.add(1) or [0])
    docs = make_documents(spark, ["a b c a b", "a c d"] * 30, partitions=5)
    assert len(byte_bpe.encode(docs, ranks, block_bytes=100).collect()) == 60
    assert calls.value == len({"a", " a", " b", " c", " d"})


def test_cache_overflow_recomputes_identical_ids(spark, ranks, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    original_merge = byte_bpe.merge
    monkeypatch.setattr(
        byte_bpe,
        "merge",
        lambda word, ranks: calls.add(1) or original_merge(word, ranks),
    )
    text = prose(1, 300)
    encoded = byte_bpe.encode(
        make_documents(spark, [text] * 3), ranks, block_bytes=100, memo_bytes=500
    )
    assert [row.ids for row in encoded.collect()] == [
        make_reference_encoding(ranks).encode_ordinary(text)
    ] * 3
    assert 1 < calls.value / len(set(regex.findall(SPLIT_PATTERN, text))) < 3


def test_decode_handles_rows_spanning_batches_and_unknown_ids(spark, ranks):
    a, b = ranks[b"a"], ranks[b"b"]
    rows = [(0, [a, b] * 4), (1, None), (2, []), (3, [a, 999_999, None, b]), (4, [b])]
    df = create_literal_df(spark, rows, "doc_id bigint, ids array<int>").coalesce(1)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        decoded = collect_sorted_by_id(
            byte_bpe.decode(df, byte_bpe.build_token_table(spark, ranks))
        )
    assert [row.decoded.decode() for row in decoded] == ["abababab", "", "", "a�b", "b"]


@pytest.mark.parametrize("numbers", [[], [0], [254, 255, 256, 2**32 - 1] * 3])
def test_pack_numbers_round_trip(numbers):
    unpacked, trailer = packing.unpack_numbers(
        packing.pack_numbers(np.uint32(numbers), b"end")
    )
    assert (unpacked.tolist(), trailer.tobytes()) == (numbers, b"end")


def test_pack_words_round_trip():
    words = [b"", b"\x00\xff", b"x" * 70_000]
    assert (
        packing.unpack_words(packing.pack_words(pa.array(words))).to_pylist() == words
    )


def test_job_reports_digests_of_ids_and_decoded_text(spark, small_data, ranks):
    texts = stored(small_data, "documents", "text")
    encoded = make_reference_encoding(ranks).encode_ordinary_batch(list(texts.values()))
    assert collect_sorted_by_id(jobs.token_round_trips(spark, small_data)) == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(texts.items(), encoded)
    ]
