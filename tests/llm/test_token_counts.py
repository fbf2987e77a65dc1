"""Tests that token counts match encoding each full text with the reference tokenizer."""

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm import jobs
from pitchlake.llm.pre_tokens import SPLIT_PATTERN
from pitchlake.llm.token_counts import ByteTokenCounter, TokenCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    stored,
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.prove(jobs.vocabulary_file(jobs.PIECE_MODEL))


def test_counts_match_tokenizer_for_edge_case_and_long_texts(spark, counter):
    texts = [*EDGE_CASE_TEXTS, prose(1, 200_000)]
    rows = collect_sorted_by_id(count_tokens(make_documents(spark, texts), counter))
    assert [row.n_tokens for row in rows] == [
        len(counter.model.encode(t or "")) for t in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.sampled_from("  ▁\nthe a") | st.characters(codec="utf-8")),
        max_size=6,
    )
)
def test_counts_match_tokenizer_for_arbitrary_texts(counter, texts):
    counts = counter.count(pa.array(texts, pa.string()))["n_tokens"]
    assert counts.tolist() == [len(counter.model.encode(text)) for text in texts]


@pytest.mark.parametrize("name", [jobs.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_byte_level_bpe_counts_match_tiktoken(spark, name):
    counter = ByteTokenCounter.prove(jobs.vocabulary_file(name))
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=counter.ranks, special_tokens={}
    )
    texts = ["the qzx of qzx", *EDGE_CASE_TEXTS, prose(1, 50_000)]
    rows = collect_sorted_by_id(count_tokens(make_documents(spark, texts), counter))
    assert [row.n_tokens for row in rows] == [
        len(encoding.encode(t or "")) for t in texts
    ]
    assert (rows[0].n_pre_tokens, rows[0].n_whole_tokens) == (4, 2)


def test_encodes_only_distinct_out_of_vocabulary_words(counter):
    encoded_words = []

    class TokenizerSpy:
        def encode(self, words, **options):
            encoded_words.extend(words)
            return counter.model.encode(words, **options)

    counts = TokenCounter(TokenizerSpy(), counter.whole_tokens).count(
        pa.array(["the qzx of qzx"])
    )
    assert encoded_words == ["qzx"]
    assert (counts["n_pre_tokens"][0], counts["n_whole_tokens"][0]) == (4, 2)


def test_rejects_model_with_token_spanning_word_boundary(tmp_path):
    model_bytes = jobs.vocabulary_file(jobs.PIECE_MODEL).read_bytes()
    invalid_model_path = tmp_path / "spanning.model"
    invalid_model_path.write_bytes(
        model_bytes.replace("▁because".encode(), "be▁cause".encode())
    )
    with pytest.raises(ValueError, match="reach across"):
        TokenCounter.prove(invalid_model_path)


def test_job_reports_bytes_tokens_and_overlong_documents(spark, medium_data, counter):
    texts = stored(medium_data, "documents", "text")
    token_counts = [len(ids) for ids in counter.model.encode(list(texts.values()))]
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in zip(texts, token_counts)
    ]
    assert [
        row[:4] for row in collect_sorted_by_id(jobs.token_counts(spark, medium_data))
    ] == expected
    assert max(token_counts) > 4096
