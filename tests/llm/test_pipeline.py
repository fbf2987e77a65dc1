"""Tests that each pipeline stage removes its target data and passes the rest through unchanged."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchlake.operators.rows import create_literal_df
from pitchlake.scratch import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    junk,
    make_labels,
    prose,
)

BENCHMARK_QUESTION = prose(900, 30)
CLEAN_TEXTS = {doc_id: prose(doc_id, 150) for doc_id in range(200)}
JUNK_TEXTS = {doc_id: junk(doc_id, 150) for doc_id in range(200, 260)}
DUPLICATE_TEXTS = {
    300: CLEAN_TEXTS[50],
    301: CLEAN_TEXTS[51].replace(" ", "  ", 1).capitalize(),
}
CONTAMINATED_TEXTS = {400: f"{prose(400, 120)} {BENCHMARK_QUESTION}"}


def write_input_folder(spark, folder, texts, quality_labels):
    rows = [(doc_id, text, "aa", "web", len(text)) for doc_id, text in texts.items()]
    tables = {
        "documents": create_literal_df(spark, rows, DOCUMENT_SCHEMA),
        "labels": make_labels(spark, quality_labels),
        "benchmark": create_literal_df(
            spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts = {
        doc_id: (
            text
            if doc_id in (50, 51)
            else f"{text}\nsee also {prose(doc_id, 1)} and other pages"
        )
        for doc_id, text in CLEAN_TEXTS.items()
    }
    folder = tmp_path_factory.mktemp("planted")
    return write_input_folder(
        spark,
        folder,
        texts | JUNK_TEXTS | DUPLICATE_TEXTS | CONTAMINATED_TEXTS,
        [1] * 150,
    )


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    return write_input_folder(spark, tmp_path_factory.mktemp("unlabelled"), {}, [])


def test_each_stage_removes_only_its_target_documents(spark, planted):
    docs, removed_ids = spark.read.parquet(f"{planted}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, planted))
        assert (
            result_df.dtypes == docs.dtypes
            and result_df.filter("n_chars != length(text)").isEmpty()
        )
        removed_ids.append(
            {
                row.doc_id
                for row in docs.join(result_df, "doc_id", "left_anti").collect()
            }
        )
        docs = result_df
    assert removed_ids == [
        set(JUNK_TEXTS),
        set(),
        set(DUPLICATE_TEXTS),
        set(CONTAMINATED_TEXTS),
    ]


def test_full_pipeline_tokenizes_only_clean_texts(spark, planted):
    rows = corpus_pipeline.run(spark, planted).collect()
    expected = {
        doc_id: sha256(text.encode()).hexdigest()
        for doc_id, text in CLEAN_TEXTS.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in rows} == expected
    assert all(row.n_tokens == len(row.token_ids) > 150 for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, unlabelled, name, stage
):
    user_columns = ["score", "accepted", "n_lines", "fingerprint", "contaminated"]
    docs = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(user_columns, F.lit("x"))
    )
    result_df = stage(spark, docs, unlabelled)
    rows = result_df.collect()
    assert len(rows) == docs.count() - 2 * (name == "simhash_near_dedup")
    if name != "byte_level_bpe":
        assert result_df.dtypes == docs.dtypes
        assert all(row[column] == "x" for row in rows for column in user_columns)
        assert all(
            row[column] == {"mine": column}
            for row in rows
            for column in CONFLICTING_COLUMNS
        )


def test_empty_corpus_returns_no_rows(spark, unlabelled):
    assert corpus_pipeline.run(spark, unlabelled).collect() == []
