"""Every operator handles nulls, duplicates, conflicting column names, empty tables and retries."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pitchlake.llm import byte_bpe, jobs
from pitchlake.llm.decontamination import find_contamination
from pitchlake.llm.language_id import LanguageModel, identify_languages
from pitchlake.llm.line_templates import drop_recurring_lines
from pitchlake.llm.pseudonyms import pseudonymise
from pitchlake.llm.quality_classifier import QualityClassifier, score_quality
from pitchlake.llm.quality_rules import CalibratedModel, apply_quality_rules
from pitchlake.llm.sharding import assign_shards
from pitchlake.llm.simhash import near_duplicate_groups
from pitchlake.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import CONFLICTING_COLUMNS, make_edge_case_documents
from tests.support import inject_task_failures


def make_alternating_labels(docs):
    return docs.selectExpr("doc_id", "doc_id % 2 AS quality")


# Operators keyed by one of their output columns.
COLUMN_ADDING_OPERATORS = {
    "n_tokens": lambda docs: count_tokens(
        docs, TokenCounter.prove(jobs.vocabulary_file(jobs.PIECE_MODEL))
    ),
    "score": lambda docs: score_quality(docs, QualityClassifier.fit(docs, docs)),
    "n_lines": drop_recurring_lines,
    "slot": lambda docs: assign_shards(docs, 4),
    "spans": lambda docs: pseudonymise(docs, b"a key made up for the test"),
    "kept": lambda docs: apply_quality_rules(
        docs, CalibratedModel.fit(docs, make_alternating_labels(docs))
    ),
    "lang_pred": lambda docs: identify_languages(docs, LanguageModel.fit(docs)),
    "item_ids": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "left(text, 200) AS text")
    ),
}
OPERATORS = COLUMN_ADDING_OPERATORS | {
    "fingerprint": near_duplicate_groups,
    "ids": lambda docs: byte_bpe.encode(
        docs, byte_bpe.read_ranks(jobs.vocabulary_file(jobs.BYTE_RANKS))
    ),
}


@pytest.mark.parametrize("output", OPERATORS)
def test_returns_one_result_per_row_and_preserves_other_columns(spark, output):
    docs = make_edge_case_documents(spark).withColumn(output.upper(), F.lit("stale"))
    rows = OPERATORS[output](docs).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert all(row[output] not in (None, "stale") for row in rows)
    first, duplicate = (row for row in rows if row.doc_id == 1)
    assert first == duplicate
    if output in COLUMN_ADDING_OPERATORS:
        assert all(
            row[name] == {"mine": name} for row in rows for name in CONFLICTING_COLUMNS
        )


@pytest.mark.parametrize("output", OPERATORS)
def test_empty_input_returns_empty_output(spark, tmp_path, output):
    make_edge_case_documents(spark).limit(0).write.parquet(str(tmp_path / "empty"))
    result = OPERATORS[output](spark.read.parquet(str(tmp_path / "empty")))
    assert output in result.columns and result.collect() == []


@pytest.mark.parametrize("output", OPERATORS)
def test_task_retries_do_not_change_results(spark, output):
    docs = (
        make_edge_case_documents(spark)
        .filter("NOT doc_id <=> 6")
        .drop(*CONFLICTING_COLUMNS)
    )
    baseline, retried = (
        OPERATORS[output](df).collect() for df in (docs, inject_task_failures(docs))
    )
    assert sorted(map(repr, retried)) == sorted(map(repr, baseline))
