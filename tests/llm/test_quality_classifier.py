"""Tests for the quality classifier, which trains on positive and unlabelled examples only."""

from zlib import crc32

import numpy as np
import pytest

from pitchlake.llm import jobs
from pitchlake.llm.quality_classifier import QualityClassifier, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    junk,
    make_labels,
    prose,
    stored,
)


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85])
def test_recovers_class_prior_of_known_mixture(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(3_000) < prior
    unlabelled = rng.normal(size=(3_000, 4)) - 2.5 * ~is_positive[:, None]
    model = QualityClassifier.from_signals(rng.normal(size=(1_000, 4)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.05)
    assert (
        np.mean((unlabelled @ model.weights + model.offset > 0) == is_positive) > 0.97
    )


def test_junk_is_rejected_even_at_the_end_of_a_long_text(spark):
    clean_texts = [prose(seed, 150) for seed in range(300)]
    junk_texts = [junk(seed, 150) for seed in range(300, 390)]
    trusted_df = spark.range(120).toDF("doc_id")
    model = QualityClassifier.fit(
        make_documents(spark, clean_texts + junk_texts), trusted_df
    )
    texts = [
        *clean_texts[120:],
        *junk_texts,
        f"{prose(1, 5_000)} {junk(1, 100_000)}",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(score_quality(make_documents(spark, texts), model))
    assert sum(row.accepted for row in rows[:180]) >= 177
    assert not any(row.accepted for row in rows[180:271])
    assert (
        all(0 <= row.score <= 1 for row in rows) and rows[271].score == rows[272].score
    )


def test_score_defaults_to_one_half_without_trusted_documents(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(docs, QualityClassifier.fit(docs, make_labels(spark, [])))
    assert {(row.score, row.accepted) for row in scored_df.collect()} == {(0.5, True)}


def test_training_ignores_held_out_and_negative_labels(spark):
    docs = make_documents(
        spark, [(prose if seed % 5 else junk)(seed, 40) for seed in range(120)]
    )
    labels = [int(seed % 5 > 0) for seed in range(120)]
    altered_labels = [
        1 - q if crc32(b"%d" % doc_id) % 3 == 1 else q or None
        for doc_id, q in enumerate(labels)
    ]
    model, altered_model = (
        jobs.fit_quality_classifier(docs, make_labels(spark, q))
        for q in (labels, altered_labels)
    )
    assert (
        model.weights.tolist() == altered_model.weights.tolist() and model.weights.any()
    )


def test_job_is_accurate_on_held_out_documents_of_both_classes(spark, medium_data):
    labels, rows = stored(medium_data, "labels", "quality"), jobs.quality_scores(
        spark, medium_data
    )
    rows = rows.collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for quality in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == quality
        ]
        assert np.mean([row.predicted == quality for row in held_out_rows]) >= 0.95
