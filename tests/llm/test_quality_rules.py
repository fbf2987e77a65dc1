"""Tests that quality metrics are exact and the classifier is accurate and calibrated."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from pitchlake.llm import jobs
from pitchlake.llm.ngrams import sigmoid
from pitchlake.llm.quality_rules import (
    CalibratedModel,
    apply_quality_rules,
    fit_platt_scaling,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    make_labels,
    prose,
    stored,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    ]


@pytest.fixture(scope="module")
def untaught(spark):
    return CalibratedModel.fit(make_documents(spark, []), make_labels(spark, []))


def test_metrics_match_brute_force(spark, untaught):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaaé  \n#", k=rng.randrange(300))) for _ in range(100)
    ]
    texts += [*EDGE_CASE_TEXTS, *["p q r s t"] * 3, prose(1, 150_000, vocabulary=20)]
    rows = collect_sorted_by_id(
        apply_quality_rules(make_documents(spark, texts), untaught)
    )
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == list(
        map(brute_force, texts)
    )


def test_values_exactly_at_threshold_pass(spark, untaught):
    def make_text(n_unique_words, repeats=0):
        return " ".join(map(str, range(n_unique_words))) + " a b c d e" * repeats

    docs = make_documents(
        spark, [make_text(10), make_text(9), make_text(40, 2), make_text(39, 2)]
    )
    rows = collect_sorted_by_id(apply_quality_rules(docs, untaught))
    assert [row.kept for row in rows] == [True, False, True, False]
    assert {row.probability for row in rows} == {0.5}


def test_single_class_model_predicts_smoothed_prior(spark):
    docs = make_documents(spark, [prose(seed, 20) for seed in range(9)])
    model = CalibratedModel.fit(docs, make_labels(spark, [1] * 8 + [None]))
    probabilities = [
        row.probability for row in apply_quality_rules(docs, model).collect()
    ]
    assert probabilities == pytest.approx([0.9] * 9)


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    is_positive = rng.random(20_000) < sigmoid(0.4 * margins + 1)
    assert fit_platt_scaling(margins, is_positive) == pytest.approx((0.4, 1), abs=0.05)


def test_job_is_accurate_on_held_out_documents_of_both_classes(spark, medium_data):
    texts = stored(medium_data, "documents", "text")
    labels = stored(medium_data, "labels", "quality")
    rows = collect_sorted_by_id(jobs.quality_verdicts(spark, medium_data))
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == [
        *map(brute_force, texts.values())
    ]
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if crc32(b"%d" % row.doc_id) % 3 == 1]
    for quality in (0, 1):
        probabilities = np.array(
            [
                row.probability
                for row in held_out_rows
                if labels.get(row.doc_id) == quality
            ]
        )
        assert (
            np.mean((probabilities >= 0.5) == quality) >= 0.9
            and np.mean((probabilities - quality) ** 2) < 0.1
        )
