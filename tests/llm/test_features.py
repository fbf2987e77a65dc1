"""Tests for the sampling and feature extraction used to train the classifiers."""

import subprocess
import sys
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from pitchlake.llm import ngrams
from pitchlake.llm.language_id import LanguageModel
from pitchlake.llm.quality_classifier import QualityClassifier
from pitchlake.llm.quality_rules import CalibratedModel
from pitchlake.llm.samples import SampleBounds, sample_texts, sample_texts_balanced
from pitchlake.llm.text_signals import extract_text_features
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, prose

HASHER = ngrams.NgramHasher(characters=(1, 3), words=(2,), bits=28)


def vectors(texts):
    return [
        dict(zip(buckets[start:stop].tolist(), values[start:stop].tolist()))
        for buckets, values, offsets in HASHER.vectors(pa.array(texts, pa.string()))
        for start, stop in pairwise(offsets)
    ]


def test_squared_vector_values_equal_relative_ngram_frequencies():
    for text, vector in zip(EDGE_CASE_TEXTS, vectors(EDGE_CASE_TEXTS), strict=True):
        padded = f" {text or ''} "
        counts = Counter([*padded, *zip(padded, padded[1:], padded[2:])])
        counts.update(pairwise(padded.encode().split()))
        frequencies = sorted(count / counts.total() for count in counts.values())
        assert sorted(value**2 for value in vector.values()) == pytest.approx(
            frequencies
        )


def test_features_are_independent_of_batching_and_chunk_size(monkeypatch):
    expected_vectors = [vectors([text])[0] for text in EDGE_CASE_TEXTS]
    monkeypatch.setattr(ngrams, "_CHARACTERS_AT_ONCE", 7)
    assert vectors(EDGE_CASE_TEXTS) == expected_vectors
    expected_features = [
        extract_text_features(pa.array([text], pa.string()))[0].tolist()
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        extract_text_features(pa.array(EDGE_CASE_TEXTS)).tolist() == expected_features
    )


def test_sample_respects_bounds_and_is_independent_of_partitioning(spark):
    texts = [prose(seed, 20) for seed in range(1_000)]
    labels = spark.range(1_000).selectExpr("id AS doc_id", "id % 2 AS label")

    def draw_sample(bounds, partitions=3):
        docs = make_documents(spark, texts, partitions=partitions)
        return sample_texts(docs, labels, bounds)["text"].to_pylist()

    by_rows = draw_sample(SampleBounds(rows=100))
    by_bytes = draw_sample(SampleBounds(text_bytes=5_000))
    assert 70 < len(by_rows) <= 100 and by_rows == draw_sample(
        SampleBounds(rows=100), partitions=7
    )
    assert 4_500 < len("".join(by_bytes).encode()) <= 5_000


def test_balanced_sample_keeps_rare_labels_and_deduplicates_texts(spark):
    docs = make_documents(
        spark, [prose(seed, 20) for seed in range(1_000)] + ["copy"] * 1_000
    )
    labels = docs.selectExpr("doc_id", "if(doc_id < 20, 'rare', 'common') AS label")
    sample = sample_texts_balanced(docs, labels, SampleBounds(rows=100)).to_pydict()
    assert sample["label"].count("rare") == 20 and sample["text"].count("copy") == 1


def test_models_unpickle_without_the_library_installed(tmp_path):
    pickled_models = cloudpickle.dumps(
        [CalibratedModel, LanguageModel, QualityClassifier]
    )
    command = [
        sys.executable,
        "-E",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=pickled_models, cwd=tmp_path, check=True)
