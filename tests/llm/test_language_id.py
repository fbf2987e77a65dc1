"""Tests for error-correcting output codes and language identification on unseen texts."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from pitchlake.llm import jobs
from pitchlake.llm.language_id import (
    LanguageModel,
    generate_codewords,
    identify_languages,
)
from pitchlake.operators.rows import create_literal_df
from tests.llm.corpus import collect_sorted_by_id, make_documents, stored

# Synthetic languages, each with a different alphabet.
ALPHABETS = {
    "aa": "abcde",
    "bb": "cdefg",
    "cc": "αβγδε",
    "dd": "日本語中文",
    "ee": "aceuz",
}


def generate_text(language, seed, n_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=4)) for _ in range(n_words)
    )


def fit_language_model(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = create_literal_df(
        spark, rows_with_ids, "doc_id bigint, text string, lang string"
    )
    return LanguageModel.fit(docs)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, seed), language)
        for language in ALPHABETS
        for seed in range(20)
    ]
    return fit_language_model(
        spark, [*rows, (None, "xx"), ("123", "yy"), ("no label", None)]
    )


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (4, 4), (6, 16), (7, 12), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = generate_codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        >= distance
    )
    assert (codewords.any(axis=0) & ~codewords.all(axis=0)).all()


def test_decoding_corrects_three_bit_errors(model):
    for flipped_bits in combinations(range(model.code.shape[1]), 3):
        margins = np.where(model.code, 4.0, -4.0)
        margins[:, flipped_bits] *= -1
        assert model.losses(margins).argmin(axis=1).tolist() == list(range(5))


def test_decoding_applies_bit_weights(model):
    codewords = np.array([[True, True], [False, False]])
    margins = np.array([[2.0, -3.0]])
    for weights, expected_class in [([1, 1], 1), ([1.8, 0.2], 0)]:
        weighted_model = replace(
            model, code=codewords, bit_weights=np.array([weights] * 2)
        )
        assert weighted_model.losses(margins).argmin() == expected_class


def test_unseen_documents_are_classified_using_full_text(spark, model):
    texts = [generate_text(language, 99) for language in ALPHABETS]
    texts += [
        texts[0].upper(),
        f"{generate_text('aa', 1, 2_000)} {generate_text('cc', 1, 150_000)}",
    ]
    rows = collect_sorted_by_id(identify_languages(make_documents(spark, texts), model))
    assert model.languages == list(ALPHABETS)
    assert [row.lang_pred for row in rows] == [*ALPHABETS, "aa", "cc"]
    assert all(row.score > 0.9 and not row.ambiguous for row in rows)


def test_texts_without_letters_are_undetermined_and_unknown_languages_ambiguous(
    spark, model
):
    *letterless_rows, unknown_language_row = collect_sorted_by_id(
        identify_languages(
            make_documents(spark, [None, "", " 12 ?! 🙂", "привет" * 9]), model
        )
    )
    assert {(row.lang_pred, row.score, row.ambiguous) for row in letterless_rows} == {
        ("und", 0, True)
    }
    assert (
        unknown_language_row.ambiguous and unknown_language_row.lang_pred in ALPHABETS
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ("und", 0)), ([("abc", "aa")], ("aa", 1))]
)
def test_model_supports_zero_or_one_language(spark, rows, verdict):
    (row,) = identify_languages(
        make_documents(spark, ["xyz"]), fit_language_model(spark, rows)
    ).collect()
    assert (row.lang_pred, row.score) == verdict


def test_job_is_accurate_on_held_out_documents(spark, medium_data):
    labels = stored(medium_data, "documents", "lang")
    rows = jobs.languages(spark, medium_data).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) >= 0.97
