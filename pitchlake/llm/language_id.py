"""Language identification using error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Each language is assigned a codeword, and one binary n-gram classifier predicts each bit. Codewords
differ in many bits, so decoding tolerates a few misclassified bits. Decoding is loss-weighted
(Escalera et al., TPAMI 2010): each bit is weighted by its classifier's holdout accuracy for that
language, and high-confidence errors are penalised more than low-confidence ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log2
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchlake.llm.batches import with_text_columns
from pitchlake.llm.ngrams import NgramClassifiers, NgramHasher
from pitchlake.llm.samples import SampleBounds, sample_texts_balanced

FEATURES = NgramHasher(characters=(1, 2, 3), bits=17, lower_case=True)
UNDETERMINED = "und"
MIN_MARGIN = 0.5

_HOLDOUT_FRACTION = 0.2
_CODE_TRIALS = 200


def generate_codewords(num_languages: int) -> np.ndarray:
    """Return a boolean matrix with one codeword per language, well separated in Hamming distance.

    Up to six languages use an exhaustive code, with one bit per binary partition. Larger sets use
    the best of `_CODE_TRIALS` random balanced codes of `ceil(10 * log2(num_languages))` bits.
    """
    num_bits = ceil(10 * log2(max(num_languages, 2)))
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 1))
        return (splits >> np.arange(num_languages)[:, None] & 1).astype(bool)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 == 0, num_bits)

    def min_hamming_distance(code: np.ndarray) -> float:
        mismatches = code.astype(float) @ ~code.T
        return (mismatches + mismatches.T + num_bits * np.eye(num_languages)).min()

    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_TRIALS)),
        key=min_hamming_distance,
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language labels with their codewords, per-language bit weights and per-bit classifiers."""

    languages: Sequence[str]
    code: np.ndarray
    bit_weights: np.ndarray
    classifiers: NgramClassifiers

    @classmethod
    def fit(cls, docs: DataFrame, bounds: SampleBounds = SampleBounds()) -> Self:
        """Train on a language-balanced sample of documents that have a `lang` and a letter."""
        sample = sample_texts_balanced(
            docs, docs.selectExpr("doc_id", "lang AS label"), bounds
        )
        sample = sample.filter(_has_letter(sample["text"]))
        texts = sample["text"].combine_chunks()
        languages, label_ids = np.unique(
            sample["label"].to_numpy(), return_inverse=True
        )
        code = generate_codewords(len(languages))
        rows_by_language = [
            np.flatnonzero(label_ids == lang_id) for lang_id in range(len(languages))
        ]
        holdout_rows = [
            rows[: int(len(rows) * _HOLDOUT_FRACTION)] for rows in rows_by_language
        ]
        is_train = ~np.isin(np.arange(len(texts)), np.concatenate([[], *holdout_rows]))
        classifiers = NgramClassifiers.fit(
            FEATURES, texts.filter(is_train), code[label_ids[is_train]]
        )
        accuracy = np.empty(code.shape)
        for lang_id, rows in enumerate(holdout_rows):
            is_correct = (classifiers.margins(texts.take(rows)) > 0) == code[lang_id]
            accuracy[lang_id] = (is_correct.sum(axis=0) + 1) / (len(rows) + 2)
        bit_weights = accuracy / accuracy.mean(axis=1, keepdims=True)
        return cls(languages.tolist(), code, bit_weights, classifiers)

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss between each row of bit log-odds and each codeword."""
        loss_if_set = np.logaddexp(0, -margins)
        loss_if_clear = np.logaddexp(0, margins)
        weights = self.bit_weights
        return (
            loss_if_set @ (weights * self.code).T
            + loss_if_clear @ (weights * ~self.code).T
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add `lang_pred` (the language of the nearest codeword), `score` and `ambiguous` columns.

    Scores sum to one across languages. A prediction is ambiguous if the top two scores differ by
    less than `min_margin`, and ties are broken alphabetically. If the text is null or has no
    letters, or the model has no languages, the result is `und`, ambiguous, with a score of 0.
    Rows, including duplicates, are scored independently and without a shuffle.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        losses = model.losses(model.classifiers.margins(texts))
        probs = np.exp(losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        probs /= probs.sum(axis=1, keepdims=True)
        has_letter = _has_letter(texts).to_numpy(zero_copy_only=False)
        # Pad with two zero columns so the top two scores exist even with fewer than two languages.
        scores = np.pad(probs * has_letter[:, None], ((0, 0), (0, 2)))
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        return {
            "lang_pred": labels[np.where(best > 0, scores.argmax(axis=1), -1)],
            "score": best,
            "ambiguous": (best == 0) | (best - second_best < min_margin),
        }

    return with_text_columns(
        docs, "lang_pred string, score double, ambiguous boolean", predict_batch
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)
