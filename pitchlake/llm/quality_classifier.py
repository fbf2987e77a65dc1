"""Quality scoring using positive-unlabelled (PU) learning, with trusted documents as positives.

Unlabelled text is a mixture of positives and negatives. Given the class prior (the fraction of
positives), the negative risk is the unlabelled risk minus its positive component. The classifier
minimises this unbiased risk, constrained to be non-negative to prevent overfitting (Kiryo et al.,
NeurIPS 2017). Best bin estimation (Garg et al., NeurIPS 2021) on the same samples gives the prior.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.batches import chunks, with_text_columns
from pitchlake.llm.ngrams import sigmoid
from pitchlake.llm.samples import SampleBounds, sample_texts_balanced
from pitchlake.llm.text_signals import extract_text_features

MIN_SCORE = 0.5
SAMPLE_BOUNDS = SampleBounds(rows=8_000, text_bytes=32 << 20)

_FOLDS = 5
_CONFIDENCE_DELTA = 0.1
_STEPS = 1_000
_LEARNING_RATE = 1.0
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over `extract_text_features` output, with the estimated class prior."""

    weights: np.ndarray
    offset: float
    prior: float

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted: DataFrame, bounds: SampleBounds = SAMPLE_BOUNDS
    ) -> Self:
        """Train on a sample of documents with a `doc_id` in `trusted` and a sample of all `docs`.

        If there are no trusted documents, the model scores every text 0.5.
        """
        labels = trusted.selectExpr("doc_id", "true AS label")
        labels = labels.union(docs.selectExpr("doc_id", "false AS label"))
        sample = sample_texts_balanced(docs, labels, bounds)
        texts = sample["text"].combine_chunks()
        is_trusted = sample["label"].to_numpy()
        features = np.vstack(
            [
                extract_text_features(texts[chunk])
                for chunk in [slice(0), *chunks(texts)]
            ]
        )
        return cls.from_signals(features[is_trusted], features[~is_trusted])

    @classmethod
    def from_signals(cls, positive: np.ndarray, unlabelled: np.ndarray) -> Self:
        """Train on the feature matrices of the positive and unlabelled samples."""
        if not len(positive) or not len(unlabelled):
            return cls(np.zeros(positive.shape[1]), offset=0.0, prior=0.5)
        mean = unlabelled.mean(axis=0)
        scale = unlabelled.std(axis=0) + 0.01
        positive, unlabelled = (
            np.column_stack([(features - mean) / scale, np.ones(len(features))])
            for features in (positive, unlabelled)
        )
        prior = estimate_prior(positive, unlabelled)
        coefficients = minimise_non_negative_risk(positive, unlabelled, prior)
        weights = coefficients[:-1] / scale
        return cls(weights, float(coefficients[-1] - weights @ mean), prior)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 per text. Higher scores are more likely to be high quality."""
        return sigmoid(
            (extract_text_features(texts) * self.weights).sum(axis=1) + self.offset
        )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add a quality `score` for `text` and an `accepted` flag for scores of at least `MIN_SCORE`.

    Null texts are treated as empty. Rows, including duplicates, are scored independently and
    without a shuffle.
    """
    scored = with_text_columns(
        docs, "score double", lambda texts: {"score": classifier.scores(texts)}
    )
    return scored.withColumn("accepted", F.col("score") >= MIN_SCORE)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    Rows are ranked by out-of-fold score. Above a high enough threshold only positives remain, so
    the fraction of unlabelled rows above it, divided by the fraction of positive rows above it,
    estimates the prior. The chosen threshold minimises the upper confidence bound on that ratio.
    """
    features = np.vstack([positive, unlabelled])
    is_positive = np.arange(len(features)) < len(positive)
    # A document may be in both samples. Put identical rows in the same fold to prevent leakage.
    folds = np.unique(features, axis=0, return_inverse=True)[1].ravel() % _FOLDS
    scores = np.empty(len(features))
    for fold in range(_FOLDS):
        is_holdout = folds == fold
        scores[is_holdout] = features[is_holdout] @ _fit_logistic_regression(
            features[~is_holdout], is_positive[~is_holdout]
        )
    thresholds = np.unique(scores[is_positive])
    positives_above, unlabelled_above = (
        1 - np.searchsorted(np.sort(sample_scores), thresholds) / len(sample_scores)
        for sample_scores in (scores[is_positive], scores[~is_positive])
    )
    error_bound = sum(
        np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * len(sample)))
        for sample in (positive, unlabelled)
    )
    best_index = np.argmin((unlabelled_above + error_bound) / positives_above)
    return float(min(unlabelled_above[best_index] / positives_above[best_index], 1))


def minimise_non_negative_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit linear weights by gradient descent on the non-negative PU risk with sigmoid loss.

    The estimated risk on negatives can fall below zero, which indicates overfitting. When it does,
    the step performs gradient ascent on that term instead.
    """
    weights = np.zeros(positive.shape[1])

    def mean_score_and_gradient(features: np.ndarray) -> tuple[float, np.ndarray]:
        scores = sigmoid(features @ weights)
        return scores.mean(), scores * (1 - scores) @ features / len(features)

    for _ in range(_STEPS):
        positive_mean, positive_grad = mean_score_and_gradient(positive)
        unlabelled_mean, unlabelled_grad = mean_score_and_gradient(unlabelled)
        negative_risk_grad = unlabelled_grad - prior * positive_grad
        is_overfitted = unlabelled_mean - prior * positive_mean < 0
        grad = (
            -negative_risk_grad
            if is_overfitted
            else negative_risk_grad - prior * positive_grad
        )
        weights -= _LEARNING_RATE * (grad + _WEIGHT_DECAY * weights)
    return weights


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression using Newton steps with a fixed Hessian bound."""
    weights = np.zeros(features.shape[1])
    inverse_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(len(weights)))
    for _ in range(100):
        weights -= inverse_hessian @ (
            (sigmoid(features @ weights) - targets) @ features + weights
        )
    return weights
