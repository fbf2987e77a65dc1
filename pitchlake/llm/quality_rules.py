"""Document quality filtering with heuristic rules and a calibrated n-gram classifier.

Two base rules reject documents that are too short or too repetitive. Every document is also scored
by a logistic regression over hashed word and character n-grams. Its log-odds are calibrated on
held-out rows (Platt, 1999), so that a fixed threshold stays comparable across retraining runs.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.llm.batches import with_text_columns
from pitchlake.llm.ngrams import NgramClassifiers, NgramHasher, sigmoid
from pitchlake.llm.samples import SampleBounds, sample_texts
from pitchlake.llm.words import Words

FEATURES = NgramHasher(characters=(1, 2, 3), words=(1, 2))

_REPEAT_WINDOW = 5
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CALIBRATION_SHARE = 0.25
_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, probability double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: float = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class CalibratedModel:
    """A quality classifier whose log-odds are calibrated as `slope * margin + offset`."""

    classifier: NgramClassifiers
    slope: float
    offset: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, bounds: SampleBounds = SampleBounds()
    ) -> Self:
        """Train on a sample of the documents whose `quality` in `labels` is 0 or 1.

        If either class is missing, the model predicts the smoothed positive rate for every text,
        which is 0.5 if there are no labels at all.
        """
        valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
            "doc_id", "quality = 1 AS label"
        )
        sample = sample_texts(docs, valid_labels, bounds)
        texts = sample["text"].combine_chunks()
        is_positive = sample["label"].to_numpy()
        calibration_mask = np.zeros(len(sample), bool)
        for class_indices in (
            np.flatnonzero(is_positive),
            np.flatnonzero(~is_positive),
        ):
            calibration_mask[
                class_indices[: round(len(class_indices) * _CALIBRATION_SHARE)]
            ] = True
        train_mask = ~calibration_mask
        classifier = NgramClassifiers.fit(
            FEATURES, texts.filter(train_mask), is_positive[train_mask, None]
        )
        if len(set(is_positive[calibration_mask])) < 2:
            calibration_mask[:] = True
        margins = classifier.margins(texts.filter(calibration_mask))[:, 0]
        return cls(
            classifier, *fit_platt_scaling(margins, is_positive[calibration_mask])
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        return sigmoid(self.slope * self.classifier.margins(texts)[:, 0] + self.offset)


def apply_quality_rules(
    docs: DataFrame,
    model: CalibratedModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add metrics for `text`, its quality `probability`, and the `base_failed` and `kept` flags.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars` (code points in
    words), `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an
    earlier line) and `n_repeat_words` (words covered by 5-grams that occur more than once).

    Null text is treated as empty and fails the minimum word count. Thresholds are inclusive. Each
    row is evaluated independently, including duplicates, so no shuffle is needed.
    """

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        words = Words.of(texts)
        return {
            "n_words": words.counts,
            "word_chars": words.characters(),
            "n_symbols": words.count_bytes(_IS_SYMBOL.take(words.data)),
            "n_dup_lines": list(
                map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist())
            ),
            "n_repeat_words": words.count_repeated(words.kinds(), _REPEAT_WINDOW),
            "probability": model.probabilities(texts),
        }

    too_short = f"n_words < {thresholds.min_words}"
    too_repetitive = f"100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    meets_min_probability = f"probability >= {thresholds.min_probability}"
    return (
        with_text_columns(docs, _METRICS_SCHEMA, compute_metrics)
        .withColumn("base_failed", F.expr(f"{too_short} OR {too_repetitive}"))
        .withColumn("kept", F.expr(f"NOT base_failed AND {meets_min_probability}"))
    )


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit a slope and offset to Platt's smoothed targets using damped Newton steps."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    coefficients = np.array([0.0, np.log((n_positive + 1) / (n_negative + 1))])
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    for _ in range(200 if n_positive and n_negative else 0):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        coefficients -= 0.25 * np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets)
        )
    return float(coefficients[0]), float(coefficients[1])


def _count_duplicate_lines(text: bytes | None) -> int:
    lines = [line for line in (text or b"").split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
