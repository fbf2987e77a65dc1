"""N-gram feature hashing and logistic regression for text classification."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchlake.llm.batches import (
    sizes_to_offsets,
    chunks,
    offsets_to_segment_ids,
    sum_segments,
)
from pitchlake.llm.words import Words

# 2^32 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARACTERS_AT_ONCE = 1 << 19

_MIN_EPOCHS = 4
_MIN_STEPS = 8_000
_LEARNING_RATE = 0.5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character and word n-grams of the given lengths into `2 ** bits` buckets."""

    characters: Sequence[int]
    words: Sequence[int] = ()
    bits: int = 18
    lower_case: bool = False

    def vectors(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sparse feature vectors in CSR form: (buckets, values, text offsets).

        Each value is the square root of the bucket's relative frequency in the text, so vectors
        have unit L2 norm regardless of text length. Null texts are treated as empty.
        """
        texts = (pc.utf8_lower(texts) if self.lower_case else texts).fill_null("")
        # The text index and bucket share one 32-bit key, which sorts twice as fast as a 64-bit key.
        batch_size = 1 << (32 - self.bits)
        for chunk in chunks(texts):
            for start in range(chunk.start, chunk.stop, batch_size):
                yield self._count(texts[start : min(start + batch_size, chunk.stop)])

    def _count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.empty(0, np.uint32)
        counts = np.empty(0, np.int64)
        pending_keys = list(self._word_keys(texts))
        for char_keys in self._character_keys(texts):
            new_keys, new_counts = np.unique(
                np.concatenate([*pending_keys, *char_keys]), return_counts=True
            )
            if len(keys):
                new_keys, inverse = np.unique(
                    np.concatenate([keys, new_keys]), return_inverse=True
                )
                new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
            keys = new_keys
            counts = new_counts
            pending_keys = []
        text_ids = keys >> self.bits
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1, dtype=np.uint32))
        values = np.sqrt(
            counts / sum_segments(counts, offsets)[text_ids], dtype=np.float32
        )
        return keys & np.uint32((1 << self.bits) - 1), values, offsets

    def _character_keys(self, texts: pa.Array) -> Iterator[list[np.ndarray]]:
        """Yield character n-gram keys in chunks. Each text is padded with a space at both ends."""
        padded = [f" {text} " for text in texts.to_pylist()]
        all_code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        all_text_ids = offsets_to_segment_ids(
            sizes_to_offsets(list(map(len, padded)))
        ).view(np.uint32)
        max_length = max(self.characters)
        for start in range(0, len(all_code_points), _CHARACTERS_AT_ONCE):
            chunk = slice(start, start + _CHARACTERS_AT_ONCE + max_length - 1)
            code_points = all_code_points[chunk]
            text_ids = all_text_ids[chunk]
            keys = []
            hashes = np.full(len(code_points) + 1, _HASH_MULTIPLIER)
            for length in range(1, max_length + 1):
                hashes = (
                    (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
                ) * _HASH_MULTIPLIER
                if length in self.characters:
                    is_valid = text_ids[: len(hashes)] == text_ids[length - 1 :]
                    is_valid[_CHARACTERS_AT_ONCE:] = False
                    keys.append(self._keys(text_ids[: len(hashes)], hashes)[is_valid])
            yield keys

    def _word_keys(self, texts: pa.Array) -> Iterator[np.ndarray]:
        if self.words:
            words = Words.of(texts)
            hashes = words.hashes()
            text_ids = words.owners.view(np.uint32)
            for length in self.words:
                starts, ngram_hashes = words.windows(hashes, length)
                yield self._keys(text_ids[starts], ngram_hashes.astype(np.uint32))

    def _keys(self, text_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return text_ids << self.bits | hashes >> (32 - self.bits)


@dataclass(frozen=True)
class NgramClassifiers:
    """Binary logistic regression models over shared features, one per column of `weights`."""

    hasher: NgramHasher
    weights: np.ndarray

    @classmethod
    def fit(cls, hasher: NgramHasher, texts: pa.Array, targets: np.ndarray) -> Self:
        """Train one classifier per boolean column of `targets` using seeded stochastic AdaGrad."""
        examples = [
            (buckets[start:stop], values[start:stop])
            for buckets, values, offsets in hasher.vectors(texts)
            for start, stop in pairwise(offsets)
        ]
        weights = np.zeros((1 << hasher.bits, targets.shape[1]), np.float32)
        grad_sq_sums = np.full(len(weights), 1e-3, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(
            max(_MIN_EPOCHS, _MIN_STEPS // len(examples)) if examples else 0
        ):
            for index in rng.permutation(len(examples)):
                buckets, values = examples[index]
                buckets = buckets.astype(np.intp)
                active_weights = weights.take(buckets, axis=0)
                errors = sigmoid(values @ active_weights) - targets[index]
                grad_sq_sums[buckets] = scale = grad_sq_sums[
                    buckets
                ] + values**2 * np.mean(errors**2)
                weights[buckets] = active_weights - np.outer(
                    _LEARNING_RATE * values / np.sqrt(scale), errors
                )
        return cls(hasher, weights)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds, with one row per text and one column per classifier."""
        rows = [
            values[start:stop] @ self.weights.take(buckets[start:stop], axis=0)
            for buckets, values, offsets in self.hasher.vectors(texts)
            for start, stop in pairwise(offsets)
        ]
        return np.array(rows, float).reshape(len(texts), self.weights.shape[1])
