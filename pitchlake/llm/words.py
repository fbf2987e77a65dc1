"""Vectorized word tokenization for a chunk of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from pitchlake.llm.batches import (
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    offsets_to_segment_ids,
    sum_segments,
)

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_translation_table(
    separators: bytes = WHITE_SPACE, lower_case: bool = False
) -> bytes:
    """Build a byte table that maps ASCII `separators` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each 64-bit sequence hash with one more element."""
    mixed = hashes * _HASH_MULTIPLIER
    return (mixed ^ mixed >> np.uint64(32)) + next_values


def range_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


@dataclass(frozen=True)
class Words:
    """Words from multiple texts, stored in `data` as UTF-8 with a single space after each word.

    `bounds` holds each word's byte offsets into `data`, and `per_text` holds each text's offsets
    into the word sequence. `origins` holds each word's starting byte offset in its source text.
    """

    data: np.ndarray
    bounds: np.ndarray
    per_text: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = build_translation_table()
    ) -> Self:
        """Split texts using a table from `build_translation_table`. Null text has no words."""
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        raw_bytes, raw_offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, space)
        )
        translated = np.frombuffer(
            raw_bytes.tobytes().translate(translation_table), np.uint8
        )
        in_word = translated != SPACE
        prev_in_word = np.roll(in_word, 1)
        data = translated[in_word | prev_in_word]
        starts = np.flatnonzero(in_word & ~prev_in_word)
        text_offsets = np.searchsorted(starts, raw_offsets)
        word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            word_offsets,
            text_offsets,
            starts - np.repeat(raw_offsets[:-1], np.diff(text_offsets)),
        )

    def __len__(self) -> int:
        return len(self.origins)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.per_text)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.per_text)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes of `data` selected by `mask`, per text."""
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), self.bounds[self.per_text])
        )

    def characters(self) -> np.ndarray:
        """Count the code points in each text's words."""
        byte_lengths = np.diff(self.bounds[self.per_text])
        return (
            byte_lengths
            - self.counts
            - self.count_bytes(~is_code_point_start(self.data))
        )

    def kinds(self) -> np.ndarray:
        """Return a dictionary-encoded id for each word. Ids are comparable only within this chunk."""
        return (
            from_bytes_and_offsets(self.data, self.bounds)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.uint64)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike `kinds`, hashes are stable across chunks."""
        encoded = from_bytes_and_offsets(self.data, self.bounds).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh64_intdigest, distinct_words), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def windows(
        self, word_ids: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        count = max(len(self) - ngram_size + 1, 0)
        text_indices = self.owners
        ngram_hashes = word_ids[:count]
        for offset in range(1, ngram_size):
            ngram_hashes = extend_hashes(
                ngram_hashes, word_ids[offset : offset + count]
            )
        starts = np.flatnonzero(text_indices[:count] == text_indices[ngram_size - 1 :])
        return starts, ngram_hashes[starts]

    def count_repeated(self, ids: np.ndarray, ngram_size: int) -> np.ndarray:
        """Count each text's words covered by an n-gram that occurs more than once in that text."""
        starts, ngram_hashes = self.windows(ids, ngram_size)
        keys = extend_hashes(ngram_hashes, self.owners[starts].astype(np.uint64))
        ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        repeated_starts = starts[np.bincount(ids)[ids] > 1]
        return sum_segments(
            range_coverage_mask(
                repeated_starts, repeated_starts + ngram_size, len(self)
            ),
            self.per_text,
        )
