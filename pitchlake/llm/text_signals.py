"""Numeric features that describe the writing style of a text, independent of its topic."""

from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from pitchlake.llm.batches import to_bytes_and_offsets, sum_segments
from pitchlake.llm.words import Words

_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    ".,;:",
    "!?",
    "#*$%&",
    "|<>",
    "=@^_~`\\/+{}[]",
    "\n",
)
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20
_REPEAT_WINDOW = 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: character classes, word lengths, repetition and text length.

    All features except text length are square roots of proportions, which vary about equally in
    short and long texts. Null text is treated as empty.
    """
    data, offsets = to_bytes_and_offsets(texts)
    class_table = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        class_table[list(characters.encode())] = class_id
    byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
    positions = np.flatnonzero(byte_classes)
    char_class_counts = [
        np.diff(
            np.searchsorted(positions[byte_classes[positions] == class_id], offsets)
        )
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]

    words = Words.of(texts)
    word_ids = words.kinds()
    word_lengths = np.diff(words.bounds) - 1
    text_word_keys = words.owners.astype(np.uint64) << np.uint64(32) | word_ids
    repeats_previous = np.zeros(len(words), bool)
    repeats_previous[1:] = text_word_keys[1:] == text_word_keys[:-1]
    word_feature_counts = [
        sum_segments(word_lengths <= _SHORT_WORD_BYTES, words.per_text),
        sum_segments(word_lengths >= _LONG_WORD_BYTES, words.per_text),
        sum_segments(repeats_previous, words.per_text),
        words.count_repeated(word_ids, _REPEAT_WINDOW),
    ]
    return np.column_stack(
        [
            *np.sqrt(char_class_counts / np.maximum(np.diff(offsets), 1)),
            *np.sqrt(word_feature_counts / np.maximum(words.counts, 1)),
            1 / np.sqrt(1 + words.counts),
        ]
    )
