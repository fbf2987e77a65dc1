"""Pre-tokenisation: split texts into the units that byte-level BPE encodes independently.

A splitter takes a chunk of texts and returns a flat array of pre-tokens and per-text offsets.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from pitchlake.llm.batches import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
)
from pitchlake.llm.words import SPACE, is_code_point_start

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

# The split pattern that GPT-2's vocabulary was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The components of SPLIT_PATTERN: contraction suffixes and character classes.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITE_SPACE = 1
_CLASSES = {r"\s+": _WHITE_SPACE, r"\p{L}+": 2, r"\p{N}+": 3}


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Build a splitter for matches of `pattern`. The default uses a lookup table, not a regex."""
    if pattern != SPLIT_PATTERN:
        return partial(_split_by_matching, pattern)
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.zeros(len(all_chars), np.uint8)
    for class_pattern, class_id in _CLASSES.items():
        for match in regex.finditer(class_pattern, all_chars):
            classes[slice(*match.span())] = class_id
    return partial(_split_by_classes, classes)


def _split_by_matching(pattern: str, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    find_matches = regex.compile(pattern).finditer
    pre_tokens = [
        [match[0] for match in find_matches(text or "")] for text in texts.to_pylist()
    ]
    return pa.array(pre_tokens, pa.list_(pa.large_binary())).values, sizes_to_offsets(
        list(map(len, pre_tokens))
    )


def _split_by_classes(
    classes: np.ndarray, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Apply a vectorised `SPLIT_PATTERN`: split on character class changes, with two exceptions.

    The last whitespace character before other text is split off, or prefixed to that text if it is
    a space. An apostrophe that starts a pre-token is grouped with a following contraction suffix.
    """
    data, _ = to_bytes_and_offsets(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    class_ids = classes[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_token_start = is_text_boundary.copy()
    is_token_start[1:-1] |= class_ids[1:] != class_ids[:-1]

    is_last_whitespace = (
        (class_ids == _WHITE_SPACE) & is_token_start[1:] & ~is_text_boundary[1:]
    )
    is_token_start[:-1] |= is_last_whitespace
    is_token_start[1:] &= ~(is_last_whitespace & (code_points == SPACE))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_token_start[matches + 1], is_token_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    token_starts = np.flatnonzero(is_token_start)
    byte_offsets = np.flatnonzero(np.append(is_code_point_start(data), True))
    return from_bytes_and_offsets(data, byte_offsets[token_starts]), np.searchsorted(
        token_starts, text_offsets
    )
