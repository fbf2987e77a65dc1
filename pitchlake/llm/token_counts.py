"""Exact token counting that skips merges for pre-tokens known to encode as a single token.

Before any text is read, each vocabulary entry is encoded on its own to find those that produce a
single token. Tasks count these pre-tokens with a set lookup. Only the remaining pre-tokens go
through the model's merges, once per distinct value per chunk.

For a SentencePiece model, a pre-token is a run of spaces plus the non-space characters after it,
and the vocabulary is validated to ensure that no token spans two pre-tokens. For byte-level BPE, a
pre-token is a match of the split pattern.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pitchlake.llm.batches import (
    chunks,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    sum_segments,
    with_text_columns,
)
from pitchlake.llm.byte_bpe import merge, read_ranks
from pitchlake.llm.pre_tokens import SPLIT_PATTERN, Splitter, make_splitter
from pitchlake.llm.words import SPACE

# SentencePiece's marker for a space.
_SPACE_MARK = "▁"
_SURROGATES = slice(0xD800, 0xE000)

# Larger chunks let more duplicate pre-tokens reuse the same merge result.
_CHUNK_BYTES = 1 << 23


@dataclass(frozen=True)
class TokenCounter:
    """A SentencePiece token counter with a lookup of pre-tokens verified to be single tokens."""

    model: SentencePieceProcessor
    whole_tokens: pa.Array

    @classmethod
    def prove(cls, model_file: str | Path) -> Self:
        """Load a model and build its single-token lookup.

        Raises `ValueError` if pre-tokenization could produce incorrect counts for the model.
        """
        model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(len(model))
        ]
        if " " not in pieces or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(
                f"tokens of {model_file} may reach across the start of a word"
            )
        if not _has_identity_normaliser(model):
            raise ValueError(f"{model_file} rewrites text before it encodes it")
        words = [piece for piece in pieces if piece.startswith(" ")]
        whole_tokens = [
            word
            for word, n_tokens in zip(words, _merged_sizes(model, words))
            if n_tokens == 1
        ]
        return cls(model, pa.array(whole_tokens, pa.large_binary()))

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Count the tokens, pre-tokens and single-token pre-tokens in each text."""
        return _aggregate_token_counts(
            *_pre_tokenize(texts), self.whole_tokens, partial(_merged_sizes, self.model)
        )


@dataclass(frozen=True)
class ByteTokenCounter:
    """A byte-level BPE token counter with a lookup of pre-tokens verified to be single tokens."""

    ranks: dict[bytes, int]
    split: Splitter
    whole_tokens: pa.Array

    @classmethod
    def prove(cls, ranks_file: str | Path, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a `.tiktoken` file and find the entries that split and merge to a single token."""
        ranks = read_ranks(ranks_file)
        split = make_splitter(pattern)
        utf8_tokens = [
            token for token in ranks if token.decode(errors="ignore").encode() == token
        ]
        pieces, token_offsets = split(pa.array(utf8_tokens, pa.large_string()))
        unsplit_pieces = pieces.take(
            token_offsets[:-1][np.diff(token_offsets) == 1]
        ).to_pylist()
        whole_tokens = [
            piece for piece in unsplit_pieces if len(merge(piece, ranks)) == 1
        ]
        return cls(ranks, split, pa.array(whole_tokens, pa.large_binary()))

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Count the tokens, pre-tokens and single-token pre-tokens in each text."""
        return _aggregate_token_counts(
            *self.split(texts), self.whole_tokens, self._merged_sizes
        )

    def _merged_sizes(self, pre_tokens: Sequence[str]) -> list[int]:
        return [len(merge(pre_token.encode(), self.ranks)) for pre_token in pre_tokens]


def count_tokens(
    docs: DataFrame, counter: TokenCounter | ByteTokenCounter
) -> DataFrame:
    """Add `n_tokens`, `n_pre_tokens` and `n_whole_tokens` (pre-tokens that needed no merging).

    BOS and EOS tokens are not counted, and strings such as `<s>` are treated as plain text. Null or
    empty text has zero tokens. Each row is counted independently, including duplicates, so no
    shuffle is needed.
    """
    schema = "n_tokens bigint, n_pre_tokens bigint, n_whole_tokens bigint"
    return with_text_columns(docs, schema, counter.count, chunk_bytes=_CHUNK_BYTES)


def _aggregate_token_counts(
    pre_tokens: pa.Array,
    text_offsets: np.ndarray,
    whole_tokens: pa.Array,
    count_merged_tokens: Callable[[Sequence[str]], list[int]],
) -> dict[str, np.ndarray]:
    encoded = pre_tokens.dictionary_encode()
    pre_token_ids = encoded.indices.to_numpy()
    is_whole_token = pc.is_in(encoded.dictionary, whole_tokens).to_numpy(
        zero_copy_only=False
    )
    token_counts = np.ones(len(is_whole_token), np.int64)
    unmatched_ids = np.flatnonzero(~is_whole_token)
    unmatched = encoded.dictionary.take(unmatched_ids).cast(pa.large_string())
    for chunk in chunks(unmatched):
        token_counts[unmatched_ids[chunk]] = count_merged_tokens(
            unmatched[chunk].to_numpy(zero_copy_only=False)
        )
    return {
        "n_tokens": sum_segments(token_counts[pre_token_ids], text_offsets),
        "n_pre_tokens": np.diff(text_offsets),
        "n_whole_tokens": sum_segments(is_whole_token[pre_token_ids], text_offsets),
    }


def _has_identity_normaliser(model: SentencePieceProcessor) -> bool:
    """Check across all of Unicode that the model's normaliser only prepends a space."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    probe = f"  {code_points.tobytes().decode('utf-32-le')}  "
    return model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)


def _merged_sizes(model: SentencePieceProcessor, pre_tokens: list[str]) -> list[int]:
    """Count the tokens in each pre-token. The first space is stripped, as the model prepends it."""
    encoded = model.encode([pre_token[1:] for pre_token in pre_tokens], num_threads=1)
    return [len(ids) or 1 for ids in encoded]


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all pre-tokens and each text's offsets into it."""
    texts = pc.replace_substring(texts, _SPACE_MARK, " ")
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    prefix = pc.if_else(pc.equal(texts, empty), empty, space)
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(prefix, texts, empty)
    )
    is_space = data == SPACE
    is_start = np.append(is_space & ~np.roll(is_space, 1), True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return from_bytes_and_offsets(data, starts), np.searchsorted(starts, offsets)
