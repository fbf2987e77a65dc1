"""Byte-level BPE that encodes each distinct word in a corpus once, regardless of its frequency.

1. Texts are split into pre-tokens ("words") and dictionary-encoded, one block of texts at a time.
   The dictionary indices form the block's layout, and its distinct words are hash-partitioned into
   one payload per bucket. Even the most frequent word is therefore shuffled only once per block.
2. The payloads are shuffled by bucket. All copies of a word reach one task, which encodes it once.
3. The token ids are shuffled back and joined to their block's layout to restore text order.

Decoding joins the ids to a lookup table of token bytes.
"""

from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import count, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchlake.functions.expressions import quoted
from pitchlake.llm.batches import (
    sizes_to_offsets,
    chunks,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
    valid_utf8_text,
)
from pitchlake.llm.packing import pack_numbers, pack_words, unpack_numbers, unpack_words
from pitchlake.llm.pre_tokens import SPLIT_PATTERN, Splitter, make_splitter
from pitchlake.operators.rows import union_all
from pitchlake.scratch import materialize

# About 36 MB of prose after pre-tokenization. Larger blocks shuffle fewer words but use more memory.
BLOCK_BYTES = 56 << 20

# Per-task memory budget for caching the token ids of a bucket's words: about three million entries.
MAX_CACHE_BYTES = 512 << 20

_BYTES_PER_CACHE_ENTRY = 140
_BLOCKS_PER_TASK = 1 << 32
_CHUNK_BYTES = 1 << 20
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXTS_PER_BATCH = 256

# Sending a row to Python costs far more than a join, so each row carries this many tokens.
_IDS_PER_PIECE = 8
_BLOCK_DDL = (
    "block bigint, bucket int, words binary, layout binary, doc_ids array<bigint>"
)
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "words": pa.binary(),
        "layout": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a `.tiktoken` file. Ranks are also the token ids."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def build_token_table(spark: SparkSession, ranks: dict[bytes, int]) -> DataFrame:
    """Build a lookup table with the `id` and `bytes` of every token."""
    columns = {
        "id": pa.array(ranks.values(), pa.int32()),
        "bytes": pa.array(list(ranks)),
    }
    return spark.createDataFrame(pa.table(columns))


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
    memo_bytes: int = MAX_CACHE_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, token `ids` and `id_bytes` (the ids as little-endian uint32).

    Each match of `pattern` is encoded independently, with no special tokens. A null or empty text
    yields no ids. Rows with a null or duplicate `doc_id` are preserved; other columns are dropped.

    There is one bucket per shuffle partition. Once a bucket's cache reaches `memo_bytes`, uncached
    words are encoded once per block instead of once overall. The result is the same.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    # Blocks depend on row order, so materialize them before any downstream branch reads them.
    blocks = materialize(
        texts.mapInArrow(
            partial(_split_into_blocks, make_splitter(pattern), block_bytes, buckets),
            _BLOCK_DDL,
        )
    )
    payloads = blocks.filter("bucket IS NOT NULL").select("block", "bucket", "words")
    encoded = payloads.repartitionById(buckets, "bucket").mapInArrow(
        partial(_encode_bucket, ranks, memo_bytes),
        "block bigint, bucket int, sizes binary, ids binary",
    )
    layouts = blocks.filter("bucket IS NULL").select("block", "layout", "doc_ids")
    # Assign blocks round-robin: they are few and large, so hash partitioning would cause skew.
    partition_id = F.expr(
        f"int((block div {_BLOCKS_PER_TASK} + block % {_BLOCKS_PER_TASK}) % {buckets})"
    )
    combined = union_all([layouts, encoded]).repartitionById(buckets, partition_id)
    return combined.sortWithinPartitions("block", "bucket").mapInArrow(
        _reassemble_blocks, "doc_id bigint, ids array<int>, id_bytes binary"
    )


def decode(rows: DataFrame, tokens: DataFrame) -> DataFrame:
    """Replace the `ids` column with the `decoded` bytes, using a table from `build_token_table`.

    Null or empty `ids` decode to empty bytes, and unknown ids decode to U+FFFD. The vocabulary-sized
    table is broadcast, so each row's ids stay together and in order.
    """
    passthrough_columns = [
        name for name in rows.columns if name.lower() not in ("ids", "decoded")
    ]
    row_struct = F.struct(F.lit(True), *map(quoted, passthrough_columns))
    slots = range(_IDS_PER_PIECE)
    starts_sql = f"sequence(0, greatest(size(ids) - 1, 0), {_IDS_PER_PIECE})"
    slice_sql = f"array({', '.join(f'get(ids, start + {slot})' for slot in slots)})"
    id_slices = F.expr(f"transform({starts_sql}, start -> {slice_sql})").alias("run")
    # Attach the passthrough columns to the first piece of each row only.
    pieces = rows.select(
        F.posexplode(F.arrays_zip(id_slices, F.array(row_struct).alias("row")))
    )
    pieces = pieces.select("pos", "col.*")
    byte_columns = []
    for slot in slots:
        token_id = F.col("run")[slot]
        lookup = tokens.toDF(f"id_{slot}", f"bytes_{slot}")
        pieces = pieces.join(
            F.broadcast(lookup), token_id == F.col(f"id_{slot}"), "left"
        )
        fallback = F.when(token_id.isNull(), b"").otherwise(
            "\N{REPLACEMENT CHARACTER}".encode()
        )
        byte_columns.append(F.coalesce(f"bytes_{slot}", fallback))
    decoded_pieces = pieces.select("pos", "row", F.concat(*byte_columns).alias("bytes"))
    schema = rows.select(
        *map(quoted, passthrough_columns), F.lit(b"").alias("decoded")
    ).schema
    return decoded_pieces.mapInArrow(_concatenate_pieces, schema)


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Return a word's token ids, merging adjacent pairs lowest rank first and leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    stops = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = (
        (get_rank(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    candidates = [pair for pair in pairs if pair[0] is not None]
    heapify(candidates)
    while candidates:
        _, start, stop = heappop(candidates)
        middle = stops[start]
        if middle is None or stops[middle] != stop:
            continue
        stops[start], stops[middle], prev_starts[stop] = stop, None, start
        for left, right in ((prev_starts[start], stop), (start, stops[stop])):
            if (
                left >= 0
                and right <= size
                and (rank := get_rank(word[left:right])) is not None
            ):
                heappush(candidates, (rank, left, right))
    return [ranks[word[start:stop]] for start, stop in enumerate(stops[:size]) if stop]


class _Block:
    """A buffer of text chunks, each stored as a dictionary-encoded array of words."""

    def __init__(self):
        self.doc_ids = []
        self.lengths = []
        self.chunks = []
        self.bytes = 0

    def add(self, doc_ids: pa.Array, words: pa.Array, text_offsets: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.lengths.append(np.diff(text_offsets).astype(np.uint32))
        self.chunks.append(words.dictionary_encode())
        self.bytes += self.chunks[-1].nbytes + doc_ids.nbytes + text_offsets.nbytes

    def rows(self, block: int, buckets: int) -> pa.RecordBatch:
        """Build the layout and payload rows. Words are indexed by frequency, which packs best."""
        unified = pa.concat_arrays(
            [chunk.dictionary for chunk in self.chunks]
        ).dictionary_encode()
        offsets = sizes_to_offsets([len(chunk.dictionary) for chunk in self.chunks])
        index_maps = np.split(unified.indices.to_numpy(), offsets[1:-1])
        chunk_indices = [
            (index_map, chunk.indices.to_numpy())
            for index_map, chunk in zip(index_maps, self.chunks)
        ]
        frequencies = np.zeros(len(unified.dictionary), np.int64)
        for index_map, indices in chunk_indices:
            frequencies[index_map] += np.bincount(indices)
        frequency_order = np.argsort(-frequencies, kind="stable")
        frequency_ranks = np.argsort(frequency_order).astype(np.uint32)
        word_indices = [
            frequency_ranks[index_map][indices] for index_map, indices in chunk_indices
        ]

        words = unified.dictionary.take(frequency_order)
        hashes = np.fromiter(
            map(xxh64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
        )
        bucket_ids = (hashes % buckets).astype(np.uint32)
        layout = pack_numbers(
            np.concatenate([*self.lengths, *word_indices, bucket_ids])
        )
        rows = [
            {
                "block": block,
                "layout": layout,
                "doc_ids": pa.concat_arrays(self.doc_ids),
            }
        ]
        bucketed_words = words.take(np.argsort(bucket_ids, kind="stable"))
        used_buckets, sizes = np.unique(bucket_ids, return_counts=True)
        for bucket, (start, stop) in zip(
            used_buckets, pairwise(sizes_to_offsets(sizes))
        ):
            rows.append(
                {
                    "block": block,
                    "bucket": bucket,
                    "words": pack_words(bucketed_words[start:stop]),
                }
            )
        return pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def _split_into_blocks(
    split: Splitter, block_bytes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() * _BLOCKS_PER_TASK)
    block = _Block()
    for batch in batches:
        for chunk in chunks(batch["text"], min(_CHUNK_BYTES, block_bytes)):
            block.add(batch["doc_id"][chunk], *split(batch["text"][chunk]))
            if block.bytes >= block_bytes:
                yield block.rows(next(block_ids), buckets)
                block = _Block()
    if block.doc_ids:
        yield block.rows(next(block_ids), buckets)
    # The worker is reused by other tasks, and Arrow would otherwise retain the block's memory.
    del block
    pa.default_memory_pool().release_unused()


def _encode_bucket(
    ranks: dict[bytes, int], room: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cache: dict[bytes, bytes] = {}

    def encode_and_cache(word: bytes) -> bytes:
        nonlocal room
        id_bytes = array("I", merge(word, ranks)).tobytes()
        if (entry_size := _BYTES_PER_CACHE_ENTRY + len(word) + len(id_bytes)) <= room:
            cache[word], room = id_bytes, room - entry_size
        return id_bytes

    for batch in batches:
        sizes, ids = [], []
        for payload in batch["words"]:
            words = unpack_words(payload.as_py()).to_numpy(zero_copy_only=False)
            encoded = [cache.get(word) or encode_and_cache(word) for word in words]
            data, offsets = to_bytes_and_offsets(pa.array(encoded))
            sizes.append(pack_numbers(np.diff(offsets) // _TOKEN_ID_DTYPE.itemsize))
            ids.append(pack_numbers(data.view(np.uint32)))
        columns = {
            "block": batch["block"],
            "bucket": batch["bucket"],
            "sizes": sizes,
            "ids": ids,
        }
        yield pa.record_batch(columns)


def _reassemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble each block. Expects its layout row first, then its payloads in bucket order."""
    rows = (row for batch in batches for row in batch.to_struct_array())
    for _, (layout, *payloads) in groupby(rows, key=lambda row: row["block"].as_py()):
        yield from _reassemble(layout, payloads)


def _reassemble(
    block: pa.StructScalar, payloads: list[pa.StructScalar]
) -> Iterator[pa.RecordBatch]:
    doc_ids = block["doc_ids"].values
    lengths, rest = np.split(unpack_numbers(block["layout"].as_py())[0], [len(doc_ids)])
    text_offsets = sizes_to_offsets(lengths)
    word_indices, bucket_ids = np.split(rest, [text_offsets[-1]])

    def unpack_column(column: str) -> np.ndarray:
        arrays = [unpack_numbers(payload[column].as_py())[0] for payload in payloads]
        return np.concatenate([np.empty(0, np.int32), *arrays], dtype=np.int32)

    bucketed_tokens = pa.ListArray.from_arrays(
        sizes_to_offsets(unpack_column("sizes")), unpack_column("ids")
    )
    tokens_by_word = bucketed_tokens.take(
        np.argsort(np.argsort(bucket_ids, kind="stable"))
    )
    for start in range(0, len(doc_ids), _TEXTS_PER_BATCH):
        batch_offsets = text_offsets[start : start + _TEXTS_PER_BATCH + 1]
        ordered_tokens = tokens_by_word.take(
            word_indices[batch_offsets[0] : batch_offsets[-1]]
        )
        token_offsets = ordered_tokens.offsets.to_numpy()[
            batch_offsets - batch_offsets[0]
        ]
        id_bytes = from_bytes_and_offsets(
            ordered_tokens.values.to_numpy().view(_TOKEN_ID_DTYPE),
            token_offsets * _TOKEN_ID_DTYPE.itemsize,
        )
        columns = {
            "doc_id": doc_ids[start : start + _TEXTS_PER_BATCH],
            "ids": pa.ListArray.from_arrays(token_offsets, ordered_tokens.values),
            "id_bytes": id_bytes.cast(pa.binary()),
        }
        yield pa.record_batch(columns)


def _concatenate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate the bytes of consecutive pieces into rows. A row may span multiple batches."""

    def build_batch(rows: pa.StructArray, decoded: list[bytes]) -> pa.RecordBatch:
        names = [*(field.name for field in rows.type), "decoded"]
        return pa.record_batch(
            [*rows.flatten()[1:], pa.array(decoded, pa.binary())], names[1:]
        )

    pending_row, pieces, last_position = None, [], -1
    for batch in batches:
        positions = batch["pos"].to_numpy()
        if (np.diff(positions, prepend=last_position) != 1)[positions > 0].any():
            raise RuntimeError(
                "the join with the token table did not keep the ids in order"
            )
        last_position, row_starts = positions[-1], np.flatnonzero(positions == 0)
        data, offsets = to_bytes_and_offsets(batch["bytes"])
        continuation, *row_bytes = (
            part.tobytes() for part in np.split(data, offsets[row_starts])
        )
        pieces.append(continuation)
        if row_bytes:
            rows = batch["row"].take(row_starts)
            if pending_row is not None:
                rows, row_bytes = pa.concat_arrays([pending_row, rows]), [
                    b"".join(pieces),
                    *row_bytes,
                ]
            yield build_batch(rows[:-1], row_bytes[:-1])
            pending_row, pieces = rows[-1:], row_bytes[-1:]
    if pending_row is not None:
        yield build_batch(pending_row, [b"".join(pieces)])
