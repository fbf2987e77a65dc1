"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

The search shuffles fingerprints instead of texts, and runs once per distinct fingerprint.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchlake.functions.expressions import exprs, quoted
from pitchlake.llm.batches import with_text_columns
from pitchlake.llm.columns import document_key, unique_column_name
from pitchlake.llm.gray_index import BLOCK_SIZE, find_linked_groups
from pitchlake.llm.words import Words, build_translation_table
from pitchlake.operators.connectivity import connected_components
from pitchlake.operators.joins import join_lookup, with_group_aggregates
from pitchlake.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_WORD_TRANSLATION_TABLE = build_translation_table(lower_case=True)
_SHINGLES_PER_BATCH = 1 << 17
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint`, a bigint of the bits set in more than half of a text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Each shingle is `shingle_words` words
    joined by spaces and hashed with XXH64; duplicate shingles count every time. A shorter text is a
    single shingle, and a null text or one with no words has a fingerprint of zero.
    """
    return with_text_columns(
        docs, "fingerprint bigint", partial(_compute_fingerprints, shingle_words)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum id in its group).

    A group is a connected component of fingerprints linked by a Hamming distance of at most
    `max_distance`. Texts with no words form one group, like any other duplicates. Rows are linked
    by text only, so a duplicate id may appear in multiple groups. `component_id` is null only if
    every id in the group is null.
    """
    fingerprints = with_fingerprints(docs, shingle_words).select(
        "doc_id", "fingerprint"
    )
    clustered = materialize(_with_components(fingerprints, max_distance, block_size))
    labelled = with_group_aggregates(
        clustered, ["component"], component_id="min(doc_id)"
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with its columns unchanged.

    The row with the minimum id is kept, with nulls last. Ties are broken by the text digest and
    then by the other columns, so the result is deterministic.
    """
    keyed_docs = docs.select("doc_id", "text", document_key().alias("key"))
    fingerprints = with_fingerprints(keyed_docs, shingle_words).drop("text")
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_turn")
    clustered = _with_components(fingerprints, max_distance, block_size)
    representatives, metrics = materialize_with_metrics(
        clustered.groupBy("component", "doc_id", "key")
        .count()
        .groupBy("component")
        .agg(*exprs(first="min(struct(doc_id IS NULL, doc_id, key, count))"))
        .selectExpr(f"first.key AS {key_col}", "first.count > 1 AS is_repeated"),
        repeated="count_if(is_repeated)",
    )

    def filter_docs_by_keys(keys: DataFrame) -> DataFrame:
        lookup_keys = keys.select(key_col).hint("shuffle_hash")
        return join_lookup(
            docs.withColumn(key_col, document_key()),
            lookup_keys,
            [key_col],
            "left_semi",
        )

    # Only rows that share both id and text need a sort to break the tie.
    deduplicated = filter_docs_by_keys(representatives.filter("NOT is_repeated"))
    if metrics["repeated"]:
        tiebreaker = F.to_json(
            F.struct(*(quoted(name) for name in docs.columns if name != "text"))
        )
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(tiebreaker, F.isnull("text"))
        )
        duplicates = filter_docs_by_keys(
            representatives.filter("is_repeated")
        ).withColumn(row_number_col, row_number)
        deduplicated = deduplicated.union(
            duplicates.filter(F.col(row_number_col) == 1).drop(row_number_col)
        )
    return deduplicated.drop(key_col)


def _with_components(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Add `component`, the minimum fingerprint in each row's connected component."""
    fingerprints = materialize(fingerprints)
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    groups = materialize(
        find_linked_groups(distinct_fingerprints, max_distance, block_size)
    )
    components = connected_components(groups, "fingerprint", "group")
    joined = join_lookup(fingerprints, components, ["fingerprint"], "left")
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts, _WORD_TRANSLATION_TABLE)
    data = words.data.tobytes()
    all_text_indices = words.owners
    bit_counts = np.zeros((len(texts), 8, 8))
    shingle_counts = np.zeros(len(texts))
    for batch_start in range(0, len(words), _SHINGLES_PER_BATCH):
        text_indices = all_text_indices[batch_start : batch_start + _SHINGLES_PER_BATCH]
        starts = batch_start + np.arange(len(text_indices))
        stops = starts + np.minimum(words.counts, shingle_words)[text_indices]
        in_bounds = stops <= words.per_text[text_indices + 1]
        spans = (
            words.bounds[starts[in_bounds]].tolist(),
            (words.bounds[stops[in_bounds]] - 1).tolist(),
        )
        shingles = [data[begin:end] for begin, end in zip(*spans)]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
        )
        shingle_counts += np.bincount(text_indices[in_bounds], minlength=len(texts))
        # A histogram of byte values takes an eighth of the work of counting each bit separately.
        bin_offsets = text_indices[in_bounds].astype(np.int64) * 256
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                bin_offsets + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority_bits = np.packbits(2 * bit_counts > shingle_counts[:, None, None])
    return {"fingerprint": majority_bits.view("<i8")}
