"""Jobs that run the operators with production parameters on the tables in an input directory.

The directory contains `documents`, `labels` and `benchmark` as Parquet. Vocabularies are read from
`tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs
from pitchlake.llm import byte_bpe
from pitchlake.llm.decontamination import find_contamination
from pitchlake.llm.language_id import LanguageModel, identify_languages
from pitchlake.llm.line_templates import drop_recurring_lines
from pitchlake.llm.pseudonyms import pseudonymise
from pitchlake.llm.quality_classifier import QualityClassifier, score_quality
from pitchlake.llm.quality_rules import CalibratedModel, apply_quality_rules
from pitchlake.llm.sharding import assign_shards
from pitchlake.llm.simhash import near_duplicate_groups
from pitchlake.llm.token_counts import TokenCounter, count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
SHARDS = 16

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_SETTING = "spark.pitchlake.pseudonyms.secret"
_DEMO_KEY = "for trials only: this key is public"

# DuckDB equivalent of `benchmark_overlap`, without the `spans` column.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, coalesce(text, '') FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[at_ : at_ + size - 1], ' ')
            FOR at_ IN range(1, len(words) - size + 2)]) AS passage
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.place, doc.place + doc.size)) AS word
    FROM windows doc JOIN windows item USING (passage) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer's vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Flag the third of document ids held out from training. Null ids are never held out."""
    return F.expr("crc32(string(doc_id)) % 3 <=> 1").alias("held_out")


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit the classifier on the training split, using documents labelled good as positives."""
    positives = labels.filter(~held_out()).filter("quality = 1")
    return QualityClassifier.fit(docs.filter(~held_out()), positives)


def encode_with_digest(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, with their count and SHA-256 digest."""
    summary_columns = exprs(
        n_tokens="bigint(size(ids))", ids_sha256="sha2(id_bytes, 256)"
    )
    return byte_bpe.encode(docs, ranks).select("doc_id", "ids", *summary_columns)


def decode_to_digest(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace `ids` with `decoded_sha256`, the digest of the decoded bytes."""
    decoded = byte_bpe.decode(
        encoded, byte_bpe.build_token_table(encoded.sparkSession, ranks)
    )
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context window."""
    counter = TokenCounter.prove(vocabulary_file(PIECE_MODEL, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), counter).selectExpr(
        "doc_id",
        "bigint(octet_length(coalesce(text, ''))) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_pre_tokens",
        "n_whole_tokens",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained using only positive labels."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, classifier).select(
        "doc_id",
        held_out(),
        "score",
        *exprs(predicted="int(accepted)", class_prior=F.lit(classifier.prior)),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines whose template recurs across documents."""
    cleaned = drop_recurring_lines(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "dropped_lines",
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as byte-level BPE token ids, then decode them."""
    ranks = byte_bpe.read_ranks(vocabulary_file(BYTE_RANKS, tokenizer_dir))
    encoded = encode_with_digest(read_table(spark, data_dir, "documents"), ranks)
    return decode_to_digest(encoded, ranks)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shard and slot of each document. Shard row counts differ by at most one."""
    # Compute sizes and checksums before assigning shards so that the texts are never shuffled.
    text_sql = "coalesce(text, '')"
    summary_columns = exprs(
        size=f"octet_length({text_sql}) + 1L", text_crc32=f"crc32({text_sql})"
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *summary_columns
    )
    return assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data with pseudonyms, using the key configured in `PSEUDONYM_SETTING`."""
    key = spark.conf.get(PSEUDONYM_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        log.warning(
            "%s is not set, so anybody can reverse the pseudonyms", PSEUDONYM_SETTING
        )
    pseudonymised = pseudonymise(read_table(spark, data_dir, "documents"), key.encode())
    return pseudonymised.selectExpr(
        "doc_id", "text", "bigint(size(spans)) AS n_replaced", "spans"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and accept documents that pass the base rules and n-gram classifier."""
    docs = read_table(spark, data_dir, "documents")
    model = CalibratedModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return apply_quality_rules(docs.select("doc_id", "text"), model).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguous predictions."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "ambiguous")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark passages in each document and flag contaminated documents."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "spans",
    )
