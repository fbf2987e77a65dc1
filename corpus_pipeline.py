"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All but the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import jobs
from pitchlake.llm.byte_bpe import read_ranks
from pitchlake.llm.columns import transform_preserving_columns
from pitchlake.llm.decontamination import find_contamination
from pitchlake.llm.line_templates import drop_recurring_lines
from pitchlake.llm.quality_classifier import score_quality
from pitchlake.llm.simhash import drop_near_duplicates
from pitchlake.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    The classifier is trained on the documents and labels in `sf_dir`. If no document is labelled
    as trusted, all are kept. Null text is scored as empty, and duplicate rows get the same result.
    """
    train_docs, labels = (
        jobs.read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = jobs.fit_quality_classifier(train_docs, labels)
    return transform_preserving_columns(
        docs, lambda df: score_quality(df, model).filter("accepted")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines, drop documents left blank as a result, and recompute `n_chars`.

    Documents that were already null or blank are kept, and duplicate rows get the same result.
    """
    has_content = r"size(dropped_lines) = 0 OR text RLIKE '\\S'"
    stripped = transform_preserving_columns(
        docs, lambda df: drop_recurring_lines(df).filter(has_content)
    )
    return stripped.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate group.

    Identical rows count as duplicates, as do all texts with no words, including nulls.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with the benchmark.

    Null and empty texts count as uncontaminated, and duplicate rows get the same result.
    """
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    return transform_preserving_columns(
        docs, lambda df: find_contamination(df, benchmark).filter("NOT contaminated")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as `token_ids`, with digests of the ids and of the decoded text.

    Null or empty text produces no tokens, and duplicate rows are encoded independently.
    """
    ranks = read_ranks(jobs.vocabulary_file(jobs.BYTE_RANKS))
    # Materialize before decoding to avoid the memory cost of a second Python worker per task.
    encoded = materialize(jobs.encode_with_digest(docs, ranks))
    return jobs.decode_to_digest(encoded.withColumn("token_ids", F.col("ids")), ranks)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
