"""Deterministic, size-bounded samples for training models that then score the full dataset."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import exprs
from pitchlake.llm.batches import valid_utf8_text

_HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class SampleBounds:
    """Upper limits on a sample's row count and total text size in bytes."""

    rows: int = 4_000
    text_bytes: int = 16 << 20


def sample_texts(docs: DataFrame, labels: DataFrame, bounds: SampleBounds) -> pa.Table:
    """Return `text` and `label` for a sample of the documents, joined to `labels` on `doc_id`.

    Documents are sampled and ordered by a hash of their id and label, so the result does not depend
    on partitioning. Rows with a null id, label or text are dropped. Texts are deduplicated per
    label, and any text larger than 1/16 of the byte limit is excluded.
    """
    labels = labels.select("doc_id", "label").dropna()
    fraction = bounds.rows / max(labels.count(), 1)
    return _collect_sample(docs, labels.withColumn("share", F.lit(fraction)), bounds)


def sample_texts_balanced(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> pa.Table:
    """Like `sample_texts`, but stratified to target equal rows per label, where enough exist."""
    labels = labels.select("doc_id", "label").dropna()
    label_counts = labels.groupBy("label").count().limit(bounds.rows + 1).toArrow()
    if len(label_counts) > bounds.rows:
        raise ValueError(f"a sample of {bounds.rows} rows cannot hold all labels")
    fractions = docs.sparkSession.createDataFrame(label_counts).select(
        "label", *exprs(share=f"{bounds.rows / max(len(label_counts), 1)}D / count")
    )
    return _collect_sample(docs, labels.join(F.broadcast(fractions), "label"), bounds)


def _collect_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> pa.Table:
    """Collect the sample, selecting ids first so that only the sampled texts are shuffled."""
    sample_key = F.expr(
        f"pmod(xxhash64(doc_id, label), {_HASH_RANGE}) / {_HASH_RANGE} / least(share, 1)"
    )
    candidates = (
        labels.withColumn("draw", sample_key)
        .filter("draw < 1")
        .drop("share")
        .distinct()
    )
    sampled_labels = candidates.orderBy("draw").limit(bounds.rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    cumulative_bytes = (
        "sum(octet_length(text)) OVER (ORDER BY draw, text ROWS UNBOUNDED PRECEDING)"
    )
    return (
        texts.filter(f"octet_length(text) <= {bounds.text_bytes // 16}")
        .groupBy(valid_utf8_text().alias("text"), "label")
        .agg(*exprs(draw="min(draw)"))
        .orderBy("draw", "text")
        .limit(bounds.rows)
        .withColumn("bytes_so_far", F.expr(cumulative_bytes))
        .filter(f"bytes_so_far <= {bounds.text_bytes}")
        .select("text", "label")
        .toArrow()
    )
