"""Document keys, and helpers for adding columns to documents with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.expressions import quoted
from pitchlake.operators.joins import join_lookup


def text_key() -> Column:
    """Return a 128-bit digest of `text`, equal for exact duplicates. Null is treated as empty."""
    return F.expr("unhex(md5(coalesce(text, '')))")


def document_key() -> Column:
    """Return a non-null composite key of `doc_id` and `text` that identifies a document."""
    return F.concat(text_key(), F.expr("binary(coalesce(string(doc_id), ''))"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    join_key: Column,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join `results` to `docs` and add the columns returned by `derive_columns`.

    `derive_columns` receives the matching result row as a struct, or null if there is no match.
    `results` must be unique on its `key` column. It is the build side of a shuffle hash join, so
    the texts are shuffled once and never sorted.
    """
    key_column = unique_column_name(docs, "_key")
    result_column = unique_column_name(docs, "_found")
    fields = [name for name in results.columns if name != "key"]
    lookup = results.select(
        F.col("key").alias(key_column), F.struct(*fields).alias(result_column)
    )
    joined = join_lookup(
        docs.withColumn(key_column, join_key),
        lookup.hint("shuffle_hash"),
        [key_column],
        "left",
    )
    return joined.withColumns(derive_columns(F.col(result_column))).drop(
        key_column, result_column
    )


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to `doc_id` and `text`, returning its rows and texts in the input columns.

    The other columns are packed into one struct so that the transform cannot overwrite them.
    """
    passthrough_columns = [
        name for name in docs.columns if name not in ("doc_id", "text")
    ]
    packed = F.struct("doc_id", *map(quoted, passthrough_columns)).alias("_others")
    result = transform(docs.select("doc_id", "text", packed))
    return result.select("text", "_others.*").select(*map(quoted, docs.columns))
