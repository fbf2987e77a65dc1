"""Read Parquet tables as streams and write streams to the lake with exactly-once semantics."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pitchlake.scratch import tidying_up
from pitchlake.session import apply_default_settings
from pitchlake.sources import files
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import Table

# Maximum total input size of a micro-batch. A single larger file is still read whole.
BATCH_BYTES = 8 << 30

# Smaller feeds are still split into approximately this many micro-batches.
MIN_BATCHES = 3

# Input bytes that a task buffers before packing, and the maximum number of rows per pack.
BLOCK_BYTES, MAX_PACK_SIZE = 16 << 20, 10_000

# Target Arrow batch size for sending packs to Python, equivalent to 10,000 unpacked rows.
CHUNK_BYTES = 512 << 10

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Data can arrive arbitrarily late, so state is never evicted; RocksDB keeps it off the heap.
_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Use one state store per partition instead of four.
_JOIN_STATE_SETTINGS = {"spark.sql.streaming.join.stateFormatVersion": "3"}

_LARGE_STATE_SETTINGS = {
    # Disable disk preallocation.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # State stores on an executor share memory. A snapshot after each batch frees a store's share;
    # without it, idle stores would hold all write buffers and stall the active ones.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
    # Compress state, as it is on disk three times: the local store, snapshots and the changelog.
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
}


def read_parquet_stream(
    lake: Lake, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files at `path` as a stream of size-limited micro-batches.

    A directory is monitored in place. A single file is first split into smaller files in the lake,
    because a file is the smallest unit a stream can read. The state store provider defaults to
    RocksDB unless the session already configures one.
    """
    spark = lake.spark
    apply_default_settings(spark, _STATE_SETTINGS)
    if not files.is_folder(spark, path):
        path = _split_input_file(lake, path, schema, batch_bytes)
    max_bytes = max(min(batch_bytes, files.size(spark, path) // MIN_BATCHES), 1)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(path)
    )


def _split_input_file(
    lake: Lake, path: str, schema: str, target_file_bytes: int
) -> str:
    split_table = lake.table("feeds", path.rpartition("/")[2])
    fingerprint = files.fingerprint(lake.spark, path)
    if not split_table.exists():
        df = lake.spark.read.schema(schema).parquet(path)
        num_files = max(
            ceil(files.size(lake.spark, path) / target_file_bytes), MIN_BATCHES
        )
        split_table.replace(df, fingerprint, rows_per_file=ceil(df.count() / num_files))
    elif not split_table.has(fingerprint):
        raise ValueError(
            f"{path} has been replaced; a feed that grows has to be a folder"
        )
    return split_table.compact()


def configure_large_state(spark: SparkSession) -> None:
    """Tune RocksDB for state that grows with every row, preserving explicit session settings."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY) == _ROCKSDB_PROVIDER:
        apply_default_settings(spark, _LARGE_STATE_SETTINGS)


def configure_join_state(spark: SparkSession) -> None:
    """Tune RocksDB for a stream-stream join, preserving explicit session settings."""
    configure_large_state(spark)
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY) == _ROCKSDB_PROVIDER:
        apply_default_settings(spark, _JOIN_STATE_SETTINGS)


def deduplicate_stream(stream: DataFrame, tag: str | None = None) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    `dropDuplicates` alone would send all duplicates of a row to one task, so each task deduplicates
    locally before the shuffle. Rows that differ only in the `tag` column, which must hold small
    positive integers, go to the same partition.
    """
    pre_deduped = pre_aggregate_by_key(stream, stream.columns)
    if tag is None:
        return pre_deduped.dropDuplicates()
    # Spark hash-partitions state by its full key, regardless of the input partitioning. Hashing
    # skips nulls, so a tag encoded as that many nulls keeps rows distinct but co-located.
    encoded_tag = F.array_repeat(F.lit(None).cast("boolean"), F.col(tag))
    return (
        pre_deduped.withColumn(tag, encoded_tag)
        .dropDuplicates()
        .withColumn(tag, F.array_size(tag))
    )


def pre_aggregate_by_key(
    stream: DataFrame, key: Sequence[str], **aggregations: str
) -> DataFrame:
    """Aggregate by key within each Arrow batch, taking the 'min' or 'max' of the given columns.

    This is stateless and needs no shuffle, so unlike a streaming aggregation it can precede a join.
    """
    stream = stream.select(*key, *aggregations)

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(key, use_threads=False)
                .aggregate(list(aggregations.items()))
            )
            yield from aggregated.rename_columns(batch.schema.names).cast(
                batch.schema
            ).to_batches()

    return stream.mapInArrow(aggregate_batches, stream.schema)


def pack_by_key(stream: DataFrame, key: str, salt_threshold: int) -> DataFrame:
    """Group a micro-batch into a few packs per key: rows whose values are equal-length arrays.

    Each task deduplicates and packs its own rows, then a shuffle merges the packs of each key.
    Packs of more than `salt_threshold` rows are salted, so that a hot key does not end up in one
    task. This is stateless, so unlike a streaming aggregation it can precede a join.

    Transfer to Python has a per-row cost, so packs are sent whole and only those that share a key
    are unpacked. Start the query within `small_chunks` to limit the number of packs in flight.
    """
    value_columns = [column for column in stream.columns if column != key]
    schema = stream.select(
        key, *(F.array(column).alias(column) for column in value_columns)
    ).schema

    def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def pack_block(block: pa.Table) -> Iterator[pa.RecordBatch]:
        distinct = (
            block.group_by(schema.names, use_threads=False)
            .aggregate([])
            .combine_chunks()
        )
        # Sort by all columns so the same rows form the same pack and hash to the same partition.
        ordered = distinct.sort_by([(c, "ascending") for c in schema.names])
        for batch in ordered.to_batches(MAX_PACK_SIZE):
            runs = pc.run_end_encode(batch[key])
            offsets = [0, *runs.run_ends.to_pylist()]
            arrays = [
                pa.ListArray.from_arrays(offsets, batch[column])
                for column in value_columns
            ]
            yield pa.record_batch([runs.values, *arrays], schema.names)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield from pack_block(block)

    def merge_packs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packs in iter_blocks(batches):
            keys, counts = pc.value_counts(packs[key]).flatten()
            has_unique_key = pc.is_in(packs[key], keys.filter(pc.equal(counts, 1)))
            yield from packs.filter(has_unique_key).to_batches()
            if len(keys) < len(packs):
                merged = pack_block(
                    _unpack_rows(packs.filter(pc.invert(has_unique_key)))
                )
                yield from (batch.cast(packs.schema) for batch in merged)

    salt = F.when(F.size(value_columns[0]) > salt_threshold, F.hash(*value_columns))
    return (
        stream.mapInArrow(pack_partition, schema)
        .repartition(key, salt)
        .mapInArrow(merge_packs, schema)
    )


def _unpack_rows(packs: pa.Table) -> pa.Table:
    """Explode packs into individual rows. The first column must be the key."""
    keys, *arrays = packs.columns
    columns = [
        keys.take(pc.list_parent_indices(arrays[0])),
        *map(pc.list_flatten, arrays),
    ]
    return pa.table(columns, packs.column_names)


@contextmanager
def small_chunks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to `CHUNK_BYTES`, unless the session already sets a limit."""
    was_unset = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None
    apply_default_settings(spark, {_ARROW_BATCH_BYTES_KEY: str(CHUNK_BYTES)})
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def for_each_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls `write_batch` with each micro-batch and an idempotency label.

    The checkpoint is stored under `checkpoints/<name>`. A batch replayed after a failure has the
    same label, so tables that have already committed it skip the write.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with tidying_up(lake.spark):
            write_batch(batch, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", lake.path("checkpoints", name))


def write_updates(
    updates: DataFrame, lake: Lake, table: Table, key: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer that upserts a stateful stream's changes, or appends if no key is given."""

    def write_batch(batch: DataFrame, label: str) -> None:
        if table.has(label):
            # A replayed batch must still be evaluated, because that is when Spark commits state.
            batch.write.save(format="noop", mode="overwrite")
        elif key:
            table.upsert(batch, key, label)
        else:
            table.append(batch, label)

    name = table.path.rpartition("/")[2]
    return for_each_batch(
        updates, lake, name, write_batch, "update" if key else "append"
    )


def catch_up(*writers: DataStreamWriter) -> None:
    """Process all available data, then stop. Call `start()` on a writer to run it continuously."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
