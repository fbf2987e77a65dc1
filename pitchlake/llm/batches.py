"""Apply NumPy and Arrow functions to a DataFrame's text column in size-limited chunks."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pitchlake.llm.columns import unique_column_name

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

# Per-row overhead: even an empty text takes up space in a chunk's output.
_BYTES_PER_ROW = 32


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.expr("make_valid_utf8(string(text))")


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of up to `max_bytes` each. An oversized text gets its own slice."""
    offsets = sizes_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def with_text_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[..., Mapping[str, Sequence]],
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, which `compute` returns keyed by name for each chunk of texts.

    `compute` receives the texts and `extra_cols` as Arrow arrays. Other columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def process_batch(*columns: pa.Array) -> pa.Array:
        chunk_results = []
        for chunk in chunks(columns[0], chunk_bytes):
            computed = compute(*(column[chunk] for column in columns))
            arrays = [
                pa.array(computed[field.name], field.type) for field in arrow_fields
            ]
            chunk_results.append(
                pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            )
        return pa.concat_arrays(chunk_results)

    # Mark the UDF nondeterministic so Catalyst doesn't re-evaluate it for a filter on its result.
    result_expr = process_batch.asNondeterministic()(valid_utf8_text(), *extra_cols)
    result_col = unique_column_name(docs, "_result")
    output_cols = {name: F.col(result_col)[name] for name in output_schema.names}
    return (
        docs.withColumn(result_col, result_expr)
        .withColumns(output_cols)
        .drop(result_col)
    )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows in each segment. Empty segments sum to zero."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums
