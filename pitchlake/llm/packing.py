"""Compress long integer and string arrays in rows that are shuffled or stored.

Spark's shuffle codec only exploits repeats. These arrays have few, but highly skewed byte counts.
"""

import numpy as np
import pyarrow as pa
import zstandard

from pitchlake.llm.batches import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    from_bytes_and_offsets,
)

_ESCAPE = 255
_HEADER_BYTES = 8


def pack_numbers(numbers: np.ndarray, trailer: bytes = b"") -> bytes:
    """Compress integers below 2^32 and optional trailing bytes. Small values use the least space.

    Each value gets one byte. Values that do not fit are escaped and appended as four byte planes,
    each compressed in a separate block so that it is entropy-coded with its own byte frequencies.
    """
    header = len(numbers).to_bytes(_HEADER_BYTES, "little")
    clipped = np.minimum(numbers, _ESCAPE).astype(np.uint8)
    byte_planes = (
        numbers[clipped == _ESCAPE].astype("<u4").view(np.uint8).reshape(-1, 4).T
    )
    compressor = zstandard.ZstdCompressor().compressobj()
    parts = (
        header,
        clipped.tobytes(),
        *(plane.tobytes() for plane in byte_planes),
        trailer,
    )
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(part) + compressor.flush(flush_mode) for part in parts
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack_numbers(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decompress the output of `pack_numbers` into the original integers and trailer."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packed), np.uint8
    )
    count = int.from_bytes(data[:_HEADER_BYTES].tobytes(), "little")
    clipped, remaining = np.split(data[_HEADER_BYTES:], [count])
    is_escaped = clipped == _ESCAPE
    byte_planes, trailer = np.split(remaining, [4 * np.count_nonzero(is_escaped)])
    numbers = clipped.astype(np.uint32)
    numbers[is_escaped] = byte_planes.reshape(4, -1).T.ravel().view("<u4")
    return numbers, trailer


def pack_words(words: pa.Array) -> bytes:
    """Compress an array of strings."""
    data, offsets = to_bytes_and_offsets(words)
    return pack_numbers(np.diff(offsets), data.tobytes())


def unpack_words(packed: bytes) -> pa.Array:
    """Decompress the output of `pack_words` into a binary array of the original strings."""
    sizes, data = unpack_numbers(packed)
    return from_bytes_and_offsets(data, sizes_to_offsets(sizes))
