"""Serialise word and integer arrays to compressed bytes, so a shuffle moves a few bytes per token instead of a row."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

_COMPRESSION_LEVEL = 1


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress integers as byte planes, omitting the high-order planes that are all zero."""
    unsigned = values.astype("<i8").view("<u8")
    byte_width = max((int(unsigned.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = unsigned.view(np.uint8).reshape(-1, 8).T[:byte_width]
    return bytes([byte_width]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), _COMPRESSION_LEVEL
    )


def unpack_numbers(*blobs: bytes | None) -> np.ndarray:
    """Decompress and concatenate the integers in `blobs`, skipping null blobs."""
    parts = [np.empty(0, np.int64)]
    for blob in filter(None, blobs):
        planes = np.frombuffer(zstandard.decompress(blob[1:]), np.uint8).reshape(
            blob[0], -1
        )
        values = np.zeros((planes.shape[1], 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            values[:, byte_index] = plane
        parts.append(values.view("<i8").ravel())
    return np.concatenate(parts)


def pack_words(words: pa.Array) -> bytes:
    """Compress a non-empty array of words. Words must not contain spaces."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), " "
    )
    return zstandard.compress(joined[0].as_buffer(), _COMPRESSION_LEVEL)


def unpack_words(*blobs: bytes | None) -> pa.Array:
    """Decompress and concatenate the words in `blobs`, skipping null blobs."""
    joined = pa.array(
        [zstandard.decompress(blob) for blob in blobs if blob], pa.binary()
    ).view(pa.string())
    return pc.split_pattern(joined, " ").flatten()
