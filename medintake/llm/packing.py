"""Arrays of 64-bit numbers as compressed bytes, for shuffles of very many small numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def compress(data: bytes) -> bytes:
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def decompress(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)


def pack(values: np.ndarray, sort: bool = False) -> bytes:
    """Compress ``values`` (uint64); with ``sort`` they ascend already and only their steps are kept.

    Bytes of equal significance stand together, so small numbers take little room.
    """
    if sort:
        values = np.diff(values, prepend=np.uint64(0))
    data = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), 8).T)
    return compress(data.tobytes())


def unpack(data: bytes, sort: bool = False) -> np.ndarray:
    raw = np.frombuffer(decompress(data), dtype=np.uint8)
    values = np.ascontiguousarray(raw.reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(values, dtype=np.uint64) if sort else values
