"""Compact binary encoding for arrays of non-negative integers, so each can be stored or shuffled as a single row."""

from collections.abc import Iterable
from itertools import pairwise
from struct import Struct

import numpy as np
import pyarrow as pa

# Byte width of the largest value, followed by the number of values.
_HEADER = Struct("<BI")
_CODEC = pa.Codec("zstd", 1)


def pack(values: np.ndarray) -> bytes:
    """Encode values as byte planes, least significant first, so the high bytes form runs that compress well."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    planes = values.view(np.uint8).reshape(len(values), -1).T[:width]
    return _HEADER.pack(*planes.shape) + _CODEC.compress(planes.tobytes(), asbytes=True)


def unpack(packet: pa.BinaryScalar, dtype: type) -> np.ndarray:
    width, count = _HEADER.unpack_from(packet.as_buffer())
    planes = np.frombuffer(
        _CODEC.decompress(packet.as_buffer()[_HEADER.size :], width * count), np.uint8
    )
    values = np.zeros((count, np.dtype(dtype).itemsize), np.uint8)
    for byte_idx, plane in enumerate(planes.reshape(width, count)):
        values[:, byte_idx] = plane
    return values.view(dtype).ravel()


def cut(values: np.ndarray, offsets: Iterable[int]) -> pa.Array:
    """Encode the slice between each pair of consecutive offsets as one packet."""
    return pa.array(
        [pack(values[start:stop]) for start, stop in pairwise(offsets)], pa.binary()
    )


def join(packets: pa.Array) -> np.ndarray:
    """Decode all packets and concatenate their values."""
    return np.concatenate(
        [np.empty(0, np.int64), *(unpack(packet, np.int64) for packet in packets)]
    )
