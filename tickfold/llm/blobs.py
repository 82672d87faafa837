"""Columns of numbers and texts packed into compressed binary values.

Operators that move many small records (text fragments, spans) through a
shuffle pack those with the same destination into one binary value.  That
saves Spark's overhead for each row and compresses several times better.
"""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*columns: np.ndarray | bytes, level: int = 3) -> bytes:
    """The given columns as one compressed value, in order.

    Integer columns are stored as differences between neighbours, which are
    small for sorted columns.
    """
    out = []
    compress = zstandard.ZstdCompressor(level=level).compress
    for column in columns:
        if isinstance(column, bytes):
            raw = compress(column)
        else:
            steps = np.diff(column.astype(np.int64), prepend=0)
            width = np.dtype(np.int64)
            for narrow in (np.int8, np.int16, np.int32):
                info = np.iinfo(narrow)
                if len(steps) == 0 or (steps.min() >= info.min and steps.max() <= info.max):
                    width = np.dtype(narrow)
                    break
            # Byte planes: the high bytes are mostly equal and all but vanish.
            planes = steps.astype(width).view(np.uint8).reshape(-1, width.itemsize).T
            raw = bytes([width.itemsize]) + compress(planes.tobytes())
        out.append(len(raw).to_bytes(4, "little") + raw)
    return b"".join(out)


def unpack(value: bytes, kinds: str) -> list:
    """The columns of ``pack``; ``kinds`` has i for numbers, b for bytes."""
    out, at = [], 0
    expand = zstandard.ZstdDecompressor().decompress
    for kind in kinds:
        end = at + 4 + int.from_bytes(value[at : at + 4], "little")
        raw = value[at + 4 : end]
        at = end
        if kind == "b":
            out.append(expand(raw))
        else:
            width = raw[0]
            planes = np.frombuffer(expand(raw[1:]), np.uint8).reshape(width, -1)
            steps = np.ascontiguousarray(planes.T).view(f"<i{width}").ravel()
            out.append(np.cumsum(steps, dtype=np.int64))
    return out
