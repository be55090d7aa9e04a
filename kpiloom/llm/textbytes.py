"""Text columns as flat byte arrays, for work that numpy does on whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 row offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding about ``limit`` bytes of text (one row at least), so that
    the working arrays of a task stay small however Spark sizes its batches."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def packed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte the 4 and the 8 bytes from there on as one integer (zeros past the end)."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    two = padded[:-1].astype(np.uint32) | (padded[1:].astype(np.uint32) << np.uint32(8))
    four = two[:-2] | (two[2:] << np.uint32(16))
    eight = four[:-4].astype(np.uint64) | (four[4:].astype(np.uint64) << np.uint64(32))
    return four[:len(data)], eight[:len(data)]


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def words(data: np.ndarray, offsets: np.ndarray,
          between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run without the bytes marked in ``between``, by default
    ASCII white space), and each row's first word (n + 1 positions). Words never cross rows."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | cut[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(keys: np.ndarray) -> np.ndarray:
    """Scatters 64-bit keys, so that their high bits can serve as bucket numbers."""
    keys = (keys ^ (keys >> np.uint64(32))) * _MIX
    return keys ^ (keys >> np.uint64(29))


def prefix_keys(eight: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` bytes (8 at most) of every word as an integer."""
    return eight[starts] & _MASKS[np.minimum(ends - starts, n)]


def word_keys(eight: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key of every word, from its first and last 8 bytes and its length."""
    size = ends - starts
    head = eight[starts] & _MASKS[np.minimum(size, 8)]
    tail = np.where(size > 8, eight[np.maximum(ends - 8, 0)], np.uint64(0))
    return mix(mix(head) + tail + size.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; 0 for empty rows."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
