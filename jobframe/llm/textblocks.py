"""Vectorised views of text columns: blocks of whole texts, words, lines and their hashes.

Texts are scanned as UTF-8 bytes straight from the Arrow buffers.  A word is a
run of bytes other than the six ASCII white-space characters, which never occur
inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEGMENT = 1 << 18


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole texts of about ``size`` bytes.

    A null text counts as empty.  A text longer than ``size`` is a block of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64) -> np.ndarray:
    out = np.full(_SEGMENT + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans hash alike wherever they stand.

    ``starts`` and ``ends`` ascend.  The polynomial hash is summed segment by
    segment, so scratch memory does not grow with the length of a text.
    """
    at_start = np.zeros(len(starts), dtype=np.uint64)
    at_end = np.zeros(len(ends), dtype=np.uint64)
    shift = np.zeros(len(starts), dtype=np.uint64)
    total, power, inverse = np.uint64(0), np.uint64(1), np.uint64(1)
    with np.errstate(over="ignore"):
        for low in range(0, len(data) + 1, _SEGMENT):
            part = data[low : low + _SEGMENT]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(part)], out=sums[1:])
            sums = sums * power + total
            a, b = np.searchsorted(starts, [low, low + _SEGMENT])
            at_start[a:b] = sums[starts[a:b] - low]
            shift[a:b] = _INVERSES[starts[a:b] - low] * inverse
            a, b = np.searchsorted(ends, [low, low + _SEGMENT])
            at_end[a:b] = sums[ends[a:b] - low]
            total, power, inverse = sums[-1], power * _POWERS[-1], inverse * _INVERSES[-1]
        return mix((at_end - at_start) * shift)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word, in order."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first | ~np.roll(inside, 1)))
    last = np.roll(first | ~inside, -1)
    ends = np.flatnonzero(inside & last) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text are flagged."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def windows(values: np.ndarray, texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` successive word hashes of one text, and the index of its first word."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(texts[:n] == texts[width - 1 :])
    out = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            out = out * _BASE + values[k : n + k]
        return mix(out[at]), at


def add_columns(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], added: StructType) -> DataFrame:
    """``df.mapInArrow`` for functions that read ``text`` and append the columns ``added``.

    The other columns have plain names meanwhile, as names with dots cannot be passed to it.
    """
    renamed = df.toDF(*[c if c == "text" else f"_{i}" for i, c in enumerate(df.columns)])
    return renamed.mapInArrow(run, StructType([*renamed.schema, *added])).toDF(*df.columns, *added.names)
