"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Operators that run inside ``mapInArrow`` read a batch's texts as one byte
buffer with document offsets, so words are found and hashed by numpy without
making a Python string for each. Long batches are cut into slices of a few
megabytes (a longer single text is one slice), which bounds memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

_rng = np.random.default_rng(20240331)
#: A random 64-bit value for each byte; hashes built on it are equal in every process.
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def byte_classes(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true inside the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Runs of anything but ASCII white space.
NOT_SPACE = ~byte_classes((0x09, 0x0D), (0x20, 0x20))
#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = byte_classes((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
LOWER_VALUES = BYTE_VALUES[LOWER]


def schema_of(df: DataFrame, added: str) -> StructType:
    """The columns of ``df``, then those that ``added`` declares."""
    return StructType(df.schema.fields + StructType.fromDDL(added).fields)


@dataclass
class Texts:
    """Some consecutive rows: their texts' bytes, one after another."""

    first_row: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64; text i is data[offsets[i]:offsets[i + 1]]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> str:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes().decode("utf-8")


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts (null: empty) in slices of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield Texts(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


@dataclass
class Words:
    """The words of a slice: byte spans, 64-bit hashes, and each document's range."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # words of text i are first[i]:first[i + 1]

    def document(self) -> np.ndarray:
        """The number of each word's text in the slice."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    return x


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int, kind: str = "up") -> np.ndarray:
    """The first n powers of the hash base, or of its inverse; kept for the next slice."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 4096), BASE if kind == "up" else BASE_INVERSE)
        steps[0] = 1
        if len(steps) > 4 * SLICE_BYTES:
            return np.cumprod(steps)[:n]
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def words_of(texts: Texts, inside: np.ndarray, values: np.ndarray = LOWER_VALUES) -> Words:
    """Maximal runs of bytes of the class ``inside``; none spans two texts.

    ``values`` gives what the hash takes for each byte; by default upper and
    lower case ASCII letters count as equal.
    """
    n = len(texts.data)
    word = np.zeros(n + 2, bool)
    word[1:-1] = inside[texts.data]
    starts, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    starts[cuts] = word[1:-1][cuts]
    ends[cuts - 1] = word[1:-1][cuts - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values[texts.data] * powers(n), out=total[1:])
    hashes = (total[end] - total[start]) * powers(n + 1, "down")[start]
    return Words(start, end, mixed(hashes + (end - start).astype(np.uint64)), np.searchsorted(start, texts.offsets))


def word_hash(word: str) -> int:
    """The hash that ``words_of`` gives this word by default."""
    data = np.frombuffer(word.encode(), np.uint8)
    texts = Texts(0, data, np.array([0, len(data)]))
    return int(words_of(texts, np.ones(256, bool)).hash[0])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive values (also across documents)."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= BASE
        out += hashes[k : k + n]
    return mixed(out)


def spans_covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """For positions 0 to n - 1: whether any of the spans holds them."""
    change = np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(ends, minlength=n + 1)[: n + 1]
    return np.cumsum(change)[:n] > 0
