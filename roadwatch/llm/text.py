"""Whole-batch word splitting and hashing of text columns, in numpy over Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. ASCII capitals are lowered first where asked. Nothing
here loops over words in Python.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.store import share_package

# Bytes of text handled at a time; working arrays take about 40 times as much.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4000

U64 = np.uint64
_STEP = U64(0x9E3779B97F4A7C15)
_POWER = 0xD6E8FEB86659FD93
_POWER_INVERSE = pow(_POWER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240506).integers(1, 1 << 63, 256, dtype=np.uint64)


def give_back_memory() -> None:
    """Return the memory of freed arrays to the system.

    A worker lives on after its task, beside others that need the room.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> U64(32))
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_POWER`` and its inverse modulo 2**64, raised to 0..n-1."""
    out = []
    for base in (_POWER, _POWER_INVERSE):
        a = np.full(n, base, dtype=np.uint64)
        a[0] = 1
        out.append(np.multiply.accumulate(a))
    return out[0], out[1]


@dataclass
class Texts:
    """The bytes of several texts, one after another; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array, lower: bool = False) -> Texts:
    """The bytes of an Arrow string column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    if lower:
        data = data + ((data - np.uint8(65)) < 26).view(np.uint8) * np.uint8(32)
    return Texts(data, offsets - offsets[0])


@dataclass
class Words:
    """The words of several texts: byte range, hash, and first word of each text (``bounds``)."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.texts)), self.counts)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running polynomial sum."""
    n = len(data)
    up, down = _powers(max(1 << 16, 1 << int(n).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:n], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a text's border ends a run."""
    n = len(inside)
    first = np.empty(n + 1, bool)
    first[0], first[n] = False, False
    np.greater(inside[1:], inside[:-1], out=first[1:n])
    last = np.zeros(n + 1, bool)
    np.less(inside[1:], inside[:-1], out=last[1:n])
    if n:
        border = offsets[:-1][offsets[:-1] < n]
        first[border] = inside[border]
        border = offsets[1:][offsets[1:] > 0]
        last[border] = inside[border - 1]
    return np.flatnonzero(first), np.flatnonzero(last)


def words_of(texts: Texts) -> Words:
    data = texts.data
    starts, ends = runs(~((data == 32) | ((data - np.uint8(9)) < 5)), texts.offsets)
    return Words(texts, starts, ends, range_hashes(data, starts, ends), np.searchsorted(starts, texts.offsets))


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within one text, and the first word of each."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = (total + hashes[k : k + n]) * _STEP
        total ^= total >> U64(29)
    room = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(n) + size <= room)
    return mixed(total[at]), at


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of at most SLICE_ROWS rows and ``limit`` bytes of text, or of one longer text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64))
    at = 0
    while at < len(column):
        upto = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right"))
        yield at, (at := max(min(upto, at + SLICE_ROWS), at + 1))
    give_back_memory()


def map_texts(
    df: DataFrame,
    keep: list[str],
    text: str,
    fields: list[T.StructField],
    function: Callable[[pa.Array], Iterable[pa.Array]],
    finish: Callable[[], None] = give_back_memory,
) -> DataFrame:
    """The columns ``keep`` followed by ``fields``, which ``function`` makes from slices of the text column.

    A task calls ``finish`` at its end. The input's other columns are not read. A new field may bear the name of an
    input column that is not kept.
    """
    share_package(df.sparkSession)
    types = [df.schema[c].dataType for c in keep]
    schema = T.StructType([T.StructField(c, t) for c, t in zip(keep, types, strict=True)] + fields)
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for lo, hi in slices(batch.column(len(keep))):
                    part = batch.slice(lo, hi - lo)
                    made = function(part.column(len(keep)))
                    yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *made], names=names)
        finally:
            finish()

    picked = [F.col(f"`{c}`").alias(f"kept_{i}") for i, c in enumerate(keep)]
    return df.select(*picked, F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(run, schema)
