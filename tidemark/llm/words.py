"""Whole texts as NumPy arrays of words, for operators that run inside Arrow tasks.

Texts are read as UTF-8 bytes.  A word is a run of bytes other than blank,
tab, line feed, vertical tab, form feed and carriage return.  Words, lines and
windows are represented by 64-bit polynomial hashes, which one pass over the
bytes yields for every range at once.  Texts are never cut: a batch is worked
through in chunks of whole texts, so memory follows the chunk size or the
longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 256 << 10
BATCH_BYTES = 4 << 20

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
STEP = np.uint64(0xD6E8FEB86659FD93)

# The kind of each byte: 0 separates words, and a word ends where the kind changes.
PLAIN = np.ones(256, np.uint8)
PLAIN[[0x20, *range(0x09, 0x0E)]] = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as Spark's 64-bit integers."""
    return hashes.view(np.int64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * STEP
    h ^= h >> np.uint64(29)
    h *= BASE
    return h ^ (h >> np.uint64(32))


class RangeHash:
    """Hashes of arbitrary ranges of one array of symbols."""

    def __init__(self, symbols: np.ndarray):
        up, self.down = powers(len(symbols) + 1)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


@dataclass
class Texts:
    """Consecutive whole texts: their bytes, and where each one starts and ends."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of some texts in order; ``first[i]:first[i + 1]`` are those of text ``i``."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of a few megabytes, or of one longer text."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """A string column as bytes and bounds; null counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[bounds[0]:bounds[-1]], bounds - bounds[0])


def chunks(texts: Texts, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Split into runs of whole texts of about ``limit`` bytes, with the index of the first."""
    lo, bounds = 0, texts.bounds
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + limit, "right")) - 1)
        yield lo, Texts(texts.data[bounds[lo]:bounds[hi]], bounds[lo:hi + 1] - bounds[lo])
        lo = hi


def find_words(texts: Texts, kinds: np.ndarray = PLAIN) -> Words:
    """Locate the words of every text; a word never runs on into the next text."""
    kind = np.zeros(len(texts.data) + 2, np.uint8)
    kind[1:-1] = kinds[texts.data]
    inside = kind[1:-1] > 0
    edge = kind[1:] != kind[:-1]
    edge[texts.bounds] = True
    start, end = np.flatnonzero(edge[:-1] & inside), np.flatnonzero(edge[1:] & inside) + 1
    first = np.searchsorted(start, texts.bounds)
    return Words(start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word windows, and the index of each one's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    whole = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined = joined * STEP + hashes[k:k + n]
    return mix(joined[whole]), whole


def text_counts(texts: Texts, marked: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    sums = np.zeros(len(marked) + 1, np.int64)
    np.cumsum(marked, out=sums[1:])
    return np.diff(sums[texts.bounds])


def add_column(df: DataFrame, text_col: str, field: StructField,
               compute: Callable[[Texts], pa.Array]) -> DataFrame:
    """``df`` with one more column that ``compute`` derives from whole texts.

    ``compute`` gets runs of texts and returns one value for each.  A column
    that already has the new name is replaced.
    """
    bound_batches(df.sparkSession)
    df = df.drop(field.name)
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = [compute(part) for _, part in chunks(as_texts(batch.column(at)))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.concat_arrays(made)], names=[*batch.schema.names, field.name])

    return df.mapInArrow(run, StructType([*df.schema.fields, field]))
