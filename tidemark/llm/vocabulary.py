"""Corpus-wide tables of distinct words, and how texts look words up in them.

A word is known by a 64-bit hash.  Its table row is wanted wherever the word
occurs, but shuffling every occurrence would cost many times the corpus.  So the
most frequent words, up to a fixed number, travel to the tasks as sorted arrays
(``Lookup``), and only the occurrences of all other words are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Texts, Words, as_texts, chunks, signed

FREQUENT_WORDS = 1 << 20

# Finds the words of some texts: the bytes they lie in, their places, their hashes.
Split = Callable[[Texts], tuple[np.ndarray, Words, np.ndarray]]


def word_table(texts: DataFrame, split: Split) -> DataFrame:
    """Every distinct word of a one-column table of texts: key, word (bytes) and count n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words, counts = [], [], []
            for _, part in chunks(as_texts(batch.column(0))):
                data, found, hashes = split(part)
                unique, at, n = np.unique(hashes, return_index=True, return_counts=True)
                keys.append(signed(unique))
                counts.append(n)
                raw = data.tobytes()
                words += [raw[a:b] for a, b in zip(found.start[at].tolist(), found.end[at].tolist())]
            if not words:
                continue
            keys, counts = np.concatenate(keys), np.concatenate(counts)
            unique, at, group = np.unique(keys, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(unique), pa.array(words, pa.binary()).take(pa.array(at)),
                 pa.array(np.bincount(group, counts).astype(np.int64))], names=["key", "word", "n"])

    return (texts.mapInArrow(count, "key long, word binary, n long")
            .groupBy("key", "word").agg(F.sum("n").alias("n")))


class Lookup:
    """Rows of the most frequent words as arrays, found by key."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("key")
        self.keys = rows["key"].to_numpy()
        self.columns = {name: rows[name].combine_chunks() for name in rows.column_names if name != "key"}

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each word, and whether the word is there at all."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        keys = signed(hashes)
        rows = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return rows, self.keys[rows] == keys


def frequent_words(table: DataFrame, columns: list[str], limit: int = FREQUENT_WORDS) -> tuple[Lookup, DataFrame]:
    """The rows of words that occur ``n`` times or more, and the table of all others.

    ``n`` is the least power of 2**(1/4) by which no more than ``limit`` words qualify.
    """
    step = F.floor(F.log2("n") * 4)
    steps = {r["step"]: r["words"] for r in table.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect()}
    least, words = max(steps, default=0) + 1, 0
    while least > 0 and words + steps.get(least - 1, 0) <= limit:
        least -= 1
        words += steps.get(least, 0)
    return Lookup(table.where(step >= least).select("key", *columns).toArrow()), table.where(step < least)
