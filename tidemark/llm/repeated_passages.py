"""Removal of passages that occur elsewhere in the corpus, found with suffix arrays.

A byte is removed if it lies in a string of ``SIZE`` bytes that also starts
anywhere else, in the same document or another; overlapping matches count, and
all strings are judged on the input.  The result is exact:

1.  Each string of that size is filed under the least hash of the short grams in
    it, so equal strings share a file.  Neighbouring strings with the same least
    gram in common are one stretch.  Only files with two stretches or more go on, and
    stretches of equal content go on once, with their number.
2.  Files are packed into shards of bounded size.  A shard's stretches form one
    text, whose suffixes are put in order by induced sorting; equal strings are
    then neighbours.
3.  Files with very many different stretches, as a common line in ever new
    surroundings makes, don't fit a shard.  Their strings are compared one by
    one through hashes, spread over all tasks.
4.  The strings found are merged into spans for each document.

Null texts count as empty; texts shorter than ``SIZE`` bytes stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tidemark.llm.hot_keys import join_by_hot_key
from tidemark.llm.rows import ROW_KEY, keeps_columns, row_key
from tidemark.llm.suffix_order import repeated_places
from tidemark.llm.words import RangeHash, Texts, as_texts, bound_batches, chunks, signed
from tidemark.session import discard, materialize, new_run_dir

SIZE = 400
GRAM = 24
SHARD_BYTES = 1 << 20
MOST_STRETCHES = 2_000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    n = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(texts: Texts, size: int = SIZE) -> tuple[np.ndarray, ...]:
    """For each stretch: its text, first start, number of starts, file and content hash."""
    n = len(texts.data)
    if n < size:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    ranges, at = RangeHash(texts.data), np.arange(n - GRAM + 1)
    grams = ranges(at, at + GRAM)
    least = sliding_least(grams, size - GRAM + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + size <= texts.bounds[owner + 1])
    new = np.ones(len(starts), bool)
    before = starts[:-1]
    new[1:] = (np.diff(starts) > 1) | (least[starts[1:]] != least[before]) | (grams[before] == least[before])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    return (owner[begin], begin - texts.bounds[owner[begin]], count, least[begin],
            ranges(begin, begin + count + size - 1))


def _list_stretches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, part in chunks(as_texts(batch["text"])):
                text, begin, count, file, content = stretches(part, size)
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(pa.array(lo + text)), pa.array(signed(file)), pa.array(signed(content)),
                     pa.array(begin, pa.int32()), pa.array(count, pa.int32())],
                    names=["row", "file", "content", "begin", "count"])
    return run


def _cut_stretches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            # Rows alike in every column meet here; one of them is enough.
            keys = list(zip(*(batch["row"].field(x).to_pylist() for x in ("one", "two"))))
            new = [i for i, key in enumerate(keys) if not (key in seen or seen.add(key))]
            batch = batch.take(pa.array(new, pa.int64()))
            lists = batch["wanted"]
            wanted = lists.flatten()
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            texts = as_texts(batch["text"])
            begin = texts.bounds[owner] + wanted.field("begin").to_numpy()
            end = begin + wanted.field("count").to_numpy() + size - 1
            data = texts.data.tobytes()
            names = ["file", "content", "count", "n", "crowded"]
            yield pa.RecordBatch.from_arrays(
                [*(wanted.field(x) for x in names),
                 pa.array([data[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary())],
                names=[*names, "bytes"])
    return run


def spans_of(starts: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal spans that strings of ``size`` bytes at sorted ``starts`` cover: group, begin, end."""
    if not len(starts):
        return group, starts, starts
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] > starts[:-1] + size) | (group[1:] != group[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return group[first], starts[first], starts[last] + size


def _search_shard(size: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Repeated strings of one shard, as spans relative to their stretch."""
        rows = rows.drop_duplicates(["file", "content"])
        count, n = rows["count"].to_numpy(), rows["n"].to_numpy()
        offset = np.cumsum([0, *map(len, rows["bytes"])])
        owner = np.repeat(np.arange(len(rows)), count)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        shared = repeated_places(np.frombuffer(b"".join(rows["bytes"]), np.uint8), offset[owner] + inner, size)
        shared |= n[owner] > 1
        group, begin, end = spans_of(inner[shared], owner[shared], size)
        return pd.DataFrame({"file": rows["file"].to_numpy()[group], "content": rows["content"].to_numpy()[group],
                             "lo": begin, "hi": end})
    return run


def _list_strings(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch["count"].to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), count)
            inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            bounds = np.cumsum([0, *(len(x.as_py()) for x in batch["bytes"])])
            at = bounds[owner] + inner
            hashes = RangeHash(np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8))(at, at + size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(signed(hashes)), *(batch[x].take(pa.array(owner)) for x in ("file", "content", "n")),
                 pa.array(inner, pa.int32())], names=["string", "file", "content", "n", "lo"])
    return run


def _remove(text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept, removed = as_texts(batch["doc"].field(text_at)), [], []
            spans = batch["spans"].flatten()
            lo, hi = (spans.field(x).to_numpy() for x in ("lo", "hi"))
            first = np.cumsum([0, *batch["spans"].value_lengths().fill_null(0).to_pylist()])
            for i in range(batch.num_rows):
                text = texts.data[texts.bounds[i]:texts.bounds[i + 1]]
                edges = np.bincount(lo[first[i]:first[i + 1]], minlength=len(text) + 1)
                edges -= np.bincount(hi[first[i]:first[i + 1]], minlength=len(text) + 1)
                covered = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], covered])))
                kept.append(text[~covered[:-1]].tobytes())
                removed.append([{"begin": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()])
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(kept, pa.binary()), pa.array(removed, kind)],
                                             names=["doc", "kept", "removed"])
    return run


def remove_repeats(docs: DataFrame, text_col: str = "text", size: int = SIZE) -> DataFrame:
    """``docs`` with ``kept``, the remaining bytes, and ``removed``, the spans taken out.

    Spans are maximal, in order, and count bytes of the UTF-8 text.  Columns
    that already have these names are replaced.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = docs.drop("kept", "removed")
    row = row_key(docs)
    texts = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    listed = new_run_dir(spark, "stretches")
    found = materialize(spark, texts.mapInArrow(
        _list_stretches(size), f"row {ROW_KEY}, file long, content long, begin int, count int"), listed)
    # Most files hold one stretch; they end here.
    files = found.groupBy("file").agg(F.count("*").alias("n")).where("n > 1")
    found = materialize(spark, join_by_hot_key(found, files, "file"), new_run_dir(spark, "shared-stretches"))
    discard(spark, listed)

    variants = found.groupBy("file", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "begin", "count")).alias("first"))
    crowded = variants.groupBy("file").agg(F.lit(True).alias("crowded"), F.count("*").alias("variants"))
    wanted = (variants.join(crowded.where(F.col("variants") > MOST_STRETCHES), "file", "left")
              .groupBy("first.row").agg(F.collect_list(F.struct(
                  "file", "content", "first.begin", "first.count", "n",
                  F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("wanted")))
    # Long texts are neither sorted nor held: they pass by the short lists.
    cut = materialize(spark, texts.join(wanted.hint("shuffle_hash"), "row").mapInArrow(
        _cut_stretches(size), "file long, content long, count int, n long, crowded boolean, bytes binary"),
        new_run_dir(spark, "repeated-stretches"))

    total = cut.where("not crowded").agg(F.sum(F.length("bytes"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("file"), F.lit(1 + total // SHARD_BYTES))
    kind = "file long, content long, lo int, hi int"
    sorted_out = cut.where("not crowded").groupBy(shard).applyInPandas(_search_shard(size), kind)
    strings = cut.where("crowded").mapInArrow(
        _list_strings(size), "string long, file long, content long, n long, lo int")
    twice = strings.groupBy("string").agg(F.sum("n").alias("all")).where("all > 1").select("string")
    compared = strings.join(twice, "string").select("file", "content", "lo", (F.col("lo") + size).alias("hi"))

    spans = (found.join(sorted_out.union(compared), ["file", "content"])
             .groupBy("row").agg(F.collect_list(F.struct(
                 (F.col("begin") + F.col("lo")).alias("lo"), (F.col("begin") + F.col("hi")).alias("hi"))).alias("spans")))
    span = StructType([StructField("begin", IntegerType()), StructField("end", IntegerType())])
    schema = StructType([StructField("doc", docs.schema), StructField("kept", BinaryType()),
                         StructField("removed", ArrayType(span))])
    # The text travels once, among the columns of its row.
    return (docs.select(F.struct("*").alias("doc"), row.alias("row"))
            .join(spans.hint("shuffle_hash"), "row", "left").select("doc", "spans")
            .mapInArrow(_remove(docs.columns.index(text_col)), schema).select("doc.*", "kept", "removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document, what is left and a digest of it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"])
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))


@keeps_columns
def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str, size: int = 240) -> DataFrame:
    """``docs`` without the passages of ``size`` bytes or more, some 40 words, that occur elsewhere.

    Characters that a cut splits are dropped; ``n_chars`` follows the new text.
    """
    rest = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return (remove_repeats(docs, size=size)
            .withColumn("text", F.when(F.size("removed") > 0, rest).otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")))
