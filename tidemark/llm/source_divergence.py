"""How the words of each source differ from those of its language and of other sources.

The terms of a language are the runs of letters that at least three of its
documents have, A-Z lower-cased; every character beyond ASCII counts as a letter.
Sorted terms get ordinals that grow with them.  The most frequent terms make up a
minimal acyclic transducer of bounded size, which travels to the tasks.  All texts
stream through it for a second count, which gives ordinals; words it does not know
are counted by their text and joined to the other terms.

A term's share of a source is p = 1 + floor(10**9 * (count + 1) / (N + V)), with N
counted terms in the source and V terms in the language; q is the share in what the
source is compared with.  The divergence is floor((p - q)**2 / q), added up over all
terms.  All arithmetic is exact.

Null texts, languages and sources count as empty.  Every row is a document.  A
source without terms is compared like any other, and a language without terms has
divergences of zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.transducer import build
from tidemark.llm.vocabulary import frequent_words
from tidemark.llm.words import LOWER, RangeHash, STEP, as_texts, chunks, find_words, mix
from tidemark.session import materialize, new_run_dir

IN_DOCUMENTS = 3
UNIT = 1_000_000_000
# The transducer has terms that one in so many documents has, and no more than TRANSDUCER_TERMS.
COMMON = 10_000
TRANSDUCER_TERMS = 1 << 18
TRANSDUCER_BYTES = 64
BLOCK_CELLS = 1 << 20

# Letters are A-Z, a-z and all bytes of characters beyond ASCII.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def codes(*columns: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of each row's combination of values, and the columns of distinct combinations."""
    number = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        coded = column.dictionary_encode()
        number = number * (len(coded.dictionary) + 1) + coded.indices.to_numpy()
    _, first, code = np.unique(number, return_index=True, return_inverse=True)
    return code, [column.take(pa.array(first)) for column in columns]


class Tally:
    """Counts added up by key over the chunks of a batch, with a row of values for each key."""

    def __init__(self):
        self.keys, self.counts, self.values = [], [], []

    def add(self, keys: np.ndarray, count: np.ndarray, *values: pa.Array) -> None:
        self.keys.append(keys)
        self.counts.append(count)
        self.values.append(pa.record_batch(list(values), names=[str(k) for k in range(len(values))]))

    def total(self) -> tuple[np.ndarray, list[pa.Array]]:
        """The sum for each key, and its values."""
        _, first, key = np.unique(np.concatenate(self.keys), return_index=True, return_inverse=True)
        values = pa.Table.from_batches(self.values).take(pa.array(first))
        return (np.bincount(key, np.concatenate(self.counts), len(first)).astype(np.int64),
                [pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in values.columns])


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Hashes of words together with the group that each belongs to."""
    return mix(RangeHash(data)(start, end) + group.astype(np.uint64) * STEP)


def spelled(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())


def count_in_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each batch have each term, by language."""
    for batch in batches:
        if not batch.num_rows:
            continue
        (lang, (names,)), tally = codes(batch["lang"]), Tally()
        for lo, texts in chunks(as_texts(batch["text"])):
            lower, words = LOWER[texts.data], find_words(texts, LETTERS)
            once = np.unique(word_hashes(lower, words.start, words.end, words.text), return_index=True)[1]
            start, end, group = words.start[once], words.end[once], lang[lo + words.text[once]]
            keys, at, n = np.unique(word_hashes(lower, start, end, group), return_index=True, return_counts=True)
            tally.add(keys, n, pa.array(group[at]), spelled(lower, start[at], end[at]))
        n, (group, term) = tally.total()
        yield pa.RecordBatch.from_arrays([names.take(group), term.cast(pa.string()), pa.array(n)], names=["lang", "term", "n"])


def kept_terms(docs: DataFrame) -> DataFrame:
    """(lang, term, n, key) of the terms that enough documents have; ``key`` is the ordinal."""
    found = (docs.select("lang", "text").mapInArrow(count_in_documents, "lang string, term string, n long")
             .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= IN_DOCUMENTS))
    ordered = materialize(docs.sparkSession, found, new_run_dir(docs.sparkSession, "terms")).repartitionByRange(
        "lang", "term").sortWithinPartitions("lang", "term")
    return materialize(docs.sparkSession, ordered.withColumn("key", F.monotonically_increasing_id()),
                       new_run_dir(docs.sparkSession, "ordered-terms"))


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(lang, source, key, n): how often each source has each term, from a pass over all texts."""
    spark = docs.sparkSession
    common = (F.octet_length("term") <= TRANSDUCER_BYTES) & (F.col("n") >= docs.count() / COMMON)
    known, rare = frequent_words(terms.where(common), ["lang", "term"], TRANSDUCER_TERMS)
    names = known.columns["lang"].dictionary_encode()
    shared = spark.sparkContext.broadcast(
        (names.dictionary, build(known.columns["term"], names.indices.to_numpy()) if len(known.keys) else None, known.keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, transducer, ordinals = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            group, (lang, source) = codes(batch["lang"], batch["source"])
            vocabulary = pc.index_in(lang, names).fill_null(-1).to_numpy()
            found, others = Tally(), Tally()
            for lo, texts in chunks(as_texts(batch["text"])):
                lower, words = LOWER[texts.data], find_words(texts, LETTERS)
                own = group[lo + words.text]
                place = (transducer.places(vocabulary[own], lower, words.start, words.end) if transducer
                         else np.full(len(own), -1))
                hit = place >= 0
                keys, n = np.unique(own[hit] * len(ordinals) + place[hit], return_counts=True)
                found.add(keys, n, pa.array(keys))
                start, end, own = words.start[~hit], words.end[~hit], own[~hit]
                keys, at, n = np.unique(word_hashes(lower, start, end, own), return_index=True, return_counts=True)
                others.add(keys, n, pa.array(own[at]), spelled(lower, start[at], end[at]))
            n, (keys,) = found.total()
            more, (own, term) = others.total()
            at, place = np.divmod(keys.to_numpy(), max(len(ordinals), 1))
            of = pa.concat_arrays([pa.array(at), own])
            yield pa.RecordBatch.from_arrays(
                [lang.take(of), source.take(of), pa.concat_arrays([pa.array(ordinals[place]), pa.nulls(len(own), pa.int64())]),
                 pa.concat_arrays([pa.nulls(len(at), pa.string()), term.cast(pa.string())]), pa.array(np.concatenate([n, more]))],
                names=["lang", "source", "key", "term", "n"])

    counted = materialize(
        spark, docs.mapInArrow(count, "lang string, source string, key long, term string, n long")
        .groupBy("lang", "source", "key", "term").agg(F.sum("n").alias("n")), new_run_dir(spark, "term-counts"))
    # One row for each word, which has one count for each source at most, meets the term.
    rest = rare.unionByName(terms.where(~common)).select("lang", "term", "key")
    words = counted.where("key is null").groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("own"))
    return counted.where("key is not null").drop("term").unionByName(
        words.join(rest, ["lang", "term"]).select("lang", "key", F.inline("own")))


def share(n: str, total: str):
    """A term's share; the product exceeds 64 bits for very frequent terms."""
    return F.expr(f"1 + (cast({UNIT} as decimal(38,0)) * ({n} + 1)) div {total}")


def compare_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every two sources of a language over one block of its terms.

    Rows with a negative key give the share of terms that a source lacks.
    """
    base = rows[rows["key"] < 0].sort_values("source")
    terms = rows[rows["key"] >= 0]
    keys = np.unique(terms["key"].to_numpy())
    p = np.repeat(base["p"].to_numpy(np.int64)[:, None], len(keys), 1)
    p[np.searchsorted(base["source"].to_numpy(), terms["source"].to_numpy()), np.searchsorted(keys, terms["key"])] = terms["p"]
    values = np.stack([((one - p) ** 2 // p).sum(1) for one in p])
    names = base["source"].to_numpy()
    one, other = np.nonzero(~np.eye(len(p), dtype=bool))
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[one], "item": names[other], "value": values[one, other]})


def source_divergence(docs: DataFrame, top: int = 200) -> DataFrame:
    """Divergences of the sources in ``docs`` (lang, source, text), as (lang, source, part, item, value, rank).

    Part ``pair`` compares a source with each other source of its language.  Part
    ``term`` lists the ``top`` terms that the source has more of than its language.
    Ranks go by value, then by the item's bytes.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = kept_terms(docs)
    counts = materialize(spark, count_terms(docs, terms), new_run_dir(spark, "source-terms"))

    sizes = terms.groupBy("lang").agg(F.count("*").alias("v"))
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    sources = materialize(
        spark, docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(sizes, "lang", "left")
        .na.fill(0).withColumn("total", F.col("size") + F.col("v"))
        .withColumn("all", F.sum("size").over(Window.partitionBy("lang")) + F.col("v"))
        .withColumn("blocks", F.ceil(F.col("v") * F.count("*").over(Window.partitionBy("lang")) / BLOCK_CELLS)),
        new_run_dir(spark, "sources"))
    in_lang = F.sum("n").over(Window.partitionBy("lang", "key"))
    shares = (counts.withColumn("in_lang", in_lang).join(sources, ["lang", "source"])
              .select("lang", "source", "key", share("n", "total").alias("p"), share("in_lang", "all").alias("q"),
                      F.pmod(F.xxhash64("key"), "blocks").alias("block")))

    lacking = sources.where("v > 0").select(
        "lang", "source", F.lit(-1).cast("long").alias("key"), share("0", "total").alias("p"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    apart = (shares.drop("q").unionByName(lacking).groupBy("lang", "block")
             .applyInPandas(compare_sources, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
             .where("source != item").join(apart, ["lang", "source", "item"], "left").na.fill(0, ["value"]))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    more = shares.where("p > q").select("lang", "source", "key", F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "key")
    ranked = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    named = ranked.join(terms.select("key", F.col("term").alias("item")), "key")
    return pairs.unionByName(named.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
