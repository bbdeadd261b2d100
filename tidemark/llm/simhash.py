"""Near copies by SimHash fingerprints, with an exact search over tiles.

A text's fingerprint has a bit set where over half of its three-word shingles,
repeats included, have it set in their XXH64 hashes.  Documents link when their
fingerprints differ in at most three bits, and groups are all that links reach.

Only distinct fingerprints are compared, so exact copies cost nothing.  They are
dealt into tiles by the population counts of their four 16-bit parts.  The
differences of these counts add up to no more than the differing bits, so tiles
whose counts differ by more than the radius never meet.  For all other pairs of
tiles, NumPy compares every fingerprint of one with every one of the other.  A
batch of tile pairs gives one link for each fingerprint at most, however many
of them are near one another.

Words are split at ASCII white space with A-Z lower-cased.  A text of one or two
words is one shingle.  Null texts and texts without words have the fingerprint
zero and link like any other.  Every row is a document; a document without an id
belongs to its group but never names it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from tidemark.llm.components import components
from tidemark.llm.hot_keys import join_by_hot_key
from tidemark.llm.words import Texts, add_column, signed
from tidemark.session import materialize, new_run_dir

WORDS = 3
SEED = 42
RADIUS = 3
TILE = 512
TILES_AT_ONCE = 64
HASHES_AT_ONCE = 1 << 16
# Counts of four parts as one number, with room on both sides for counts nearby.
PLACES = (1, 32, 32**2, 32**3)


def shingle_hashes(text: bytes) -> np.ndarray:
    """Hashes of all shingles of a text."""
    words = text.lower().split()
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    last = ends[WORDS - 1:] or ends[-1:]
    return np.fromiter((xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], last)), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that over half of the hashes have."""
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[lo:lo + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]


def fingerprints(texts: Texts) -> pa.Array:
    parts = (texts.data[a:b].tobytes() for a, b in zip(texts.bounds, texts.bounds[1:]))
    return pa.array(signed(np.fromiter((fingerprint(shingle_hashes(t)) for t in parts), np.uint64, len(texts))))


def nearby() -> list[int]:
    """What to add to a cell to get each cell within the radius, of two opposite ones one."""
    steps = product(range(-RADIUS, RADIUS + 1), repeat=len(PLACES))
    near = (sum(s * p for s, p in zip(step, PLACES)) for step in steps if sum(map(abs, step)) <= RADIUS)
    return sorted(n for n in near if n >= 0)


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) replaced by one from each member of a group to the group's least."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, root = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        before, least = root.copy(), np.minimum(root[i], root[j])
        np.minimum.at(root, i, least)
        np.minimum.at(root, j, least)
        root = root[root]
        if (root == before).all():
            other = root != np.arange(len(nodes))
            return nodes[other], nodes[root[other]]


def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each pair of tiles."""
    for batch in batches:
        ones, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for one, other in zip(batch["tile"], batch["other"]):
            one, other = one.values.to_numpy(), other.values.to_numpy()
            differ = np.bitwise_count(one.view(np.uint64)[:, None] ^ other.view(np.uint64))
            i, j = np.nonzero(differ <= RADIUS)
            if len(i):
                ones.append(one[i])
                others.append(other[j])
        a, b = spanning_links(np.concatenate(ones), np.concatenate(others))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints which differ in few bits; ``prints`` has one column of distinct ones."""
    spark = prints.sparkSession
    part = lambda k: F.bit_count(F.shiftrightunsigned("print", 16 * k).bitwiseAND(F.lit(0xFFFF)))
    cell = sum(((part(k) + 8) * place for k, place in enumerate(PLACES)), F.lit(0))
    celled = prints.toDF("print").withColumn("cell", cell.cast("int"))
    # There are at most 17 ** 4 cells.
    sizes = F.broadcast(celled.groupBy("cell").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")))
    tiles = materialize(
        spark, celled.join(sizes, "cell").groupBy("cell", F.pmod(F.xxhash64("print"), "tiles").cast("int").alias("at"))
        .agg(F.collect_list("print").alias("tile")), new_run_dir(spark, "fingerprint-tiles"))

    slots = F.broadcast(tiles.groupBy("cell").agg(F.max(F.floor(F.col("at") / TILES_AT_ONCE)).alias("slots")))
    others = (tiles.select(F.col("cell").alias("own"), F.col("at").alias("other_at"), F.col("tile").alias("other"),
                           F.explode(F.array(*map(F.lit, nearby()))).alias("step"))
              .withColumn("cell", F.col("own") + F.col("step")).join(slots, "cell")
              .withColumn("slot", F.explode(F.sequence(F.lit(0), "slots"))))
    pairs = (tiles.withColumn("slot", F.floor(F.col("at") / TILES_AT_ONCE)).join(others, ["cell", "slot"])
             .where((F.col("step") > 0) | (F.col("at") <= F.col("other_at"))))
    return pairs.select("tile", "other").mapInArrow(compare_tiles, "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, the fingerprint as 16 hex digits, and component_id.

    ``component_id`` is the smallest id that links reach, the document's own included.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = materialize(spark, add_column(docs, "text", StructField("print", LongType()), fingerprints).drop("text"),
                         new_run_dir(spark, "fingerprints"))
    prints = materialize(spark, marked.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("n")),
                         new_run_dir(spark, "distinct-fingerprints"))
    linked = components(near_fingerprints(prints.select("print")))
    groups = materialize(spark, prints.join(linked.withColumnRenamed("node", "print"), "print", "left")
                         .withColumn("root", F.coalesce("root", "print")), new_run_dir(spark, "fingerprint-groups"))
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    named = join_by_hot_key(groups.select("print", "root", F.col("n").alias("copies")), least, "root")
    return join_by_hot_key(marked, named.select("print", "component_id", F.col("copies").alias("n")), "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
