"""Quality grades by ordinal regression on hashed words.

A cumulative-link model gives each text one score, the sum of the weights of
its distinct hashed words, and turns it into probabilities of the ordered
grades through increasing thresholds: ``P(grade > j) = sigmoid(score - t_j)``.
Words seen in few rated texts, or alike in all grades, carry no weight.  The first bytes of
longer words count as words of their own, so that inflected forms share
weight, and one more feature tells how much of a text is distinct.

The model is fitted on a bounded sample of rated documents (``TRAIN_ROWS``,
chosen by a hash of the id) and applied to every whole text.  Null and empty
texts have no words and get the probabilities of the thresholds alone.
Conflicting ratings of one id count as the lowest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tidemark.llm.words import LOWER, PLAIN, RangeHash, Texts, add_column, find_words, mix

TRAIN_ROWS = 20_000
BUCKET_BITS = 18
STEM_BYTES = 4
SHARE_BINS = 20
MIN_TEXTS = 5
MIN_Z = 4.5


# Letters, digits and all other characters beyond ASCII form words; so do runs of ASCII signs.
KINDS = PLAIN * 2
KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature numbers of all texts in order, and where each text's begin."""
    lower = LOWER[texts.data]
    words = find_words(texts, KINDS)
    ranges, long = RangeHash(lower), words.end - words.start > STEM_BYTES
    stems = ~ranges(words.start[long], words.start[long] + STEM_BYTES)
    hashes = np.concatenate([ranges(words.start, words.end), stems]) >> np.uint64(64 - BUCKET_BITS)
    owner = np.concatenate([words.text, words.text[long]]).astype(np.int64)
    keys = np.unique((owner << BUCKET_BITS) + hashes.astype(np.int64))
    text = keys >> BUCKET_BITS
    n = np.diff(words.first)
    filled = np.flatnonzero(n)
    share = np.bincount(text, minlength=len(texts))[filled] * (SHARE_BINS // 2) // n[filled]
    shape = (mix(share.astype(np.uint64) + np.uint64(1)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    keys = np.sort(np.concatenate([keys, (filled << BUCKET_BITS) + shape]))
    first = np.searchsorted(keys, np.arange(len(texts) + 1) << BUCKET_BITS)
    return (keys & ((1 << BUCKET_BITS) - 1)).astype(np.int32), first


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[first])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class GradeModel:
    """Word weights and the increasing thresholds between grades 0, 1, 2, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """``P(grade > j)`` for each text (row) and threshold (column)."""
        return sigmoid(row_sums(self.weights[ids], first)[:, None] - self.thresholds)


def fit(ids: np.ndarray, first: np.ndarray, grades: np.ndarray, n_grades: int,
        penalty: float = 3e-3, steps: int = 150, rate: float = 0.05) -> GradeModel:
    """Minimise the penalised negative log likelihood with Adam.

    Only features whose texts have a mean grade ``MIN_Z`` standard errors off
    the overall mean get a weight; the rest would fit noise.
    Thresholds are the first one plus positive gaps, so they stay in order.
    """
    text = np.repeat(np.arange(len(grades)), np.diff(first))
    n = np.bincount(ids, minlength=1 << BUCKET_BITS)
    surplus = np.bincount(ids, (grades - grades.mean())[text], minlength=1 << BUCKET_BITS)
    telling = (n >= MIN_TEXTS) & (np.abs(surplus) >= MIN_Z * np.sqrt(n) * max(grades.std(), 1e-9))
    used = telling[ids]
    first = np.concatenate([[0], np.cumsum(used)])[first]
    names, ids = np.unique(ids[used], return_inverse=True)
    text = np.repeat(np.arange(len(grades)), np.diff(first))
    above = np.array([(grades > j).mean() for j in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(above / (1 - above))
    params = np.concatenate([np.zeros(len(names)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    rows, k = np.arange(len(grades)), len(names)
    for step in range(1, steps + 1):
        gaps = np.exp(params[k + 1:])
        thresholds = params[k] + np.concatenate([[0], np.cumsum(gaps)])
        score = row_sums(params[ids], first)
        edge = np.pad(sigmoid(score[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
        slope = edge * (1 - edge)
        likely = np.maximum(edge[rows, grades] - edge[rows, grades + 1], 1e-12)
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / likely
        by_edge = np.zeros_like(edge)
        by_edge[rows, grades] = slope[rows, grades] / likely
        by_edge[rows, grades + 1] = -slope[rows, grades + 1] / likely
        by_threshold = by_edge[:, 1:-1].sum(0)
        gradient = np.concatenate([
            np.bincount(ids, by_score[text], minlength=k) / len(grades) + penalty * params[:k] / 10,
            [by_threshold.sum() / len(grades)],
            np.cumsum(by_threshold[::-1])[::-1][1:] * gaps / len(grades)])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        params = params - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[names] = params[:k]
    return GradeModel(weights, params[k] + np.concatenate([[0], np.cumsum(np.exp(params[k + 1:]))]))


def fit_grades(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               n_grades: int = 3, train_rows: int = TRAIN_ROWS) -> GradeModel:
    """Fit on documents rated by ``ratings(id, grade)``, at most about ``train_rows`` of them."""
    rated = (ratings.where(F.col(id_col).isNotNull() & F.col("grade").between(0, n_grades - 1))
             .groupBy(F.col(id_col).alias("id")).agg(F.min("grade").cast("int").alias("grade")))
    share = train_rows / max(train_rows, rated.count())
    picked = rated.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def listed(texts: Texts) -> pa.Array:
        ids, first = features(texts)
        return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids))

    field = StructField("features", ArrayType(IntegerType()))
    rows = (add_column(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(picked, "id"),
                       "text", field, listed).select("id", "grade", "features").toArrow().sort_by("id"))
    lists = rows["features"].combine_chunks()
    if not len(lists):
        return GradeModel(np.zeros(1 << BUCKET_BITS, np.float32), np.arange(n_grades - 1.0))
    first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
    return fit(lists.flatten().to_numpy(), first, rows["grade"].to_numpy(), n_grades)


def grade(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``graded``: the expected grade and the tail probabilities.

    ``graded.tails[j]`` is the probability of a grade above ``j``.
    """
    def scored(texts: Texts) -> pa.Array:
        tails = model.tails(*features(texts))
        ends = np.arange(len(texts) + 1, dtype=np.int32) * tails.shape[1]
        return pa.StructArray.from_arrays(
            [pa.array(tails.sum(1)), pa.ListArray.from_arrays(pa.array(ends), pa.array(tails.ravel()))],
            names=["expected", "tails"])

    kind = StructType([StructField("expected", DoubleType()), StructField("tails", ArrayType(DoubleType()))])
    return add_column(docs, text_col, StructField("graded", kind), scored)


def grade_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is likely good and inoffensive.

    The grade is 2 less one for low quality and one for toxic text.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    ratings = labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))
    graded = grade(docs, fit_grades(docs, ratings))
    return graded.select(
        "doc_id", F.col("graded.expected").alias("expected_grade"),
        F.col("graded.tails")[0].alias("p_above_0"), F.col("graded.tails")[1].alias("p_above_1"),
        (F.col("graded.tails")[1] >= 0.5).alias("kept"))
