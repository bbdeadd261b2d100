"""Nearest neighbours by a block matrix join on quantised vectors.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one tile of the product matrix.  A tile multiplies 8-bit codes.  The
quantisation error of an inner product is bounded by the code lengths, so only
candidates whose upper bound reaches the tile's k-th best lower bound can be
among the k nearest; these are computed again in double precision.  The tiles'
short lists are merged per query.  The result is exact.

Vectors that are null, of length zero, all zero, or hold null, NaN or infinite
components take no part, and vectors meet only others of their dimension.
Repeated ids count once, with their smallest vector.  Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CANDIDATES_PER_TILE = 16_384
QUERIES_PER_TILE = 2_048
QUERIES_AT_ONCE = 256


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """One valid vector per id, as (id, v)."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return (vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False)))
            .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(v).alias("v")))


def quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the scale of each row, and half the sum of its absolute codes."""
    scale = np.abs(x).max(1) / 127
    codes = np.rint(x / np.maximum(scale, np.finfo(float).tiny)[:, None])
    return codes.astype(np.int8), scale, np.abs(codes).sum(1) / 2


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` nearest candidates of one tile for each query, as (query, id, score) arrays."""
    codes, scale, half = quantise(vectors)
    wide = codes.astype(np.float32 if codes.shape[1] <= 1000 else np.float64).T
    found = []
    for lo in range(0, len(queries), QUERIES_AT_ONCE):
        part, part_ids = queries[lo:lo + QUERIES_AT_ONCE], query_ids[lo:lo + QUERIES_AT_ONCE]
        q_codes, q_scale, q_half = quantise(part)
        near = (q_codes.astype(wide.dtype) @ wide).astype(float)
        units = q_scale[:, None] * scale
        slack = (q_half[:, None] + half + codes.shape[1] / 4 + 1e-6) * units
        near *= units
        own = part_ids[:, None] == ids
        low = np.where(own, -np.inf, near - slack)
        floor = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
        q, c = np.nonzero((near + slack >= floor[:, None]) & ~own)
        for at in range(0, len(q), 1 << 18):
            rows, cols = q[at:at + (1 << 18)], c[at:at + (1 << 18)]
            near[rows, cols] = np.einsum("ij,ij->i", part[rows], vectors[cols])
        score = near[q, c]
        order = np.lexsort((ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        first = np.searchsorted(q, np.arange(len(part)))
        keep = np.arange(len(q)) - first[q] < k
        found.append((part_ids[q[keep]], ids[c[keep]], score[keep]))
    return found


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates of largest inner product for each query, other than itself.

    Returns query_id, rank from 1, vec_id and score.
    """
    queries, candidates = usable(queries, id_col, vector_col), usable(candidates, id_col, vector_col)
    down = max(1, math.ceil(candidates.count() / CANDIDATES_PER_TILE))
    across = max(1, math.ceil(queries.count() / QUERIES_PER_TILE))
    block = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "v", F.size("v").alias("d"), block(across, 1).alias("q"), every(down).alias("c"))
    right = candidates.select("id", "v", F.size("v").alias("d"), block(down, 2).alias("c"), every(across).alias("q"))

    def tile(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = nearest_in_tile(queries["id"].to_numpy(), np.stack(queries["v"]),
                                candidates["id"].to_numpy(), np.stack(candidates["v"]), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    short = (left.groupBy("d", "q", "c").cogroup(right.groupBy("d", "q", "c"))
             .applyInPandas(tile, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (short.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors.where(F.col("vec_id") % 20 == 0), vectors)
