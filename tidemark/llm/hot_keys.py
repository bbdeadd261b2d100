"""Joins by a key that a large share of all rows may have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 10_000


def join_by_hot_key(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, whose keys are unique.

    Column ``n`` of ``table`` tells how many of ``rows`` have its key.  Fewer than
    ``HOT_KEYS`` keys can have more than that share of all rows; they are broadcast,
    so that their rows stay where they are, and only the rest meets by a shuffle.
    """
    share = rows.count() // HOT_KEYS
    hot = F.broadcast(table.where(F.col("n") > share).drop("n"))
    rest = rows.join(hot.select(key), key, "left_anti").join(table.where(F.col("n") <= share).drop("n"), key)
    return rows.join(hot, key).unionByName(rest)
