"""Rows of documents with columns of any name and type."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT = {"doc_id", "text", "lang", "source", "n_chars"}

# The type of ``row_key``.
ROW_KEY = "struct<one: long, two: long>"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def row_key(df: DataFrame) -> Column:
    """Two independent hashes of all values of a row; rows alike in every column have the same."""
    values = [F.to_json(F.struct(f"`{c}`")) if "map<" in kind else F.col(f"`{c}`") for c, kind in df.dtypes]
    return F.struct(F.xxhash64(*values).alias("one"), F.xxhash64(F.lit(1), *values).alias("two"))


def keeps_columns(stage: Stage) -> Stage:
    """A stage that returns the columns of its documents, whatever names it uses itself.

    While it runs, columns that are not among those of ``DOCUMENT`` have names of their own.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        named = docs.toDF(*(c if c in DOCUMENT else f"__own{k}" for k, c in enumerate(docs.columns)))
        return stage(spark, named, data_dir).select(*named.columns).toDF(*docs.columns)
    return run
