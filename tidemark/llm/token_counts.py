"""Token counts without tokenising documents.

The pieces of each distinct pre-token are counted once.  A document's count is
the sum over its pre-tokens of frequency times pieces: for frequent pre-tokens
from a bounded lookup in every task, for all others by a join.  No ids are
made for documents.

Counts equal those of the tokenizer on the whole text, without added special
tokens or truncation.  Null texts count as empty and have no tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidemark.llm.bpe import encoded_words, read_tokenizer, splitter
from tidemark.llm.vocabulary import FREQUENT_WORDS, frequent_words
from tidemark.llm.words import Texts, add_column, signed
from tidemark.session import materialize, new_run_dir

SUMS = StructType([
    StructField("bytes", LongType()), StructField("tokens", LongType()),
    StructField("rest", ArrayType(LongType()))])


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` without its text, with the columns n_bytes and n_tokens (replaced if there)."""
    spark, split = docs.sparkSession, splitter(tokenizer)
    table = materialize(spark, encoded_words(docs.select(text_col), tokenizer)
                        .select("key", "n", F.size("ids").alias("pieces")), new_run_dir(spark, "counted-words"))
    lookup, rare = frequent_words(table, ["pieces"], frequent)
    known = spark.sparkContext.broadcast(lookup)

    def add_up(texts: Texts) -> pa.Array:
        _, words, hashes = split(texts)
        rows, found = known.value.find(hashes)
        pieces = known.value.columns["pieces"].to_numpy()
        tokens = np.bincount(words.text[found], pieces[rows[found]], len(texts)).astype(np.int64)
        rest = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(~found)])[words.first], pa.int32()),
            pa.array(signed(hashes[~found])))
        return pa.StructArray.from_arrays([pa.array(np.diff(texts.bounds)), pa.array(tokens), rest],
                                          names=["bytes", "tokens", "rest"])

    kept = docs.drop("n_bytes", "n_tokens")
    summed = materialize(
        spark, add_column(kept, text_col, StructField("__sums", SUMS), add_up).drop(text_col)
        .withColumn("__row", F.monotonically_increasing_id()), new_run_dir(spark, "token-sums"))
    rest = (summed.select("__row", F.explode("__sums.rest").alias("key")).join(rare, "key")
            .groupBy("__row").agg(F.sum("pieces").alias("__more")))
    return (summed.join(rest, "__row", "left")
            .withColumns({"n_bytes": F.col("__sums.bytes"),
                          "n_tokens": F.col("__sums.tokens") + F.coalesce("__more", F.lit(0))})
            .drop("__row", "__sums", "__more"))


def document_tokens(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_tokenizer()).withColumn("over_limit", F.col("n_tokens") > limit)
