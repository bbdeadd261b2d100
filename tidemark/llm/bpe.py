"""Byte-level BPE encoding and decoding through a table of distinct words.

Spark splits all texts into words as the vocabulary's own pattern does, and the
tokenizer sees each distinct word once.  The ids come back to the texts by the
words' places: those of the most frequent words from a bounded lookup in every
task, those of all others by a join on the document.  Decoding looks up the bytes
of each id's piece in Spark itself, so that a task holds one Python worker and not
another one for its way back.

The ids equal those of the tokenizer on the whole text, without added special
tokens, truncation or padding.  Null texts count as empty and have no ids.
``tokenizer`` is the content of a ``tokenizers`` JSON file with a byte-level BPE
model; it travels with the tasks, so executors need no file.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from tidemark.llm.pretokens import split_pretokens
from tidemark.llm.vocabulary import FREQUENT_WORDS, Lookup, Split, frequent_words, word_table
from tidemark.llm.words import as_texts, bound_batches, chunks, signed
from tidemark.session import materialize, new_run_dir


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def splitter(tokenizer: str) -> Split:
    """How the tokenizer splits texts; its special tokens stand alone."""
    special = tuple(t["content"] for t in json.loads(tokenizer)["added_tokens"])
    return lambda texts: split_pretokens(texts, special)


def encoded_words(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Every distinct word of a one-column table of texts with its count and its ids."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_str(tokenizer)
        for batch in batches:
            words = batch["word"].cast(pa.string()).to_pylist()
            ids = [e.ids for e in model.encode_batch_fast(words, add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["n"], pa.array(ids, pa.list_(pa.int32()))],
                                             names=["key", "n", "ids"])

    return word_table(texts, splitter(tokenizer)).mapInArrow(encode, "key long, n long, ids array<int>")


def gather(lists: pa.ListArray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the lists at ``rows`` one after another, and the length of each."""
    bounds = lists.offsets.to_numpy()
    size = bounds[rows + 1] - bounds[rows]
    ends = np.cumsum(size)
    at = np.repeat(bounds[rows] - (ends - size), size) + np.arange(size.sum())
    return lists.values.to_numpy()[at], size


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", into: str = "ids",
           frequent: int = FREQUENT_WORDS) -> DataFrame:
    """``docs`` with the token ids of each whole text; a column named ``into`` is replaced."""
    spark, split = docs.sparkSession, splitter(tokenizer)
    bound_batches(spark)
    docs = docs.drop(into)
    table = materialize(spark, encoded_words(docs.select(text_col), tokenizer), new_run_dir(spark, "encoded-words"))
    lookup, rare = frequent_words(table, ["ids"], frequent)
    known = spark.sparkContext.broadcast(lookup)
    row = F.xxhash64(*(F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind))

    def find_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for lo, part in chunks(as_texts(batch["text"])):
                _, words, hashes = split(part)
                rest = ~known.value.find(hashes)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[lo + words.text[rest]]), pa.array(signed(hashes[rest]))], names=["row", "key"])

    # Each pair travels once to its word and once, with the ids, to its row: without the explicit
    # partitioning, pairs would be shuffled before that join too, and as lists of one after it.
    pairs = (docs.select(row.alias("row"), F.col(text_col).alias("text")).mapInArrow(find_rest, "row long, key long")
             .repartition("key").distinct())
    rest = (pairs.join(rare.select("key", "ids"), "key").repartition("row")
            .groupBy("row").agg(F.collect_list(F.struct("key", "ids")).alias("rest")))
    # The text travels once, among the columns of its row.
    wide, at = docs.select(F.struct("*").alias("doc"), row.alias("row")), docs.columns.index(text_col)
    kind = StructType([StructField("doc", docs.schema), StructField("ids", ArrayType(IntegerType()))])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = batch["rest"].flatten()
            own = pa.table({"key": own.field("key"), "ids": own.field("ids")})
            own = Lookup(own.take(pa.array(np.unique(own["key"].to_numpy(), return_index=True)[1])))
            made = []
            for _, part in chunks(as_texts(batch["doc"].field(at))):
                _, words, hashes = split(part)
                rows, found = known.value.find(hashes)
                size = np.zeros(len(hashes), np.int64)
                frequent, size[found] = gather(known.value.columns["ids"], rows[found])
                others, size[~found] = gather(own.columns["ids"], own.find(hashes[~found])[0])
                ids, is_frequent = np.empty(size.sum(), np.int32), np.repeat(found, size)
                ids[is_frequent], ids[~is_frequent] = frequent, others
                bounds = np.concatenate([[0], np.cumsum(size)])[words.first]
                made.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)))
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.concat_arrays(made)], names=["doc", "ids"])

    return wide.join(rest, "row", "left").drop("row").mapInArrow(place, kind).select("doc.*", F.col("ids").alias(into))


def piece_bytes(tokenizer: str) -> np.ndarray:
    """The bytes of every piece, by id.

    Pieces are written in an alphabet that has one character for each byte:
    printable Latin-1 characters stand for themselves, and the characters from
    256 on for the other bytes in order.
    """
    same = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in same]
    alphabet = {chr(b): b for b in same} | {chr(256 + k): b for k, b in enumerate(other)}
    content = json.loads(tokenizer)
    ids = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    pieces = np.full(max(ids.values()) + 1, b"", object)
    for piece, i in ids.items():
        pieces[i] = bytes(alphabet[c] for c in piece)
    return pieces


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each list of ids; null lists give the empty text.

    Bytes that form no character become replacement characters.
    """
    pieces = F.split(F.lit(",".join(piece.hex() for piece in piece_bytes(tokenizer))), ",")
    found = F.transform(F.coalesce(ids_col, F.array().cast("array<int>")), lambda i: F.element_at(pieces, i + 1))
    return encoded.drop(into).withColumn(into, F.make_valid_utf8(F.unhex(F.concat_ws("", found)).cast("string")))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    tokenizer = read_tokenizer()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, tokenizer).drop("text"), tokenizer)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with the token ids of each text, and the text decoded from them."""
    tokenizer = read_tokenizer()
    return decode(encode(docs, tokenizer), tokenizer)
