"""Text probabilities from a hidden Markov model trained on the corpus.

Every word of the training texts has emissions of its own by hidden state, learned
by Baum-Welch from each of its occurrences over whole texts.  Tasks add up expected
counts, and Spark sums them by word.  Those of the most frequent words, up to a fixed
number, travel to the tasks as arrays; those of all others are joined to the blocks of
texts that hold them.  Each word counts once more, with states dealt as among words
with the same last bytes; this alone places words never seen in training.

Scores are log10 probabilities.  Every text ends with an end token, so null and
empty texts have one token.  The base score is that of single words with add-one
smoothing.  Without training texts all words are unknown and both scores agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from tidemark.llm.vocabulary import frequent_words, word_table
from tidemark.llm.words import LOWER, RangeHash, Texts, Words, add_column, find_words, mix, signed
from tidemark.session import discard, materialize, new_run_dir

STATES = 6
ENDING_CLASSES = 4_096
ENDING_BYTES = 3
ROUNDS = 8
PRIOR = 200.0
BLOCK_TOKENS = 2_000_000
TOKENS_PER_TASK = 8_000_000
COUNTS = [f"s{k}" for k in range(STATES)]


def split_lower(texts: Texts) -> tuple[np.ndarray, Words, np.ndarray]:
    """Words with A-Z lower-cased, as bytes, places and hashes."""
    data = LOWER[texts.data]
    words = find_words(texts)
    return data, words, RangeHash(data)(words.start, words.end)


def ending_class(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The class of words by their last bytes."""
    hashes = RangeHash(data)(np.maximum(start, end - ENDING_BYTES), end)
    return (hashes % np.uint64(ENDING_CLASSES)).astype(np.int64)


def with_classes(table: DataFrame) -> DataFrame:
    """Key, count and ending class of each word of a word table."""
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            ends = np.cumsum([0, *map(len, words)])
            classes = ending_class(np.frombuffer(b"".join(words), np.uint8), ends[:-1], ends[1:])
            yield pa.RecordBatch.from_arrays([batch["key"], batch["n"], pa.array(classes)], names=["key", "n", "class"])

    return table.mapInArrow(classify, "key long, n long, class long")


@dataclass
class Vocabulary:
    """Training counts and classes of the frequent words by code, and what else the model needs to know.

    The codes after those of the frequent words stand for the end token and for
    the ending classes; all codes from ``size`` on are words of a single block.
    """

    counts: np.ndarray
    classes: np.ndarray
    in_class: np.ndarray
    texts: int
    space: int

    @property
    def end(self) -> int:
        return len(self.counts)

    @property
    def size(self) -> int:
        return self.end + 1 + ENDING_CLASSES


@dataclass
class Markov:
    """Initial and transition probabilities, and emissions by state and code.

    Emissions are relative to the probability of the word alone.  ``dealt`` has the
    states of one token of each ending class, and ``mass`` the tokens of each state.
    """

    first: np.ndarray
    moves: np.ndarray
    ratios: np.ndarray
    dealt: np.ndarray
    mass: np.ndarray
    space: int
    trained: bool = True

    def relative(self, counts: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Emissions by counts (by state) and their sums; each state has ``PRIOR`` more tokens, spread as words alone."""
        return self.space * (counts / n + PRIOR / self.mass.sum()) / (self.mass + PRIOR)[:, None]

    def word_ratios(self, counts: np.ndarray, classes: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Emissions of words by their expected counts (by state), classes and occurrences."""
        return self.relative(counts + self.dealt[:, classes], n + 1)


def start_model(words: Vocabulary) -> Markov:
    """States that tend to stay, with scattered emissions."""
    moves = np.full((STATES, STATES), 0.05 / (STATES - 1))
    np.fill_diagonal(moves, 0.95)
    ratios = np.exp(np.random.default_rng(7).normal(0, 1, (STATES, words.size)))
    return Markov(np.full(STATES, 1 / STATES), moves, ratios.astype(np.float32),
                  np.full((STATES, ENDING_CLASSES), 1 / STATES), np.full(STATES, words.space / STATES), words.space, False)


def next_model(words: Vocabulary, counts: np.ndarray, moves: np.ndarray, starts: np.ndarray) -> Markov:
    """The model by expected counts (state, code); those of the classes are of their words without a code."""
    total = counts.sum(1)
    share = total / total.sum()
    own, end, others = np.split(counts, [words.end, words.end + 1], axis=1)
    by_class = others + [np.bincount(words.classes, row, ENDING_CLASSES) for row in own]
    dealt = (by_class + share[:, None]) / (by_class.sum(0) + 1)
    # Once more for each word and the end token, and once for an unseen word of each class.
    mass = total + dealt @ (words.in_class + 1) + share
    model = Markov((starts + 1) / (starts + 1).sum(), (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True),
                   np.empty(0), dealt, mass, words.space)
    model.ratios = np.concatenate([model.word_ratios(own, words.classes, words.counts),
                                   model.relative(end + share[:, None], words.texts + 1), model.relative(dealt, 1)],
                                  axis=1).astype(np.float32)
    return model


def by_step(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many texts, longest first, have a token at each step, and where each token goes when steps are in order."""
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    text = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return active, (np.cumsum(active) - active)[step] + text


def forward(model: Markov, seen: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities given the text so far, and the scale of each token, by emissions ``seen`` in step order."""
    ahead, scale = np.empty_like(seen), np.empty(seen.shape[1], seen.dtype)
    moves, at = model.moves.T.astype(seen.dtype), 0
    now = np.tile(model.first.astype(seen.dtype)[:, None], active[0] if len(active) else 0)
    for t, n in enumerate(active.tolist()):
        now = (moves @ now[:, :n] if t else now) * seen[:, at:at + n]
        total = now.sum(0)
        now /= total
        ahead[:, at:at + n], scale[at:at + n] = now, total
        at += n
    return ahead, scale


def expected_counts(model: Markov, seen: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over whole texts: state probabilities of each token, expected moves and starts."""
    states, scale = forward(model, seen, active)
    back_moves, at = model.moves.astype(seen.dtype), seen.shape[1]
    joint, onward = np.zeros(model.moves.shape), np.ones((len(seen), 0), seen.dtype)
    for n in active[::-1].tolist():
        here, m = slice(at - n, at), onward.shape[1]
        back = np.ones((len(seen), n), seen.dtype)
        if m:
            back[:, :m] = back_moves @ onward
            joint += states[:, at - n:at - n + m] @ onward.T
        states[:, here] *= back
        onward = back * seen[:, here] / scale[here]
        at -= n
    return states, joint * model.moves, states[:, :active[0] if len(active) else 0].sum(1, dtype=float)


BLOCK = "block long, train boolean, rows binary, active binary, codes binary, keys array<long>, classes binary"


def blocks_of(sequences: DataFrame, words: Vocabulary) -> DataFrame:
    """Whole texts (row, train, codes, rest) in blocks, with their tokens in step order.

    Words without a code get one within the block, by their place in ``keys``.
    """
    size = words.size

    def block(train: bool, texts: list[tuple]) -> pa.RecordBatch:
        texts = sorted(texts, key=lambda x: -len(x[1]))
        data = np.frombuffer(b"".join(x[1] for x in texts), np.int32).copy()
        other = np.flatnonzero(data < 0)
        keys, at, local = np.unique(np.concatenate([x[2] for x in texts]), return_index=True, return_inverse=True)
        classes = -1 - data[other[at]]
        data[other] = size + local
        active, place = by_step(np.array([len(x[1]) // 4 for x in texts]))
        codes = np.empty_like(data)
        codes[place] = data
        rows = np.array([x[0] for x in texts])
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[0]]), pa.array([train]), *(pa.array([x.tobytes()], pa.binary()) for x in (rows, active, codes)),
             pa.array([keys], pa.list_(pa.int64())), pa.array([classes.tobytes()], pa.binary())],
            names=["block", "train", "rows", "active", "codes", "keys", "classes"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, tokens = {True: [], False: []}, {True: 0, False: 0}
        for batch in batches:
            for row, train, codes, rest in zip(batch["row"].to_pylist(), batch["train"].to_pylist(),
                                               batch["codes"].to_pylist(), batch["rest"]):
                waiting[train].append((row, codes, rest.values.to_numpy()))
                tokens[train] += len(codes) // 4
                if tokens[train] >= BLOCK_TOKENS:
                    yield block(train, waiting[train])
                    waiting[train], tokens[train] = [], 0
        for train, texts in waiting.items():
            if texts:
                yield block(train, texts)

    return sequences.mapInArrow(pack, BLOCK)


def emissions(model: Markov, block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a block's tokens, and their emissions by state."""
    classes = np.frombuffer(block["classes"].as_py(), np.int32)
    size = model.ratios.shape[1]
    local = model.ratios[:, size - ENDING_CLASSES + classes]
    if not model.trained:
        # Words must differ from the start, or those alike in class would never part.
        keys = block["keys"].values.to_numpy().view(np.uint64)
        spread = [mix(keys + np.uint64(k)) / 2.0 ** 64 - 0.5 for k in range(STATES)]
        local = np.exp(np.sqrt(12) * np.array(spread)).astype(np.float32)
    elif block["found"].is_valid:
        found = block["found"].values
        at = found.field("at").to_numpy()
        counts = np.stack([found.field(name).to_numpy() for name in COUNTS])
        local[:, at] = model.word_ratios(counts, classes[at], counts.sum(0))
    codes = np.frombuffer(block["codes"].as_py(), np.int32)
    return codes, np.take(np.concatenate([model.ratios, local], axis=1), codes, axis=1)


def each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch[name][k] for name in batch.schema.names}


class Corpus:
    """Blocks of texts on the executors' disks, met by the counts of their rarer words."""

    def __init__(self, sequences: DataFrame, words: Vocabulary, tokens: int):
        self.words, self.parts, self.folder = words, 1 + tokens // TOKENS_PER_TASK, None
        self.blocks = blocks_of(sequences, words).repartition(self.parts, "block").persist(StorageLevel.DISK_ONLY)

    def with_counts(self, counts: DataFrame | None, blocks: DataFrame) -> DataFrame:
        kind = f"array<struct<at:int,{','.join(f'{c}:double' for c in COUNTS)}>>"
        if counts is None:
            return blocks.withColumn("found", F.lit(None).cast(kind))
        found = (blocks.select("block", F.posexplode("keys").alias("at", "key"))
                 .join(counts.where("rare").drop("rare"), "key").repartition(self.parts, "block")
                 .groupBy("block").agg(F.collect_list(F.struct("at", *COUNTS)).alias("found")))
        return blocks.join(found.hint("shuffle_hash"), "block", "left")

    def count(self, model: Markov, counts: DataFrame | None) -> DataFrame:
        """Expected counts by state of each word, then those of moves and starts."""
        size = self.words.size
        shared = self.blocks.sparkSession.sparkContext.broadcast(model)

        def rows(rare: bool, keys: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), rare)), pa.array(keys), *map(pa.array, found)],
                                              names=["rare", "key", *COUNTS])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, total = shared.value, np.zeros((STATES, size + STATES + 1))
            for block in each_block(batches):
                codes, seen = emissions(model, block)
                states, moves, starts = expected_counts(model, seen, np.frombuffer(block["active"].as_py(), np.int64))
                keys = block["keys"].values.to_numpy()
                found = np.stack([np.bincount(codes, row, size + len(keys)) for row in states])
                total[:, :size] += found[:, :size]
                total[:, size:] += np.column_stack([moves.T, starts])
                classes = np.frombuffer(block["classes"].as_py(), np.int32)
                for k in range(STATES):
                    total[k, size - ENDING_CLASSES:size] += np.bincount(classes, found[k, size:], ENDING_CLASSES)
                yield rows(True, keys, found[:, size:].astype(np.float32))
            at = np.flatnonzero(total.any(0))
            yield rows(False, at, total[:, at].astype(np.float32))

        return (self.with_counts(counts, self.blocks.where("train"))
                .mapInArrow(run, "rare boolean, key long, " + ", ".join(f"{c} float" for c in COUNTS))
                .groupBy("rare", "key").agg(*(F.sum(c).alias(c) for c in COUNTS)))

    def train(self, rounds: int = ROUNDS) -> tuple[Markov, DataFrame | None]:
        """Baum-Welch: the model, and the table with the counts of the rarer words."""
        spark, model, counts, size = self.blocks.sparkSession, start_model(self.words), None, self.words.size
        for _ in range(rounds):
            last, self.folder = self.folder, new_run_dir(spark, "word-states")
            counts = materialize(spark, self.count(model, counts), self.folder)
            found = counts.where("not rare").drop("rare").toArrow()
            total = np.zeros((STATES, size + STATES + 1))
            total[:, found["key"].to_numpy()] = [found[c].to_numpy() for c in COUNTS]
            model = next_model(self.words, total[:, :size], total[:, size:-1].T, total[:, -1])
            if last:
                discard(spark, last)
        return model, counts

    def gains(self, model: Markov, counts: DataFrame | None) -> DataFrame:
        """log10 of each text's probability relative to that of its words alone."""
        shared = self.blocks.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in each_block(batches):
                active = np.frombuffer(block["active"].as_py(), np.int64)
                logs = np.log10(forward(shared.value, emissions(shared.value, block)[1], active)[1].astype(float))
                rows, at = np.frombuffer(block["rows"].as_py(), np.int64), 0
                total = np.zeros(len(rows))
                for n in active.tolist():
                    total[:n] += logs[at:at + n]
                    at += n
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(total)], names=["__row", "__gain"])

        return self.with_counts(counts, self.blocks).mapInArrow(run, "__row long, __gain double")


def score_texts(docs: DataFrame, training: Column, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``scored``: n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows where ``training`` is true.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("__train", F.coalesce(training, F.lit(False)))
    table = materialize(spark, with_classes(word_table(docs.where("__train").select(text_col), split_lower)),
                        new_run_dir(spark, "word-counts"))
    known, rare = frequent_words(table, ["n", "class"])
    n_texts = docs.where("__train").count()
    sums = table.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    tokens, distinct = (sums["n"] or 0) + n_texts, sums["words"] + (n_texts > 0)
    space = tokens + distinct + 1
    in_class = np.zeros(ENDING_CLASSES)
    for r in table.groupBy("class").agg(F.count("*").alias("words")).collect():
        in_class[r["class"]] = r["words"]
    # Codes go by frequency, so that most tokens find their emissions close together.
    order = np.argsort(-known.columns["n"].to_numpy(), kind="stable")
    code = np.empty(len(order), np.int32)
    code[order] = np.arange(len(order))
    words = Vocabulary(known.columns["n"].to_numpy()[order], known.columns["class"].to_numpy()[order],
                       in_class, n_texts, space)
    shared, end = spark.sparkContext.broadcast((known, code)), np.int32(words.end).tobytes()

    def describe(texts: Texts) -> pa.Array:
        """What is known of each text at once, the words to look up, and its codes (below 0 by class)."""
        data, words, hashes = split_lower(texts)
        known, code = shared.value
        rows, found = known.find(hashes)
        codes = (-1 - ending_class(data, words.start, words.end)).astype(np.int32)
        codes[found] = code[rows[found]]
        logs = np.bincount(words.text[found], np.log10(known.columns["n"].to_numpy()[rows[found]] + 1.0), len(texts)).astype(float)
        rest = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(~found)])[words.first], pa.int32()), pa.array(signed(hashes[~found])))
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(words.first) + 1), pa.array(np.bincount(words.text[found], minlength=len(texts))),
             pa.array(logs), rest,
             pa.array([codes[a:b].tobytes() + end for a, b in zip(words.first, words.first[1:])], pa.binary())],
            names=["tokens", "known", "logs", "rest", "codes"])

    kind = StructType([StructField("tokens", LongType()), StructField("known", LongType()),
                       StructField("logs", DoubleType()), StructField("rest", ArrayType(LongType())),
                       StructField("codes", BinaryType())])
    found = materialize(spark, add_column(docs, text_col, StructField("__found", kind), describe).drop(text_col)
                        .withColumn("__row", F.monotonically_increasing_id()), new_run_dir(spark, "word-codes"))
    gains = found.select("__row", F.lit(0.0).alias("__gain"))
    if n_texts:
        size = found.agg(F.sum("__found.tokens")).first()[0]
        corpus = Corpus(found.select(F.col("__row").alias("row"), F.col("__train").alias("train"), "__found.codes",
                                     "__found.rest"), words, size)
        model, counts = corpus.train()
        gains = materialize(spark, corpus.gains(model, counts), new_run_dir(spark, "gains"))
        discard(spark, corpus.folder)
        corpus.blocks.unpersist()

    rest = (found.select("__row", F.explode("__found.rest").alias("key")).join(rare.select("key", "n"), "key")
            .groupBy("__row").agg(F.count("*").alias("__more"), F.sum(F.log10(F.col("n") + 1.0)).alias("__logs")))
    base = (F.col("__found.logs") + F.coalesce("__logs", F.lit(0.0)) + float(np.log10(n_texts + 1))
            - F.col("__found.tokens") * float(np.log10(space)))
    return (found.join(gains, "__row").join(rest, "__row", "left").withColumn("scored", F.struct(
        F.col("__found.tokens").alias("n_tokens"),
        (F.col("__found.known") + F.coalesce("__more", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("__gain")).alias("score")))
        .drop("__row", "__found", "__train", "__gain", "__more", "__logs"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; about a seventh, by a checksum of the id, is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return (score_texts(docs.withColumn("held_out", held_out), ~F.col("held_out"))
            .select("doc_id", "held_out", "scored.*"))
