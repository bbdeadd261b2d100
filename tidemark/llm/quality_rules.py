"""Quality rules learned as a decision list over plain text statistics.

Every document gets a few counts (words, symbols, repeated lines, ...).  From
labelled documents, sequential covering learns an ordered list of rules: each
is a conjunction of thresholds on ratios of these counts, grown on one part of
the labelled rows until it covers hardly any good document and pruned on the
other.  The list becomes one Spark conditional expression, so that applying it
needs no Python and every rejection names its rule.

Null texts count as empty.  Documents without labels only take part in the
application.  Without labels of both kinds no rule is learned, and only the
fixed limits on length and repetition reject.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.llm.rows import keeps_columns
from tidemark.llm.words import LOWER, PLAIN, RangeHash, Texts, Words, add_column, find_words, mix, text_counts, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_digits", "n_marks"]
STATS = StructType([StructField(name, LongType()) for name in COUNTS])

# Ratios that rules may test, as (numerator, denominator) of the counts.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_lines_per_line": ("n_dup_lines", "n_lines"),
    "repeat_words_per_word": ("n_repeat_words", "n_words"),
    "upper_per_char": ("n_upper", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TRAIN_ROWS = 50_000


def _one_of(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


SYMBOLS = _one_of(b"#*$%&|<>")
UPPER = LOWER != np.arange(256)
DIGITS = _one_of(b"0123456789")
MARKS = _one_of(b"!?")
WORD_CHARS = ((np.arange(256) & 0xC0) != 0x80) & (PLAIN > 0)


def repeated_words(hashes: np.ndarray, words: Words, n_texts: int) -> np.ndarray:
    """Words per text that lie in a three-word window found twice or more in it."""
    keys, at = windows(hashes, words, 3)
    keys = mix(keys + mix(words.text[at].astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    inside = np.zeros(len(hashes), bool)
    for k in range(3):
        inside[at[twice] + k] = True
    return np.bincount(words.text[inside], minlength=n_texts)


def line_counts(texts: Texts, ranges: RangeHash, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per text, and how many of them equal an earlier one."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.bounds[:-1], breaks + 1)
    start = start[start < len(texts.data)]
    if not len(start):
        return np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    text = np.searchsorted(texts.bounds, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(texts.data)), texts.bounds[text + 1])
    end = end - ((end > start) & (texts.data[end - 1] == 10))
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[filled], end[filled], text[filled]
    keys = mix(ranges(start, end) + mix(text.astype(np.uint64)))
    _, firsts = np.unique(keys, return_index=True)
    lines = np.bincount(text, minlength=len(texts))
    return lines, lines - np.bincount(text[firsts], minlength=len(texts))


def text_stats(texts: Texts) -> pa.Array:
    """The counts of ``COUNTS`` for each text."""
    words, ranges = find_words(texts), RangeHash(texts.data)
    hashes = ranges(words.start, words.end)
    lines, dup_lines = line_counts(texts, ranges, words)
    found = [np.diff(words.first), text_counts(texts, WORD_CHARS[texts.data]),
             text_counts(texts, SYMBOLS[texts.data]), dup_lines,
             repeated_words(hashes, words, len(texts)), lines,
             *(text_counts(texts, kind[texts.data]) for kind in (UPPER, DIGITS, MARKS))]
    return pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in found], names=COUNTS)


def with_stats(docs: DataFrame, text_col: str = "text", into: str = "stats") -> DataFrame:
    """``docs`` with the counts of each whole text in the struct column ``into``."""
    return add_column(docs, text_col, StructField(into, STATS), text_stats)


@dataclass(frozen=True)
class Condition:
    """``ratio >= limit`` or, if not ``above``, ``ratio <= limit``."""

    ratio: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.ratio} {'>=' if self.above else '<='} {self.limit:.6g}"

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.ratio] >= self.limit if self.above else rows[self.ratio] <= self.limit

    def column(self, stats: str) -> Column:
        over, under = (F.col(stats)[name] for name in RATIOS[self.ratio])
        value = F.when(under > 0, over / under).otherwise(0.0)
        return value >= self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for condition in rule:
        hit &= condition.covers(rows)
    return hit


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of most information gain until no good row is covered."""
    rule: list[Condition] = []
    hit = np.ones(len(bad), bool)
    while (hit & ~bad).any() and len(rule) < len(RATIOS):
        share, best = np.log2(bad[hit].mean()), (1e-9, None)
        for name, values in rows.items():
            limits = np.unique(np.quantile(values[hit & bad], np.linspace(0, 1, 33), method="nearest"))
            for above in (True, False):
                for limit in limits:
                    condition = Condition(name, above, float(limit))
                    now = hit & condition.covers(rows)
                    p = (now & bad).sum()
                    if p and (gain := p * (np.log2(p / now.sum()) - share)) > best[0]:
                        best = (gain, condition)
        if best[1] is None:
            break
        rule.append(best[1])
        hit &= best[1].covers(rows)
    return tuple(rule)


def _prune(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The leading conditions that tell bad from good rows best on rows not used to grow."""
    def worth(k: int) -> float:
        hit = covered(rule[:k], rows, len(bad))
        p, n = (hit & bad).sum(), (hit & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0
    return rule[:max(range(1, len(rule) + 1), key=worth)] if rule else rule


def learn_rules(ratios: dict[str, np.ndarray], bad: np.ndarray, prune_set: np.ndarray,
                min_precision: float = 0.98, min_share: float = 0.002, max_rules: int = 12) -> list[Rule]:
    """Sequential covering: rules for bad rows, the surest first found first.

    A rule stays if at least ``min_precision`` of the rows it covers in either
    part are bad and it covers ``min_share`` of the bad rows; the first that
    fails ends the list.
    """
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules:
        grow, check = left & ~prune_set, left & prune_set
        if not (bad & grow).any():
            break
        part = lambda rows: {name: values[rows] for name, values in ratios.items()}
        rule = _prune(_grow(part(grow), bad[grow]), part(check), bad[check])
        hit = covered(rule, ratios, len(bad)) & left
        sure = all((hit & rows & bad).sum() >= min_precision * (hit & rows).sum() for rows in (grow, check))
        if not rule or not sure or (hit & bad).sum() < max(3, min_share * bad.sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
              train_rows: int = TRAIN_ROWS) -> list[Rule]:
    """Learn the list from documents labelled 0 (bad) or 1 (good).

    At most about ``train_rows`` labelled rows, chosen by a hash of their id,
    go to the driver; each carries nine numbers.  Documents that the fixed
    limits reject anyway take no part.  An id with both labels counts as bad.
    """
    marks = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
             .groupBy(F.col(id_col).alias("id")).agg((F.min(label_col) == 0).alias("bad")))
    share = train_rows / max(train_rows, marks.count())
    picked = marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = (stats.where(~base_failed()).select(F.col(id_col).alias("id"), "stats").join(picked, "id")
            .select("bad", (F.pmod(F.xxhash64("id", F.lit("prune")), F.lit(3)) == 0).alias("prune"), "stats.*")
            .orderBy("id").toPandas())
    if rows.empty or rows["bad"].nunique() < 2:
        return []
    ratios = {name: np.where(rows[under] > 0, rows[over] / np.maximum(rows[under], 1), 0.0)
              for name, (over, under) in RATIOS.items()}
    return learn_rules(ratios, rows["bad"].to_numpy(bool), rows["prune"].to_numpy(bool))


def rejected_by(rules: list[Rule], stats: str = "stats") -> Column:
    """The first rule of the list that a document meets, as text; null if none."""
    found = F.lit(None).cast("string")
    for rule in reversed(rules):
        meets = F.lit(True)
        for condition in rule:
            meets = meets & condition.column(stats)
        found = F.when(meets, " and ".join(map(str, rule))).otherwise(found)
    return found


def base_failed(stats: str = "stats") -> Column:
    """Whether a document is too short or repeats itself too much."""
    n = F.col(stats)["n_words"]
    return (n < MIN_WORDS) | (F.col(stats)["n_repeat_words"] * 100 > n * MAX_REPEAT_PERCENT)


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``stats``, ``base_failed``, ``rule`` (why rejected) and ``kept``."""
    rules = fit_rules(with_stats(docs.select(id_col, text_col), text_col).drop(text_col), labels, id_col)
    judged = with_stats(docs, text_col).withColumns({"base_failed": base_failed(), "rule": rejected_by(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the learned quality rules for every document."""
    judged = judge(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                   spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", *(F.col("stats")[name].alias(name) for name in COUNTS),
                         "base_failed", "kept", "rule")


@keeps_columns
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the learned rules and the fixed limits keep, unchanged."""
    return judge(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).where("kept")
