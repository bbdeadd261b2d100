"""Mix the sources of a corpus to target weights by Poisson replication.

Each listed source gets a share of the mixture; all other sources divide the
rest in proportion to their size.  A source's repetition rate is the size it
should have over the size it has, both in characters, and every document is
repeated as often as a Poisson draw with that mean says.  The draw inverts the
distribution at a uniform number hashed from the document, so a rerun or a lost
executor gives the same mixture.  The copies are then dealt out by a hash of
document and copy number, which shuffles the corpus globally.

Only built-in functions run on the rows.  The driver holds one size for each
listed weight.  A null source counts as not listed, and null or empty texts
have size 0 but are drawn at their source's rate.  Rows alike in every column
get the same draw.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.rows import keeps_columns

# Targets of the standard mixture: the dominant source is held to a tenth of the text.
WEIGHTS = {"src0": 0.10, "src1": 0.08, "src2": 0.08}


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """Where the Poisson distribution function rises, up to double precision.

    Returns a count that is practically always reached, and the values of the
    distribution function from there on: a draw at ``u`` is that count plus the
    number of values that ``u`` reaches.
    """
    if rate <= 0:
        return 0, [1.0]
    spread = 10 * math.sqrt(rate) + 20
    low = max(0, math.floor(rate - spread))
    values, total = [], 0.0
    for k in range(low, math.ceil(rate + spread)):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        values.append(min(total, 1.0))
    return low, values


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) hashed from ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def repetition_rates(docs: DataFrame, weights: dict[str, float], epochs: float = 1.0,
                     source_col: str = "source", text_col: str = "text") -> dict[str | None, float]:
    """Mean repetitions by listed source, and under None for all others.

    Weights are shares of the mixture, whose size is ``epochs`` times that of
    the corpus.  A listed source without text leaves its share unused.
    """
    if not all(w >= 0 for w in weights.values()) or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights are shares of the mixture: at least 0 each, at most 1 in all")
    listed = F.when(F.col(source_col).isin(*weights), F.col(source_col)) if weights else F.lit(None).cast("string")
    sizes = {r["s"]: r["n"] or 0 for r in docs.groupBy(listed.alias("s"))
             .agg(F.sum(F.length(text_col)).alias("n")).collect()}
    total, targets = sum(sizes.values()), {**weights, None: 1 - sum(weights.values())}
    return {s: max(0.0, w) * epochs * total / sizes[s] if sizes.get(s) else 0.0 for s, w in targets.items()}


def mix_sources(docs: DataFrame, weights: dict[str, float], epochs: float = 1.0, seed: int = 0,
                source_col: str = "source", text_col: str = "text", copy_col: str = "copy") -> DataFrame:
    """The mixture, globally shuffled: columns of ``docs`` and the number of each copy from 1.

    A column that already has the name ``copy_col`` is replaced.
    """
    docs = docs.drop(copy_col)
    rates = repetition_rates(docs, weights, epochs, source_col, text_col)
    row = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    u = uniform(*row, F.lit(seed))

    def draw(rate: float) -> Column:
        low, steps = poisson_steps(rate)
        return F.size(F.filter(F.lit(steps), lambda value: value <= u)) + low

    times = draw(rates[None])
    for source in weights:
        times = F.when(F.col(source_col) == source, draw(rates[source])).otherwise(times)
    copies = docs.select("*", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))).alias(copy_col))
    place = F.xxhash64(*row, F.col(copy_col), F.lit(seed + 1))
    return copies.repartition(place).sortWithinPartitions(place)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of all documents, mixed to the standard weights."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), WEIGHTS)


@keeps_columns
def mix_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixture of ``docs`` with its columns alone; repeated documents are repeated rows."""
    return mix_sources(docs, WEIGHTS)
