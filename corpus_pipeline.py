"""From raw documents to token ids for training, stage by stage.

    python corpus_pipeline.py DATA_DIR [OUTPUT]

Each stage gets what the one before kept, from Parquet files in the shared
folder of the session, so that a lost executor costs no more than its tasks.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, jaccard_join, mixing, quality_rules, repeated_passages
from tidemark.session import materialize, new_run_dir

STAGES = [
    ("quality rules", quality_rules.keep_good),
    ("near copies", jaccard_join.keep_one_of_each),
    ("repeated passages", repeated_passages.drop_repeats),
    ("source mix", mixing.mix_stage),
    ("token ids", bpe.encode_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of ``data_dir``: the mixed, shuffled corpus with its token ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, data_dir), new_run_dir(spark, name.replace(" ", "-")))
    return docs


if __name__ == "__main__":
    result = run(SparkSession.builder.getOrCreate(), sys.argv[1])
    if len(sys.argv) > 2:
        result.write.parquet(sys.argv[2])
    else:
        result.show()
