"""Change topics as batch or streaming DataFrames.

A topic is read from a Kafka cluster (the ``kafka`` source must be on the
classpath) or from files holding the same message columns, for example an
archive written by a Kafka-to-storage connector.  Both give the columns
``kafka_topic, kafka_partition, kafka_offset, kafka_key, kafka_value,
kafka_ts``, so every downstream operator is the same.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.storage import is_file

FILES_PER_BATCH = 1_000

MESSAGE_SCHEMA = (
    "kafka_topic string, kafka_partition int, kafka_offset bigint, "
    "kafka_key binary, kafka_value binary, kafka_ts timestamp"
)


def kafka_options(bootstrap: str, topic: str, *, starting: str = "earliest",
                  fail_on_data_loss: bool = False, security: dict[str, str] | None = None,
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: one topic from ``starting`` offsets.

    ``fail_on_data_loss=False`` lets a stream continue past offsets the broker
    has already deleted (retention) instead of failing the query.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    opts.update({f"kafka.{k}": v for k, v in (security or {}).items()})
    opts.update(extra or {})
    return opts


def _as_messages(df: DataFrame) -> DataFrame:
    """Rename Kafka source columns to the message columns used everywhere here."""
    return df.select(
        F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("key").alias("kafka_key"),
        F.col("value").alias("kafka_value"), F.col("timestamp").alias("kafka_ts"))


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    return _as_messages(spark.readStream.format("kafka").options(**options).load())


def _split(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A folder and file filter for a path that may name one file."""
    if is_file(spark, path):
        return posixpath.dirname(path.rstrip("/")), posixpath.basename(path.rstrip("/"))
    return path, None


def read_message_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A topic archive as a batch DataFrame."""
    return spark.read.format(fmt).schema(MESSAGE_SCHEMA).load(path)


def read_message_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                        max_files_per_trigger: int = FILES_PER_BATCH,
                        ignore_missing: bool = False) -> DataFrame:
    """A topic archive as a stream, from its earliest file.

    ``path`` is a folder, or one file (read through a file-name filter on its
    folder).  ``ignore_missing`` skips files deleted between listing and
    reading, the file-source counterpart of Kafka's ``failOnDataLoss=false``.
    A micro-batch reads at most ``max_files_per_trigger`` files, so a failure
    costs one batch and not the whole archive.
    """
    folder, pattern = _split(spark, path)
    reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if ignore_missing:
        reader = reader.option("ignoreMissingFiles", "true")
    return reader.load(folder)
