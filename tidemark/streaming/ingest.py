"""Streaming ingest of change topics into Bronze.

One query per table: read the topic from its earliest record, decode and
type every record, and append to the Bronze Parquet folder through Spark's
file sink.  The checkpoint records which input was committed, so a rerun
reads only new records and a crash between writing and committing never
duplicates rows (the sink's own log hides uncommitted files).  Runs use the
``availableNow`` trigger: process everything available, then stop, which suits
a scheduled job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.changes import messages_to_bronze
from tidemark.sources.tables import ensure_table
from tidemark.spec import OFFSET_COL, TableSpec


POSITIONS_PER_BLOCK = 100_000


@dataclass(frozen=True)
class IngestResult:
    batches: int
    rows: int


def grouped_for_files(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Bronze rows dealt to tasks so that a partitioned write makes few files.

    Rows of one partition value and one block of record positions share a task.  A
    day with few changes thus gets one file instead of one per input task, while a day
    that holds most of a load (usually the current one) is split by its many blocks.
    """
    if not spec.partition_by:
        return bronze
    return bronze.repartition(*spec.partition_by, F.floor(F.col(OFFSET_COL) / POSITIONS_PER_BLOCK))


def start_bronze_stream(messages: DataFrame, spec: TableSpec, bronze_path: str,
                        checkpoint: str, trigger_once_available: bool = True):
    """Start the append-only Bronze stream; returns the running query.

    The records of a partitioned log are grouped by :func:`grouped_for_files` first.
    """
    bronze = grouped_for_files(messages_to_bronze(messages, spec), spec)
    writer = (bronze.writeStream.format("parquet").outputMode("append")
                    .option("path", bronze_path).option("checkpointLocation", checkpoint))
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    if trigger_once_available:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_available(spark: SparkSession, messages: DataFrame, spec: TableSpec, bronze_path: str,
                     checkpoint: str, table_name: str | None = None) -> IngestResult:
    """Append every available record of a topic stream to Bronze, then stop.

    ``messages`` is a streaming DataFrame with the message columns (see
    :mod:`tidemark.sources.topics`).  When ``table_name`` is given, the
    catalog table over ``bronze_path`` is created first if absent.
    """
    if table_name:
        ensure_table(spark, table_name, spec.bronze_ddl, bronze_path, spec.partition_by)
    query = start_bronze_stream(messages, spec, bronze_path, checkpoint)
    query.awaitTermination()
    progress = query.recentProgress
    return IngestResult(batches=sum(1 for p in progress if p["numInputRows"] > 0),
                        rows=sum(p["numInputRows"] for p in progress))


def read_bronze(spark: SparkSession, bronze_path: str, spec: TableSpec) -> DataFrame:
    """Bronze as written by the stream, with the spec's columns.

    The explicit schema makes files written before a column was added read
    that column as null, without inferring or merging footers.
    """
    return spark.read.schema(spec.bronze_ddl).parquet(bronze_path).select(*spec.bronze_columns)
