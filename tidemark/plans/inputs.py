"""The tables every job starts from, derived from a data folder.

A data folder holds one Parquet file per table: the raw topic archives
(``order_messages``, ``customer_messages``, ``binlog_changes``), the source
database's tables (``source_orders``, ``source_customers``) and
``employees``.

Replaying a topic archive with the scheduled load clock gives the Bronze log
a three-hourly ingest would have written (``_ingested_at`` = the first
three-hour UTC boundary after a record arrived).  Jobs that depend on load
times use it so their results are reproducible; the streaming ingest jobs
stamp real load times instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.typing import scheduled_load_time
from tidemark.operators.changes import messages_to_bronze
from tidemark.operators.state import build_silver
from tidemark.spec import CUSTOMERS, ORDERS, TableSpec

LOAD_EVERY_HOURS = 3

TOPIC_TABLES = {ORDERS.name: "order_messages", CUSTOMERS.name: "customer_messages"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return read(spark, data_dir, TOPIC_TABLES[spec.name])


def replayed_bronze(spark: SparkSession, data_dir: str, spec: TableSpec = ORDERS) -> DataFrame:
    """Bronze as the scheduled ingest would have written it from the topic archive."""
    return messages_to_bronze(messages(spark, data_dir, spec), spec,
                              scheduled_load_time(F.col("kafka_ts"), LOAD_EVERY_HOURS))


def silver(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Silver built in full from the replayed Bronze log."""
    return build_silver(replayed_bronze(spark, data_dir, spec), spec)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir, ORDERS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir, CUSTOMERS)
