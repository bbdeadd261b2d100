"""Jobs over the change topics and the Bronze log.

Every job takes a session and a data folder (see :mod:`tidemark.plans.inputs`)
and returns a DataFrame.  Jobs that must write (ingest, partitioned layouts)
write under a fresh run folder in the shared checkpoint location and return
what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes, history
from tidemark.operators.state import latest_per_key, new_since
from tidemark.plans import inputs
from tidemark.plans.archive import ArchivedLog
from tidemark.session import prepare, use_utc
from tidemark.sources.tables import add_column
from tidemark.sources.topics import read_message_stream
from tidemark.spec import CUSTOMERS, DISCOUNT, ORDERS, TableSpec
from tidemark.streaming.delays import count_delays
from tidemark.streaming.ingest import grouped_for_files, ingest_available, read_bronze

BRONZE_NO_LOAD = ["order_id", "customer_id", "amount", "order_date", "order_date_day",
                  "_cdc_op", "_cdc_ts_ms", "_kafka_partition", "_kafka_offset"]


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


# --- decoding --------------------------------------------------------------------

def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields of every order change record that has an integer key."""
    use_utc(spark)
    return changes.decode_changes(inputs.messages(spark, data_dir, ORDERS), ORDERS)


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records that never reach Bronze, one per position, with the reason."""
    use_utc(spark)
    return changes.decode_rejects(inputs.messages(spark, data_dir, ORDERS), ORDERS)


def customer_decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer records that never reach Bronze, one per position, with the reason."""
    use_utc(spark)
    return changes.decode_rejects(inputs.messages(spark, data_dir, CUSTOMERS), CUSTOMERS)


# --- streaming ingest --------------------------------------------------------------

def ingest_topic(spark: SparkSession, data_dir: str, spec: TableSpec, run_dir: str,
                 table_name: str | None = None) -> str:
    """Stream a topic archive into a Bronze folder under ``run_dir``; returns the folder."""
    bronze_path = f"{run_dir}/bronze/{spec.name}"
    stream = read_message_stream(spark, inputs.table_path(data_dir, inputs.TOPIC_TABLES[spec.name]))
    ingest_available(spark, stream, spec, bronze_path, f"{run_dir}/checkpoints/bronze_{spec.name}",
                     table_name)
    return bronze_path


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders topic into the day-partitioned Bronze orders log."""
    run = prepare(spark, "bronze-orders")
    path = ingest_topic(spark, data_dir, ORDERS, run, _table_name("bronze_orders"))
    return read_bronze(spark, path, ORDERS)


def bronze_customers_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the customers topic into the Bronze customers log."""
    run = prepare(spark, "bronze-customers")
    path = ingest_topic(spark, data_dir, CUSTOMERS, run, _table_name("bronze_customers"))
    return read_bronze(spark, path, CUSTOMERS)


def add_discount_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest Bronze orders, then add ``discount`` to the table definition only.

    Existing files are not touched; their rows read the new column as null.
    A second call finds the column and changes nothing.
    """
    run = prepare(spark, "add-discount")
    name = _table_name("bronze_orders")
    ingest_topic(spark, data_dir, ORDERS, run, name)
    add_column(spark, name, DISCOUNT.name, DISCOUNT.stored_type)
    add_column(spark, name, DISCOUNT.name, DISCOUNT.stored_type)
    return spark.table(name).select("order_id", "amount", "discount")


def capture_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and delays of both change topics by hour of arrival, read as streams."""
    run = prepare(spark, "capture-delay")
    topics = [(read_message_stream(spark, inputs.table_path(data_dir, inputs.TOPIC_TABLES[spec.name])), spec)
              for spec in (ORDERS, CUSTOMERS)]
    return count_delays(spark, topics, f"{run}/delays", f"{run}/checkpoints/delays", LATE_MS)


# --- the Bronze log replayed with scheduled load times -------------------------------

def latest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning change of every order, deletes and null operations included."""
    use_utc(spark)
    bronze = inputs.replayed_bronze(spark, data_dir, ORDERS)
    return latest_per_key(bronze, ["order_id"]).select(
        "order_id", "customer_id", "amount", "order_date", "_cdc_deleted", "_cdc_op",
        "_cdc_ts_ms", "_kafka_partition", "_kafka_offset")


def null_op_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders hidden from Silver because their winning change has no operation."""
    use_utc(spark)
    bronze = inputs.replayed_bronze(spark, data_dir, ORDERS)
    return history.null_op_winners(bronze, "order_id").select(
        "order_id", "_cdc_ts_ms", "_kafka_offset", "amount")


AS_OF = "2024-03-01 00:00:00"
MARK = "2024-04-01 00:00:00"


def as_of_time(spark: SparkSession, data_dir: str, ts: str = AS_OF) -> DataFrame:
    """Bronze orders as they stood at ``ts``."""
    use_utc(spark)
    return history.as_of_time(inputs.replayed_bronze(spark, data_dir, ORDERS), ts)


def archive_bronze_history(spark: SparkSession, data_dir: str, ts: str = "2024-04-01 00:00:00") -> DataFrame:
    """The active Bronze orders log after the events that no Silver state from ``ts`` on needs went to an archive."""
    run = prepare(spark, "archive-bronze")
    log = ArchivedLog(spark, f"{run}/bronze/orders", ORDERS.key)
    log.active.replace(inputs.replayed_bronze(spark, data_dir, ORDERS))
    log.move_superseded(ts)
    return log.active.read()


def as_of_version(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Bronze orders as they stood after their ``n``-th load."""
    use_utc(spark)
    return history.as_of_version(inputs.replayed_bronze(spark, data_dir, ORDERS), n)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per Bronze orders load: version, time, rows and rows per operation."""
    use_utc(spark)
    return history.load_history(inputs.replayed_bronze(spark, data_dir, ORDERS))


def latest_ingested(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """The ``n`` most recently loaded Bronze order events."""
    use_utc(spark)
    return history.latest_loaded(inputs.replayed_bronze(spark, data_dir, ORDERS), n).select(
        "order_id", "amount", "_cdc_op", "_cdc_ts_ms", "_kafka_partition", "_kafka_offset",
        "_ingested_at")


def new_since_mark(spark: SparkSession, data_dir: str, mark: str | None = MARK) -> DataFrame:
    """Bronze order rows loaded strictly after ``mark`` (all rows when it is None)."""
    use_utc(spark)
    rows = new_since(inputs.replayed_bronze(spark, data_dir, ORDERS),
                     None if mark is None else F.lit(mark).cast("timestamp"))
    return rows.select("order_id", "customer_id", "amount", "order_date", "_cdc_op",
                       "_cdc_ts_ms", "_kafka_partition", "_kafka_offset", "_ingested_at")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records loaded after an earlier-loaded, newer change of the same order."""
    use_utc(spark)
    return history.late_events(inputs.replayed_bronze(spark, data_dir, ORDERS), "order_id")


def timestamp_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with several records at one change time, decided only by position."""
    use_utc(spark)
    return history.timestamp_ties(inputs.replayed_bronze(spark, data_dir, ORDERS), "order_id")


def bronze_orders_for_days(spark: SparkSession, data_dir: str, first: str = "2024-03-01",
                           last: str = "2024-03-07") -> DataFrame:
    """Bronze order events of a range of order days, reading only those partitions.

    Bronze is written partitioned by ``order_date_day``; the day filter then
    prunes partitions before any file is opened.
    """
    run = prepare(spark, "bronze-days")
    path = f"{run}/bronze/orders"
    (grouped_for_files(inputs.replayed_bronze(spark, data_dir, ORDERS), ORDERS)
        .write.partitionBy(*ORDERS.partition_by).parquet(path))
    day = F.col("order_date_day")
    return (read_bronze(spark, path, ORDERS)
            .where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .select(*BRONZE_NO_LOAD))


# --- capture envelopes and snapshots --------------------------------------------------

CAPTURED = ["source_db.orders", "source_db.customers"]
TOPIC_PREFIX = "cdc"
SNAPSHOT_MS = 1719964800000
# Changes should reach Bronze within the time between two scheduled runs.
LATE_MS = inputs.LOAD_EVERY_HOURS * 3_600_000


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat change records from the raw capture envelopes of all tables."""
    use_utc(spark)
    return changes.unwrap_envelopes(inputs.read(spark, data_dir, "binlog_changes"))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the captured tables, labelled and written one folder per topic."""
    run = prepare(spark, "route")
    flat = changes.unwrap_envelopes(inputs.read(spark, data_dir, "binlog_changes"))
    routed = changes.route_changes(flat, CAPTURED, TOPIC_PREFIX)
    routed.write.partitionBy("topic").parquet(f"{run}/topics")
    return spark.read.parquet(f"{run}/topics").select(
        "kafka_partition", "kafka_offset", "topic", "op", "ts_ms", "deleted", "image")


def envelope_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze orders rows appended straight from the raw capture envelopes."""
    run = prepare(spark, "envelope-bronze")
    flat = changes.unwrap_envelopes(inputs.read(spark, data_dir, "binlog_changes"))
    routed = changes.route_changes(flat, CAPTURED, TOPIC_PREFIX)
    orders = routed.where(F.col("topic") == F.lit(ORDERS.topic))
    path = f"{run}/bronze/orders"
    (grouped_for_files(changes.routed_to_bronze(orders, ORDERS), ORDERS)
        .write.mode("append").partitionBy(*ORDERS.partition_by).parquet(path))
    return read_bronze(spark, path, ORDERS)


def snapshot_to_changes(spark: SparkSession, data_dir: str, snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Snapshot-read change records for every row of the source tables."""
    use_utc(spark)
    orders = changes.snapshot_to_changes(
        inputs.read(spark, data_dir, "source_orders"), ORDERS.topic, "source_db", "orders",
        "order_id", snapshot_ms, with_delete_flag=True)
    customers = changes.snapshot_to_changes(
        inputs.read(spark, data_dir, "source_customers"), CUSTOMERS.topic, "source_db",
        "customers", "customer_id", snapshot_ms, with_delete_flag=False)
    return orders.unionByName(customers)
