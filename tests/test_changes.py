import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import UTC, brute_rows, messages, rows_of
import brute
from tidemark.functions.typing import scheduled_load_time
from tidemark.operators import changes
from tidemark.plans import bronze_jobs, inputs
from tidemark.spec import CUSTOMERS, ORDERS

BASE = {"order_id": 1, "customer_id": 7, "amount": "10.00", "order_date": "2024-01-15T12:00:00Z",
        "__deleted": "false", "__op": "c", "__ts_ms": 1, "__db": "source_db", "__table": "orders"}


def rec(**kw):
    d = dict(BASE)
    d.update(kw)
    return d


def test_decoding_edge_cases(spark):
    # Made-up change records covering every decoding rule.
    recs = [
        None,                                              # tombstone
        "not json at all",
        '{"order_id":1,"amount":"1',                       # truncated
        '{"schema":{},"payload":{"order_id":1}}',          # wrapped
        rec(order_id="7"),                                 # string key
        rec(order_id=3000000000, extra_field=[1, 2]),      # big key, unknown field
        '{"order_id":2,"amount":12.5,"order_date":"2024-01-15T23:30:00-05:00"}',
        rec(order_id=3, amount="1.005"),
        rec(order_id=4, amount="abc", order_date="nope"),
        rec(order_id=5, amount="123456789.00"),
        '{"order_id":6,"amount":100.10,"__deleted":"TRUE"}',
        b'{"order_id":8,"amount":"2.50","__op":"u\xff"}',  # invalid UTF-8 byte
        '{"order_id":9,"customer_id":"12"}',
    ]
    df = messages(spark, recs)
    bronze = {r.order_id: r for r in changes.messages_to_bronze(df, ORDERS, F.lit(None).cast("timestamp")).collect()}
    assert sorted(bronze) == [2, 3, 4, 5, 6, 8, 9, 3000000000]
    assert bronze[2].amount == Decimal("12.50")
    assert bronze[2].order_date == dt.datetime(2024, 1, 16, 4, 30)
    assert bronze[2].order_date_day == dt.date(2024, 1, 16)
    assert bronze[3].amount == Decimal("1.01")
    assert bronze[4].amount is None and bronze[4].order_date is None
    assert bronze[5].amount is None
    assert bronze[6]._cdc_deleted is False and bronze[6].amount == Decimal("100.10")
    assert bronze[2]._cdc_deleted is None
    assert bronze[8]._cdc_op == "u�"
    assert bronze[9].customer_id is None
    raw = {r.order_id: r for r in changes.decode_changes(df, ORDERS).collect()}
    assert raw[6].amount == "100.10" and raw[2].amount == "12.5"
    rejects = {r.kafka_offset: r.reason for r in changes.decode_rejects(df, ORDERS).collect()}
    assert rejects == {0: "tombstone", 1: "not_json", 2: "not_json", 3: "no_key", 4: "no_key"}


def test_load_clock(spark):
    ts = [dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC), dt.datetime(2024, 1, 1, 2, 59, 59, tzinfo=UTC),
          dt.datetime(2024, 1, 1, 21, 0, 1, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    got = [r[0] for r in df.select(scheduled_load_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 2, 0)]


ORDER_COLS = ["order_id", "customer_id", "amount", "order_date", "order_date_day", "_cdc_deleted",
              "_cdc_op", "_cdc_ts_ms", "_kafka_partition", "_kafka_offset", "_ingested_at"]


def test_bronze_matches_plain_python(spark, sf001, odd):
    for d in (sf001, odd):
        got = rows_of(inputs.replayed_bronze(spark, d, ORDERS), ORDER_COLS)
        want = brute_rows(brute.bronze_orders(f"{d}/order_messages.parquet"), ORDER_COLS)
        assert got == want


def test_customers_bronze_matches_plain_python(spark, odd):
    cols = ["customer_id", "customer_name", "join_date", "_cdc_op", "_cdc_ts_ms",
            "_kafka_partition", "_kafka_offset", "_ingested_at"]
    got = rows_of(inputs.replayed_bronze(spark, odd, CUSTOMERS), cols)
    want = brute_rows(brute.bronze_customers(f"{odd}/customer_messages.parquet"), cols)
    assert got == want


def test_rejects_and_bronze_cover_every_position(spark, odd):
    msgs = inputs.messages(spark, odd, ORDERS)
    kept = {(r[0], r[1]) for r in inputs.replayed_bronze(spark, odd, ORDERS)
            .select("_kafka_partition", "_kafka_offset").collect()}
    dropped = {(r[0], r[1]) for r in changes.decode_rejects(msgs, ORDERS)
               .select("kafka_partition", "kafka_offset").collect()}
    everything = {(r[0], r[1]) for r in msgs.select("kafka_partition", "kafka_offset").distinct().collect()}
    assert not kept & dropped
    assert kept | dropped == everything


def test_envelopes_route_and_type(spark, odd):
    flat = bronze_jobs.envelope_unwrap(spark, odd)
    routed = changes.route_changes(flat, bronze_jobs.CAPTURED, "cdc")
    topics = {r[0] for r in routed.select("topic").distinct().collect()}
    assert topics <= {"cdc.source_db.orders", "cdc.source_db.customers"}
    deletes = routed.where("op = 'd'").collect()
    assert all(r.deleted == "true" and r.image is not None for r in deletes)
    bronze = changes.routed_to_bronze(routed.where(F.col("topic") == ORDERS.topic), ORDERS)
    assert bronze.where("order_id IS NULL").count() == 0


def test_snapshot_round_trip(spark, tiny):
    snap = bronze_jobs.snapshot_to_changes(spark, tiny)
    orders = snap.where(F.col("topic") == ORDERS.topic).select(
        F.col("value").alias("kafka_value"), F.lit(0).alias("kafka_partition"),
        F.col("entity_id").alias("kafka_offset"))
    typed = changes.messages_to_bronze(orders.withColumn("kafka_value", F.col("kafka_value").cast("binary")),
                                       ORDERS, F.lit(None).cast("timestamp"))
    source = inputs.read(spark, tiny, "source_orders")
    back = typed.select("order_id", "customer_id", "amount", "order_date").exceptAll(
        source.select("order_id", "customer_id", "amount", "order_date"))
    assert back.count() == 0
    assert typed.count() == source.count()
    assert typed.where("_cdc_op = 'r' AND NOT _cdc_deleted").count() == source.count()


def test_customer_rejects_cover_dropped_positions(spark, odd):
    msgs = inputs.messages(spark, odd, CUSTOMERS)
    kept = {(r[0], r[1]) for r in inputs.replayed_bronze(spark, odd, CUSTOMERS)
            .select("_kafka_partition", "_kafka_offset").collect()}
    dropped = {(r.kafka_partition, r.kafka_offset): r.reason
               for r in bronze_jobs.customer_decode_rejects(spark, odd).collect()}
    everything = {(r[0], r[1]) for r in msgs.select("kafka_partition", "kafka_offset").distinct().collect()}
    assert not kept & set(dropped) and kept | set(dropped) == everything
    assert set(dropped.values()) <= {"tombstone", "not_json", "no_key"}


def test_customer_snapshot_round_trip(spark, odd):
    snap = bronze_jobs.snapshot_to_changes(spark, odd).where(F.col("topic") == CUSTOMERS.topic)
    msgs = snap.select(F.col("value").cast("binary").alias("kafka_value"), F.lit(0).alias("kafka_partition"),
                       F.col("entity_id").alias("kafka_offset"))
    typed = changes.messages_to_bronze(msgs, CUSTOMERS, F.lit(None).cast("timestamp"))
    source = inputs.read(spark, odd, "source_customers")
    cols = ["customer_id", "customer_name", "join_date"]
    assert typed.select(*cols).exceptAll(source.select(*cols)).count() == 0
    assert source.select(*cols).exceptAll(typed.select(*cols)).count() == 0
