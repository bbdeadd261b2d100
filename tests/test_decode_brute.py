"""Raw decoding, reject reasons, envelopes and winners against plain Python on the odd tables."""

import json
from collections import Counter
from decimal import Decimal

import brute
from pyspark.sql import functions as F

from helpers import brute_rows, messages, rows_of
from tidemark.functions.typing import to_instant
from tidemark.operators.changes import decode_changes, decode_rejects
from tidemark.plans import bronze_jobs
from tidemark.spec import ORDERS

RAW = ["order_id", "customer_id", "amount", "order_date", "__deleted", "__op", "__ts_ms", "__db", "__table"]


def test_raw_fields(spark, odd):
    want = Counter()
    for m in brute.read_rows(f"{odd}/order_messages.parquet"):
        rec = brute.parse(m["kafka_value"])
        if rec is None or brute.as_int(rec.get("order_id")) is None:
            continue
        want[tuple(brute.as_int(rec.get(c)) if c in ("order_id", "customer_id", "__ts_ms")
                   else brute.as_text(rec.get(c)) for c in RAW)] += 1
    got = Counter(tuple(r) for r in bronze_jobs.decode_order_messages(spark, odd).select(*RAW).collect())
    assert got == want


def test_reject_reasons(spark, odd):
    want = {}
    for m in brute.read_rows(f"{odd}/order_messages.parquet"):
        v = m["kafka_value"]
        if v is None:
            reason = "tombstone"
        else:
            rec = brute.parse(v)
            if rec is None:
                reason = "not_json"
            elif brute.as_int(rec.get("order_id")) is None:
                reason = "no_key"
            else:
                continue
        want[(m["kafka_partition"], m["kafka_offset"])] = reason
    got = {(r.kafka_partition, r.kafka_offset): r.reason for r in bronze_jobs.decode_rejects(spark, odd).collect()}
    assert got == want


def test_envelopes(spark, odd):
    want = Counter()
    for m in brute.read_rows(f"{odd}/binlog_changes.parquet"):
        v = m["kafka_value"]
        pos = (m["kafka_partition"], m["kafka_offset"])
        if v is None:
            want[pos + (None,) * 6] += 1
            continue
        env = brute.parse(v)
        if env is None or not isinstance(env.get("source"), dict):
            continue
        op = env.get("op")
        image = env.get("before") if op == "d" else env.get("after")
        want[pos + (env["source"].get("db"), env["source"].get("table"), op,
                    brute.as_int(env.get("ts_ms")), "true" if op == "d" else "false",
                    json.dumps(image, sort_keys=True, default=str) if image is not None else None)] += 1
    got = Counter()
    for r in bronze_jobs.envelope_unwrap(spark, odd).collect():
        image = (json.dumps(json.loads(r.image, parse_float=Decimal), sort_keys=True, default=str)
                 if r.image is not None else None)
        got[(r.kafka_partition, r.kafka_offset, r.db, r.table_name, r.op, r.ts_ms, r.deleted, image)] += 1
    assert got == want


def test_winners(spark, odd):
    cols = ["order_id", "customer_id", "amount", "order_date", "_cdc_deleted", "_cdc_op", "_cdc_ts_ms",
            "_kafka_partition", "_kafka_offset"]
    rows = brute.bronze_orders(f"{odd}/order_messages.parquet")
    want = brute_rows(brute.winners(rows, "order_id").values(), cols)
    assert rows_of(bronze_jobs.latest_order_events(spark, odd), cols) == want
    hidden = {k for k, r in brute.winners(rows, "order_id").items() if r["_cdc_op"] is None}
    assert {r.order_id for r in bronze_jobs.null_op_keys(spark, odd).collect()} == hidden


def test_envelopes_to_bronze(spark, odd):
    cols = ["order_id", "customer_id", "amount", "order_date", "order_date_day", "_cdc_deleted", "_cdc_op",
            "_cdc_ts_ms", "_kafka_partition", "_kafka_offset"]
    want = Counter()
    for m in brute.read_rows(f"{odd}/binlog_changes.parquet"):
        env = brute.parse(m["kafka_value"])
        if env is None or not isinstance(env.get("source"), dict):
            continue
        src = env["source"]
        if (src.get("db"), src.get("table")) != ("source_db", "orders"):
            continue
        op = env.get("op")
        image = (env.get("before") if op == "d" else env.get("after")) or {}
        if not isinstance(image, dict) or brute.as_int(image.get("order_id")) is None:
            continue
        od = brute.as_instant(image.get("order_date"))
        want[(brute.as_int(image.get("order_id")), brute.as_int(image.get("customer_id")),
              brute.as_decimal(image.get("amount"), 10, 2), od.replace(tzinfo=None) if od else None,
              od.date() if od else None, op == "d", op, brute.as_int(env.get("ts_ms")),
              m["kafka_partition"], m["kafka_offset"])] += 1
    got = Counter(tuple(r) for r in bronze_jobs.envelope_to_bronze(spark, odd).select(*cols).collect())
    assert got == want


def test_load_time_reads(spark, odd):
    import datetime as dt
    rows = brute.bronze_orders(f"{odd}/order_messages.parquet")
    cols = ["order_id", "_cdc_ts_ms", "_kafka_partition", "_kafka_offset", "_ingested_at"]
    mark = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    cut = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    assert rows_of(bronze_jobs.new_since_mark(spark, odd), cols) == \
        brute_rows([r for r in rows if r["_ingested_at"] > mark], cols)
    assert rows_of(bronze_jobs.as_of_time(spark, odd), cols) == \
        brute_rows([r for r in rows if r["_ingested_at"] <= cut], cols)
    top = max(rows, key=lambda r: (r["_ingested_at"], r["_cdc_ts_ms"] is not None, r["_cdc_ts_ms"] or 0,
                                   r["_kafka_partition"], r["_kafka_offset"]))
    latest = bronze_jobs.latest_ingested(spark, odd).collect()
    assert [(r.order_id, r._kafka_partition, r._kafka_offset) for r in latest] == \
        [(top["order_id"], top["_kafka_partition"], top["_kafka_offset"])]
    loads = sorted({r["_ingested_at"] for r in rows})
    history = bronze_jobs.load_history(spark, odd).orderBy("version").collect()
    assert [h.loaded_at for h in history] == [x.replace(tzinfo=None) for x in loads]
    counts = Counter(r["_ingested_at"].replace(tzinfo=None) for r in rows)
    deletes = Counter(r["_ingested_at"].replace(tzinfo=None) for r in rows if r["_cdc_op"] == "d")
    assert all(h.row_count == counts[h.loaded_at] and h.deletes == deletes[h.loaded_at] for h in history)


def test_only_whole_json_objects_and_full_times_are_kept(spark):
    """Deliberately broken values, made up for the test."""
    bad = ['{"order_id":1} junk', '{"order_id":2}{"order_id":3}', "{'order_id':13}",
           '{"order_id":14,"amount":NaN}', '{"order_id":4}]junk', '[{"order_id":5}]', '{"order_id":6']
    topic = messages(spark, [*bad, {"order_id": 7, "customer_id": "x", "amount": "1.50"}])
    kept = decode_changes(topic, ORDERS)
    assert [(r.order_id, r.customer_id, r.amount) for r in kept.collect()] == [(7, None, "1.50")]
    assert {(r.kafka_offset, r.reason) for r in decode_rejects(topic, ORDERS).collect()} == \
        {(i, "not_json") for i in range(len(bad))}
    assert kept._jdf.queryExecution().executedPlan().toString().count("from_json") == 1
    times = ["12:30", "T10:00", "2024", "2024-01-01T00:00:00", "2024-01-01T00:00:00Z", "2024-01-01T02:00:00+02:00"]
    found = spark.createDataFrame([(t,) for t in times], "t string").select(to_instant(F.col("t")))
    assert [r[0] is not None for r in found.collect()] == [False] * 4 + [True] * 2


def test_only_whole_objects_are_records(spark):
    """Made-up texts; all but the first four have something missing, left over or in the place of the object."""
    texts = ['{"order_id":1}', '  {"order_id":2, "amount":{"a":[1]}}  ', '{"order_id":3,"order_id":3}', '{"order_id":4,"x":"]},{"}',
             '{"order_id":2},"x":3', '{"order_id":3},"record":{"order_id":4}', '{"order_id":9}]junk', '{"order_id":8}{"order_id":9}',
             '{"order_id":8},{"order_id":9}', '{"order_id":2', '[{"order_id":2}]', '5', 'null', '', '{"order_id":8},{"__end_of_record":1}] x']
    topic = messages(spark, texts)
    assert sorted(r.order_id for r in decode_changes(topic, ORDERS).collect()) == [1, 2, 3, 4]
    rejects = decode_rejects(topic, ORDERS).collect()
    assert sorted(r.kafka_offset for r in rejects) == list(range(4, len(texts)))
    assert {r.reason for r in rejects} == {"not_json"}


def test_times_need_a_zone_but_no_seconds(spark):
    times = {"2024-01-01T10:00:00+05": 5, "2024-01-01T10:00:00+0530": 4, "2024-01-01T10:00Z": 10, "2024-01-01T10:00-02:00": 12,
             "2024-01-01T10:00:00": None, "2024-01-01": None, "10:00Z": None, "2024-13-01T10:00Z": None}
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", F.hour(to_instant(F.col("t"))).alias("hour")).collect()
    assert {r.t: r.hour for r in rows} == times
