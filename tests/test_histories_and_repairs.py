"""Customer periods, change feed, repairs, capture delays, payments and incremental clustering against plain Python."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from helpers import messages, rows_of
from tidemark.operators.periods import row_periods
from tidemark.operators.repair import snapshot_repairs
from tidemark.operators.state import build_silver, latest_per_key
from tidemark.plans import bronze_jobs, gold_jobs, inputs, silver_jobs
from tidemark.plans.clustering import ClusteredTable
from tidemark.plans.merge import SilverMerge
from tidemark.sources.topics import read_message_stream
from tidemark.spec import CUSTOMERS, ORDERS
from tidemark.streaming.delays import count_delays

UTC = dt.timezone.utc


def ms(t: dt.datetime) -> int:
    return (t.astimezone(UTC) - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(milliseconds=1)


def periods(rows):
    """(customer, version, name, join date, from, to) by following each customer through time."""
    by_key = defaultdict(dict)
    for r in rows:
        at = r["_cdc_ts_ms"]
        kept = by_key[r["customer_id"]].get(at)
        if kept is None or r["_kafka_offset"] > kept["_kafka_offset"]:
            by_key[r["customer_id"]][at] = r
    found = []
    for key, events in by_key.items():
        now, version = None, 0
        for at in sorted(events, key=lambda t: (t is not None, t or 0)):
            r = events[at]
            then = None if r["_cdc_op"] in (None, "d") else (r["customer_name"], r["join_date"])
            if then == now:
                continue
            if now is not None:
                found[-1] = (*found[-1][:5], at)
            if then is not None:
                version += 1
                found.append((key, version, *then, at, None))
            now = then
    return found


@pytest.fixture(scope="module")
def customer_periods(odd):
    return periods(brute.bronze_customers(os.path.join(odd, "customer_messages.parquet")))


def test_customer_history(spark, odd, customer_periods):
    found = silver_jobs.customer_history(spark, odd)
    columns = ["customer_id", "version", "customer_name", "join_date", "valid_from_ms", "valid_to_ms"]
    assert sorted(rows_of(found, columns), key=str) == sorted(set(customer_periods), key=str)
    now = ["customer_id", "customer_name", "join_date"]
    assert rows_of(found.where("valid_to_ms is null"), now) == rows_of(inputs.silver_customers(spark, odd), now)


def test_periods_do_not_depend_on_arrival(spark):
    """Made-up changes: a rename, a change back, a delete, the same values again, a null time, and a re-sent record."""
    events = [("a", "u", 30), ("b", "u", 10), ("a", "c", None), ("b", "u", 20), (None, "d", 40), ("a", "u", 50), ("a", "u", 60), ("a", "u", 50)]
    rows = [(7, name, None, op, at, 0, k, None) for k, (name, op, at) in enumerate(events)]
    wanted = {(1, "a", None, 10), (2, "b", 10, 30), (3, "a", 30, 40), (4, "a", 50, None)}
    for order in (rows, rows[::-1]):
        found = row_periods(spark.createDataFrame(order, CUSTOMERS.bronze_ddl), "customer_id", ["customer_name", "join_date"])
        assert {(r.version, r.customer_name, r.valid_from_ms, r.valid_to_ms) for r in found.collect()} == wanted


def test_fact_orders_historical(spark, odd, customer_periods):
    of = defaultdict(list)
    for p in customer_periods:
        of[p[0]].append(p)
    wanted = set()
    for key, r in brute.silver(brute.bronze_orders(os.path.join(odd, "order_messages.parquet")), "order_id").items():
        at = r["order_date"]
        fit = [p for p in of[r["customer_id"]] if at and (p[4] is None or p[4] <= ms(at)) and (p[5] is None or ms(at) < p[5])]
        assert len(fit) <= 1
        wanted.add((key, r["customer_id"], *((fit[0][2], fit[0][1]) if fit else (None, None)), r["amount"], at and at.date()))
    found = gold_jobs.fact_orders_historical(spark, odd)
    assert {tuple(r) for r in found.collect()} == wanted and found.count() == len(wanted)


def test_change_feed(spark, odd):
    rows = brute.bronze_orders(os.path.join(odd, "order_messages.parquet"))
    loads = defaultdict(list)
    for r in rows:
        loads[r["_ingested_at"]].append(r)
    best, wanted = {}, set()
    values = lambda r: (r["customer_id"], r["amount"], r["order_date"], r["_cdc_op"])
    live = lambda r: r is not None and r["_cdc_op"] not in (None, "d")
    for load in sorted(loads):
        for key, r in brute.winners(loads[load], "order_id").items():
            was = best.get(key)
            now = r if was is None or brute.rank_key(r) > brute.rank_key(was) else was
            best[key] = now
            if live(was) or live(now):
                kind = "insert" if not live(was) else "delete" if not live(now) else "update"
                if kind != "update" or values(was) != values(now):
                    wanted.add((load, key, kind, *values(was if kind == "delete" else now), was["amount"] if live(was) else None))
    feed = silver_jobs.silver_change_feed(spark, odd)
    assert set(rows_of(feed, feed.columns)) == wanted and feed.count() == len(wanted)
    table = {}
    for r in sorted(feed.collect(), key=lambda r: r.loaded_at):
        table[r.order_id] = None if r.change_type == "delete" else r
    columns = ["order_id", "customer_id", "amount", "order_date", "last_operation"]
    left = {tuple(r[c] for c in columns) for r in table.values() if r}
    assert left == {tuple(r) for r in inputs.silver_orders(spark, odd).select(*columns).collect()}


def test_resync_from_source(spark, odd):
    best = brute.winners(brute.bronze_orders(os.path.join(odd, "order_messages.parquet")), "order_id")
    source = {r["order_id"]: r for r in brute.read_rows(os.path.join(odd, "source_orders.parquet"))}
    at, wanted = bronze_jobs.SNAPSHOT_MS, set()
    for key in best.keys() | source.keys():
        r, s = best.get(key), source.get(key)
        live = r is not None and r["_cdc_op"] not in (None, "d")
        newer = r is not None and r["_cdc_ts_ms"] is not None and r["_cdc_ts_ms"] > at
        same = live and s and all(r[c] == (s[c].astimezone(UTC) if c == "order_date" and s[c] else s[c])
                                  for c in ("customer_id", "amount", "order_date"))
        if (newer and live) or same:
            wanted.add((key, r["customer_id"], r["amount"], r["order_date"], r["_cdc_op"], r["_cdc_ts_ms"]))
        elif s and not newer:
            wanted.add((key, s["customer_id"], s["amount"], s["order_date"] and s["order_date"].astimezone(UTC), "r", at))
    found = silver_jobs.resync_silver_from_source(spark, odd)
    assert set(rows_of(found, found.columns)) == wanted and found.count() == len(wanted)


def test_a_repaired_log_needs_no_second_repair(spark):
    """Made-up orders: equal, changed, lost, deleted too late, newer than the snapshot, with a null time."""
    day = dt.datetime(2024, 3, 1)
    log = [(1, 1, Decimal(5), "c", 10), (2, 1, Decimal(5), "c", 10), (4, 1, Decimal(5), "c", 10), (5, 1, Decimal(5), "u", 30),
           (6, 1, Decimal(5), "d", 30), (7, 1, Decimal(5), "u", None), (8, 1, Decimal(5), "d", 20), (9, 1, Decimal(5), None, 20)]
    rows = [(k, c, a, day, day.date(), op == "d", op, ts, 0, n, day) for n, (k, c, a, op, ts) in enumerate(log)]
    bronze = spark.createDataFrame(rows, ORDERS.bronze_ddl)
    source = [(k, 1, Decimal(a), day) for k, a in ((1, 5), (2, 6), (3, 5), (5, 7), (6, 5), (7, 5), (8, 5), (9, 5))]
    snapshot = spark.createDataFrame(source, "order_id long, customer_id long, amount decimal(10,2), order_date timestamp")
    repairs = snapshot_repairs(latest_per_key(bronze, ["order_id"]), snapshot, ORDERS, 20)
    assert {(r.order_id, r._cdc_op) for r in repairs.collect()} == {(2, "r"), (3, "r"), (4, "d"), (8, "r"), (9, "r")}
    repaired = bronze.unionByName(repairs)
    assert snapshot_repairs(latest_per_key(repaired, ["order_id"]), snapshot, ORDERS, 20).count() == 0
    assert {(r.order_id, r.amount) for r in build_silver(repaired, ORDERS).collect()} == {
        (1, 5), (2, 6), (3, 5), (5, 5), (7, 5), (8, 5), (9, 5)}


def delays(data_dir):
    found = {}
    for name, key, late in (("order", "order_id", 10_800_000), ("customer", "customer_id", 10_800_000)):
        for m in brute.read_rows(os.path.join(data_dir, f"{name}_messages.parquet")):
            record = brute.parse(m["kafka_value"]) or {}
            at = brute.as_int(record.get("__ts_ms")) if brute.as_int(record.get(key)) is not None else None
            hour = m["kafka_ts"].astimezone(UTC).replace(minute=0, second=0, microsecond=0)
            found[m["kafka_topic"], m["kafka_partition"], m["kafka_offset"]] = hour, None if at is None else ms(m["kafka_ts"]) - at
    hours = defaultdict(list)
    for (topic, _, _), (hour, delay) in found.items():
        hours[topic, hour].append(delay)
    known = {k: [d for d in v if d is not None] for k, v in hours.items()}
    return {(*k, len(v), len(known[k]), max(known[k], default=None), sum(d > 10_800_000 for d in known[k])) for k, v in hours.items()}


def test_capture_delay(spark, odd):
    found = bronze_jobs.capture_delay_by_hour(spark, odd)
    assert set(rows_of(found, found.columns)) == delays(odd)


def test_capture_delay_counts_once_after_a_restart(spark, tmp_path):
    """Made-up records, one delivered again in a later file, and one that arrives late."""
    def deliver(records):
        messages(spark, records).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))

    def count():
        stream = read_message_stream(spark, str(tmp_path / "topic"))
        return sorted(tuple(r)[2:] for r in count_delays(
            spark, [(stream, ORDERS)], str(tmp_path / "counts"), str(tmp_path / "checkpoint"), 1_000).collect())

    at = dt.datetime(2024, 1, 1, 5, 30, tzinfo=UTC)
    first = ({"order_id": 1, "__ts_ms": ms(at) - 10}, 0, 0, at)
    deliver([first, (None, 0, 1, at), ("{broken", 0, 2, at)])
    assert count() == [(3, 1, 10, 0)]
    deliver([first, ({"order_id": 2, "__ts_ms": ms(at) - 5_000}, 0, 3, at), ({"order_id": 3}, 0, 4, at - dt.timedelta(hours=9))])
    assert count() == [(1, 0, None, 0), (4, 2, 5_000, 1)]
    assert count() == [(1, 0, None, 0), (4, 2, 5_000, 1)]


def test_order_payments(spark, odd):
    best = {"orders": {}, "payments": {}}
    for m in brute.read_rows(os.path.join(odd, "binlog_changes.parquet")):
        e = brute.parse(m["kafka_value"])
        source = e and e.get("source")
        if not isinstance(source, dict) or source.get("db") != "source_db" or source.get("table") not in best:
            continue
        image = e.get("before") if e.get("op") == "d" else e.get("after")
        key = brute.as_int((image or {}).get({"orders": "order_id", "payments": "payment_id"}[source["table"]]))
        at = brute.as_int(e.get("ts_ms"))
        rank = (at is not None, at or 0, m["kafka_offset"], m["kafka_partition"])
        held = best[source["table"]]
        if key is not None and (key not in held or held[key][0] < rank):
            held[key] = rank, e.get("op"), image
    current = {t: {k: i for k, (_, op, i) in rows.items() if op not in (None, "d")} for t, rows in best.items()}
    paid = defaultdict(list)
    for p in current["payments"].values():
        paid[brute.as_int(p.get("order_id"))].append(brute.as_decimal(p.get("amount"), 10, 2))
    wanted = set()
    for key in current["orders"].keys() | paid.keys():
        order, given = current["orders"].get(key, {}), paid.get(key, [])
        amount, total = brute.as_decimal(order.get("amount"), 10, 2), sum((a for a in given if a is not None), Decimal(0))
        wanted.add((key, brute.as_int(order.get("customer_id")), amount, len(given), total, None if amount is None else amount - total))
    found = gold_jobs.order_payments(spark, odd)
    assert {tuple(r) for r in found.collect()} == wanted and found.count() == len(wanted)


def test_incremental_clustering(spark, odd, tmp_path):
    """Each run writes only ranges with changed rows, and the table equals the merged one throughout."""
    bronze = silver_jobs.materialized_bronze(spark, odd, ORDERS, str(tmp_path))
    merge = SilverMerge(spark, str(tmp_path / "merged"), ORDERS)
    table = ClusteredTable(spark, str(tmp_path / "clustered"), "order_id", ["customer_id", "order_date"], rows_per_range=400)
    same = lambda: rows_of(table.read(), ORDERS.silver_columns) == rows_of(merge.silver_or_empty(), ORDERS.silver_columns)
    merge.run(bronze, upto=F.lit("2024-06-29 21:00:00").cast("timestamp"))
    assert len(silver_jobs.cluster_silver(merge, table)) > 5 and same()
    before = table.layout()["runs"]
    merge.run(bronze, upto=F.lit("2024-06-30 00:00:00").cast("timestamp"))
    written = silver_jobs.cluster_silver(merge, table)
    after = table.layout()["runs"]
    assert 0 < len(written) < len(before) and same()
    assert {k for k in before if before[k] == after.get(k)} == set(before) - set(map(str, written))
    version = table.versions.current_version()
    assert silver_jobs.cluster_silver(merge, table) == [] and table.versions.current_version() == version
    merge.run(bronze)
    silver_jobs.cluster_silver(merge, table)
    assert same()


def test_recluster_incremental(spark, odd):
    found = silver_jobs.recluster_incremental(spark, odd)
    assert rows_of(found, ORDERS.silver_columns) == rows_of(inputs.silver_orders(spark, odd), ORDERS.silver_columns)


def test_merges_write_only_parts_with_changed_keys(spark, odd, tmp_path):
    bronze = silver_jobs.materialized_bronze(spark, odd, ORDERS, str(tmp_path))
    merge = SilverMerge(spark, str(tmp_path / "merged"), ORDERS, keys_per_part=500)
    merge.run(bronze.where("order_id >= 0"), upto=F.lit("2024-05-01 00:00:00").cast("timestamp"))
    before = merge.state.layout()["runs"]
    late = merge.pending(bronze, upto=F.lit("2024-05-01 12:00:00").cast("timestamp"))
    changed = {str(r.order_id // 500) for r in late.select("order_id").collect()}
    result = merge.merge(late, publish=False)
    assert result.keys_in > 0 and merge.state.layout()["runs"] == before
    merge.merge(late)
    after = merge.state.layout()["runs"]
    assert 0 < len(changed) < len(after) and {n for n in after if after[n] != before.get(n)} == changed
    merge.run(bronze)
    assert rows_of(merge.silver_or_empty(), ORDERS.silver_columns) == rows_of(inputs.silver_orders(spark, odd), ORDERS.silver_columns)
