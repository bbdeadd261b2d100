from collections import defaultdict

import brute
from tidemark.plans import bronze_jobs


def test_late_events_and_ties_match_plain_python(spark, odd):
    rows = brute.bronze_orders(f"{odd}/order_messages.parquet")
    positions = {}
    for r in rows:
        positions[(r["_kafka_partition"], r["_kafka_offset"])] = r
    want_late = {}
    by_key = defaultdict(list)
    for r in positions.values():
        by_key[r["order_id"]].append(r)
    for r in positions.values():
        if r["_cdc_ts_ms"] is None:
            continue
        newer = [s["_cdc_ts_ms"] for s in by_key[r["order_id"]]
                 if s["_ingested_at"] < r["_ingested_at"] and s["_cdc_ts_ms"] is not None
                 and s["_cdc_ts_ms"] > r["_cdc_ts_ms"]]
        if newer:
            want_late[(r["_kafka_partition"], r["_kafka_offset"])] = max(newer)
    got = {(r._kafka_partition, r._kafka_offset): r.newer_ts_ms
           for r in bronze_jobs.late_events(spark, odd).collect()}
    assert got == want_late
    ties = defaultdict(list)
    for r in positions.values():
        if r["_cdc_ts_ms"] is not None:
            ties[(r["order_id"], r["_cdc_ts_ms"])].append(r)
    want_ties = {k: (len(v), len({x["_cdc_op"] for x in v if x["_cdc_op"] is not None}),
                     max(x["_kafka_offset"] for x in v)) for k, v in ties.items() if len(v) >= 2}
    got_ties = {(r.order_id, r._cdc_ts_ms): (r.records, r.ops, r.winner_offset)
                for r in bronze_jobs.timestamp_ties(spark, odd).collect()}
    assert got_ties == want_ties


def test_day_range_reads_only_its_partitions(spark, tiny):
    df = bronze_jobs.bronze_orders_for_days(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date_day" in plan
    days = {r[0] for r in df.select("order_date_day").distinct().collect()}
    assert all(str(d) >= "2024-03-01" and str(d) <= "2024-03-07" for d in days)


def test_customers_as_of_matches_plain_python(spark, odd):
    import datetime as dt
    from helpers import brute_rows, rows_of
    from tidemark.plans import silver_jobs
    cols = ["customer_id", "customer_name", "join_date", "last_operation", "_cdc_ts_ms", "_ingested_at"]
    cut = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    past = [r for r in brute.bronze_customers(f"{odd}/customer_messages.parquet") if r["_ingested_at"] <= cut]
    want = brute_rows([dict(r, last_operation=r["_cdc_op"]) for r in brute.silver(past, "customer_id").values()],
                      cols)
    assert rows_of(silver_jobs.customers_silver_as_of_time(spark, odd), cols) == want


def test_daily_revenue_history_matches_per_load_rebuilds(spark, tiny):
    from tidemark.plans import gold_jobs
    rows = brute.bronze_orders(f"{tiny}/order_messages.parquet")
    loads = sorted({r["_ingested_at"] for r in rows})
    previous, want = {}, {}
    for load in loads:
        now = brute.daily_revenue(brute.silver([r for r in rows if r["_ingested_at"] <= load], "order_id"))
        for day in set(now) | set(previous):
            value = now.get(day, (0, None, None))
            if value != previous.get(day, (0, None, None)):
                want[(load.replace(tzinfo=None), day)] = value
        previous = now
    got = {(r.loaded_at, r.order_date_day): (r.total_orders, r.total_revenue, r.avg_order_value)
           for r in gold_jobs.daily_revenue_history(spark, tiny).collect()}
    assert got == want
