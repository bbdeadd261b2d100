"""Gold tables, checks and comparisons against plain Python on the odd tables."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

import brute
from helpers import brute_rows, rows_of
from tidemark.plans import check_jobs, gold_jobs, silver_jobs


def silver_pair(d):
    orders = brute.silver(brute.bronze_orders(f"{d}/order_messages.parquet"), "order_id")
    customers = brute.silver(brute.bronze_customers(f"{d}/customer_messages.parquet"), "customer_id")
    return orders, customers


def utc_day(ts):
    return ts.date() if ts else None


def test_fact_and_customer_detail(spark, odd):
    orders, customers = silver_pair(odd)
    fact = {}
    for k, r in orders.items():
        c = customers.get(r["customer_id"]) if r["customer_id"] is not None else None
        fact[k] = (r["customer_id"], c["customer_name"] if c else None, r["amount"], utc_day(r["order_date"]))
    got = {r.order_id: (r.customer_id, r.customer_name, r.amount, r.order_date)
           for r in gold_jobs.fact_orders(spark, odd).collect()}
    assert got == fact
    groups = defaultdict(list)
    for cid, name, amount, day in fact.values():
        groups[(cid, name)].append((amount, day))
    want = {}
    for key, rows in groups.items():
        vals = [a for a, _ in rows if a is not None]
        total = sum(vals, Decimal(0)) if vals else None
        avg = (total / len(vals)).quantize(Decimal("0.000001"), ROUND_HALF_UP) if vals else None
        days = [d for _, d in rows if d is not None]
        want[key] = (len(rows), total, avg, max(days) if days else None)
    got = {(r.customer_id, r.customer_name): (r.total_orders, r.total_spent, r.avg_order_value, r.last_order_date)
           for r in gold_jobs.customer_order_detail(spark, odd).collect()}
    assert got == want


def test_past_and_upsert_only_states(spark, odd):
    cut = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = brute.bronze_orders(f"{odd}/order_messages.parquet")
    past = brute.silver([r for r in rows if r["_ingested_at"] <= cut], "order_id")
    columns = ["order_id", "customer_id", "amount", "order_date", "_cdc_ts_ms", "_ingested_at"]
    assert past and rows_of(silver_jobs.silver_as_of_time(spark, odd), columns) == brute_rows(past.values(), columns)

    def by_day(df):
        return {r.order_date_day: (r.total_orders, r.total_revenue, r.avg_order_value) for r in df.collect()}

    assert by_day(gold_jobs.daily_revenue_as_of(spark, odd)) == brute.daily_revenue(past)
    assert by_day(gold_jobs.agg_daily_revenue_legacy(spark, odd)) == \
        brute.daily_revenue(brute.upsert_only(rows, "order_id"))
    customers = brute.upsert_only(brute.bronze_customers(f"{odd}/customer_messages.parquet"), "customer_id")
    columns = ["customer_id", "customer_name", "join_date", "_cdc_ts_ms", "_ingested_at"]
    assert customers and rows_of(silver_jobs.customers_silver_merge_legacy(spark, odd), columns) == \
        brute_rows(customers.values(), columns)


def test_check_counts(spark, odd):
    orders, customers = silver_pair(odd)
    amounts = [r["amount"] for r in orders.values()]
    want = {
        "orders_silver.order_id.unique": 0,
        "orders_silver.order_id.not_null": 0,
        "orders_silver.customer_id.not_null": sum(r["customer_id"] is None for r in orders.values()),
        "orders_silver.customer_id.relationships": sum(
            r["customer_id"] is not None and r["customer_id"] not in customers for r in orders.values()),
        "orders_silver.amount.not_null": sum(a is None for a in amounts),
        "orders_silver.amount.positive": sum(a is not None and a <= 0 for a in amounts),
        "orders_silver.amount.not_negative": sum(a is not None and a < 0 for a in amounts),
        "orders_silver.last_operation.accepted_values": len(
            {r["_cdc_op"] for r in orders.values()} - {"c", "u", "r"}),
        "customers_silver.customer_id.unique": 0,
        "customers_silver.customer_id.not_null": 0,
        "customers_silver.customer_name.not_null": sum(r["customer_name"] is None for r in customers.values()),
    }
    got = {r.check_name: r.failures for r in check_jobs.silver_checks(spark, odd).collect()}
    assert got == want


def test_reconcile_and_stale_rows(spark, odd):
    orders, customers = silver_pair(odd)
    source = {r["order_id"]: r["amount"] for r in pq.read_table(f"{odd}/source_orders.parquet").to_pylist()}
    tol = Decimal("0.01")
    want = {}
    for k in set(orders) | set(source):
        g = orders[k]["amount"] if k in orders else None
        s = source.get(k)
        if k not in source:
            want[k] = "only_gold"
        elif k not in orders:
            want[k] = "only_source"
        elif (g is None) != (s is None) or (g is not None and abs(g - s) > tol):
            want[k] = "mismatch"
    got = {r.order_id: r.status for r in gold_jobs.reconcile_orders_full(spark, odd).collect()}
    assert got == want
    rows = brute.bronze_orders(f"{odd}/order_messages.parquet")
    legacy = brute.upsert_only(rows, "order_id")
    fields = ["customer_id", "amount", "order_date", "_cdc_op"]
    stale = {}
    for k in set(legacy) | set(orders):
        if k not in orders:
            stale[k] = "only_legacy"
        elif k not in legacy:
            stale[k] = "only_apply"
        elif any(legacy[k][f] != orders[k][f] for f in fields):
            stale[k] = "differs"
    got = {r.order_id: r.status for r in silver_jobs.stale_silver_rows(spark, odd).collect()}
    assert got == stale


def test_not_null_rows(spark, odd):
    from collections import Counter
    orders, customers = silver_pair(odd)
    want = Counter()
    for table, rows, cols in (("orders_silver", orders, ("order_id", "customer_id", "amount")),
                              ("customers_silver", customers, ("customer_id", "customer_name"))):
        for k, r in rows.items():
            for c in cols:
                if r[c] is None:
                    want[(f"{table}.{c}.not_null", k)] += 1
    got = Counter((r.check_name, r.key_value) for r in check_jobs.check_not_null(spark, odd).collect())
    assert got == want
