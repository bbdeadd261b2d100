"""The shop demo end to end: five seed orders, then one inserted order.

All rows here are made up for the test (a five-row seed shop and its roster).
"""

import datetime as dt
from decimal import Decimal

from helpers import UTC, messages
from tidemark.operators import marts
from tidemark.plans.flow import run_layers
from tidemark.plans.versions import VersionedTable

NOON = "2024-01-15T12:00:00Z"
SEED = [(1, 1, "Alice", "100.50"), (2, 2, "Bob", "250.00"), (3, 3, "Charlie", "75.25"),
        (4, 4, "Diana", "500.75"), (5, 5, "Eric", "13.00")]


def order(oid, cid, amount, op, ts):
    return {"order_id": oid, "customer_id": cid, "amount": amount, "order_date": NOON,
            "__deleted": "false", "__op": op, "__ts_ms": ts, "__db": "source_db", "__table": "orders"}


def customer(cid, name, op, ts):
    return {"customer_id": cid, "customer_name": name, "join_date": NOON, "__op": op, "__ts_ms": ts,
            "__db": "source_db", "__table": "customers"}


def test_seed_then_insert(spark, tmp_path):
    start = dt.datetime(2024, 1, 15, 12, 0, tzinfo=UTC)
    orders_dir, customers_dir = str(tmp_path / "orders"), str(tmp_path / "customers")
    messages(spark, [order(o, c, a, "r", 1000 + o) for o, c, _, a in SEED], start=start) \
        .write.parquet(orders_dir)
    messages(spark, [customer(c, n, "r", 1000 + c) for _, c, n, _ in SEED],
             topic="cdc.source_db.customers", start=start).write.parquet(customers_dir)
    root = str(tmp_path / "lake")
    topics = {"orders": orders_dir, "customers": customers_dir}

    daily = run_layers(spark, topics, root).collect()
    assert [(r.total_orders, r.total_revenue, r.avg_order_value) for r in daily] == \
        [(5, Decimal("939.50"), Decimal("187.900000"))]
    report = spark.read.parquet(f"{root}/checks/silver").collect()
    assert all(r.passed for r in report) and len(report) == 11

    # The demo inserts one more order for customer 1 and runs the jobs again.
    later = dt.datetime(2024, 1, 15, 13, 0, tzinfo=UTC)
    messages(spark, [(order(6, 1, "999.99", "c", 5000), 0, 10, later)]) \
        .write.mode("append").parquet(orders_dir)
    daily = run_layers(spark, topics, root).collect()
    assert [(r.total_orders, r.total_revenue, r.avg_order_value) for r in daily] == \
        [(6, Decimal("1939.49"), Decimal("323.248333"))]
    fact = VersionedTable(spark, f"{root}/gold/fact_orders").read()
    top = marts.customers_by_spend(marts.customer_order_detail(fact, fact.select("customer_id", "customer_name").distinct())).first()
    assert (top.customer_id, top.customer_name, top.total_spent) == (1, "Alice", Decimal("1100.49"))
    assert marts.lookup(fact, "order_id", 6).count() == 1


def test_department_roster(spark):
    from tidemark.operators.marts import count_by, rows_equal_to
    roster = spark.createDataFrame(
        [(1, "Ann", "offices"), (2, "Ben", "offices"), (3, "Cy", "sales"), (4, "Di", "offices"),
         (5, "Ed", "production"), (6, "Flo", " offices"), (7, "Gus", None)],
        "emp_id bigint, name string, dept string")
    assert rows_equal_to(roster, "dept", "offices").count() == 3
    counts = {r.dept: r.employees for r in count_by(roster, "dept", "employees").collect()}
    assert counts == {"offices": 3, "sales": 1, "production": 1, " offices": 1, None: 1}
