import datetime as dt
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from helpers import brute_rows, rows_of
from tidemark.operators.state import (
    build_silver, latest_per_key, merge_apply, merge_upsert_only, replay_upsert_only, silver_from_state,
)
from tidemark.plans import inputs
from tidemark.plans.merge import SilverMerge, UpsertOnlyMerge
from tidemark.spec import CUSTOMERS, ORDERS

SILVER_COLS = ["order_id", "customer_id", "amount", "order_date", "last_operation", "_cdc_ts_ms",
               "_ingested_at"]
BRONZE_DDL = ORDERS.bronze_ddl
T0 = dt.datetime(2024, 1, 15)

# The merge cases: (batch, seq, order_id, op, ts_ms, amount), made up for the test.
MERGE_CASES = [
    (1, 1, 1, "r", 100, "100.50"), (1, 2, 2, "c", 100, "250.00"), (1, 3, 2, "u", 200, "260.00"),
    (1, 4, 3, "c", 100, "75.25"), (1, 5, 3, "d", 200, "75.25"), (1, 6, 4, "c", 100, "500.75"),
    (1, 7, 5, "u", 300, "13.00"), (2, 8, 4, "d", 300, "500.75"), (2, 9, 5, "u", 200, "12.00"),
    (2, 10, 3, "u", 150, "80.00"), (2, 11, 1, None, 400, "1.00"), (2, 12, 6, "c", 500, "10.00"),
    (2, 13, 6, "u", 500, "11.00"),
]


def bronze_of(spark, cases):
    rows = [(oid, 1, Decimal(amt), T0, T0.date(), op == "d", op, ts, 0, seq, T0 + dt.timedelta(hours=batch))
            for batch, seq, oid, op, ts, amt in cases]
    return spark.createDataFrame(rows, BRONZE_DDL)


def amounts(df):
    return {r.order_id: r.amount for r in df.collect()}


def test_merge_cases(spark):
    bronze = bronze_of(spark, MERGE_CASES)
    b1, b2 = bronze.where("_ingested_at = timestamp'2024-01-15 01:00:00'"), bronze.where(
        "_ingested_at = timestamp'2024-01-15 02:00:00'")
    full = amounts(build_silver(bronze, ORDERS))
    assert full == {2: Decimal("260.00"), 5: Decimal("13.00"), 6: Decimal("11.00")}
    state = merge_apply(merge_apply(None, b1, ORDERS), b2, ORDERS)
    assert amounts(silver_from_state(state, ORDERS)) == full
    legacy = merge_upsert_only(merge_upsert_only(None, b1, ORDERS, F.lit(1)), b2, ORDERS, F.lit(2))
    want = {1: Decimal("100.50"), 2: Decimal("260.00"), 3: Decimal("80.00"), 4: Decimal("500.75"),
            5: Decimal("12.00"), 6: Decimal("11.00")}
    assert amounts(legacy) == want
    assert amounts(replay_upsert_only(bronze, ORDERS)) == want


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(cuts=st.sets(st.integers(min_value=1, max_value=12), max_size=4))
def test_apply_merge_equals_rebuild_for_any_split(spark, cuts):
    cases = sorted(MERGE_CASES, key=lambda c: c[1])
    bounds = [0] + sorted(cuts) + [len(cases)]
    # Give every case its own load so a split point is a load boundary.
    timed = [(seq, *rest) for (_, seq, *rest) in cases]
    timed = [(i + 1, seq, oid, op, ts, amt) for i, (seq, oid, op, ts, amt) in enumerate(timed)]
    bronze = bronze_of(spark, timed)
    merge = SilverMerge(spark, tempfile.mkdtemp(prefix="merge-"), ORDERS)
    for lo, hi in zip(bounds, bounds[1:]):
        if hi > lo:
            merge.run(bronze, upto=T0 + dt.timedelta(hours=hi))
    want = rows_of(build_silver(bronze, ORDERS), SILVER_COLS)
    assert rows_of(merge.silver(), SILVER_COLS) == want
    # Replaying the first load again, and a stopped run, change nothing.
    first = bronze.where(F.col("_ingested_at") == F.lit(T0 + dt.timedelta(hours=1)))
    merge.merge(first)
    merge.merge(bronze, publish=False)
    assert rows_of(merge.silver(), SILVER_COLS) == want


def test_upsert_only_replay_equals_sequential_runs(spark, tiny):
    bronze = inputs.replayed_bronze(spark, tiny, ORDERS).where("_ingested_at < timestamp'2024-01-20'").cache()
    merge = UpsertOnlyMerge(spark, tempfile.mkdtemp(prefix="upsert-"), ORDERS)
    loads = [r[0] for r in bronze.select("_ingested_at").distinct().orderBy("_ingested_at").collect()]
    for load in loads:
        merge.merge(bronze.where(F.col("_ingested_at") == F.lit(load)), load)
    assert rows_of(merge.read(), SILVER_COLS) == rows_of(replay_upsert_only(bronze, ORDERS), SILVER_COLS)


def test_silver_matches_plain_python(spark, sf001, odd):
    for d in (sf001, odd):
        bronze = brute.bronze_orders(f"{d}/order_messages.parquet")
        want = brute_rows([dict(r, last_operation=r["_cdc_op"]) for r in brute.silver(bronze, "order_id").values()],
                          SILVER_COLS)
        assert rows_of(inputs.silver_orders(spark, d), SILVER_COLS) == want
        legacy = brute_rows([dict(r, last_operation=r["_cdc_op"])
                             for r in brute.upsert_only(bronze, "order_id").values()], SILVER_COLS)
        assert rows_of(replay_upsert_only(inputs.replayed_bronze(spark, d, ORDERS), ORDERS), SILVER_COLS) == legacy


def test_customers_silver_matches_plain_python(spark, odd):
    cols = ["customer_id", "customer_name", "join_date", "last_operation", "_cdc_ts_ms", "_ingested_at"]
    bronze = brute.bronze_customers(f"{odd}/customer_messages.parquet")
    want = brute_rows([dict(r, last_operation=r["_cdc_op"]) for r in brute.silver(bronze, "customer_id").values()],
                      cols)
    assert rows_of(inputs.silver_customers(spark, odd), cols) == want


def test_winner_plan_limits_before_shuffle(spark, tiny):
    plan = latest_per_key(inputs.replayed_bronze(spark, tiny, ORDERS), ["order_id"])._jdf \
        .queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scheduled_merges_equal_rebuilds(spark, odd):
    from tidemark.plans import silver_jobs
    from tidemark.spec import CUSTOMERS
    for spec, merged, built in ((ORDERS, silver_jobs.orders_silver_merge, silver_jobs.orders_silver_build),
                                (CUSTOMERS, silver_jobs.customers_silver_merge,
                                 silver_jobs.customers_silver_build)):
        cols = spec.silver_columns
        assert rows_of(merged(spark, odd), cols) == rows_of(built(spark, odd), cols)
    replay = silver_jobs.silver_merge_replay(spark, odd)
    assert rows_of(replay, SILVER_COLS) == rows_of(silver_jobs.orders_silver_build(spark, odd), SILVER_COLS)
