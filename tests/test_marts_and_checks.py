import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

import brute
from helpers import UTC
from tidemark.operators import marts, quality
from tidemark.plans import check_jobs, gold_jobs, inputs
from tidemark.spec import ORDERS

SILVER_DDL = ("order_id bigint, customer_id bigint, amount decimal(10,2), order_date timestamp, "
              "last_operation string, _cdc_ts_ms bigint, _ingested_at timestamp")
CUSTOMER_DDL = ("customer_id bigint, customer_name string, join_date timestamp, last_operation string, "
                "_cdc_ts_ms bigint, _ingested_at timestamp")
T = dt.datetime(2024, 1, 15, 12, 0)


def small_silver(spark):
    # Made-up Silver rows with every kind of check failure.
    orders = spark.createDataFrame([
        (1, 1, Decimal("100.50"), T, "c", 1, T), (2, 2, Decimal("-1.00"), T, "u", 1, T),
        (3, 3, Decimal("0.00"), None, "r", 1, T), (4, None, None, T, "c", 1, T),
        (5, 99, Decimal("5.00"), T, "x", 1, T), (5, 1, Decimal("6.00"), T, "c", 1, T),
    ], SILVER_DDL)
    customers = spark.createDataFrame([
        (1, "Alice", T, "r", 1, T), (2, "", T, "r", 1, T), (3, None, T, "c", 1, T),
    ], CUSTOMER_DDL)
    return {"orders_silver": orders, "customers_silver": customers}


def test_check_report(spark):
    report = {r.check_name: (r.failures, r.passed)
              for r in quality.run_checks(small_silver(spark), quality.SILVER_CHECKS).collect()}
    assert report == {
        "orders_silver.order_id.unique": (1, False),
        "orders_silver.order_id.not_null": (0, True),
        "orders_silver.customer_id.not_null": (1, False),
        "orders_silver.customer_id.relationships": (1, False),
        "orders_silver.amount.not_null": (1, False),
        "orders_silver.amount.positive": (2, False),
        "orders_silver.amount.not_negative": (1, False),
        "orders_silver.last_operation.accepted_values": (1, False),
        "customers_silver.customer_id.unique": (0, True),
        "customers_silver.customer_id.not_null": (0, True),
        "customers_silver.customer_name.not_null": (1, False),
    }


def test_gold_from_small_silver(spark):
    t = small_silver(spark)
    fact = marts.fact_orders(t["orders_silver"], t["customers_silver"])
    assert fact.count() == 6
    names = {r.order_id: r.customer_name for r in fact.collect()}
    assert names[4] is None and names[5] in ("Alice", None)
    daily = {r.order_date_day: r for r in marts.agg_daily_revenue(t["orders_silver"]).collect()}
    assert daily[None].total_orders == 1 and daily[None].total_revenue == Decimal("0.00")
    day = daily[dt.date(2024, 1, 15)]
    assert day.total_orders == 5 and day.total_revenue == Decimal("110.50")
    assert day.avg_order_value == Decimal("27.625000")
    detail = marts.customers_by_spend(marts.customer_order_detail(t["orders_silver"], t["customers_silver"])).collect()
    assert [r.total_spent for r in detail][:1] == [Decimal("106.50")]
    assert detail[-1].total_spent is None


def test_daily_revenue_matches_plain_python(spark, sf001, odd):
    for d in (sf001, odd):
        want = brute.daily_revenue(brute.silver(brute.bronze_orders(f"{d}/order_messages.parquet"), "order_id"))
        got = {r.order_date_day: (r.total_orders, r.total_revenue, r.avg_order_value)
               for r in gold_jobs.agg_daily_revenue(spark, d).collect()}
        assert got == want


def test_reports_order_and_types(spark, tiny):
    summary = gold_jobs.daily_revenue_summary(spark, tiny, ascending=False).collect()
    days = [r.order_date_day for r in summary]
    non_null = [d for d in days if d is not None]
    assert non_null == sorted(non_null, reverse=True) and (None not in days or days[-1] is None)
    ds = gold_jobs.report_dataset(spark, tiny)
    assert [f.dataType.simpleString() for f in ds.schema.fields] == ["timestamp", "bigint", "double", "double"]


def test_export_round_trip(spark, tmp_path):
    # Made-up names with the characters CSV must quote.
    rows = [(1, 'Quote "q"', Decimal("1.00")), (2, "Comma, here", Decimal("2.00")),
            (3, "Line\nbreak", None), (4, None, Decimal("4.00")), (5, "", Decimal("5.00"))]
    df = spark.createDataFrame(rows, "id bigint, name string, v decimal(20,2)").orderBy("id")
    out = gold_jobs.export(spark, {"good": lambda: df, "bad": lambda: df.select("missing")}, str(tmp_path))
    status = {r.report_name: (r.rows, r.status) for r in out.collect()}
    assert status == {"good": (5, "ok"), "bad": (None, "failed")}
    from tidemark.sources.tables import read_csv
    back = read_csv(spark, str(tmp_path / "good"), df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows
    text = "".join(p.read_text() for p in sorted((tmp_path / "good").glob("part-*.csv")))
    assert '"Quote ""q"""' in text and '"Comma, here"' in text


def test_reconcile(spark):
    gold = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("10.00")), (3, Decimal("10.00")),
                                  (4, None), (5, Decimal("1.00"))], "order_id bigint, amount decimal(10,2)")
    src = spark.createDataFrame([(1, Decimal("10.01")), (2, Decimal("10.02")), (3, Decimal("9.00")),
                                 (4, Decimal("1.00")), (6, Decimal("1.00"))], "order_id bigint, amount decimal(10,2)")
    inner = {r.order_id: r.discrepancy for r in marts.reconcile(gold, src, "order_id", "amount").collect()}
    assert inner == {2: Decimal("-0.02"), 3: Decimal("1.00")}
    full = {r.order_id: r.status for r in marts.reconcile(gold, src, "order_id", "amount", full=True).collect()}
    assert full == {2: "mismatch", 3: "mismatch", 4: "mismatch", 5: "only_gold", 6: "only_source"}


def test_gold_publish_gate(spark, tmp_path):
    t = small_silver(spark)
    out = {r.table_name: (r.published, r.row_count)
           for r in check_jobs.publish_gold(spark, t, str(tmp_path / "gold"), str(tmp_path / "report")).collect()}
    assert out == {"fact_orders": (False, None), "agg_daily_revenue": (False, None)}
    forced = {r.table_name: (r.published, r.row_count)
              for r in check_jobs.publish_gold(spark, t, str(tmp_path / "gold"), str(tmp_path / "report"),
                                               report_only=True).collect()}
    assert forced == {"fact_orders": (True, 6), "agg_daily_revenue": (True, 2)}


def test_employee_queries_match_duckdb(spark, odd):
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW employees AS SELECT * FROM read_parquet('{odd}/employees.parquet')")
    for name, job in (("employees_in_dept", gold_jobs.employees_in_dept),
                      ("employee_count_by_dept", gold_jobs.employee_count_by_dept)):
        sql = gold_jobs.ORACLE_SQL[name]
        want = sorted(con.execute(sql).fetchall(), key=repr)
        got = sorted([tuple(r) for r in job(spark, odd).collect()], key=repr)
        assert got == want, name


def test_source_read_matches_duckdb(spark, odd):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW source_orders AS SELECT * FROM read_parquet('{odd}/source_orders.parquet')")

    def norm(row):
        return tuple(v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
                     for v in row)

    want = sorted((norm(r) for r in con.execute(gold_jobs.ORACLE_SQL["read_source_orders"]).fetchall()),
                  key=repr)
    got = sorted((norm(tuple(r)) for r in gold_jobs.read_source_orders(spark, odd).collect()), key=repr)
    assert got == want


def test_exported_report_is_one_ordered_file(spark, tmp_path, odd):
    from tidemark.sources.tables import read_csv
    gold_jobs.export_reports(spark, odd, str(tmp_path))
    folder = tmp_path / "reports" / "customers_by_spend"
    want = [tuple(r) for r in gold_jobs.customers_by_spend(spark, odd).collect()]
    back = read_csv(spark, str(folder), gold_jobs.customers_by_spend(spark, odd).schema).collect()
    assert [tuple(r) for r in back] == want


def test_large_report_is_written_as_ordered_parts(spark, tmp_path):
    from tidemark.sources.tables import read_csv
    df = spark.range(0, 400, 1, 4).selectExpr("id", "cast(id * 3 as string) as v").orderBy(F.desc("id"))
    # Keep the sort's partitions apart so the small frame still yields several parts.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = gold_jobs.export(spark, {"big": lambda: df}, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [tuple(r) for r in out.collect()] == [("big", 400, "ok")]
    parts = sorted((tmp_path / "big").glob("part-*.csv"))
    assert len(parts) > 1
    ids = []
    for part in parts:
        ids += [r.id for r in read_csv(spark, str(part), df.schema).collect()]
    assert ids == list(range(399, -1, -1))
