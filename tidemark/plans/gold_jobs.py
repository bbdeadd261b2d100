"""Jobs that build the Gold tables and reports, and compare them with the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import changes, history, marts
from tidemark.operators.periods import join_as_of
from tidemark.operators.state import build_silver, replay_upsert_only, winner_order
from tidemark.plans import inputs
from tidemark.plans.bronze_jobs import TOPIC_PREFIX
from tidemark.plans.silver_jobs import customer_history
from tidemark.plans.versions import VersionedTable
from tidemark.session import prepare, use_utc
from tidemark.sources.tables import read_csv, read_in_key_ranges, write_csv
from tidemark.spec import CUSTOMERS, ORDERS, PAYMENTS, TableSpec

FACT_LOOKUP_COLUMNS = ["order_id", "customer_id", "customer_name", "amount", "order_date",
                       "last_operation"]


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the fact table: every current order with its customer's name and its UTC order day."""
    run = prepare(spark, "fact-orders")
    return VersionedTable(spark, f"{run}/gold/fact_orders").rebuild(
        marts.fact_orders(inputs.silver_orders(spark, data_dir), inputs.silver_customers(spark, data_dir)))


def fact_orders_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the fact table that names each customer as they were called when the order was placed."""
    run = prepare(spark, "fact-orders-historical")
    periods = VersionedTable(spark, f"{run}/silver/customer_history").rebuild(customer_history(spark, data_dir))
    named = join_as_of(inputs.silver_orders(spark, data_dir), periods, "customer_id", "order_date",
                       {"customer_name": "customer_name", "version": "customer_version"})
    return VersionedTable(spark, f"{run}/gold/fact_orders_historical").rebuild(named.select(
        "order_id", "customer_id", "customer_name", "customer_version", "amount", F.to_date("order_date").alias("order_date")))


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is paid and open per order, from the raw capture envelopes of orders and payments."""
    run = prepare(spark, "order-payments")
    flat = changes.unwrap_envelopes(inputs.read(spark, data_dir, "binlog_changes"))

    def current(spec: TableSpec) -> DataFrame:
        routed = changes.route_changes(flat, [f"source_db.{spec.name}"], TOPIC_PREFIX)
        return build_silver(changes.routed_to_bronze(routed, spec), spec)

    payments = VersionedTable(spark, f"{run}/silver/payments").rebuild(current(PAYMENTS))
    return marts.order_payments(current(ORDERS), payments)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the cohort table: how customers who joined in the same month keep ordering."""
    run = prepare(spark, "customer-cohorts")
    return VersionedTable(spark, f"{run}/gold/customer_cohorts").rebuild(
        marts.customer_cohorts(inputs.silver_orders(spark, data_dir), inputs.silver_customers(spark, data_dir)))


def agg_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the daily table: order count, revenue and average order value per UTC order day."""
    run = prepare(spark, "daily-revenue")
    return VersionedTable(spark, f"{run}/gold/agg_daily_revenue").rebuild(
        marts.agg_daily_revenue(inputs.silver_orders(spark, data_dir)))


def agg_daily_revenue_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue over the upsert-only Silver, with its lost deletes and late overwrites."""
    use_utc(spark)
    legacy = replay_upsert_only(inputs.replayed_bronze(spark, data_dir, ORDERS), ORDERS)
    return marts.agg_daily_revenue(legacy)


def daily_revenue_as_of(spark: SparkSession, data_dir: str, ts: str = "2024-03-01 00:00:00") -> DataFrame:
    """Daily revenue as it would have stood at ``ts``."""
    use_utc(spark)
    past = history.as_of_time(inputs.replayed_bronze(spark, data_dir, ORDERS), ts)
    return marts.agg_daily_revenue(build_silver(past, ORDERS))


def daily_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold daily revenue as published after each scheduled load, for the days it changed."""
    use_utc(spark)
    return history.daily_revenue_history(inputs.replayed_bronze(spark, data_dir, ORDERS))


def customer_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer id and name: orders, total and average spend, last order day."""
    use_utc(spark)
    return marts.customer_order_detail(inputs.silver_orders(spark, data_dir),
                                       inputs.silver_customers(spark, data_dir))


def daily_revenue_summary(spark: SparkSession, data_dir: str, ascending: bool = True) -> DataFrame:
    """The daily revenue table ordered by day."""
    return marts.daily_revenue_summary(agg_daily_revenue(spark, data_dir), ascending)


def customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer order detail from the highest total spend down."""
    return marts.customers_by_spend(customer_order_detail(spark, data_dir))


def report_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue conformed to the BI dataset schema."""
    return marts.report_dataset(agg_daily_revenue(spark, data_dir))


def export_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both Gold reports as CSV, each on its own; one status row per report."""
    run = out_dir or prepare(spark, "export")
    use_utc(spark)
    return export(spark, {
        "daily_revenue_summary": lambda: daily_revenue_summary(spark, data_dir, True),
        "customers_by_spend": lambda: customers_by_spend(spark, data_dir),
    }, f"{run}/reports")


def export(spark: SparkSession, reports: dict, folder: str) -> DataFrame:
    """Export each report to ``folder/<name>``; a failure does not stop the others.

    A report is a folder of CSV parts, each with a header, whose names follow
    the order of the rows; a small report has one part.  ``rows`` counts the data
    rows read back from what was written.
    """
    results = []
    for name, build in reports.items():
        try:
            df = build()
            path = f"{folder}/{name}"
            write_csv(df, path)
            rows = read_csv(spark, path, df.schema).count()
            results.append((name, rows, "ok"))
        except Exception:  # a failed report is reported, never fatal
            results.append((name, None, "failed"))
    return spark.createDataFrame(results, "report_name string, rows bigint, status string")


def latest_created_order(spark: SparkSession, data_dir: str):
    """Id of the most recently created order (latest create event), or None."""
    bronze = inputs.replayed_bronze(spark, data_dir, ORDERS).where(F.col("_cdc_op") == "c")
    top = bronze.orderBy(*winner_order()).select("order_id").take(1)
    return top[0][0] if top else None


def order_lookup(spark: SparkSession, data_dir: str, order_id: int | None = None) -> DataFrame:
    """The fact row of one order (at most one row; none when absent or deleted).

    Without an id, looks up the most recently created order, as after a demo
    insert.  Only the changes of this order and of its customer are ranked.
    """
    use_utc(spark)
    key = latest_created_order(spark, data_dir) if order_id is None else order_id
    order = build_silver(marts.lookup(inputs.replayed_bronze(spark, data_dir, ORDERS), "order_id", key), ORDERS)
    owner = F.broadcast(order.select("customer_id"))  # one row at most
    customer = inputs.replayed_bronze(spark, data_dir, CUSTOMERS).join(owner, "customer_id", "left_semi")
    return marts.fact_orders(order, build_silver(customer, CUSTOMERS)).select(*FACT_LOOKUP_COLUMNS)


def read_source_orders(spark: SparkSession, data_dir: str, num_ranges: int = 8) -> DataFrame:
    """The source orders table read as ``num_ranges`` concurrent key-range scans."""
    use_utc(spark)
    return read_in_key_ranges(inputs.read(spark, data_dir, "source_orders"), "order_id", num_ranges)


def reconcile_orders(spark: SparkSession, data_dir: str, tolerance: str = "0.01") -> DataFrame:
    """Orders whose Gold and source amounts differ by more than ``tolerance``.

    Gold has the orders and amounts of Silver, which are compared directly.
    """
    use_utc(spark)
    return marts.reconcile(inputs.silver_orders(spark, data_dir), inputs.read(spark, data_dir, "source_orders"),
                           "order_id", "amount", tolerance)


def reconcile_orders_full(spark: SparkSession, data_dir: str, tolerance: str = "0.01") -> DataFrame:
    """Gold against source on both sides: mismatches and orders on one side only."""
    use_utc(spark)
    return marts.reconcile(inputs.silver_orders(spark, data_dir), inputs.read(spark, data_dir, "source_orders"),
                           "order_id", "amount", tolerance, full=True)


# Queries that plain SQL states directly, over the tables under their own
# names; the tests run them as a second implementation.
ORACLE_SQL = {
    "employees_in_dept": (
        "SELECT emp_id, name, dept, count(*) OVER () AS dept_count "
        "FROM employees WHERE dept = 'offices'"),
    "employee_count_by_dept": "SELECT dept, count(*) AS employees FROM employees GROUP BY dept",
    "read_source_orders": ("SELECT order_id, customer_id, amount, order_date, updated_at, discount "
                           "FROM source_orders"),
}


def employees_in_dept(spark: SparkSession, data_dir: str, dept: str = "offices") -> DataFrame:
    """Employees of one department (exact match) with the department's head count."""
    rows = marts.rows_equal_to(inputs.read(spark, data_dir, "employees"), "dept", dept)
    n = rows.count()
    return rows.select("emp_id", "name", "dept", F.lit(n).cast("bigint").alias("dept_count"))


def employee_count_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows per department value as written."""
    return marts.count_by(inputs.read(spark, data_dir, "employees"), "dept", "employees")


def run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry both topics through Bronze, Silver, the tests and Gold, then export.

    Rerunning on the same root with no new input changes no table (the
    checkpoints and the merge marks see nothing new).
    """
    from tidemark.plans.flow import run_layers

    root = prepare(spark, "all-layers")
    topics = {"orders": inputs.table_path(data_dir, inputs.TOPIC_TABLES["orders"]),
              "customers": inputs.table_path(data_dir, inputs.TOPIC_TABLES["customers"])}
    return run_layers(spark, topics, root)
