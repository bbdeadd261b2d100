"""Gold tables, reports and reconciliation.

Aggregates are plain ``groupBy``/``agg``: Spark aggregates partially in each
task before the shuffle, so a customer or day holding a large share of the
orders costs one partial row per task.  Joins are left to the planner with
adaptive execution, which broadcasts a side only once its measured size is
under the threshold and splits skewed partitions (such as a house account's
orders) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.typing import to_day
from tidemark.spec import LOADED_COL

MONEY_SUM = "decimal(20,2)"
MONEY_AVG = "decimal(14,6)"

DAILY_REVENUE_DDL = ("order_date_day date, total_orders bigint, total_revenue decimal(20,2), "
                     "avg_order_value decimal(14,6)")


def _money_aggs(amount: Column, count_name: str, sum_name: str) -> list[Column]:
    # Sum of decimal(10,2) is exact decimal(20,2); avg divides it by the count of
    # non-null amounts and rounds half up to 6 places (decimal(14,6)).
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum(amount).cast(MONEY_SUM).alias(sum_name),
        F.avg(amount).cast(MONEY_AVG).alias("avg_order_value"),
    ]


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every Silver order with its customer's current name and its UTC order day.

    A left join keeps orders whose customer is unknown or null (null name).
    Customers are unique per key in Silver, so the join never multiplies rows.
    """
    names = customers.select("customer_id", "customer_name")
    return (orders.join(names, "customer_id", "left")
                  .select("order_id", "customer_id", "customer_name", "amount",
                          to_day(F.col("order_date")).alias("order_date"),
                          "last_operation", LOADED_COL))


def agg_daily_revenue(orders: DataFrame) -> DataFrame:
    """Order count, revenue and average order value per UTC order day.

    Reads Silver orders.  Orders without a date form one row with a null day;
    days without orders are absent.
    """
    return (orders.groupBy(to_day(F.col("order_date")).alias("order_date_day"))
                  .agg(*_money_aggs(F.col("amount"), "total_orders", "total_revenue")))


def customer_order_detail(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer id, name): order count, total and average spend, last order day.

    Reads Silver, or the fact table and the names in it.  Customers are unique, so orders are added up by id before the
    names join; a customer with very many orders costs one row per task.  Null ids
    form their own group, and unknown customers have a null name.
    """
    totals = orders.groupBy("customer_id").agg(
        *_money_aggs(F.col("amount"), "total_orders", "total_spent"),
        to_day(F.max("order_date")).alias("last_order_date"))
    return (totals.join(customers.select("customer_id", "customer_name"), "customer_id", "left")
                .select("customer_id", "customer_name", "total_orders", "total_spent",
                        "avg_order_value", "last_order_date"))


def daily_revenue_summary(daily: DataFrame, ascending: bool = True) -> DataFrame:
    """Daily revenue ordered by day; the null day first when ascending, last otherwise."""
    day = F.col("order_date_day")
    return daily.orderBy(day.asc_nulls_first() if ascending else day.desc_nulls_last())


def customers_by_spend(detail: DataFrame) -> DataFrame:
    """Customer detail from the highest total spend down; ties by id, then name."""
    return detail.orderBy(F.col("total_spent").desc_nulls_last(),
                          F.col("customer_id").asc_nulls_first(),
                          F.col("customer_name").asc_nulls_first())


def report_dataset(daily: DataFrame) -> DataFrame:
    """Daily revenue in the BI schema: UTC-midnight timestamp, bigint and two doubles."""
    return daily.select(
        F.col("order_date_day").cast("timestamp").alias("order_date_day"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("avg_order_value").cast("double").alias("avg_order_value"),
    )


def lookup(table: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals a run-time value (pushed down as a literal)."""
    return table.where(F.col(col) == F.lit(value))


def reconcile(gold: DataFrame, source: DataFrame, key: str, measure: str,
              tolerance: str = "0.01", full: bool = False) -> DataFrame:
    """Compare a measure between two tables by key in exact decimal arithmetic.

    Inner (default): keys on both sides whose values differ by more than
    ``tolerance``.  ``full``: also keys present on one side only, and keys
    where exactly one value is null, with a ``status`` column.
    """
    g = gold.select(F.col(key), F.col(measure).alias("gold_amount"))
    r = source.select(F.col(key), F.col(measure).alias("source_amount"))
    diff = (F.col("gold_amount") - F.col("source_amount"))
    tol = F.lit(tolerance).cast("decimal(10,2)")
    if not full:
        return (g.join(r, key, "inner")
                 .where(F.abs(diff) > tol)
                 .select(key, "gold_amount", "source_amount", diff.alias("discrepancy")))
    joined = g.withColumn("__g", F.lit(True)).join(r.withColumn("__r", F.lit(True)), key, "full_outer")
    status = (F.when(F.col("__r").isNull(), F.lit("only_gold"))
               .when(F.col("__g").isNull(), F.lit("only_source"))
               .when(F.col("gold_amount").isNull() != F.col("source_amount").isNull(), F.lit("mismatch"))
               .when(F.abs(diff) > tol, F.lit("mismatch")))
    return (joined.withColumn("status", status).where(F.col("status").isNotNull())
                  .select(key, "status", "gold_amount", "source_amount", diff.alias("discrepancy")))


def compare_states(legacy: DataFrame, applied: DataFrame, key: str, compared: list[str],
                   measure: str = "amount") -> DataFrame:
    """Keys where two versions of a table disagree: one side only, or a compared
    column differs (nulls equal to nulls)."""
    a = legacy.select(key, *[F.col(c).alias(f"l_{c}") for c in compared]).withColumn("__l", F.lit(True))
    b = applied.select(key, *[F.col(c).alias(f"a_{c}") for c in compared]).withColumn("__a", F.lit(True))
    j = a.join(b, key, "full_outer")
    same = F.lit(True)
    for c in compared:
        same = same & F.col(f"l_{c}").eqNullSafe(F.col(f"a_{c}"))
    status = (F.when(F.col("__a").isNull(), F.lit("only_legacy"))
               .when(F.col("__l").isNull(), F.lit("only_apply"))
               .when(~same, F.lit("differs")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
             .select(key, "status", F.col(f"l_{measure}").alias(f"legacy_{measure}"),
                     F.col(f"a_{measure}").alias(f"apply_{measure}")))


def rows_equal_to(table: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose text column equals ``value`` exactly (case and blanks matter)."""
    return table.where(F.col(col) == F.lit(value))


def count_by(table: DataFrame, col: str, name: str) -> DataFrame:
    """Rows per distinct value of ``col`` as written; null is its own group."""
    return table.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: its amount, number of payments, what is paid and what is open.

    Orders without payments and payments without an order stay; payments that name
    no order share one row.  Payments are added up before they meet the orders.
    """
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("paid"))
    total = F.coalesce("paid", F.lit(0).cast("decimal(20,2)"))
    return (orders.select("order_id", "customer_id", "amount").join(paid, "order_id", "full")
            .select("order_id", "customer_id", "amount", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    total.alias("paid"), (F.col("amount") - total).cast("decimal(21,2)").alias("balance")))


def customer_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders and revenue by month of joining and months since.

    Orders without a known customer or join date form a cohort of their own with a
    null month.  Orders are added up by customer and month before they meet the
    customers, so a customer with very many orders brings one row a month.
    """
    def month(at: str) -> Column:
        return F.trunc(F.to_date(at), "month")

    joined = customers.select("customer_id", month("join_date").alias("cohort_month"))
    sizes = joined.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    monthly = orders.groupBy("customer_id", month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    since = F.months_between("order_month", "cohort_month").cast("int")
    cohorts = (monthly.join(joined, "customer_id", "left")
               .groupBy("cohort_month", since.alias("months_since_join"))
               .agg(F.count_distinct("customer_id").alias("active_customers"), F.sum("orders").alias("orders"),
                    F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    found = cohorts.alias("c").join(sizes.alias("s"), F.col("c.cohort_month").eqNullSafe(F.col("s.cohort_month")), "left")
    return found.select("c.cohort_month", "months_since_join",
                        F.coalesce("cohort_customers", F.lit(0).cast("long")).alias("cohort_customers"),
                        "active_customers", "orders", "revenue")
