"""Jobs running the Silver data tests, and the gate in front of Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import marts, quality
from tidemark.plans import inputs
from tidemark.plans.versions import VersionedTable
from tidemark.session import materialize, prepare, use_utc


def _silver(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {"orders_silver": inputs.silver_orders(spark, data_dir),
            "customers_silver": inputs.silver_customers(spark, data_dir)}


def _stored_silver(spark: SparkSession, data_dir: str, run: str) -> dict[str, DataFrame]:
    """Silver tables written once under ``run``, so every check scans files."""
    return {name: materialize(spark, df, f"{run}/silver/{name}")
            for name, df in _silver(spark, data_dir).items()}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values occurring more than once in Silver orders or customers."""
    t = _silver(spark, data_dir)
    parts = []
    for table, key in (("orders_silver", "order_id"), ("customers_silver", "customer_id")):
        parts.append(quality.check_unique(t[table], key).select(
            F.lit(f"{table}.{key}.unique").alias("check_name"),
            F.col(key).cast("bigint").alias("key_value"), "n"))
    return parts[0].unionByName(parts[1])


NOT_NULL = {"orders_silver": ("order_id", ["order_id", "customer_id", "amount"]),
            "customers_silver": ("customer_id", ["customer_id", "customer_name"])}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with a null in a column that must be filled, one row per check and row.

    Each table is read once: rows with any null are kept and expanded into one
    row per failing check.
    """
    t = _silver(spark, data_dir)
    parts = []
    for table, (key, cols) in NOT_NULL.items():
        failing = [F.when(F.col(c).isNull(), F.lit(f"{table}.{c}.not_null")) for c in cols]
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        parts.append(t[table].where(any_null).select(
            F.explode(F.filter(F.array(*failing), lambda x: x.isNotNull())).alias("check_name"),
            F.col(key).cast("bigint").alias("key_value")))
    return parts[0].unionByName(parts[1])


def check_customer_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders whose customer is not in Silver customers."""
    t = _silver(spark, data_dir)
    return quality.check_relationship(t["orders_silver"], "customer_id", t["customers_silver"],
                                      "customer_id").select("order_id", "customer_id")


def check_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders whose amount is not greater than zero (null passes)."""
    t = _silver(spark, data_dir)
    return quality.check_expression(t["orders_silver"], F.col("amount") > 0).select("order_id", "amount")


def check_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders with a negative amount (zero and null pass)."""
    t = _silver(spark, data_dir)
    return quality.check_expression(t["orders_silver"], F.col("amount") >= 0).select("order_id", "amount")


def check_accepted_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation values of Silver orders outside c, u, r, with their row counts."""
    t = _silver(spark, data_dir)
    return quality.check_accepted_values(t["orders_silver"], "last_operation", ["c", "u", "r"])


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven Silver tests with failure counts and verdicts; the report is written."""
    run = prepare(spark, "silver-checks")
    report = quality.run_checks(_stored_silver(spark, data_dir, run), quality.SILVER_CHECKS)
    report.write.parquet(f"{run}/check_report")
    return spark.read.parquet(f"{run}/check_report")


def publish_gold(spark: SparkSession, silver: dict[str, DataFrame], gold_root: str,
                 report_folder: str, report_only: bool = False) -> DataFrame:
    """Run the Silver tests, write their report, and rebuild Gold only if all pass.

    With ``report_only`` Gold is rebuilt regardless.  Returns one row per Gold
    table: whether this run replaced it and its row count afterwards (null when
    it has never been built).
    """
    report = quality.run_checks(silver, quality.SILVER_CHECKS)
    report.write.mode("overwrite").parquet(report_folder)
    failed = (spark.read.parquet(report_folder).where(~F.col("passed")).limit(1).count() > 0)
    publish = report_only or not failed
    gold = {
        "fact_orders": lambda: marts.fact_orders(silver["orders_silver"], silver["customers_silver"]),
        "agg_daily_revenue": lambda: marts.agg_daily_revenue(silver["orders_silver"]),
    }
    rows = []
    for name, build in gold.items():
        table = VersionedTable(spark, f"{gold_root}/{name}")
        if publish:
            table.replace(build())
        current = table.read()
        rows.append((name, publish, None if current is None else current.count()))
    return spark.createDataFrame(rows, "table_name string, published boolean, row_count bigint")


def gold_publish(spark: SparkSession, data_dir: str, report_only: bool = False) -> DataFrame:
    """Gold rebuilt only when every Silver test passes; otherwise left as it was."""
    run = prepare(spark, "gold-publish")
    return publish_gold(spark, _stored_silver(spark, data_dir, run), f"{run}/gold",
                        f"{run}/check_report", report_only)
