"""The scheduled end-to-end run: topics -> Bronze -> Silver -> tests -> Gold -> reports.

All layers live under one root folder.  A run ingests whatever the topics
hold beyond their checkpoints, merges the new Bronze loads into Silver,
writes the Silver test report, rebuilds Gold and exports the reports.  A run
with no new input appends nothing to Bronze, merges nothing, and rebuilds
Gold and the reports with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import marts, quality
from tidemark.plans.gold_jobs import export
from tidemark.plans.merge import SilverMerge
from tidemark.plans.versions import VersionedTable
from tidemark.session import use_utc
from tidemark.sources.topics import read_message_stream
from tidemark.spec import CUSTOMERS, ORDERS
from tidemark.streaming.ingest import ingest_available, read_bronze


def run_layers(spark: SparkSession, topics: dict, root: str,
               gate_on_checks: bool = False) -> DataFrame:
    """One scheduled run over the topics ``{"orders": source, "customers": source}``.

    A source is the path of a topic archive, or a function returning a
    streaming DataFrame of messages (for example a Kafka stream).

    With ``gate_on_checks`` Gold is rebuilt only when every Silver test
    passes; by default it is rebuilt regardless, as the scheduled job does,
    and the test report records the verdicts.  Returns Gold daily revenue.
    """
    use_utc(spark)
    silver = {}
    for spec in (ORDERS, CUSTOMERS):
        bronze_path = f"{root}/bronze/{spec.name}"
        source = topics[spec.name]
        stream = source() if callable(source) else read_message_stream(spark, source)
        ingest_available(spark, stream, spec, bronze_path, f"{root}/checkpoints/bronze_{spec.name}")
        merge = SilverMerge(spark, f"{root}/silver/{spec.name}", spec)
        merge.run(read_bronze(spark, bronze_path, spec))
        silver[spec.silver_name] = merge.silver_or_empty()

    report_folder = f"{root}/checks/silver"
    quality.run_checks(silver, quality.SILVER_CHECKS).write.mode("overwrite").parquet(report_folder)
    passed = spark.read.parquet(report_folder).where("NOT passed").limit(1).count() == 0

    fact = VersionedTable(spark, f"{root}/gold/fact_orders")
    daily = VersionedTable(spark, f"{root}/gold/agg_daily_revenue")
    if passed or not gate_on_checks:
        fact.replace(marts.fact_orders(silver["orders_silver"], silver["customers_silver"]))
        daily.replace(marts.agg_daily_revenue(silver["orders_silver"]))

    export(spark, {
        "daily_revenue_summary": lambda: marts.daily_revenue_summary(daily.read(), True),
        "customers_by_spend": lambda: marts.customers_by_spend(
            marts.customer_order_detail(fact.read(), fact.read().select("customer_id", "customer_name").distinct())),
    }, f"{root}/reports")
    published = daily.read()
    return published if published is not None else spark.createDataFrame([], marts.DAILY_REVENUE_DDL)
