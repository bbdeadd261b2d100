"""Jobs on topics that hold no records yet."""

from tidemark.plans import check_jobs, gold_jobs, silver_jobs
from tidemark.sources.topics import MESSAGE_SCHEMA


def test_jobs_on_empty_topics(spark, tmp_path):
    data = str(tmp_path)
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    for name in ("order_messages", "customer_messages"):
        empty.write.parquet(f"{data}/{name}.parquet")
    assert silver_jobs.orders_silver_build(spark, data).count() == 0
    assert gold_jobs.agg_daily_revenue(spark, data).count() == 0
    assert silver_jobs.orders_silver_merge(spark, data).count() == 0
    assert silver_jobs.silver_merge_replay(spark, data).count() == 0
    assert gold_jobs.run_all_layers(spark, data).count() == 0
    report = {r.check_name: r.failures for r in check_jobs.silver_checks(spark, data).collect()}
    assert len(report) == 11 and set(report.values()) == {0}
