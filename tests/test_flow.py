from helpers import rows_of
from tidemark.plans import gold_jobs, inputs
from tidemark.plans.flow import run_layers
from tidemark.plans.versions import VersionedTable
from tidemark.streaming.ingest import read_bronze
from tidemark.spec import ORDERS


def test_second_run_without_input_changes_nothing(spark, tmp_path, tiny):
    root = str(tmp_path / "lake")
    topics = {"orders": inputs.table_path(tiny, "order_messages"),
              "customers": inputs.table_path(tiny, "customer_messages")}
    first = rows_of(run_layers(spark, topics, root), ["order_date_day", "total_orders", "total_revenue",
                                                      "avg_order_value"])
    bronze_rows = read_bronze(spark, f"{root}/bronze/orders", ORDERS).count()
    state = VersionedTable(spark, f"{root}/silver/orders/state")
    versions = state.published()
    second = rows_of(run_layers(spark, topics, root), ["order_date_day", "total_orders", "total_revenue",
                                                       "avg_order_value"])
    assert second == first
    assert read_bronze(spark, f"{root}/bronze/orders", ORDERS).count() == bronze_rows
    assert state.published() == versions
    expected = rows_of(gold_jobs.agg_daily_revenue(spark, tiny), ["order_date_day", "total_orders",
                                                                  "total_revenue", "avg_order_value"])
    assert first == expected
    reports = {p.name for p in (tmp_path / "lake" / "reports").iterdir()}
    assert reports == {"daily_revenue_summary", "customers_by_spend"}
