"""Jobs that build and maintain the Silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history
from tidemark.operators.layout import recluster
from tidemark.operators.marts import compare_states
from tidemark.operators.periods import row_periods
from tidemark.operators.repair import snapshot_repairs
from tidemark.operators.state import (
    build_silver, high_water_mark, latest_per_key, merge_apply, replay_upsert_only, silver_from_state, to_silver, to_state,
)
from tidemark.plans import inputs
from tidemark.plans.bronze_jobs import SNAPSHOT_MS
from tidemark.plans.clustering import ClusteredTable
from tidemark.plans.merge import SilverMerge, load_times
from tidemark.plans.versions import VersionedTable
from tidemark.session import materialize, prepare, use_utc
from tidemark.sources.topics import read_message_stream
from tidemark.spec import CUSTOMERS, LOADED_COL, ORDERS, TableSpec
from tidemark.streaming.ingest import ingest_available, read_bronze
from tidemark.streaming.upsert import silver_of, upsert_stream

# Files that one micro-batch of the streaming merge reads at most.
FILES_PER_BATCH = 100


def orders_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace Silver orders from the whole Bronze log: winner per order, deletes removed."""
    run = prepare(spark, "orders-build")
    return VersionedTable(spark, f"{run}/silver/orders").rebuild(inputs.silver_orders(spark, data_dir))


def customers_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace Silver customers from the whole Bronze log: winner per customer, deletes removed."""
    run = prepare(spark, "customers-build")
    return VersionedTable(spark, f"{run}/silver/customers").rebuild(inputs.silver_customers(spark, data_dir))


def materialized_bronze(spark: SparkSession, data_dir: str, spec: TableSpec, run_dir: str) -> DataFrame:
    """Write the replayed Bronze log once and read it back, sorted by load time.

    Merge runs then select their loads from files instead of re-decoding the
    topic.  A topic archive is stored in arrival order, so each input split
    already covers a narrow span of load times; sorting within splits (no
    shuffle) keeps that, and the load-time filter of a run skips files and
    row groups outside its span by their min/max statistics.
    """
    path = f"{run_dir}/bronze/{spec.name}"
    inputs.replayed_bronze(spark, data_dir, spec).sortWithinPartitions(LOADED_COL).write.parquet(path)
    return read_bronze(spark, path, spec)


def scheduled_merge(spark: SparkSession, data_dir: str, spec: TableSpec, run_dir: str) -> SilverMerge:
    """Replay the merge schedule over the replayed Bronze log.

    Each calendar month of loads, from the first to the last, is merged by a run
    of its own, in time order.  By the merge law the final state is the same for
    any such split.
    """
    bronze = materialized_bronze(spark, data_dir, spec, run_dir)
    loads = load_times(bronze)
    merge = SilverMerge(spark, f"{run_dir}/silver/{spec.name}", spec)
    for last in {(load.year, load.month): load for load in loads}.values():
        merge.run(bronze, upto=last)
    return merge


def _merged(spark: SparkSession, data_dir: str, spec: TableSpec, label: str) -> DataFrame:
    run = prepare(spark, label)
    silver = scheduled_merge(spark, data_dir, spec, run).silver_or_empty()
    return silver.select(*spec.silver_columns)


def orders_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders maintained incrementally, load by load, equal to a full rebuild."""
    return _merged(spark, data_dir, ORDERS, "orders-merge")


def customers_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers maintained incrementally, equal to a full rebuild."""
    return _merged(spark, data_dir, CUSTOMERS, "customers-merge")


def orders_silver_merge_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders as an upsert-only merge leaves them after every load, in order."""
    use_utc(spark)
    return replay_upsert_only(inputs.replayed_bronze(spark, data_dir, ORDERS), ORDERS)


def customers_silver_merge_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers as an upsert-only merge leaves them after every load, in order."""
    use_utc(spark)
    return replay_upsert_only(inputs.replayed_bronze(spark, data_dir, CUSTOMERS), CUSTOMERS)


def silver_merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-merging applied loads and restarting a stopped run leave Silver unchanged.

    After the scheduled merge: load 1 and the last load are merged again, and
    one more run writes its state but stops before publishing; it is then
    rerun to completion.
    """
    run = prepare(spark, "merge-replay")
    merge = scheduled_merge(spark, data_dir, ORDERS, run)
    bronze = read_bronze(spark, f"{run}/bronze/orders", ORDERS)
    loads = load_times(bronze)
    if not loads:
        return merge.silver_or_empty().select(*ORDERS.silver_columns)
    first = bronze.where(F.col("_ingested_at") == F.lit(loads[0]))
    last = bronze.where(F.col("_ingested_at") == F.lit(loads[-1]))
    merge.merge(first)
    merge.merge(last)
    merge.merge(last, publish=False)
    merge.merge(last)
    return merge.silver_or_empty().select(*ORDERS.silver_columns)


def high_water_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest load time held by the incrementally merged Silver orders."""
    return high_water_mark(orders_silver_merge(spark, data_dir))


def silver_as_of_time(spark: SparkSession, data_dir: str, ts: str = "2024-03-01 00:00:00") -> DataFrame:
    """Silver orders rebuilt from the Bronze log as it stood at ``ts``."""
    use_utc(spark)
    past = history.as_of_time(inputs.replayed_bronze(spark, data_dir, ORDERS), ts)
    return build_silver(past, ORDERS)


def customers_silver_as_of_time(spark: SparkSession, data_dir: str,
                               ts: str = "2024-03-01 00:00:00") -> DataFrame:
    """Silver customers rebuilt from the Bronze customers log as it stood at ``ts``."""
    use_utc(spark)
    past = history.as_of_time(inputs.replayed_bronze(spark, data_dir, CUSTOMERS), ts)
    return build_silver(past, CUSTOMERS)


def stale_silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders where the upsert-only merge disagrees with the apply merge.

    Both merges read the same Bronze log, which is written once and shared.
    """
    run = prepare(spark, "stale-rows")
    bronze = materialize(spark, inputs.replayed_bronze(spark, data_dir, ORDERS), f"{run}/bronze/orders")
    legacy = replay_upsert_only(bronze, ORDERS)
    applied = build_silver(bronze, ORDERS)
    return compare_states(legacy, applied, "order_id",
                          ["customer_id", "amount", "order_date", "last_operation"])


def streaming_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders kept current from the Bronze log read as a stream.

    The topic is ingested into Bronze, then Bronze is read as a stream in
    micro-batches of at most ``FILES_PER_BATCH`` files, each merged by key.
    """
    run = prepare(spark, "stream-upsert")
    bronze_path = f"{run}/bronze/orders"
    stream = read_message_stream(spark, inputs.table_path(data_dir, "order_messages"))
    ingest_available(spark, stream, ORDERS, bronze_path, f"{run}/checkpoints/bronze_orders")
    bronze_stream = (spark.readStream.schema(ORDERS.bronze_ddl)
                          .option("maxFilesPerTrigger", str(FILES_PER_BATCH))
                          .parquet(bronze_path))
    table = upsert_stream(spark, bronze_stream, ORDERS, f"{run}/silver/orders",
                          f"{run}/checkpoints/silver_orders")
    return silver_of(table, ORDERS).select(*ORDERS.silver_columns)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a customer's name and join date stayed the same."""
    use_utc(spark)
    return row_periods(inputs.replayed_bronze(spark, data_dir, CUSTOMERS), "customer_id", ["customer_name", "join_date"])


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts, updates and deletes that each scheduled load made in Silver orders."""
    use_utc(spark)
    return history.change_feed(inputs.replayed_bronze(spark, data_dir, ORDERS), "order_id",
                               ["customer_id", "amount", "order_date"], "amount")


def resync_silver_from_source(spark: SparkSession, data_dir: str, snapshot_ms: int = SNAPSHOT_MS) -> DataFrame:
    """Silver orders repaired from a snapshot of the source table.

    The repairs are appended to the Bronze log as change records, and only their
    keys are ranked again for Silver.
    """
    run = prepare(spark, "resync")
    bronze = materialized_bronze(spark, data_dir, ORDERS, run)
    winners = materialize(spark, latest_per_key(bronze, [ORDERS.key]), f"{run}/winners")
    snapshot = inputs.read(spark, data_dir, "source_orders")
    repairs = materialize(spark, snapshot_repairs(winners, snapshot, ORDERS, snapshot_ms), f"{run}/repairs")
    repairs.write.mode("append").parquet(f"{run}/bronze/{ORDERS.name}")
    repaired = silver_from_state(merge_apply(to_state(winners, ORDERS), repairs, ORDERS), ORDERS)
    return VersionedTable(spark, f"{run}/silver/orders").rebuild(repaired).select(
        *[c for c in ORDERS.silver_columns if c != LOADED_COL])


def recluster_incremental(spark: SparkSession, data_dir: str, cut: str = "2024-06-01 00:00:00") -> DataFrame:
    """Silver orders clustered by customer and order date in two runs, with the loads after ``cut`` in between."""
    run = prepare(spark, "recluster-incremental")
    bronze = materialized_bronze(spark, data_dir, ORDERS, run)
    merge = SilverMerge(spark, f"{run}/silver/{ORDERS.name}", ORDERS)
    table = ClusteredTable(spark, f"{run}/silver/orders_clustered", ORDERS.key, ["customer_id", "order_date"])
    merge.run(bronze, upto=F.lit(cut).cast("timestamp"))
    cluster_silver(merge, table)
    merge.run(bronze)
    cluster_silver(merge, table)
    return table.read()


def cluster_silver(merge: SilverMerge, table: ClusteredTable) -> list[int]:
    """Cluster the rows that merges changed since the last call; returns the ranges written anew."""
    state, mark, layout = merge.state.read(), merge.mark(), table.layout()
    if layout is None:
        table.build(merge.silver_or_empty(), mark)
        return [int(n) for n in table.layout()["runs"]]
    if state is None or mark == layout["mark"]:
        return []
    changed = state if layout["mark"] is None else state.where(F.col(LOADED_COL) > F.timestamp_micros(F.lit(layout["mark"])))
    return table.update(changed, to_silver(changed, merge.spec), mark)


def recluster_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders rewritten clustered by customer, then order date; rows unchanged.

    The rewrite goes to the table's next version folder and is published only
    after it succeeded, so readers switch from the old layout to the new one.
    """
    run = prepare(spark, "recluster")
    silver = VersionedTable(spark, f"{run}/silver/orders")
    silver.replace(inputs.silver_orders(spark, data_dir))
    version, folder = silver.next_folder()
    recluster(silver.read(), ["customer_id", "order_date"], folder)
    silver.publish(version)
    return silver.read()
