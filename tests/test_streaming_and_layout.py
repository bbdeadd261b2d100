from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from helpers import messages, rows_of
from tidemark.operators.layout import compact, recluster, sync_columns
from tidemark.plans import inputs
from tidemark.sources.storage import count_files
from tidemark.sources.tables import key_range_predicates, read_in_key_ranges
from tidemark.sources.topics import read_message_stream
from tidemark.spec import ORDERS
from tidemark.streaming.ingest import ingest_available, read_bronze
from tidemark.streaming.upsert import silver_of, upsert_stream

BRONZE_COLS = [c for c in ORDERS.bronze_columns if c != "_ingested_at"]
SILVER_COLS = [c for c in ORDERS.silver_columns if c != "_ingested_at"]


def test_ingest_restarts_append_exactly_once(spark, tmp_path, tiny):
    landing, bronze, ck = str(tmp_path / "landing"), str(tmp_path / "bronze"), str(tmp_path / "ck")
    msgs = inputs.messages(spark, tiny, ORDERS)
    early = F.col("kafka_ts") < F.lit("2024-04-01").cast("timestamp")
    msgs.where(early).write.parquet(landing)
    first = ingest_available(spark, read_message_stream(spark, landing), ORDERS, bronze, ck)
    again = ingest_available(spark, read_message_stream(spark, landing), ORDERS, bronze, ck)
    msgs.where(~early).write.mode("append").parquet(landing)
    later = ingest_available(spark, read_message_stream(spark, landing), ORDERS, bronze, ck)
    idle = ingest_available(spark, read_message_stream(spark, landing), ORDERS, bronze, ck)
    assert first.rows > 0 and later.rows > 0 and again.rows == 0 and idle.rows == 0
    written = read_bronze(spark, bronze, ORDERS)
    assert rows_of(written, BRONZE_COLS) == rows_of(inputs.replayed_bronze(spark, tiny, ORDERS), BRONZE_COLS)
    loads = written.groupBy(F.col("_ingested_at") > F.lit("2024-04-01").cast("timestamp")).count().count()
    assert written.select("_ingested_at").distinct().count() == 2 and loads >= 1


def test_message_stream_reads_a_folder_named_like_a_file(spark, tmp_path, tiny):
    folder, msgs = str(tmp_path / "order_messages.parquet"), inputs.messages(spark, tiny, ORDERS)
    msgs.repartition(3).write.parquet(folder)
    result = ingest_available(spark, read_message_stream(spark, folder), ORDERS, str(tmp_path / "bronze"), str(tmp_path / "ck"))
    assert result.rows == msgs.count()


def test_streaming_upsert_equals_rebuild(spark, tmp_path, tiny):
    bronze = str(tmp_path / "bronze")
    inputs.replayed_bronze(spark, tiny, ORDERS).repartition(6).write.parquet(bronze)
    stream = spark.readStream.schema(ORDERS.bronze_ddl).option("maxFilesPerTrigger", "2").parquet(bronze)
    table = upsert_stream(spark, stream, ORDERS, str(tmp_path / "silver"), str(tmp_path / "ck"))
    assert len(table.versions.published()) >= 3
    assert rows_of(silver_of(table, ORDERS), ORDERS.silver_columns) == \
        rows_of(inputs.silver_orders(spark, tiny), ORDERS.silver_columns)


def test_rewrites_keep_rows(spark, tmp_path, tiny):
    bronze = inputs.replayed_bronze(spark, tiny, ORDERS)
    bronze.repartition(16).write.partitionBy("order_date_day").parquet(str(tmp_path / "small"))
    small = read_bronze(spark, str(tmp_path / "small"), ORDERS)
    compact(small, str(tmp_path / "compact"), 1_000_000, ["order_date_day"])
    compacted = read_bronze(spark, str(tmp_path / "compact"), ORDERS)
    assert Counter(map(tuple, compacted.collect())) == Counter(map(tuple, small.collect()))
    assert max(count_files(spark, str(tmp_path / "compact")).values()) == 1
    compact(small, str(tmp_path / "compact2"), 3, ["order_date_day"])
    per_day = compacted.groupBy("order_date_day").count().collect()
    files = count_files(spark, str(tmp_path / "compact2"))
    for r in per_day:
        folder = f"order_date_day={r.order_date_day}" if r.order_date_day else "order_date_day=__HIVE_DEFAULT_PARTITION__"
        assert files[folder] <= -(-r["count"] // 3) + 1
    silver = inputs.silver_orders(spark, tiny)
    recluster(silver, ["customer_id", "order_date"], str(tmp_path / "clustered"), files=4)
    back = spark.read.parquet(str(tmp_path / "clustered"))
    assert Counter(map(tuple, back.select(*silver.columns).collect())) == Counter(map(tuple, silver.collect()))


def test_compaction_makes_the_fewest_files(spark, tmp_path):
    """A large, a null and a tiny partition value, with every shuffle partition written by a task of its own."""
    rows = spark.range(2_050).selectExpr("id", "CASE WHEN id < 2000 THEN 'big' WHEN id < 2040 THEN NULL ELSE 'tiny' END AS day")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        compact(rows, str(tmp_path / "out"), 100, ["day"])
    finally:
        spark.conf.unset(setting)
    files = count_files(spark, str(tmp_path / "out"))
    assert files == {"day=big": 20, "day=__HIVE_DEFAULT_PARTITION__": 1, "day=tiny": 1}
    back = spark.read.parquet(str(tmp_path / "out")).select("id", "day")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, rows.collect()))


def test_sync_columns(spark):
    target = spark.createDataFrame([(1, "a", 5)], "id bigint, old string, n int")
    incoming = spark.createDataFrame([(2, 7, "x")], "id bigint, n bigint, extra string")
    out = sync_columns(target, incoming)
    assert out.columns == ["id", "n", "extra"]
    assert out.schema["n"].dataType.simpleString() == "bigint"
    assert out.collect()[0].extra is None


def test_key_ranges_cover_every_row(spark):
    df = spark.createDataFrame([(i,) for i in [None, -5, 0, 1, 7, 99, 100, 1000]], "k bigint")
    preds = key_range_predicates("k", 0, 100, 4)
    assert len(preds) == 4
    for n in (1, 3, 8):
        got = read_in_key_ranges(df, "k", n, bounds=(0, 99))
        assert Counter(r.k for r in got.collect()) == Counter(r.k for r in df.collect())


def test_layer_reads_and_projections(spark, tmp_path, tiny):
    from tidemark.operators.changes import staging_view
    from tidemark.operators.layout import union_widening
    from tidemark.sources.tables import layer_location, read_table
    bronze = inputs.replayed_bronze(spark, tiny, ORDERS)
    assert "order_date_day" not in staging_view(bronze, ORDERS).columns
    bronze.write.parquet(layer_location(str(tmp_path), "bronze", "orders"))
    assert read_table(spark, "bronze", "orders", str(tmp_path)).count() == bronze.count()
    old = spark.createDataFrame([(1, "a")], "id bigint, v string")
    new = spark.createDataFrame([(2, "b", 3)], "id bigint, v string, extra int")
    rows = {r.id: r.extra for r in union_widening(old, new).collect()}
    assert rows == {1: None, 2: 3}


def test_streaming_upsert_resumes_on_its_checkpoint(spark, tmp_path, tiny):
    bronze = str(tmp_path / "bronze")
    log = inputs.replayed_bronze(spark, tiny, ORDERS)
    early = F.col("_ingested_at") < F.lit("2024-04-01").cast("timestamp")
    log.where(early).write.parquet(bronze)

    def run():
        stream = spark.readStream.schema(ORDERS.bronze_ddl).parquet(bronze)
        return upsert_stream(spark, stream, ORDERS, str(tmp_path / "silver"), str(tmp_path / "ck"))

    first = run()
    assert rows_of(silver_of(first, ORDERS), ORDERS.silver_columns) == \
        rows_of(build_silver_of(log.where(early)), ORDERS.silver_columns)
    versions = len(first.versions.published())
    assert len(run().versions.published()) == versions          # nothing new: no batch, no version
    log.where(~early).write.mode("append").parquet(bronze)
    table = run()
    assert len(table.versions.published()) == versions + 1
    assert rows_of(silver_of(table, ORDERS), ORDERS.silver_columns) == \
        rows_of(inputs.silver_orders(spark, tiny), ORDERS.silver_columns)


def build_silver_of(bronze):
    from tidemark.operators.state import build_silver
    return build_silver(bronze, ORDERS)


def test_stream_ingest_of_odd_topics_equals_batch_decoding(spark, tmp_path, odd):
    from tidemark.spec import CUSTOMERS
    for spec, table in ((ORDERS, "order_messages"), (CUSTOMERS, "customer_messages")):
        bronze = str(tmp_path / spec.name)
        stream = read_message_stream(spark, inputs.table_path(odd, table))
        ingest_available(spark, stream, spec, bronze, str(tmp_path / f"ck_{spec.name}"))
        cols = [c for c in spec.bronze_columns if c != "_ingested_at"]
        assert rows_of(read_bronze(spark, bronze, spec), cols) == \
            rows_of(inputs.replayed_bronze(spark, odd, spec), cols)


def test_add_column_rewrites_no_file(spark, tmp_path, tiny):
    import uuid
    from tidemark.sources.tables import add_column, ensure_table
    bronze = str(tmp_path / "bronze")
    ingest_available(spark, read_message_stream(spark, inputs.table_path(tiny, "order_messages")),
                     ORDERS, bronze, str(tmp_path / "ck"))
    name = f"bronze_{uuid.uuid4().hex[:8]}"
    ensure_table(spark, name, ORDERS.bronze_ddl, bronze, ORDERS.partition_by)
    before = sorted((p.name, p.stat().st_mtime_ns) for p in (tmp_path / "bronze").rglob("*.parquet"))
    assert add_column(spark, name, "discount", "decimal(5,2)") is True
    assert add_column(spark, name, "discount", "decimal(5,2)") is False
    after = sorted((p.name, p.stat().st_mtime_ns) for p in (tmp_path / "bronze").rglob("*.parquet"))
    assert before == after
    assert spark.table(name).where("discount IS NOT NULL").count() == 0


def test_recluster_layout(spark, tmp_path, tiny):
    import pyarrow.parquet as pq
    silver = inputs.silver_orders(spark, tiny)
    recluster(silver, ["customer_id", "order_date"], str(tmp_path / "c"), files=4)
    ranges = []
    for f in sorted((tmp_path / "c").glob("part-*.parquet")):
        t = pq.read_table(f).to_pylist()
        keys = [(r["customer_id"] is not None, r["customer_id"] or 0, r["order_date"] is not None,
                 r["order_date"] or 0) for r in t]
        assert keys == sorted(keys)
        ids = [r["customer_id"] for r in t if r["customer_id"] is not None]
        if ids:
            ranges.append((min(ids), max(ids)))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_ingest_carries_on_after_input_has_expired(spark, tmp_path):
    """A file is planned for a batch, which fails; then the file is deleted before any run has read it."""
    landing, bronze, checkpoint = (str(tmp_path / name) for name in ("landing", "bronze", "checkpoint"))

    def deliver(*ids):
        messages(spark, [{"order_id": i, "order_date": "2024-01-15T12:00:00Z", "__op": "c", "__ts_ms": i} for i in ids]
                 ).coalesce(1).write.mode("append").parquet(landing)

    def ingest():
        stream = read_message_stream(spark, landing, max_files_per_trigger=1, ignore_missing=True)
        ingest_available(spark, stream, ORDERS, bronze, checkpoint)
        return sorted(r.order_id for r in read_bronze(spark, bronze, ORDERS).collect())

    deliver(1, 2)
    assert ingest() == [1, 2]
    # Made-up damage: the next file cannot be read, so its batch is planned but never done.
    lost = tmp_path / "landing" / "part-lost.parquet"
    lost.write_bytes(b"PAR1 not a table PAR1")
    with pytest.raises(StreamingQueryException):
        ingest()
    lost.unlink()
    deliver(5, 6)
    assert ingest() == [1, 2, 5, 6]
    assert ingest() == [1, 2, 5, 6]
