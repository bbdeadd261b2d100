"""How far the change capture lags behind its source, watched as a stream.

Record positions are the state of the stream: each counts once, however often it
is delivered.  There is no watermark, so late records always count; the state holds
one small entry for each record, and a long-running job should keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).

Each micro-batch writes its own counts per topic and hour to a folder named by the
batch.  A batch that is repeated after a stop replaces its folder, so a restart
counts nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import parse_record, utf8_text
from tidemark.operators.changes import MESSAGE_OFFSET, MESSAGE_PARTITION, MESSAGE_TS, MESSAGE_VALUE
from tidemark.spec import TableSpec

TOPIC = "kafka_topic"
COUNTS = "kafka_topic string, arrival_hour timestamp, records bigint, changes bigint, max_delay_ms bigint, late_changes bigint"


def record_delays(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Position, hour of arrival and delay of each record; the delay is null unless
    the record reaches Bronze with a change time."""
    record = parse_record(utf8_text(F.col(MESSAGE_VALUE)), f"`{spec.key}` bigint, `__ts_ms` bigint")
    changed = F.when(record[spec.key].isNotNull(), record["__ts_ms"])
    return messages.select(
        TOPIC, MESSAGE_PARTITION, MESSAGE_OFFSET, F.date_trunc("hour", MESSAGE_TS).alias("arrival_hour"),
        changed.isNotNull().alias("changed"), F.try_subtract(F.unix_millis(MESSAGE_TS), changed).alias("delay"))


def count_delays(spark: SparkSession, topics: list[tuple[DataFrame, TableSpec]], folder: str, checkpoint: str,
                 late_ms: int) -> DataFrame:
    """Read every topic stream to its end; one row per topic and hour with a record.

    ``late_changes`` counts changes that took more than ``late_ms``.  Running it again
    on the same folders adds what arrived since.
    """
    delays = reduce(DataFrame.unionByName, (record_delays(stream, spec) for stream, spec in topics))

    def write(batch: DataFrame, number: int) -> None:
        (batch.groupBy(TOPIC, "arrival_hour").agg(
            F.count(F.lit(1)).alias("records"), F.count_if("changed").alias("changes"), F.max("delay").alias("max_delay_ms"),
            F.count_if(F.col("delay") > late_ms).alias("late_changes"))
         .write.mode("overwrite").parquet(f"{folder}/batch={number}"))

    query = (delays.dropDuplicates([TOPIC, MESSAGE_PARTITION, MESSAGE_OFFSET]).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.schema(COUNTS).parquet(folder).groupBy(TOPIC, "arrival_hour")
            .agg(*(F.sum(c).alias(c) for c in ("records", "changes")), F.max("max_delay_ms").alias("max_delay_ms"),
                 F.sum("late_changes").alias("late_changes")))
