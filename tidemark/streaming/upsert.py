"""Keeping Silver current from the Bronze log read as a stream.

Each micro-batch is merged by key into the apply-mode state (delete markers kept),
of which it writes only the parts that hold its keys.  The new parts are published
before the batch commits.  If the query stops after publishing but before committing,
the restart replays the batch; merging changes that are already applied changes
nothing, so the result is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.state import silver_from_state
from tidemark.plans.merge import SilverMerge
from tidemark.plans.parts import PartedTable
from tidemark.spec import TableSpec


def upsert_stream(spark: SparkSession, bronze_stream: DataFrame, spec: TableSpec,
                  state_root: str, checkpoint: str) -> PartedTable:
    """Merge every available micro-batch of Bronze into the state, then stop."""
    merge = SilverMerge(spark, state_root, spec)
    query = (bronze_stream.writeStream.foreachBatch(lambda batch, _: merge.merge(batch) and None)
                          .option("checkpointLocation", checkpoint)
                          .trigger(availableNow=True).start())
    query.awaitTermination()
    return merge.state


def silver_of(table: PartedTable, spec: TableSpec) -> DataFrame:
    """Silver from the published state; empty (with Silver's columns) before any batch."""
    state = table.read()
    if state is None:
        return table.spark.createDataFrame([], spec.silver_ddl)
    return silver_from_state(state, spec)
