"""Repairing a table's state from a snapshot of its source.

When change records were lost, a snapshot tells what the state should be.  The
repair is written as change records, so that the log alone still gives the
repaired state, and a second repair from the same snapshot finds nothing to do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.typing import to_day
from tidemark.operators.state import DELETE_OP, is_live
from tidemark.spec import DELETED_COL, LOADED_COL, OFFSET_COL, OP_COL, PARTITION_COL, TS_COL, TableSpec

# Repairs have no place in a topic; theirs comes after every other record of the same time.
REPAIR_PARTITION = -1
REPAIR_OFFSET = (1 << 63) - 1


def snapshot_repairs(winners: DataFrame, snapshot: DataFrame, spec: TableSpec, snapshot_ms: int,
                     loaded_at: Column | None = None) -> DataFrame:
    """Bronze rows that bring the state of ``winners`` to that of ``snapshot``.

    ``winners`` has the latest change of each key, deletes included.  Keys that
    changed after ``snapshot_ms`` are left alone.  Keys that the snapshot lacks are
    deleted, and those with other values are read anew.
    """
    values = [name for name in spec.payload_names if name != spec.key]
    had = winners.select(F.col(spec.key), F.coalesce(F.col(TS_COL) > snapshot_ms, F.lit(False)).alias("__newer"),
                         is_live(F.col(OP_COL)).alias("__live"), F.struct(*values).alias("__had"))
    has = snapshot.select(F.col(spec.key), F.struct(
        *(F.col(f.name).cast(f.stored_type).alias(f.name) for f in spec.payload if f.name != spec.key)).alias("__has"))
    both = had.join(has, spec.key, "full")
    present, live = F.col("__has").isNotNull(), F.coalesce("__live", F.lit(False))
    same = reduce(Column.__and__, (F.col("__had")[v].eqNullSafe(F.col("__has")[v]) for v in values))
    wrong = F.when(present, ~(live & same)).otherwise(live)
    made = {v: F.when(present, F.col("__has")[v]).otherwise(F.col("__had")[v]) for v in values}
    made |= {spec.key: F.col(spec.key), DELETED_COL: ~present, OP_COL: F.when(present, "r").otherwise(DELETE_OP),
             TS_COL: F.lit(snapshot_ms).cast("bigint"), PARTITION_COL: F.lit(REPAIR_PARTITION),
             OFFSET_COL: F.lit(REPAIR_OFFSET).cast("bigint"), LOADED_COL: F.current_timestamp() if loaded_at is None else loaded_at}
    if spec.day_col:
        made[spec.day_col] = to_day(made[spec.day_of])
    return (both.where(~F.coalesce("__newer", F.lit(False)) & wrong)
            .select(*(made[c].alias(c) for c in spec.bronze_columns)))
