"""Histories of slowly changing rows, and joins that look a row up as it was at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.state import is_live, latest_per_key
from tidemark.spec import OFFSET_COL, OP_COL, PARTITION_COL, TS_COL


def _differ(columns: list[str], before) -> Column:
    return reduce(Column.__or__, (~F.col(c).eqNullSafe(before(c)) for c in columns))


def row_periods(log: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per key and longest period in which the key exists and ``values`` stay equal.

    Events are taken in the order of their change time, whatever the order they
    arrived in; a missing time comes first, and of equal times the last position
    counts.  ``valid_from_ms`` is inclusive, ``valid_to_ms`` exclusive and null while
    the period lasts; ``version`` counts a key's periods from 1.

    All windows divide and sort the events alike, so the log is shuffled once for
    equal times and once for the periods.
    """
    last_position = [F.col(OFFSET_COL).desc_nulls_last(), F.col(PARTITION_COL).desc_nulls_last()]
    events = latest_per_key(log, [key, TS_COL], last_position)
    in_time = Window.partitionBy(key).orderBy(F.col(TS_COL).asc_nulls_first())
    before = lambda c: F.lag(c).over(in_time)
    lives = events.select(key, TS_COL, *values, is_live(F.col(OP_COL)).alias("__live"))
    turns = (lives.withColumn("__lived", F.coalesce(before("__live"), F.lit(False)))
             .withColumn("__changed", _differ(values, before))
             .where((F.col("__live") != F.col("__lived")) | (F.col("__live") & F.col("__changed"))))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (turns.withColumns({"version": F.count_if("__live").over(so_far).cast("int"),
                               "valid_to_ms": F.lead(TS_COL).over(in_time)})
            .where("__live").select(key, "version", *values, F.col(TS_COL).alias("valid_from_ms"), "valid_to_ms"))


def join_as_of(rows: DataFrame, periods: DataFrame, key: str, at: str, take: dict[str, str]) -> DataFrame:
    """``rows`` with columns of the period of their ``key`` that holds the instant ``at``.

    ``take`` maps columns of ``periods`` to new names, null where no period fits.
    The join is on the key, with the period as a further condition, so that adaptive
    execution can split the rows of one very frequent key.
    """
    held = periods.select(F.col(key).alias("__key"), F.col("valid_from_ms").alias("__from"), F.col("valid_to_ms").alias("__to"),
                          *(F.col(old).alias(new) for old, new in take.items()))
    # Bounds are whole milliseconds, so a fraction of one never decides.
    ms = F.unix_millis(at)
    fits = ((F.col(key) == F.col("__key")) & ms.isNotNull() & (F.col("__from").isNull() | (F.col("__from") <= ms))
            & (F.col("__to").isNull() | (ms < F.col("__to"))))
    return rows.join(held, fits, "left").drop("__key", "__from", "__to")
