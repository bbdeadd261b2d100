"""Scheduled incremental merges of Bronze into Silver.

:class:`SilverMerge` keeps the apply-mode state of one table in parts of neighbouring
keys.  Each run selects the Bronze rows loaded after the state's high-water mark
(everything when the state is missing or empty), merges them into the parts that hold
their keys, writes these parts and publishes them.  The
mark is taken over the whole state, delete markers included, so a run whose
load held only deletes still advances it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.layout import sync_columns
from tidemark.operators.state import (
    merge_apply, merge_upsert_only, silver_from_state, state_columns,
)
from tidemark.plans.parts import PART, PartedTable
from tidemark.plans.versions import VersionedTable
from tidemark.spec import LOADED_COL, TableSpec


# Neighbouring keys share a part: recent rows, which change most, lie close together.
KEYS_PER_PART = 10_000_000


@dataclass
class RunResult:
    version: int | None
    keys_in: int
    published: bool


class SilverMerge:
    """Apply-mode incremental merge of one table's Bronze log into its Silver state."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, keys_per_part: int = KEYS_PER_PART):
        self.spark = spark
        self.spec = spec
        self.state = PartedTable(spark, f"{root}/state")
        self.keys_per_part = keys_per_part

    def mark(self) -> int | None:
        """Greatest load time merged so far, delete markers included, in microseconds
        since the epoch; None when there is no state.

        Each run publishes the mark with its state, so reading it costs no scan.
        """
        layout = self.state.layout()
        return None if layout is None else layout["mark"]

    def pending(self, bronze: DataFrame, upto=None) -> DataFrame:
        """Bronze rows a run would merge: loaded after the mark, up to ``upto``."""
        mark = self.mark()
        rows = (bronze if mark is None
                else bronze.where(F.col(LOADED_COL) > F.timestamp_micros(F.lit(mark))))
        if upto is not None:
            rows = rows.where(F.col(LOADED_COL) <= F.lit(upto))
        return rows

    def merge(self, changes: DataFrame, publish: bool = True,
              spec: TableSpec | None = None) -> RunResult:
        """Merge the given Bronze rows into the published state.

        Only parts of the state that hold keys of the given rows are read and
        written.  Incoming columns the state lacks are added to it as null first,
        and state columns the incoming rows no longer carry are dropped; such a
        change writes all parts.  With ``publish=False`` the new parts are written
        but stay invisible, as when a run stops before its last step.  ``spec``
        describes the incoming rows when they predate a schema change of the table.
        """
        spec = spec or self.spec
        incoming = changes.select(*state_columns(spec))
        part = F.coalesce(F.floor(F.col(spec.key) / self.keys_per_part), F.lit(0)).cast("long")
        found = incoming.groupBy(part.alias(PART)).agg(
            F.count_distinct(spec.key).alias("keys"), F.max(F.unix_micros(LOADED_COL)).alias("newest")).collect()
        n = sum(r["keys"] for r in found)
        if n == 0:
            return RunResult(None, 0, False)
        touched = [r[PART] for r in found]
        current = self.state.parts(touched)
        if current is not None and current.drop(PART).dtypes != incoming.dtypes:
            touched, current = None, self.state.parts()
        if current is not None:
            current = sync_columns(current.drop(PART), incoming)
        merged = merge_apply(current, incoming, spec).withColumn(PART, part)
        run, written = self.state.write(merged)
        if publish:
            marks = [m for m in (self.mark(), *(r["newest"] for r in found)) if m is not None]
            self.state.publish(run, written, touched, merged, max(marks, default=None))
        return RunResult(run, n, publish)

    def run(self, bronze: DataFrame, upto=None, publish: bool = True) -> RunResult:
        """One scheduled run: merge everything loaded since the mark (up to ``upto``)."""
        return self.merge(self.pending(bronze, upto), publish)

    def silver(self) -> DataFrame | None:
        st = self.state.read()
        return None if st is None else silver_from_state(st, self.spec)

    def silver_or_empty(self) -> DataFrame:
        """Silver, or an empty table with Silver's columns before the first merge."""
        current = self.silver()
        if current is None:
            return self.spark.createDataFrame([], self.spec.silver_ddl)
        return current


class UpsertOnlyMerge:
    """Upsert-only incremental merge: each run ranks its own load and replaces rows."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spec = spec
        self.table = VersionedTable(spark, f"{root}/target")

    def merge(self, changes: DataFrame, loaded_at) -> int:
        merged = merge_upsert_only(self.table.read(), changes, self.spec, F.lit(loaded_at))
        return self.table.replace(merged)

    def read(self) -> DataFrame | None:
        return self.table.read()


def load_times(bronze: DataFrame) -> list:
    """Distinct load times of a Bronze log, oldest first (one per scheduled run)."""
    return [r[0] for r in bronze.select(LOADED_COL).distinct().orderBy(LOADED_COL).collect()]
