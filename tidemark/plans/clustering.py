"""A table kept in clustered files, of which a run rewrites only those that changed.

The first run sorts all rows by the clustering columns and cuts them into ranges, the
parts of the table.  A later run gets the keys that changed since, finds the ranges that
hold their old rows or take their new ones, and writes these ranges anew; the files of
all others stay.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.parts import PART, PartedTable

ROWS_PER_RANGE = 1_000_000


@dataclass
class ClusteredTable(PartedTable):
    """``key`` is unique in the table; ``by`` are the clustering columns, nulls first."""

    key: str
    by: list[str]
    rows_per_range: int = ROWS_PER_RANGE

    def build(self, table: DataFrame, mark=None) -> None:
        """Cluster the whole table."""
        ranges = max(1, -(-table.count() // self.rows_per_range))
        laid = (table.repartitionByRange(ranges, *self.by).withColumn(PART, F.spark_partition_id().cast("long"))
                .sortWithinPartitions(*self.by))
        run, written = self.write(laid)
        self.publish(run, written, None, laid, mark)

    def update(self, changed: DataFrame, current: DataFrame, mark=None) -> list[int]:
        """Bring the table up to date; returns the ranges written anew.

        ``changed`` has the keys whose rows may have changed, and ``current`` the
        rows that these keys have now, none for a deleted one.
        """
        table, place = self.parts(), F.struct(*self.by)
        # Where each range begins, in order; one short row, which every task gets.
        begin = table.groupBy(PART).agg(F.min(place).alias("start")).agg(
            F.sort_array(F.collect_list(F.struct("start", PART))).alias("__ranges"))
        # A row belongs to the last range that begins at or before it, or else to the first.
        reached = F.filter("__ranges", lambda r: r["start"] <= place)
        new = current.join(F.broadcast(begin)).withColumn(PART, F.coalesce(
            F.get(reached, F.size(reached) - 1)[PART], F.get("__ranges", F.lit(0))[PART], F.lit(0))).select(*table.columns)
        keys = changed.select(self.key)
        old = table.select(self.key, PART).join(keys, self.key, "left_semi")
        touched = sorted(r[0] for r in old.select(PART).union(new.select(PART)).distinct().collect())
        if touched:
            rows = (self.parts(touched).join(keys, self.key, "left_anti").unionByName(new)
                    .repartition(len(touched), PART).sortWithinPartitions(PART, *self.by))
            run, written = self.write(rows)
            self.publish(run, written, touched, rows, mark)
        return touched
