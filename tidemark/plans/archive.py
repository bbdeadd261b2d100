"""An append-only log whose superseded events move to an archive.

Silver as of a time ``ts`` or later needs, of the rows loaded by ``ts``, only the
winner of each key.  Deletes are winners too: without them a late event could
revive the key.  All other rows of that time go to the archive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.state import winner_order
from tidemark.plans.versions import VersionedTable
from tidemark.session import materialize, new_run_dir
from tidemark.spec import LOADED_COL


def split_log(log: DataFrame, key: str, ts: str) -> DataFrame:
    """``log`` with ``superseded``: whether no Silver state as of ``ts`` or later needs the row.

    Of rows that are repeated in full, one stays at most.  Only rows loaded by ``ts`` are shuffled.
    """
    old = F.col(LOADED_COL) <= F.lit(ts).cast("timestamp")
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*winner_order()))
    return (log.where(old).withColumn("superseded", rank > 1)
            .unionByName(log.where(~old | old.isNull()).withColumn("superseded", F.lit(False))))


@dataclass
class ArchivedLog:
    """The active log in versions, and beside it one archive folder for each version that lost rows.

    The archive is written before the shorter log is published.  A run that stops in
    between leaves the log as it was, and the next one writes the same folder again.
    """

    spark: SparkSession
    root: str
    key: str

    @property
    def active(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/active")

    def archive_folders(self) -> list[str]:
        current = self.active.current_version() or 0
        archive = VersionedTable(self.spark, f"{self.root}/archive")
        return [f"{self.root}/archive/v{v:06d}" for v in archive.published() if v <= current]

    def read_archive(self) -> DataFrame | None:
        folders = self.archive_folders()
        return self.spark.read.parquet(*folders) if folders else None

    def move_superseded(self, ts: str) -> int:
        """Move what is superseded as of ``ts``; returns the number of rows moved."""
        log = self.active.read()
        split = materialize(self.spark, split_log(log, self.key, ts), new_run_dir(self.spark, "split-log"))
        moved = split.where("superseded").drop("superseded")
        count = moved.count()
        if count:
            version, _ = self.active.next_folder()
            moved.write.mode("overwrite").parquet(f"{self.root}/archive/v{version:06d}")
            VersionedTable(self.spark, f"{self.root}/archive").publish(version)
            self.active.replace(split.where("not superseded").drop("superseded"))
        return count
