"""Versioned Parquet tables with publish-after-write.

Plain Parquet has no atomic replace, and Spark refuses to overwrite a table it
is reading.  A versioned table therefore writes each new state to its own
folder ``v000001, v000002, ...`` and only then publishes it by creating an
empty marker ``_published/v000001``.  Readers take the newest published
version, so a run that stops after writing but before publishing leaves the
table as it was; rerunning writes the same version again and publishes it.
One writer at a time is assumed, as with any scheduled batch job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import storage

MARKERS = "_published"


@dataclass
class VersionedTable:
    spark: SparkSession
    root: str

    def _folder(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def published(self) -> list[int]:
        return [int(n[1:]) for n in storage.list_names(self.spark, f"{self.root}/{MARKERS}")
                if n.startswith("v")]

    def current_version(self) -> int | None:
        done = self.published()
        return max(done) if done else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The published state (or a given version); None when nothing is published."""
        v = self.current_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self._folder(v))

    def next_folder(self) -> tuple[int, str]:
        """Number and folder of the next version, for writers that lay out files themselves."""
        v = (self.current_version() or 0) + 1
        return v, self._folder(v)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write the next version without publishing it; returns its number."""
        v, _ = self.next_folder()
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._folder(v))
        return v

    def publish(self, version: int, note: str | None = None) -> None:
        """Make ``version`` the current one; ``note`` is kept in its marker."""
        marker = f"{self.root}/{MARKERS}/v{version:06d}"
        if note is None:
            storage.touch(self.spark, marker)
        else:
            storage.write_text(self.spark, marker, note)

    def note(self, version: int | None = None) -> str | None:
        """The note published with a version (the current one by default)."""
        v = self.current_version() if version is None else version
        if v is None:
            return None
        text = storage.read_text(self.spark, f"{self.root}/{MARKERS}/v{v:06d}")
        return text or None

    def replace(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write and publish a new version in full."""
        v = self.write(df, partition_by)
        self.publish(v)
        return v

    def rebuild(self, df: DataFrame) -> DataFrame:
        """Replace the table in full and return it read back."""
        self.replace(df)
        return self.read()
