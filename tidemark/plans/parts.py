"""Tables divided into parts, of which a run writes only those it changes.

Each run writes the parts it changed to a folder of its own.  It ends by publishing
the list of folders that make up the table now, so readers never see half of a run, and
a run that stops early changes nothing.  Folders that are no longer listed stay until
the storage's own retention removes them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.versions import VersionedTable
from tidemark.sources import storage

PART = "__part"
RUN = "__run"


@dataclass
class PartedTable:
    """Rows carry the number of their part in the column ``PART`` when written."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.versions = VersionedTable(self.spark, self.root)

    def layout(self) -> dict | None:
        """What is published: the ``runs`` that wrote each part, the ``schema`` and a ``mark``."""
        note = self.versions.note()
        return json.loads(note) if note else None

    def parts(self, numbers: list[int] | None = None) -> DataFrame | None:
        """Rows of some parts, or of all, with the number of their part; None before the first run."""
        layout = self.layout()
        if layout is None:
            return None
        schema, runs = f"{layout['schema']}, {PART} bigint", layout["runs"]
        wanted = runs if numbers is None else [str(n) for n in numbers if str(n) in runs]
        paths = [f"{self.root}/{RUN}={runs[n]}/{PART}={n}" for n in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths).drop(RUN)

    def read(self) -> DataFrame | None:
        """The table as published; None before the first run."""
        found = self.parts()
        return None if found is None else found.drop(PART)

    def write(self, rows: DataFrame) -> tuple[int, dict[str, int]]:
        """Write whole parts without publishing them: the number of the run, and its parts."""
        run, _ = self.versions.next_folder()
        folder = f"{self.root}/{RUN}={run}"
        rows.write.mode("overwrite").partitionBy(PART).parquet(folder)
        names = storage.list_names(self.spark, folder)
        return run, {n.split("=")[1]: run for n in names if n.startswith(f"{PART}=")}

    def publish(self, run: int, written: dict[str, int], replaced: list[int] | None, rows: DataFrame, mark) -> None:
        """Make the written parts take the place of ``replaced`` ones (of all, when None)."""
        layout = self.layout()
        gone = {str(n) for n in replaced or []}
        kept = {} if replaced is None or layout is None else {n: r for n, r in layout["runs"].items() if n not in gone}
        schema = ", ".join(f"`{n}` {kind}" for n, kind in rows.dtypes if n != PART)
        self.versions.publish(run, json.dumps({"runs": kept | written, "schema": schema, "mark": mark}))
