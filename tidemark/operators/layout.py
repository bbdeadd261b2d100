"""Schema evolution and physical layout of Parquet tables.

Rewrites (re-clustering, compaction) always write to a new folder: Spark
will not overwrite a table it is reading, and the streaming file sink owns
its folder through its metadata log.  Readers switch to the new folder once
the write has succeeded (see :class:`tidemark.plans.versions.VersionedTable`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sync_columns(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Conform ``target`` to ``incoming``'s columns before a merge.

    Columns only ``incoming`` has are added to ``target`` as typed nulls,
    columns ``incoming`` no longer has are dropped, and columns whose type
    changed are cast to the incoming type.  The result has ``incoming``'s
    column order.
    """
    have = {f.name: f.dataType for f in target.schema.fields}
    cols = []
    for f in incoming.schema.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] != f.dataType:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return target.select(*cols)


def union_widening(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Rows of both, with columns missing on either side read as null."""
    return older.unionByName(newer, allowMissingColumns=True)


ROWS_PER_FILE = 5_000_000


def recluster(table: DataFrame, by: list[str], out: str, files: int | None = None,
              partition_by: list[str] | None = None) -> None:
    """Rewrite ``table`` to ``out`` range-partitioned and sorted by ``by``.

    Each output file then covers a narrow range of the first column, so a
    filter on it prunes most files by their min/max statistics.  Range
    partitioning samples the key distribution, so a hot value gets a range of
    its own and may span several files rather than one oversized task.  The number
    of files follows the size of the table, unless it is given.
    """
    n = files or max(1, -(-table.count() // ROWS_PER_FILE))
    laid = table.repartitionByRange(n, *[F.col(c) for c in by]).sortWithinPartitions(*by)
    writer = laid.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out)


def compact(table: DataFrame, out: str, rows_per_file: int,
            partition_by: list[str] | None = None) -> None:
    """Rewrite many small files as few, at most ``rows_per_file`` rows each.

    Every row gets its exact position within its partition value, and positions
    are cut into files of ``rows_per_file``, so each output folder gets the
    fewest files the limit allows.  Positions are counted in groups of about one
    file, told by a hash of the row, from where the groups before end; a very
    large partition value is thus numbered and written by many tasks.
    ``maxRecordsPerFile`` enforces the limit within a task.
    """
    parts = partition_by or []
    if parts:
        # The partition values are joined through their hash, which is never
        # null, so the null partition is sized and numbered like any other.
        keyed = table.withColumns({"__part": F.xxhash64(*parts), "__row": F.xxhash64(*table.columns)})
        sizes = keyed.groupBy("__part").agg(F.ceil(F.count("*") / rows_per_file).alias("__groups"))
        grouped = keyed.join(sizes, "__part").withColumn("__group", F.pmod("__row", "__groups")).drop("__groups")
        before = Window.partitionBy("__part").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
        starts = (grouped.groupBy("__part", "__group").agg(F.count("*").alias("__rows"))
                  .select("__part", "__group", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start")))
        inside = F.row_number().over(Window.partitionBy("__part", "__group").orderBy("__row")) - 1
        laid = (grouped.withColumn("__inside", inside).join(starts, ["__part", "__group"])
                .withColumn("__file", F.floor((F.col("__start") + F.col("__inside")) / rows_per_file))
                .repartition("__part", "__file"))
    else:
        total = table.count()
        laid = table.repartition(max(1, -(-total // rows_per_file)))
    writer = laid.select(*table.columns).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(out)
