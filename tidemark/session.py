"""Session settings and scratch locations shared by every job.

Jobs take an existing ``SparkSession``.  They pin the SQL time zone to UTC
(day boundaries and ISO-8601 parsing depend on it) and keep every table they
write under one run folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so executors on any node can read them back.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from tidemark.sources.storage import remove_folder

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders named by this process, the only ones that ``discard`` deletes.
_own_folders: set[str] = set()

# Settings suggested for large clusters.  The jobs do not force them: the
# session owner sizes the cluster.  Adaptive execution coalesces the many
# initial shuffle partitions to the advisory size, splits skewed join
# partitions (a house account's orders) and broadcasts only join sides
# measured small at run time.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def use_utc(spark: SparkSession) -> None:
    """Evaluate timestamps and dates in UTC for the rest of the session.

    Also keeps each ``from_json`` whole: the optimizer would otherwise split
    one parse into a separate parse per extracted field, which re-reads every
    change record several times.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.optimizer.enableJsonExpressionOptimization", "false")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent in a local session (as in tests) a fresh
    folder is created and registered as the session's checkpoint folder, so
    that ``DataFrame.checkpoint()`` and the jobs' tables agree on one place.
    On a cluster the setting is required: a folder on one machine's disk is
    not visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared root."""
    folder = f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"
    _own_folders.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete an intermediate table of this run that nothing reads any more."""
    if folder not in _own_folders:
        raise ValueError(f"{folder} was not made by this run")
    remove_folder(spark, folder)
    _own_folders.remove(folder)


def materialize(spark: SparkSession, df, folder: str):
    """Write ``df`` to ``folder`` as Parquet and return it read back.

    Used where several consumers share one expensive input (for example the
    eleven checks over Silver): they then scan files instead of each
    recomputing the input, and the plan's lineage ends at the files.  The
    shuffle files of the write are deleted at its end, as nothing reads them
    again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("overwrite").parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(folder)


def prepare(spark: SparkSession, label: str) -> str:
    """Pin UTC and return a fresh run folder for a job called ``label``."""
    use_utc(spark)
    return new_run_dir(spark, label)
