"""Small file-system operations on the cluster's shared storage.

Publishing a new table version is the creation of an empty marker file, and
the current version is the newest marker.  These calls go through Hadoop's
FileSystem API of the running session, so they work for any storage the
cluster can reach (HDFS, object stores, local disk in tests).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, replacing one that exists."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder and all in it; callers pass only folders they made themselves."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small text file; None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def count_files(spark: SparkSession, folder: str, suffix: str = ".parquet") -> dict[str, int]:
    """Data files per sub-folder (``""`` for the top level), recursively."""
    fs, p = _fs(spark, folder)
    out: dict[str, int] = {}
    if not fs.exists(p):
        return out
    it = fs.listFiles(p, True)
    root = str(fs.makeQualified(p).toString()).rstrip("/")
    while it.hasNext():
        f = it.next()
        name = str(f.getPath().toString())
        if not name.endswith(suffix) or "/_" in name[len(root):]:
            continue
        rel = name[len(root) + 1:]
        sub = rel.rsplit("/", 1)[0] if "/" in rel else ""
        out[sub] = out.get(sub, 0) + 1
    return out
