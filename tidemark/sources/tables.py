"""Tables: creating, reading in key ranges, seeding and exporting.

Layer tables are Parquet folders.  Catalog entries are optional and point at
those folders, so a table can be used by name (``spark.table``) or by path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def layer_location(root: str, layer: str, name: str) -> str:
    """Folder of table ``name`` in ``layer`` (``bronze``, ``silver``, ``gold``) under ``root``."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_table(spark: SparkSession, layer: str, name: str, root: str | None = None) -> DataFrame:
    """Scan a layer table: the catalog table ``layer.name`` when it is registered,
    else the Parquet folder under ``root``.  The layer name is used as given."""
    qualified = f"{layer}.{name}"
    if spark.catalog.tableExists(qualified):
        return spark.table(qualified)
    if root is None:
        raise ValueError(f"{qualified} is not in the catalog and no root folder was given")
    return spark.read.parquet(layer_location(root, layer, name))


def ensure_table(spark: SparkSession, name: str, ddl: str, location: str,
                 partition_by: list[str] | None = None) -> None:
    """Create a Parquet table over ``location`` unless one of that name exists."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{parts} "
              f"LOCATION '{location}'")


def add_column(spark: SparkSession, table: str, column: str, dtype: str) -> bool:
    """Add a nullable column to a table's definition unless it is there already.

    Only the catalog changes; no data file is rewritten and existing rows read
    null.  Returns whether the column was added.
    """
    if column in spark.table(table).columns:
        return False
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({column} {dtype})")
    return True


def key_range_predicates(column: str, lower: int, upper: int, num_ranges: int) -> list[str]:
    """``WHERE`` clauses splitting a key column into contiguous ranges.

    Like Spark's partitioned JDBC read, the bounds only set the stride: the
    first range is open below and the last open above, and nulls go to the
    first, so every row falls in exactly one range.
    """
    n = max(1, min(num_ranges, max(1, upper - lower)))
    if n == 1:
        return ["1 = 1"]
    stride = (upper - lower) // n
    cuts = [lower + stride * i for i in range(1, n)]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def read_jdbc_in_ranges(spark: SparkSession, url: str, table: str, column: str,
                        lower: int, upper: int, num_ranges: int,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table with ``num_ranges`` concurrent range queries on ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_ranges, properties=properties or {})


def read_in_key_ranges(table: DataFrame, column: str, num_ranges: int,
                       bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a table as ``num_ranges`` key-range scans, one per predicate.

    ``bounds`` default to the column's min and max (one small aggregate).
    Each scan carries its range as a pushed filter, so readers of a source
    that honours pushdown (a database, sorted Parquet) fetch disjoint rows.
    """
    if bounds is None:
        lo, hi = table.agg(F.min(column), F.max(column)).first()
        bounds = (int(lo or 0), int(hi or 0))
    preds = key_range_predicates(column, bounds[0], bounds[1] + 1, num_ranges)
    return reduce(DataFrame.unionByName, [table.where(p) for p in preds])


def seed_if_empty(spark: SparkSession, target: str, rows: DataFrame) -> bool:
    """Append ``rows`` to the Parquet table at ``target`` only when it has no rows at all.

    The test is on the whole table, never per key.  Returns whether rows were
    appended.
    """
    current = spark.read.parquet(target)
    if not current.isEmpty():
        return False
    rows.select(*current.columns).write.mode("append").parquet(target)
    return True


def write_csv(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header, replacing an earlier export.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; null is an empty field.  Row order is kept: an ordered DataFrame
    is written as range partitions whose file names follow the order.
    """
    (df.write.mode("overwrite").option("header", True).option("quote", '"')
        .option("escape", '"').option("encoding", "UTF-8")
        # Values are written as they are: no trimming of leading or trailing blanks.
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a report written by :func:`write_csv`.

    An empty unquoted field is null and a quoted empty field ``""`` is the
    empty string, so both survive the round trip.
    """
    return (spark.read.schema(schema).option("header", True).option("quote", '"')
                 .option("escape", '"').option("multiLine", True)
                 .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                 .option("nullValue", "\u0000").option("emptyValue", "").csv(path))
