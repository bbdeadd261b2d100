"""Data tests over Silver tables.

Each check returns the violating rows; an empty result is a pass.
:func:`run_checks` computes every check's failure count without collecting
any table: row-level checks share one conditional-count pass per table, and
the uniqueness and relationship checks each add one aggregate or anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(table: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` that occur more than once, with their count ``n``."""
    return (table.where(F.col(col).isNotNull()).groupBy(col)
                 .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))


def check_not_null(table: DataFrame, col: str) -> DataFrame:
    """Rows with a null in ``col``."""
    return table.where(F.col(col).isNull())


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no ``field`` of ``parent``."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_expression(table: DataFrame, passes: Column) -> DataFrame:
    """Rows where ``passes`` is false; null passes (as a SQL ``WHERE NOT`` test would)."""
    return table.where(~passes)


def check_accepted_values(table: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Non-null values outside ``values`` (case-sensitive) with their row count ``n``."""
    return (table.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
                 .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n")))


@dataclass(frozen=True)
class Check:
    """One named data test.

    kind: ``unique`` | ``not_null`` | ``relationship`` | ``expression`` | ``accepted``.
    ``table`` names an entry of the tables mapping given to :func:`run_checks`.
    """
    name: str
    table: str
    kind: str
    column: str
    expression: str | None = None
    parent: str | None = None
    parent_field: str | None = None
    values: tuple[str, ...] = ()


def violations(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """The violating rows (or values) of one check."""
    t = tables[check.table]
    if check.kind == "unique":
        return check_unique(t, check.column)
    if check.kind == "not_null":
        return check_not_null(t, check.column)
    if check.kind == "relationship":
        return check_relationship(t, check.column, tables[check.parent], check.parent_field)
    if check.kind == "expression":
        return check_expression(t, F.expr(check.expression))
    if check.kind == "accepted":
        return check_accepted_values(t, check.column, list(check.values))
    raise ValueError(f"unknown check kind {check.kind!r}")


def _row_level(check: Check) -> Column | None:
    """A per-row failure condition for checks that count rows, else None."""
    if check.kind == "not_null":
        return F.col(check.column).isNull()
    if check.kind == "expression":
        return F.coalesce(~F.expr(check.expression), F.lit(False))
    return None


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: ``check_name``, ``failures``, ``passed``.

    Row-level checks of one table are folded into a single ``count_if`` pass;
    uniqueness, relationship and accepted-value checks count their violation
    rows.  The result has exactly one row per check, in the order given.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check, Column]]] = {}
    for i, c in enumerate(checks):
        cond = _row_level(c)
        if cond is not None:
            by_table.setdefault(c.table, []).append((i, c, cond))
        else:
            parts.append(violations(c, tables).agg(F.count(F.lit(1)).alias("failures"))
                         .select(F.lit(i).alias("__pos"), F.lit(c.name).alias("check_name"),
                                 "failures"))
    for table, items in by_table.items():
        counts = tables[table].agg(*[F.count_if(cond).alias(f"c{i}") for i, _, cond in items])
        stacked = F.expr("stack({}, {})".format(
            len(items), ", ".join(f"{i}, '{c.name}', c{i}" for i, c, _ in items)))
        parts.append(counts.select(stacked.alias("__pos", "check_name", "failures")))
    report = reduce(DataFrame.unionByName, parts)
    return (report.select(F.col("__pos").cast("int").alias("__pos"), "check_name",
                          F.col("failures").cast("bigint").alias("failures"))
                  .withColumn("passed", F.col("failures") == 0)
                  .orderBy("__pos").drop("__pos"))


# The data tests declared for the Silver layer.
SILVER_CHECKS = [
    Check("orders_silver.order_id.unique", "orders_silver", "unique", "order_id"),
    Check("orders_silver.order_id.not_null", "orders_silver", "not_null", "order_id"),
    Check("orders_silver.customer_id.not_null", "orders_silver", "not_null", "customer_id"),
    Check("orders_silver.customer_id.relationships", "orders_silver", "relationship", "customer_id",
          parent="customers_silver", parent_field="customer_id"),
    Check("orders_silver.amount.not_null", "orders_silver", "not_null", "amount"),
    Check("orders_silver.amount.positive", "orders_silver", "expression", "amount",
          expression="amount > 0"),
    Check("orders_silver.amount.not_negative", "orders_silver", "expression", "amount",
          expression="amount >= 0"),
    Check("orders_silver.last_operation.accepted_values", "orders_silver", "accepted",
          "last_operation", values=("c", "u", "r")),
    Check("customers_silver.customer_id.unique", "customers_silver", "unique", "customer_id"),
    Check("customers_silver.customer_id.not_null", "customers_silver", "not_null", "customer_id"),
    Check("customers_silver.customer_name.not_null", "customers_silver", "not_null",
          "customer_name"),
]
