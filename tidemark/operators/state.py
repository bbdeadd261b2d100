"""Current state from a change log: winners per key, Silver, and merges.

The *winner* of a key is its change with the greatest change time; a null
time loses to any other, and equal times go to the later record position.
Silver holds the winners whose operation is present and not a delete.

Two incremental merges are provided:

* :func:`merge_apply` keeps delete markers in its state and ranks old state and
  new changes together, so after any split of the log into runs the state
  equals a full rebuild.
* :func:`merge_upsert_only` ranks each run's changes alone, drops deletes and
  replaces target rows unconditionally; it reproduces a plain ``MERGE``-based
  job, including its lost deletes and late overwrites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import LOADED_COL, OFFSET_COL, OP_COL, PARTITION_COL, TS_COL, TableSpec

DELETE_OP = "d"


def winner_order() -> list[Column]:
    """Sort order that puts the winning change of a key first."""
    return [F.col(TS_COL).desc_nulls_last(), F.col(OFFSET_COL).desc_nulls_last(),
            F.col(PARTITION_COL).desc_nulls_last()]


def latest_per_key(changes: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """The first row per key under ``order`` (the winner rule by default).

    Planned as a ``row_number`` filter, which Spark turns into a partial
    ``WindowGroupLimit`` before the shuffle: each task keeps one row per key,
    so a key with very many changes sends only a few rows across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*(order or winner_order()))
    return (changes.withColumn("__rank", F.row_number().over(w))
                   .where(F.col("__rank") == 1).drop("__rank"))


def is_live(op: Column) -> Column:
    """A winner is visible in Silver when its operation is present and not a delete."""
    return op.isNotNull() & (op != F.lit(DELETE_OP))


def to_silver(winners: DataFrame, spec: TableSpec) -> DataFrame:
    """Project live winners (Bronze or merge-state rows) to Silver columns."""
    present = set(winners.columns)
    cols = []
    for c in spec.silver_columns:
        if c == "last_operation":
            cols.append(F.col(OP_COL).alias("last_operation"))
        elif c in present:
            cols.append(F.col(c))
    return winners.where(is_live(F.col(OP_COL))).select(*cols)


def build_silver(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Silver from the whole Bronze log: latest change per key, deletes removed."""
    return to_silver(latest_per_key(bronze, [spec.key]), spec)


# --- merge state ---------------------------------------------------------------

def state_columns(spec: TableSpec) -> list[str]:
    """Columns of the apply-mode merge state: Silver's plus what ranking needs."""
    return ([f.name for f in spec.payload] + [OP_COL, TS_COL, PARTITION_COL, OFFSET_COL, LOADED_COL])


def to_state(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    return bronze.select(*state_columns(spec))


def merge_apply(state: DataFrame | None, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge a batch of Bronze changes into the apply-mode state.

    The state keeps one winner per key *including* deletes and null
    operations, so a late change can never revive a deleted key and a delete
    in a later batch removes the key.  Only keys present in ``changes`` are
    re-ranked; every other state row passes through an anti-join untouched.
    Adaptive execution broadcasts the keys when they turn out to be few.
    """
    incoming = to_state(changes, spec)
    if state is None:
        return latest_per_key(incoming, [spec.key])
    keys = incoming.select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
    untouched = state.join(keys, spec.key, "left_anti")
    touched = state.join(keys, spec.key, "left_semi")
    reranked = latest_per_key(touched.unionByName(incoming), [spec.key])
    return untouched.unionByName(reranked)


def silver_from_state(state: DataFrame, spec: TableSpec) -> DataFrame:
    return to_silver(state, spec)


def merge_upsert_only(target: DataFrame | None, changes: DataFrame, spec: TableSpec,
                      loaded_at: Column) -> DataFrame:
    """One run of the upsert-only merge: rank the batch alone, drop its deletes,
    then replace or insert whole rows by key.

    ``loaded_at`` stamps ``_ingested_at`` on the rows this run writes.
    Existing rows are never removed, which is how deletes get lost across
    runs, and there is no time condition, which is how a late change
    overwrites a newer row.
    """
    winners = latest_per_key(changes, [spec.key])
    rows = to_silver(winners.withColumn(LOADED_COL, loaded_at), spec)
    if target is None:
        return rows
    kept = target.join(rows.select(spec.key), spec.key, "left_anti")
    return kept.unionByName(rows)


def replay_upsert_only(bronze: DataFrame, spec: TableSpec, load_col: str = LOADED_COL) -> DataFrame:
    """The upsert-only target after every load was merged in time order, in one pass.

    Equivalent to calling :func:`merge_upsert_only` once per distinct
    ``load_col`` value, oldest first: a key ends with the winner of the latest
    load whose own winner was live, stamped with that load's time.  Both
    windows partition by the key, so the log is shuffled once.
    """
    per_load = Window.partitionBy(spec.key, load_col).orderBy(*winner_order())
    load_winners = (bronze.withColumn("__rank", F.row_number().over(per_load))
                          .where(F.col("__rank") == 1).drop("__rank")
                          .where(is_live(F.col(OP_COL))))
    latest = latest_per_key(load_winners, [spec.key], [F.col(load_col).desc()])
    return to_silver(latest.withColumn(LOADED_COL, F.col(load_col)), spec)


# --- high-water marks --------------------------------------------------------------

def high_water_mark(table: DataFrame, col: str = LOADED_COL) -> DataFrame:
    """One row: the greatest load time in ``table``, null when it is empty."""
    return table.agg(F.max(col).alias("high_water_mark"))


def new_since(source: DataFrame, mark, col: str = LOADED_COL) -> DataFrame:
    """Rows of ``source`` loaded strictly after ``mark``; all rows when ``mark`` is None.

    ``mark`` is a literal (collected from a one-row aggregate), so the filter
    reaches the Parquet scan and skips files and row groups of older loads.
    """
    if mark is None:
        return source
    return source.where(F.col(col) > F.lit(mark))
