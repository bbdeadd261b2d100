"""Shared helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.topics import MESSAGE_SCHEMA

UTC = dt.timezone.utc


def messages(spark: SparkSession, records: list, topic: str = "cdc.source_db.orders",
             start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Topic messages from values (dict -> JSON, str/bytes as given, None = tombstone).

    Each record gets partition 0, the next offset and an arrival one minute
    after the previous one, unless given as (value, partition, offset, arrival).
    """
    rows = []
    for i, rec in enumerate(records):
        if isinstance(rec, tuple):
            value, part, off, ts = rec
        else:
            value, part, off, ts = rec, 0, i, start + dt.timedelta(minutes=i)
        if isinstance(value, dict):
            value = json.dumps(value)
        if isinstance(value, str):
            value = value.encode("utf-8")
        rows.append((topic, part, off, b"{}", bytearray(value) if value is not None else None, ts))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def multiset(df: DataFrame, cols: list[str] | None = None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def as_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=UTC)
    return v


def rows_of(df: DataFrame, cols: list[str]) -> Counter:
    return Counter(tuple(as_utc(r[c]) for c in cols) for r in df.select(*cols).collect())


def brute_rows(rows, cols) -> Counter:
    return Counter(tuple(as_utc(r[c]) for c in cols) for r in rows)
