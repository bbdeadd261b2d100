"""Plain-Python versions of the core rules, written independently of Spark.

They read the same Parquet files with pyarrow and apply the decoding,
winner, Silver and daily-revenue rules row by row, so the Spark jobs can be
compared with a second implementation on small data.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

I64 = 2 ** 63
UTC = dt.timezone.utc
STEP = dt.timedelta(hours=3)


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def as_int(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -I64 <= v < I64 else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, Decimal):
        return str(v)
    return json.dumps(v)


def as_decimal(v, precision: int, scale: int):
    if v is None or isinstance(v, bool):
        return None
    try:
        d = Decimal(v.strip()) if isinstance(v, str) else Decimal(v)
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** (precision - scale):
        return None
    return q


def as_instant(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v)
    except ValueError:
        return None
    if t.tzinfo is None:
        return None
    return t.astimezone(UTC)


def load_time(ts: dt.datetime) -> dt.datetime:
    ts = ts.astimezone(UTC)
    start = dt.datetime(ts.year, ts.month, ts.day, tzinfo=UTC)
    k = int((ts - start) / STEP)
    return start + (k + 1) * STEP


def parse(value: bytes | None):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", "replace"), parse_float=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def bronze_orders(path: str) -> list[dict]:
    out = []
    for m in read_rows(path):
        rec = parse(m["kafka_value"])
        if rec is None or as_int(rec.get("order_id")) is None:
            continue
        od = as_instant(rec.get("order_date"))
        deleted = rec.get("__deleted")
        out.append({
            "order_id": as_int(rec.get("order_id")),
            "customer_id": as_int(rec.get("customer_id")),
            "amount": as_decimal(rec.get("amount"), 10, 2),
            "order_date": od,
            "order_date_day": od.date() if od else None,
            "_cdc_deleted": None if deleted is None else as_text(deleted) == "true",
            "_cdc_op": as_text(rec.get("__op")),
            "_cdc_ts_ms": as_int(rec.get("__ts_ms")),
            "_kafka_partition": m["kafka_partition"],
            "_kafka_offset": m["kafka_offset"],
            "_ingested_at": load_time(m["kafka_ts"]),
        })
    return out


def bronze_customers(path: str) -> list[dict]:
    out = []
    for m in read_rows(path):
        rec = parse(m["kafka_value"])
        if rec is None or as_int(rec.get("customer_id")) is None:
            continue
        name = rec.get("customer_name")
        out.append({
            "customer_id": as_int(rec.get("customer_id")),
            "customer_name": name if isinstance(name, str) else as_text(name),
            "join_date": as_instant(rec.get("join_date")),
            "_cdc_op": as_text(rec.get("__op")),
            "_cdc_ts_ms": as_int(rec.get("__ts_ms")),
            "_kafka_partition": m["kafka_partition"],
            "_kafka_offset": m["kafka_offset"],
            "_ingested_at": load_time(m["kafka_ts"]),
        })
    return out


def rank_key(r):
    ts = r["_cdc_ts_ms"]
    return (ts is not None, ts if ts is not None else 0, r["_kafka_offset"], r["_kafka_partition"])


def winners(rows: list[dict], key: str) -> dict:
    best: dict = {}
    for r in rows:
        k = r[key]
        if k not in best or rank_key(r) > rank_key(best[k]):
            best[k] = r
    return best


def silver(rows: list[dict], key: str) -> dict:
    return {k: r for k, r in winners(rows, key).items()
            if r["_cdc_op"] is not None and r["_cdc_op"] != "d"}


def upsert_only(rows: list[dict], key: str) -> dict:
    by_load = defaultdict(list)
    for r in rows:
        by_load[r["_ingested_at"]].append(r)
    target: dict = {}
    for load in sorted(by_load):
        for k, r in silver(by_load[load], key).items():
            target[k] = dict(r, _ingested_at=load)
    return target


def daily_revenue(orders: dict) -> dict:
    groups = defaultdict(list)
    for r in orders.values():
        d = r["order_date"].date() if r["order_date"] else None
        groups[d].append(r["amount"])
    out = {}
    for day, amounts in groups.items():
        vals = [a for a in amounts if a is not None]
        total = sum(vals, Decimal(0)) if vals else None
        avg = (total / len(vals)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) if vals else None
        out[day] = (len(amounts), total, avg)
    return out
