"""Random change logs: Spark's Silver, both merges and the one-pass replay against plain Python."""

import datetime as dt
import tempfile
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from helpers import brute_rows, rows_of
from tidemark.operators.state import build_silver, replay_upsert_only
from tidemark.plans.merge import SilverMerge
from tidemark.spec import ORDERS

T0 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
COLS = ["order_id", "customer_id", "amount", "order_date", "last_operation", "_cdc_ts_ms", "_ingested_at"]

event = st.tuples(
    st.integers(min_value=1, max_value=4),                       # key
    st.sampled_from(["c", "u", "d", "r", None]),                 # operation
    st.one_of(st.none(), st.integers(min_value=1, max_value=6)),  # change time (ties likely)
    st.integers(min_value=1, max_value=4),                       # load
)


def to_rows(events):
    rows = []
    for i, (key, op, ts, load) in enumerate(events):
        rows.append({
            "order_id": key, "customer_id": 10 + i % 3, "amount": Decimal(i) + Decimal("0.25"),
            "order_date": T0, "order_date_day": T0.date(), "_cdc_deleted": op == "d", "_cdc_op": op,
            "_cdc_ts_ms": ts, "_kafka_partition": 0, "_kafka_offset": i,
            "_ingested_at": T0 + dt.timedelta(hours=3 * load),
        })
    return rows


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(event, min_size=1, max_size=25), cut=st.integers(min_value=1, max_value=4))
def test_random_logs(spark, events, cut):
    rows = to_rows(events)
    bronze = spark.createDataFrame([tuple(r[c] for c in ORDERS.bronze_columns) for r in rows],
                                   ORDERS.bronze_ddl)
    silver = brute_rows([dict(r, last_operation=r["_cdc_op"]) for r in brute.silver(rows, "order_id").values()],
                        COLS)
    assert rows_of(build_silver(bronze, ORDERS), COLS) == silver
    legacy = brute_rows([dict(r, last_operation=r["_cdc_op"])
                         for r in brute.upsert_only(rows, "order_id").values()], COLS)
    assert rows_of(replay_upsert_only(bronze, ORDERS), COLS) == legacy
    merge = SilverMerge(spark, tempfile.mkdtemp(prefix="prop-"), ORDERS)
    merge.run(bronze, upto=T0 + dt.timedelta(hours=3 * cut))
    merge.run(bronze)
    result = merge.silver()
    assert (rows_of(result, COLS) if result is not None else brute_rows([], COLS)) == silver
