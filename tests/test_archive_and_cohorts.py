"""The archive of superseded events and the customer cohorts against plain Python."""

import os
from collections import defaultdict

import brute
import pytest
from tidemark.plans import gold_jobs


@pytest.fixture(scope="module")
def odd():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "odd")


def test_customer_cohorts(spark, odd):
    customers = brute.silver(brute.bronze_customers(f"{odd}/customer_messages.parquet"), "customer_id")
    orders = brute.silver(brute.bronze_orders(f"{odd}/order_messages.parquet"), "order_id")

    def month(t):
        return t and t.astimezone(brute.UTC).date().replace(day=1)

    sizes, groups = defaultdict(int), defaultdict(list)
    for c in customers.values():
        sizes[month(c["join_date"])] += 1
    for o in orders.values():
        joined = month(customers.get(o["customer_id"], {}).get("join_date"))
        placed = month(o["order_date"])
        since = (placed.year - joined.year) * 12 + placed.month - joined.month if joined and placed else None
        groups[joined, since].append(o)
    wanted = {(*key, sizes[key[0]], len({o["customer_id"] for o in rows} - {None}), len(rows),
               sum(a) if (a := [o["amount"] for o in rows if o["amount"] is not None]) else None)
              for key, rows in groups.items()}
    found = gold_jobs.customer_cohorts(spark, odd)
    assert {tuple(r) for r in found.collect()} == wanted and found.count() == len(wanted)
