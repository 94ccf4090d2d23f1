"""Settled credits against a plain queue, on rows made up for the tests and on whole extracts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyspark import catalog
from tallyspark.operators.settlement import settle_credits

from .conftest import extract_folder

SCHEMA = "doc_id string, timestamp timestamp, data_user_id string, data_customer_id string, data_transaction_type string, data_amount decimal(18,2)"
AS_OF = date(2022, 6, 1)


def plain(entries):
    """The same rows from one queue of credits per customer."""
    queues = defaultdict(lambda: ([], []))
    for doc_id, time, user, customer, kind, amount in entries:
        if kind in ("credit", "debit") and user is not None and customer is not None and amount:
            queues[user, customer][(kind == "credit") != (amount > 0)].append((time or datetime.max, doc_id, abs(amount)))
    day = lambda time: None if time == datetime.max else time.date()
    between = lambda a, b: None if a is None or b is None else (b - a).days
    rows = Counter()
    for key, sides in queues.items():
        credits, debits = (deque(map(list, sorted(side))) for side in sides)
        while credits or debits:
            credit, debit = credits[0] if credits else None, debits[0] if debits else None
            amount = min(side[2] for side in (credit, debit) if side)
            days = None if credit is None else between(day(credit[0]), day(debit[0]) if debit else AS_OF)
            rows[(*key, credit and credit[1], debit and debit[1], amount, days)] += 1
            for queue in (credits, debits):
                if queue:
                    queue[0][2] -= amount
                    if not queue[0][2]:
                        queue.popleft()
    return rows


def invented(seed, n):
    pick = random.Random(seed)
    for i in range(n):
        time = pick.choice([None, datetime(2021, pick.randrange(1, 13), pick.randrange(1, 28), pick.randrange(24))])
        # One customer has most of the entries.
        customer = pick.choice([None, "b", "c", *["hot"] * 9])
        kind = pick.choice(["credit", "credit", "debit", "debit", "refund", None])
        amount = pick.choice([None, Decimal(0), Decimal(pick.randrange(-300, 3000)) / 100, Decimal(10)])
        yield f"d{i:04d}", time, pick.choice(["u", "u", "v", None]), customer, kind, amount


@pytest.mark.parametrize("tasks", ["1", "7"])
def test_debits_pay_the_oldest_credits(spark, tasks):
    """A customer's entries lie in many tasks."""
    entries = list(invented(5, 1500))
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = settle_credits(spark.createDataFrame(entries, SCHEMA), "2022-06-01 00:00:00").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert Counter(map(tuple, found)) == plain(entries)


def test_no_entries(spark):
    assert settle_credits(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_whole_extracts(spark, extract):
    folder = extract_folder(extract)
    entries = catalog._money_entries(spark, folder).select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()
    found = catalog.credit_settlement(spark, folder).collect()
    assert Counter(map(tuple, found)) == plain(map(tuple, entries))
    owed = defaultdict(Decimal)
    for row in found:
        owed[row.user_id, row.customer_id] += row.amount * ((row.debit_id is None) - (row.credit_id is None))
    balances = {(r.user_id, r.customer_id): r.balance for r in catalog.customer_balances(spark, folder).collect()}
    assert {k: v for k, v in owed.items() if v} == {k: v for k, v in balances.items() if v}
