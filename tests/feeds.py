"""Small hand-written feeds for tests (all values are made up for the tests)."""

from __future__ import annotations

import json

from tallyspark.sources.feeds import ANALYTICS_SCHEMA, JSON_FEED_SCHEMA


def ledger_rows(entries):
    """Raw ledger rows from (user, amount, type, time) tuples."""
    rows = []
    for i, (user, amount, kind, ts) in enumerate(entries):
        data = {"user_id": user, "amount": amount, "transaction_type": kind}
        rows.append((f"L{i:019d}", ts, json.dumps(data)))
    return rows


def account_rows(snapshots):
    """Raw account rows from (user, stars, last activity, signup) tuples."""
    rows = []
    for i, (user, stars, last, signup) in enumerate(snapshots):
        data = {
            "id": user,
            "rating": {"stars": stars, "rated_timestamp": None},
            "user_last_activity": None if last is None else {"_seconds": last, "_nanoseconds": 0},
            "user_signup_date": None if signup is None else {"_seconds": signup, "_nanoseconds": 0},
        }
        rows.append((f"A{i:019d}", "2022-05-01 00:00:00", json.dumps(data)))
    return rows


def frames(spark, ledger, accounts, events):
    return (
        spark.createDataFrame(ledger_rows(ledger), JSON_FEED_SCHEMA),
        spark.createDataFrame(account_rows(accounts), JSON_FEED_SCHEMA),
        spark.createDataFrame(events, ANALYTICS_SCHEMA),
    )


# A tiny bookkeeping extract, invented for the tests.
LEDGER = [
    ("u1", 100, "credit", "2021-01-10 09:00:00"),
    ("u1", 40, "debit", "2022-01-15 09:00:00"),
    ("u1", 10.5, "credit", "2022-02-01 09:00:00"),
    ("u1", 5, "refund", "2022-02-20 09:00:00"),
    ("u1", None, "debit", "2022-03-05 09:00:00"),
    ("u2", 7, "credit", "2022-01-01 09:00:00"),
    ("u3", 9, "debit", "2022-01-01 09:00:00"),
    ("u4", 20, "credit", "not a date"),
    ("u4", 30, "debit", "2022-05-01 09:00:00"),
    ("u5", 1, "credit", "2022-04-01 09:00:00"),
    ("u5", 2, "debit", "2022-04-02 09:00:00"),
    (None, 99, "credit", "2022-04-03 09:00:00"),
]

ACCOUNTS = [
    ("u1", 4, 1650000000, 1609459200),
    ("u1", 5, 1654041599, 1609545600),
    ("u1", None, None, None),
    ("u2", 3, 1650000000, 1640995200),
    ("u3", 2, 1650000000, 1640995200),
    ("u4", None, None, 1640995200),
    ("u5", 1, 1650000000, 1640995200),
]

EVENTS = [
    (1, "app_open", "2022-01-01 10:00:00.000001", "u1", "en", None, "2.1.0", "A10", "android"),
    (2, "app_open", "2022-01-02 10:00:00.000001", "u1", "ur", "Lahore", "2.2.0", "A20", "android"),
    (3, "app_open", "2022-01-03 10:00:00.000001", "u2", "en", "Quetta", "2.1.0", "A10", "ios"),
    (4, "app_open", "2022-01-04 10:00:00.000001", "u3", "en", "Multan", "2.1.0", "A10", "web"),
    (5, "app_open", "2022-01-05 10:00:00.000001", "u4", "ur", "Karachi", "2.10", "B5", "android"),
]

AS_OF = "2022-06-01 00:00:00"
