"""Current ledger, balances, history and discovery on hand-written rows, all made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from tallyspark.operators.account_history import account_history
from tallyspark.operators.discovery import discover_json_schema
from tallyspark.plans import staging
from tallyspark.sources.feeds import JSON_FEED_SCHEMA

FIELDS = (*staging.ENTRY_FIELDS, "data_customer_id")


def entry(amount, kind="credit", customer="c", **more):
    return json.dumps({"user_id": "u", "amount": amount, "transaction_type": kind, "customer": {"id": customer}, **more})


def test_history_has_a_period_per_run_of_equal_details(spark):
    def snapshot(doc_id, time, phone, user="u"):
        return doc_id, f"2021-01-{time}:00:00", json.dumps({"id": user, "phone": phone})

    rows = [
        snapshot("a", "01 10", "1"),
        snapshot("b", "01 11", "2"),
        snapshot("c", "01 12", "1"),
        snapshot("d", "03 10", "1"),  # the same run, on another day
        snapshot("e", "03 11", None),
        snapshot("f", "09 10", None),
        snapshot("g", "10 10", "3"),
        snapshot("f", "10 10", "4"),  # at one instant the greater doc_id counts
        snapshot("h", "01 10", "1", user=None),
    ]
    raw = spark.createDataFrame(rows, JSON_FEED_SCHEMA)
    staged = staging.stage_accounts(raw.withColumn("raw", raw["data"])).withColumnRenamed("raw", "data")
    got = [(r.valid_from, r.valid_to, r.phone, r.snapshots) for r in account_history(staged).orderBy("valid_from").collect()]
    starts = [datetime(2021, 1, d, h) for d, h in ((1, 10), (1, 11), (1, 12), (3, 11), (10, 10))]
    assert got == list(zip(starts, [*starts[1:], None], ["1", "2", "1", None, "3"], [1, 1, 2, 2, 1]))


def test_discovery_reads_repeated_quoted_and_mixed_keys(spark):
    cells = [
        '{"a":1,"a":2,"b":"x"}',
        '{"it\'s":1,"n":{"x":5.0,"m":{"q":1}}}',
        '{"it\'s":"t","n":{"x":6,"m":3}}',
        '{"n":"n/a","z":null,"f":[{"k":1,"j":"s"}]}',
        '{"lost":1}] junk',
        "[]",
        None,
    ]
    found = discover_json_schema(spark.createDataFrame([(c,) for c in cells], "data string"))
    assert {tuple(r) for r in found.collect()} == {
        ("data_a", "bigint"), ("data_b", "string"), ("data_f", "array<struct<j:string,k:bigint>>"), ("data_it's", "string"),
        ("data_n", "string"), ("data_n_m", "bigint"), ("data_n_m_q", "bigint"), ("data_n_x", "double"),
    }
