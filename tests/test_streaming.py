"""Streaming jobs resume from their checkpoint and end with the batch result."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.types import StructType
from tallyspark.plans import staging
from tallyspark.sources.feeds import JSON_FEED_SCHEMA, RAW_SCHEMAS
from tallyspark.streaming import jobs as streams
from tallyspark.streaming.sinks import KeyedTable
from .feeds import ACCOUNTS, EVENTS, LEDGER, account_rows, ledger_rows

# The second delivery holds late rows: times earlier than rows already read.
LATE = [
    ("u2", 3, "debit", "2021-01-01 09:00:00"),
    ("u1", 8, "credit", "2020-06-01 09:00:00"),
    ("u6", 4, "credit", "2020-01-01 00:00:00"),
]


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, JSON_FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def _ledger(feeds):
    return staging.ledger_entries(feeds["ledger_feed"])


def _accounts(feeds):
    return staging.account_fields(feeds["account_log"])


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Each partition costs a state store per batch, which small feeds do not need."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.fixture(scope="module")
def deliveries(spark):
    """A folder with each feed in two deliveries, the second holding late rows."""
    folder = tempfile.mkdtemp(prefix="tallyspark-landing-")
    late = [(f"Z{i:019d}", ts, data) for i, (_, ts, data) in enumerate(ledger_rows(LATE))]
    feeds = {
        "ledger_feed": (ledger_rows(LEDGER), late),
        "account_log": (account_rows(ACCOUNTS[:4]), account_rows(ACCOUNTS[4:])),
        "app_analytics": (EVENTS[2:], EVENTS[:2]),
    }
    for feed, parts in feeds.items():
        for i, rows in enumerate(parts):
            frame = spark.createDataFrame(rows, RAW_SCHEMAS[feed]).coalesce(1)
            frame.write.parquet(f"{folder}/{feed}/part{i}")
    return folder


def test_a_stream_without_results_gives_an_empty_table(spark, scratch):
    _land(spark, ledger_rows([("u1", 1, "credit", None)]), scratch + "/landing", "part1")
    features = streams.transaction_features_stream(streams.read_feed_stream(spark, f"{scratch}/landing/*", "ledger_feed"))
    streams.run_to_end(features.start(scratch + "/table", scratch + "/checkpoint"))
    assert features.table(scratch + "/table").read().collect() == []


def test_old_changes_and_snapshots_are_removed(spark, scratch):
    keyed = KeyedTable(spark, scratch + "/table", StructType.fromDDL("k long, v long"), ["k"], snapshot_every=2)
    keyed.create()
    for batch in range(8):
        keyed.write_batch(spark.createDataFrame([(batch % 3, batch), (None, batch)], keyed.schema), batch)
    assert sorted(map(tuple, keyed.read().collect()), key=repr) == [(0, 6), (1, 7), (2, 5), (None, 7)]
    assert sorted(os.listdir(scratch + "/table/snapshots")) == ["-1", "5", "7"]
    assert sorted(os.listdir(scratch + "/table/changes")) == ["batch=-1", "batch=6", "batch=7"]


def test_staging_stream_is_exactly_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "staged"), os.path.join(scratch, "ckpt")
    _land(spark, ledger_rows(LEDGER), landing, "part1")
    for _ in range(2):
        stream = streams.read_feed_stream(spark, f"{landing}/*", "ledger_feed")
        streams.run_to_end(streams.stage_ledger_stream(stream, table, checkpoint))
    assert spark.read.parquet(table).count() == len(LEDGER)
