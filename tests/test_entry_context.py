"""Entries in context against a plain search, on whole extracts and over many tasks."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark import catalog
from tallyspark.functions.timetext import parse_feed_time
from tallyspark.operators.entry_context import entries_in_context

from .conftest import extract_folder


def plain(entries, periods, events):
    """The same rows, each entry searching its user's sorted periods and events."""
    accounts, devices = defaultdict(list), defaultdict(list)
    for user, time, *details in periods:
        accounts[user].append((time, 0, details))
    for user, time, event_id, *device in events:
        if user is not None and time is not None:
            devices[user].append((time, event_id, device))

    def last(rows, time):
        at = bisect_right([row[0] for row in rows], time)
        return rows[at - 1][2] if at else [None] * 3

    for table in (accounts, devices):
        for rows in table.values():
            rows.sort(key=lambda row: row[:2])
    found = Counter()
    for doc_id, time, user, kind, amount in entries:
        known = user is not None and time is not None
        groups = [last(table.get(user, []), time) if known else [None] * 3 for table in (accounts, devices)]
        found[(doc_id, time, user, kind, amount, *groups[0], *groups[1])] += 1
    return found


def inputs(entries, periods, events):
    return (
        entries.select("doc_id", "timestamp", "data_user_id", "data_transaction_type", "data_amount").collect(),
        periods.select("user_id", "valid_from", "stars", "business_category", "app_language").collect(),
        events.select("user_id", parse_feed_time("event_timestamp"), "event_id", "device_model", "app_version", "city_geoIp").collect(),
    )


@pytest.mark.parametrize("extract", ["sf0.01", "odd"])
def test_whole_extracts(spark, extract):
    folder = extract_folder(extract)
    found = catalog.ledger_in_context(spark, folder)
    expected = plain(*inputs(catalog.ledger_current(spark, folder), catalog.account_history(spark, folder), catalog._events(spark, folder)))
    assert Counter(map(tuple, found.collect())) == expected
    assert found.where("device_model IS NOT NULL").count() and found.where("stars IS NOT NULL").count()


def test_one_user_over_many_tasks(spark):
    time = F.timestamp_seconds(F.lit(1_600_000_000) + F.col("id") * 60)
    entries = spark.range(400).select(
        F.col("id").cast("string").alias("doc_id"),
        F.when(F.col("id") % 50 != 7, time).alias("timestamp"),
        F.when(F.col("id") % 50 != 9, F.lit("u1")).alias("data_user_id"),
        F.lit("credit").alias("data_transaction_type"),
        F.lit(1.5).cast("float").alias("data_amount"),
    )
    periods = spark.range(100, 400, 140).select(
        F.lit("u1").alias("user_id"), time.alias("valid_from"), "id", F.lit(None).cast("string").alias("business_category"), F.lit("en").alias("app_language")
    ).withColumnRenamed("id", "stars")
    events = spark.range(50, 400, 90).select(
        F.lit("u1").alias("user_id"), F.date_format(time, "yyyy-MM-dd HH:mm:ss").alias("event_timestamp"), F.explode(F.array("id", -F.col("id"))).alias("event_id")
    ).select("*", F.col("event_id").cast("string").alias("device_model"), F.lit(None).cast("string").alias("app_version"), F.lit("x").alias("city_geoIp"))
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = entries_in_context(entries, periods, events).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert Counter(map(tuple, found)) == plain(*inputs(entries, periods, events))


def test_nothing_known(spark):
    folder = extract_folder("odd")
    entries, periods, events = catalog.ledger_current(spark, folder), catalog.account_history(spark, folder), catalog._events(spark, folder)
    alone = entries_in_context(entries, periods.limit(0), events.limit(0))
    assert alone.count() == entries.count()
    assert alone.where("coalesce(app_language, city, device_model) IS NOT NULL").count() == 0
    assert entries_in_context(entries.limit(0), periods, events).count() == 0
