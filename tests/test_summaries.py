"""Stored summaries and tables by user against counts over all rows. Invented rows are made up for the tests."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tallyspark import catalog
from tallyspark.operators import summaries
from tallyspark.plans.profile import user_profile
from tallyspark.plans.user_tables import store_by_user
from tallyspark.session import job_folder

from .compare import assert_same_rows
from .conftest import extract_folder


def check_quantiles(found, amounts):
    """Each quantile is an amount of its period, at most one point of rank off."""
    periods = defaultdict(list)
    for kind, month, amount in amounts:
        for period in (month, month[:4]):
            periods[kind, period].append(amount)
    assert {(r.transaction_type, r.period): r.amounts for r in found} == {key: len(values) for key, values in periods.items()}
    for row in found:
        values = sorted(periods[row.transaction_type, row.period])
        for name, rank in summaries.QUANTILES.items():
            at = row[name]
            assert at in values
            assert bisect_left(values, at) <= (rank + 0.01) * len(values) and bisect_right(values, at) >= (rank - 0.01) * len(values)
        assert row.p10 <= row.p50 <= row.p90 <= row.p99


def test_quantiles_of_an_extract(spark):
    for extract in ("odd", "sf0.01"):
        folder = extract_folder(extract)
        current = catalog.ledger_current(spark, folder).where("data_transaction_type IN ('credit', 'debit') AND data_amount IS NOT NULL AND timestamp IS NOT NULL")
        amounts = current.select("data_transaction_type", F.left(F.col("timestamp").cast("string"), F.lit(7)), "data_amount").collect()
        check_quantiles(catalog.amount_quantiles(spark, folder).collect(), map(tuple, amounts))


def test_quantiles_merge_from_parts_of_many_amounts(spark):
    month = F.when(F.col("id") % 3 == 0, "2021-01-05").otherwise("2021-11-30")
    rows = spark.range(150_000).select(
        month.cast("timestamp").alias("timestamp"),
        F.lit("credit").alias("data_transaction_type"),
        (F.pmod(F.xxhash64("id"), F.lit(70_000)) / 4).cast("float").alias("data_amount"),
    )
    parts = [summaries.monthly_amounts(rows.where(F.pmod(F.hash("data_amount"), F.lit(2)) == i)) for i in (0, 1)]
    amounts = rows.select("data_transaction_type", F.left(F.col("timestamp").cast("string"), F.lit(7)), "data_amount").collect()
    check_quantiles(summaries.amount_quantiles(parts[0].union(parts[1])).collect(), map(tuple, amounts))


def check_retention(found, activity):
    """Every pair of months, at most 3 % of the users of either month off."""
    users = defaultdict(set)
    for month, user in activity:
        users[month].add(user)
    got = {(str(r.month)[:7], str(r.later_month)[:7]): r.users for r in found}
    assert got.keys() == {(a, b) for a in users for b in users if a <= b}
    for (a, b), n in got.items():
        assert abs(n - len(users[a] & users[b])) <= 0.03 * len(users[a] | users[b])


def test_retention_of_an_extract(spark):
    folder = extract_folder("sf0.01")
    month = lambda name: F.left(F.col(name).cast("string"), F.lit(7))
    entries = catalog.stage_transactions(spark, folder).where("timestamp IS NOT NULL AND data_user_id IS NOT NULL").select(month("timestamp"), "data_user_id")
    events = catalog.stage_analytics(spark, folder).where("event_timestamp IS NOT NULL AND user_id IS NOT NULL").select(month("event_timestamp"), "user_id")
    check_retention(catalog.user_retention(spark, folder).collect(), map(tuple, entries.union(events).distinct().collect()))


def test_retention_of_many_users_with_late_rows(spark):
    rows = spark.range(400_000).select(
        F.concat(F.lit("u"), F.col("id") % 250_000).alias("user_id"),
        F.when(F.col("id") < 200_000, "2021-01-31 23:59:59").otherwise("2021-02-01 00:00:00").cast("timestamp").alias("time"),
    )
    parts = [summaries.monthly_users(rows.where(F.col("id") % 5 == 0)), summaries.monthly_users(rows.where(F.col("id") % 5 != 0))]
    found = summaries.retained_users(parts[0].union(parts[1])).collect()
    # 200,000 users in each month, 150,000 of them in both.
    assert {(r.month.month, r.later_month.month): round(r.users / 250_000, 1) for r in found} == {(1, 1): 0.8, (2, 2): 0.8, (1, 2): 0.6}


def test_tables_by_user_hold_all_rows_and_join_as_they_lie(spark):
    folder = extract_folder("odd")
    staged = [catalog.stage_transactions(spark, folder), catalog.stage_users(spark, folder), catalog.stage_analytics(spark, folder)]
    names = ["data_user_id", "user_id", "user_id"]
    counts = [Counter(r[0] for r in table.select(name).collect()) for table, name in zip(staged, names)]
    for _ in range(2):
        found = catalog.tables_by_user(spark, folder).collect()
        assert {tuple(r) for r in found} == {(u, *(c[u] for c in counts)) for u in counts[0] | counts[1] | counts[2]}
        assert len(found) == len({r.user_id for r in found})

    out = job_folder(spark, "tables-by-user-test", folder)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = [store_by_user(table, name, f"{out}/{i}", 8) for i, (table, name) in enumerate(zip(staged, names))]
        profile = user_profile(*stored, "2022-06-01 00:00:00")
        assert "Exchange" not in profile._jdf.queryExecution().executedPlan().toString()
        assert_same_rows(profile.collect(), catalog.user_profile(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
