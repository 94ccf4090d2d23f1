"""The profile and its variants on a hand-written extract with known answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyspark.operators import transactions as tx
from tallyspark.plans import profile as prof
from tallyspark.plans import staging

from .feeds import ACCOUNTS, AS_OF, EVENTS, LEDGER, frames


@pytest.fixture(scope="module")
def feeds(spark):
    ledger, accounts, events = frames(spark, LEDGER, ACCOUNTS, EVENTS)
    return staging.ledger_entries(ledger), staging.account_fields(accounts), events


def by_user(df):
    return {r["user_id"]: r.asDict() for r in df.collect()}


def test_profile_keeps_users_in_all_three_feeds(feeds):
    rows = by_user(prof.user_profile(*feeds, as_of=AS_OF))
    assert set(rows) == {"u1", "u4"}
    u1, u4 = rows["u1"], rows["u4"]
    assert u1["rating"] == 4.5
    assert u1["user_last_activity"] == dt.datetime(2022, 5, 31, 23, 59, 59)
    assert (u1["days_since_last_activity"], u1["days_since_signup"]) == (1, 516)
    assert u1["created_at"] == dt.datetime(2022, 6, 1)
    assert (u1["amount_of_credits"], u1["amount_of_debits"]) == (110.5, 40.0)
    assert (u1["no_of_credits"], u1["no_of_debits"]) == (2, 2)
    assert (u1["amount_of_total_transactions"], u1["no_of_transactions"]) == (155.5, 5)
    assert u1["calculated_fields_median_gmv_per_month"] == 15.5
    assert u1["calculated_fields_median_trans_per_month"] == 2
    assert u1["calculated_fields_months_transacting"] == 5
    assert (u1["language"], u1["city"], u1["phone_model"], u1["app_version"]) == (
        "en",
        None,
        "A10",
        "2.1.0",
    )
    assert u4["rating"] is None and u4["user_last_activity"] is None
    assert u4["days_since_last_activity"] is None and u4["days_since_signup"] == 151
    assert (u4["amount_of_credits"], u4["amount_of_debits"]) == (20.0, 30.0)
    assert u4["calculated_fields_median_gmv_per_month"] == 20.0
    assert u4["calculated_fields_months_transacting"] == 1
    assert (u4["language"], u4["city"], u4["phone_model"], u4["app_version"]) == (
        "ur",
        "Karachi",
        "B5",
        "2.10",
    )


def test_calendar_months(feeds):
    rows = by_user(prof.user_profile_calendar(*feeds, as_of=AS_OF))
    u1, u4 = rows["u1"], rows["u4"]
    assert (
        u1["calculated_fields_median_gmv_per_month"],
        u1["calculated_fields_median_trans_per_month"],
        u1["calculated_fields_months_transacting"],
    ) == (40.0, 1, 4)
    assert (
        u4["calculated_fields_median_gmv_per_month"],
        u4["calculated_fields_median_trans_per_month"],
        u4["calculated_fields_months_transacting"],
    ) == (30.0, 1, 1)


def test_transaction_features_need_credit_and_debit(feeds):
    assert set(by_user(tx.transaction_features(feeds[0]))) == {"u1", "u4", "u5"}


def test_left_profile_keeps_credit_users_with_nulls(feeds):
    rows = by_user(prof.user_profile_left(*feeds, as_of=AS_OF))
    assert set(rows) == {"u1", "u2", "u4", "u5"}
    assert rows["u2"]["no_of_debits"] is None
    assert rows["u2"]["calculated_fields_months_transacting"] is None
    assert rows["u5"]["language"] is None
    assert list(rows["u1"]) == list(prof.LEFT_PROFILE_COLUMNS)


def test_null_user_is_one_group(feeds):
    credits = by_user(tx.amount_of_credits(feeds[0]))
    assert credits[None]["amount_of_credits"] == 99.0


def test_result_does_not_depend_on_partitioning(spark, feeds):
    entries, accounts, events = feeds
    a = sorted(map(tuple, prof.user_profile(entries, accounts, events, AS_OF).collect()))
    b = sorted(
        map(
            tuple,
            prof.user_profile(
                entries.repartition(5), accounts.repartition(3), events.repartition(2), AS_OF
            ).collect(),
        )
    )
    assert a == b


def test_lower_median_is_an_element(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([([1.0, 2.0, 3.0, 10.0],), ([0.0, 2.0, 2.0],), ([None],)], "v array<double>")
    got = [r[0] for r in df.select(tx.lower_median(F.col("v"))).collect()]
    assert got == [2.0, 2.0, None]
