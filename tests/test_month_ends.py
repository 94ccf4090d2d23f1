"""Profiles at several instants equal profiles over the rows known by then."""

from tallyspark.functions.timetext import parse_feed_time, timestamp_literal
from tallyspark.plans import month_ends, staging
from tallyspark.plans import profile as prof
from tallyspark.sources.feeds import FEEDS, read_feed

from .compare import assert_same_rows
from .conftest import extract_folder

INSTANTS = ["2020-03-01 00:00:00", "2021-01-01 00:00:00", "2022-06-01 00:00:00"]


def test_each_profile_covers_the_rows_before_its_instant(spark):
    ledger, accounts, events = [read_feed(spark, extract_folder("odd"), feed) for feed in FEEDS]
    got = month_ends.profiles_as_of(
        staging.ledger_entries(ledger), staging.account_fields(accounts), events, INSTANTS
    ).collect()
    expected = []
    for instant in INSTANTS:
        until = timestamp_literal(instant)
        known = [feed.where(parse_feed_time(time) < until) for feed, time in
                 ((ledger, "timestamp"), (accounts, "timestamp"), (events, "event_timestamp"))]
        expected += prof.user_profile(
            staging.ledger_entries(known[0]), staging.account_fields(known[1]), known[2], instant
        ).collect()
    assert expected
    assert_same_rows(got, expected, "profiles")


def test_more_instants_do_not_read_or_add_up_the_feeds_more_often(spark):
    """Times are parsed once per row, and sums are not repeated for every later instant before they are added up."""
    ledger, accounts, events = [read_feed(spark, extract_folder("odd"), feed) for feed in FEEDS]
    rows = staging.ledger_entries(ledger), staging.account_fields(accounts), events

    def plan(instants):
        return month_ends.profiles_as_of(*rows, instants)._jdf.queryExecution().optimizedPlan().toString()

    few, many = plan(INSTANTS[1:]), plan([f"{year}-01-01 00:00:00" for year in range(2000, 2023)])
    assert few.count("RLIKE") == many.count("RLIKE") > 0
    assert "sequence(" in many
    assert many.index("sequence(") < many.index("Aggregate")
    assert "sequence(" not in many[many.index("Aggregate") :]
