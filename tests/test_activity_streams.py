"""Sessions, silences and steps before entries against plain loops, over whole feeds and across restarts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tallyspark import catalog
from tallyspark.sources.feeds import RAW_SCHEMAS
from tallyspark.streaming import activity
from tallyspark.streaming import jobs as streams

from .conftest import extract_folder
from .feeds import ledger_rows

AS_OF = datetime(2022, 6, 1)


def by_user(rows):
    users = defaultdict(list)
    for user, *row in rows:
        users[user].append(tuple(row))
    return {user: sorted(rows) for user, rows in users.items()}


def plain_sessions(entries, events):
    found = Counter()
    for user, rows in by_user({(e.user_id, e.time, e.event_id) for e in events}).items():
        runs = []
        for time, _ in rows:
            if not runs or time - runs[-1][-1] >= timedelta(minutes=30):
                runs.append([])
            runs[-1].append(time)
        found.update((user, run[0], run[-1], len(run)) for run in runs)
    return found


def plain_spells(entries, events):
    found, wait = Counter(), timedelta(days=30)
    for user, rows in by_user({(r.user_id, r.time) for r in [*entries, *events]}).items():
        for (time,), following in zip(rows, [*rows[1:], (None,)]):
            if time + wait <= AS_OF and (following[0] is None or following[0] > time + wait):
                found[(user, time, time + wait, following[0])] += 1
    return found


def plain_steps(entries, events):
    users = by_user({(e.user_id, e.time, e.event_id, e.event_name) for e in events})
    found = Counter()
    for entry in entries:
        near = [e for e in users.get(entry.user_id, []) if timedelta(0) <= entry.time - e[0] <= timedelta(minutes=10)]
        last = near[-1] if near else (None, None, None)
        found[(entry.doc_id, entry.user_id, entry.time, len(near), last[2], last[0])] += 1
    return found


JOBS = {
    "sessions": (
        lambda ledger, events: activity.session_stream(events),
        activity.sessions,
        plain_sessions,
        catalog.app_sessions,
    ),
    "silences": (
        activity.activity_stream,
        lambda table: activity.inactive_spells(table, AS_OF),
        plain_spells,
        catalog.inactive_users,
    ),
    "steps": (
        activity.entry_steps_stream,
        activity.entry_steps,
        plain_steps,
        catalog.entries_after_events,
    ),
}


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def expected(plain, ledger, events):
    return plain(activity.timed_entries(ledger).collect(), activity.timed_events(events).collect())


@pytest.mark.parametrize("name", JOBS)
def test_whole_feeds(spark, name):
    folder = extract_folder("odd")
    _, _, plain, query = JOBS[name]
    found = Counter(map(tuple, query(spark, folder).collect()))
    assert found == expected(plain, catalog._ledger(spark, folder), catalog._events(spark, folder))
    assert found


def _event(event_id, time, user="u1"):
    return (event_id, f"step_{event_id}", time, user, None, None, None, None, None)


# Made up for the test: what arrives in three deliveries, the later ones with late rows and copies.
EVENTS = [
    [_event(1, "2022-01-01 23:40:00"), _event(2, "2022-01-02 00:20:00"), _event(3, "2022-01-02 00:50:00"), _event(4, "2022-03-05 10:00:00")],
    [_event(5, "2022-01-01 23:58:00.000001"), _event(1, "2022-01-01 23:40:00"), _event(6, None), _event(7, "2022-03-05 10:00:00", None)],
    [_event(8, "2022-01-02 00:49:59.999999"), _event(9, "2022-03-05 10:00:00"), _event(10, "1969-12-31 23:59:59.5")],
]
ENTRIES = [
    [("u1", 1, "credit", "2022-01-02 00:05:00"), ("u1", 1, "credit", "2022-03-05 10:10:00"), ("u2", 1, "debit", "2022-01-02 00:05:00")],
    [("u1", 1, "credit", "2022-03-05 10:10:00.000001"), ("u1", 2, "other", None)],
    [("u1", 1, "credit", "2022-02-01 00:50:00"), ("u1", 1, "credit", "2022-01-02 00:05:00"), (None, 2, "debit", "2022-01-02 00:05:00")],
]


@pytest.mark.parametrize("name", JOBS)
def test_late_rows_and_a_crash(spark, scratch, monkeypatch, name):
    make, read, plain, _ = JOBS[name]
    for i, rows in enumerate(zip(map(ledger_rows, ENTRIES), EVENTS)):
        for feed, part in zip(("ledger_feed", "app_analytics"), rows):
            spark.createDataFrame(part, RAW_SCHEMAS[feed]).coalesce(1).write.parquet(f"{scratch}/{feed}/part{i}")

    def job():
        return make(*[streams.read_feed_stream(spark, f"{scratch}/{feed}/*", feed, 1) for feed in ("ledger_feed", "app_analytics")])

    # The second batch stores what arrived and stops before the table has its changes.
    with monkeypatch.context() as broken:
        write = streams.KeyedTable.write_batch

        def stop(self, rows, batch):
            if batch == 1:
                raise OSError("the job stops here")
            write(self, rows, batch)

        broken.setattr(streams.KeyedTable, "write_batch", stop)
        with pytest.raises(Exception, match="the job stops here"):
            streams.run_to_end(job().start(scratch + "/table", scratch + "/checkpoint"))
    for _ in range(2):  # the second run finds nothing new
        streams.run_to_end(job().start(scratch + "/table", scratch + "/checkpoint"))

    found = Counter(map(tuple, read(job().table(scratch + "/table").read()).collect()))
    whole = [spark.read.schema(RAW_SCHEMAS[feed]).parquet(f"{scratch}/{feed}/*") for feed in ("ledger_feed", "app_analytics")]
    assert found == expected(plain, *whole)
    assert len(found) > 2
