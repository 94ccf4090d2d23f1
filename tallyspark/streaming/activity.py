"""Streams that follow what users do over time: visits, silence, and steps before an entry.

Late rows count in full here, however late, so nothing can be closed for good
by a watermark. Instead, time is cut into slots short enough that a slot's
rows can be summed up without knowing the rest, and the results are put
together from the slots:

* Two events in the same half hour always belong to the same session, so a
  session is a chain of half hours, each with its first and last event.
* Two activities in the same 30 days never have a silence of 30 days between
  them, so silences lie between one slot's last activity and the next one's first.

Sessions and steps before entries keep no streaming state. Arrived rows are
stored by day, and a batch reads the days that its own rows fall on; a day
that has passed is read again only if a late row changes it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.timetext import parse_feed_time, timestamp_literal
from tallyspark.operators import transactions as tx
from tallyspark.operators.accounts import AsOf
from tallyspark.plans import staging
from tallyspark.streaming.jobs import FeatureStream
from tallyspark.streaming.sinks import DailyLog

MINUTE = 60_000_000
SESSION_GAP = 30 * MINUTE
INACTIVE_AFTER = 30 * 24 * 60 * MINUTE
BEFORE_ENTRY = 10 * MINUTE


def _slot(length: int) -> Column:
    """The start of the slot of ``length`` microseconds that holds a row's time, in microseconds."""
    micros = F.unix_micros("time")
    return micros - F.pmod(micros, F.lit(length))


def _later(time: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + micros)


@dataclass(frozen=True)
class DailyStream(FeatureStream):
    """A table that each batch brings up to date from the days its rows fall on.

    ``aggregated`` holds the arriving rows with their ``time``. ``finish`` gets
    all rows stored for those days, with ``new`` marking those of the batch,
    and returns the table's rows that the new ones change. ``reach`` is how far
    a row's influence extends, in microseconds; days within it are read too.
    """

    reach: int = 0

    def table(self, path: str):
        arriving = self.aggregated.withColumn("new", F.lit(True))
        return self._keyed(path, self.finish(arriving).schema)

    def batch_writer(self, path: str) -> Callable[[DataFrame, int], None]:
        table = self.table(path)
        log = DailyLog(self.aggregated.sparkSession, f"{path}/arrived", self.aggregated.schema)
        table.create()
        log.create()

        def write(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                log.write_batch(batch, batch_id)
                table.write_batch(self.finish(log.around(batch, batch_id, self.reach)), batch_id)
            finally:
                batch.unpersist()

        return write


def timed_events(events: DataFrame) -> DataFrame:
    """App events with a user and a readable time."""
    timed = events.select("user_id", parse_feed_time("event_timestamp").alias("time"), "event_id", "event_name")
    return timed.dropna(subset=["user_id", "time"])


def timed_entries(ledger: DataFrame) -> DataFrame:
    """Raw ledger rows with a user and a readable time."""
    entries = staging.stage_ledger(ledger, leaves=[tx.USER])
    return entries.select(F.col(tx.USER).alias("user_id"), F.col(tx.TIME).alias("time"), "doc_id").dropna(subset=["user_id", "time"])


# --- sessions ----------------------------------------------------------------


def session_stream(events: DataFrame) -> DailyStream:
    """Keep each user's half hours of app use up to date; :func:`sessions` joins them up.

    Events with the same ``event_id`` are copies and count once.
    """

    def finish(rows: DataFrame) -> DataFrame:
        slots = rows.groupBy("user_id", _slot(SESSION_GAP).alias("slot")).agg(
            F.min("time").alias("started"), F.max("time").alias("ended"), F.count_distinct("event_id").alias("events"), F.bool_or("new").alias("new")
        )
        return slots.where("new").drop("new")

    return DailyStream(timed_events(events).drop("event_name"), finish, ("user_id", "slot"))


def sessions(slots: DataFrame) -> DataFrame:
    """``user_id, started, ended, events``: sessions at least 30 minutes apart.

    A user has at most 48 slots a day, however many events they hold.
    """
    by_time = Window.partitionBy("user_id").orderBy("slot")
    silence = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(by_time))
    opened = slots.withColumn("opens", F.coalesce(silence >= SESSION_GAP, F.lit(True)).cast("long"))
    numbered = opened.withColumn("session", F.sum("opens").over(by_time))
    found = numbered.groupBy("user_id", "session").agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"))
    return found.drop("session")


# --- silence -----------------------------------------------------------------


def activity_stream(ledger: DataFrame, events: DataFrame) -> FeatureStream:
    """Keep each user's first and last activity in every 30 days up to date; :func:`inactive_spells` reads it."""
    active = timed_entries(ledger).select("user_id", "time").union(timed_events(events).select("user_id", "time"))
    slots = active.groupBy("user_id", _slot(INACTIVE_AFTER).alias("slot")).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    return FeatureStream(slots, lambda changed: changed, ("user_id", "slot"))


def inactive_spells(slots: DataFrame, as_of: AsOf = None) -> DataFrame:
    """``user_id, inactive_since, reported_at, returned_at``: silences of more than 30 days.

    A silence is reported once its 30 days have passed by ``as_of``, so reading
    the table later reports users of whom nothing more has arrived. Activity
    that arrives late shortens, splits or withdraws a report.
    """
    returned = F.lead("first").over(Window.partitionBy("user_id").orderBy("slot"))
    spells = slots.select("user_id", F.col("last").alias("inactive_since"), _later("last", INACTIVE_AFTER).alias("reported_at"), returned.alias("returned_at"))
    silent = F.col("returned_at").isNull() | (F.col("returned_at") > F.col("reported_at"))
    return spells.where(silent & (F.col("reported_at") <= timestamp_literal(as_of)))


# --- steps before an entry ---------------------------------------------------


def entry_steps_stream(ledger: DataFrame, events: DataFrame) -> DailyStream:
    """Keep what each user did in the ten minutes before each ledger entry up to date.

    The table has a row per distinct entry, with ``copies`` counting its feed
    rows; :func:`entry_steps` lists them. Whichever feed is ahead, the entry's
    row is worked out again when an event of its ten minutes arrives.
    """
    rows = timed_entries(ledger).unionByName(timed_events(events), allowMissingColumns=True)
    # A late event changes entries of the next slot, which need all events since the slot before.
    return DailyStream(rows, _steps, ("user_id", "entry_time", "doc_id"), reach=2 * BEFORE_ENTRY)


def _steps(rows: DataFrame) -> DataFrame:
    """Entries of slots with new rows, each with its events.

    Events are laid out in time once for each slot of ten minutes that they can
    count for. An entry's events are those counted up to it, less those counted
    before its ten minutes began, so no entry is paired with single events.
    """
    slot = _slot(BEFORE_ENTRY)
    place = ["user_id", "slot"]
    events = rows.where(F.col("event_id").isNotNull()).withColumn("slot", F.explode(F.array(slot, slot + BEFORE_ENTRY)))
    events = events.groupBy(*place, "event_id").agg(F.min("time").alias("at"), F.min("event_name").alias("event_name"), F.bool_or("new").alias("new"))
    entries = rows.where(F.col("doc_id").isNotNull()).groupBy("user_id", slot.alias("slot"), "time", "doc_id")
    entries = entries.agg(F.count(F.lit(1)).alias("copies"), F.bool_or("new").alias("new"))
    # Order at one instant: the start of an entry's ten minutes, events, the entry.
    marks = F.explode(F.array(F.struct(_later("time", -BEFORE_ENTRY).alias("at"), F.lit(0).alias("turn")), F.struct(F.col("time").alias("at"), F.lit(2).alias("turn"))))
    entries = entries.withColumn("mark", marks).select("*", "mark.*").drop("mark")
    line = entries.unionByName(events.withColumn("turn", F.lit(1)), allowMissingColumns=True)

    so_far = Window.partitionBy(*place).orderBy("at", "turn", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    step = F.when(F.col("turn") == 1, F.struct(F.col("event_name").alias("name"), F.col("at").alias("time")))
    line = line.withColumns({
        "changed": F.bool_or("new").over(Window.partitionBy(*place)),
        "count": F.count("event_id").over(so_far),
        "step": F.last(step, ignorenulls=True).over(so_far),
    })
    is_entry = F.col("turn") == 2
    found = line.where((F.col("turn") != 1) & F.col("changed")).groupBy("user_id", F.col("time").alias("entry_time"), "doc_id").agg(
        F.max("copies").alias("copies"),
        (F.max(F.when(is_entry, F.col("count"))) - F.max(F.when(~is_entry, F.col("count")))).alias("events"),
        F.max(F.when(is_entry, F.struct("step.time", "step.name"))).alias("last"),
    )
    last = F.when(F.col("events") > 0, F.col("last"))
    return found.select("doc_id", "user_id", "entry_time", "copies", "events", last["name"].alias("last_event"), last["time"].alias("last_event_time"))


def entry_steps(table: DataFrame) -> DataFrame:
    """One row per ledger row, from the table of :func:`entry_steps_stream`."""
    return table.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")
