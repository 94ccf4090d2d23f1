"""Per-user device profile from the analytics feed.

A user's language, city, app version and phone model are taken together from
one event, the user's first: ordered by event time (NULL last), then event
id. ``min_by`` over a struct keeps the four values of that single row, NULLs
included, and being an ordinary aggregate it combines partially on the map
side, so a user with millions of events moves one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.timetext import parse_feed_time

DEVICE_FIELDS = {
    "language": "device_language",
    "city": "city_geoIp",
    "app_version": "app_version",
    "phone_model": "device_model",
}


def first_event_order(time: Column | None = None) -> Column:
    """Sort key of an event: timed before untimed, then time, then id. ``time`` is the event's time, if already parsed."""
    ts = parse_feed_time("event_timestamp") if time is None else time
    return F.struct(ts.isNull().alias("untimed"), ts.alias("ts"), F.col("event_id").alias("id"))


def device_attributes() -> Column:
    return F.struct(*[F.col(src).alias(name) for name, src in DEVICE_FIELDS.items()])


def first_device(rows: Column | None = None, time: Column | None = None) -> Column:
    """Aggregate: the device attributes of the first event (of ``rows``), by :func:`first_event_order`."""
    order = first_event_order(time)
    if rows is not None:
        order = F.when(rows, order)
    return F.min_by(device_attributes(), order).alias("first")


def device_columns() -> list[Column]:
    """The four attribute columns of an aggregated ``first`` struct."""
    return [F.col("first").getField(n).alias(n) for n in DEVICE_FIELDS]


def device_profile(events: DataFrame) -> DataFrame:
    """Attributes of each user's first event; NULL user is one group."""
    first = events.groupBy("user_id").agg(first_device())
    return first.select("user_id", *device_columns())
