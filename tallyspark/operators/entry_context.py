"""Ledger entries with what was known of their user at that moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.timetext import parse_feed_time
from tallyspark.operators.dealing import TASK, dealt, from_other_tasks

ACCOUNT = ("stars", "business_category", "app_language")
DEVICE = {"device_model": "device_model", "app_version": "app_version", "city": "city_geoIp"}


def entries_in_context(entries: DataFrame, periods: DataFrame, events: DataFrame) -> DataFrame:
    """Each staged entry with its user's account details and device as of its time.

    ``periods`` are those of :func:`tallyspark.operators.account_history.account_history`,
    ``events`` raw app events. The account details are those of the period that
    holds the entry's time; the device is that of the last event up to it (of
    several at one instant, the greatest ``event_id``). Both are NULL for an
    entry without a user or a time, or with nothing before it.

    The three tables are laid along one line of time per user, and each entry
    takes the last details and the last device before it. So every row is
    sorted once, and a user with very many rows is spread over many tasks.
    """
    known = periods.select("user_id", F.col("valid_from").alias("time"), F.struct(*ACCOUNT).alias("account"))
    device = F.struct(*[F.col(source).alias(name) for name, source in DEVICE.items()])
    seen = events.select("user_id", parse_feed_time("event_timestamp").alias("time"), "event_id", device.alias("device"))
    entry = F.struct("doc_id", F.col("data_transaction_type").alias("transaction_type"), F.col("data_amount").alias("amount"))
    asked = entries.select(F.col("data_user_id").alias("user_id"), F.col("timestamp").alias("time"), entry.alias("entry"))
    line = known.unionByName(seen, allowMissingColumns=True).dropna(subset=["user_id", "time"]).unionByName(asked, allowMissingColumns=True)

    # At one instant, details and events come before entries.
    order = [F.col("time"), F.col("entry").isNotNull(), F.col("event_id")]
    rows = dealt(line, [F.col("user_id"), *order, F.col("entry.doc_id")])
    so_far = Window.partitionBy("user_id", TASK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({name: F.last(name, ignorenulls=True).over(so_far) for name in ("account", "device")})
    held = [_latest(name).alias(f"last_{name}") for name in ("account", "device")]
    passed = {f"earlier_{name}": (F.last(f"last_{name}", ignorenulls=True), True) for name in ("account", "device")}
    rows = from_other_tasks(rows, ["user_id"], held, passed).where(F.col("entry").isNotNull())
    # A group is taken whole, so a NULL in a later row never gives way to an earlier value.
    groups = {name: F.coalesce(name, f"earlier_{name}") for name in ("account", "device")}
    return rows.withColumns(groups).select(
        "entry.doc_id", F.col("time").alias("timestamp"), "user_id", "entry.transaction_type", "entry.amount", "account.*", "device.*"
    )


def _latest(name: str) -> Column:
    """Aggregate: the task's last value of a column that has been carried forward."""
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct("time", F.col("entry").isNotNull(), "event_id")))
