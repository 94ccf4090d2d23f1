"""The user profile as it stood at each of many instants, from one pass over the feeds.

Each feed row is first added up with the rows that enter the profile at the
same instant. Running totals over these sums give a user's profile wherever it
changes, and only finished profiles are repeated for the instants in between.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.timetext import (
    days_between,
    epoch_seconds_to_timestamp,
    epoch_seconds_to_utc_date,
    month_of_year,
    parse_feed_time,
    timestamp_literal,
    utc_date,
)
from tallyspark.operators import accounts as acc
from tallyspark.operators import devices as dev
from tallyspark.operators import transactions as tx
from tallyspark.plans.profile import PROFILE_COLUMNS


def profiles_as_of(entries: DataFrame, accounts: DataFrame, events: DataFrame, instants: Sequence[acc.AsOf]) -> DataFrame:
    """The 19-column profile at each of the ascending ``instants``, which ``created_at`` names.

    A profile covers the rows whose time is earlier than its instant; rows
    without a time count in none.
    """
    literals = [timestamp_literal(instant) for instant in instants]

    def dated(rows: DataFrame, time: Column) -> DataFrame:
        """Rows before the last instant, with the position of the first one after their ``time``."""
        # An exploded column is computed once per row, however often it is compared.
        known = rows.select("*", F.explode(F.array(time)).alias("known")).where(F.col("known") < literals[-1])
        return known.withColumn("since", reduce(add, [(F.col("known") >= instant).cast("int") for instant in literals]))

    months = tx.per_month(dated(entries, F.col(tx.TIME)), month_of_year(F.col("known")), "since")
    snapshots = dated(accounts, F.col("timestamp")).groupBy("user_id", "since").agg(
        F.sum(acc.STARS).alias("stars"),
        F.count(acc.STARS).alias("rated"),
        F.max(acc.ACTIVITY).alias("active"),
        F.min(acc.SIGNUP).alias("signup"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    by_time = Window.partitionBy("user_id").orderBy("since")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {"stars": F.sum, "rated": F.sum, "active": F.max, "signup": F.min, "snapshots": F.sum}
    changes = (
        months.unionByName(snapshots, allowMissingColumns=True)
        .select(
            "user_id",
            "since",
            F.lead("since", 1, len(literals)).over(by_time).alias("until"),
            *[total(name).over(so_far).alias(name) for name, total in running.items()],
            *tx.running_totals(so_far),
        )
        # Of rows that enter at one instant, the last has the totals of all.
        .where((F.col("since") < F.col("until")) & (F.col("snapshots") > 0) & tx.has_credit_and_debit())
        .withColumn("rating", F.try_divide("stars", "rated"))
    )

    # The first event of all is the first one at every instant after it.
    first = dev.first_device(time=F.col("known"))
    devices = dated(events, parse_feed_time("event_timestamp")).groupBy("user_id").agg(first, F.min("since").alias("seen"))

    start = F.greatest("since", "seen")
    today = utc_date("created_at")
    return (
        changes.join(devices, "user_id")
        .where(start < F.col("until"))
        .select("*", *tx.running_medians(), *dev.device_columns())
        .withColumn("instant", F.explode(F.sequence(start, F.col("until") - 1)))
        .withColumn("created_at", F.element_at(F.array(*literals), F.col("instant") + 1))
        .withColumn("user_last_activity", epoch_seconds_to_timestamp("active"))
        .withColumn("days_since_last_activity", days_between(epoch_seconds_to_utc_date("active"), today))
        .withColumn("days_since_signup", days_between(epoch_seconds_to_utc_date("signup"), today))
        .select(*PROFILE_COLUMNS)
    )
