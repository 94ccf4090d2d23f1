"""Structured Streaming versions of the staging and feature jobs.

Feeds are read as file streams in arrival order. No watermark is set: a late
row (one whose time is earlier than rows already read) counts in full, so the
state holds one entry per key (per user, or per user and month), never per
row, and each micro-batch is pre-aggregated on the map side before it
reaches the state store, which absorbs heavy users.

* Staging and quarantine append to Parquet through the file sink, whose
  commit log makes output exactly-once across restarts.
* Feature jobs are built-in streaming aggregations in ``update`` mode whose
  changed keys go to a :class:`tallyspark.streaming.sinks.KeyedTable`.
* The profile job reads the three feeds as one union stream, so a single
  aggregation per user keeps every feature and a single writer merges the
  users whose profile changed.

Progress lives in each query's checkpoint folder; restarting with the same
folder resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyspark.functions.timetext import calendar_month, month_of_year, to_utc_datetime
from tallyspark.operators import accounts as acc
from tallyspark.operators import devices as dev
from tallyspark.operators import transactions as tx
from tallyspark.operators.normalize import malformed_rows
from tallyspark.plans import quality, staging
from tallyspark.plans.profile import PROFILE_COLUMNS
from tallyspark.sources.feeds import (
    ACCOUNTS,
    ANALYTICS,
    LEDGER,
    LEDGER_DATA_SCHEMA,
    RAW_SCHEMAS,
)
from tallyspark.streaming.sinks import KeyedTable


def read_feed_stream(
    spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A feed's export files as a stream, in arrival order.

    ``path`` is a folder the exports land in, or a single export file.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        # A file source lists folders; a one-name glob selects just this file.
        folder, name = path.rsplit("/", 1)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stage_ledger_stream(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Decode and type each arriving entry and append it to the staged table."""
    staged = staging.stage_ledger(stream)
    return _start(staged.writeStream.format("parquet").option("path", table), checkpoint, available_now)


def quarantine_stream(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append arriving entries whose JSON cell is malformed, raw, to a table."""
    bad = malformed_rows(stream, "data").select(
        "doc_id", F.col("timestamp").alias("raw_timestamp"), F.col("data").alias("bad_data")
    )
    return _start(bad.writeStream.format("parquet").option("path", table), checkpoint, available_now)


@dataclass(frozen=True)
class FeatureStream:
    """A streaming aggregation and the keyed table that it keeps up to date.

    ``finish`` turns the aggregates of changed keys into rows of the table.
    """

    aggregated: DataFrame
    finish: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...] = ("user_id",)

    def table(self, path: str) -> KeyedTable:
        """The table at ``path``, for writing and reading."""
        return self._keyed(path, self.finish(self.aggregated).schema)

    def _keyed(self, path: str, schema: StructType) -> KeyedTable:
        return KeyedTable(self.aggregated.sparkSession, path, schema, self.keys)

    def start(self, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Start, or resume, writing each batch's changed keys to the table at ``path``."""
        writer = self.aggregated.writeStream.outputMode("update").foreachBatch(self.batch_writer(path))
        return _start(writer, checkpoint, available_now)

    def batch_writer(self, path: str) -> Callable[[DataFrame, int], None]:
        """Make the table at ``path`` readable and return what writes a batch to it."""
        table = self.table(path)
        table.create()

        def write(batch: DataFrame, batch_id: int) -> None:
            table.write_batch(self.finish(batch), batch_id)

        return write


@dataclass(frozen=True)
class MonthlyFeatureStream(FeatureStream):
    """User features that take a second aggregation, over all months of a user.

    A stream can't chain two aggregations in ``update`` mode. So the months
    are kept in a keyed table of their own, below the features' table, and
    each batch gives ``finish`` all months of the users it changed. For that
    it reads the months' table once, which holds one row per user and month:
    give large tables few, large batches.
    """

    def batch_writer(self, path: str) -> Callable[[DataFrame, int], None]:
        features = self.table(path)
        months = KeyedTable(features.spark, f"{path}/months", self.aggregated.schema, ("user_id", "month"))
        features.create()
        months.create()

        def write(batch: DataFrame, batch_id: int) -> None:
            months.write_batch(batch, batch_id)
            changed = months.rows_of(batch_id).select("user_id").distinct()
            features.write_batch(self.finish(months.read().join(changed, "user_id", "left_semi")), batch_id)

        return write


def transaction_features_stream(stream: DataFrame) -> FeatureStream:
    """Keep the nine transaction features per user up to date.

    The table holds users with a credit and a debit; since counts only grow,
    a user who qualifies keeps qualifying.
    """
    entries = tx.with_bucket(staging.ledger_entries(stream))
    aggregated = entries.groupBy(F.col(tx.USER).alias("user_id")).agg(*tx.transaction_aggregates())

    def finish(batch: DataFrame) -> DataFrame:
        return tx.finish_summary(batch).where(tx.has_credit_and_debit())

    return FeatureStream(aggregated, finish)


def monthly_gmv_stream(stream: DataFrame) -> FeatureStream:
    """Keep per-user, per-month-of-year amount sums up to date."""
    entries = staging.ledger_entries(stream)
    aggregated = entries.groupBy(
        F.col(tx.USER).alias("user_id"), month_of_year(F.col(tx.TIME)).alias("month")
    ).agg(F.sum(tx.AMOUNT).alias("gmv"))
    return FeatureStream(aggregated, lambda changed: changed, ("user_id", "month"))


def user_activity_stream(stream: DataFrame, as_of=None) -> FeatureStream:
    """Keep the account features of every known user up to date."""
    as_of = to_utc_datetime(as_of)
    accounts = staging.account_fields(stream)
    aggregated = accounts.groupBy(acc.USER).agg(*acc.account_aggregates())

    def finish(batch: DataFrame) -> DataFrame:
        return acc.finish_accounts(batch, as_of).where(F.col(acc.USER).isNotNull())

    return FeatureStream(aggregated, finish)


def device_profile_stream(stream: DataFrame) -> FeatureStream:
    """Keep each user's first-event device attributes; earlier late events win."""
    aggregated = stream.groupBy("user_id").agg(dev.first_device())

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("user_id", *dev.device_columns())

    return FeatureStream(aggregated, finish)


def _feed_rows(feed: str) -> Column:
    return F.col("feed") == F.lit(feed)


def profile_union(ledger: DataFrame, accounts: DataFrame, events: DataFrame) -> DataFrame:
    """The three feeds as one stream of rows keyed by ``user_id``."""
    entries = staging.ledger_entries(ledger).select(
        F.lit(LEDGER).alias("feed"),
        F.col(tx.USER).alias("user_id"),
        tx.TIME,
        tx.AMOUNT,
        tx.KIND,
    )
    snapshots = staging.account_fields(accounts).select(
        F.lit(ACCOUNTS).alias("feed"), acc.USER, acc.STARS, acc.ACTIVITY, acc.SIGNUP
    )
    device = events.select(
        F.lit(ANALYTICS).alias("feed"),
        "user_id",
        "event_id",
        "event_timestamp",
        *dev.DEVICE_FIELDS.values(),
    )
    return entries.unionByName(snapshots, allowMissingColumns=True).unionByName(
        device, allowMissingColumns=True
    )


def profile_aggregates() -> list[Column]:
    """Every profile feature of a user in one aggregate over the union stream."""
    return [*tx.transaction_aggregates(_feed_rows(LEDGER)), *_account_and_device_aggregates()]


def _account_and_device_aggregates() -> list[Column]:
    return [
        *acc.account_aggregates(_feed_rows(ACCOUNTS)),
        F.count_if(_feed_rows(ACCOUNTS)).alias("_snapshots"),
        dev.first_device(_feed_rows(ANALYTICS)),
        F.count_if(_feed_rows(ANALYTICS)).alias("_events"),
    ]


def finish_profile(aggregated: DataFrame, as_of=None) -> DataFrame:
    """Profile rows of the users present in all three feeds."""
    return _profile_rows(aggregated, tx.summary_columns(), as_of)


def _profile_rows(aggregated: DataFrame, money: list[Column], as_of) -> DataFrame:
    qualified = aggregated.where(
        tx.has_credit_and_debit() & (F.col("_snapshots") > 0) & (F.col("_events") > 0)
    )
    columns = [
        F.col("user_id"),
        *acc.account_columns(as_of),
        *money,
        *dev.device_columns(),
    ]
    return qualified.select(*columns).select(*PROFILE_COLUMNS)


def user_profile_stream(union: DataFrame, as_of=None) -> FeatureStream:
    """Maintain the 19-column profile table, updating changed users in place."""
    as_of = to_utc_datetime(as_of)
    union = tx.with_bucket(union, _feed_rows(LEDGER))
    aggregated = union.groupBy("user_id").agg(*profile_aggregates())

    def finish(batch: DataFrame) -> DataFrame:
        return finish_profile(batch, as_of)

    return FeatureStream(aggregated, finish)


def calendar_profile_stream(union: DataFrame, as_of=None) -> MonthlyFeatureStream:
    """Maintain the profile whose monthly columns are computed over calendar months.

    Snapshots and events have no entry time, so they count in their user's
    month NULL, beside the entries without a readable time.
    """
    as_of = to_utc_datetime(as_of)
    months = union.groupBy("user_id", calendar_month(F.col(tx.TIME)).alias("month")).agg(
        *tx.month_aggregates(_feed_rows(LEDGER)), *_account_and_device_aggregates()
    )

    def finish(months: DataFrame) -> DataFrame:
        only_one = ("rating", "_last_activity_seconds", "earliest_signup", "first")
        users = months.groupBy("user_id").agg(
            *tx.month_totals(),
            *tx.calendar_medians(),
            *[F.any_value(name, ignoreNulls=True).alias(name) for name in only_one],
            *[F.sum(name).alias(name) for name in ("_snapshots", "_events")],
        )
        money = [F.col(name) for name in tx.TRANSACTION_FEATURES]
        return _profile_rows(users.where(tx.has_dated_entry()), money, as_of)

    return MonthlyFeatureStream(months, finish)


def quality_stream(feeds: dict[str, DataFrame]) -> FeatureStream:
    """Keep the number of rows that break each quality rule up to date, per feed."""
    flags = reduce(DataFrame.unionByName, [quality.broken_rules(feed, raw) for feed, raw in feeds.items()])
    counts = flags.groupBy("feed").agg(*quality.rule_counts())
    return FeatureStream(counts, quality.report_rows, ("feed", "rule"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
