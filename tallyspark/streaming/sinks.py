"""A keyed Parquet table that micro-batches write to.

Streaming aggregations in ``update`` mode emit, per micro-batch, the full
current values of the keys that changed. The table keeps them in three places:

* ``changes/batch=<n>``: the rows of micro-batch n. Replaying a batch after a
  restart replaces its own folder, so nothing is lost or counted twice, and
  the cost of a batch follows the keys it changes.
* ``snapshots/<n>``: one row per key as of batch n, written every few batches.
* ``ready``: the numbers of the snapshots that are complete. A number is
  added only after its snapshot is written, so readers never see half of one.

The table's rows are those of the last complete snapshot and of the changes
after it, the latest row of each key winning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.timetext import utc_date

BATCH = "batch"
BEFORE_FIRST_BATCH = -1
SNAPSHOT_EVERY = 50


class KeyedTable:
    """The keyed table at ``path``, holding one row of ``schema`` per value of ``keys``.

    Keys compare NULL-safely, so a NULL key is a key like any other. A
    snapshot is written every ``snapshot_every`` batches; it costs a pass over
    the whole table, so raise the number for large tables and small batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], snapshot_every: int | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.snapshot_every = list(keys), snapshot_every or SNAPSHOT_EVERY
        # Folders written by this object, with the first snapshot that makes each needless.
        self.written: list[tuple[int, str]] = []

    def create(self) -> None:
        """Make the table readable before its first batch; an existing table keeps its rows."""
        empty = self.spark.createDataFrame([], self.schema)
        empty.write.mode("overwrite").parquet(self._changes(BEFORE_FIRST_BATCH))
        empty.write.mode("overwrite").parquet(self._snapshot(BEFORE_FIRST_BATCH))
        self._mark_ready(BEFORE_FIRST_BATCH)

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Take the rows of one micro-batch, at most one per key."""
        self._write(rows, self._changes(batch), batch)
        last = self._last_snapshot()
        if batch - last >= self.snapshot_every:
            self._write(self.read(), self._snapshot(batch), batch + 1)
            self._mark_ready(batch)
            # The last snapshot stays for jobs that are reading it.
            self._remove_before(last)

    def rows_of(self, batch: int) -> DataFrame:
        """The rows that micro-batch ``batch`` wrote, until a later snapshot replaces them."""
        return self.spark.read.schema(self.schema).parquet(self._changes(batch))

    def read(self) -> DataFrame:
        """One row per key, with its latest values."""
        last = self._last_snapshot()
        snapshot = self.spark.read.schema(self.schema).parquet(self._snapshot(last))
        with_batch = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        changes = self.spark.read.schema(with_batch).parquet(f"{self.path}/changes").where(F.col(BATCH) > last)
        rows = snapshot.withColumn(BATCH, F.lit(last).cast("long")).unionByName(changes)
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*self.schema.names), BATCH).alias("latest"))
        return latest.select("latest.*")

    def _changes(self, batch: int) -> str:
        return f"{self.path}/changes/{BATCH}={batch}"

    def _snapshot(self, batch: int) -> str:
        return f"{self.path}/snapshots/{batch}"

    def _last_snapshot(self) -> int:
        return self.spark.read.schema("snapshot long").parquet(f"{self.path}/ready").agg(F.max("snapshot")).first()[0]

    def _mark_ready(self, batch: int) -> None:
        mark = self.spark.range(batch, batch + 1, numPartitions=1).toDF("snapshot")
        mark.write.mode("append").parquet(f"{self.path}/ready")

    def _write(self, rows: DataFrame, folder: str, needless_from: int) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self.written.append((needless_from, folder))

    def _remove_before(self, snapshot: int) -> None:
        """Remove what this object wrote and ``snapshot`` has replaced."""
        needless = {folder for since, folder in self.written if since <= snapshot}
        self.written = [(since, folder) for since, folder in self.written if since > snapshot]
        for folder in needless:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


class DailyLog:
    """The rows that micro-batches brought, for reading back single UTC days of their ``time``.

    A folder per month keeps a backfill of years from making thousands of
    files. Within it each batch has its own folder, which a replay replaces, with
    rows sorted by day, so that reading a day skips what other days' batches wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.rows = spark, path.rstrip("/"), schema
        stored = [T.StructField("day", T.DateType()), T.StructField("month", T.StringType()), T.StructField(BATCH, T.LongType())]
        self.schema = T.StructType([*schema.fields, *stored])

    def create(self) -> None:
        """Make the log readable before its first batch; an existing log keeps its rows."""
        self.write_batch(self.spark.createDataFrame([(None,) * len(self.rows)], self.rows), BEFORE_FIRST_BATCH)

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Take the rows of one micro-batch."""
        rows = rows.withColumn("day", utc_date("time")).withColumn("month", F.date_format("day", "yyyy-MM")).withColumn(BATCH, F.lit(batch).cast("long"))
        writer = rows.sortWithinPartitions("month", BATCH, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month", BATCH).parquet(self.path)

    def around(self, rows: DataFrame, batch: int, reach: int) -> DataFrame:
        """What is stored for the days within ``reach`` microseconds of ``rows``; ``new`` marks those of ``batch``."""
        times = [F.timestamp_micros(F.unix_micros("time") + shift) for shift in {-reach, 0, reach}]
        found = rows.select(F.explode(F.array(*map(utc_date, times))).alias("day")).distinct()
        # At most one row per calendar day.
        days = found.select("day", F.date_format("day", "yyyy-MM").alias("month")).collect()
        # The folder of rows without a time holds one row, so there is always something to read.
        folders = ",".join(["__HIVE_DEFAULT_PARTITION__", *sorted({row.month for row in days})])
        stored = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(f"{self.path}/month={{{folders}}}")
        wanted = F.col("day").isin([row.day for row in days])
        return stored.where(wanted).withColumn("new", F.col(BATCH) == batch).select(*self.rows.names, "new")
