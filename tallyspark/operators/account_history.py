"""The periods in which a user's account details held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.timetext import utc_date

DETAILS = {
    "stars": "data_rating_stars",
    "business_name": "data_business_name",
    "business_category": "data_business_category",
    "phone": "data_phone",
    "app_language": "data_app_language",
}


def account_history(snapshots: DataFrame) -> DataFrame:
    """One row per run of a user's consecutive snapshots with equal details.

    ``snapshots`` are staged account snapshots with their raw ``data`` text.
    Those without a user or a time are left out; of several at one instant,
    the one with the greatest ``doc_id``, then text, counts.

    Snapshots are compared within each user and day, then each day with the
    user's day before, so that a user with very many snapshots is not sorted
    in one task.
    """
    details = F.struct(*[F.col(source).alias(name) for name, source in DETAILS.items()])
    known = snapshots.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
    counted = known.groupBy("user_id", F.col("timestamp").alias("time")).agg(
        F.max_by(details, F.struct("doc_id", "data")).alias("details")
    )

    in_day = Window.partitionBy("user_id", "day").orderBy("time")
    before = F.lag("details").over(in_day)
    changed = (before.isNotNull() & ~F.col("details").eqNullSafe(before)).cast("long")
    counted = counted.withColumn("day", utc_date("time")).withColumn("changed", changed)
    counted = counted.withColumn("changes", F.sum("changed").over(in_day))

    by_day = Window.partitionBy("user_id").orderBy("day")
    days = counted.groupBy("user_id", "day").agg(
        F.min_by("details", "time").alias("first"),
        F.max_by("details", "time").alias("last"),
        F.sum("changed").alias("changes"),
    )
    new_day = (~F.col("first").eqNullSafe(F.lag("last").over(by_day))).cast("long")
    days = days.withColumn("new_day", new_day)
    first_run = F.sum(F.col("new_day") + F.col("changes")).over(by_day) - F.col("changes")
    days = days.select("user_id", "day", first_run.alias("first_run"))

    runs = (
        counted.join(days, ["user_id", "day"])
        .groupBy("user_id", (F.col("first_run") + F.col("changes")).alias("run"))
        .agg(
            F.min("time").alias("valid_from"),
            F.min_by("details", "time").alias("details"),
            F.count(F.lit(1)).alias("snapshots"),
        )
    )
    following = runs.select("user_id", (F.col("run") - 1).alias("run"), F.col("valid_from").alias("valid_to"))
    return runs.join(following, ["user_id", "run"], "left").select(
        "user_id", "valid_from", "valid_to", "details.*", "snapshots"
    )
