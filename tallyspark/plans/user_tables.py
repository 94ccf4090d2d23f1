"""The staged feeds stored by user, so that per-user jobs need not move their rows.

All tables are cut into the same number of buckets by a hash of the user. Spark
then groups and joins them by user as they lie, bucket by bucket.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many tasks write one bucket. A single user may own a large share of all rows.
WRITERS = 4


def store_by_user(table: DataFrame, user: str, path: str, buckets: int) -> DataFrame:
    """Write ``table`` to ``path`` in ``buckets`` by ``user``, replacing what it held, and read it back.

    Tables written with the same ``buckets`` can be grouped by their user and
    joined to each other by it without an exchange. Rows without a user are
    kept. The table is also known to the session's catalog, under a name made
    from its path.
    """
    name = "by_user_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    bucket = F.pmod(F.hash(user), F.lit(buckets))
    share = F.pmod(F.monotonically_increasing_id(), F.lit(WRITERS))
    dealt = table.withColumn("_share", share).repartition(buckets * WRITERS, bucket, "_share").drop("_share")
    writer = dealt.write.mode("overwrite").format("parquet").option("path", path)
    writer.bucketBy(buckets, user).sortBy(user).saveAsTable(name)
    return table.sparkSession.table(name)


def rows_per_user(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``user_id`` and a count per table, from ``name: (table, its user column)``; no user is one row."""
    counted = [
        table.groupBy(F.col(user).alias("user_id")).agg(*[(F.count(F.lit(1)) if n == name else F.lit(0).cast("bigint")).alias(n) for n in tables])
        for name, (table, user) in tables.items()
    ]
    return reduce(DataFrame.unionByName, counted).groupBy("user_id").agg(*[F.sum(name).alias(name) for name in tables])
