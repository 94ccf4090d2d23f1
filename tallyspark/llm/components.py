"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shared import written

#: How many tasks the links of one node are dealt to.
SHARES = 16


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: non-NULL integers).

    ``component`` is the smallest node reachable. In turn, each node's larger
    neighbours and then its smaller ones are linked to the smallest of them,
    until every component is a star around its smallest node. The number of
    rounds grows with the logarithm of the longest path. Each round is written
    to the shared folder, so a lost executor costs that round only.
    """
    links = written(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links",
    )
    before = None
    while (state := _state(links)) != before:
        before = state
        links = written(_small_star(_large_star(links)), "component-links")
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _joined(both.filter("b > a"), smallest).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = _joined(links, smallest).filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def _joined(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """``links`` with the row of ``smallest`` for ``a``.

    A node may have a third of all links. They are dealt to ``SHARES`` tasks,
    each of which gets a copy of the node's one row.
    """
    copies = smallest.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    return links.withColumn("share", F.pmod(F.xxhash64("b"), F.lit(SHARES).cast("long"))).join(copies, ["a", "share"]).drop("share")
