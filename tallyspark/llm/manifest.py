"""A Merkle manifest of a table, with a proof for each row.

Every row is a leaf, the SHA-256 of its columns. Within each part of the table
(a language, say) runs of ``fanout`` neighbouring nodes are hashed into their
parent until one node is left; these subroots are then hashed in the same way
into the root. Whoever holds the root can check a row with its siblings alone.

A level is built by a pivot: conditional aggregates spread the children of a
parent over ``fanout`` slot columns. All columns joined make the parent's hash,
and all but a child's own are its siblings. Going down again, each run of
children inherits its parent's path, so paths are kept once per run and are
only spelt out for single rows in the last step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.shared import written

FANOUT = 8
STEP = "struct<before: string, after: string>"


def field(value: Column) -> Column:
    """One value as text that no other value or neighbour can imitate: its length in bytes, a colon, itself; NULL is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: list[Column]) -> Column:
    """The hash of one row's ``values``."""
    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """The hashes of all siblings along ``path``, joined from the leaf's level to the root's and left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def manifest(
    docs: DataFrame,
    columns: list[str],
    part_col: str = "lang",
    id_col: str = "doc_id",
    received: dict[str, Column] | None = None,
    fanout: int = FANOUT,
) -> DataFrame:
    """``doc_id, leaf, received_leaf, subroot, root, path`` per row of ``docs``.

    The leaf covers ``columns`` in their order. ``received`` gives columns as
    they came back from elsewhere; ``received_leaf`` is the leaf of that row,
    and the row is intact if :func:`folded` leads from it to the root.
    ``path`` lists, from the leaf's run to the root's, the hashes ``before``
    and ``after`` the node in its run (both empty for a node alone in it).

    Leaves ascend by id within their part, ids that are missing first and ties
    by leaf; parts ascend bytewise, a missing one first. A part of one row has
    its leaf as subroot, and a single part's subroot is the root. Repeated rows
    are leaves of their own. Other columns are not read. An empty table gives
    an empty result.
    """
    values = [F.col(c) for c in columns]
    came = [(received or {}).get(c, F.col(c)) for c in columns]
    # '-' sorts before '=', so a missing part comes first.
    part = F.coalesce(F.concat(F.lit("="), F.col(part_col).cast("string")), F.lit("-"))
    changed = reduce(Column.__or__, [~a.eqNullSafe(b) for a, b in zip(values, came)])
    leaves = docs.select(F.col(id_col).alias("doc_id"), part.alias("part"), leaf(values).alias("hash"), F.when(changed, leaf(came)).alias("received_leaf"))
    leaves = written(leaves, "manifest-leaves")

    rows = _placed(leaves, ["part", "doc_id", "hash"], "part")
    below = _levels(rows.select("part", "n", "at", F.struct("hash", "doc_id", "received_leaf").alias("node")), fanout)
    subroots = below[-1].select(F.lit("").alias("tree"), "part", "hash")
    tops = _placed(written(subroots, "manifest-subroots"), ["part"], "tree")
    above = _levels(tops.select(F.col("tree").alias("part"), "n", "at", F.struct("hash", "part").alias("node")), fanout)

    start = above[-1].select("part", F.col("parent").alias("at"), F.array().cast(f"array<{STEP}>").alias("path"), F.col("hash").alias("root"))
    parts = _descended(above, start, ["root"])
    start = parts.select("node.part", F.lit(0).cast("long").alias("at"), "path", "root", F.col("node.hash").alias("subroot"))
    found = _descended(below, start, ["root", "subroot"])
    return found.select(
        "node.doc_id",
        F.col("node.hash").alias("leaf"),
        F.coalesce("node.received_leaf", "node.hash").alias("received_leaf"),
        "subroot",
        "root",
        "path",
    )


def _placed(rows: DataFrame, order: list[str], part: str) -> DataFrame:
    """``rows`` with ``at``, their place in their part from 0, and ``n``, the size of that part.

    Rows are dealt by ranges of ``order``, which starts with the part unless
    there is only one; a part of any size is spread over many tasks. Places
    within a task are shifted by what the tasks before it hold of the part.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    # Rows equal in all of ``order`` are told apart, so that they too can be spread.
    dealt = rows.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys, "tie").sortWithinPartitions(*keys, "tie")
    dealt = written(dealt.drop("tie").withColumn("place", F.monotonically_increasing_id()), "manifest-places")
    dealt = dealt.withColumn("task", F.shiftright("place", 33))
    runs = dealt.groupBy(part, "task").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    earlier = Window.partitionBy(part).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        part,
        "task",
        (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("held").over(Window.partitionBy(part)).alias("n"),
    )
    return dealt.join(written(runs, "manifest-runs"), [part, "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "shift", "task")


def _levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """The runs of every level, from the leaves up: ``part, n, parent, hash`` and a column per slot.

    ``n`` counts the part's nodes on the level. A part that is down to one node
    passes it on unchanged until every part is.
    """
    slots = [f"slot_{i}" for i in range(fanout)]
    most = nodes.agg(F.max("n")).first()[0] or 0
    levels = []
    while True:
        pivot = [F.any_value(F.when(F.col("at") % fanout == i, F.col("node")), ignoreNulls=True).alias(c) for i, c in enumerate(slots)]
        runs = nodes.groupBy("part", "n", F.floor(F.col("at") / fanout).alias("parent")).agg(*pivot)
        joined = F.concat_ws("", *[F.col(c)["hash"] for c in slots])
        levels.append(written(runs.withColumn("hash", F.when(F.col("n") == 1, F.col("slot_0.hash")).otherwise(F.sha2(joined, 256))), "manifest-level"))
        if most <= fanout:
            return levels
        most = -(-most // fanout)
        above = F.ceil(F.col("n") / fanout).alias("n")
        nodes = levels[-1].select("part", above, F.col("parent").alias("at"), F.struct("hash").alias("node"))


def _descended(levels: list[DataFrame], start: DataFrame, carried: list[str]) -> DataFrame:
    """``node, path`` and the ``carried`` columns for every node of the lowest level.

    ``start`` has the path of the top node of each part.
    """
    paths = start
    for i, runs in reversed(list(enumerate(levels))):
        slots = [c for c in runs.columns if c.startswith("slot_")]
        hashes = [F.col(c)["hash"] for c in slots]
        step = lambda at: F.struct(F.concat_ws("", *hashes[:at]).alias("before"), F.concat_ws("", *hashes[at + 1 :]).alias("after"))
        path = lambda at: F.when(F.col("n") == 1, F.col("path")).otherwise(F.concat(F.array(step(at)), F.col("path")))
        children = F.array(*[F.struct(F.col(c).alias("node"), path(at).alias("path"), F.lit(at).alias("slot")) for at, c in enumerate(slots)])
        runs = runs.withColumnRenamed("parent", "at").drop("hash").join(paths, ["part", "at"])
        found = runs.select("part", "at", *carried, F.explode(F.filter(children, lambda c: c["node"].isNotNull())).alias("child"))
        place = F.col("at") * len(slots) + F.col("child.slot")
        paths = found.select("part", place.alias("at"), "child.node", "child.path", *carried)
        if i:
            paths = paths.drop("node")
    return paths
