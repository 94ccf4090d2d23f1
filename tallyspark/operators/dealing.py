"""Work along a sorted group of rows without one task sorting the whole group.

Rows are dealt to tasks by ranges of their sort order, so a customer or user who
owns a third of a table is spread over many tasks. Windows then run within a
task, and what a group's other tasks hold is passed on from one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.files import written

TASK = "_task"


def dealt(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``rows`` dealt by ranges of ``order``, with the number of their task; later tasks hold later rows."""
    return written(rows.repartitionByRange(*order).withColumn(TASK, F.spark_partition_id()), "dealt-rows")


def from_other_tasks(rows: DataFrame, group: Sequence[str], held: Sequence[Column], passed: dict[str, tuple[Column, bool]]) -> DataFrame:
    """``rows`` with values that the group's earlier or later tasks pass on.

    ``held`` aggregates the group's rows in one task. ``passed`` names each new
    column, with an aggregate over what the other tasks hold, and whether it
    takes the earlier tasks (else the later ones); NULL if there are none.
    """
    tasks = Window.partitionBy(*group).orderBy(TASK)
    spans = {True: tasks.rowsBetween(Window.unboundedPreceding, -1), False: tasks.rowsBetween(1, Window.unboundedFollowing)}
    found = rows.groupBy(*group, TASK).agg(*held).withColumn("_tasks", F.count(F.lit(1)).over(Window.partitionBy(*group)))
    # Groups within one task have nothing to pass on, so there are at most two rows per border between tasks.
    found = found.filter("_tasks > 1").select(*group, TASK, *[value.over(spans[earlier]).alias(name) for name, (value, earlier) in passed.items()])
    return rows.join(written(found, "passed-on"), [*group, TASK], "left")
