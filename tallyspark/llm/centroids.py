"""K-means over whole-number vectors, exact and repeatable.

Vectors are scaled and rounded down to whole numbers, so that sums and
distances are exact and do not depend on how the rows are dealt. In each round
a task lists, per dimension, the values that occur in its rows and tabulates
their squared difference to every centroid. The distances of all its rows are
then gathered from these tables and summed, without multiplying per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shared import written

#: Whole numbers beyond this size, either way, count as this size, so that every distance fits 64 bits.
LARGEST = 1 << 27
ROWS_AT_ONCE = 4096


def clusters(
    vectors: DataFrame,
    k: int,
    rounds: int,
    dims: int,
    scale: int = 256,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id, cluster, distance`` per vector, and the centroids.

    Components are ``floor(scale * x)``. The first centroids are the ``k``
    vectors whose ids have the smallest SHA-256 together with ``seed``, fewer
    if there are fewer vectors. In each round every vector joins the nearest
    centroid (squared Euclidean distance; the first of several), and each
    centroid moves to its members' mean, rounded down; one without members
    stays. Vectors are left out if they are NULL, do not have ``dims``
    components, or have one that is NULL or not finite. Repeated rows count as
    often as they come, and rows without an id like any other. Other columns
    are not read. A table without usable vectors gives an empty result and no
    centroids.
    """
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    usable = (F.size("vector") == dims) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    source = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    source = written(source.filter(usable).select("vec_id", whole.alias("vector")), "whole-vectors")

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = source.orderBy(F.sha2(name, 256), "vector").limit(k).select("vector").collect()
    centroids = [list(row.vector) for row in first]
    for _ in range(rounds if centroids else 0):
        centroids = _moved(source, centroids)
    return _assigned(source, centroids), centroids


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid for each of ``rows``, and the squared distance to it."""
    total = np.zeros((len(rows), len(centroids)), np.int64)
    for column, centres in zip(rows.T, centroids.T):
        values, at = np.unique(column, return_inverse=True)
        table = (values[:, None] - centres) ** 2
        total += table[at]
    chosen = total.argmin(axis=1)
    return chosen, total[np.arange(len(rows)), chosen]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield part, part.column("vector").flatten().to_numpy().astype(np.int64).reshape(part.num_rows, -1)


def _moved(source: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of the vectors nearest to it."""
    centres = np.array(centroids, np.int64)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for _, rows in _blocks(batches):
            chosen, _ = nearest(rows, centres)
            order = np.argsort(chosen, kind="stable")
            present, starts = np.unique(chosen[order], return_index=True)
            sums[present] += np.add.reduceat(rows[order], starts, axis=0)
            counts += np.bincount(chosen, minlength=len(centres))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], ["cluster", "members", "sums"]
        )

    parts = source.select("vector").mapInArrow(summed, "cluster long, members long, sums array<long>")
    total = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    # One row per centroid and dimension comes back, however many vectors there are.
    totals = parts.select("cluster", "members", F.posexplode("sums").alias("dim", "sum")).groupBy("cluster", "dim").agg(total("members"), total("sum"))
    moved = [list(c) for c in centroids]
    for row in totals.collect():
        moved[row.cluster][row.dim] = int(row["sum"]) // int(row.members)
    return moved


def _assigned(source: DataFrame, centroids: list[list[int]]) -> DataFrame:
    centres = np.array(centroids, np.int64)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _blocks(batches):
            chosen, distance = nearest(rows, centres)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    kind = source.schema["vec_id"].dataType.simpleString()
    return source.mapInArrow(joined, f"vec_id {kind}, cluster int, distance long")


def described(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``assigned`` with ``cluster_inertia`` and ``inertia`` (summed distances) and the SHA-256 of each final centroid."""
    assigned = written(assigned, "clustered-vectors")
    # At most one row per centroid.
    sums = {row.cluster: int(row["sum"]) for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    rows = [(c, s, sum(sums.values()), digest(c)) for c, s in sums.items()]
    table = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
