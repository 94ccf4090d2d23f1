"""Clusters against a plain version of the same rounds."""

import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tallyspark.llm import centroids

SCHEMA = "vec_id long, embedding array<float>"
SEED = 2


def plain(vectors, k, rounds, dims):
    """Counter of (id, cluster, distance), and the centroids."""
    usable = [(i, v) for i, v in vectors if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in usable]
    ranked = sorted(whole, key=lambda r: (hashlib.sha256(f"{SEED}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in ranked[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        chosen = [nearest(v)[1] for _, v in whole]
        for n in range(len(centres)):
            members = [v for (_, v), c in zip(whole, chosen) if c == n]
            if members:
                centres[n] = [sum(column) // len(members) for column in zip(*members)]
    return Counter((i, nearest(v)[1], nearest(v)[0]) for i, v in whole), centres


def check(spark, vectors, k=5, rounds=3, dims=4):
    table = spark.createDataFrame(vectors, SCHEMA).repartition(4).withColumn("cluster", F.lit("clash")).withColumn("vector", F.lit(1))
    found, centres = centroids.clusters(table, k, rounds, dims, seed=SEED)
    expected, means = plain(vectors, k, rounds, dims)
    assert centres == means
    assert Counter(map(tuple, found.collect())) == expected
    return found, centres


def test_rounds_match_a_plain_version(spark):
    pick = random.Random(1)
    vectors = [(i, [pick.choice([-1, 0, 2]) + pick.randrange(-64, 64) / 128 for _ in range(4)]) for i in range(300)]
    hot = [(1000 + i, [0.5, -0.25, 0.125, 3.0]) for i in range(150)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 3), (2003, [1.0] * 5), (2004, [1.0, None, 1.0, 1.0]), (2005, [math.nan] + [0.0] * 3), (2006, [math.inf] + [0.0] * 3)]
    found, centres = check(spark, vectors + hot + odd + [(None, [0.0, 1.0, 0.0, 1.0])] * 2 + vectors[:3])
    described = centroids.described(found, centres).collect()
    total = sum(r.distance for r in described)
    assert {r.inertia for r in described} == {total}
    assert sum({r.cluster: r.cluster_inertia for r in described}.values()) == total
    assert all(r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest() for r in described)


def test_ties_go_to_the_first_and_empty_clusters_stay(spark):
    """Equal vectors make equal centroids, of which only the first gets members."""
    found, centres = check(spark, [(i, [1.0, 1.0, 1.0, 1.0]) for i in range(9)])
    assert {r.cluster for r in found.collect()} == {0}
    assert centres == [[256] * 4] * 5


def test_fewer_vectors_than_clusters_and_none(spark):
    check(spark, [(1, [1.0, 2.0, 3.0, 4.0]), (2, [0.0, 0.0, 0.0, 0.1])])
    found, centres = check(spark, [(1, None)])
    assert centroids.described(found, centres).collect() == []


def test_huge_components_do_not_overflow(spark):
    vectors = spark.createDataFrame([(1, [3e38, -3e38]), (2, [-3e38, 3e38]), (3, [1.0, 1.0])], SCHEMA)
    found, _ = centroids.clusters(vectors, 1, 0, 2, seed=SEED)
    assert sorted(r.distance >= 0 for r in found.collect()) == [True] * 3
