"""Clusters against plain k-means in whole numbers."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from blotter.llm.centroid_clusters import centroid_clusters

DIMS, K, ROUNDS = 6, 5, 4


def usable(vector):
    return vector is not None and len(vector) == DIMS and all(x is not None and math.isfinite(x) for x in vector)


def nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, own, strict=True)), i) for i, own in enumerate(centroids))


def brute(rows, seed):
    kept = [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows if usable(vector)]
    drawn = sorted((key is None, hashlib.sha256(f"{seed}:{key}".encode()).hexdigest(), vector) for key, vector in kept)
    centroids = [vector for *_, vector in drawn[:K]]
    for _ in range(ROUNDS):
        own = [[] for _ in centroids]
        for _, vector in kept:
            own[nearest(vector, centroids)[1]].append(vector)
        centroids = [[sum(x) // len(group) for x in zip(*group, strict=True)] if group else old for group, old in zip(own, centroids, strict=True)]
    found = [(str(key), *nearest(vector, centroids)) for key, vector in kept]
    sums = [sum(d for _, d, c in found if c == i) for i in range(len(centroids))]
    return sorted((key, cluster, distance, sums[cluster], sum(sums), centroids[cluster]) for key, distance, cluster in found)


def check(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("theirs")).repartition(3)
    found = centroid_clusters(df, K, ROUNDS, DIMS, seed=2)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
    assert sorted((str(r[0]), *r[1:]) for r in found.collect()) == brute(rows, 2)


def test_equals_plain_kmeans(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(i % 4, 0.4) for _ in range(DIMS)]) for i in range(400)]
    rows += [rows[7]] * 200
    odd = [None, [], [1.0] * (DIMS - 1), [None] * DIMS, [float("nan")] * DIMS, [float("-inf")] + [0.0] * (DIMS - 1)]
    rows += [(1000 + i, vector) for i, vector in enumerate(odd)] + [(None, [0.5] * DIMS), (2000, [-0.001] * DIMS)]
    check(spark, rows)


def test_ties_few_rows_and_empty_clusters(spark):
    check(spark, [(i, [0.25] * DIMS) for i in range(9)])
    check(spark, [(1, [0.0] * DIMS), (2, [1.0] * DIMS)])
    check(spark, [])


def test_huge_components_keep_their_order(spark):
    rows = [(1, [1e300] * DIMS), (2, [-1e300] * DIMS), (3, [0.0] * DIMS)]
    found = centroid_clusters(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 2, 0, DIMS).collect()
    assert len(found) == 3 and all(row.distance >= 0 for row in found)
