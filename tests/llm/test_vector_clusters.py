"""Vector clusters against plain integer k-means.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from logmetrics.llm import clusters, jobs

SCHEMA = "vec_id long, embedding array<double>, label int, cluster string, distance int"  # the last two clash


def plain(rows, order, k, rounds):
    """(vec_id, cluster, distance), one vector and one centroid at a time."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (order(r[0]), r[1]))][:k]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for n in range(rounds + 1):
        found = [min((apart(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]
        if n == rounds:
            return sorted((i, j, d) for (i, _), (d, j) in zip(kept, found)), centroids
        for j in range(len(centroids)):
            own = [v for (_, v), (_, at) in zip(kept, found) if at == j]
            if own:
                centroids[j] = [sum(x) // len(own) for x in zip(*own)]


def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 64))
    rows = [(i, (centres[i % 6] + rng.normal(size=64) * (0.05 if i % 3 else 1)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(40)]  # copies of one vector
    rows += [(2000 + i, [0.25 * (i % 2)] * 64) for i in range(9)]  # ties
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] * 64, [-0.001] * 64, [1e5] * 64]
    return rows + [(3000 + i, v) for i, v in enumerate(odd)]


def test_clusters_equal_plain_k_means(spark):
    rows = vectors()
    df = spark.createDataFrame([(i, v, None, "x", 1) for i, v in rows], SCHEMA).repartition(7)
    for k, rounds in ((12, 5), (3, 0), (1, 2), (500, 1)):
        placed, centroids = clusters.cluster_vectors(df, F.col("vec_id") * 7919 % 100_003, k, rounds)
        want, at = plain(rows, lambda i: i * 7919 % 100_003, k, rounds)
        assert sorted(tuple(r) for r in placed.collect()) == want
        assert centroids.tolist() == at


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1, "x", 1)], SCHEMA)
    placed, centroids = clusters.cluster_vectors(none, F.col("vec_id"))
    assert placed.count() == 0 and len(centroids) == 0


def test_sums_over_clusters(spark, tmp_path):
    spark.createDataFrame([(i, v, None, "x", 1) for i, v in vectors()], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    out = jobs.vector_clusters(spark, str(tmp_path)).toPandas()
    assert len(out) == 351 and (out["inertia"] == out["distance"].sum()).all()
    assert (out.groupby("cluster")["distance"].transform("sum") == out["cluster_inertia"]).all()
    assert out.groupby("cluster")["centroid_sha256"].nunique().eq(1).all()
