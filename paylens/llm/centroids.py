"""Clusters of embedding vectors around centroids, in DataFrame functions only.

Vectors are turned into whole numbers once, so that every distance and every sum is
exact and a rerun on any number of machines gives the same clusters.  In each round the
vectors find their nearest centroid among constant arrays, and sums by column, combined
before they are shuffled, give the new centroids.  Only these sums, one row for each
cluster, reach the driver.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.sources.scratch import stored

CLUSTERS, ROUNDS, SCALE = 40, 5, 256


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``(id, v)``: vectors with exactly ``dimensions`` finite numbers, each multiplied by
    ``scale`` and rounded down.  Numbers so large that a distance could pass 64 bits count
    as the largest allowed."""
    most = isqrt(2**62 // dimensions) // 2
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(most))), F.lit(float(-most))))
    usable = (F.size(vector_col) == dimensions) & F.forall(vector_col, finite)
    return vectors.where(usable).select(F.col(id_col).alias("id"), F.transform(vector_col, whole).alias("v"))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Squared distance and number of the nearest centroid; of equally near ones, the
    smallest number."""

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)

    constants = F.from_json(F.lit(str(centroids)), "array<array<bigint>>")
    return F.array_min(F.transform(constants, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster"))))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids come first by a hash, which every rerun repeats."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return [r.v for r in vectors.orderBy(drawn, "v").limit(clusters).collect()]


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the mean of the vectors nearest to it, rounded down; without such
    vectors it stays."""
    assigned = vectors.select(nearest(F.col("v"), centroids)["cluster"].alias("cluster"), "v")
    sums = [F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    out = list(centroids)
    for number, n, *totals in assigned.groupBy("cluster").agg(F.count("*"), *sums).collect():
        out[number] = [total // n for total in totals]
    return out


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = 2,
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid)`` for every vector
    with ``dimensions`` finite numbers; others, null ones among them, are left out.

    ``distance`` is the squared distance to the cluster's centroid, in steps of
    ``1 / scale``; it is summed over the cluster and over all.  Repeated rows count each.
    With fewer vectors than ``clusters`` there are as many clusters as vectors, without
    vectors there are no rows.  Other columns are not read.
    """
    usable = stored(whole_vectors(vectors, id_col, vector_col, dimensions, scale), "whole-vectors")
    centroids = first_centroids(usable, clusters, seed)
    for _ in range(rounds if centroids else 0):
        before, centroids = centroids, moved(usable, centroids)
        if centroids == before:
            break
    found = nearest(F.col("v"), centroids or [[0] * dimensions]).alias("near")
    found = stored(usable.select("id", found).select("id", "near.cluster", "near.distance"), "assigned-vectors")
    totals = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(i, totals.get(i, 0), sum(totals.values()), c) for i, c in enumerate(centroids)]
    table = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    joined = found.join(F.broadcast(table), "cluster")  # one row for each cluster
    return joined.select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
