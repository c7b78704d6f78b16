import hashlib
import math
import random

from paylens.llm.centroids import cluster_vectors


def plain_clusters(rows, dimensions, clusters, rounds):
    """The same rounds over plain lists."""
    usable = [(i, v) for i, v in rows if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in usable]
    hashed = lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(usable, key=hashed)[:clusters]]
    near = lambda v: min((sum((x - c) ** 2 for x, c in zip(v, centroid)), k) for k, centroid in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in usable:
            members[near(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((str(i), near(v)[1], near(v)[0], centroids[near(v)[1]]) for i, v in usable)


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(7)
    rows = [(i, [draw.gauss(i % 4, 0.4) for _ in range(5)]) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(40)] + [(None, rows[1][1]), (5, rows[5][1])]
    rows += [(300, None), (301, []), (302, [1.0] * 4), (303, [1.0] * 6), (304, [1.0, None, 1.0, 1.0, 1.0]), (305, [math.nan] * 5), (306, [math.inf] * 5)]
    rows = [(i, v, 1, "x") for i, v in rows]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, v int, cluster string")
    for clusters, rounds in ((6, 5), (250, 2)):
        found = cluster_vectors(table, dimensions=5, clusters=clusters, rounds=rounds).collect()
        expected = plain_clusters([r[:2] for r in rows], 5, clusters, rounds)
        assert sorted((str(r.vec_id), r.cluster, r.distance, r.centroid) for r in found) == expected
        for r in found:
            assert r.cluster_inertia == sum(x[2] for x in expected if x[1] == r.cluster) and r.inertia == sum(x[2] for x in expected)
    assert cluster_vectors(table.where("false"), dimensions=5).count() == 0


def test_huge_numbers_count_as_the_largest_allowed(spark):
    table = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0]), (3, [-1e300, 1e300])], "vec_id long, embedding array<double>")
    found = cluster_vectors(table, dimensions=2, clusters=1, rounds=1).collect()
    assert len(found) == 3 and all(r.distance >= 0 for r in found)
