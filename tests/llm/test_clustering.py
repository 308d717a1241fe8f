import hashlib
import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from signalyard.llm import clustering
from signalyard.llm.clustering import (
    QuantizationGrid,
    assign_clusters,
    fit_centroids,
    with_inertia,
)
from signalyard.llm.queries import embedding_clusters
from tests.deployment import collect_multiset, frame

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, num_clusters, grid, num_iterations, seed):
    """Run k-means with exact Python integer arithmetic.

    Returns the centroids and an (id, cluster, squared distance) tuple for each valid row.
    """
    points = [
        (vec_id, [math.floor(grid.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == grid.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        points, key=lambda row: (row[0] is None, digest(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [point for _, point in shuffled[:num_clusters]]

    def find_nearest(point):
        distances = (
            sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for c in centroids
        )
        return min(enumerate(distances), key=lambda pair: pair[1])

    for _ in range(num_iterations):
        clusters = [[] for _ in centroids]
        for _, point in points:
            clusters[find_nearest(point)[0]].append(point)
        centroids = [
            [sum(values) // len(members) for values in zip(*members, strict=True)]
            or centroid
            for members, centroid in zip(clusters, centroids, strict=True)
        ]
    return centroids, [(vec_id, *find_nearest(point)) for vec_id, point in points]


def test_embedding_clusters_matches_reference(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    table = pq.read_table(dataset_dir / "embeddings.parquet")
    rows = zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    centroids, assignments = reference_k_means(rows, 8, QuantizationGrid(64), 10, 3)
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance

    assert collect_multiset(embedding_clusters(spark, str(dataset_dir))) == Counter(
        (
            vec_id,
            n,
            distance,
            inertia[n],
            inertia.total(),
            digest(",".join(map(str, centroids[n]))),
        )
        for vec_id, n, distance in assignments
    )


@pytest.mark.parametrize(("clusters", "partitions"), [(3, 1), (21, 7)])
def test_matches_reference_with_ties_duplicates_and_invalid_vectors(
    spark, monkeypatch, clusters, partitions
):
    monkeypatch.setattr(clustering, "_BLOCK_VECTORS", 16)
    rng = random.Random(clusters)
    grid = QuantizationGrid(3, 2)
    rows = [(n, [rng.randint(-6, 6) / 4 for _ in range(3)]) for n in range(150)]
    rows += [(n, [-0.1, 0.0, 1e5]) for n in range(150, 230)] + rows[:9]
    rows += [(None, [1.0, 1.0, 1.0]), (5, [9.0, 9.0, 9.0])]
    rows += [(300, None), (301, []), (302, [1.0] * 4)]
    rows += [
        (303 + n, [0.0, x, 0.0])
        for n, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    vectors = frame(spark, rows, VECTOR_SCHEMA).repartition(partitions)
    expected_centroids, expected_rows = reference_k_means(rows, clusters, grid, 4, 11)

    centroids = fit_centroids(vectors, clusters, grid, rounds=4, seed=11)

    assert centroids.positions.tolist() == expected_centroids
    assert collect_multiset(
        assign_clusters(vectors, centroids).drop("embedding")
    ) == Counter(expected_rows)


def test_empty_cluster_keeps_centroid_and_extra_columns_pass_through(spark):
    extra_columns = {
        name: lit(name) for name in ("vector", "draw", "cluster", "inertia", "_fields")
    }
    vectors = frame(spark, [(1, [0.5]), (2, [0.5])], VECTOR_SCHEMA).withColumns(
        extra_columns
    )
    centroids = fit_centroids(vectors, 8, QuantizationGrid(1))
    result = with_inertia(assign_clusters(vectors, centroids))
    assert centroids.positions.tolist() == [[512], [512]]
    assert collect_multiset(
        result.select(*extra_columns, "distance", "cluster_inertia")
    ) == {("vector", "draw", 0, 0, "_fields", 0, 0): 2}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [1.0])]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    frame(spark, rows, VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = embedding_clusters(spark, str(tmp_path))
    assert result.collect() == [] and dict(result.dtypes)["centroid_sha256"] == "string"


def test_rejects_components_that_overflow_when_squared(spark):
    with pytest.raises(ValueError, match="64 bits"):
        fit_centroids(
            frame(spark, [(1, [1e30])], VECTOR_SCHEMA), 2, QuantizationGrid(1)
        )
