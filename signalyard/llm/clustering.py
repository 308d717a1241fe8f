"""K-means over vectors of small integers, with distances read from lookup tables.

Once components are rounded to a grid, each dimension takes few values. So a round squares every
difference between an occurring value and a centroid just once, into a table, and a vector's
distances are sums of the table's rows. All arithmetic is on integers: the result is the same on any
cluster and under any partitioning.

Tables are made per block of vectors, which bounds their size however the values are spread. Blocks
are encoded once and stored; a round reads them and shuffles only one sum per task, cluster and
dimension, so a cluster that holds most of the vectors costs no more than any other.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    forall,
    lit,
    sha2,
)

from signalyard.columns import column
from signalyard.llm.frames import struct_array, with_struct_fields
from signalyard.sources.scratch import materialize, scratch_scope

_BLOCK = "values binary, widths binary, codes binary"
# A block has at most this many components, and few enough vectors for codes of 16 bits.
_BLOCK_COMPONENTS = 1 << 19
_BLOCK_VECTORS = 1 << 13
_CENTROIDS_PER_TABLE = 16
_LONG_LIMIT = 2.0**63


@dataclass(frozen=True)
class QuantizationGrid:
    """Vectors of `dimensions` components, each turned into the integer floor(`scale` * x)."""

    dimensions: int
    scale: int = 1024

    def holds(self, vector: Column) -> Column:
        """Whether a vector has the right length and only finite components."""
        finite = forall(vector.cast("array<double>"), lambda x: F.abs(x) < float("inf"))
        return coalesce((F.size(vector) == self.dimensions) & finite, lit(False))

    def points(self, vectors: pa.Array) -> np.ndarray:
        """Vectors that the grid `holds` as integers, one row each."""
        scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * self.scale)
        scaled = scaled.reshape(-1, self.dimensions)
        # A centroid is a mean, so it lies no farther out than the longest vector and its rounding.
        if (
            2 * np.linalg.norm(np.abs(scaled) + 1, axis=1).max(initial=0)
        ) ** 2 >= _LONG_LIMIT:
            raise ValueError(
                f"at a scale of {self.scale}, squared distances could exceed 64 bits"
            )
        return scaled.astype(np.int64)


@dataclass(frozen=True)
class Centroids:
    """Row i of `positions` is the centre of cluster i, as a point of the grid."""

    grid: QuantizationGrid
    positions: np.ndarray


def fit_centroids(
    vectors: DataFrame,
    clusters: int,
    grid: QuantizationGrid,
    *,
    rounds: int = 10,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Centroids:
    """Run Lloyd's algorithm on every vector that the grid holds. Other rows are left out.

    The centroids start as the vectors with the smallest SHA-256 of `seed:id`, in that order. A
    round gives each vector to its nearest centroid, the lower number in a tie, and moves the
    centroid to the floor of their mean. One without vectors stays. Rounds that could change nothing
    any more are not run.

    Repeated rows count again. Equal ids are ordered by their vectors, and null ids come last. Fewer
    vectors than `clusters` give as many centroids, so an empty table gives none. A vector so long
    that a squared distance could exceed 64 bits raises ValueError, and needs a smaller scale.
    """
    if clusters < 1:
        raise ValueError("there must be at least one cluster")
    draw = sha2(concat(lit(f"{seed}:"), column(id_col).cast("string")), 256)
    kept = vectors.filter(grid.holds(column(vector_col))).select(
        column(vector_col).alias("vector"), draw.alias("draw")
    )
    first = kept.orderBy(asc_nulls_last("draw"), "vector").limit(clusters).toArrow()
    positions = grid.points(first["vector"].combine_chunks())
    if not len(positions):
        return Centroids(grid, positions)
    with scratch_scope(vectors.sparkSession):
        blocks = materialize(
            kept.select("vector").mapInArrow(partial(_serialize_blocks, grid), _BLOCK)
        )
        for _ in range(rounds):
            before, positions = positions, _update_centroids(blocks, positions)
            if np.array_equal(before, positions):
                break
    return Centroids(grid, positions)


def assign_clusters(
    vectors: DataFrame, centroids: Centroids, vector_col: str = "embedding"
) -> DataFrame:
    """The rows whose vector the grid holds, with the nearest `cluster` and its squared `distance`.

    A tie goes to the lower number. Repeated rows and null ids are kept. Without centroids, or
    without vectors, there are no rows.
    """

    def nearest(batch: pa.Array) -> pa.Array:
        found = (
            block.nearest(centroids.positions)
            for block in _iter_blocks(centroids.grid, batch)
        )
        return pa.concat_arrays(
            [
                struct_array(cluster=cluster, distance=distance)
                for cluster, distance in found
            ]
        )

    vector = column(vector_col)
    kept = vectors.filter(
        centroids.grid.holds(vector) & lit(len(centroids.positions) > 0)
    )
    assigned = arrow_udf(nearest, "cluster int, distance long")(vector)
    return with_struct_fields(kept, assigned, ["cluster", "distance"])


def with_inertia(assigned: DataFrame) -> DataFrame:
    """Add `cluster_inertia` and `inertia`: `distance` summed over its cluster and over all."""
    stored = materialize(assigned)
    sums = dict(stored.groupBy("cluster").agg(F.sum("distance")).collect())
    by_cluster = [
        lit(sums.get(n, 0)).cast("long") for n in range(max(sums, default=0) + 1)
    ]
    return stored.withColumns(
        {
            "cluster_inertia": array(*by_cluster)[col("cluster")],
            "inertia": lit(sum(sums.values())).cast("long"),
        }
    )


@dataclass(frozen=True)
class _Block:
    """Vectors in which dimension d has `widths[d]` of the `values`, picked by `codes[d]`."""

    values: np.ndarray
    widths: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "_Block":
        values, codes = zip(
            *(np.unique(own, return_inverse=True) for own in points.T), strict=True
        )
        widths = np.array([len(own) for own in values], np.int64)
        return cls(np.concatenate(values), widths, np.array(codes, np.uint16))

    @classmethod
    def unpacked(cls, values: bytes, widths: bytes, codes: bytes) -> "_Block":
        counts = np.frombuffer(widths, np.int64)
        picks = np.frombuffer(codes, np.uint16).reshape(len(counts), -1)
        return cls(np.frombuffer(values, np.int64), counts, picks)

    @property
    def entries(self) -> np.ndarray:
        """For each dimension and vector, the place of its component in `values`."""
        return self.codes + (np.cumsum(self.widths) - self.widths)[:, None]

    def nearest(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, and the squared distance to it."""
        entries = self.entries
        cluster = np.zeros(entries.shape[1], np.int32)
        least = np.full(entries.shape[1], np.iinfo(np.int64).max)
        for first in range(0, len(positions), _CENTROIDS_PER_TABLE):
            some = positions[first : first + _CENTROIDS_PER_TABLE]
            table = (self.values[:, None] - np.repeat(some.T, self.widths, axis=0)) ** 2
            distances = sum(table[own] for own in entries)
            is_nearer = distances.min(axis=1) < least
            cluster[is_nearer] = first + distances[is_nearer].argmin(axis=1)
            least[is_nearer] = distances[is_nearer].min(axis=1)
        return cluster, least


def _iter_blocks(grid: QuantizationGrid, vectors: pa.Array) -> Iterator[_Block]:
    size = max(1, min(_BLOCK_VECTORS, _BLOCK_COMPONENTS // grid.dimensions))
    for start in range(0, len(vectors), size):
        yield _Block.of(grid.points(vectors.slice(start, size)))


def _serialize_blocks(
    grid: QuantizationGrid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _iter_blocks(grid, batch["vector"]):
            yield pa.record_batch(
                {name: [part.tobytes()] for name, part in vars(block).items()}
            )


def _compute_partial_sums(
    positions: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One task's vectors per cluster, and the sum of each of their components."""
    sums = np.zeros_like(positions)
    members = np.zeros(len(positions), np.int64)
    for batch in batches:
        for row in range(len(batch)):
            block = _Block.unpacked(*(part[row].as_py() for part in batch.columns))
            cluster, _ = block.nearest(positions)
            for own, components in zip(
                sums.T, block.values[block.entries], strict=True
            ):
                np.add.at(own, cluster, components)
            members += np.bincount(cluster, minlength=len(positions))
    clusters, dimensions = np.nonzero(np.broadcast_to(members[:, None], sums.shape))
    yield pa.record_batch(
        {
            "cluster": clusters,
            "dimension": dimensions,
            "total": sums[clusters, dimensions],
            "members": members[clusters],
        }
    )


def _update_centroids(blocks: DataFrame, positions: np.ndarray) -> np.ndarray:
    parts = blocks.mapInArrow(
        partial(_compute_partial_sums, positions),
        "cluster long, dimension long, total long, members long",
    )
    totals = parts.groupBy("cluster", "dimension").agg(
        F.sum(col("total").cast("decimal(38, 0)")), F.sum("members")
    )
    moved = positions.copy()
    for cluster, dimension, total, members in totals.collect():
        moved[cluster, dimension] = int(total) // members
    return moved
