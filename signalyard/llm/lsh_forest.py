"""Candidate pairs from an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree sorts documents by a sequence of MinHash values, so similar documents are close together
and share a long prefix. Documents with the same first `min_depth` values form a region (an LSH
bucket). A small region is a single leaf. An oversized (`crowded`) region is split level by level
until its leaves are small, and each document is paired with those sharing its longest prefix.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, max_by, struct, when

from signalyard.llm.frames import materialize_join_side
from signalyard.llm.words import hash_spans, splitmix64_mix
from signalyard.sources.scratch import materialize

# A path within a region packs _LEVELS additional MinHash values of _LEVEL_BITS bits each.
_LEVELS, _LEVEL_BITS = 5, 6
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Forest:
    trees: int
    min_depth: int = 5
    leaf_size: int = 8

    @classmethod
    def reaching(
        cls, similarity: float, false_negative_rate: float = 1e-5, **kwargs
    ) -> "Forest":
        """Return the smallest forest that meets `false_negative_rate` at this similarity."""
        collision_prob = similarity ** kwargs.get("min_depth", cls.min_depth)
        trees = (
            math.log(false_negative_rate) / math.log1p(-collision_prob)
            if collision_prob < 1
            else 1
        )
        return cls(math.ceil(trees), **kwargs)

    def signatures(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the region and path in every tree for each set of shingle hashes."""
        depth = self.min_depth + _LEVELS
        multipliers = splitmix64_mix(np.arange(self.trees * depth)).astype(np.uint32)[
            :, None
        ] | np.uint32(1)
        minhashes = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(minhashes, shingle_sets, strict=True):
            hashes32 = shingles.astype(np.uint32)
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * hashes32[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(row, permuted.min(axis=1), out=row)
        values = splitmix64_mix(minhashes.ravel())
        tree_offsets = np.arange(0, len(values), depth)
        regions = hash_spans(
            values, tree_offsets, np.full(len(tree_offsets), self.min_depth)
        )
        digits = values.reshape(-1, depth)[:, self.min_depth :] >> np.uint64(
            64 - _LEVEL_BITS
        )
        paths = digits.astype(np.int32) @ (1 << _LEVEL_BITS * np.arange(_LEVELS))[::-1]
        return regions.view(np.int64), paths.astype(np.int32)


def find_candidate_pairs(
    signatures: DataFrame, forest: Forest, similarity: float
) -> DataFrame:
    """Return candidate pairs (`node`, `other`) from rows of `node`, `size`, `regions` and `paths`.

    In a small region, every pair whose set sizes could reach `similarity` is a candidate. In
    oversized regions, a node gets only its best neighbour across all trees and is flagged
    `crowded`, since it may have more matches there. A flagged row's `other` is null if no
    neighbour passes the size filter.
    """
    tree_entries = signatures.select(
        "node", "size", inline(arrays_zip("regions", "paths"))
    ).toDF("node", "size", "region", "path")
    region_counts = materialize_join_side(
        tree_entries.groupBy("region").count().filter("count > 1")
    )
    members = tree_entries.join(region_counts, "region").withColumn(
        "crowded", col("count") > forest.leaf_size
    )
    # Range partitioning spreads an oversized region across tasks but never splits a small one.
    sorted_members = (
        members.drop("count")
        .repartitionByRange("region", when(col("crowded"), struct("path", "node")))
        .sortWithinPartitions("region", "path", "node")
    )
    pairs = sorted_members.mapInArrow(
        partial(_scan_sorted_batches, forest.leaf_size, similarity),
        "node long, other long, depth long, crowded boolean",
    )
    best_pairs = pairs.groupBy(
        "node", "crowded", when(~col("crowded"), col("other"))
    ).agg(max_by("other", struct("depth", "other")).alias("other"))
    return materialize(best_pairs.select("node", "other", "crowded"))


def _scan_sorted_batches(
    leaf_size: int, similarity: float, batches: Iterator[pa.RecordBatch]
):
    """Yield pairs from sorted batches, buffering each batch's tail in case its region continues."""
    buffered = None
    for batch in batches:
        rows = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        if buffered:
            rows = {name: np.concatenate([buffered[name], rows[name]]) for name in rows}
        row_count = len(rows["region"])
        tail_start = max(
            np.searchsorted(rows["region"], rows["region"][-1]), row_count - leaf_size
        )
        buffered = {name: values[tail_start:] for name, values in rows.items()}
        yield _generate_leaf_pairs(
            {name: values[:tail_start] for name, values in rows.items()},
            leaf_size,
            similarity,
        )
    if buffered:
        yield _generate_leaf_pairs(buffered, leaf_size, similarity)


def _generate_leaf_pairs(
    rows: dict[str, np.ndarray], leaf_size: int, similarity: float
) -> pa.RecordBatch:
    nodes, sizes, regions, paths, is_crowded = (
        rows[name] for name in ("node", "size", "region", "path", "crowded")
    )
    shifts = _LEVEL_BITS * np.arange(_LEVELS, -1, -1)

    def common_prefix_depth(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the number of leading path levels two rows share, or -1 across regions."""
        matching_prefixes = ((paths[left] ^ paths[right])[:, None] >> shifts == 0).sum(
            axis=1
        )
        return np.where(regions[left] == regions[right], matching_prefixes - 1, -1)

    row_indexes = np.arange(len(nodes))
    depth_with_previous = common_prefix_depth(row_indexes, row_indexes - 1)
    depth_with_previous[:1] = -1
    leaf_depth = np.zeros(len(nodes), np.intp)
    for depth in range(_LEVELS):
        branch_ids = np.cumsum(depth_with_previous < depth)
        leaf_depth += np.bincount(branch_ids)[branch_ids] > leaf_size

    left = np.repeat(row_indexes, leaf_size - 1)
    offsets = np.tile(np.arange(1, leaf_size), len(nodes))
    left, offsets = (
        left[left + offsets < len(nodes)],
        offsets[left + offsets < len(nodes)],
    )
    right = left + offsets
    depths = common_prefix_depth(left, right)
    # Also pair adjacent rows across leaves, so that a row in a singleton leaf has a neighbour.
    is_candidate = (depths >= leaf_depth[left]) | (depths >= 0) & (offsets == 1)
    min_sizes = np.minimum(sizes[left], sizes[right])
    max_sizes = np.maximum(sizes[left], sizes[right])
    is_candidate &= min_sizes + 1 > similarity * max_sizes
    left, right, depths = left[is_candidate], right[is_candidate], depths[is_candidate]
    min_ids = np.minimum(nodes[left], nodes[right])
    max_ids = np.maximum(nodes[left], nodes[right])
    is_crowded_pair = is_crowded[left]
    crowded_nodes = nodes[is_crowded]
    return pa.record_batch(
        {
            "node": np.concatenate([min_ids, max_ids[is_crowded_pair], crowded_nodes]),
            "other": pa.concat_arrays(
                [
                    pa.array(max_ids),
                    pa.array(min_ids[is_crowded_pair]),
                    pa.nulls(len(crowded_nodes), pa.int64()),
                ]
            ),
            "depth": np.concatenate(
                [depths, depths[is_crowded_pair], np.full(len(crowded_nodes), -1)]
            ),
            "crowded": np.concatenate(
                [
                    is_crowded_pair,
                    np.ones(is_crowded_pair.sum() + len(crowded_nodes), bool),
                ]
            ),
        }
    )
