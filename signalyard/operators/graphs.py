"""Connected components and skew-tolerant pair generation for graphs of files or documents."""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from signalyard.sources.scratch import materialize, materialize_with_metrics

NODES_PER_TASK = 1_000_000
ROWS_PER_TILE = 512

Node = str | int


def connected_components(
    edges: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` has two string or integer columns. Roots get no row of their own. The large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    collapse any chain in a few iterations using only min aggregations and joins. Before each
    iteration, every task also runs union-find on its own partition, which finishes in a single pass
    if the edge count fits in one task.
    """
    src_col, dst_col = edges.columns
    links_df = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    schema = links_df.schema

    def merge_within_partitions(df: DataFrame) -> DataFrame:
        # Materialize before any shuffle, since a retried task may merge in a different order.
        return materialize(
            df.mapInArrow(
                lambda batches: _merge_components_locally(batches, nodes_per_task),
                schema,
            )
        )

    initial_links = materialize_with_metrics(links_df)
    if initial_links.row_count < nodes_per_task:
        return merge_within_partitions(initial_links.frame.coalesce(1))
    links_df = initial_links.frame
    while not _has_converged(
        links_df := merge_within_partitions(
            links_df.hint("rebalance", "root")
        ).distinct()
    ):
        links_df = _small_star(_large_star(links_df))
    return links_df


def components_by_joins(edges: DataFrame) -> DataFrame:
    """Compute `connected_components` with star steps only: more iterations, but no Python UDFs."""
    src_col, dst_col = edges.columns
    links_df = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while not _has_converged(links_df := materialize(links_df.distinct())):
        links_df = _small_star(_large_star(links_df))
    return links_df


def _has_converged(links_df: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a root of its own."""
    nodes_and_roots_df = links_df.select("node").union(
        links_df.select("root").distinct()
    )
    return nodes_and_roots_df.groupBy("node").count().filter("count > 1").isEmpty()


def _min_root_per_node(links_df: DataFrame, node_alias: str) -> DataFrame:
    return links_df.groupBy(col("node").alias(node_alias)).agg(
        F.min("root").alias("least")
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    joined_df = links_df.join(_min_root_per_node(links_df, "root"), "root", "left")
    return joined_df.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(links_df: DataFrame) -> DataFrame:
    joined_df = links_df.join(_min_root_per_node(links_df, "node"), "node")
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return joined_df.select(relinked_node.alias("node"), col("least").alias("root"))


def _merge_components_locally(
    batches: Iterator[pa.RecordBatch], node_limit: int
) -> Iterator[pa.RecordBatch]:
    parents: dict[Node, Node] = {}

    def find_root(node: Node) -> Node:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    def flush() -> pa.RecordBatch:
        nodes = list(parents)
        columns = [nodes, list(map(find_root, nodes))]
        parents.clear()
        return pa.record_batch(columns, schema=batch.schema)

    for batch in batches:
        for node, root in zip(
            batch["node"].to_pylist(), batch["root"].to_pylist(), strict=True
        ):
            low, high = sorted((find_root(node), find_root(root)))
            if low != high:
                parents[high] = low
            if len(parents) >= node_limit:
                yield flush()
    if parents:
        yield flush()


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    size: str | tuple[str, str],
    names: tuple[str, str],
) -> DataFrame:
    """Inner join with two-sided salting, which spreads a key skewed on both sides over many tasks.

    `size` names a column, present on both sides, with an upper bound on the key's row count. Pass
    a (left, right) pair of such columns to avoid replicating a large side that joins a small one.
    `names` gives the column that identifies the rows of each side.
    """
    size_cols = (size, size) if isinstance(size, str) else size
    tile_counts = {
        axis: ceil(col(size_col) / ROWS_PER_TILE)
        for axis, size_col in zip(("_row", "_column"), size_cols, strict=True)
    }

    def assign_tiles(
        df: DataFrame, id_col: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        salt = pmod(xxhash64(id_col), tile_counts[salt_axis])
        all_tiles = explode(
            sequence(lit(0).cast("bigint"), tile_counts[replica_axis] - 1)
        )
        return df.withColumn(salt_axis, salt).withColumn(replica_axis, all_tiles)

    joined_df = assign_tiles(left, names[0], "_row", "_column").join(
        assign_tiles(right, names[1], "_column", "_row").drop(*size_cols),
        [*keys, "_row", "_column"],
    )
    return joined_df.drop("_row", "_column")


# Pickle this module by value so that executors can run its helpers without importing it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
