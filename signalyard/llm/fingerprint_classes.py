"""Cluster near-duplicate documents into connected components of similar SpotSigs fingerprints.

Two signature sets can match only if they share a bucket: they have one of their rarest signatures
in common, and their lengths fall into the same or adjacent partitions. A large near-duplicate
cluster creates hot buckets, but only a small fraction of its edges are needed to connect it. Each
set is therefore first compared with the leaders of a few of its buckets, which merges such clusters
in linear time. An exact search then verifies the pairs that are still in different classes, after
pruning them with prefix, positional and bitmap filters (Sandes, Teodoro and Melo, 2020).

Only DataFrame operations are used. No fingerprint or edge is collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    size,
    struct,
    unhex,
)

from signalyard.columns import column
from signalyard.llm.fingerprints import likeness, partition_of_length, spot_signatures
from signalyard.llm.frames import materialize_join_side, unique_column_name
from signalyard.operators.graphs import components_by_joins, tiled_join
from signalyard.session import eager_shuffle_cleanup
from signalyard.sources.scratch import (
    MaterializedTable,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)

# Maximum bucket leaders compared with each set. Affects the exact search's workload, not the result.
LEADERS_TRIED = 4

_BUCKET = ["spot", "partition"]
_BITMAP = [f"bits_{word}" for word in range(4)]
_SLACK = 1e-9


def classify_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **signature_options,
) -> DataFrame:
    """Add `class_id`, the minimum id in each document's class, and `class_size`, its row count.

    A class is a connected component of fingerprints with Jaccard similarity of at least
    `threshold`. `signature_options` are passed to `spot_signatures`.

    All rows are preserved, and duplicate rows count separately. Null, empty and wordless texts form
    one class. A class whose ids are all null has a null id. Existing `class_id` and `class_size`
    columns are overwritten and other columns are preserved. Empty input gives empty output.
    """
    signatures = spot_signatures(column(text_col), **signature_options)
    classes = find_classes(docs, signatures, threshold, id_col)
    return with_classes(docs, signatures, classes, id_col)


def find_classes(
    docs: DataFrame, signatures: Column, threshold: float = 0.8, id_col: str = "doc_id"
) -> MaterializedTable:
    """Return `digest`, `class_id` and `class_size` for each fingerprint in a multi-row class."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    result_path = new_scratch_path(docs.sparkSession, "classes")
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        sets = materialize(
            docs.select(column(id_col).alias("id"), signatures.alias("spots"))
            .groupBy(_digest(col("spots")).alias("digest"))
            .agg(
                *map(
                    expr,
                    ["min(id) AS id", "count(*) AS copies", "first(spots) AS spots"],
                )
            )
            .withColumn("node", monotonically_increasing_id())
        )
        candidate_sets = _prune_unmatchable_sets(sets, threshold)
        index = _rarest_signatures(candidate_sets, threshold)
        roots = components_by_joins(
            _links(_generate_leader_pairs(index, threshold), candidate_sets, threshold)
        )
        bitmaps = _filter_by_nodes(candidate_sets, index.select("node")).select(
            "node", *_parity_bitmap_columns()
        )
        enriched_index = materialize(
            index.join(materialize_join_side(_with_roots(bitmaps, roots)), "node")
        )
        remaining_pairs = _generate_cross_class_pairs(enriched_index, threshold)
        roots = components_by_joins(
            roots.union(_links(remaining_pairs, candidate_sets, threshold))
        )

        sets_with_roots = _with_roots(sets.drop("spots"), roots)
        class_stats = sets_with_roots.groupBy("root").agg(
            F.min("id").alias("class_id"), F.sum("copies").alias("class_size")
        )
        duplicates = sets_with_roots.join(
            materialize_join_side(class_stats.filter("class_size > 1")), "root"
        )
        return materialize_with_metrics(
            duplicates.select("digest", "class_id", "class_size"), result_path
        )


def with_classes(
    docs: DataFrame,
    signatures: Column,
    classes: MaterializedTable,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add `class_id` and `class_size` to `docs`, given the `find_classes` result for those docs."""
    join_key = unique_column_name(docs, "_digest")
    class_col = unique_column_name(docs, "_class")
    lookup = classes.frame.select("digest", struct("class_id", "class_size")).toDF(
        join_key, class_col
    )
    joined = docs.withColumn(join_key, _digest(signatures)).join(
        classes.bounding(lookup), join_key, "left"
    )
    singleton = struct(
        column(id_col).alias("class_id"), lit(1).cast("long").alias("class_size")
    )
    fields = {
        name: coalesce(class_col, singleton)[name]
        for name in ("class_id", "class_size")
    }
    return joined.withColumns(fields).drop(join_key, class_col)


def _digest(signatures: Column) -> Column:
    return unhex(sha2(signatures.cast("string"), 256))


def _filter_by_nodes(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    return sets.select("node", "spots").join(
        materialize_join_side(nodes.distinct()), "node", "left_semi"
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(materialize_join_side(roots), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _prune_unmatchable_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Drop sets that share too few signatures with the rest of the corpus to reach `threshold`.

    Most texts have too many unique signatures to match anything. Aggregating detects this without
    a join that would shuffle every signature two more times.
    """
    postings = sets.select("node", explode("spots").alias("spot"))
    signature_owners = postings.groupBy("spot").agg(
        expr("if(count(*) = 1, min(node), NULL) AS node")
    )
    unique_counts = (
        signature_owners.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    sizes = sets.select("node", size("spots").alias("size")).join(
        unique_counts, "node", "left"
    )
    candidates = sizes.filter(
        expr("size - nvl(own, 0)") >= threshold * col("size") - _SLACK
    )
    return materialize(_filter_by_nodes(sets, candidates.select("node")))


def _rarest_signatures(sets: DataFrame, threshold: float) -> DataFrame:
    """Build the prefix index: each set's signatures that could be the rarest shared with a match.

    `rest` counts this signature and the set's more frequent ones, so it bounds the overlap.
    """
    postings = sets.select(
        "node", size("spots").alias("size"), explode("spots").alias("spot")
    )
    shared_signatures = materialize_join_side(
        postings.groupBy("spot").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "spot")
    return materialize(
        postings.join(shared_signatures, "spot")
        .withColumn("rest", row_number().over(frequency_window))
        .filter(col("rest") >= threshold * col("size") - _SLACK)
        .withColumn("partition", partition_of_length(col("size"), threshold))
        .drop("count")
    )


def _split_join_sides(
    index: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the bucketed index entries for the `shorter` and `longer` sides of the self-join."""
    entry = struct(*index.drop(*_BUCKET).columns)
    probe_partition = explode(array(col("partition"), col("partition") + 1))
    shorter = index.filter(_passes_positional_filter(entry, entry, threshold)).select(
        "spot", probe_partition.alias("partition"), entry.alias("shorter")
    )
    return shorter, index.select(*_BUCKET, entry.alias("longer"))


def _passes_positional_filter(one: Column, other: Column, threshold: float) -> Column:
    min_overlap = threshold / (1 + threshold) * (one["size"] + other["size"]) - _SLACK
    return least(one["rest"], other["rest"]) >= min_overlap


def _parity_bitmap_columns() -> list[Column]:
    """Return the 64-bit words of an XOR bitmap in which each signature flips one bit.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference size.
    """
    words = []
    for word_index, name in enumerate(_BITMAP):
        bit_mask = f"if(shiftright(spot, 6) % {len(_BITMAP)} = {word_index}, shiftleft(1L, int(spot & 63)), 0)"
        words.append(
            expr(f"aggregate(spots, 0L, (bits, spot) -> bits ^ {bit_mask}) AS {name}")
        )
    return words


def _passes_bitmap_filter(threshold: float) -> Column:
    """Check that the `shorter` and `longer` bitmaps are close enough for the sets to match."""
    hamming_distance = expr(
        " + ".join(f"bit_count(shorter.{name} ^ longer.{name})" for name in _BITMAP)
    )
    max_distance = (
        (1 - threshold) / (1 + threshold) * expr("shorter.size + longer.size")
    )
    return hamming_distance <= max_distance + _SLACK


def _bucket_leader() -> Column:
    """Select the bucket entry with the highest `rest / size`, which is the most likely to match."""
    return expr(
        "max_by(shorter, (shorter.rest / shorter.size, shorter.size, shorter.node))"
    )


def _generate_leader_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """Pair each set (`node`) with the leaders (`other`) of its largest buckets."""
    shorter, longer = _split_join_sides(index, threshold)
    leaders = shorter.groupBy(*_BUCKET).agg(
        _bucket_leader().alias("leader"), count("*").alias("led")
    )
    bucket_size_window = Window.partitionBy("node").orderBy(desc("led"), "other")
    return (
        longer.join(materialize_join_side(leaders.filter("led > 1")), _BUCKET)
        .filter("longer.node != leader.node")
        .filter(_passes_positional_filter(col("leader"), col("longer"), threshold))
        .groupBy(col("longer.node").alias("node"), col("leader.node").alias("other"))
        .agg(F.max("led").alias("led"))
        .withColumn("place", row_number().over(bucket_size_window))
        .filter(col("place") <= LEADERS_TRIED)
        .select("node", "other")
    )


def _generate_cross_class_pairs(index: DataFrame, threshold: float) -> DataFrame:
    """Return all candidate (`node`, `other`) pairs whose sets have different roots.

    Each bucket is split into two cells: the leader's class and all other entries. The leader's
    class is not self-joined, so a cluster that is already merged generates no pairs.
    """
    (shorter, longer), cell_keys = _split_join_sides(index, threshold), [
        *_BUCKET,
        "is_main",
    ]
    leader_roots = materialize_join_side(
        shorter.groupBy(*_BUCKET).agg(_bucket_leader()["root"].alias("main"))
    )
    members = shorter.join(leader_roots, _BUCKET).withColumn(
        "is_main", expr("shorter.root = main")
    )
    cell_stats = members.groupBy(*cell_keys, "main").agg(
        count("*").alias("members"),
        expr("struct(min(shorter.size) AS size, max(shorter.rest) AS rest) AS best"),
    )
    probes = materialize(
        longer.join(materialize_join_side(cell_stats), _BUCKET)
        .filter("NOT is_main OR longer.root != main")
        .filter(_passes_positional_filter(col("best"), col("longer"), threshold))
        .select(*cell_keys, "members", "longer")
    )
    cell_sizes = materialize_join_side(
        probes.groupBy(*cell_keys, "members").agg(count("*").alias("visitors"))
    )
    join_sides = members.join(cell_sizes, cell_keys), probes.drop("members").join(
        cell_sizes, cell_keys
    )
    return (
        tiled_join(
            *join_sides, cell_keys, ("members", "visitors"), ("shorter", "longer")
        )
        .filter("shorter.root != longer.root")
        .filter("(shorter.size, shorter.node) < (longer.size, longer.node)")
        .filter(
            _passes_positional_filter(col("shorter"), col("longer"), threshold)
            & _passes_bitmap_filter(threshold)
        )
        .selectExpr("longer.node AS node", "shorter.node AS other")
        .distinct()
    )


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity, shuffling only the sets they reference."""
    candidate_pairs = materialize(pairs)
    paired_sets = _filter_by_nodes(
        sets, candidate_pairs.select(explode(array("node", "other")).alias("node"))
    )
    joined = candidate_pairs.join(paired_sets, "node").join(
        paired_sets.toDF("other", "others"), "other"
    )
    is_similar = likeness(col("spots"), col("others"), threshold) > 0
    return joined.filter(is_similar).select("node", "other")
