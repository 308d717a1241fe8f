"""Detect duplicate, near-duplicate and transitively overlapping session files.

The ledger deduplicates by id, so it can't detect any of these. Messages are compared by a 128-bit
digest of signal, time and value. The session key is excluded, as a re-upload may have a new one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from signalyard.columns import PATH, SIGNAL, TIME, VALUE
from signalyard.functions.times import is_valid_time
from signalyard.operators.graphs import connected_components, tiled_join
from signalyard.sources.scratch import materialize, materialize_with_metrics

_DIGEST = ("digest_a", "digest_b")
# Refine a cell if it would generate more than this many pairs per row that refining it produces.
_PAIRS_PER_STEP = 16


def find_duplicate_files(messages: DataFrame) -> DataFrame:
    """Return files whose messages equal another file's as a multiset, with the original's path.

    Each file is fingerprinted by the sum of its digests, which is order-independent and can be
    partially aggregated before the shuffle.
    """
    digest_sums = [
        F.sum(col(name).cast("decimal(28, 0)")).alias(name) for name in _DIGEST
    ]
    files = materialize(
        _hash_messages(messages)
        .groupBy(PATH)
        .agg(count("*").alias("message_count"), *digest_sums)
    )
    fingerprint_cols = ["message_count", *_DIGEST]
    groups = files.groupBy(*fingerprint_cols).agg(
        F.min(PATH).alias("original_path"), count("*").alias("group_size")
    )
    return files.join(groups.filter("group_size > 1"), fingerprint_cols).select(
        PATH, "original_path", "group_size", "message_count"
    )


def find_near_duplicate_files(messages: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all file pairs with a Jaccard similarity of at least `threshold`.

    Only messages with a valid time count. The result is exact. Identical files are deduplicated
    before comparison. The rest are compared only if they share one of their rarer messages (prefix
    filtering), so a message that half the fleet sends generates no candidate pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    digests = _get_distinct_digests(messages)
    files = materialize(_with_canonical_file(digests))
    canonical_files = files.filter(f"{PATH} = original").select(PATH, "size")
    similar_pairs = _find_similar_pairs(
        materialize(_build_bundle_memberships(digests).join(canonical_files, PATH)),
        threshold,
    )
    for side in "ab":
        members = files.selectExpr(f"original AS path_{side}", f"{PATH} AS copy_{side}")
        similar_pairs = similar_pairs.join(members, f"path_{side}")
    cross_group_pairs = similar_pairs.selectExpr(
        "least(copy_a, copy_b) AS path_a",
        "greatest(copy_a, copy_b) AS path_b",
        "similarity",
    )
    duplicates = files.filter("copies > 1")
    identical_pairs = _join_file_pairs(
        duplicates, duplicates, "original", "copies"
    ).filter("path_a < path_b")
    return cross_group_pairs.union(identical_pairs.select("path_a", "path_b", lit(1.0)))


def _with_canonical_file(digests: DataFrame) -> DataFrame:
    """Return each file's `size`, canonical path (`original`) and identical-file count (`copies`)."""
    fingerprint_cols = ["size", *_DIGEST]
    digest_xors = (bit_xor(name).alias(name) for name in _DIGEST)
    files = digests.groupBy(PATH).agg(count("*").alias("size"), *digest_xors)
    groups = files.groupBy(*fingerprint_cols).agg(
        F.min(PATH).alias("original"), count("*").alias("copies")
    )
    return files.join(groups, fingerprint_cols).drop(*_DIGEST)


def _find_similar_pairs(shares: DataFrame, threshold: float) -> DataFrame:
    prefixes = _apply_prefix_filter(shares, col("size") * threshold - 1e-9)
    candidates = (
        _join_file_pairs(prefixes, prefixes, "bundle", "holders", "size")
        .filter("path_a < path_b")
        .filter(least("size_a", "size_b") / greatest("size_a", "size_b") >= threshold)
        .select("path_a", "path_b", "size_a", "size_b")
        .distinct()
    )
    return (
        _with_shared(candidates, shares)
        .selectExpr(
            "path_a", "path_b", "shared / (size_a + size_b - shared) AS similarity"
        )
        .filter(col("similarity") >= threshold)
    )


def find_overlap_groups(messages: DataFrame, min_shared: int = 10) -> DataFrame:
    """Group files into connected components, linking those with `min_shared` or more common messages.

    A component needs only enough edges to span it. So each file is first compared with one hub file
    per message, which resolves most groups without a pairwise join. The remaining edges are found
    by blocking into cells: sets of files that contain the same few messages, taken rarest first. A
    cell within a single group is dropped, a small one is compared pairwise, and a large one is
    refined by one more message. This keeps fleet-wide idle messages from causing an all-pairs join.
    """
    shares = materialize(_build_bundle_memberships(_get_distinct_digests(messages)))

    def find_edges(candidates: DataFrame) -> DataFrame:
        overlap_counts = _with_shared(
            candidates.select("path_a", "path_b").distinct(), shares
        )
        return overlap_counts.filter(col("shared") >= min_shared).select(
            "path_a", "path_b"
        )

    hub_pairs = shares.withColumnRenamed(PATH, "path_a").join(
        _select_bundle_hubs(shares), "bundle"
    )
    roots = connected_components(find_edges(hub_pairs.filter("path_a != path_b")))

    # The hub pass already covered bundles that meet `min_shared` alone or occur in only two files.
    is_unresolved = (col("weight") < min_shared) & (col("holders") > 2)
    ranked_bundles = materialize(_with_suffix_weight(shares.filter(is_unresolved)))
    prefixes = ranked_bundles.filter(col("reach") >= min_shared)
    members = materialize_with_metrics(
        _build_cell_members(prefixes, array(), lit(min_shared))
    )
    while members.row_count:
        active_members = materialize_with_metrics(
            _filter_multi_group_cells(_with_group(members.frame, roots))
        )
        if not active_members.row_count:
            break
        new_edges = materialize_with_metrics(
            find_edges(_generate_cell_pairs(active_members.frame))
        )
        if new_edges.row_count:
            roots = connected_components(roots.union(new_edges.frame))
        members = materialize_with_metrics(
            _refine_cells(
                active_members.frame.filter("is_crowded AND lacking > 0"),
                ranked_bundles,
            )
        )

    group_sizes = roots.groupBy(col("root").alias("group_path")).agg(
        (count("*") + 1).alias("group_size")
    )
    grouped = _with_group(messages.select(PATH).distinct(), roots).join(
        group_sizes, "group_path", "left"
    )
    return grouped.select(PATH, "group_path", "group_size").fillna({"group_size": 1})


def _hash_messages(messages: DataFrame) -> DataFrame:
    fields = [col(name) for name in (SIGNAL, TIME, VALUE)]
    # xxhash64 skips nulls, so hash a null flag for each field too.
    hash_inputs = [*fields, *(field.isNull() for field in fields)]
    return messages.select(
        PATH, *(xxhash64(lit(name), *hash_inputs).alias(name) for name in _DIGEST)
    )


def _get_distinct_digests(messages: DataFrame) -> DataFrame:
    return materialize(_hash_messages(messages.filter(is_valid_time(TIME))).distinct())


def _build_bundle_memberships(digests: DataFrame) -> DataFrame:
    """Return one row per file and `bundle`, a set of messages that occur in exactly the same files.

    `weight` is the bundle's message count and `holders` its file count. Messages that occur in only
    one file are dropped.
    """
    file_set_cols = ["holders", "set_a", "set_b"]
    bundles = (
        digests.groupBy(*_DIGEST)
        .agg(
            count("*").alias("holders"),
            *(
                bit_xor(xxhash64(lit(name), PATH)).alias(name)
                for name in file_set_cols[1:]
            ),
        )
        .filter("holders > 1")
        .groupBy(*file_set_cols)
        .agg(count("*").alias("weight"), F.min(struct(*_DIGEST)).alias("bundle"))
    )
    materialized = materialize_with_metrics(
        bundles.select("bundle", "bundle.*", "holders", "weight")
    )
    return digests.join(materialized.join_side, list(_DIGEST)).drop(*_DIGEST)


def _apply_prefix_filter(shares: DataFrame, min_overlap: Column) -> DataFrame:
    """Drop each file's most frequent bundles while their cumulative weight is below `min_overlap`.

    These can't reach the required overlap alone, so the rarest bundle that two matching files have
    in common is retained for both.
    """
    weights_by_frequency = shares.groupBy(
        PATH, "holders", min_overlap.alias("needed")
    ).agg(F.sum("weight").alias("weight"))
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(PATH).orderBy(desc("holders"))
    )
    prefix_keys = weights_by_frequency.withColumn("reach", cumulative_weight).filter(
        "reach >= needed"
    )
    return shares.join(prefix_keys, [PATH, "holders"], "left_semi")


def _join_file_pairs(
    left: DataFrame, right: DataFrame, key: str, size: str, *extra_cols: str
) -> DataFrame:
    """Join on `key`, suffixing the path and `extra_cols` with `_a` for `left` and `_b` for `right`."""
    sides = (
        df.select(
            key,
            size,
            *(col(name).alias(f"{name}_{side}") for name in (PATH, *extra_cols)),
        )
        for df, side in ((left, "a"), (right, "b"))
    )
    return tiled_join(*sides, [key], size, ("path_a", "path_b"))


def _select_bundle_hubs(shares: DataFrame) -> DataFrame:
    """Select each bundle's hub as `path_b`: the file with most total overlap, to maximize links."""
    overlap_scores = shares.groupBy(PATH).agg(
        expr("sum(double(weight) * holders) AS sharing")
    )
    hub_path = F.max(struct("sharing", PATH))[PATH].alias("path_b")
    return materialize(
        shares.join(overlap_scores, PATH).groupBy("bundle").agg(hub_path)
    )


def _with_suffix_weight(shares: DataFrame) -> DataFrame:
    """Add `reach`, the cumulative bundle weight per file in descending order of frequency."""
    frequency_window = Window.partitionBy(PATH).orderBy(desc("holders"), "bundle")
    suffix_weight = F.sum("weight").over(frequency_window).alias("reach")
    return shares.select(PATH, "bundle", "weight", suffix_weight)


def _build_cell_members(
    ranked_bundles: DataFrame, cell: Column, required_overlap: Column
) -> DataFrame:
    """Extend `cell` with each row's bundle and return the members of the resulting cells.

    `lacking` is the overlap still required, and `rest` the weight of the file's remaining bundles.
    """
    return ranked_bundles.select(
        PATH,
        concat(cell, array("bundle")).alias("cell"),
        (required_overlap - col("weight")).alias("lacking"),
        (col("reach") - col("weight")).alias("rest"),
    )


def _refine_cells(members: DataFrame, ranked_bundles: DataFrame) -> DataFrame:
    """Extend each member's cell by every later bundle that can still reach the required overlap."""
    extensions = members.join(ranked_bundles, PATH).filter(
        "reach BETWEEN lacking AND rest"
    )
    return _build_cell_members(extensions, col("cell"), col("lacking"))


def _filter_multi_group_cells(members: DataFrame) -> DataFrame:
    """Keep members of cells that span groups, adding the cell's `size`, `hub` and `main` group.

    A cell that already meets the required overlap is marked `is_crowded`, since comparing with its
    hub alone links all its members.
    """
    group_stats = members.groupBy("cell", "lacking", "group_path").agg(
        count("*").alias("count"),
        expr("sum(rest - lacking + 1) AS steps"),
        F.min(PATH).alias("hub"),
    )
    cells = group_stats.groupBy("cell", "lacking").agg(
        F.sum("count").alias("size"),
        F.sum("steps").alias("steps"),
        F.min("hub").alias("hub"),
        F.max(struct("count", "group_path")).alias("main"),
    )
    pair_count = "double(size) * (size - main.count)"
    multi_group_cells = cells.filter("size > main.count").selectExpr(
        "cell",
        "size",
        "hub",
        "main.group_path AS main",
        f"lacking <= 0 OR {pair_count} > {_PAIRS_PER_STEP} * steps AS is_crowded",
    )
    return members.join(materialize(multi_group_cells), "cell")


def _generate_cell_pairs(members: DataFrame) -> DataFrame:
    """Generate candidate pairs: member-to-hub in crowded cells, and cross-group in small cells."""
    hub_pairs = members.filter(f"is_crowded AND {PATH} != hub").selectExpr(
        f"{PATH} AS path_a", "hub AS path_b"
    )
    small_cells = members.filter("NOT is_crowded")
    cell_pairs = _join_file_pairs(
        small_cells.filter("group_path != main"),
        small_cells,
        "cell",
        "size",
        "group_path",
    )
    return hub_pairs.union(
        cell_pairs.filter("group_path_a != group_path_b").select("path_a", "path_b")
    )


def _with_shared(pairs: DataFrame, shares: DataFrame) -> DataFrame:
    """Add the number of messages that the two files of each pair have in common."""
    bundles_a = shares.select(col(PATH).alias("path_a"), "bundle", "weight")
    bundles_b = shares.select(col(PATH).alias("path_b"), "bundle")
    common_bundles = pairs.join(bundles_a, "path_a").join(
        bundles_b, ["path_b", "bundle"], "left_semi"
    )
    return common_bundles.groupBy(*pairs.columns).agg(F.sum("weight").alias("shared"))


def _with_group(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", PATH), PATH, "left")
    return joined.withColumn("group_path", coalesce("root", PATH)).drop("root")
