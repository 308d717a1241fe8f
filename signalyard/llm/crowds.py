"""Exact similarity join for pairs that an LSH forest may miss in dense regions.

This uses prefix filtering: with shingles sorted by ascending frequency, two similar sets must share
a shingle in their prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). Each set indexed under a shingle is first compared with that shingle's hub, its most
representative set, which connects a group of near-duplicates using one pair per member. Only sets
still outside the shingle's largest connected component are then compared with the rest, subject to
a size filter. A bitmap filter prunes nearly all dissimilar pairs before their texts are compared.
"""

import math
import operator
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from signalyard.llm.frames import materialize_join_side
from signalyard.operators.graphs import tiled_join
from signalyard.sources.scratch import materialize

BITMAP_WORDS = 16

_LOG_SIZE_BUCKET_WIDTH = math.log(1.02)


def build_parity_bitmap(shingles: np.ndarray, is_wide: bool = False) -> np.ndarray:
    """Build a bitmap by toggling one bit per shingle.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric
    difference. A wide bitmap has a power-of-two size with at least two bits per shingle, so it
    does not saturate on large sets.
    """
    num_bits = max(64 * BITMAP_WORDS, is_wide << (2 * len(shingles)).bit_length())
    counts = np.bincount(
        (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(counts & 1).view(np.int64)


def build_prefix_index(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with one row per set and prefix shingle, omitting unshared shingles.

    `sets_df` should be materialized and have `node`, `shingles` and `bitmap` columns. `rest` is the
    number of shingles in the set from the indexed one onward, an upper bound on the overlap with
    any set for which this is the first common shingle.
    """
    sets_df = sets_df.select("node", "shingles", "bitmap").withColumns(
        {"set": xxhash64("node", "bitmap"), "size": F.size("shingles")}
    )
    exploded_df = sets_df.select("set", "size", explode("shingles").alias("shingle"))
    shared_shingles_df = materialize_join_side(
        exploded_df.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("set").orderBy(desc("count"), "shingle")
    prefix_df = (
        exploded_df.join(shared_shingles_df, "shingle")
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .filter(f"rest * {threshold.denominator}L >= size * {threshold.numerator}L")
    )
    enriched_df = prefix_df.select("set", "shingle", "rest").join(
        sets_df.drop("shingles"), "set"
    )
    posting = struct("node", col("size").cast("long").alias("size"), "rest", "bitmap")
    return materialize(enriched_df.select("shingle", posting.alias("holder")))


def generate_hub_pairs(index_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (`node`, `other`) candidates that pair each indexed set with its shingle's hub.

    A shingle's hub is the set with the fewest shingles rarer than it.
    """
    posting, hub = col("holder"), col("hub")
    hubs_df = index_df.groupBy("shingle").agg(
        min_by(
            posting, struct(posting["size"] - posting["rest"], posting["node"])
        ).alias("hub")
    )
    return _filter_by_overlap_bounds(
        index_df.join(materialize(hubs_df), "shingle"), posting, hub, threshold
    )


def generate_cross_component_pairs(
    index_df: DataFrame, components_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all candidate pairs whose sets are in different connected components."""
    posting = col("holder")
    labeled_df = index_df.join(
        components_df, posting["node"] == col("node"), "left"
    ).select("shingle", posting, coalesce("root", posting["node"]).alias("component"))
    largest_components_df = (
        labeled_df.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            max_by("component", struct("count", "component")).alias("main"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    multi_component_df = materialize(
        labeled_df.join(materialize_join_side(largest_components_df), "shingle")
    )
    min_size = floor(posting["size"] * float(threshold))
    max_size = ceil(posting["rest"] * float(1 + 1 / threshold)) - posting["size"]
    probe_df = multi_component_df.filter(
        (col("component") != col("main")) & (min_size <= max_size)
    ).select(
        "shingle",
        explode(sequence(_size_bucket(min_size), _size_bucket(max_size))).alias(
            "size_class"
        ),
        posting.alias("outsider"),
        col("component").alias("own"),
        "outsiders",
    )
    bucketed_df = multi_component_df.withColumn(
        "size_class", _size_bucket(posting["size"])
    )
    join_keys = ["shingle", "size_class"]
    joined_df = tiled_join(
        bucketed_df, probe_df, join_keys, "outsiders", ("holder", "outsider")
    )
    return _filter_by_overlap_bounds(
        joined_df.filter("own != component"), posting, col("outsider"), threshold
    )


def filter_by_wide_bitmaps(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Drop pairs ruled out by their `wide` bitmaps, XOR-folding the longer bitmap to fit."""

    def build_join_side(key: str) -> DataFrame:
        set_info = struct(
            F.size("wide").alias("n"), "wide", F.size("shingles").alias("size")
        )
        return sets_df.select(col("node").alias(key), set_info.alias(f"{key}_set"))

    joined_df = pairs_df.join(build_join_side("node"), "node", "left").join(
        build_join_side("other"), "other", "left"
    )
    # If only one side of a pair has a bitmap, that bitmap is compared with itself.
    ordered_df = joined_df.selectExpr(
        "node",
        "other",
        "least(node_set, other_set) AS a",
        "greatest(node_set, other_set) AS b",
    )
    folded_xor_sql = "aggregate(sequence(at, b.n - 1, a.n), a.wide[at], (word, n) -> word ^ b.wide[n])"
    hamming_sql = f"aggregate(sequence(0, a.n - 1), 0L, (bits, at) -> bits + bit_count({folded_xor_sql}))"
    numerator, denominator = threshold.as_integer_ratio()
    within_bound_sql = f"{hamming_sql} * {denominator + numerator}L <= (a.size + b.size) * {denominator - numerator}L"
    return ordered_df.filter(f"a IS NULL OR {within_bound_sql}").select("node", "other")


def _size_bucket(size: Column) -> Column:
    return floor(log(greatest(size, lit(1))) / _LOG_SIZE_BUCKET_WIDTH)


def _filter_by_overlap_bounds(
    pairs_df: DataFrame, left: Column, right: Column, threshold: Fraction
) -> DataFrame:
    """Keep pairs whose positional and bitmap upper bounds on overlap meet the threshold."""
    total_size = left["size"] + right["size"]
    hamming_distance = reduce(
        operator.add,
        (
            bit_count(left["bitmap"][i].bitwiseXOR(right["bitmap"][i]))
            for i in range(BITMAP_WORDS)
        ),
    )
    doubled_overlap = least(
        2 * left["rest"], 2 * right["rest"], total_size - hamming_distance
    )
    numerator, denominator = threshold.as_integer_ratio()
    meets_threshold = (
        doubled_overlap * (denominator + numerator) >= 2 * numerator * total_size
    )
    nodes = left["node"], right["node"]
    return pairs_df.filter(meets_threshold & (nodes[0] != nodes[1])).select(
        least(*nodes).alias("node"), greatest(*nodes).alias("other")
    )
