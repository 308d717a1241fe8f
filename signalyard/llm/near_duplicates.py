"""Near-duplicate detection: connected components by Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated first, so any number of exact duplicates
costs one row. An LSH forest then generates candidate pairs, each pair is verified against the full
sets, and the verified edges are grouped into connected components. There are no false positives.
An edge is missed only if its pair shares no region in any tree, which by default has a probability
of 1e-5 at the threshold and less above it.
"""

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    when,
)

from signalyard.columns import column
from signalyard.llm.crowds import (
    BITMAP_WORDS,
    generate_hub_pairs,
    build_parity_bitmap,
    build_prefix_index,
    generate_cross_component_pairs,
    filter_by_wide_bitmaps,
)
from signalyard.llm.frames import map_text_batches, struct_array
from signalyard.llm.lsh_forest import Forest, find_candidate_pairs
from signalyard.llm.words import non_blanks, tokenize_texts
from signalyard.operators.graphs import connected_components
from signalyard.sources.scratch import materialize, materialize_with_metrics

_SKETCH = "size long, digest binary, regions array<long>, paths array<int>"
_SET = "shingles array<long>, bitmap array<long>, wide array<long>"


def find_near_duplicate_components(
    docs: DataFrame,
    similarity: float = 0.8,
    *,
    shingle_words: int = 5,
    forest: Forest | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least `similarity`. The smallest id in a component is its `component_id`, and
    that document is the one kept.

    Null, empty and blank texts are never linked. Rows with a null id are not linked either; they
    are kept and have a null component. Duplicate rows get the same result. Different texts that
    share an id count as one document where that id is the smallest among their exact duplicates.
    Empty input gives empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    threshold = Fraction(str(similarity))
    forest = forest or Forest.reaching(similarity)
    texts = docs.select(
        column(id_col).cast("long").alias("node"), column(text_col).alias("text")
    )
    sketch = map_text_batches(
        partial(_compute_sketches, shingle_words, forest), _SKETCH, col("text")
    )
    sketches = materialize(
        texts.select("node", sketch.alias("sketch")).select("node", "sketch.*")
    )
    is_linkable = col("node").isNotNull() & (col("size") > 0)
    unique_sketches = materialize(
        sketches.filter(is_linkable)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            *(first(name).alias(name) for name in ("size", "regions", "paths")),
        )
    )
    candidates = find_candidate_pairs(unique_sketches, forest, similarity)
    components = _build_components(texts, candidates, shingle_words, threshold)

    roots = unique_sketches.join(components, "node", "left").select(
        "digest", coalesce("root", "node").alias("root")
    )
    component_id = when(is_linkable, col("root")).otherwise(col("node"))
    return sketches.join(roots, "digest", "left").select(
        col("node").alias(id_col),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Return each component's kept row unchanged, choosing arbitrarily if rows share its id."""
    components = find_near_duplicate_components(
        docs, similarity, id_col=id_col, **options
    )
    duplicates = materialize_with_metrics(
        components.select(column(id_col).alias("id"), "kept")
        .groupBy("id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("id IS NOT NULL AND (NOT kept OR rows > 1)"),
        repeated=count_if("kept"),
    )
    ids = duplicates.frame.select(col("id").alias(id_col))
    deduplicated = docs.join(duplicates.bounding(ids), [id_col], "left_anti")
    if duplicates.metrics["repeated"]:
        ids = duplicates.frame.filter("kept").select(col("id").alias(id_col))
        duplicate_id_rows = docs.join(duplicates.bounding(ids), [id_col], "left_semi")
        deduplicated = deduplicated.union(duplicate_id_rows.dropDuplicates([id_col]))
    return deduplicated.select(*map(column, docs.columns))


def _build_components(
    texts: DataFrame, candidates: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return the connected components of verified pairs, as each `node` and its smaller `root`."""
    endpoints = candidates.select(
        explode(array("node", "other")).alias("node"), "crowded"
    ).dropna()
    candidate_nodes = materialize_with_metrics(
        endpoints.groupBy("node").agg(bool_or("crowded").alias("crowded")),
        crowded=count_if("crowded"),
    )
    texts = materialize(texts.join(candidate_nodes.join_side, "node").distinct())

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        others = texts.select(
            col("node").alias("other"), col("text").alias("other_text")
        )
        text_pairs = pairs.distinct().join(texts, "node").join(others, "other")
        compare = partial(_are_similar, words, threshold)
        is_similar = map_text_batches(
            compare, "boolean", col("text"), col("other_text")
        )
        return text_pairs.filter(is_similar).select("node", "other")

    pairs = candidates.dropna().select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    if not candidate_nodes.metrics["crowded"]:
        return connected_components(verify_pairs(pairs))
    shingle_struct = map_text_batches(
        partial(_compute_shingles_and_bitmaps, words), _SET, col("text")
    )
    crowded_docs = texts.filter("crowded").select("node", shingle_struct.alias("set"))
    shingle_sets = materialize(crowded_docs.select("node", "set.*"))
    prefix_index = build_prefix_index(shingle_sets, threshold)
    initial_pairs = materialize(
        pairs.union(generate_hub_pairs(prefix_index, threshold)).distinct()
    )
    components = connected_components(
        verify_pairs(filter_by_wide_bitmaps(initial_pairs, shingle_sets, threshold))
    )
    new_pairs = (
        generate_cross_component_pairs(prefix_index, components, threshold)
        .distinct()
        .subtract(initial_pairs)
    )
    new_edges = verify_pairs(filter_by_wide_bitmaps(new_pairs, shingle_sets, threshold))
    return connected_components(components.union(new_edges))


def _compute_shingle_sets(size: int, texts: list[str]) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    tokens = tokenize_texts(texts, non_blanks)
    starts, hashes = tokens.shingles(size, keep_short=True)
    sorted_hashes = map(
        np.sort, np.split(hashes, np.searchsorted(starts, tokens.bounds[1:-1]))
    )
    return [
        np.concatenate([part[:1], part[1:][part[1:] != part[:-1]]])
        for part in sorted_hashes
    ]


def _to_list_array(values: np.ndarray, lengths: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def _compute_sketches(words: int, forest: Forest, texts: list[str]) -> pa.Array:
    shingle_sets = _compute_shingle_sets(words, texts)
    regions, paths = forest.signatures(shingle_sets)
    return struct_array(
        size=np.array([len(shingles) for shingles in shingle_sets]),
        digest=pa.array(
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ]
        ),
        regions=_to_list_array(regions, [forest.trees] * len(shingle_sets)),
        paths=_to_list_array(paths, [forest.trees] * len(shingle_sets)),
    )


def _compute_shingles_and_bitmaps(words: int, texts: list[str]) -> pa.Array:
    shingle_sets = _compute_shingle_sets(words, texts)
    bitmaps = np.concatenate(
        [build_parity_bitmap(shingles) for shingles in shingle_sets]
    )
    wide_bitmaps = [
        build_parity_bitmap(shingles, is_wide=True) for shingles in shingle_sets
    ]
    return struct_array(
        shingles=_to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            [len(shingles) for shingles in shingle_sets],
        ),
        bitmap=_to_list_array(bitmaps, [BITMAP_WORDS] * len(shingle_sets)),
        wide=_to_list_array(
            np.concatenate(wide_bitmaps), [len(bitmap) for bitmap in wide_bitmaps]
        ),
    )


def _are_similar(
    words: int, threshold: Fraction, texts: list[str], others: list[str]
) -> pa.Array:
    numerator, denominator = threshold.as_integer_ratio()
    results = []
    for left, right in zip(
        _compute_shingle_sets(words, texts),
        _compute_shingle_sets(words, others),
        strict=True,
    ):
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        results.append(
            overlap > 0
            and denominator * overlap >= numerator * (len(left) + len(right) - overlap)
        )
    return pa.array(results, pa.bool_())
