"""SpotSigs fingerprints built from native column expressions (Theobald, Siddharth and Paepcke, 2008).

A spot signature is an anchor stopword plus the chain of content words that follows it. Anchors are
frequent in prose but rare in menus, tables and banners, so the signatures capture a page's main
content rather than its boilerplate. A fingerprint is the set of a text's signatures.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    col,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lpad,
    row_number,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from signalyard.columns import column
from signalyard.llm.frames import let, materialize_join_side
from signalyard.llm.words import tokenize_column
from signalyard.operators.graphs import tiled_join
from signalyard.sources.scratch import materialize

# Articles, auxiliaries and other function words of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an the is are was were be been has have had do does did can will would
    and or of to in on at by for from with as that this it
    der die das den dem des ein eine einer ist sind war wird hat
    und von zu mit im auf für sich nicht
    le la les un une du est sont et de en que qui dans pour par sur avec au pas
    el los las una del al es son y se por con para su no lo
    """.split())
MAX_ANCHORS = 100_000

_SIGNATURE_HEX_DIGITS = 12
_EPSILON = 1e-9


def find_common_words(
    docs: DataFrame,
    per_language: int = 20,
    max_word_length: int = 4,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[str]:
    """Return each language's short words with the highest document frequency, for use as anchors.

    All documents are counted, without sampling. Null is treated as its own language, ties are
    broken by word order, and empty input gives no anchors. Raises ValueError if more than
    `MAX_ANCHORS` are selected across all languages.
    """
    short_words = F.filter(
        tokenize_column(column(text_col)),
        lambda word: F.length(word) <= max_word_length,
    )
    doc_words = docs.select(
        column(lang_col), explode(array_distinct(short_words))
    ).toDF("lang", "word")
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked = doc_words.groupBy("lang", "word").count().withColumn("place", rank)
    top_words = (
        ranked.filter(col("place") <= per_language).select("word").take(MAX_ANCHORS + 1)
    )
    if len(top_words) > MAX_ANCHORS:
        raise ValueError(f"{lang_col} has so many values that it holds no languages")
    return sorted({word for (word,) in top_words})


def spot_signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted, distinct 48-bit signatures of a full text, ignoring case and punctuation.

    Each chain takes every `distance`-th non-anchor word after its anchor, up to `chain` words.
    A text with words but no spot signature falls back to a single hash of all its words, so it
    remains distinguishable from other texts. Null, empty and wordless texts have no signatures.
    """
    anchor_words = list(anchors)

    def hash_signature(*parts: Column) -> Column:
        return shiftrightunsigned(xxhash64(*parts), 64 - 4 * _SIGNATURE_HEX_DIGITS)

    def build_fingerprint(words: Column) -> Column:
        anchor_positions = transform(
            words, lambda word, position: when(word.isin(anchor_words), position)
        )

        def extract_signatures(content_words: Column) -> Column:
            def hash_chain(position: Column, anchor_index: Column) -> Column:
                start = position - anchor_index - 1
                chain_words = [
                    get(content_words, start + distance * n)
                    for n in range(1, chain + 1)
                ]
                return when(
                    chain_words[0].isNotNull(),
                    hash_signature(get(words, position), *chain_words),
                )

            return array_compact(transform(array_compact(anchor_positions), hash_chain))

        def deduplicate_or_fallback(signatures: Column) -> Column:
            needs_fallback = (size(signatures) == 0) & (size(words) > 0)
            distinct = sort_array(array_distinct(signatures))
            return when(needs_fallback, array(hash_signature(words))).otherwise(
                distinct
            )

        return let(
            let(
                F.filter(words, lambda word: ~word.isin(anchor_words)),
                extract_signatures,
            ),
            deduplicate_or_fallback,
        )

    return let(tokenize_column(text), build_fingerprint)


def fingerprint_to_hex(signatures: Column) -> Column:
    """Encode a fingerprint as one string of fixed-width hexadecimal signatures."""
    return array_join(
        transform(signatures, lambda s: lpad(F.hex(s), _SIGNATURE_HEX_DIGITS, "0")), ""
    )


def length_partition(signatures: Column, threshold: float) -> Column:
    """Partition sets by length so that matches at `threshold` are in the same or adjacent partitions."""
    return partition_of_length(size(signatures), threshold)


def partition_of_length(length: Column, threshold: float) -> Column:
    """Return the `length_partition` of a set with `length` signatures."""
    width = -math.log(threshold) + _EPSILON
    return floor(log(greatest(length, lit(1))) / width)


def likeness(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 if both are empty, 0 if below `threshold`.

    The intersection is skipped when the lengths differ too much to reach the threshold.
    """
    total_size = size(left) + size(right)
    overlap = size(array_intersect(left, right))
    jaccard = when(total_size == 0, 1.0).otherwise(
        let(overlap, lambda n: n / (total_size - n))
    )
    if not threshold:
        return jaccard
    passes_length_filter = (
        F.abs(length_partition(left, threshold) - length_partition(right, threshold))
        <= 1
    )
    thresholded = let(
        jaccard, lambda value: when(value >= threshold, value).otherwise(0.0)
    )
    return when(passes_length_filter, thresholded).otherwise(0.0)


def match_fingerprints(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **signature_options,
) -> tuple[DataFrame, DataFrame]:
    """Self-join fingerprints on Jaccard similarity >= `threshold` and return (members, edges).

    Members map each row's id to `class_id`, the minimum id with an identical fingerprint. Edges
    have `class_id`, a larger `other_id` and their similarity as `likeness`. Prefix filtering indexes
    only each set's rarest signatures within its length partition, and positional filtering prunes
    candidate pairs before their sets are compared. Skewed signatures are spread across many tasks.
    The join is exact, with no false negatives.

    Null, empty and wordless texts form one class with no edges. Duplicate rows are kept in members.
    A class whose ids are all null has a null id and no edges. Empty input gives no members or
    edges. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select(
            column(id_col).alias("id"),
            spot_signatures(column(text_col), **signature_options).alias("spots"),
        ).withColumn("digest", unhex(sha2(fingerprint_to_hex(col("spots")), 256)))
    )
    classes = materialize(
        fingerprints.groupBy("digest").agg(
            F.min("id").alias("class_id"), first("spots").alias("spots")
        )
    )
    members = fingerprints.join(classes.drop("spots"), "digest").select(
        col("id").alias(id_col), "class_id"
    )

    postings = classes.select(
        "class_id",
        size("spots").alias("size"),
        length_partition(col("spots"), threshold).alias("partition"),
        explode("spots").alias("spot"),
    ).dropna()
    shared_signatures = materialize_join_side(
        postings.groupBy("spot").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("class_id").orderBy(desc("count"), "spot")
    index = materialize(
        postings.join(shared_signatures, "spot")
        .withColumn("rest", row_number().over(frequency_window))
        .filter(col("rest") >= threshold * col("size") - _EPSILON)
        .select("spot", "partition", struct("size", "class_id", "rest").alias("longer"))
    )
    probes = index.select(
        "spot",
        explode(array(col("partition"), col("partition") + 1)).alias("partition"),
        col("longer").alias("shorter"),
    )
    join_keys = ["spot", "partition"]
    bucket_sizes = materialize_join_side(
        probes.groupBy(*join_keys).count().filter("count > 1")
    )
    join_sides = probes.join(bucket_sizes, join_keys), index.join(
        bucket_sizes, join_keys
    )
    shorter = col("shorter")
    longer = col("longer")
    min_overlap = (
        threshold / (1 + threshold) * (shorter["size"] + longer["size"]) - _EPSILON
    )
    ids = shorter["class_id"], longer["class_id"]
    candidate_pairs = (
        tiled_join(*join_sides, join_keys, "count", ("shorter", "longer"))
        .filter((shorter < longer) & (ids[0] != ids[1]))
        .filter(least(shorter["rest"], longer["rest"]) >= min_overlap)
        .select(least(*ids).alias("class_id"), greatest(*ids).alias("other_id"))
        .distinct()
    )
    other_classes = classes.select(
        col("class_id").alias("other_id"), col("spots").alias("others")
    )
    joined = candidate_pairs.join(classes, "class_id").join(other_classes, "other_id")
    similarity = likeness(col("spots"), col("others"), threshold).alias("likeness")
    return members, joined.select("class_id", "other_id", similarity).filter(
        "likeness > 0"
    )
