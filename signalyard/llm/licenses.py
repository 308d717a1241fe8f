"""Detect license notices in documents using only native column expressions.

Each text is split into sliding windows, one series per template size. MinHash LSH retrieves
candidate templates for each window, which are verified by exact containment: the fraction of the
template's shingles found in the window. Windows keep only shingles that occur in some template.
Other shingles cannot contribute to a match, and dropping them empties almost all windows and raises
the collision probability for the rest.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    log2,
    max_by,
    md5,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from signalyard.columns import column
from signalyard.llm.frames import materialize_join_side
from signalyard.llm.license_notices import NOTICES
from signalyard.llm.words import tokenize_column
from signalyard.sources.scratch import materialize

# Templates are broadcast, so larger collections are scanned in batches of at most this size.
TEMPLATE_CHARS_PER_SCAN = 4 << 20

_SHINGLE_WORDS = 3
_RIVAL_WORDS = 256


def compute_band_count(
    containment: float, band_rows: int, false_negative_rate: float
) -> int:
    """Return the number of LSH bands needed to miss a match at most at `false_negative_rate`.

    A window is less than four times as long as its templates. At containment c, their Jaccard
    similarity therefore exceeds c / (5 - c), regardless of the window's other shingles.
    """
    min_similarity = containment / (5 - containment)
    return math.ceil(
        math.log(false_negative_rate) / math.log1p(-(min_similarity**band_rows))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    *,
    containment: float = 0.8,
    band_rows: int = 2,
    miss_chance: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and detected license: id, `license`, `containment` and span.

    `templates` are (license, notice text) pairs. Case, punctuation and line breaks are ignored.
    `first_word` and `last_word` are zero-based word offsets. When matches for several licenses
    overlap, as with versions of one license, only the highest containment is kept, including ties.
    Each license reports its best remaining match, with ties broken by earliest position.

    Null and empty texts, empty input and templates shorter than three words produce no rows.
    Duplicate rows are reported once, and null ids are preserved in the output. Other columns are
    ignored.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    num_bands = compute_band_count(containment, band_rows, miss_chance)
    matches = None
    for batch in _partition_templates(templates):
        batch_matches = _match_templates(
            texts, batch, containment, num_bands, band_rows
        )
        matches = batch_matches if matches is None else matches.union(batch_matches)
    best_matches = (
        _suppress_overlapping_matches(matches)
        .groupBy("id", "version", "match.license")
        .agg(
            max_by(
                "match", struct("match.containment", -col("match.first_word"))
            ).alias("match")
        )
    )
    return best_matches.select(col("id").alias(id_col), "match.*")


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap one with higher containment, comparing within word-offset bins."""
    bin_bounds = (
        floor(col(f"match.{end}_word") / _RIVAL_WORDS) for end in ("first", "last")
    )
    binned = (
        matches.withColumn("stretch", explode(sequence(*bin_bounds)))
        .groupBy("id", "version", "stretch")
        .agg(collect_set("match").alias("all"))
        .withColumn("match", explode("all"))
    )
    is_suppressed = expr(
        """exists(all, rival -> rival.containment > match.containment
           AND rival.first_word <= match.last_word AND rival.last_word >= match.first_word)"""
    )
    flagged = binned.groupBy("id", "version", "match").agg(
        bool_or(is_suppressed).alias("is_beaten")
    )
    return flagged.filter("NOT is_beaten")


def _partition_templates(
    templates: Sequence[tuple[str, str]],
) -> list[list[tuple[str, str]]]:
    batches, batch_chars = [[]], 0
    for license_id, notice in templates:
        if batches[-1] and batch_chars + len(notice) > TEMPLATE_CHARS_PER_SCAN:
            batches, batch_chars = [*batches, []], 0
        batches[-1].append((license_id, notice))
        batch_chars += len(notice)
    return batches


def _explode_shingles(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Explode the `text` column into one row per `shingle`, with its word offset as `place`."""
    tokenized = rows.select(*keys, tokenize_column(col("text")).alias("words"))
    exploded = tokenized.select("*", posexplode_outer("words").alias("place", "word"))
    next_words = (get("words", col("place") + n) for n in range(1, _SHINGLE_WORDS))
    return (
        exploded.filter(col("place") + _SHINGLE_WORDS <= size("words"))
        .withColumn("shingle", concat_ws(" ", "word", *next_words))
        .drop("words", "word")
    )


def _explode_band_keys(shingles: str, num_bands: int, band_rows: int) -> Column:
    """Explode a shingle set into one key per LSH band, hashed from its number and MinHash values."""

    def minhash(band: Column, row: int) -> Column:
        return array_min(transform(shingles, lambda s: xxhash64(band, lit(row), s)))

    def hash_band(band: Column) -> Column:
        return xxhash64(band, *(minhash(band, row) for row in range(band_rows)))

    return explode(transform(sequence(lit(1), lit(num_bands)), hash_band)).alias("band")


def _match_templates(
    texts: DataFrame,
    templates: list[tuple[str, str]],
    containment: float,
    num_bands: int,
    rows: int,
) -> DataFrame:
    template_table = pa.table(
        {
            "template": pa.array(range(len(templates)), pa.int32()),
            "license": pa.array(
                [license_id for license_id, _ in templates], pa.string()
            ),
            "text": pa.array([notice for _, notice in templates], pa.string()),
        }
    )
    # Windows start every `stride` words and span two strides, so a template always fits in one.
    stride = F.pow(2, ceil(log2(count("*")))).cast("int")
    template_shingles = (
        _explode_shingles(
            texts.sparkSession.createDataFrame(template_table), "template", "license"
        )
        .groupBy("template", "license")
        .agg(collect_set("shingle").alias("wanted"), stride.alias("stride"))
    )
    vocabulary = (
        template_shingles.select(
            "stride", explode("wanted").alias("shingle"), size("wanted").alias("n")
        )
        .groupBy("stride", "shingle")
        .agg(F.min("n").alias("shortest"))
    )
    hits = _explode_shingles(texts, "id", xxhash64("text").alias("version")).join(
        broadcast(vocabulary), "shingle"
    )
    window_index = floor(col("place") / col("stride"))
    window_keys = ["id", "version", "stride", "window"]
    windows = materialize(
        hits.withColumn("window", explode(array(window_index - 1, window_index)))
        .groupBy(*window_keys)
        .agg(
            collect_set(struct("place", "shingle")).alias("hits"),
            F.min("shortest").alias("n"),
        )
        .withColumn("held", sort_array(array_distinct("hits.shingle")))
        .filter(size("held") / col("n") >= containment)
        .withColumn("set", md5(concat_ws(",", "stride", "held")))
    )
    # Notices are boilerplate, so few windows are distinct. Banding is expensive, so deduplicate
    # first and repartition across all cores.
    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    shingle_sets = (
        windows.select("set", "stride", "held")
        .distinct()
        .repartition(num_partitions, "set")
    )
    template_bands = template_shingles.select(
        "stride", "template", _explode_band_keys("wanted", num_bands, rows)
    )
    window_bands = shingle_sets.select(
        "set", "stride", _explode_band_keys("held", num_bands, rows)
    )
    candidate_pairs = window_bands.join(
        broadcast(template_bands), ["stride", "band"]
    ).select("set", "template")
    candidates = windows.join(
        materialize_join_side(candidate_pairs.distinct()), "set"
    ).join(broadcast(template_shingles.drop("stride")), "template")
    positions = F.filter(
        "hits", lambda hit: array_contains("wanted", hit.shingle)
    ).place
    shared_shingles = array_intersect("wanted", "hits.shingle")
    match = struct(
        "license",
        (size(shared_shingles) / size("wanted")).alias("containment"),
        array_min(positions).alias("first_word"),
        (array_max(positions) + _SHINGLE_WORDS - 1).alias("last_word"),
    )
    scored = candidates.select("id", "version", match.alias("match"))
    return scored.filter(col("match.containment") >= containment)
