"""Detect benchmark contamination in training text, including edited copies of benchmark items.

Each item is indexed by seeds: its rarer word bigrams, either adjacent or skipping one word. A
passage with enough seed hits is aligned with the item at word level (Smith and Waterman, 1981), so
substitutions, insertions and deletions lower the score without preventing detection. Case and
punctuation are ignored.

Seed filtering introduces no false negatives. A matched word only raises the alignment score if the
previous match is at most two words away in both texts: by two points if they are adjacent in both,
otherwise by one. The bigrams shared by a passage and an item therefore bound the alignment score.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    collect_list,
    concat,
    explode,
    pmod,
    sha2,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from signalyard.columns import column
from signalyard.llm.frames import iter_text_chunks, map_text_batches, unique_column_name
from signalyard.llm.words import (
    TokenizedTexts,
    concat_ranges,
    search_sorted_keys,
    letters_and_digits,
    tokenize_texts,
)
from signalyard.sources.scans import union_by_name
from signalyard.sources.scratch import materialize, materialize_with_metrics

MATCH, MISMATCH, GAP = 2, -1, -1

# Words are counted per hash bucket. Collisions are fine: seed selection only needs to spot frequent words.
_WORD_HASH_BUCKETS = 1 << 16
_BIGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item": pa.string(),
            "score": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for treating a passage as a copy of a benchmark item.

    The required alignment score equals that of matching `min_share` of the item's words, capped at
    `enough_words` and no lower than `min_words` (or the full length of a shorter item). Items with
    fewer than `shortest_item` words, such as bare answers, are too short to indicate copying and
    are ignored.

    Every qualifying passage is found. For items longer than twice `stretch`, this is guaranteed
    only if the alignment reaches the required score within `stretch` words, which corresponds to a
    similarity of `min_share` over that span.
    """

    min_share: float = 0.5
    min_words: int = 10
    enough_words: int = 30
    shortest_item: int = 3

    def __post_init__(self):
        if not 0 < self.min_share <= 1 or self.min_words < 2 or self.shortest_item < 1:
            raise ValueError(
                "a copy needs a positive share of an item, and at least two words"
            )

    @property
    def stretch(self) -> int:
        return math.ceil(max(self.enough_words, self.min_words) / self.min_share)

    def needed_score(self, length: int) -> float:
        required_words = min(self.min_share * length, self.enough_words)
        return MATCH * max(required_words, min(self.min_words, length))


@dataclass(frozen=True)
class _SeedIndex:
    """Inverted index from seeds to item segments. Seed i maps to entries[bounds[i]:bounds[i + 1]]."""

    names: list[str | None]
    items: list[np.ndarray]
    hashes: np.ndarray
    bounds: np.ndarray
    # One row per posting: segment index, position of the second word in the item, and bigram step.
    entries: np.ndarray
    # One row per segment: item index, minimum seed score, and maximum alignment span in words.
    parts: np.ndarray


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    matching: MatchConfig = MatchConfig(),
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a `leaks` column with the `item_id` and best passage for each item found in the text.

    Each passage has `start` and `end` offsets in code points, and a `score` that is 1 for a
    verbatim copy. Ties are broken by earliest passage. The corpus is scanned once to count words,
    then once per `block_bytes` of items for a map-side join against the seed index.

    `leaks` is empty for null or empty texts, and when there are no items. Null items never match,
    and items are deduplicated. All document rows are preserved; empty input gives empty output.
    """
    id_type = items.schema[item_id_col].dataType.simpleString()
    materialized_items = materialize_with_metrics(
        items.select(
            column(item_id_col).cast("string").alias("item"),
            column(item_text_col).cast("string").alias("text"),
        ).distinct()
    )
    num_blocks = max(1, math.ceil(materialized_items.byte_count / block_bytes))
    matches_col = unique_column_name(docs, "_found")
    text = column(text_col).cast("string")
    log_counts = _compute_log_word_counts(docs.select(text))

    def search_block(block: int) -> Column:
        block_items = materialized_items.frame.where(
            pmod(xxhash64("item", "text"), num_blocks) == block
        ).toArrow()
        search = partial(
            _find_matches,
            _build_seed_index(block_items, log_counts, matching),
            matching,
        )
        return map_text_batches(search, from_arrow_type(_MATCHES_TYPE), text)

    result_df = docs.withColumn(matches_col, search_block(0))
    if num_blocks > 1:
        result_df = _run_searches(
            map(search_block, range(1, num_blocks)), docs, result_df, text, matches_col
        )

    def cast_item_id(match: Column) -> Column:
        fields = (match[name].alias(name) for name in ("score", "start", "end"))
        return struct(match["item"].cast(id_type).alias("item_id"), *fields)

    return result_df.withColumn(
        "leaks", array_sort(transform(matches_col, cast_item_id))
    ).drop(matches_col)


def decontaminate(
    docs: DataFrame, items: DataFrame, text_col: str = "text", **options
) -> DataFrame:
    """Drop documents flagged by `find_contamination` and return the remaining rows unchanged."""
    packed_df = docs.select(
        struct(*map(column, docs.columns)).alias("row"), column(text_col).alias("text")
    )
    return (
        find_contamination(packed_df, items, **options)
        .where(size("leaks") == 0)
        .select("row.*")
    )


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its first and last positions in `passage`."""
    score, item_end, end = _find_best_alignment_end(item, passage)
    _, _, reverse_offset = _find_best_alignment_end(
        item[item_end::-1], passage[end::-1]
    )
    return score, end - reverse_offset, end


def _find_best_alignment_end(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the maximum Smith-Waterman score and its cell, computing the matrix row by row."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_pos, word in enumerate(item):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # Horizontal gaps reduce to a cumulative maximum once the linear gap penalty is subtracted.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        if row[end] > best[0]:
            best = (int(row[end]), item_pos, end - 1)
    return best


def _run_searches(
    searches: Iterable[Column],
    docs: DataFrame,
    result_df: DataFrame,
    text: Column,
    matches_col: str,
) -> DataFrame:
    """Append each search's matches to `matches_col`, running sequentially so a task holds one index."""
    join_key = unique_column_name(result_df, "_text")
    extra_col = unique_column_name(result_df, "_more")
    match_dfs = [
        materialize(
            docs.select(sha2(text, 256).alias(join_key), explode(matches)).distinct()
        )
        for matches in searches
    ]
    grouped_df = (
        union_by_name(match_dfs)
        .groupBy(join_key)
        .agg(collect_list("col").alias(extra_col))
    )
    joined_df = result_df.withColumn(join_key, sha2(text, 256)).join(
        materialize(grouped_df), join_key, "left"
    )
    return joined_df.withColumn(
        matches_col, coalesce(concat(matches_col, extra_col), matches_col)
    ).drop(join_key, extra_col)


def _hash_bigrams(word_hashes: np.ndarray, step: int) -> np.ndarray:
    """Hash each pair of words that are `step` positions apart."""
    return (
        word_hashes[: len(word_hashes) - step] * _BIGRAM_HASH_MULTIPLIER
        + word_hashes[step:]
    )


def _build_seed_index(
    table: pa.Table, log_counts: np.ndarray, matching: MatchConfig
) -> _SeedIndex:
    words = tokenize_texts(
        [text or "" for text in table["text"].to_pylist()], letters_and_digits
    )
    items = np.split(words.hashes, words.bounds[1:-1])
    stride = matching.stretch
    hashes = [np.empty(0, np.uint64)]
    entries = [np.empty((0, 3), np.int32)]
    segments = []
    for item_idx, item in enumerate(items):
        if len(item) < matching.shortest_item:
            continue
        min_score = math.ceil(matching.needed_score(len(item)))
        for start in range(0, max(1, len(item) - stride), stride):
            segment = item[start : start + 2 * stride]
            positions, min_seed_score = _select_seed_positions(
                log_counts[_word_bucket(segment)], min_score
            )
            for step in (1, 2) if len(segment) > 1 else (0,):
                ends = positions[positions >= step]
                hashes.append(_hash_bigrams(segment, step)[ends - step])
                entries.append(
                    np.stack(np.broadcast_arrays(len(segments), start + ends, step), 1)
                )
            segments.append(
                (item_idx, min_seed_score, (MATCH + 1) * len(segment) - min_score)
            )
    order = np.argsort(hashes := np.concatenate(hashes), kind="stable")
    unique_hashes, bounds = np.unique(hashes[order], return_index=True)
    return _SeedIndex(
        table["item"].to_pylist(),
        items,
        unique_hashes,
        np.append(bounds, len(order)),
        np.concatenate(entries, dtype=np.int32)[order],
        np.array(segments, np.int64).reshape(-1, 3),
    )


def _select_seed_positions(
    log_counts: np.ndarray, min_score: int
) -> tuple[np.ndarray, int]:
    """Return the seed end positions and the score they must contribute to reach `min_score`.

    The most frequent bigrams, worth up to half of the score, are skipped and assumed to match.
    Bigram frequency is estimated from word counts rather than counted directly, so a frequently
    copied item keeps its seeds.
    """
    if len(log_counts) == 1:
        return np.zeros(1, np.intp), 1
    prev_log_counts = np.maximum(log_counts[:-1], np.append(0, log_counts[:-2]))
    num_skipped = (min_score - MATCH) // (2 * MATCH)
    positions = (
        1 + np.argsort(-log_counts[1:] - prev_log_counts, kind="stable")[num_skipped:]
    )
    return positions, min_score - MATCH * (1 + num_skipped)


def _word_bucket(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes % np.uint64(_WORD_HASH_BUCKETS)).astype(np.intp)


def _compute_log_word_counts(texts: DataFrame) -> np.ndarray:
    """Return the log of the corpus word count for each hash bucket, with add-one smoothing."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_WORD_HASH_BUCKETS, np.int64)
        for batch in batches:
            for _, chunk in iter_text_chunks(batch[0]):
                np.add.at(
                    counts,
                    _word_bucket(tokenize_texts(chunk, letters_and_digits).hashes),
                    1,
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"word": nonzero_buckets, "uses": counts[nonzero_buckets]}
        )

    totals = (
        texts.mapInArrow(count_words, "word long, uses long")
        .groupBy("word")
        .sum("uses")
        .toArrow()
    )
    counts = np.ones(_WORD_HASH_BUCKETS)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.log(counts)


def _iter_seed_hits(index: _SeedIndex, words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield arrays with one row per seed hit: word position, segment, item position and score."""
    for step in range(index.entries[:, 2].min(initial=1), min(3, len(words.hashes))):
        hit_positions, seed_ids = search_sorted_keys(
            index.hashes, _hash_bigrams(words.hashes, step)
        )
        counts = index.bounds[seed_ids + 1] - index.bounds[seed_ids]
        postings = index.entries[
            np.repeat(index.bounds[seed_ids], counts) + concat_ranges(counts)
        ]
        scores = np.where((postings[:, 2] == 1) & (step == 1), MATCH, MATCH + GAP)
        yield np.c_[np.repeat(hit_positions + step, counts), postings[:, :2], scores]


def _filter_hits_by_window_score(
    index: _SeedIndex, hits: np.ndarray, word_count: int
) -> np.ndarray:
    """Keep hits in windows where a segment's distinct seeds reach its minimum seed score.

    Windows are twice the segment's maximum alignment span and overlap by half.
    """
    word_positions, segment_ids, item_positions, scores = hits.T
    num_positions = item_positions.max(initial=0) + 1
    keep_mask = np.zeros(len(hits), bool)
    for shift in (0, 1):
        window_keys = (
            segment_ids * (word_count + 1)
            + (word_positions // index.parts[segment_ids, 2] + shift) // 2
        )
        windows, window_ids = np.unique(window_keys, return_inverse=True)
        cells, cell_ids = np.unique(
            window_ids * num_positions + item_positions, return_inverse=True
        )
        max_scores = np.zeros(len(cells), np.int64)
        np.maximum.at(max_scores, cell_ids, scores)
        window_scores = np.bincount(cells // num_positions, max_scores, len(windows))
        keep_mask |= window_scores[window_ids] >= index.parts[segment_ids, 1]
    return hits[keep_mask]


def _iter_candidate_passages(
    index: _SeedIndex, words: TokenizedTexts
) -> Iterator[tuple[int, ...]]:
    """Yield the text index, item index and word range of each passage to align, merging overlaps."""
    hits = np.concatenate([np.empty((0, 4), np.int64), *_iter_seed_hits(index, words)])
    word_positions, segment_ids, item_positions, _ = _filter_hits_by_window_score(
        index, hits, len(words.hashes)
    ).T
    text_indices = np.searchsorted(words.bounds, word_positions, "right") - 1
    anchors = np.unique(
        np.c_[
            text_indices, index.parts[segment_ids, 0], word_positions - item_positions
        ],
        axis=0,
    )
    pending = None
    for text_idx, item_idx, offset in anchors.tolist():
        # Pad the range by the most insertions that the item's match score could compensate for.
        item_length = len(index.items[item_idx])
        start = max(offset - MATCH * item_length, words.bounds[text_idx])
        stop = min(offset + (MATCH + 1) * item_length, words.bounds[text_idx + 1])
        if pending and pending[:2] == (text_idx, item_idx) and start <= pending[3]:
            pending = (text_idx, item_idx, pending[2], stop)
            continue
        if pending:
            yield pending
        pending = (text_idx, item_idx, start, stop)
    if pending:
        yield pending


def _find_matches(
    index: _SeedIndex, matching: MatchConfig, texts: list[str]
) -> pa.Array:
    words = tokenize_texts(texts, letters_and_digits)
    best_matches: list[dict[int, dict]] = [{} for _ in texts]
    for text_idx, item_idx, start, stop in _iter_candidate_passages(index, words):
        item = index.items[item_idx]
        passage = words.hashes[start:stop]
        min_score = matching.needed_score(len(item))
        if MATCH * np.isin(item, passage).sum() < min_score:
            continue
        score, first, last = align(item, passage)
        normalized_score = score / (MATCH * len(item))
        if (
            score >= min_score
            and normalized_score
            > best_matches[text_idx].get(item_idx, {"score": 0})["score"]
        ):
            char_start, char_end = words.offsets(start + first, start + last)
            match = {
                "item": index.names[item_idx],
                "score": normalized_score,
                "start": char_start,
                "end": char_end,
            }
            best_matches[text_idx][item_idx] = match
    return pa.array([list(matches.values()) for matches in best_matches], _MATCHES_TYPE)
