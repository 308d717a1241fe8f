"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, at the longest length that has any.
Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from signalyard.columns import column
from signalyard.llm.frames import (
    iter_text_chunks,
    map_text_batches,
    struct_array,
    unique_column_name,
    with_struct_fields,
)
from signalyard.llm.words import (
    TokenizedTexts,
    concat_ranges,
    search_sorted_keys,
    hash_spans,
    letters,
    splitmix64_mix,
    tokenize_texts,
)
from signalyard.sources.scratch import materialize_with_metrics

UNDETERMINED = "und"
MAX_LANGUAGES = 5_000

# Smoothing frequency for a feature that was seen only in other languages.
_UNSEEN_FREQUENCY = 1e-7
_WHOLE_WORD = 0
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class _FeatureIndex:
    """CSR-style index of words or same-length n-grams. Feature i spans bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    # Log frequency ratio relative to an unseen feature.
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, most common first, with n-grams in `features[n]` and words in `features[0]`."""

    languages: tuple[str, ...]
    features: tuple[_FeatureIndex, ...]


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    longest_gram: int = 5,
    rows_per_language: int = 20_000,
    sample_bytes: int = 64 << 20,
    max_features: int = 20_000_000,
) -> LanguageModel:
    """Train a model from per-language word and n-gram counts over untruncated texts.

    Each language is trained on a deterministic sample, capped at roughly `rows_per_language` rows
    and an equal share of `sample_bytes`. The model keeps every feature in the sample. If there are
    more than `max_features`, ValueError is raised and the sample must be reduced. Rows without a
    label or text are ignored, duplicate rows count separately, and empty input gives a model with
    no languages.
    """
    labelled = docs.select(
        column(lang_col).cast("string").alias("lang"),
        column(text_col).cast("string").alias("text"),
    ).dropna()
    totals = labelled.groupBy("lang").agg(
        count("*").alias("count"), F.sum(octet_length("text")).alias("bytes")
    )
    language_stats = totals.orderBy(desc("count"), "lang").take(MAX_LANGUAGES + 1)
    if len(language_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"{lang_col} has over {MAX_LANGUAGES} values, so it holds no languages"
        )
    if not language_stats:
        return LanguageModel((), ())
    labels = [row["lang"] for row in language_stats]
    sample_fractions = pa.table(
        {
            "lang": labels,
            "language": range(len(labels)),
            "share": [
                min(
                    rows_per_language / num_rows,
                    sample_bytes / len(labels) / max(num_bytes, 1),
                )
                for _, num_rows, num_bytes in language_stats
            ],
        }
    )
    sample = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(sample_fractions)), "lang"
    ).filter(pmod(xxhash64("text"), 1 << 40) < col("share") * (1 << 40))
    word_counts = (
        sample.select("language", "text")
        .mapInArrow(_count_words, "language long, word string, uses long")
        .groupBy("language", "word")
        .agg(F.sum("uses").alias("uses"))
    )
    feature_counts = materialize_with_metrics(
        word_counts.mapInArrow(
            partial(_count_features, longest_gram),
            "language long, size long, hash long, uses long",
        )
        .groupBy("language", "size", "hash")
        .agg(F.sum("uses").alias("uses"))
    )
    if feature_counts.row_count > max_features:
        raise ValueError(
            f"the sample has {feature_counts.row_count} features; lower sample_bytes"
        )
    feature_arrays = _compute_log_frequency_ratios(feature_counts.frame)
    return LanguageModel(
        tuple(labels),
        tuple(_build_feature_index(feature_arrays, n) for n in range(longest_gram + 1)),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the predicted `lang_pred` and its confidence `lang_score` (0 to 1), using the full text.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Ties go to the more common language. The score is scaled by the fraction of words
    with a known feature, so text in an unknown script scores 0.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )
    text = column(text_col)
    prediction = map_text_batches(
        partial(_guess, model), "lang_pred string, lang_score double", text
    )
    undetermined = struct(
        lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("lang_score")
    )
    result = when(text.rlike(_LETTER_PATTERN), prediction).otherwise(undetermined)
    return with_struct_fields(docs, result, ["lang_pred", "lang_score"])


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose language confidence is at least `min_score`, with columns unchanged.

    Texts without letters are always dropped. If the model has no languages, all others are kept.
    """
    docs_with_letters = docs.filter(column(text_col).rlike(_LETTER_PATTERN))
    if not model.languages:
        return docs_with_letters
    temp_col = unique_column_name(docs, "_guess")
    prediction = map_text_batches(
        partial(_guess, model), "lang_pred string, lang_score double", column(text_col)
    )
    return (
        docs_with_letters.withColumn(temp_col, prediction)
        .filter(col(temp_col).lang_score >= min_score)
        .drop(temp_col)
    )


def _compute_log_frequency_ratios(counts: DataFrame) -> dict[str, np.ndarray]:
    """Collect each feature's log frequency ratio to an unseen one, per language and n-gram size."""
    totals = counts.groupBy("language", "size").agg(F.sum("uses").alias("total"))
    log_ratio = greatest(log(col("uses") / col("total") / _UNSEEN_FREQUENCY), lit(0.0))
    downcast_cols = (
        col("language").cast("short"),
        col("size").cast("byte"),
        log_ratio.cast("float"),
    )
    features = counts.join(broadcast(totals), ["language", "size"]).select(
        "hash", *downcast_cols
    )
    table = features.toDF("hash", "language", "size", "gain").toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def _build_feature_index(
    feature_arrays: dict[str, np.ndarray], ngram_size: int
) -> _FeatureIndex:
    mask = feature_arrays["size"] == ngram_size
    hashes = feature_arrays["hash"][mask].view(np.uint64)
    languages = feature_arrays["language"][mask]
    order = np.lexsort((languages, hashes))
    unique_hashes, first_indices = np.unique(hashes[order], return_index=True)
    return _FeatureIndex(
        unique_hashes,
        np.append(first_indices, len(order)).astype(np.int32),
        languages[order].astype(np.int16),
        feature_arrays["gain"][mask][order].astype(np.float32),
    )


def _extract_features(
    words: TokenizedTexts, word_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word position in `word_indices`, hash) arrays for the selected words' features."""
    if ngram_size == _WHOLE_WORD:
        return np.arange(len(word_indices)), words.hashes[word_indices]
    padding = int(ngram_size > 1)
    counts = np.maximum(words.lengths[word_indices] + 2 * padding - ngram_size + 1, 0)
    starts = np.repeat(words.starts[word_indices] - padding, counts) + concat_ranges(
        counts
    )
    hashes = hash_spans(words.codes, starts, np.full(len(starts), ngram_size))
    return np.repeat(np.arange(len(word_indices)), counts), hashes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            words = tokenize_texts(texts, letters)
            languages = batch["language"].to_numpy()[row_slice][words.owners]
            keys = words.hashes ^ splitmix64_mix(languages)
            _, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            lowercase_text = words.codes.tobytes().decode("utf-32-le")
            spans = zip(
                words.starts[first_indices].tolist(),
                words.lengths[first_indices].tolist(),
                strict=True,
            )
            word_strings = pa.array(
                [lowercase_text[start : start + length] for start, length in spans],
                pa.string(),
            )
            yield pa.record_batch(
                {
                    "language": languages[first_indices],
                    "word": word_strings,
                    "uses": counts,
                }
            )


def _count_features(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["word"]):
            words = tokenize_texts(texts, letters)
            for ngram_size in range(longest + 1):
                positions, hashes = _extract_features(
                    words, np.arange(len(words.starts)), ngram_size
                )
                row_indices = words.owners[positions] + row_slice.start
                yield pa.record_batch(
                    {
                        "language": batch["language"].take(row_indices),
                        "size": np.full(len(hashes), ngram_size),
                        "hash": hashes.view(np.int64),
                        "uses": batch["uses"].take(row_indices),
                    }
                )


def _score_words(
    model: LanguageModel, words: TokenizedTexts, word_indices: np.ndarray
) -> np.ndarray:
    """Return a language-by-word score matrix, with a final row of 1 for words with a known feature."""
    num_words = len(word_indices)
    num_languages = len(model.languages)
    scores = np.zeros((num_languages + 1, num_words))
    pending = np.arange(num_words)
    for ngram_size in (_WHOLE_WORD, *range(len(model.features) - 1, 0, -1)):
        index = model.features[ngram_size]
        positions, hashes = _extract_features(words, word_indices[pending], ngram_size)
        found, feature_ids = search_sorted_keys(index.hashes, hashes)
        matched_words = pending[positions[found]]
        hit_counts = np.bincount(matched_words, minlength=num_words)
        entry_counts = index.bounds[feature_ids + 1] - index.bounds[feature_ids]
        entries = np.repeat(index.bounds[feature_ids], entry_counts) + concat_ranges(
            entry_counts
        )
        matched_words = np.repeat(matched_words, entry_counts)
        np.add.at(
            scores,
            (index.languages[entries], matched_words),
            index.gains[entries] / hit_counts[matched_words],
        )
        scores[num_languages] += hit_counts > 0
        pending = pending[hit_counts[pending] == 0]
    return scores


def _guess(model: LanguageModel, texts: list[str]) -> pa.Array:
    words = tokenize_texts(texts, letters)
    unique_indices, vocab_ids = words.vocabulary()
    text_indices = words.owners
    *language_scores, known_word_counts = (
        np.bincount(text_indices, row[vocab_ids], len(texts))
        for row in _score_words(model, words, unique_indices)
    )
    # Words aren't independent, so scale the logits to grow with the square root of the word count.
    logits = np.array(language_scores) / np.sqrt(np.maximum(known_word_counts, 1))
    posterior = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    return struct_array(
        lang_pred=pa.array(model.languages).take(logits.argmax(axis=0)),
        lang_score=posterior * known_word_counts / np.maximum(words.counts, 1),
    )
