"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on token-level labels. When only document labels are available, `label_tokens`
derives weak labels by tagging, in each toxic document, the words that are much more frequent in
toxic documents than in others. The CRF marginals then determine a text's toxic spans and, through a
logistic calibration curve fitted to the document labels, its score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from signalyard.columns import column
from signalyard.llm.crf import CrfTagger, minimise, train_tagger
from signalyard.llm.frames import (
    iter_text_chunks,
    list_array,
    map_text_batches,
    struct_array,
    with_struct_fields,
)
from signalyard.llm.words import (
    TokenizedTexts,
    search_sorted_keys,
    hash_spans,
    letters,
    splitmix64_mix,
    tokenize_texts,
)
from signalyard.sources.scratch import materialize, materialize_with_metrics

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_STEM_LENGTHS = range(4, 9)
_PASSAGE_WORDS = 24
# Minimum ratio of a cue's frequency in toxic text to its frequency in non-toxic text.
_MIN_CUE_RATIO = 15
# Minimum log-likelihood ratio showing that a cue's votes come from toxic texts more than by chance.
_MIN_CUE_EVIDENCE = 11.0
# Each occurrence of a cue is one vote, capped per text so that no single text can qualify a cue.
_MAX_VOTES = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and its logistic calibration curve.

    `curve` holds the intercept and the weights for the log amount and log density of tagged words.
    """

    tagger: CrfTagger
    curve: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    documents_per_class: int = 6_000,
    passages_per_class: int = 8_000,
) -> ToxicityModel:
    """Train a model using only document text and the document-level 0/1 labels in `labels`.

    The sample is limited to `documents_per_class` documents per label, selected by a hash of the
    id. The CRF uses up to `passages_per_class` short passages with tagged words and as many
    without. Rows with a null label, id or text are ignored. An id with both labels is treated as
    toxic, and duplicates count once. If either class is missing, all texts get the same score.
    """
    labels_df = labels.select(
        column(id_col).alias("id"), (column(label_col).cast("int") != 0).alias("toxic")
    )
    labels_by_id = materialize_with_metrics(
        labels_df.dropna().groupBy("id").agg(bool_or("toxic").alias("toxic")),
        toxic=count_if("toxic"),
    )
    sampled_labels_df = _limit_per_class(
        labels_by_id.frame, "toxic", xxhash64("id"), documents_per_class
    )
    texts_df = docs.select(
        column(id_col).alias("id"), column(text_col).cast("string").alias("text")
    )
    # Deduplicate on the minimum shingle hash, which near-duplicates usually share. They would
    # otherwise count as independent evidence.
    examples_df = materialize(
        texts_df.dropna()
        .join(broadcast(sampled_labels_df), "id")
        .groupBy("toxic", map_text_batches(_min_shingle_hash, "long", col("text")))
        .agg(F.min("text").alias("text"))
        .select("toxic", "text")
    )
    tagger = train_on_spans(label_tokens(examples_df), passages_per_class)
    features = map_text_batches(
        partial(_extract_toxicity_features, tagger),
        "amount double, density double",
        col("text"),
    )
    feature_table = (
        examples_df.select("toxic", features.alias("a"))
        .select("toxic", "a.*")
        .toArrow()
    )
    toxic_count = labels_by_id.metrics["toxic"]
    return ToxicityModel(
        tagger,
        _fit_calibration_curve(
            feature_table, (toxic_count + 1) / (labels_by_id.row_count + 3)
        ),
    )


def label_tokens(examples_df: DataFrame) -> DataFrame:
    """Add `spans`, marking the cue words of toxic rows, to a sample of `text` and boolean `toxic`.

    All qualifying cues are used. They come from the sample, so its size bounds their number.
    """
    cue_counts_df = materialize(
        examples_df.mapInArrow(
            _count_cue_words, "cue long, toxic boolean, votes long, uses long"
        )
        .groupBy("cue")
        .agg(
            *(
                F.sum(when(col("toxic") == label, col(name)).otherwise(0)).alias(
                    f"{name}_{label:d}"
                )
                for name in ("votes", "uses")
                for label in (False, True)
            )
        )
    )
    totals = cue_counts_df.drop("cue").groupBy().sum().first()
    votes_0, votes_1, uses_0, uses_1 = ((total or 0) + 1 for total in totals)
    toxic_base_rate = votes_1 / (votes_0 + votes_1)
    votes = col("votes_0") + col("votes_1")

    def llr_term(col_name: str, expected_rate: float) -> Column:
        return col(col_name) * log(greatest(col_name, lit(1)) / (votes * expected_rate))

    log_likelihood_ratio = llr_term("votes_1", toxic_base_rate) + llr_term(
        "votes_0", 1 - toxic_base_rate
    )
    meets_min_ratio = col("uses_1") / uses_1 >= _MIN_CUE_RATIO * col("uses_0") / uses_0
    cues_df = cue_counts_df.filter(
        meets_min_ratio & (log_likelihood_ratio >= _MIN_CUE_EVIDENCE)
    ).select("cue")
    cues = np.sort(cues_df.toArrow()["cue"].to_numpy().view(np.uint64))
    spans = map_text_batches(
        partial(_extract_cue_spans, cues), _SPANS_TYPE, when(col("toxic"), col("text"))
    )
    return examples_df.withColumn("spans", spans)


def train_on_spans(
    annotated_df: DataFrame, passages_per_class: int = 8_000
) -> CrfTagger:
    """Train the CRF on rows of `text` and `spans`. Words that start inside a span are toxic."""
    passages_df = materialize(
        annotated_df.select("text", "spans").mapInArrow(
            _build_tagged_passages, "text string, tags array<boolean>, marked boolean"
        )
    )
    sample_df = _limit_per_class(
        passages_df, "marked", xxhash64("text"), passages_per_class
    )
    table = sample_df.toArrow().sort_by(
        [("text", "ascending"), ("marked", "ascending")]
    )
    if not table.num_rows:
        return CrfTagger(np.empty(0, np.int32), np.empty(0, np.float32), -20.0, 0.0)
    tags = table["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return train_tagger(tokenize_texts(table["text"].to_pylist(), letters), tags)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `toxicity`, a score from 0 to 1, and `toxic_spans`, scoring each full text independently.

    A span is a run of words with a toxic probability above 0.5, with `start` and `end` in code
    points. Null, empty and wordless texts have no spans and get the baseline score. Duplicate rows
    are preserved and get the same prediction. Empty input produces empty output.
    """
    prediction = map_text_batches(
        partial(_predict_toxicity, model),
        f"toxicity double, toxic_spans {_SPANS_TYPE}",
        column(text_col),
    )
    return with_struct_fields(docs, prediction, ["toxicity", "toxic_spans"])


def _limit_per_class(
    df: DataFrame, label_col: str, sort_key: Column, limit: int
) -> DataFrame:
    positive_df, negative_df = (
        df.filter(col(label_col) == label).orderBy(sort_key).limit(limit)
        for label in (True, False)
    )
    return positive_df.union(negative_df)


def _min_shingle_hash(texts: list[str]) -> pa.Array:
    words = tokenize_texts(texts, letters)
    shingle_starts, hashes = words.shingles(4, keep_short=True)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owners[shingle_starts], hashes.view(np.int64))
    return pa.array(min_hashes)


def _extract_cue_candidates(
    words: TokenizedTexts, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position in `word_indices` and the hash of each selected word and of its stems."""
    positions = [np.arange(len(word_indices))]
    hashes = [splitmix64_mix(words.hashes[word_indices])]
    for length in _STEM_LENGTHS:
        positions.append(np.flatnonzero(words.lengths[word_indices] >= length))
        starts = words.starts[word_indices[positions[-1]]]
        hashes.append(hash_spans(words.codes, starts, np.full(len(starts), length)))
    return np.concatenate(positions), np.concatenate(hashes)


def _count_cue_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic in (False, True):
            class_texts = batch["text"].filter(
                batch["toxic"].to_numpy(zero_copy_only=False) == toxic
            )
            for _, texts in iter_text_chunks(class_texts):
                words = tokenize_texts(texts, letters)
                positions, hashes = _extract_cue_candidates(
                    words, np.arange(len(words.starts))
                )
                cues, cue_indices, cue_counts = np.unique(
                    hashes, return_inverse=True, return_counts=True
                )
                cue_text_keys = cue_indices * len(texts) + words.owners[positions]
                unique_keys, key_counts = np.unique(cue_text_keys, return_counts=True)
                votes = np.bincount(
                    unique_keys // len(texts), np.minimum(key_counts, _MAX_VOTES)
                )
                yield pa.record_batch(
                    {
                        "cue": cues.view(np.int64),
                        "toxic": np.full(len(cues), toxic),
                        "votes": votes.astype(np.int64),
                        "uses": cue_counts,
                    }
                )


def _extract_tagged_spans(words: TokenizedTexts, is_tagged: np.ndarray) -> pa.Array:
    """Return the spans of consecutive tagged words in each text."""
    text_indices = words.owners
    continues_span = (
        is_tagged & np.roll(is_tagged, -1) & (np.diff(text_indices, append=-1) == 0)
    )
    first_words = np.flatnonzero(is_tagged & ~np.roll(continues_span, 1))
    start, end = words.offsets(first_words, np.flatnonzero(is_tagged & ~continues_span))
    return list_array(
        text_indices[first_words],
        struct_array(start=start, end=end),
        len(words.text_starts),
    )


def _extract_cue_spans(cues: np.ndarray, texts: list[str]) -> pa.Array:
    words = tokenize_texts(texts, letters)
    unique_indices, vocab_ids = words.vocabulary()
    positions, hashes = _extract_cue_candidates(words, unique_indices)
    is_cue = np.zeros(len(unique_indices), bool)
    is_cue[positions[search_sorted_keys(cues, hashes)[0]]] = True
    return _extract_tagged_spans(words, is_cue[vocab_ids])


def _build_tagged_passages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            words = tokenize_texts(texts, letters)
            tags = np.zeros(len(words.starts), bool)
            for text_start, spans in zip(
                words.text_starts, batch["spans"][rows].to_pylist(), strict=True
            ):
                for span in spans or ():
                    word_range = np.searchsorted(
                        words.starts,
                        [text_start + span["start"], text_start + span["end"]],
                    )
                    tags[slice(*word_range)] = True
            word_positions = np.arange(len(tags)) - words.bounds[words.owners]
            first_words = np.flatnonzero(word_positions % _PASSAGE_WORDS == 0)
            if not len(first_words):
                continue
            bounds = np.append(first_words, len(tags))
            starts, ends = words.offsets(first_words, bounds[1:] - 1)
            passage_spans = zip(words.owners[first_words], starts, ends, strict=True)
            yield pa.record_batch(
                {
                    "text": [
                        texts[text_index][start:end]
                        for text_index, start, end in passage_spans
                    ],
                    "tags": pa.ListArray.from_arrays(bounds.astype(np.int32), tags),
                    "marked": np.logical_or.reduceat(tags, first_words),
                }
            )


def _compute_toxicity_features(
    words: TokenizedTexts, marginals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log amount and log density of toxic words per text, both 0 if there are none.

    Marginals are squared so that small probabilities do not accumulate over a long, clean text.
    """
    amount = np.bincount(words.owners, marginals**2, len(words.text_starts))
    return np.log1p(amount), np.log1p(500 * amount / (words.counts + 50))


def _extract_toxicity_features(tagger: CrfTagger, texts: list[str]) -> pa.Array:
    words = tokenize_texts(texts, letters)
    amount, density = _compute_toxicity_features(words, tagger.marginals(words))
    return struct_array(amount=amount, density=density)


def _fit_calibration_curve(feature_table: pa.Table, toxic_rate: float) -> np.ndarray:
    """Fit a logistic regression, reweighting the sample to match the overall toxic label rate."""
    toxic = feature_table["toxic"].to_numpy()
    if toxic.all() or not toxic.any():
        return np.array([math.log(toxic_rate / (1 - toxic_rate)), 0.0, 0.0])
    feature_table = feature_table.sort_by(
        [(name, "ascending") for name in feature_table.column_names]
    )
    toxic, amount, density = (values.to_numpy() for values in feature_table.columns)
    design_matrix = np.c_[np.ones(len(toxic)), amount, density]
    weights = np.where(
        toxic, toxic_rate / toxic.mean(), (1 - toxic_rate) / (1 - toxic.mean())
    )

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ coefs
        loss = weights @ (np.logaddexp(0, logits) - toxic * logits) + 0.1 * (
            coefs @ coefs
        )
        return (
            loss,
            (weights * (_sigmoid(logits) - toxic)) @ design_matrix + 0.2 * coefs,
        )

    return minimise(loss_and_gradient, np.zeros(3))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _predict_toxicity(model: ToxicityModel, texts: list[str]) -> pa.Array:
    words = tokenize_texts(texts, letters)
    marginals = model.tagger.marginals(words)
    logits = (
        np.c_[np.ones(len(texts)), *_compute_toxicity_features(words, marginals)]
        @ model.curve
    )
    return struct_array(
        toxicity=_sigmoid(logits),
        toxic_spans=_extract_tagged_spans(words, marginals > 0.5),
    )
