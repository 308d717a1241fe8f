import math
import random
import zlib
from collections import Counter
from itertools import islice, product

import pytest
from pyspark.sql.functions import lit

from signalyard.llm.language import (
    identify_language,
    filter_by_language_confidence,
    train_language_model,
)
from signalyard.llm.queries import document_languages, read_table
from tests.deployment import frame
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    edge_case_documents,
    random_words,
)


@pytest.fixture(scope="module")
def teaching(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(random_words(rng, 40, lang)), lang, "web")
        for lang in SYLLABLES
        for n in range(20)
    ]
    # "kalo" has the character n-grams of language "aa", but is a known word only in "bb".
    rows = [
        (n, text.replace("kalo ", ""), lang, source) for n, text, lang, source in rows
    ]
    rows += [
        (90, "kalo kalo", "bb", "web"),
        (91, None, "zz", "web"),
        (92, "qqq", None, "web"),
    ]
    return frame(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(teaching):
    return train_language_model(teaching)


def test_prefers_known_words_and_backs_off_to_ngrams(spark, model):
    texts = [
        "kalo",
        "kalomituranesopa",
        "BERGZUSCHÖLEINACHTZ",
        "я",
        "漢字",
        "12 - 3",
        "qqq",
    ]
    predictions = collect_by_doc_id(identify_language(documents(spark, texts), model))
    assert [predictions[n].lang_pred for n in range(4)] == ["bb", "aa", "bb", "cc"]
    assert min(predictions[n].lang_score for n in range(4)) > 0.9
    assert [
        (predictions[n].lang_pred, predictions[n].lang_score) for n in (4, 5, 6)
    ] == [("bb", 0), ("und", 0), ("bb", 0)]
    assert model.languages == ("bb", "aa", "cc")


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = " ".join(random_words(rng, 5_000, "aa") + random_words(rng, 9_000, "cc"))
    assert identify_language(documents(spark, [text]), model).first().lang_pred == "cc"


@pytest.mark.parametrize("bound", [{"rows_per_language": 10}, {"sample_bytes": 12_000}])
def test_sample_limits_reduce_model_size(spark, teaching, model, bound):
    small_model = train_language_model(teaching, **bound)
    assert 0 < len(small_model.features[0].gains) < 0.8 * len(model.features[0].gains)
    predictions = identify_language(teaching.filter("doc_id < 90"), small_model)
    assert predictions.filter("lang != lang_pred").isEmpty()


def test_training_keeps_full_vocabulary_or_raises_above_max_features(spark, teaching):
    words = [
        "".join(word) for word in islice(product("abcdefghijk", repeat=5), 100_001)
    ]
    full_model = train_language_model(
        documents(spark, [" ".join(words)]), longest_gram=1
    )
    assert len(full_model.features[0].hashes) == len(words)
    with pytest.raises(ValueError, match="lower sample_bytes"):
        train_language_model(teaching, max_features=900)


def test_breaks_ties_by_language_frequency(spark):
    rows = [
        (1, "kalo", "aa", "web"),
        (2, "kalo", "bb", "web"),
        (3, "kalo", "bb", "web"),
    ]
    docs = frame(spark, rows, DOCUMENT_SCHEMA)
    predictions = identify_language(docs, train_language_model(docs))
    assert set(predictions.select("lang_pred", "lang_score").collect()) == {("bb", 0.5)}


def extract_features(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return (
        [padded[i : i + size] for i in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def reference_detect_language(
    counts: dict[str, list[Counter]], text: str
) -> tuple[str, float]:
    scores, num_known = dict.fromkeys(counts, 0.0), 0
    for word in text.split():
        for size in (0, 5, 4, 3, 2, 1):
            known_features = [
                f
                for f in extract_features(word, size)
                if any(c[size][f] for c in counts.values())
            ]
            for lang, lang_counts in counts.items():
                freqs = (
                    lang_counts[size][feature] / lang_counts[size].total()
                    for feature in known_features
                )
                scores[lang] += sum(
                    math.log(max(1e7 * freq, 1)) / len(known_features) for freq in freqs
                )
            if known_features:
                num_known += 1
                break
    best_lang = max(scores, key=scores.get)
    normalizer = sum(
        math.exp((s - scores[best_lang]) / math.sqrt(max(num_known, 1)))
        for s in scores.values()
    )
    return best_lang, num_known / len(text.split()) / normalizer


def test_document_languages_matches_reference(spark, tmp_path):
    rng = random.Random(8)
    rows = [
        (
            n,
            " ".join(
                random_words(rng, 3, lang)
                + random_words(rng, 2, rng.choice(["aa", "bb"]))
            ),
            lang,
            "web",
        )
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    frame(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    held_out = {n for n, *_ in rows if zlib.crc32(str(n).encode()) % 3 == 1}
    counts = {lang: [Counter() for _ in range(6)] for lang in SYLLABLES}
    for n, text, lang, _ in rows:
        for word, size in product(text.split() * (n not in held_out), range(6)):
            counts[lang][size].update(extract_features(word, size))

    predictions = collect_by_doc_id(document_languages(spark, str(tmp_path)))

    for n, text, *_ in rows:
        lang, score = reference_detect_language(counts, text)
        assert tuple(predictions[n]) == (
            n,
            n in held_out,
            lang,
            pytest.approx(score, rel=1e-4),
        )


def test_handles_edge_case_rows(spark, model):
    docs = edge_case_documents(spark)
    predictions = identify_language(docs, model)
    assert_extra_columns_preserved(predictions, "lang_pred")
    assert sorted(row.lang_pred for row in predictions.collect()) == [
        *["aa"] * 4,
        "bb",
        *["und"] * 5,
    ]
    filtered_df = filter_by_language_confidence(docs, train_language_model(docs))
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [0, 5, 6, 7, 7]


def test_handles_unlabeled_training_data_and_empty_input(spark, model):
    docs = documents(spark, ["kalo", "42"])
    empty_model = train_language_model(
        docs.withColumn("lang", lit(None).cast("string"))
    )
    assert {
        row.lang_pred for row in identify_language(docs, empty_model).collect()
    } == {"und"}
    assert [
        row.text for row in filter_by_language_confidence(docs, empty_model).collect()
    ] == ["kalo"]
    assert identify_language(docs.limit(0), model).count() == 0


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    labeled_df = read_table(spark, dataset_dir, "documents")
    rows = (
        document_languages(spark, dataset_dir)
        .join(labeled_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 250 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.99 * len(rows)
