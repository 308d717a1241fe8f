import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from signalyard.llm.decontamination import (
    MatchConfig,
    align,
    decontaminate,
    find_contamination,
)
from signalyard.llm.queries import benchmark_leaks, read_table
from tests.deployment import frame
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    apply_random_edits,
    edge_case_documents,
    edge_case_rows,
    random_words,
)

ITEM_SCHEMA = "item_id long, text string"
WORDS_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diagonal = scores[i - 1, j - 1] + (2 if item_word == passage_word else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return scores.max()


@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_align_matches_reference_smith_waterman(item, passage):
    score, first, last = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[first : last + 1])
    )


def test_detects_edited_copies_but_not_short_quotes(spark):
    rng = random.Random(1)
    items = [random_words(rng, 40) for _ in range(12)]
    copies = [
        items[0],
        [f"{word.upper()}," for word in items[1]],
        [word if n % 5 else "other" for n, word in enumerate(items[2])],
        items[3][:15] + random_words(rng, 9) + items[3][15:30] + items[3][34:],
        items[4][20:],
        items[5] + random_words(rng, 200) + items[6],
        items[7][:8],
        items[8][::-1],
    ]
    texts = [
        " ".join(random_words(rng, 50) + ["«"] + copy + ["»"] + random_words(rng, 50))
        for copy in copies
    ]
    items_df = frame(
        spark, [(n, " ".join(words)) for n, words in enumerate(items)], ITEM_SCHEMA
    )
    docs = documents(spark, texts)
    rows = collect_by_doc_id(find_contamination(docs, items_df))
    assert [[leak.item_id for leak in rows[n].leaks] for n in range(8)] == [
        [0],
        [1],
        [2],
        [3],
        [4],
        [5, 6],
        [],
        [],
    ]
    for n, text in enumerate(texts[:5]):
        words = (
            text.lower().replace(",", "").replace("« ", "").replace("» ", "").split()
        )
        assert rows[n].leaks[0].score == reference_alignment_score(items[n], words) / 80
    assert texts[0][rows[0].leaks[0].start : rows[0].leaks[0].end] == " ".join(items[0])
    assert (
        collect_by_doc_id(find_contamination(docs, items_df, block_bytes=1_500)) == rows
    )


def make_edited_copies(rng: random.Random, item: list[str]) -> list[list[str]]:
    """Return copies with every trigram broken, plus random edits on both sides of the threshold."""
    return [
        [word if n % 3 < 2 else "other" for n, word in enumerate(item)],
        [word for n, word in enumerate(item) if n % 3 < 2],
        [token for word in item for token in (word, "other")],
        *(
            apply_random_edits(rng, item, len(item) * tenths // 10)
            for tenths in (2, 4, 5, 6, 8)
        ),
    ]


def test_benchmark_leaks_matches_brute_force_alignment(spark, tmp_path):
    rng = random.Random(7)

    def make_words_with_stopwords(count: int) -> list[str]:
        return [
            rng.choice([word, word, "the", "of"]) for word in random_words(rng, count)
        ]

    items = [
        make_words_with_stopwords(count)
        for count in (3, 9, 14, 21, 30, 45, 62, 118, 150)
    ]
    texts = [
        make_words_with_stopwords(rng.randrange(30))
        + copy
        + make_words_with_stopwords(rng.randrange(30))
        for item in items
        for copy in make_edited_copies(rng, item)
    ]
    documents(spark, map(" ".join, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    items_df = frame(spark, enumerate(map(" ".join, items)), ITEM_SCHEMA)
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = {
        (doc_id, item_id): score / (2 * len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := align(np.array(item), np.array(text))[0])
        >= MatchConfig().needed_score(len(item))
    }

    rows = benchmark_leaks(spark, str(tmp_path)).collect()

    assert {
        (r.doc_id, leak.item_id): leak.score for r in rows for leak in r.leaks
    } == expected
    assert 30 < len(expected) < len(texts)


@pytest.mark.parametrize("shortest, found", [(1, [1, 2]), (2, [2]), (3, [])])
def test_minimum_item_length_is_configurable(spark, shortest, found):
    items = frame(
        spark, [(1, "Paris"), (2, "in France"), (3, "Paris France")], ITEM_SCHEMA
    )
    docs = documents(spark, ["Paris is in France."])
    (row,) = find_contamination(
        docs, items, MatchConfig(shortest_item=shortest)
    ).collect()
    assert [leak.item_id for leak in row.leaks] == found


def test_detects_item_copied_into_a_third_of_the_corpus(spark):
    rng = random.Random(2)
    item = random_words(rng, 30)
    copy = [word if n % 6 else "other" for n, word in enumerate(item)]
    texts = [
        " ".join(random_words(rng, 20) + (random_words(rng, 30) if n % 3 else copy))
        for n in range(900)
    ]
    clean_df = decontaminate(
        documents(spark, texts), frame(spark, [(1, " ".join(item))], ITEM_SCHEMA)
    )
    assert sorted(collect_by_doc_id(clean_df)) == [n for n in range(900) if n % 3]


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    suffix = " ".join(edge_case_rows()[4][1].split()[-25:])
    items = frame(
        spark,
        [(1, None), (2, ""), (3, "12 30"), (None, suffix), (None, suffix)],
        ITEM_SCHEMA,
    )
    result = find_contamination(docs, items)
    assert_extra_columns_preserved(result, "leaks")
    assert [(r.doc_id, leak.item_id) for r in result.collect() for leak in r.leaks] == [
        (5, None)
    ]
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns and clean_df.count() == 9
    assert decontaminate(docs, items.limit(0)).count() == 10
    assert decontaminate(docs.limit(0), items).count() == 0


def test_matches_substring_search_on_sample_data(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    items = [row.text for row in read_table(spark, dataset_dir, "benchmark").collect()]
    result = benchmark_leaks(spark, dataset_dir).join(
        read_table(spark, dataset_dir, "documents"), "doc_id"
    )
    flags = [
        (row.contaminated, any(item in row.text for item in items))
        for row in result.collect()
    ]
    assert all(actual == expected for actual, expected in flags) and any(
        actual for actual, _ in flags
    )
