import hashlib
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size

from signalyard.llm.queries import repetition_report
from signalyard.llm.repetitions import find_periodic_runs, iter_periodic_runs
from tests.deployment import collect_multiset
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
)

# Generate nested repetitions, with an arbitrary prefix and suffix at each level.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.text("abc", max_size=5),
    lambda inner: st.builds(
        lambda prefix, unit, repeats, suffix: (prefix + unit * repeats + suffix)[:300],
        inner,
        inner,
        st.integers(1, 7),
        inner,
    ),
)


def reference_runs(words, min_words=6, min_repeats=4) -> list[tuple]:
    """Find periodic runs by brute force over every start position and period."""
    runs = []
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // min_repeats + 1):
            if start and words[start - 1] == words[start - 1 + period]:
                continue
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(min_words, min_repeats * period):
                run_words = words[start:stop]
                if not any(run_words[q:] == run_words[:-q] for q in range(1, period)):
                    runs.append((start, stop - start, period))
    return runs


def reference_report(words: list[str]) -> tuple:
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed_text = " ".join(
        word for n, word in enumerate(words) if n not in dropped_indices
    )
    return (
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


def fibonacci_word(length: int) -> str:
    previous, word = "b", "a"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


@settings(deadline=None, max_examples=600)
@given(
    NESTED_REPEATS_STRATEGY | st.text("ab", max_size=200),
    st.integers(1, 9),
    st.integers(3, 5),
)
def test_periodic_runs_match_brute_force(words, min_words, min_repeats):
    actual_runs = iter_periodic_runs(words, min_words, min_repeats)
    assert sorted(actual_runs) == sorted(reference_runs(words, min_words, min_repeats))


@pytest.mark.parametrize("repeats", [3, 4])
def test_finds_run_with_minimum_repeats_at_any_offset(repeats):
    for period in range(2, 70):
        for start in range(0, 140, 3):
            words = [*range(-start, 0), *list(range(period)) * repeats]
            assert list(iter_periodic_runs(words, 6, repeats)) == [
                (start, period * repeats, period)
            ]
            assert list(iter_periodic_runs(words[:-1], 6, repeats)) == []


@pytest.mark.parametrize(
    "text",
    [
        "a" * 20_000,
        ("a" * 3_999 + "b") * 5,
        ("a" * 2_000 + "b" * 2_000) * 5,
        fibonacci_word(20_000),
        "".join(random.Random(1).choices("01", k=20_000)),
    ],
    ids=["one word", "long blocks", "two kinds of block", "fibonacci", "coin tosses"],
)
def test_low_cardinality_input_needs_few_comparisons(text):
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            ReadCountingList.reads += 1
            return super().__getitem__(index)

    list(iter_periodic_runs(ReadCountingList(text), 6, 4))
    assert ReadCountingList.reads < 60 * len(text)


def test_repetition_report_matches_reference(spark):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("xy", [4, 1], k=rng.randint(0, 90))) for _ in range(60)
    ]
    texts += [
        "a a a a a a b b b b b b",
        "a b " * 6 + "c " * 6,
        "go\tgo\ngo\vgo\fgo\rgo",
    ]
    texts += ["a A " * 3, ("no " * 7 + "way ") * 4, "x\xa0" * 9, None]
    assert collect_multiset(repetition_report(documents(spark, texts))) == Counter(
        (
            n,
            *reference_report(
                [word.decode() for word in (text or "").encode().split()]
            ),
        )
        for n, text in enumerate(texts)
    )


def test_collapses_run_to_first_period(spark):
    docs = documents(spark, ["Buy  it now, now, now, now, now, now,\nplease"])
    (row,) = find_periodic_runs(docs).collect()
    assert (row.runs, row.collapsed) == ([(2, 6, 1)], "Buy it now, please")


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = find_periodic_runs(
        edge_case_documents(spark).withColumn("runs", lit("own"))
    )
    assert_extra_columns_preserved(result_df)
    assert collect_multiset(
        result_df.select("doc_id", size("runs"), "collapsed")
    ) == Counter(
        (doc_id, 0, " ".join((text or "").split()))
        for doc_id, text, *_ in edge_case_rows()
    )
    assert repetition_report(documents(spark, [])).collect() == []
