"""Check fingerprint classes against a brute-force all-pairs reference on synthetic text."""

import random
from collections import Counter
from itertools import combinations

import pytest

from signalyard.llm import fingerprint_classes
from signalyard.llm.fingerprint_classes import classify_documents
from signalyard.operators import graphs
from signalyard.sources import scratch
from tests.deployment import collect_multiset, record_calls
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    apply_random_edits,
    edge_case_documents,
)
from tests.llm.test_fingerprints import ANCHORS, random_article, jaccard, plain_spots


def reference_classes(sets: list[frozenset], threshold: float) -> list[tuple[int, int]]:
    """Return the lowest index and the size of each set's class (its connected component)."""
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if labels[i] != labels[j] and jaccard(sets[i], sets[j]) >= threshold:
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    sizes = Counter(labels)
    return [(label, sizes[label]) for label in labels]


def compute_classes(spark, texts: list[str], threshold: float) -> list[tuple[int, int]]:
    result = classify_documents(documents(spark, texts), threshold, anchors=ANCHORS)
    assert_native_plan(result)
    return [
        row[1:]
        for row in sorted(result.select("doc_id", "class_id", "class_size").collect())
    ]


@pytest.mark.parametrize(
    "threshold, leaders, rows_per_tile", [(0.8, 4, 512), (0.6, 0, 3)]
)
def test_classes_match_brute_force(
    spark, monkeypatch, threshold, leaders, rows_per_tile
):
    monkeypatch.setattr(fingerprint_classes, "LEADERS_TRIED", leaders)
    monkeypatch.setattr(graphs, "ROWS_PER_TILE", rows_per_tile)
    rng = random.Random(4)
    materialize_calls = record_calls(monkeypatch, scratch, "_stored_at")
    bases = [random_article(rng, size) for size in (15, 30, 60, 120)]
    articles = [
        apply_random_edits(rng, base, rng.randrange(6))[: rng.randint(12, 150)]
        for base in bases * 60
    ]
    texts = [" ".join(words) for words in articles]

    actual = compute_classes(spark, texts, threshold)

    assert actual == reference_classes(list(map(plain_spots, texts)), threshold)
    sizes = sorted(size for _, size in set(actual))
    assert sizes[0] == 1 and sizes[-len(bases)] > 10
    plans = "".join(
        df._jdf.queryExecution().analyzed().toString() for df, _ in materialize_calls
    )
    assert plans and not any(
        keyword in plans for keyword in ("Python", "Pandas", "Arrow")
    )


def test_large_near_duplicate_class_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(5)
    pair_counts = []
    original_links = fingerprint_classes._links

    def spy_links(pairs, *args):
        materialized = scratch.materialize_with_metrics(pairs)
        pair_counts.append(materialized.row_count)
        return original_links(materialized.frame, *args)

    monkeypatch.setattr(fingerprint_classes, "_links", spy_links)
    base = random_article(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(1, 10)))
        for _ in range(1_500)
    ]

    actual = compute_classes(spark, texts, 0.8)

    assert actual == reference_classes(list(map(plain_spots, texts)), 0.8)
    assert max(size for _, size in actual) > 1_000 and sum(pair_counts) < 6 * len(texts)


def test_documents_with_many_unique_signatures_are_not_indexed(spark, monkeypatch):
    rng = random.Random(6)
    indexed_counts = []
    original_rarest = fingerprint_classes._rarest_signatures

    def spy_rarest_signatures(sets, threshold):
        indexed_counts.append(sets.count())
        return original_rarest(sets, threshold)

    monkeypatch.setattr(
        fingerprint_classes, "_rarest_signatures", spy_rarest_signatures
    )
    footer = random_article(rng, 60)
    base = random_article(rng, 150)
    articles = [random_article(rng, 150) for _ in range(100)] + [
        apply_random_edits(rng, base, 4) for _ in range(9)
    ]
    texts = [" ".join([*words, *footer]) for words in articles]
    sets = list(map(plain_spots, texts))

    assert compute_classes(spark, texts, 0.8) == reference_classes(sets, 0.8)
    doc_freq = Counter(signature for signatures in sets for signature in signatures)
    candidates = [
        sigs
        for sigs in set(sets)
        if 5 * sum(doc_freq[s] > 1 for s in sigs) >= 4 * len(sigs)
    ]
    assert indexed_counts == [len(candidates)] and 5 <= len(candidates) < 50


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark).selectExpr(
        "*", "1 AS _digest", "2 AS _class", "3 AS class_id"
    )
    result = classify_documents(docs)
    assert result.columns == [*docs.columns, "class_size"]
    assert collect_multiset(
        result.select("doc_id", "class_id", "class_size")
    ) == Counter(
        [(None, None, 1), (None, 1, 4), (1, 1, 4), (2, 1, 4), (3, 1, 4)]
        + [(4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 2), (7, 7, 2)]
    )
    assert classify_documents(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        classify_documents(docs, 0)
