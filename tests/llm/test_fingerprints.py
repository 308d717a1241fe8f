import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from signalyard.llm.fingerprints import (
    fingerprint_to_hex,
    find_common_words,
    likeness,
    match_fingerprints,
    spot_signatures,
)
from signalyard.operators import graphs
from tests.deployment import frame
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_native_plan,
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
)

ANCHORS = ("the", "a", "is")


def plain_spots(text: str, chain: int = 2, distance: int = 1) -> frozenset:
    words, signatures = text.split(), set()
    for i, word in enumerate(words):
        content_words = [token for token in words[i:] if token not in ANCHORS]
        if word in ANCHORS and (
            chain_words := content_words[distance - 1 :: distance][:chain]
        ):
            signatures.add((word, *chain_words))
    return frozenset(signatures or [tuple(words)] * bool(words))


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def random_article(rng: random.Random, num_words: int) -> list[str]:
    return [
        rng.choice(ANCHORS) if rng.random() < 0.35 else word
        for word in random_words(rng, num_words)
    ]


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_similarity_matches_reference_jaccard(spark, chain, distance):
    rng = random.Random(chain)
    texts = [random_article(rng, rng.randint(4, 40)) for _ in range(150)]
    pairs = [
        (" ".join(words), " ".join(apply_random_edits(rng, words, 2)))
        for words in texts
    ]
    pairs += [("", ""), ("", "the"), ("ka lo", "ka lo"), ("ka lo", "lo ka")]
    left, right = (
        spot_signatures(col(name), ANCHORS, chain, distance) for name in "ab"
    )
    df = frame(spark, pairs, "a string, b string").repartition(1)
    df = df.select("*", likeness(left, right), likeness(left, right, 0.7))
    assert_native_plan(df)
    for a, b, exact, pruned in df.collect():
        assert exact == jaccard(
            plain_spots(a, chain, distance), plain_spots(b, chain, distance)
        )
        assert pruned == (exact if exact >= 0.7 else 0)


def test_fingerprint_ignores_page_boilerplate(spark):
    article = "The harbour is closed for the winter months, says a port official today."
    texts = [
        article,
        f"Home | News | Sport\n{article.upper()}\nContact Imprint",
        "The harbour is open.",
    ]
    df = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(fingerprint_to_hex(spot_signatures(col("text"))))
    )
    original, with_boilerplate, different = (row[0] for row in df.collect())
    assert original == with_boilerplate != different


@pytest.mark.parametrize("threshold, rows_per_tile", [(0.5, 512), (0.8, 512), (0.5, 4)])
def test_match_fingerprints_agrees_with_brute_force(
    spark, monkeypatch, threshold, rows_per_tile
):
    monkeypatch.setattr(graphs, "ROWS_PER_TILE", rows_per_tile)
    rng = random.Random(4)
    bases = [random_article(rng, size) for size in (15, 30, 60, 120)]
    texts = [
        apply_random_edits(rng, base, rng.randrange(6))[: rng.randint(12, 150)]
        for base in bases * 40
    ]
    texts = [" ".join(words) for words in texts]
    members, edges = match_fingerprints(
        documents(spark, texts), threshold, anchors=ANCHORS
    )
    fingerprints = [plain_spots(text) for text in texts]
    assert dict(members.collect()) == {
        n: fingerprints.index(fp) for n, fp in enumerate(fingerprints)
    }
    pairs = combinations(sorted({fingerprints.index(fp) for fp in fingerprints}), 2)
    scored_pairs = [(i, j, jaccard(fingerprints[i], fingerprints[j])) for i, j in pairs]
    assert sorted(map(tuple, edges.collect())) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]


def test_derives_anchors_from_each_corpus_language(spark):
    rng = random.Random(6)
    articles = [random_words(rng, 80, "cc") for _ in range(9)]
    texts = [
        " ".join(rng.choice([word, word, "и", "на"]) for word in words)
        for words in articles
    ]
    rows = [(n, text, "cc", "web") for n, text in enumerate(texts)]
    rows += [(n, "a the a", None, "web") for n in range(90)]
    docs = frame(spark, rows, DOCUMENT_SCHEMA)
    anchors = find_common_words(docs, per_language=2)
    assert anchors == ["a", "the", "и", "на"] and find_common_words(docs.limit(0)) == []
    original, extended = (
        spot_signatures(lit(texts[0] + suffix), anchors) for suffix in ("", " дами")
    )
    assert 0.8 < docs.select(likeness(original, extended)).first()[0]
    assert "42" in find_common_words(edge_case_documents(spark))


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    members, edges = match_fingerprints(docs)
    assert edges.count() == 0
    assert sorted(
        (row.doc_id or 0, row.class_id or 0) for row in members.collect()
    ) == [
        *[(0, 0), (0, 1), (1, 1), (2, 1), (3, 1)],
        *[(4, 4), (5, 5), (6, 6), (7, 7), (7, 7)],
    ]
    assert [df.count() for df in match_fingerprints(docs.limit(0))] == [0, 0]
