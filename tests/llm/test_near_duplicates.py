import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from signalyard.llm import near_duplicates
from signalyard.llm import near_duplicates
from signalyard.llm.lsh_forest import Forest
from signalyard.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
)
from signalyard.llm.queries import near_duplicate_groups, read_table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
)


def reference_near_duplicates(
    texts: dict[int, str | None], similarity: float
) -> dict[int, tuple]:
    shingles = {}
    for n, text in texts.items():
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        shingles[n] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    components = {n: {n} for n in shingles}
    threshold = Fraction(str(similarity))
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        n: (len(shingles[n]), min(components[n]), n == min(components[n]))
        for n in shingles
    }


def found(df) -> dict[int, tuple]:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


@pytest.mark.parametrize("similarity, leaf_size", [(0.85, 8), (0.8, 2)])
def test_clusters_chains_and_boilerplate_match_brute_force(
    spark, similarity, leaf_size
):
    rng = random.Random(leaf_size)
    base = random_words(rng, 120)
    latent_base = random_words(rng, 150)
    boilerplate = random_words(rng, 60)
    texts = [base] * 30 + [
        apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(150)
    ]
    texts += [
        apply_random_edits(rng, latent_base, rng.randint(2, 4)) for _ in range(150)
    ]
    texts += [boilerplate + random_words(rng, rng.randint(1, 14)) for _ in range(80)]
    for _ in range(40):
        texts.append(
            apply_random_edits(
                rng, texts[-1] if len(texts) % 20 else random_words(rng, 200), 2
            )
        )
    texts = [" ".join(words) for words in texts]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words.",
        "É a",
        "é a",
        "a " * 9,
        "a " * 5,
    ]
    rng.shuffle(texts)
    forest = Forest.reaching(similarity, leaf_size=leaf_size)
    components_df = find_near_duplicate_components(
        documents(spark, texts), similarity, forest=forest
    )
    assert found(components_df) == reference_near_duplicates(
        dict(enumerate(texts)), similarity
    )


def test_similarity_threshold_is_inclusive(spark):
    words = random_words(random.Random(1), 24)
    texts = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    components_df = find_near_duplicate_components(documents(spark, texts), 0.85)
    assert found(components_df) == {
        0: (20, 0, True),
        1: (17, 0, False),
        2: (16, 2, True),
    }


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_are_similar = near_duplicates._are_similar

    def counting_are_similar(words, threshold, left, right):
        comparison_count.add(len(left))
        return original_are_similar(words, threshold, left, right)

    monkeypatch.setattr(near_duplicates, "_are_similar", counting_are_similar)
    rng = random.Random(4)
    base = random_words(rng, 150)
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(0, 6))) for _ in range(3_000)
    ]
    assert (
        find_near_duplicate_components(documents(spark, texts), 0.85)
        .filter("NOT kept")
        .count()
        > 1_000
    )
    assert 0 < comparison_count.value < 4 * len(texts)


def test_handles_edge_case_rows(spark):
    edge_case_df = edge_case_documents(spark)
    rows = find_near_duplicate_components(edge_case_df).collect()
    assert len(rows) == 10 and all(
        row.kept and row.component_id == row.doc_id for row in rows
    )
    assert [row.n_shingles for row in rows if row.doc_id in (1, 2, 3)] == [0, 0, 0]
    deduplicated_df = drop_near_duplicates(
        edge_case_df.union(edge_case_df.filter("doc_id = 5").replace(5, 50, "doc_id"))
    )
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert deduplicated_df.columns == edge_case_df.columns
    assert_extra_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(edge_case_df.limit(0)).count() == 0


def test_near_duplicate_groups_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert found(near_duplicate_groups(spark, sample_dir)) == reference_near_duplicates(
        texts, 0.85
    )


def test_long_templated_texts_avoid_all_pairs_comparison(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    template = random_words(rng, 4_130)
    variants = random_words(rng, 4_130)
    texts = [
        [
            word if n % 15 else rng.choice([word, variants[n]])
            for n, word in enumerate(template)
        ]
        for _ in range(60)
    ]
    # The last text is a truncated copy whose bitmap is half as wide as the original's.
    texts += [apply_random_edits(rng, texts[5], 40), texts[7][:3_900]]
    log_path = tmp_path / "compared"
    original_are_similar = near_duplicates._are_similar

    def logging_are_similar(words, threshold, left, right):
        with log_path.open("a") as file:
            file.write("." * len(left))
        return original_are_similar(words, threshold, left, right)

    monkeypatch.setattr(near_duplicates, "_are_similar", logging_are_similar)
    components_df = find_near_duplicate_components(
        documents(spark, map(" ".join, texts)), 0.85
    )
    duplicates_df = components_df.filter("NOT kept").select("doc_id", "component_id")
    assert dict(duplicates_df.collect()) == {60: 5, 61: 7}
    assert len(log_path.read_text()) < 10 * len(texts)
