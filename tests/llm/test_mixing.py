import random
from collections import Counter

import numpy as np
import pytest

from signalyard.llm.mixing import compute_capped_targets, mix_documents, plan_mix
from signalyard.llm.queries import source_mix, source_weights
from tests.deployment import collect_multiset, frame
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    edge_case_documents,
)


def count_words_by_group(rows, group_col: str, multiplier_col: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row[group_col]] += row["size"] * row[multiplier_col]
    return totals


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(1), []
    for n in range(3_000):
        source = rng.choices(["web", "books", None], [6, 2, 1])[0]
        lang = rng.choices(["aa", "bb"], [4 if source == "web" else 1, 1])[0]
        rows.append(
            (
                n,
                "w " * int(rng.lognormvariate(3, 1)),
                lang,
                source,
                rng.choice([0.5, 1, 3]),
            )
        )
    return frame(spark, rows, f"{DOCUMENT_SCHEMA}, quality double")


def test_capped_targets_redistribute_excess():
    sizes = np.array([10, 30, 100, 0])
    weights = np.array([3.0, 1, 2, 3])
    assert compute_capped_targets(sizes, weights, 210, 2).tolist() == [20, 60, 130, 0]
    assert compute_capped_targets(sizes, weights, 999, 2).tolist() == [20, 60, 200, 0]


def test_scales_base_rates_to_meet_both_marginal_targets(corpus):
    weights = {"source": {"web": 2, "books": 2, None: 1}, "lang": {"aa": 1, "bb": 1}}
    rows = plan_mix(corpus, weights, total_share=0.8, base_col="quality").collect()
    for group_col in weights:
        targets = {row[group_col]: row[f"{group_col}_target"] for row in rows}
        assert count_words_by_group(rows, group_col, "rate") == pytest.approx(
            targets, rel=1e-5
        )
        assert count_words_by_group(rows, group_col, "copies") == pytest.approx(
            targets, rel=2e-3
        )
    assert max(row.rate for row in rows) == max(row.copies for row in rows) == 2
    uncapped_rows = [row for row in rows if row.rate < 2]
    design_matrix = [
        [r.source == "web", r.source == "books", r.source is None, r.lang == "aa"]
        for r in uncapped_rows
    ]
    log_scale_factors = np.log([row.rate / row.quality for row in uncapped_rows])
    assert np.linalg.lstsq(np.array(design_matrix, float), log_scale_factors)[1] < 1e-6


def test_rounding_is_deterministic_and_unbiased_by_length(corpus):
    weights = {"source": {"web": 1}}
    plan_df = plan_mix(corpus, weights, total_share=0.25)
    web_rows = plan_df.filter("source = 'web'").orderBy("size").collect()
    for half in (web_rows[: len(web_rows) // 2], web_rows[len(web_rows) // 2 :]):
        assert np.mean([row.copies for row in half]) == pytest.approx(
            web_rows[0].rate, abs=0.05
        )
    assert plan_df.filter("source IS DISTINCT FROM 'web' AND copies > 0").isEmpty()
    assert collect_multiset(plan_df) == collect_multiset(
        plan_mix(corpus.repartition(5), weights, total_share=0.25)
    )
    assert collect_multiset(plan_df) != collect_multiset(
        plan_mix(corpus, weights, total_share=0.25, seed=1)
    )


def test_rejects_infeasible_targets(corpus, monkeypatch):
    monkeypatch.setattr("signalyard.llm.mixing._MAX_STEPS", 8)
    with pytest.raises(ValueError, match="can't all be met"):
        plan_mix(
            corpus.filter("source = 'web'"), {"lang": {"aa": 1}, "source": {"books": 1}}
        )


def test_handles_edge_case_rows(spark):
    edge_case_df = edge_case_documents(spark)
    weights = {"source": source_weights}
    plan_df = plan_mix(edge_case_df, weights, total_share=2)
    assert_extra_columns_preserved(plan_df, "size", "rate", "copies")
    rows = plan_df.collect()
    assert len(rows) == 10 and all(row.copies == 2 for row in rows if row.size)
    mixed_df = mix_documents(edge_case_df, weights, total_share=2)
    assert mixed_df.columns == edge_case_df.columns and mixed_df.count() == sum(
        row.copies for row in rows
    )
    assert_extra_columns_preserved(mixed_df)
    assert mix_documents(edge_case_df.limit(0), weights).count() == 0
    assert (
        plan_mix(edge_case_df.filter("doc_id < 4"), weights).filter("size = 0").count()
        == 3
    )


def test_source_mix_matches_reference(spark, tmp_path):
    rng = random.Random(6)
    weights = {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    sources = rng.choices(list(weights), [1, 9, 3, 8, 4], k=400)
    sizes = [rng.randrange(40) for _ in sources]
    rows = [
        (n, " ka\xa0lo\n" * sizes[n] or None, "aa", name)
        for n, name in enumerate(sources)
    ]
    frame(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    source_sizes = Counter()
    for source, size in zip(sources, sizes, strict=True):
        source_sizes[source] += size
    low, high = 0.0, 2.0 * sum(sizes)
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            name: min(scale * weights[name], 2 * source_sizes[name]) for name in weights
        }
        low, high = (
            (scale, high) if sum(targets.values()) < 1.5 * sum(sizes) else (low, scale)
        )

    actual_rows = source_mix(spark, str(tmp_path)).orderBy("doc_id").collect()

    for row, source, size in zip(actual_rows, sources, sizes, strict=True):
        rate = targets[source] / source_sizes[source]
        assert row[1:4] == pytest.approx((size, source_sizes[source], targets[source]))
        assert row.rate == pytest.approx(rate, abs=1e-6) and abs(row.copies - rate) < 1
    assert count_words_by_group(actual_rows, "source", "copies") == pytest.approx(
        targets, abs=40
    )
    assert targets["a"] == 2 * source_sizes["a"]


def test_source_mix_on_sample_data(spark, data_dir):
    rows = source_mix(spark, str(data_dir / "sf0.01")).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert count_words_by_group(rows, "source", "copies") == pytest.approx(
        targets, rel=0.01
    )
    assert all(
        row.taken <= 2 * row.size and row.target <= 2 * row.source_size for row in rows
    )


def test_unselected_text_column_is_pruned_from_join(spark):
    rows = [(n, "ka lo " * n, "ab"[n % 2]) for n in range(20)]
    docs = frame(spark, rows, "doc_id long, text string, source string")
    copies_df = plan_mix(docs, {"source": {"a": 1, "b": 1}}).select("doc_id", "copies")
    plan = copies_df._jdf.queryExecution().optimizedPlan().toString()
    assert "text#" not in next(line for line in plan.splitlines() if "Join" in line)
    assert copies_df.count() == len(rows)
