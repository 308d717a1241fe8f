import random
from collections import Counter

import pytest

import corpus_pipeline
from signalyard.sources.scratch import materialize
from tests.deployment import frame
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    edge_case_documents,
    random_words,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus and benchmark, and return their directory.

    The corpus has 300 clean documents, followed by an exact duplicate, a near duplicate,
    a benchmark-contaminated document and two documents without words.
    """
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = " ".join(random_words(rng, 30))
    texts = [
        " ".join(random_words(rng, 80, "bb" if n % 4 else "aa")) for n in range(300)
    ]
    texts += [
        texts[0],
        f"{texts[1]} berg",
        f"{' '.join(random_words(rng, 50))} {benchmark_text}",
        "1 2 3",
        None,
    ]
    rows = [
        (n, text, "bb" if n % 4 else "aa", f"s{n % 3}") for n, text in enumerate(texts)
    ]
    frame(spark, rows, DOCUMENT_SCHEMA).write.parquet(f"{path}/documents.parquet")
    frame(spark, [(0, benchmark_text)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def results(spark, docs, input_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, input_dir)))


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    *stage_dfs, sharded_df = results(spark, docs, folder)
    assert all(df.schema == docs.schema for df in stage_dfs)
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert ids_by_stage[:3] == [list(range(303)), [*range(300), 302], list(range(300))]
    assert Counter(n % 3 for n in ids_by_stage[3]) == pytest.approx(
        {0: 200, 1: 83, 2: 167}, abs=1
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert sorted(row.doc_id for row in sharded_df.collect()) == ids_by_stage[3]
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        sharded_df.collect()
    )


def test_handles_edge_case_rows_and_empty_input(spark, folder):
    edge_case_df = edge_case_documents(spark)
    *stage_dfs, sharded_df = results(spark, edge_case_df, folder)
    assert all(df.columns == edge_case_df.columns for df in stage_dfs)
    assert_extra_columns_preserved(sharded_df, "shard", "slot")
    assert sorted(row.doc_id or 0 for row in stage_dfs[2].collect()) == [0, 5, 6, 7]
    assert [df.count() for df in results(spark, edge_case_df.limit(0), folder)] == [
        0
    ] * 5
