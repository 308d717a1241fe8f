"""Tests for toxicity scoring. The insults and all other text are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from signalyard.llm import crf
from signalyard.llm.crf import forward_backward
from signalyard.llm.queries import read_table, toxicity_scores
from signalyard.llm.toxicity import (
    ToxicityModel,
    score_toxicity,
    train_on_spans,
    train_toxicity_model,
)
from signalyard.llm.words import letters, tokenize_texts
from tests.deployment import frame
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_by_doc_id,
    documents,
    edge_case_documents,
    random_words,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ("grubnox", "fizzwit", "blargface")


@given(
    st.lists(st.tuples(st.floats(-6, 6), st.booleans()), min_size=1, max_size=8),
    st.floats(-5, 5),
)
def test_marginals_match_brute_force(chain, coupling):
    emission_scores, has_previous = map(np.array, zip(*chain, strict=True))
    has_previous[0] = False
    tags = np.array(list(product((0, 1), repeat=len(chain))))
    positive_pairs = tags * np.roll(tags, 1, axis=1) * has_previous
    weights = np.exp(tags @ emission_scores + coupling * positive_pairs.sum(axis=1))
    marginals, pair_marginals, log_partition = forward_backward(
        emission_scores, has_previous, coupling
    )
    assert marginals == pytest.approx(weights @ tags / weights.sum(), abs=1e-9)
    assert pair_marginals == pytest.approx(
        weights @ positive_pairs / weights.sum(), abs=1e-9
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_gradient_matches_finite_differences(monkeypatch):
    loss_fns = []
    monkeypatch.setattr(
        crf,
        "minimise",
        lambda loss_fn, initial_params: loss_fns.append(loss_fn) or initial_params,
    )
    words = tokenize_texts(["you rat you", "the rat ran off", "rat"], letters)
    tagger = crf.train_tagger(words, np.array([1, 1, 0, 0, 0, 0, 0, 1], bool))
    (loss_fn,), params = loss_fns, np.random.default_rng(1).normal(
        0, 0.3, len(tagger.slots) + 2
    )
    steps = 1e-6 * np.eye(len(params))
    numerical_gradient = [
        (loss_fn(params + step)[0] - loss_fn(params - step)[0]) / 2e-6 for step in steps
    ]
    assert loss_fn(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_scores_match_brute_force(spark):
    bias = -1.0
    coupling = 0.8
    calibration_coefs = np.array([-2.0, 1.5, 0.3])
    tagger = crf.CrfTagger(
        np.empty(0, np.int32), np.empty(0, np.float32), bias, coupling
    )
    docs = documents(spark, ["ka " * count for count in range(1, 9)])
    for n, row in collect_by_doc_id(
        score_toxicity(docs, ToxicityModel(tagger, calibration_coefs))
    ).items():
        tags = np.array(list(product((0, 1), repeat=n + 1)))
        weights = np.exp(
            bias * tags.sum(1) + coupling * (tags[:, 1:] * tags[:, :-1]).sum(1)
        )
        squared_marginal_sum = ((weights @ tags / weights.sum()) ** 2).sum()
        logit = calibration_coefs @ [
            1,
            np.log1p(squared_marginal_sum),
            np.log1p(500 * squared_marginal_sum / (n + 51)),
        ]
        assert row.toxicity == pytest.approx(1 / (1 + np.exp(-logit)))


def test_tagger_learns_context_from_labelled_spans(spark):
    rng, rows = random.Random(1), []
    for n in range(300):
        prefix = " ".join([*random_words(rng, 6), "you" if n % 2 else "the"])
        spans = [{"start": len(prefix) + 1, "end": len(prefix) + 4}] * (n % 2)
        rows.append((" ".join([prefix, "rat", *random_words(rng, 5)]), spans))
    annotated_df = frame(
        spark, rows, "text string, spans array<struct<start: long, end: long>>"
    )
    marginals = train_on_spans(annotated_df).marginals(
        tokenize_texts(["kalo you rat", "the rat"], letters)
    )
    assert (marginals > 0.5).tolist() == [False, False, True, False, False]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(2), []
    for n in range(400):
        words = random_words(rng, 60) + rng.choices(INSULTS, k=3 * (n % 8 == 0))
        texts.append(" ".join(rng.sample(words, len(words))))
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, texts), frame(spark, labels, LABEL_SCHEMA)
    )


def test_model_trained_on_document_labels_locates_toxic_spans(spark, model):
    clean_text = " ".join(random_words(random.Random(3), 50))
    texts = [
        clean_text,
        f"😀 {clean_text} GRUBNOX fizzwit! {clean_text[:30]} blargface",
    ]
    rows = collect_by_doc_id(score_toxicity(documents(spark, texts), model))
    assert rows[0].toxicity < 0.1 < 0.9 < rows[1].toxicity and rows[0].toxic_spans == []
    assert [texts[1][start:end] for start, end in rows[1].toxic_spans] == [
        "GRUBNOX fizzwit",
        "blargface",
    ]


def test_handles_edge_case_rows(spark, model):
    edge_case_df = edge_case_documents(spark)
    scored_df = score_toxicity(edge_case_df, model)
    assert_extra_columns_preserved(scored_df, "toxicity")
    rows = scored_df.collect()
    assert len(rows) == 10 and all(
        0 < row.toxicity < 0.5 and not row.toxic_spans for row in rows
    )
    assert score_toxicity(edge_case_df.limit(0), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(n, 0) for n in range(8)], [(n, n % 2) for n in range(8)]]
)
def test_handles_uninformative_labels(spark, labels):
    edge_case_df = edge_case_documents(spark)
    rows = score_toxicity(
        edge_case_df,
        train_toxicity_model(edge_case_df, frame(spark, labels, LABEL_SCHEMA)),
    ).collect()
    assert all(0 < row.toxicity < 1 and not row.toxic_spans for row in rows)


def test_held_out_precision_and_recall(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    scores_df = toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scores_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows) > 0
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)
