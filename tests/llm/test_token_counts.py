import random

import pytest
import tokenizers
from pyspark.sql.functions import col

from signalyard.llm.queries import read_table, tokens_by_line
from signalyard.llm.token_counts import (
    ATTRIBUTION_RULES,
    Vocabulary,
    attribute_tokens,
    field_sections,
    line_sections,
)
from tests.deployment import frame
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
)

OUTLINE_SCHEMA = "text string, outline array<struct<skip: long, length: long>>"


@pytest.fixture(scope="module")
def ranks():
    return Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def same_as_json():
    return Vocabulary.load("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def spans_of(same_as_json):
    """Return a function that computes reference token spans.

    It uses the Hugging Face tokenizers library with the same vocabulary.
    """
    tokenizer = tokenizers.Tokenizer.from_buffer(same_as_json.content)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_attribution_matches_brute_force(spark, ranks, spans_of, rule):
    rng = random.Random(1)
    fragments = [
        "the",
        " international",
        "ization",
        " été",
        "😀",
        "漢",
        "\n",
        "  ",
        "<|endoftext|>",
    ]
    rows = [
        (
            "".join(rng.choices(fragments, k=rng.randrange(12))),
            [
                {"skip": rng.randint(-2, 2), "length": rng.randrange(12)}
                for _ in range(rng.randrange(6))
            ],
        )
        for _ in range(200)
    ]
    token_share = {
        "first": lambda a, b, start, end: start <= a < end,
        "last": lambda a, b, start, end: start < b <= end,
        "proportional": lambda a, b, start, end: max(min(b, end) - max(a, start), 0)
        / (b - a),
    }[rule]
    for row in attribute_tokens(
        frame(spark, rows, OUTLINE_SCHEMA), ranks, col("outline"), rule
    ).collect():
        spans, sections = spans_of(row.text), row.section_tokens
        assert row.n_tokens == len(spans) and len(sections) == len(row.outline)
        for start, end, tokens in sections:
            assert tokens == pytest.approx(
                sum(token_share(*span, start, end) for span in spans)
            )
        boundaries = [boundary for section in sections for boundary in section[:2]]
        assert row.crossing_tokens == sum(
            any(a < boundary < b for boundary in boundaries) for a, b in spans
        )


def test_attributes_token_spanning_two_fields(spark, ranks, same_as_json):
    df = frame(spark, [("inter", None, "national")], "a string, b string, c string")
    text, sections = field_sections([col(name) for name in "abc"], separator="")
    df = df.withColumn("text", text)
    expected = {
        "first": [1, 0, 0],
        "last": [0, 0, 1],
        "proportional": [5 / 13, 0, 8 / 13],
    }
    for vocabulary in (ranks, same_as_json):
        for rule, tokens in expected.items():
            row = attribute_tokens(df, vocabulary, sections, rule).first()
            assert [section.tokens for section in row.section_tokens] == pytest.approx(
                tokens
            )


def test_handles_edge_case_rows(spark, ranks, spans_of):
    edge_case_df = edge_case_documents(spark)
    lines = line_sections(col("text"))
    counts_df = attribute_tokens(
        edge_case_df.filter("doc_id IS DISTINCT FROM 6"), ranks, lines
    )
    assert_extra_columns_preserved(counts_df.drop("section_tokens"), "n_tokens")
    for row in counts_df.collect():
        total = sum(section.tokens for section in row.section_tokens)
        assert row.n_tokens == total == len(spans_of(row.text or ""))
    long_runs_df = documents(spark, [" " * 1_200_000 + "x", "ka" * 300_000])
    assert sorted(
        r.n_tokens for r in attribute_tokens(long_runs_df, ranks, lines).collect()
    ) == [300_000, 1_200_000]
    assert attribute_tokens(edge_case_df.limit(0), ranks, lines).count() == 0
    null_outlines_df = frame(
        spark,
        [("a b", None), ("a b", [None, {"skip": None, "length": 9}])],
        OUTLINE_SCHEMA,
    )
    rows = attribute_tokens(null_outlines_df, ranks, col("outline")).collect()
    assert [row.section_tokens for row in rows] == [[], [(0, 0, 0), (0, 9, 2)]]


def test_tokens_by_line_on_sample_data(spark, data_dir, spans_of):
    sample_dir = str(data_dir / "sf0.001")
    report_df = tokens_by_line(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    for row in report_df.collect():
        assert (
            row.n_tokens
            == len(spans_of(row.text))
            == sum(line.tokens for line in row.lines)
        )
        assert [
            row.text[start:end] for start, end, _ in row.lines
        ] == row.text.splitlines(True)
