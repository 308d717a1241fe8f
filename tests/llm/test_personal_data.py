"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm.personal_data import PII_KINDS, find_personal_data, find_seed_spans
from signalyard.llm.queries import personal_data_report, read_table
from tests.deployment import frame
from tests.llm.corpus import documents, edge_case_documents, random_words

TOKEN_ASSIGNMENT_PATTERN = re.compile('token = "([0-9a-f]{40})"')
TEXT_FRAGMENTS = [
    "a",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "1",
    "25",
    "256",
    "1.2.",
    "é",
    "x@y.z",
]
TEXT_FRAGMENTS += ["4111 1111 1111 1111", "+1 555 010 0199", "0000"]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Find PII spans with conventional regexes that do not guard against backtracking."""

    def extract_digits(value):
        return [int(char) for char in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        weighted = (
            digit * (1 + n % 2) for n, digit in enumerate(extract_digits(value)[::-1])
        )
        return sum(number - 9 * (number > 9) for number in weighted) % 10 == 0

    formats = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 12 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 9 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1_500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_seed_spans_match_reference(text):
    assert find_seed_spans(text) == reference_spans(text)


def test_learned_patterns_discover_identifiers_iteratively(spark):
    rng = random.Random(1)

    def make_text(prefix: str, value: str) -> str:
        return " ".join([*random_words(rng, 4), prefix, value, *random_words(rng, 4)])

    local_numbers = [f"020 7946 {n:04d}" for n in range(19)]
    texts = [make_text("call me on", f"+44 20 7946 {n:04d}") for n in range(100, 400)]
    texts += [make_text("call me on", number) for number in local_numbers[:-1]]
    texts += [make_text("ring my desk", number) for number in local_numbers]
    texts += [make_text("order number", f"{n:08d}") for n in range(30)]
    texts += [make_text("order number", "+44 20 7946 0100")] * 50
    docs = documents(spark, texts)
    detections = find_personal_data(docs).filter("NOT is_seed").collect()
    assert {(row.kind, row.value) for row in detections} == {
        ("phone", number) for number in local_numbers
    }
    assert len(detections) == 37 and all(
        texts[r.doc_id][r.start : r.end] == r.value for r in detections
    )
    first_pass_detections = (
        find_personal_data(docs, iterations=1).filter("NOT is_seed").collect()
    )
    assert {row.value for row in first_pass_detections} == set(local_numbers[:-1])


def test_contexts_learned_from_secrets_detect_new_secrets(spark):
    rng = random.Random(2)
    keys = [rng.randbytes(20).hex() for _ in range(40)]
    texts = [f'API_KEY = "{key}"' for key in keys[:12]]
    texts += [f"send the header Bearer {key} along" for key in keys[:14]]
    texts += [f"fixed in commit {key} today" for key in keys[20:]]
    texts += ['api_key = "pin20245"', "the token: ring"]
    detections = find_personal_data(documents(spark, texts)).collect()
    assert sorted(row.doc_id for row in detections) == [*range(26), 46]
    assert {(row.kind, row.is_seed) for row in detections} == {("secret", False)}
    assert {row.value for row in detections if row.confidence < 1} == {
        *keys[12:14],
        "pin20245",
    }


def test_known_entities_seed_custom_pii_kind(spark):
    texts = [f"admitted as patient no P-{n:06d} on Monday" for n in range(12)]
    rows = [
        *((f"P-{n:06d}", "patient") for n in range(10)),
        (None, "patient"),
        ("P-000011", None),
    ]
    known_entities_df = frame(spark, rows * 2, "value string, kind string")
    detections = (
        find_personal_data(documents(spark, texts), known_entities_df)
        .select("doc_id", "kind")
        .collect()
    )
    assert sorted(detections) == [(n, "patient") for n in range(12)]


def test_handles_edge_case_rows(spark):
    edge_case_df = edge_case_documents(spark)
    assert (
        find_personal_data(edge_case_df).count()
        == find_personal_data(edge_case_df.limit(0)).count()
        == 0
    )
    with_email_df = edge_case_df.selectExpr(
        "* EXCEPT (text)", "concat(text, ' é a.b@example.org') AS text"
    )
    rows = find_personal_data(with_email_df).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 2, 3, 4, 5, 6, 7]
    pathological_texts = [
        "9" * 200_000,
        "1." * 100_000,
        "a" * 200_000 + "@",
        "@" * 100_000,
        "+1" + "(" * 200_000,
    ]
    assert {
        row.kind
        for row in find_personal_data(documents(spark, pathological_texts)).collect()
    } == {"ip"}


def test_personal_data_report_on_sample_data(spark, data_dir):
    sample_dir = str(data_dir / "sf0.01")
    report_df = personal_data_report(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    for row in report_df.collect():
        spans = sorted(
            reference_spans(row.text),
            key=lambda span: (span[1], PII_KINDS.index(span[0])),
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        secrets = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in TOKEN_ASSIGNMENT_PATTERN.finditer(row.text)
        ]
        assert {*serialized_spans, *secrets} == set(row.spans.split(",")) - {""}
        assert (row.n_secret, row.n_spans) == (
            len(secrets),
            len(secrets) + len(serialized_spans),
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans) for kind in PII_KINDS
        )
