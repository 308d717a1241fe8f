import random
import re

from signalyard.llm import licenses
from signalyard.llm.license_notices import NOTICES
from signalyard.llm.licenses import compute_band_count, scan_licenses
from signalyard.llm.queries import document_licenses, read_table
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
)


def shingles(words):
    return list(zip(words, words[1:], words[2:], strict=False))


def reference_max_containment(text: str, template: str) -> float:
    """Return the template's maximum shingle containment over all windows, without MinHash."""
    text_shingles = shingles(text.split())
    template_shingles = shingles(template.split())
    stride = 1 << (len(template_shingles) - 1).bit_length()
    windows = (
        text_shingles[start : start + 2 * stride]
        for start in range(0, len(text_shingles) + 1, stride)
    )
    return max(
        len(set(template_shingles).intersection(window)) / len(set(template_shingles))
        for window in windows
    )


def test_scan_matches_brute_force_containment(spark, monkeypatch):
    monkeypatch.setattr(licenses, "TEMPLATE_CHARS_PER_SCAN", 1_000)
    rng = random.Random(3)
    templates = [
        (f"T{size}", " ".join(random_words(rng, size))) for size in (3, 7, 19, 35, 140)
    ]
    texts = []
    for _ in range(150):
        notice = apply_random_edits(
            rng, rng.choice(templates)[1].split(), rng.choice([0, 1, 2, 4, 12]) // 2
        )
        texts.append(
            " ".join(
                random_words(rng, rng.randrange(300))
                + notice
                + random_words(rng, rng.randrange(9))
            )
        )
    result = scan_licenses(documents(spark, texts), templates)
    assert_native_plan(result)
    expected = {
        (doc_id, name): containment
        for doc_id, text in enumerate(texts)
        for name, template in templates
        if (containment := reference_max_containment(text, template)) >= 0.8
    }
    assert {
        (row.doc_id, row.license): row.containment for row in result.collect()
    } == expected
    assert 60 < len(expected) < 140 and min(expected.values()) < 0.9


def test_distinguishes_similar_license_notices(spark):
    texts = [f"Some words.\n{notice.upper()} More words." for _, notice in NOTICES]
    texts += [
        "The MIT campus licensed a patent under the usual terms.",
        f"{texts[0]} {texts[1]}",
    ]
    rows = scan_licenses(documents(spark, texts)).collect()
    expected = [(n, name) for n, (name, _) in enumerate(NOTICES)]
    expected += [(len(texts) - 1, name) for name, _ in NOTICES[:2]]
    assert sorted((row.doc_id, row.license) for row in rows) == sorted(expected)
    assert [(r.first_word, r.last_word) for r in rows if r.doc_id == 0] == [(2, 4)]


def test_selects_best_license_per_location(spark):
    rng = random.Random(5)
    gpl2, gpl3 = (
        max((notice for name, notice in NOTICES if name == spdx), key=len)
        for spdx in ("GPL-2.0", "GPL-3.0")
    )
    edited_gpl2 = gpl2.replace("redistribute", "share").replace("option", "choice")
    texts = [edited_gpl2, " ".join([edited_gpl2, *random_words(rng, 600), gpl3])]
    result = scan_licenses(documents(spark, texts)).select(
        "doc_id", "license", "first_word"
    )
    assert sorted(result.collect()) == [
        (0, "GPL-2.0", 0),
        (1, "GPL-2.0", 0),
        (1, "GPL-3.0", 642),
    ]


def test_band_count_is_minimal_for_target_false_negative_rate():
    num_bands = compute_band_count(0.8, 2, 1e-4)
    assert (
        (1 - (0.8 / 4.2) ** 2) ** num_bands
        <= 1e-4
        < (1 - (0.8 / 4.2) ** 2) ** (num_bands - 1)
    )


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    docs_with_notice = docs.selectExpr(
        "* EXCEPT (text)", "concat(text, ' All rights reserved') AS text"
    )
    rows = scan_licenses(docs_with_notice).collect()
    assert sorted(row.doc_id or 0 for row in rows) == [0, 2, 3, 4, 5, 6, 7]
    assert max(row.first_word for row in rows) == 120_000
    assert scan_licenses(docs, [("Short", "ka lo")]).count() == 0
    assert scan_licenses(docs, []).count() == scan_licenses(docs.limit(0)).count() == 0


def test_matches_keyword_search_on_sample_data(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    result = document_licenses(spark, dataset_dir).join(
        read_table(spark, dataset_dir, "documents"), "doc_id"
    )
    patterns = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU",
        "MIT": "MIT Lic",
    }
    patterns["LicenseRef-All-Rights-Reserved"] = "rights reserved"
    for row in result.collect():
        assert set(row.licenses) == {
            name for name, pattern in patterns.items() if re.search(pattern, row.text)
        }
