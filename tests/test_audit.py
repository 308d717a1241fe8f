"""Tests for digest-based table comparison. All data discrepancies are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from signalyard.operators.digests import compute_bucket_digests, compare_digests
from signalyard.plans.audit import Audit
from signalyard.plans.ingest import run_cycle
from signalyard.queries.tables import LiveTables
from signalyard.sources import sessions
from signalyard.sources.scratch import new_scratch_path, scratch_scope
from tests.avro_files import avro_bytes
from tests.deployment import collect_multiset, record_calls, frame, messages_of

ROW_SCHEMA = "key string, a string, b string, tags map<string, int>"
BASE_ROWS = [("k", "x", "y", None)] * 2


@pytest.mark.parametrize(
    ("left", "right"),
    [
        (BASE_ROWS * 2, BASE_ROWS),
        ([("k", None, "x", None)], [("k", "x", None, None)]),
        ([("k", None, "x", None)], [("k", "", "x", None)]),
        ([("k", "ab", "c", None)], [("k", "a", "bc", None)]),
        ([("k", "x", "y", {"n": 1})], [("k", "x", "y", {"n": None})]),
        ([("k", "1", "", None)] * 2, [("k", "2", "", None)] * 2),
        ([(None, None, None, None)], []),
    ],
)
def test_digests_narrow_comparison_to_mismatched_keys(spark, left, right):
    common_rows = [(f"other {n % 40}", str(n), None, {}) for n in range(200)]
    dfs = frame(spark, left + common_rows, ROW_SCHEMA), frame(
        spark, common_rows[::-1] + right, ROW_SCHEMA
    )
    columns = dfs[0].columns
    digests = compute_bucket_digests(dfs[0], columns, "a"), compute_bucket_digests(
        dfs[1], columns
    )
    mismatch = compare_digests(*digests, "key")
    assert (mismatch.left_rows, mismatch.right_rows) == (
        len(left) + 200,
        len(right) + 200,
    )
    assert [mismatch.narrowed(df).count() for df in dfs] == [len(left), len(right)]


@pytest.fixture
def ingested(spark, site) -> dict[str, list[tuple]]:
    rows_by_session = {
        f"s{n}": [*messages_of(f"s{n}", 40), (None, "speed", "1", "1")]
        for n in range(6)
    }
    site.add_sessions(rows_by_session)
    run_cycle(spark, site.settings())
    return rows_by_session


@pytest.mark.parametrize("files_per_scan", [1, 100])
def test_audit_matches_full_comparison_on_injected_discrepancies(
    spark, site, ingested, files_per_scan
):
    rng = random.Random(3)
    ingested["s1"] = rng.sample(ingested["s1"][:-1], 35) + ingested["s1"][-1:]
    ingested["s2"] = [*ingested["s2"], ("s1", "rpm", "2", ""), ("s1", "rpm", "2", None)]
    for key in ("s1", "s2"):
        site.add_file(f"{key}.avro", avro_bytes(ingested[key]))
    site.add_lake_file([*messages_of("s3", 2) * 2, ("stranger", None, None, None)])
    source = Counter(row for rows in ingested.values() for row in rows)
    lake = site.lake_rows()
    audit = Audit(spark, site.settings(files_per_scan=files_per_scan))

    diff_df = audit.data()

    assert collect_multiset(diff_df) == Counter(
        (*row, source[row], lake[row])
        for row in source | lake
        if source[row] != lake[row]
    )
    if files_per_scan > 1:
        rescanned_files = {
            file.rpartition("/")[2] for file in diff_df.inputFiles() if "source" in file
        }
        assert rescanned_files == {"s1.avro", "s2.avro", "s3.avro"}
        totals = (
            source.total(),
            lake.total(),
            (source - lake).total(),
            (lake - source).total(),
        )
        assert ("data", *totals) in collect_multiset(audit.summary())


def test_audit_and_counts_of_consistent_lake_do_not_materialize_messages(
    spark, site, ingested, monkeypatch
):
    settings = site.settings(files_per_scan=1)
    read_calls = record_calls(monkeypatch, sessions, "read_avro")
    with scratch_scope(spark):
        diff_df = Audit(spark, settings).data()
        assert diff_df.inputFiles() == [] and diff_df.collect() == []
        assert sum(len(locations) for _, locations, _ in read_calls) == len(ingested)
        counts_df = LiveTables(spark, settings).message_counts
        assert Counter(row["count"] for row in counts_df.collect()) == {40: 6, 1: 6}
        scratch_files = list(
            Path(new_scratch_path(spark, "any")).parent.rglob("*.parquet")
        )
        assert scratch_files and not any(
            "event_time" in pq.read_schema(file).names for file in scratch_files
        )
