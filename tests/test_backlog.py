"""Tests for state carried across ingestion cycles. All file corruption is synthetic."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from signalyard.operators.catalog import (
    deduplicate_catalog,
    get_pending_and_invalid_rows,
    filter_pending_entries,
    row_rejection_reason,
)
from signalyard.plans import ledger, verdicts
from signalyard.plans.backlog import Backlog
from signalyard.plans.batches import Batch
from signalyard.plans.history import read_ingested_sessions
from signalyard.plans.ingest import Ingestion, drain_backlog, read_report, run_cycle
from signalyard.plans.stores import Stores
from signalyard.sources import avro_container, scans
from tests.avro_files import avro_bytes
from tests.deployment import (
    collect_multiset,
    record_calls,
    frame,
    job_count,
    messages_of,
    make_corrupt_avro,
)


def get_batch_ids_by_session(spark, settings) -> dict[str, str]:
    return dict(ledger.read_recorded_sessions(spark, settings).collect())


def get_sessions_per_cycle(spark, settings, cycles) -> list[list[str]]:
    batch_ids = get_batch_ids_by_session(spark, settings)
    return [
        sorted(key for key in batch_ids if batch_ids[key] == c.batch_id) for c in cycles
    ]


@pytest.fixture
def decoded(monkeypatch) -> list[str]:
    """Record the names of the files that are decoded to check for corruption."""
    file_names = []
    original_unsound_files = verdicts.unsound_files

    def spy_unsound_files(files, root):
        file_names.extend(row.location.rpartition("/")[2] for row in files.collect())
        return original_unsound_files(files, root)

    monkeypatch.setattr(verdicts, "unsound_files", spy_unsound_files)
    return file_names


def test_finds_pending_and_invalid_rows_with_one_shuffle(spark):
    rng = random.Random(1)
    schema = "id string, path string, size string, copy string"
    column_values = (
        [None, *"abcdefgh"],
        [None, "p", "q"],
        [None, "1", " 2e0 ", "-1", "x"],
        [None, ""],
    )
    catalog_df = frame(
        spark, [tuple(map(rng.choice, column_values)) for _ in range(200)], schema
    )
    recorded_df = frame(spark, zip(["a", "a", "b", None, "z"]), "id string")

    result_df = get_pending_and_invalid_rows(catalog_df, recorded_df)

    pending_df = result_df.filter("status = 'pending'").select("row.*")
    assert collect_multiset(pending_df) == collect_multiset(
        filter_pending_entries(deduplicate_catalog(catalog_df), recorded_df)
    )
    invalid_df = catalog_df.withColumn("status", row_rejection_reason()).dropna(
        subset="status"
    )
    assert collect_multiset(
        result_df.filter("status != 'pending'").select("row.*", "status")
    ) == collect_multiset(invalid_df)
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_drain_batches_like_independent_cycles_but_reads_catalog_and_checks_files_once(
    spark, site, monkeypatch
):
    rng = random.Random(2)
    sizes = {
        f"s{n:02d}": rng.choice([0, 0.1, 5, 5, rng.randrange(40)]) for n in range(50)
    }
    sizes["s00"] = 1e30
    site.add_sessions({key: messages_of(key, 1) for key in sizes}, sizes)
    for key in rng.sample(sorted(sizes)[1:], 15):
        site.add_file(f"{key}.avro", b"plain text")
        del sizes[key]
    expected, pending = [], sorted(sizes, key=lambda key: (-sizes[key], key))
    while pending:
        count = next(
            (n for n in range(len(pending)) if sum(map(sizes.get, pending[:n])) >= 70),
            99,
        )
        expected, pending = [*expected, sorted(pending[:count])], pending[count:]
    log_path = site.root / "opened"
    original_check_file = avro_container.check_file

    def spy_check_file(store, path, count_records):
        with log_path.open("a") as file:
            file.write(f"{path}\n")
        return original_check_file(store, path, count_records)

    monkeypatch.setattr(avro_container, "check_file", spy_check_file)
    catalog_calls = record_calls(monkeypatch, Stores, "catalog")
    settings = site.settings(budget=70)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    jobs_before = job_count(spark)
    scratch_before = set(checkpoint_dir.glob("*"))

    cycles = drain_backlog(spark, settings)

    assert (
        job_count(spark) - jobs_before <= 8 + 9 * len(cycles)
        and set(checkpoint_dir.glob("*")) == scratch_before
    )
    assert (
        get_sessions_per_cycle(spark, settings, cycles) == expected and len(cycles) > 2
    )
    assert len(catalog_calls) == 1 and Counter(
        Counter(log_path.read_text().split()).values()
    ) == {1: 50}


def test_large_catalog_is_ranked_by_range(spark, site):
    sizes = {f"s{n:02d}": n % 7 for n in range(40)}
    site.add_sessions(dict.fromkeys(sizes, ()), sizes)
    site.add_catalog([(None, "x", "9")] * 30)
    stores = Stores(spark, site.settings(budget=41))
    backlog = Backlog(
        stores.catalog(), stores.ledger(), stores.settings, row_estimate=5_000_000
    )

    plan = backlog.plan()

    admitted_ids = sorted(row.id for row in backlog.admit(plan).frame.collect())
    assert admitted_ids == sorted(sorted(sizes, key=lambda key: -sizes[key])[:8])
    assert plan.metrics["no_id"] == 30 and plan.metrics["ready"] < 15


def test_idle_cycles_skip_parsing_but_detect_late_files_and_new_catalog_files(
    spark, site, monkeypatch
):
    expected = site.add_sessions({"a": messages_of("a")})
    site.add_catalog([("late", "late.avro", "3"), (None, "x", "1")])
    with Ingestion(spark, site.settings()) as ingestion:
        first_cycle = ingestion.run_cycle()
        catalog_calls, ledger_calls = (
            record_calls(monkeypatch, Stores, name) for name in ("catalog", "ledger")
        )
        idle_cycle = ingestion.run_cycle()
        assert (idle_cycle.batch_id, idle_cycle.report_path) == (
            None,
            first_cycle.report_path,
        )
        assert catalog_calls == ledger_calls == []

        site.add_file("late.avro", avro_bytes(messages_of("late")))
        assert ingestion.run_cycle().session_count == 1 and catalog_calls == []
        jobs_before = job_count(spark)
        assert (
            ingestion.run_cycle().skipped == {"no_id": 1}
            and job_count(spark) == jobs_before
        )

        expected += Counter(messages_of("late"))
        expected += site.add_sessions({"b": messages_of("b"), "a": []})
        incremental_cycle = ingestion.run_cycle()
        assert (incremental_cycle.session_count, incremental_cycle.skipped) == (
            1,
            {"no_id": 1},
        )
        assert [len(files) for _, files in catalog_calls] == [1]
    assert (site.lake_rows(), site.ledger_ids()) == (expected, ["a", "b", "late"])


@pytest.mark.parametrize("listed_without_tasks", [0, 128])
def test_detects_external_ledger_and_catalog_edits(
    spark, site, monkeypatch, listed_without_tasks
):
    monkeypatch.setattr(scans, "FILES_LISTED_WITHOUT_TASKS", listed_without_tasks)
    site.add_sessions({key: [] for key in "abc"}, dict.fromkeys("abc", 1))
    with Ingestion(spark, site.settings(budget=1)) as ingestion:
        ingestion.run_cycle()
        (site.ledger / "by-hand.csv").write_text("id,path,size\nb,b.avro,1\n")
        assert ingestion.run_cycle().waiting == 0
        (catalog_file,) = site.catalog.iterdir()
        catalog_file.write_bytes(
            catalog_file.read_bytes().replace(b"c,c.avro", b"d,c.avro")
        )
        ingestion.run_cycle()
    assert site.ledger_ids() == ["a", "b", "c", "d"]


@pytest.mark.parametrize("verify_blocks", [False, True])
def test_corrupt_file_is_decoded_once_and_reported_every_cycle(
    spark, site, decoded, verify_blocks
):
    site.add_sessions(
        {key: messages_of(key) for key in ("a", "b", "c")}, {"a": 3, "b": 3, "c": 0}
    )
    site.add_file("a.avro", make_corrupt_avro(messages_of("a", 12)))
    settings = site.settings(budget=3, verify_blocks=verify_blocks)

    cycles = [run_cycle(spark, settings) for _ in range(3)]

    assert get_sessions_per_cycle(spark, settings, cycles) == [["b"], ["c"], []]
    assert sorted(decoded) == ["a.avro", "b.avro", "c.avro"]
    for cycle in cycles:
        assert read_report(spark, cycle).collect() == [
            ("a", "a.avro", "3", "damaged", "a.avro")
        ]


def test_file_verification_stops_after_corruption_window_expires(
    spark, site, monkeypatch, decoded
):
    site.add_sessions({"a": []})
    site.add_file("a.avro", make_corrupt_avro(messages_of("a", 12)))
    assert run_cycle(spark, site.settings()).batch_id is None
    monkeypatch.setattr(verdicts, "DISTRUST", timedelta(seconds=-5))
    site.add_sessions({"b": messages_of("b")})
    cycle = run_cycle(spark, site.settings())
    assert (cycle.session_count, cycle.skipped, decoded) == (
        1,
        {"damaged": 1},
        ["a.avro"],
    )
    assert not any((site.root / "out/staging/batches").iterdir())


def test_successful_scans_are_not_restaged(spark, site, monkeypatch, decoded):
    keys = [f"s{n}" for n in range(7)]
    site.add_sessions({key: messages_of(key, 12) for key in keys})
    staged_scans = []
    corrupt_files = []
    original_stage_messages = Batch.stage_messages

    def stage_with_corrupt_second_scan(batch, scan):
        file_names = [file.rpartition("/")[2] for file in scan.inputFiles()]
        if staged_scans and not corrupt_files:
            corrupt_files.append(file_names[0])
            site.add_file(file_names[0], make_corrupt_avro(messages_of("x", 12)))
        original_stage_messages(batch, scan)
        staged_scans.append(file_names)

    monkeypatch.setattr(Batch, "stage_messages", stage_with_corrupt_second_scan)

    cycle = run_cycle(spark, site.settings(budget=72, files_per_scan=2))

    valid_keys = [key for key in keys if f"{key}.avro" not in corrupt_files]
    assert sorted(name for file_names in staged_scans for name in file_names) == [
        f"{key}.avro" for key in valid_keys
    ]
    assert not set(staged_scans[0]).intersection(decoded)
    assert (cycle.message_count, cycle.skipped, site.ledger_ids()) == (
        72,
        {"damaged": 1},
        valid_keys,
    )
    assert site.lake_rows() == Counter(
        row for key in valid_keys for row in messages_of(key, 12)
    )


def test_batch_ids_survive_ledger_compaction_and_index_can_be_rebuilt(spark, site):
    site.add_sessions({f"s{n:02d}": messages_of("a", 1) for n in range(30)})
    settings = site.settings(budget=10, max_ledger_files=1, source_id_col="session")

    cycles = drain_backlog(spark, settings)

    history_df = read_ingested_sessions(spark, settings, cycles)
    assert sorted(history_df.collect()) == [
        (f"s{n:02d}", n // 10 + 1, 1) for n in range(30)
    ]
    recorded_df, expected = ledger.read_recorded_sessions(
        spark, settings
    ), get_batch_ids_by_session(spark, settings)
    assert all(file.endswith(".parquet") for file in recorded_df.inputFiles())
    assert recorded_df.selectExpr("spark_partition_id()").distinct().count() > 1

    (compacted_file,) = site.ledger.glob("*.csv")
    compacted_file.with_name(f".{compacted_file.name}.crc").unlink()
    compacted_file.write_text(
        compacted_file.read_text().replace("s07,s07.avro,1\n", "other,x,1\n")
    )
    expected = {key: expected[key] for key in expected.keys() - {"s07"}} | {
        "other": None
    }
    assert get_batch_ids_by_session(spark, settings).keys() == expected.keys()
    assert [ledger.index_ledger(spark, settings) for _ in range(2)] == [1, 0]
    assert get_batch_ids_by_session(spark, settings) == expected


def test_first_cycle_indexes_large_external_ledger(spark, site, monkeypatch):
    monkeypatch.setattr(ledger, "INDEXED_BYTES", 20)
    site.add_sessions({"a": []})
    site.ledger.mkdir(parents=True)
    (site.ledger / "old.csv").write_text('id,path,size\na,"two\nlines",1\n')
    assert run_cycle(spark, site.settings()).batch_id is None
    recorded_df = ledger.read_recorded_sessions(spark, site.settings())
    assert (
        recorded_df.collect() == [("a", None)]
        and "/_ids/" in recorded_df.inputFiles()[0]
    )
