from collections import Counter
from contextlib import suppress

import pyarrow.parquet as pq
import pytest

from signalyard.plans import batches
from signalyard.plans.audit import Audit
from signalyard.plans.ingest import drain_backlog, read_report, run_cycle
from signalyard.plans.ledger import compact_ledger, read_ledger_with_batch_id
from signalyard.plans.recovery import recover_interrupted
from signalyard.plans.stores import Stores
from signalyard.settings import ExportSettings
from signalyard.sources import avro_container, moving
from signalyard.sources.lake import read_lake, read_signals
from signalyard.sources.storage import Storage
from signalyard.streaming.export import start_export
from signalyard.streaming.jobs import AVAILABLE_NOW
from tests.avro_files import MESSAGE_FIELDS, avro_bytes, record
from tests.deployment import (
    Stopped,
    collect_multiset,
    read_csv_rows,
    messages_of,
    crash_after_step,
)


def assert_audits_pass(spark, settings):
    assert collect_multiset(
        Audit(spark, settings).summary().select("missing_rows", "extra_rows")
    ) == {(0, 0): 3}


def test_drains_backlog_in_budgeted_batches(spark, site):
    sizes = {"s1": 60, "s2": 50, "s3": 40, "s4": 30, "s5": 20, "s6": 10}
    expected = site.add_sessions({key: messages_of(key) for key in sizes}, sizes)
    site.add_file("junk.avro", b"plain text")
    site.add_catalog(
        [("gone", "gone.avro", 90), ("junk", "junk.avro", 80), ("s2", "s2.avro", 50)]
    )
    settings = site.settings(budget=100)

    cycles = drain_backlog(spark, settings)

    ledger_rows = read_ledger_with_batch_id(spark, settings).collect()
    ids = [
        sorted(row.id for row in ledger_rows if row.batch_id == cycle.batch_id)
        for cycle in cycles
    ]
    assert ids == [["s1", "s2"], ["s3", "s4", "s5", "s6"]]
    assert [(c.session_count, c.message_count, c.waiting) for c in cycles] == [
        (2, 6, 4),
        (4, 12, 0),
    ]
    assert site.lake_rows() == expected
    assert len(site.lake_files()) == 4 and len(list(site.ledger.glob("*.csv"))) == 2
    assert (
        pq.ParquetFile(site.lake_files()[0]).metadata.row_group(0).column(0).compression
        == "SNAPPY"
    )
    assert (
        read_lake(spark, settings.lake_path, batch_id=cycles[0].batch_id).count() == 6
    )

    outputs_before = site.outputs()
    assert run_cycle(spark, settings).batch_id is None
    assert site.outputs() == outputs_before


def test_writes_nothing_without_budget_or_sessions(spark, site):
    assert run_cycle(spark, site.settings()).batch_id is None
    site.add_sessions({"a": messages_of("a")})
    assert run_cycle(spark, site.settings(budget=0)).waiting == 1
    assert site.outputs() == {}


def test_missing_catalog_raises(spark, site):
    site.catalog.rmdir()
    with pytest.raises(FileNotFoundError):
        run_cycle(spark, site.settings())


def test_reports_skipped_rows_and_ingests_late_files_in_next_cycle(spark, site):
    late_messages = messages_of("late", 9, ["new"])
    # Simulate a truncated upload.
    site.add_file("late.avro", avro_bytes(late_messages)[:-5])
    site.add_file("bare.avro", avro_bytes([]))
    invalid_rows = [
        (None, "x", "1"),
        ("p", None, "1"),
        ("n", "x", "-1"),
        ("t", "x", "many"),
        ("gone", "gone", "1"),
    ]
    site.add_catalog(
        [*invalid_rows, ("late", "late.avro", "9"), ("bare", "bare.avro", "0")]
    )

    cycle = run_cycle(spark, site.settings())

    reasons = ["no_id", "no_path", "bad_size", "bad_size", "file_missing", "damaged"]
    expected_skips = zip(
        [*invalid_rows, ("late", "late.avro", "9")], reasons, strict=True
    )
    assert collect_multiset(read_report(spark, cycle)) == Counter(
        (*row, reason, row[1] if reason == "damaged" else None)
        for row, reason in expected_skips
    )
    assert cycle.skipped == Counter(reasons)
    assert (site.ledger_ids(), site.lake_files()) == (["bare"], [])

    site.add_file("late.avro", avro_bytes(late_messages))
    run_cycle(spark, site.settings())
    assert (site.ledger_ids(), site.lake_rows(), site.map_names()) == (
        ["bare", "late"],
        Counter(late_messages),
        ["new"],
    )


def test_quarantines_corrupt_file_until_it_changes(spark, site):
    expected = site.add_sessions(
        {"good": messages_of("good"), "bad": messages_of("bad", 12)}
    )
    content = avro_bytes(messages_of("bad", 12), codec="deflate")
    # Simulate corruption that leaves both ends of the file intact.
    site.add_file("bad.avro", content[:-40] + bytes(20) + content[-20:])

    assert run_cycle(spark, site.settings()).skipped == {"damaged": 1}
    assert site.lake_rows() == Counter(messages_of("good"))

    site.add_file("bad.avro", content)
    assert run_cycle(spark, site.settings()).skipped == {}
    assert site.lake_rows() == expected


def test_ingests_edge_case_signal_names_duplicates_and_shared_files(spark, site):
    names = [None, "", " a ", 'b,"c"\nd', "sig_82409", "sig_108486", "～", "\U0001f527"]
    rows = messages_of("a", 8, names) * 2
    site.add_sessions({"a": rows})
    site.add_catalog([("twin", "a.avro", "16"), ("twin", "z.avro", "16")])
    settings = site.settings(files_per_scan=1)

    run_cycle(spark, settings)

    assert site.lake_rows() == Counter(rows * 2)
    assert (
        site.map_names() == sorted(names[1:]) and len(list(site.map.glob("*.csv"))) == 1
    )
    assert {
        "hash_signal_name=370748430",
        "hash_signal_name=__HIVE_DEFAULT_PARTITION__",
    } < {path.parent.name for path in site.lake_files()}
    signals_df = read_signals(spark, settings.lake_path, ["sig_82409", "", "absent"])
    assert collect_multiset(signals_df.select("signal_name", "hash_signal_name")) == {
        ("sig_82409", 370748430): 4,
        ("", 377927480): 4,
    }
    assert {path.split("/")[-2] for path in signals_df.inputFiles()} == {
        "hash_signal_name=370748430",
        "hash_signal_name=377927480",
    }
    assert read_signals(spark, settings.lake_path, []).count() == 0
    assert_audits_pass(spark, settings)


def test_merges_schemas_by_field_name_and_preserves_types(spark, site):
    complex_fields = {
        "kind": "string",
        "origin": record("Origin", {"bus": "string"}),
        "tags": {"type": "map", "values": "int"},
        "payload": "bytes",
    }
    site.add_file("1", avro_bytes([("x", ("can",), {"k": 1}, b"\x00")], complex_fields))
    site.add_file(
        "2",
        avro_bytes(
            [((7, "lin"), "y")],
            {
                "origin": record("Origin", {"frame": "int", "bus": "string"}),
                "kind": "string",
            },
        ),
    )
    site.add_catalog(
        [("1", "j1", "5", "a"), ("2", "j2", "4", "b")],
        header=("path", "journey no.", "weight", "note"),
    )
    settings = site.settings(
        id_col="journey no.",
        size_col="weight",
        signal_col="kind",
        source_id_col="journey",
    )

    run_cycle(spark, settings)

    lake_df = read_lake(spark, settings.lake_path, "kind", None).orderBy("kind")
    rows = lake_df.select("journey", "kind", "origin.*", "tags", "payload").collect()
    assert list(map(tuple, rows)) == [
        ("j1", "x", "can", None, {"k": 1}, b"\x00"),
        ("j2", "y", "lin", 7, None, None),
    ]
    assert Stores(spark, settings).signal_map().rows().columns == ["hash_kind", "kind"]
    assert sorted(read_csv_rows(site.ledger)) == [
        ["1", "j1", "5", "a"],
        ["2", "j2", "4", "b"],
    ]


def test_preserves_ledger_column_order_and_signal_map_entries(spark, site):
    site.ledger.mkdir(parents=True)
    (site.ledger / "old.csv").write_text("size,id,path\n3,old,old.avro\n")
    site.map.mkdir()
    (site.map / "old.csv").write_text(
        "hash_signal_name,signal_name\n1,speed\n2,retired\nbroken,row\n"
    )
    site.add_sessions({"old": messages_of("old"), "new": messages_of("new")})

    drain_backlog(spark, site.settings())

    assert sorted(read_csv_rows(site.ledger)) == [
        ["3", "new", "new.avro"],
        ["3", "old", "old.avro"],
    ]
    assert site.map_names() == ["retired", "rpm", "speed", "speed"]
    assert not (site.lake / "hash_signal_name=1").exists()
    (history_dir,) = (site.root / "out/staging/signal-maps").iterdir()
    assert (
        read_csv_rows(history_dir / "dropped") == [["broken", "row"]]
        and len(read_csv_rows(history_dir / "previous")) == 3
    )


def test_ledger_schema_evolves_with_new_catalog_column(spark, site):
    site.ledger.mkdir(parents=True)
    (site.ledger / "part-0.csv").write_text("id,path,size\nold,old.avro,3\n")
    site.add_file("new.avro", avro_bytes([]))
    site.add_catalog(
        [("V1", "new", "new.avro", "0")], header=("vehicle", "id", "path", "size")
    )

    drain_backlog(spark, site.settings())

    assert collect_multiset(Stores(spark, site.settings()).ledger()) == Counter(
        [("old", "old.avro", "3", None), ("new", "new.avro", "0", "V1")]
    )


@pytest.mark.parametrize(
    "step",
    [batches.STAGED, batches.LAKE_WRITTEN, batches.MAP_WRITTEN, batches.LEDGER_WRITTEN],
)
def test_crash_after_any_step_causes_no_data_loss_or_duplicates(spark, site, step):
    expected = site.add_sessions(
        {"a": [(None, "speed", "1", "1")] * 2 + messages_of("a")}
    )
    with pytest.raises(Stopped):
        run_cycle(spark, site.settings(), crash_after_step(step))
    published_mtimes = {path: path.stat().st_mtime_ns for path in site.lake_files()}

    cycle = run_cycle(spark, site.settings())

    assert (len(cycle.finished_batches), cycle.batch_id) == (1, None)
    assert (site.lake_rows(), site.ledger_ids(), site.map_names()) == (
        expected,
        ["a"],
        ["rpm", "speed"],
    )
    assert published_mtimes.items() <= site.outputs().items()


@pytest.mark.parametrize("failing_part", ["hash_signal_name=-292408090", "/previous/"])
def test_recovers_from_mid_step_failure(spark, site, monkeypatch, failing_part):
    site.map.mkdir(parents=True)
    (site.map / "old.csv").write_text("hash_signal_name,signal_name\n2,retired\n")
    expected = site.add_sessions({"a": messages_of("a", 4, ["vehicle_speed", "rpm"])})
    original_move = Storage.move

    def failing_move(storage, source, target):
        if failing_part in target:
            raise OSError("the store is unreachable")
        original_move(storage, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="unreachable"):
        patch.setattr(Storage, "move", failing_move)
        run_cycle(spark, site.settings())
    assert "retired" in site.map_names() and site.ledger_ids() == []

    run_cycle(spark, site.settings())
    assert (site.lake_rows(), site.ledger_ids()) == (expected, ["a"])
    assert site.map_names() == ["retired", "rpm", "vehicle_speed"]


def test_audits_detect_injected_discrepancies(spark, site):
    site.add_sessions({"a": messages_of("a", 2)})
    settings = site.settings()
    run_cycle(spark, settings)
    speed, rpm = messages_of("a", 2)
    site.add_file(
        "a.avro", avro_bytes([speed, (*rpm[:3], "changed"), (None, None, None, None)])
    )
    site.add_lake_file([speed], folder=5)
    site.add_catalog([("b", "b.avro", "1")])
    audit = Audit(spark, settings)

    assert set(collect_multiset(audit.data())) == {
        (*speed, 1, 2),
        (*rpm, 0, 1),
        (*rpm[:3], "changed", 1, 0),
        (None, None, None, None, 1, 0),
    }
    assert set(collect_multiset(audit.signal_map())) == {("speed", "5", 0, 1)}
    assert set(collect_multiset(audit.ledger())) == {("b", "b.avro", "1", 1, 0)}
    assert set(collect_multiset(audit.summary())) == {
        ("data", 3, 3, 2, 2),
        ("map", 3, 2, 1, 0),
        ("ledger", 2, 1, 1, 0),
    }


def test_audits_pass_before_first_ingest(spark, site):
    assert_audits_pass(spark, site.settings())


def test_recovers_sessions_partially_written_by_another_writer(spark, site):
    session_rows = [
        *messages_of("half", 4),
        *messages_of("half", 1),
        (None, "speed", "1", "1"),
    ]
    site.add_sessions(
        {
            "half": session_rows,
            "whole": messages_of("whole", 1, ["odometer"]),
            "new": messages_of("new"),
        }
    )
    site.add_lake_file([*session_rows[:2], *messages_of("whole", 1, ["odometer"])])
    settings = site.settings()

    batch_id = recover_interrupted(spark, settings)

    assert collect_multiset(
        read_lake(spark, settings.lake_path, batch_id=batch_id).drop("hash_signal_name")
    ) == Counter(session_rows[2:])
    assert (site.ledger_ids(), site.map_names()) == (
        ["half", "whole"],
        ["odometer", "rpm", "speed"],
    )
    assert recover_interrupted(spark, settings) is None


@pytest.mark.parametrize("options", [{}, {"files_per_scan": 1}, {"budget": 1}])
def test_lake_can_be_audited_and_exported_after_type_conflicts(spark, site, options):
    files = {
        "a": ({"value": "double", "quality": "int"}, ("a", "speed", "1", 7.0, 1)),
        "b": (
            {"event_time": "long", "quality": "string"},
            ("b", "speed", 2, "G3", "good"),
        ),
        "c": (
            {"value": "boolean", "quality": "long"},
            ("c", "speed", "3", True, 2**40),
        ),
        "d": ({"value": record("V", {"x": "int"})}, ("d", "speed", "4", (1,))),
    }
    for key, (field_types, row) in files.items():
        site.add_file(key, avro_bytes([row], MESSAGE_FIELDS | field_types))
    site.add_catalog([(key, key, "1") for key in files])
    settings = site.settings(**options)

    assert drain_backlog(spark, settings) and run_cycle(spark, settings).skipped == {
        "unfit_type": 1
    }

    assert site.lake_rows() == Counter(
        [
            ("a", "speed", "1", "7.0"),
            ("b", "speed", "2", "G3"),
            ("c", "speed", "3", "true"),
        ]
    )
    rows = [
        row.asDict()
        for row in read_lake(spark, settings.lake_path, columns=None).collect()
    ]
    qualities = {str(row["quality"] or row["quality__text"]) for row in rows}
    assert qualities == {"1", "good", str(2**40)}
    assert Audit(spark, settings).data().isEmpty()
    export_settings = ExportSettings(
        settings.lake_path, f"{site.root}/sent", f"{site.root}/warehouse"
    )
    start_export(spark, export_settings, AVAILABLE_NOW).wait()
    assert collect_multiset(
        spark.read.parquet(export_settings.target).select("value")
    ) == Counter(zip(["7.0", "G3", "true"]))


def test_preserves_column_types_of_preexisting_lake(spark, site):
    site.add_lake_file(messages_of("old", 1), quality=2.5)
    site.add_file(
        "a",
        avro_bytes([(*messages_of("a")[0], 3)], MESSAGE_FIELDS | {"quality": "int"}),
    )
    site.add_catalog([("a", "a", "1")])
    run_cycle(spark, site.settings())
    assert collect_multiset(
        read_lake(spark, str(site.lake), columns=None).select("quality")
    ) == {(2.5,): 1, (3.0,): 1}


def test_cycle_opens_few_files_beyond_its_batch(spark, site, monkeypatch):
    site.add_sessions({f"s{n:03d}": messages_of("a", 1) for n in range(120)})
    site.add_catalog([(f"gone{n}", "gone", "9") for n in range(12)])
    log_path = site.root / "opened"
    original_check_file = avro_container.check_file

    def spy_check_file(store, path, count_records):
        with log_path.open("a") as file:
            file.write(f"{path}\n")
        return original_check_file(store, path, count_records)

    monkeypatch.setattr(avro_container, "check_file", spy_check_file)
    cycles = drain_backlog(spark, site.settings(budget=30))

    assert [(cycle.session_count, cycle.skipped) for cycle in cycles] == [
        (30, {"file_missing": 12})
    ] * 4
    open_counts = Counter(log_path.read_text().split())
    assert (
        len(open_counts) == 120
        and max(open_counts.values()) <= 3
        and open_counts.total() <= 240
    )
    assert cycles[0].opened < 90


def test_batch_without_new_signals_still_deduplicates_signal_map(spark, site):
    site.map.mkdir(parents=True)
    map_entries = [
        "-292408090,vehicle_speed",
        "-112296174,abc",
        "-292408090,vehicle_speed",
    ]
    (site.map / "old.csv").write_text(
        "\n".join(["hash_signal_name,signal_name", *map_entries, ""])
    )
    site.add_sessions({"a": messages_of("a", 2, ["abc"])})
    run_cycle(spark, site.settings())
    assert (
        site.map_names() == ["abc", "vehicle_speed"]
        and len(list(site.map.glob("*.csv"))) == 1
    )


def test_normalizes_paths_and_reads_hidden_files(spark, site):
    for name in ("a/b", "_y.avro", ".z.avro", "12:30.avro"):
        site.add_file(name, avro_bytes(messages_of(name, 1)))
    paths = [
        "/a//b",
        "./a/b/",
        "a/x/../b",
        "_y.avro",
        ".z.avro",
        "12:30.avro",
        "a/../../source/a/b",
    ]
    site.add_catalog([(str(n), path, "1") for n, path in enumerate(paths)])
    assert run_cycle(spark, site.settings()).skipped == {"file_missing": 1}
    key_counts = Counter(row[0] for row in site.lake_rows().elements())
    assert key_counts == {"a/b": 3, "_y.avro": 1, ".z.avro": 1, "12:30.avro": 1}
    assert sorted(row[1] for row in read_csv_rows(site.ledger)) == sorted(paths[:-1])


def test_executors_resume_partially_failed_move(spark, site, monkeypatch):
    monkeypatch.setattr(moving, "FILES_MOVED_WITHOUT_TASKS", 0)
    expected = site.add_sessions(
        {"a": messages_of("a", 9, ["vehicle_speed", "rpm", "gear"])}
    )
    blocking_file = site.lake / "hash_signal_name=-292408090"
    site.lake.mkdir(parents=True)

    def block_partition_dir(step):
        if step == batches.STAGED:
            blocking_file.touch()

    with pytest.raises(Exception, match="292408090"):
        run_cycle(spark, site.settings(), block_partition_dir)
    assert site.ledger_ids() == []
    blocking_file.unlink()

    assert len(run_cycle(spark, site.settings()).finished_batches) == 1
    assert (site.lake_rows(), site.ledger_ids()) == (expected, ["a"])
    manifest_entries = [
        line
        for file in site.lake.glob("_batches/*.txt")
        for line in file.read_text().split()
    ]
    assert sorted(site.lake / line for line in manifest_entries) == site.lake_files()


@pytest.mark.parametrize(
    "failing_part", ["merged-", "/previous/b.csv", "_MERGED", "nowhere"]
)
def test_interrupted_ledger_compaction_causes_no_data_loss_or_duplicates(
    spark, site, monkeypatch, failing_part
):
    site.ledger.mkdir(parents=True)
    for name in "abc":
        (site.ledger / f"{name}.csv").write_bytes(
            f'id,path,size\n{name},"",1.0\n,"x\r",\n'.encode()
        )
    settings = site.settings()
    original_move = Storage.move
    ledger_before = collect_multiset(Stores(spark, settings).ledger())

    def failing_move(storage, source, target):
        if failing_part in target:
            raise OSError("the store is unreachable")
        original_move(storage, source, target)

    with monkeypatch.context() as patch, suppress(OSError):
        patch.setattr(Storage, "move", failing_move)
        compact_ledger(spark, settings)
    assert set(site.ledger_ids()) == {"", "a", "b", "c"}

    compact_ledger(spark, settings)
    assert collect_multiset(Stores(spark, settings).ledger()) == ledger_before
    assert len(list(site.ledger.glob("*.csv"))) == 1
    outputs = site.outputs()
    assert not compact_ledger(spark, settings) and site.outputs() == outputs


def test_cycles_compact_ledger_to_stay_within_max_files(spark, site):
    site.add_sessions({key: messages_of(key, 1) for key in "abc"})
    drain_backlog(spark, site.settings(budget=1, max_ledger_files=2))
    assert (
        site.ledger_ids() == ["a", "b", "c"]
        and len(list(site.ledger.glob("*.csv"))) == 1
    )
