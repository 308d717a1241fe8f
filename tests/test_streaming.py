import math
import os
import time
import uuid
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from signalyard.plans.ingest import drain_backlog
from signalyard.plans.reconcile import reconcile_target
from signalyard.settings import ExportSettings
from signalyard.sources.batch_lists import register_unlisted_files
from signalyard.sources.keyed_table import KeyedTable
from signalyard.sources.lake import read_lake, with_written_at
from signalyard.sources.storage import Storage
from signalyard.sources.targets import LOAD_STAGED, LOADED, Target
from signalyard.streaming import export, views
from signalyard.streaming.export import EXPORT_SCHEMA, QUARANTINE_SCHEMA
from signalyard.streaming.ingest import start_ingestion
from signalyard.streaming.jobs import (
    AVAILABLE_NOW,
    RunningJob,
    processing_time_trigger,
    follow_lake,
    start_appending,
)
from signalyard.streaming.listed import follow_listed
from tests.comparison import assert_same_rows
from tests.deployment import (
    START_EPOCH,
    collect_multiset,
    frame,
    messages_of,
    crash_after_step,
)


def make_export_settings(site, **overrides) -> ExportSettings:
    overrides.setdefault("target", str(site.root / "target"))
    return ExportSettings(str(site.lake), str(site.root / "checkpoint"), **overrides)


def exported(rows) -> Counter:
    return Counter(
        (session_id, signal_name, float(timestamp), value)
        for session_id, signal_name, timestamp, value in rows
    )


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between sink write and commit."""
    commits_dir = checkpoint / "commits"
    batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(batch_id),
        *commits_dir.glob(f".{batch_id}.*"),
        *commits_dir.glob(f"{batch_id}.*"),
    ]:
        path.unlink()


def wait_until(condition, job) -> None:
    deadline = time.monotonic() + 180
    while not condition():
        assert not job.wait(0.1) and time.monotonic() < deadline


def test_continuous_ingestion_processes_backlog_and_new_sessions(spark, site):
    expected = site.add_sessions({"a": messages_of("a", 2), "b": messages_of("b", 1)})
    cycles = []
    job = start_ingestion(
        spark, site.settings(budget=1, interval_seconds=0.2), cycles.append
    )
    try:
        wait_until(lambda: len(cycles) >= 3, job)
        expected += site.add_sessions({"c": messages_of("c")})
        wait_until(lambda: sum(cycle.session_count for cycle in cycles) == 3, job)
    finally:
        job.stop()
    assert [cycle.session_count for cycle in cycles[:3]] == [
        1,
        1,
        0,
    ] and not job.is_active
    assert (site.lake_rows(), site.ledger_ids()) == (expected, ["a", "b", "c"])


def test_cycles_start_at_least_an_interval_apart(spark, site, monkeypatch):
    start_times = []
    durations = iter([1.3, 0, 0.4, 0])

    def fake_run_cycle(*_):
        start_times.append(time.monotonic())
        time.sleep(next(durations, 0))

    monkeypatch.setattr("signalyard.plans.ingest.Ingestion.run_cycle", fake_run_cycle)
    job = start_ingestion(spark, site.settings(interval_seconds=1))
    wait_until(lambda: len(start_times) >= 4, job)
    job.stop()
    assert (
        min(
            later - earlier
            for earlier, later in zip(start_times, start_times[1:], strict=False)
        )
        >= 0.99
    )


def test_cycle_failure_terminates_job_and_propagates_error(spark, site):
    site.catalog.rmdir()
    with pytest.raises(Exception, match="there is nothing at"):
        start_ingestion(spark, site.settings(interval_seconds=0.1)).wait(120)


def test_export_started_on_empty_lake_picks_up_ingested_rows(spark, site):
    settings = make_export_settings(
        site, hash_col="hash_signal_name", interval_seconds=0.2
    )
    job = export.start_export(spark, settings)
    try:
        rows = site.add_sessions({"a": messages_of("a", 3, ["abc", None])})
        drain_backlog(spark, site.settings())
        job.catch_up()
    finally:
        job.stop()
    expected = Counter((*row, row[1] and -112296174) for row in exported(rows))
    assert (
        collect_multiset(
            settings.sink.read(spark, f"{EXPORT_SCHEMA}, hash_signal_name int")
        )
        == expected
    )


@pytest.mark.parametrize("kind", ["folder", "table", "stream", "batch"])
def test_restarted_export_processes_only_new_files(spark, site, kind):
    target_config = {
        "target": f"t{uuid.uuid4().hex}",
        "target_options": {"path": str(site.root / "target")},
    }
    settings = make_export_settings(
        site, target_kind=kind, **({} if kind == "folder" else target_config)
    )
    initial_rows = messages_of("a") * 2
    late_rows = messages_of("b")
    site.add_lake_file(initial_rows)
    export.start_export(spark, settings, AVAILABLE_NOW).wait()
    if kind != "batch":
        delete_last_commit(site.root / "checkpoint")
    os.utime(site.add_lake_file(late_rows, folder=1), (0, START_EPOCH))
    export.start_export(spark, settings, AVAILABLE_NOW).wait()
    assert collect_multiset(settings.sink.read(spark, EXPORT_SCHEMA)) == exported(
        initial_rows + late_rows
    )


@pytest.mark.parametrize("kind", ["table", "stream"])
def test_manifest_export_writes_to_streaming_sinks_exactly_once(spark, site, kind):
    settings = make_export_settings(
        site,
        target=f"t{uuid.uuid4().hex}",
        target_kind=kind,
        target_options={"path": str(site.root / "target")},
        follow_batches=True,
    )
    initial_rows = messages_of("a") * 2
    late_rows = messages_of("b")
    site.add_lake_file(initial_rows)
    assert register_unlisted_files(spark, str(site.lake)) == 1
    export.start_export(spark, settings, AVAILABLE_NOW).wait()
    delete_last_commit(site.root / "checkpoint")
    site.add_lake_file(late_rows, folder=1)
    assert [register_unlisted_files(spark, str(site.lake)) for _ in range(2)] == [1, 0]
    site.add_lake_file(messages_of("on no list"))
    export.start_export(spark, settings, AVAILABLE_NOW).wait()
    assert collect_multiset(settings.sink.read(spark, EXPORT_SCHEMA)) == exported(
        initial_rows + late_rows
    )


def test_manifest_stream_starts_before_lake_exists_and_matches_full_scan(spark, site):
    stream_df = follow_listed(
        spark, str(site.lake), hash_col="hash_signal_name", written_at=True
    )
    target = Target(str(site.root / "copy"))
    job = RunningJob(
        start_appending(
            stream_df, target, str(site.root / "state"), processing_time_trigger(0.2)
        )
    )
    try:
        site.add_sessions({"a": messages_of("a", 3, ["speed", None])})
        drain_backlog(spark, site.settings())
        site.add_lake_file(messages_of("b"), folder=-7)
        site.add_lake_file(messages_of("c"), written_at=datetime(2024, 3, 10, 2, 30))
        register_unlisted_files(spark, str(site.lake))
        job.catch_up()
    finally:
        job.stop()
    lake_df = with_written_at(read_lake(spark, str(site.lake), columns=None))
    assert collect_multiset(target.read(spark, stream_df.schema)) == collect_multiset(
        lake_df.select(*stream_df.columns)
    )


@pytest.mark.parametrize("is_sql", [False, True])
def test_warehouse_loads_are_atomic_and_exactly_once(spark, site, is_sql):
    db_path, options = str(site.root / "warehouse.db"), {
        "path": str(site.root / "warehouse")
    }
    if is_sql:
        with duckdb.connect(db_path) as connection:
            connection.execute(
                f"CREATE TABLE messages ({EXPORT_SCHEMA}, load_id string)"
            )
        statement = "INSERT INTO {table} FROM '{folder}/*.parquet'"
        options = {"driver_module": "duckdb", "connect.database": db_path}
        options["load_statement"] = statement
    settings = make_export_settings(
        site,
        target="messages",
        target_kind="warehouse",
        target_options=options,
        staging_path=str(site.root / "staging"),
    )

    def read_loaded_rows() -> Counter:
        if not is_sql:
            return collect_multiset(settings.sink.read(spark, EXPORT_SCHEMA))
        with duckdb.connect(db_path) as connection:
            return Counter(
                connection.sql("SELECT * EXCLUDE load_id FROM messages").fetchall()
            )

    def run_export(listener=None, **option_overrides) -> None:
        run_settings = replace(settings, target_options=options | option_overrides)
        export.start_export(spark, run_settings, AVAILABLE_NOW, listener).wait()

    initial_rows = messages_of("a") * 2
    late_rows = messages_of("b")
    source_file = site.add_lake_file(initial_rows)
    with pytest.raises(Exception, match="Stopped"):
        run_export(crash_after_step(LOAD_STAGED))
    # Corrupt the source so retries must use the staged data. A failed load must leave no rows.
    source_file.write_bytes(b"gone")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped|nowhere"
    ):
        patch.setattr(Storage, "touch", lambda *_: crash_after_step(0)(0))
        run_export(load_statement=f"{options.get('load_statement')}; FROM nowhere")
    assert read_loaded_rows() == {}
    run_export()
    assert read_loaded_rows() == exported(initial_rows)
    site.add_lake_file(late_rows)
    with pytest.raises(Exception, match="Stopped"):
        run_export(crash_after_step(LOADED))
    run_export()
    assert read_loaded_rows() == exported(initial_rows + late_rows)


def test_reconcile_appends_missing_rows_and_keeps_extra_rows(spark, site):
    rows = [
        ("a", "s", "NaN", "1"),
        ("a", "s", "1", None),
        ("a", "s", " 1.0 ", None),
        (None, None, "soon", ""),
    ]
    site.add_lake_file(rows)
    target = Target(str(site.root / "target"))
    target.append(
        frame(
            spark,
            [("a", "s", math.nan, "1")] * 3 + [("a", "s", 1.0, None)],
            EXPORT_SCHEMA,
        )
    )
    expected_df = export.as_exported(read_lake(spark, str(site.lake)))
    assert set(collect_multiset(reconcile_target(expected_df, target))) == {
        ("a", "s", 1, 2),
        (None, None, 1, 0),
    }
    assert set(collect_multiset(reconcile_target(expected_df, target))) == {
        ("a", "s", 0, 2)
    }


def test_routes_valid_rows_to_target_and_invalid_rows_to_quarantine(spark, site):
    reason_by_invalid_row = {
        ("", None, "x", "1"): "no_session",
        ("a", "", "x", "1"): "no_signal",
        ("a", "s", None, "1"): "bad_time",
        ("a", "s", "Infinity", "1"): "bad_time",
        ("a", "s", " 2e9", "1"): "time_out_of_range",
    }
    site.add_lake_file([*reason_by_invalid_row, *messages_of("a")])
    target = Target(str(site.root / "good"))
    quarantine = Target(str(site.root / "bad"))
    for _ in range(2):
        stream_df = follow_lake(spark, str(site.lake))
        export.start_export_with_quarantine(
            stream_df, target, quarantine, str(site.root / "state"), AVAILABLE_NOW
        ).wait()
        delete_last_commit(site.root / "state/quarantine")
    assert collect_multiset(target.read(spark, EXPORT_SCHEMA)) == exported(
        messages_of("a")
    )
    assert collect_multiset(quarantine.read(spark, QUARANTINE_SCHEMA)) == Counter(
        (*row, reason) for row, reason in reason_by_invalid_row.items()
    )


def test_deduplicates_across_restarts(spark, site):
    timestamp = str(START_EPOCH)
    batches = [
        [("a", "s", timestamp, "1")] * 2
        + [(None, None, None, None), ("a", "s", "NaN", "1")],
        [
            ("a", "s", f" {timestamp}.0", "1"),
            ("a", "s", timestamp, "2"),
            (None, None, "soon", None),
            ("a", "s", "NaN", "1"),
            ("", "", "0", ""),
        ],
    ]
    target_path = str(site.root / "target")
    checkpoint = site.root / "checkpoint"
    for rows in batches:
        site.add_lake_file(rows)
        export.start_deduplicated_export(
            follow_lake(spark, str(site.lake)),
            target_path,
            str(checkpoint),
            AVAILABLE_NOW,
        ).wait()
        delete_last_commit(checkpoint)
    distinct_rows = [
        ("a", "s", float(START_EPOCH), "1"),
        ("a", "s", float(START_EPOCH), "2"),
        ("a", "s", math.nan, "1"),
        ("", "", 0.0, ""),
    ]
    assert_same_rows(
        export.read_deduplicated_export(spark, target_path).collect(),
        [*distinct_rows, (None,) * 4],
    )


def make_message(session_id, offset_seconds, value="1", signal="s"):
    return session_id, signal, str(START_EPOCH + offset_seconds), value


def make_catalog_reader(rows: list):
    return lambda spark: frame(
        spark, rows, "id string, path string, size string, vehicle_id string"
    )


def deliver_and_run_view(site, view, rows, day=1) -> Counter:
    """Write rows to the lake, run the view, and force the next run to replay this micro-batch."""
    site.add_lake_file(rows, written_at=datetime(2024, 3, day))
    view.start(
        follow_lake(site.spark, str(site.lake), written_at=True), AVAILABLE_NOW
    ).wait()
    delete_last_commit(Path(view.path) / "checkpoint")
    return collect_multiset(view.read(site.spark))


def test_late_rows_update_their_windows(site):
    view = views.SignalWindows(
        str(site.root / "view"), length_seconds=20, slide_seconds=10
    )
    deliver_and_run_view(
        site,
        view,
        [
            make_message("a", 10**6, "9"),
            make_message("a", 0, "1"),
            make_message("a", 1, "ERR"),
            make_message("a", 1, "5", None),
        ],
    )
    assert deliver_and_run_view(
        site, view, [make_message(None, 10, "3"), make_message("a", 9.999, "2")]
    ) == Counter(
        [
            ("s", START_EPOCH - 10, 2, 1.0, 2.0, 1.5),
            ("s", START_EPOCH, 3, 1.0, 3.0, 2.0),
            ("s", START_EPOCH + 10, 1, 3.0, 3.0, 3.0),
            *(
                ("s", START_EPOCH + 10**6 - offset, 1, 9.0, 9.0, 9.0)
                for offset in (0, 10)
            ),
        ]
    )


def test_out_of_order_value_does_not_overwrite_latest_value(site):
    catalog = [("a", "p", "1", "V"), ("b", "p", "1", "V"), ("c", "p", "1", None)]
    view = views.LatestValues(str(site.root / "view"), make_catalog_reader(catalog))
    deliver_and_run_view(
        site,
        view,
        [
            make_message("a", 50, "new"),
            make_message("a", 5, "1", "tie"),
            make_message("c", 99),
            make_message("a", 99, None),
        ],
    )
    assert deliver_and_run_view(
        site, view, [make_message("b", 10, "old"), make_message("b", 5, "1", "tie")]
    ) == Counter(
        [
            ("V", "s", START_EPOCH + 50, "new", "a"),
            ("V", "tie", START_EPOCH + 5, "1", "b"),
        ]
    )


def test_completeness_reflects_lake_and_catalog_updates(site):
    catalog = [("a", "p", "3", None), ("b", "p", "2", None)]
    view = views.SessionCompleteness(
        str(site.root / "view"), make_catalog_reader(catalog)
    )
    assert deliver_and_run_view(
        site,
        view,
        [make_message(session_id, 0) for session_id in ["a", "b", "b", "c", None]],
        day=9,
    ) == Counter(
        [
            ("a", 1, 3.0, "short", None),
            ("b", 2, 2.0, "complete", datetime(2024, 3, 9)),
            ("c", 1, None, "unlisted", None),
        ]
    )
    catalog.append(("c", "p", "5", None))
    assert deliver_and_run_view(
        site, view, [make_message(session_id, 0) for session_id in "aabb"], day=2
    ) == Counter(
        [
            ("a", 3, 3.0, "complete", datetime(2024, 3, 9)),
            ("b", 4, 2.0, "over", datetime(2024, 3, 2)),
            ("c", 1, 5.0, "short", None),
        ]
    )


def test_late_rows_merge_adjacent_trips(site):
    catalog = [("a", "p", "1", "V"), ("b", "p", "1", "V"), ("w", "p", "1", "W")]
    view = views.VehicleTrips(str(site.root / "view"), make_catalog_reader(catalog))
    unchanged_trips = [
        ("V", START_EPOCH + 5400.5, START_EPOCH + 5400.5, 1, 1),
        ("W", START_EPOCH, START_EPOCH, 1, 1),
    ]
    assert deliver_and_run_view(
        site,
        view,
        [
            make_message("a", 0),
            make_message("a", 3600),
            make_message("a", 5400.5),
            make_message("w", 0),
        ],
    ) == Counter(
        [
            ("V", START_EPOCH, START_EPOCH, 1, 1),
            ("V", START_EPOCH + 3600, START_EPOCH + 3600, 1, 1),
            *unchanged_trips,
        ]
    )
    assert deliver_and_run_view(
        site,
        view,
        [make_message("b", 1800), make_message("a", -5), make_message("unknown", 5000)],
    ) == Counter([("V", START_EPOCH - 5, START_EPOCH + 3600, 4, 2), *unchanged_trips])


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            views.LatestValues,
            [
                ("V", "s", START_EPOCH + 9, "last", "b"),
                ("V", "t", START_EPOCH + 1, "1", "a"),
            ],
        ),
        (views.VehicleTrips, [("V", START_EPOCH, START_EPOCH + 9, 4, 2)]),
    ],
)
def test_view_includes_session_with_late_arriving_catalog_entry(site, kind, expected):
    catalog = [("a", "p", "1", "V")]
    view = kind(str(site.root / "view"), make_catalog_reader(catalog))
    deliver_and_run_view(
        site, view, [make_message("a", 0), make_message("b", 9, "last")]
    )
    deliver_and_run_view(site, view, [make_message("b", 5)])
    pending_files = [
        str(path) for path in site.root.glob("view/sessions/*/state=waiting/*.parquet")
    ]
    assert site.spark.read.parquet(*pending_files).count() == 2
    catalog.append(("b", "p", "1", "V"))
    assert deliver_and_run_view(
        site, view, [make_message("a", 1, signal="t")]
    ) == Counter(expected)


@pytest.mark.parametrize(
    "kind", [views.LatestValues, views.SessionCompleteness, views.VehicleTrips]
)
def test_single_session_update_reads_only_its_bucket(site, monkeypatch, kind):
    monkeypatch.setattr("signalyard.sources.keyed_table.ROWS_PER_FOLDER", 8)
    catalog = [(f"s{n}", "p", "2", f"V{n}") for n in range(200)]
    view = kind(str(site.root / "view"), make_catalog_reader(catalog))

    def update_view(rows):
        site.add_lake_file(rows, written_at=datetime(2024, 3, 1))
        view.start(
            follow_lake(site.spark, str(site.lake), written_at=True), AVAILABLE_NOW
        ).wait()

    update_view([make_message(session_id, 0) for session_id, *_ in catalog])
    input_files, original_read = [], KeyedTable.read

    def recording_read(table, buckets=None):
        df = original_read(table, buckets)
        input_files.extend(df.inputFiles())
        return df

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "read", recording_read)
        update_view([make_message("s7", 1)])
    bucket_dirs = {Path(file.removeprefix("file://")).parent for file in input_files}
    buckets_read_by_version = Counter(bucket_dir.parent for bucket_dir in bucket_dirs)
    assert set(buckets_read_by_version.values()) == {1}
    assert (
        max(
            len(list(version_dir.glob("bucket=*")))
            for version_dir in buckets_read_by_version
        )
        > 30
    )
    assert view.read(site.spark).count() == 200


def test_manifest_export_reads_only_new_batch_files_and_exports_each_once(spark, site):
    settings = make_export_settings(
        site, follow_batches=True, hash_col="hash_signal_name"
    )
    expected = Counter()
    for session_id in "ab":
        expected += site.add_sessions(
            {session_id: messages_of(session_id, 3, ["speed", None])}
        )
        drain_backlog(spark, site.settings())
        for _ in range(2):
            export.start_export(spark, settings, AVAILABLE_NOW).wait()
            delete_last_commit(site.root / "checkpoint")
        # Corrupt the files already exported to verify that later runs do not read them again.
        for path in site.lake_files():
            path.write_bytes(b"gone")
    exported_df = settings.sink.read(spark, f"{EXPORT_SCHEMA}, hash_signal_name int")
    assert collect_multiset(exported_df.drop("hash_signal_name")) == exported(
        expected.elements()
    )
    assert exported_df.filter("hash_signal_name IS NULL").count() == 2
