"""Tests for site migration, rollback and session restore. All faults are simulated."""

import uuid
from collections import Counter
from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime, timedelta, timezone

import pytest

from signalyard.plans import batches, migration, rollback
from signalyard.plans.holds import SiteOnHoldError
from signalyard.plans.ingest import drain_backlog, run_cycle
from signalyard.plans.ledger import read_recorded_sessions
from signalyard.plans.migration import CopyMismatchError, migrate_site
from signalyard.plans.restore import restore_sessions
from signalyard.plans.rollback import roll_back
from signalyard.settings import ExportSettings
from signalyard.sources import moving
from signalyard.sources.lake import read_lake, with_written_at
from signalyard.sources.listing import list_session_files
from signalyard.sources.probing import probe_sessions
from signalyard.sources.scratch import materialize
from signalyard.streaming.export import EXPORT_SCHEMA, start_export
from signalyard.streaming.jobs import AVAILABLE_NOW
from tests.avro_files import avro_bytes, parse_avro
from tests.deployment import (
    MESSAGE_SCHEMA,
    Deployment,
    Stopped,
    collect_multiset,
    read_csv_rows,
    frame,
    messages_of,
    crash_after_step,
    make_corrupt_avro,
)


@pytest.fixture
def new_site(spark, tmp_path_factory) -> Deployment:
    return Deployment(spark, tmp_path_factory.mktemp("new site"))


def test_mounted_namespace_probe_matches_direct_access(spark, site):
    valid_avro = avro_bytes(messages_of("a"))
    files = {
        "a b+%.avro": valid_avro,
        "cut": valid_avro[:-3],
        "text": b"plain",
        "empty": b"",
        "_y": valid_avro,
    }
    files |= {
        "day/1.avro": valid_avro,
        "day/2.avro": valid_avro,
        "day/_SUCCESS": b"",
        "day/x/3.avro": b"",
    }
    files |= {
        "mixed/1.avro": valid_avro,
        "mixed/2.avro": b"plain",
        "hollow/_SUCCESS": b"",
    }
    for path, content in files.items():
        site.add_file(path, content)
    names = [
        *files,
        "day/",
        "/day",
        "day",
        "day",
        "mixed",
        "hollow",
        "gone",
        "..",
        "text/x",
    ]
    paths = frame(spark, zip(names), "path string")
    mount = f"{site.mount()}/source/"

    def collect_probe_results(df) -> Counter:
        layout_expr = (
            "if(status = 'ready', string(files.layout) || string(files.schema), NULL)"
        )
        return collect_multiset(
            df.selectExpr("path", "status", "bad_file", layout_expr)
        )

    probed_df = materialize(probe_sessions(paths, mount))
    assert collect_probe_results(probed_df) == collect_probe_results(
        probe_sessions(paths, f"{site.source}/")
    )
    site.add_file("cut", valid_avro)
    reprobed_df = probe_sessions(probed_df, mount)
    assert (
        collect_probe_results(reprobed_df)
        == collect_probe_results(probe_sessions(paths, f"{site.source}/"))
        != collect_probe_results(probed_df)
    )


def test_mounted_namespace_listing_matches_direct_access(spark, site):
    valid_avro = avro_bytes(messages_of("a"))
    for path, content in {
        "a/b/c": valid_avro,
        "a/cut": valid_avro[:-3],
        "t": b"plain",
        "x/_": b"",
    }.items():
        site.add_file(path, content)
    direct, mounted = (
        collect_multiset(
            list_session_files(spark, f"{root}/source").drop("modified_at")
        )
        for root in (site.root, site.mount())
    )
    assert direct == mounted and len(direct) == 4


def test_ingestion_requires_only_hadoop_client_at_any_file_count(
    spark, site, monkeypatch
):
    monkeypatch.setattr(moving, "FILES_MOVED_WITHOUT_TASKS", 0)
    monkeypatch.setattr(
        "signalyard.sources.scratch.shared_folder", lambda _: f"{mount}/shared"
    )
    mount = site.mount()
    expected = site.add_sessions({"a": messages_of("a", 9), "b": []})
    site.add_file("b.avro", make_corrupt_avro(messages_of("b", 12)))
    cycle = run_cycle(spark, site.settings(mount, verify_blocks=True))
    assert (cycle.skipped, site.lake_rows(), site.ledger_ids()) == (
        {"damaged": 1},
        expected,
        ["a"],
    )


def test_migration_resumes_after_crashes_and_ingestion_continues_on_target(
    spark, site, new_site
):
    initial_sessions = {"a": messages_of("a", 8, ["speed", "rpm", "gear", None]) * 2}
    site.add_sessions(initial_sessions)
    source = site.settings(csv_escape="\\")
    target = new_site.settings(new_site.mount())
    (cycle,) = drain_backlog(spark, source)
    site.add_lake_file(messages_of("misfiled", 1), folder=5, quality=2.5)
    new_site.add_sessions(initial_sessions | {"b": messages_of("b")})
    source_outputs = site.outputs()

    for step in (migration.PART_COPIED, batches.MAP_WRITTEN, batches.LEDGER_WRITTEN):
        with pytest.raises(Stopped):
            migrate_site(
                spark, source, target, crash_after_step(step), bytes_per_part=5_000
            )
        with pytest.raises(SiteOnHoldError):
            run_cycle(spark, target)
    assert migrate_site(spark, source, target)

    lakes = (
        with_written_at(read_lake(spark, s.lake_path, columns=None))
        for s in (source, target)
    )
    source_rows, target_rows = (
        collect_multiset(lake.select(*sorted(lake.columns))) for lake in lakes
    )
    assert source_rows == target_rows and read_recorded_sessions(
        spark, target
    ).collect() == [("a", cycle.batch_id)]
    assert run_cycle(spark, target).session_count == 1
    assert new_site.lake_rows() == site.lake_rows() + Counter(messages_of("b"))
    assert (new_site.ledger_ids(), new_site.map_names()) == (
        ["a", "b"],
        site.map_names(),
    )
    target_outputs = new_site.outputs()
    assert not migrate_site(spark, source, target)
    assert (site.outputs(), new_site.outputs()) == (source_outputs, target_outputs)


def test_migration_keeps_hold_on_mismatch_and_rejects_non_empty_target(
    spark, site, new_site
):
    site.add_lake_file(messages_of("a"))

    def inject_extra_row(step):
        if step == batches.LAKE_WRITTEN:
            new_site.add_lake_file(messages_of("a", 1))

    with pytest.raises(CopyMismatchError, match="in: lake$"):
        migrate_site(spark, site.settings(), new_site.settings(), inject_extra_row)
    with pytest.raises(SiteOnHoldError):
        run_cycle(spark, new_site.settings())
    with pytest.raises(FileExistsError):
        migrate_site(spark, site.settings(), site.settings())


@pytest.mark.parametrize("is_mounted", [False, True])
def test_rollback_resumes_after_crashes_and_sessions_are_reingested_once(
    spark, site, is_mounted
):
    settings = site.settings(site.mount() if is_mounted else None)
    retained_rows = site.add_sessions(
        {"a": [*messages_of("a", 1) * 2, (None, "gear", "1", "1")]}
    )
    run_cycle(spark, site.settings())
    site.add_lake_file(
        [*messages_of("b", 1), ("old", "speed", "0", None)], folder=5, quality=7
    )
    retained_rows[("old", "speed", "0", None)] += 1
    unaffected_mtimes = {
        path: path.stat().st_mtime_ns
        for path in site.lake_files()
        if "=5" not in str(path)
    }
    since = datetime.now(timezone(timedelta(hours=2)))
    rolled_back_rows = site.add_sessions(
        {"b": [*messages_of("b", 4), (None, "new", "2", "2")]}
    )
    run_cycle(spark, site.settings())

    for step in (
        batches.STAGED,
        rollback.LAKE_CLEARED,
        batches.LAKE_WRITTEN,
        batches.MAP_WRITTEN,
    ):
        with pytest.raises(Stopped):
            roll_back(spark, settings, since, crash_after_step(step))
        assert site.ledger_ids() == ["a", "b"]
        with pytest.raises(SiteOnHoldError):
            run_cycle(spark, settings)
        # Simulate a crash just before the step's completion marker was written.
        with suppress(StopIteration):
            next(site.root.glob(f"out/staging/rollbacks/*/_done/{step}")).unlink()
    assert roll_back(spark, settings, since).sessions().collect() == [("b",)]

    assert (site.lake_rows(), site.ledger_ids()) == (retained_rows, ["a"])
    assert site.map_names() == ["gear", "speed", "speed"]
    assert read_csv_rows(next(site.root.glob("out/staging/rollbacks/*/undone"))) == [
        ["b"]
    ]
    assert (
        read_lake(spark, str(site.lake), columns=None).filter("quality = 7").count()
        == 1
    )
    outputs = site.outputs()
    assert unaffected_mtimes.items() <= outputs.items()
    assert roll_back(spark, settings, since) is None and site.outputs() == outputs
    run_cycle(spark, site.settings())
    assert site.lake_rows() == retained_rows + rolled_back_rows


@pytest.mark.parametrize("kind", ["folder", "table"])
def test_export_following_batch_manifests_skips_rolled_back_files(spark, site, kind):
    site.add_sessions({"a": messages_of("a")})
    since = datetime.now(UTC)
    run_cycle(spark, site.settings())
    roll_back(spark, site.settings(), since)
    assert (site.lake_files(), site.ledger_ids(), site.map_names()) == ([], [], [])
    run_cycle(spark, site.settings())
    settings = ExportSettings(
        str(site.lake),
        f"{site.root}/state",
        f"{site.root}/target",
        kind,
        follow_batches=True,
    )
    if kind == "table":
        options = {"path": settings.target}
        settings = replace(
            settings, target=f"t{uuid.uuid4().hex}", target_options=options
        )
    start_export(spark, settings, AVAILABLE_NOW).wait()
    assert settings.sink.read(spark, EXPORT_SCHEMA).count() == 3


@pytest.mark.parametrize("is_mounted", [False, True])
def test_restored_sessions_are_valid_avro_and_round_trip_through_ingestion(
    spark, site, is_mounted
):
    root = site.mount() if is_mounted else site.root
    keys = ["a", "A", " a", "", "../up", "x/y", 'q"\n,', "温" * 400]
    rows = [
        row
        for key in keys
        for row in [*messages_of(key, 2), (key, None, None, None)] * 2
    ]
    rows += messages_of("hot", 6_000)
    lake = frame(spark, [*rows, (None, "speed", "1", "1")], MESSAGE_SCHEMA).repartition(
        6
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        delivery = restore_sessions(materialize(lake), f"{root}/restored")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")

    catalog = read_csv_rows(site.root / "restored/catalog")
    assert len(catalog) == len(list(site.root.rglob("*.avro"))) == len(keys) + 1
    for key, path, size in catalog:
        records = parse_avro((site.root / "restored" / path).read_bytes())[2]
        assert [record["db_catalog_key"] for record in records] == [key] * int(size)
    assert spark.read.parquet(delivery.unkeyed_path).collect() == [
        (None, "speed", "1", "1")
    ]
    inputs = {
        "source_root": delivery.source_root,
        "catalog_path": delivery.catalog_path,
    }
    run_cycle(spark, replace(site.settings(), **inputs))
    assert site.lake_rows() == Counter(rows)
    with pytest.raises(FileExistsError):
        restore_sessions(lake, delivery.folder)


def test_rollback_migration_and_restore_handle_empty_site(spark, site, new_site):
    assert roll_back(spark, site.settings(), datetime(2024, 1, 1)) is None
    assert migrate_site(spark, site.settings(), new_site.settings())
    delivery = restore_sessions(
        read_lake(spark, str(site.lake)), f"{site.root}/restored"
    )
    assert delivery.read(spark).collect() == []
