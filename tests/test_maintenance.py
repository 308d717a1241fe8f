"""What the rewriting jobs leave on storage. `test_reports` checks what they return."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from signalyard.plans import maintenance
from signalyard.plans.ingest import run_cycle
from signalyard.queries import catalog, lake
from signalyard.queries import tables as live
from signalyard.queries.tables import SnapshotTables
from signalyard.sources import avro_container
from signalyard.sources.csv_tables import read_csv
from signalyard.sources.lake import read_lake, with_written_at
from tests.avro_files import avro_bytes
from tests.deployment import START_EPOCH, collect_multiset, read_csv_rows, messages_of


@pytest.fixture
def tables(spark, odd_tables):
    return SnapshotTables(spark, str(odd_tables))


def reload_lake(spark, path):
    return with_written_at(read_lake(spark, str(path), columns=None))


def test_a_repaired_lake_needs_no_repair(spark, tables, tmp_path):
    inputs = (tables.ledger, tables.files, tables.messages)
    first = maintenance.repair_sessions(tables.lake, *inputs, str(tmp_path / "1"))
    second = maintenance.repair_sessions(
        reload_lake(spark, tmp_path / "1"), *inputs, str(tmp_path / "2")
    )
    changed = "rows_added + rows_removed > 0"
    assert first.filter(changed).count() > 0 and second.filter(changed).count() == 0
    assert collect_multiset(reload_lake(spark, tmp_path / "1")) == collect_multiset(
        reload_lake(spark, tmp_path / "2")
    )


def test_a_session_is_reingested_once(spark, tables, tmp_path):
    inputs = (tables.ledger, tables.files, tables.messages)
    first = maintenance.reingest_changed(tables.lake, *inputs, str(tmp_path / "1"))
    second = maintenance.reingest_changed(
        reload_lake(spark, tmp_path / "1"), *inputs, str(tmp_path / "2")
    )
    assert (
        first.filter("replaced").count() > 0 and second.filter("replaced").count() == 0
    )
    assert collect_multiset(first.drop("replaced")) == collect_multiset(
        second.drop("replaced")
    )


def test_a_live_repair_reads_folders_and_spares_sessions_whose_file_is_cut_off(
    spark, site
):
    day = messages_of("day", 4)
    cut = messages_of("cut", 4)
    site.add_file("2024/03/1.avro", avro_bytes(day[:1]))
    site.add_file("2024/03/2.avro", avro_bytes(day[1:]))
    # The cut is made up for the test: an upload that is under way again.
    site.add_file("2024/cut", avro_bytes(cut)[:-1])
    site.add_file("2024/orphan", avro_bytes([]))
    site.add_catalog([("day", "2024/03/", "4"), ("cut", "2024/cut", "4")])
    site.ledger.mkdir(parents=True)
    (site.ledger / "old.csv").write_text(
        "id,path,size\nday,2024/03/,4\ncut,2024/cut,4\n"
    )
    site.add_lake_file(day[:2] + cut)
    settings = site.settings()
    output = str(site.root / "repaired")

    assert set(collect_multiset(lake.repair_lake(spark, settings, output))) == {
        ("day", 2, 2, 0, 4)
    }
    assert collect_multiset(
        read_lake(spark, output).drop("hash_signal_name")
    ) == Counter(day + cut)
    assert set(collect_multiset(catalog.catalog_orphan_files(spark, settings))) == {
        ("2024/orphan", None, 0, False)
    }


@pytest.mark.parametrize("mishap", ["cut", "error"])
def test_a_file_that_fails_during_a_repair_keeps_its_lake_rows(
    spark, site, monkeypatch, mishap
):
    rows = site.add_sessions({"a": messages_of("a", 8), "b": messages_of("b")})
    run_cycle(spark, site.settings())
    output = str(site.root / "repaired")
    messages_of_sessions = live.messages_of

    def throttled(store, path, count_records):
        raise OSError("slow down")

    def after_mishap(*arguments):
        scan = messages_of_sessions(*arguments)
        if mishap == "error":
            monkeypatch.setattr(avro_container, "check_file", throttled)
        else:
            # The cut is made up for the test. It leaves a whole file with half the messages.
            site.add_file("a.avro", avro_bytes(messages_of("a", 4)))
        return scan

    monkeypatch.setattr(live, "messages_of", after_mishap)
    if mishap == "error":
        with pytest.raises(OSError, match="could not read"):
            lake.repair_lake(spark, site.settings(), output)
        assert site.lake_rows() == rows and not (site.root / "repaired").exists()
    else:
        assert set(
            collect_multiset(lake.repair_lake(spark, site.settings(), output))
        ) == {("b", 3, 0, 0, 3)}
        assert (
            collect_multiset(read_lake(spark, output).drop("hash_signal_name")) == rows
        )


def test_live_rewrites_shuffle_only_the_rows_that_change(spark, site, monkeypatch):
    rows = site.add_sessions({"a": messages_of("a", 8), "b": messages_of("b", 3)})
    settings = site.settings()
    run_cycle(spark, settings)
    site.add_lake_file(surplus := messages_of("b", 1), folder=1)
    shuffled = []
    cluster_by_signal = maintenance.cluster_by_signal

    def counting(moving):
        shuffled.append(moving.count())
        return cluster_by_signal(moving)

    def rewritten(job, **options) -> tuple[int, Counter]:
        shuffled.clear()
        output = str(site.root / job.__name__)
        job(spark, settings, output, **options)
        return sum(shuffled), collect_multiset(
            read_lake(spark, output).drop("hash_signal_name")
        )

    monkeypatch.setattr(maintenance, "cluster_by_signal", counting)
    assert rewritten(lake.repair_lake) == (3, rows)
    assert rewritten(lake.refile_misplaced_rows) == (1, rows + Counter(surplus))
    assert not (site.root / "refile_misplaced_rows" / "hash_signal_name=1").exists()
    recent = Counter(messages_of("a", 8))
    assert rewritten(lake.expire_old_sessions, cutoff=START_EPOCH + 5) == (0, recent)


def test_refiling_changes_nothing_but_folders(spark, tables, tmp_path):
    maintenance.relocate_misplaced_rows(tables.lake, str(tmp_path / "1"))
    refiled = reload_lake(spark, tmp_path / "1")
    assert collect_multiset(refiled.drop("hash_signal_name")) == collect_multiset(
        tables.lake.drop("hash_signal_name")
    )
    assert (
        maintenance.relocate_misplaced_rows(refiled, str(tmp_path / "2")).count() == 0
    )


def test_sessions_expire_whole_and_are_listed(spark, site):
    old = [
        ("old", "s", "1500000000", "1"),
        ("old", "t", None, "1"),
        ("old", "t", "1900000000000", "1"),
    ]
    kept = [
        ("spans", "s", "1500000000", "1"),
        ("spans", "t", "1600000000", "1"),
        (None, "s", "1500000000", "1"),
        ("untimed", "s", "7", "1"),
    ]
    site.add_lake_file(old[:1] + kept)
    site.add_lake_file(old[1:], folder=1)
    new_lake = str(site.root / "new")
    listed = site.root / "expired"
    report = maintenance.expire_sessions(
        read_lake(spark, str(site.lake)), 1.6e9, new_lake, str(listed)
    )
    assert set(collect_multiset(report)) == {(0, 5, 1, 4), (1, 2, 2, 0)}
    assert collect_multiset(
        read_lake(spark, new_lake).drop("hash_signal_name")
    ) == Counter(kept)
    assert read_csv_rows(listed) == [["old", "1500000000.000000"]]


def test_compaction_makes_the_fewest_files_of_bounded_size(spark, site):
    for folder, sizes in {1: [3, 3, 1, 30, 3], 2: [1, 1, 1], 3: [11]}.items():
        for size in sizes:
            site.add_lake_file(
                (
                    [("a", "s", "1", "1")] * size
                    if folder == 1
                    else messages_of("b", size)
                ),
                folder,
                quality=7,
            )
    before = reload_lake(spark, site.lake)
    output = site.root / "compacted"
    report = maintenance.compact_lake(before, 10, str(output))
    assert set(collect_multiset(report)) == {(1, 40, 5, 4), (2, 3, 3, 1), (3, 11, 1, 2)}
    assert (
        max(
            pq.ParquetFile(path).metadata.num_rows
            for path in output.glob("*/*.parquet")
        )
        == 10
    )
    assert collect_multiset(
        reload_lake(spark, output).select(*before.columns)
    ) == collect_multiset(before)


def test_an_existing_folder_is_never_overwritten(spark, site):
    site.add_lake_file(messages_of("a"))
    with pytest.raises(Exception, match="already exists"):
        maintenance.relocate_misplaced_rows(
            read_lake(spark, str(site.lake)), str(site.lake)
        )
    assert site.lake_rows() == Counter(messages_of("a"))


def test_a_rebuilt_map_is_one_file_in_the_order_of_its_positions(
    spark, odd_tables, tmp_path
):
    rows = sorted(
        lake.rebuild_signal_map(
            spark, str(odd_tables), str(tmp_path / "map")
        ).collect(),
        key=lambda row: row.position,
    )
    assert len(list((tmp_path / "map").glob("*.csv"))) == 1
    assert [name for _, name in read_csv_rows(tmp_path / "map")] == [
        row.signal_name for row in rows
    ]


def test_catalog_reports_write_what_needs_attention(spark, odd_tables, tmp_path):
    source = str(odd_tables)
    statuses = catalog.validate_catalog(spark, source, str(tmp_path / "rejected"))
    rejected = read_csv(spark, str(tmp_path / "rejected")).select(
        "id", "path", "size", "reason"
    )
    assert collect_multiset(rejected) == collect_multiset(
        statuses.filter("status NOT IN ('ready', 'ingested', 'duplicate')")
    )

    catalog.catalog_orphan_files(spark, source, str(tmp_path / "proposed"))
    assert [row[:2] + row[3:] for row in read_csv_rows(tmp_path / "proposed")] == [
        ["s5", "s5.avro", "", "", ""]
    ]

    whole = {
        row.id
        for row in catalog.rebuild_ledger(
            spark, source, str(tmp_path / "rebuilt")
        ).collect()
    }
    halves = read_csv_rows(tmp_path / "rebuilt/incomplete")
    assert halves and all(
        key not in whole and int(in_lake) < int(in_file)
        for key, _, in_file, in_lake in halves
    )
