from pathlib import Path
from types import SimpleNamespace

import pytest

from signalyard.sources import listing
from signalyard.sources.keyed_table import KeyedTable
from signalyard.sources.moving import move_files
from signalyard.sources.scans import load_files
from signalyard.sources.scratch import materialize, scratch_scope, shared_folder
from signalyard.sources.storage import Storage
from signalyard.sources.targets import TABLE, Target
from tests.deployment import collect_multiset, frame, job_count


def test_discard_removes_only_directories_created_by_same_instance(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    own_dir = storage.new_folder(str(tmp_path))
    other_dir = Storage(spark, str(tmp_path)).new_folder(str(tmp_path))
    for directory in (own_dir, other_dir, str(tmp_path)):
        storage.discard(directory)
    assert list(tmp_path.iterdir()) == [Path(other_dir)]


def test_materialized_tables_stay_in_checkpoint_dir_until_scope_exits(spark):
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_append_once_resumes_after_partial_failure_without_duplicates(
    spark, tmp_path, monkeypatch
):
    target = Target(str(tmp_path / "table"))
    original_move = Storage.move

    def failing_move(storage, source, destination):
        if "part-00001" in source:
            raise OSError("the store is unreachable")
        original_move(storage, source, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Storage, "move", failing_move)
        target.append_once(spark, "first", lambda: spark.range(0, 4, 1, 2))
    for _ in range(2):
        target.append_once(
            spark, "first", lambda: pytest.fail("the rows were computed again")
        )
    assert collect_multiset(target.read(spark, "id bigint")) == {
        (i,): 1 for i in range(4)
    }


def test_append_rejects_file_sink_target(spark):
    with pytest.raises(ValueError, match="file sink"):
        Target("messages", TABLE).append(spark.range(1))


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "table"), "k string, v int", ["k"], snapshot_every=2
    )
    changes = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["a", "b"]),
        ({"c": 3}, []),
        ({"b": 4}, [None]),
        ({}, ["c"]),
    ]
    expected = {}
    assert table.read().count() == 0
    for version, (upserts, deletes) in enumerate(changes):
        # Simulate a failed write that left a directory with no _SUCCESS marker.
        frame(spark, [("junk", 0)], table.schema).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(f"{table.path}/{version:012d}-full-failed")
        table.apply(
            version,
            frame(spark, upserts.items(), table.schema),
            frame(spark, zip(deletes), "k string"),
        )
        table.apply(version, frame(spark, [("replayed", 0)], table.schema))
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert collect_multiset(table.read()) == dict.fromkeys(expected.items(), 1)
    assert len({path.rsplit("/", 2)[0] for path in table.read().inputFiles()}) <= 2


def test_key_lookup_prunes_unrelated_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("signalyard.sources.keyed_table.ROWS_PER_FOLDER", 100)
    table = KeyedTable(spark, str(tmp_path / "table"), "k long, v int", ["k"])
    table.apply(0, spark.range(20_000).selectExpr("id AS k", "0 AS v"))
    table.apply(1, spark.range(0, 20_000, 50).selectExpr("id AS k", "1 AS v"))

    pruned_df = table.read(table.buckets_of(spark.range(0, 200, 25).toDF("k")))

    assert len(pruned_df.inputFiles()) < 0.06 * len(table.read().inputFiles())
    values_by_key = dict(pruned_df.collect())
    assert set(range(0, 200, 25)) <= values_by_key.keys()
    assert all(value == (key % 50 == 0) for key, value in values_by_key.items())


def test_mounted_listing_job_count_does_not_scale_with_directory_count(spark, site):
    root, job_counts = site.mount(), []
    for dir_count in (20, 640):
        for i in range(dir_count):
            site.add_file(f"{dir_count}/{i}/a", b"x")
        jobs_before = job_count(spark)
        files_df = listing.list_files(spark, f"{root}/source/{dir_count}").select(
            "path", "byte_count"
        )
        assert sorted(files_df.collect()) == sorted(
            (f"{i}/a", 1) for i in range(dir_count)
        )
        job_counts.append(job_count(spark) - jobs_before)
    assert job_counts[1] <= job_counts[0] + 2


def test_move_files_on_mount_is_idempotent_and_never_overwrites(spark, site):
    root = f"{site.mount()}/source"
    for name in ("a", "b", "new/b"):
        site.add_file(name, name.encode())
    moves = [(f"{root}/{name}", f"{root}/new/{name}") for name in ("a", "b", "gone")]
    for _ in range(2):
        move_files(frame(spark, moves, "source string, target string"), root)
    files = (path for path in site.source.rglob("[!.]*") if path.is_file())
    contents_by_path = {
        str(path.relative_to(site.source)): path.read_text() for path in files
    }
    assert contents_by_path == {"new/a": "a", "b": "b", "new/b": "new/b"}


def test_loading_many_local_files_triggers_no_listing_job(spark, tmp_path):
    files = [tmp_path / f"{i}.txt" for i in range(12_000)]
    for file in files:
        file.write_text("x")
    jobs_before = job_count(spark)
    scan = load_files(
        spark, spark.read.format("text"), [f"file:{file}" for file in files]
    )
    assert job_count(spark) == jobs_before
    assert scan.count() == len(files)
