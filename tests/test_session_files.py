"""Tests for validating, listing and scanning session files. All file corruption is synthetic."""

import io
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name
from signalyard.sources import avro_container as container
from signalyard.sources import sessions
from signalyard.sources.access import Access
from signalyard.sources.listing import list_files, list_session_files
from signalyard.sources.scans import shares, union_by_name
from tests.avro_files import SYNC_MARKER, avro_bytes, record
from tests.deployment import collect_multiset, frame, messages_of

ROWS = messages_of("a", 10)


def check_framing_of_bytes(
    content: bytes, count_records: bool = True
) -> container.FramingResult:
    return container.check_framing(io.BytesIO(content), len(content), count_records)


@pytest.mark.parametrize("count_records", [False, True])
@pytest.mark.parametrize("codec", ["null", "deflate"])
def test_truncated_file_is_valid_only_at_block_boundary(codec, count_records):
    content = avro_bytes(ROWS, codec=codec)
    for length in range(len(container.MAGIC), len(content) + 1):
        expected = (
            container.OK
            if content[:length].endswith(SYNC_MARKER)
            else container.DAMAGED
        )
        assert (
            check_framing_of_bytes(content[:length], count_records).status == expected
        )
    assert (
        check_framing_of_bytes(content).codec,
        check_framing_of_bytes(content).record_count,
    ) == (codec, 10)


@given(st.binary(max_size=80), st.integers(0, 400))
def test_framing_check_handles_arbitrary_bytes(noise, prefix_length):
    content = avro_bytes(ROWS)[:prefix_length] + noise
    assert check_framing_of_bytes(content).status in (
        container.OK,
        container.EMPTY,
        container.NOT_AVRO,
        container.DAMAGED,
    )


def test_only_block_scan_detects_missing_bytes_mid_file():
    content = avro_bytes(ROWS)
    corrupted = content[:-100] + content[-90:]
    assert (
        check_framing_of_bytes(corrupted, False).status,
        check_framing_of_bytes(corrupted, True).status,
    ) == (container.OK, container.DAMAGED)


def test_probe_reports_why_session_is_unreadable(spark, site):
    valid_avro = avro_bytes(ROWS)
    files = {
        "a.avro": valid_avro,
        "cut": valid_avro[:-3],
        "text": b"plain",
        "empty": b"",
        "_hidden": valid_avro,
    }
    files |= {
        "day/1.avro": valid_avro,
        "day/2.avro": valid_avro,
        "day/_SUCCESS": b"",
        "day/.3.avro": b"",
    }
    files |= {"day/4.avro.tmp": b"", "day/deep/5.avro": b"", "day2/1.avro": b""}
    files |= {
        "mixed/1.avro": valid_avro,
        "mixed/2.avro": b"plain",
        "hollow/_SUCCESS": b"",
    }
    for path, content in files.items():
        site.add_file(path, content)
    ready_paths = ["a.avro", "day", "day/", "/a.avro", "_hidden"]
    expected = dict.fromkeys(ready_paths, "ready") | {"cut": "damaged"}
    expected |= dict.fromkeys(["text", "empty", "mixed"], "not_avro")
    expected |= dict.fromkeys(
        ["gone", "hollow", "", "../source/a.avro", "a\0", "a.avro/x"], "file_missing"
    )
    paths = frame(spark, [(path,) for path in expected], "path string")
    probed = {
        row.path: row
        for row in sessions.probe_sessions(paths, f"{site.source}/").collect()
    }
    assert {path: row.status for path, row in probed.items()} == expected
    assert (len(probed["day"].files), probed["mixed"].bad_file) == (2, "2.avro")
    exact_df = sessions.probe_sessions(paths, f"{site.source}/", exact_paths=True)
    assert {row.path for row in exact_df.filter("status = 'ready'").collect()} == {
        "a.avro",
        "day",
        "_hidden",
    }


def test_storage_error_is_not_reported_as_missing_file(spark, site, monkeypatch):
    def raise_throttling_error(store, path, count_records):
        raise OSError("slow down")

    site.add_file("a.avro", avro_bytes(ROWS))
    paths = frame(spark, [("a.avro",)], "path string")
    monkeypatch.setattr(container, "check_file", raise_throttling_error)
    assert (
        sessions.probe_sessions(paths, f"{site.source}/").first().status
        == "unreachable"
    )
    with pytest.raises(OSError, match="a.avro"):
        sessions.read_session_messages(paths, f"{site.source}/")


def test_task_storage_options_come_from_spark_session_config(spark):
    # Dummy credentials for testing.
    s3_conf = {"fs.s3a.access.key": "general", "fs.s3a.bucket.logs.access.key": "own"}
    s3_conf |= {"fs.s3a.secret.key": "secret", "fs.s3a.endpoint": "store.example.org"}
    session = spark.newSession()
    for name, value in s3_conf.items():
        session.conf.set(name, value)
    access = Access.of(session)
    common_options = {"secret_key": "secret", "endpoint_override": "store.example.org"}
    assert access.s3_options("logs") == common_options | {"access_key": "own"}
    assert access.s3_options("other") == common_options | {"access_key": "general"}
    assert "secret" not in repr(access)


def test_source_root_can_be_any_path_prefix(spark, site):
    site.add_file("log-1.avro", avro_bytes(ROWS))
    for root, path in [
        (str(site.source), "/log-1.avro"),
        (f"file:{site.source}/log-", "1.avro"),
    ]:
        assert (
            sessions.read_session_messages(
                frame(spark, [(path,)], "path string"), root
            ).count()
            == 10
        )


def test_files_with_special_characters_are_read_once_per_session_in_bounded_scans(
    spark, site
):
    names = [
        "a b",
        "a+b",
        "100%",
        "%41",
        "x[1]",
        "{a,b}",
        "*",
        "q?",
        "温度#1",
        "k=v/f",
        "back\\slash",
    ]
    for name in names:
        site.add_file(name, avro_bytes(messages_of(name, 2)))
    sessions_df = frame(
        spark, [*enumerate(names), (99, names[0])], "id int, path string"
    )
    ready = sessions.materialize_sessions(
        sessions.probe_sessions(sessions_df, f"{site.source}/")
    )
    scans = list(
        sessions.scan_sessions(ready, labels={"session": "id"}, files_per_scan=4)
    )
    df = union_by_name(scans).select("session", "db_catalog_key")
    assert len(scans) > 1
    assert collect_multiset(df) == Counter([*enumerate(names), (99, names[0])] * 2)


@pytest.mark.parametrize("file_count, per_scan", [(3, 1), (12, 2)])
def test_small_file_list_is_split_evenly_across_scans(spark, file_count, per_scan):
    files = frame(spark, zip(map(str, range(file_count))), "path string")
    chunks = [collect_multiset(chunk) for chunk in shares(files, file_count, per_scan)]
    assert {chunk.total() for chunk in chunks} == {per_scan}
    assert sum(chunks[1:], chunks[0]) == collect_multiset(files)
    assert list(shares(files.limit(0), file_count, per_scan)) == []


def test_conflicting_column_types_are_merged_without_data_loss(spark, site):
    def build_origin_schema(**fields):
        return record("Origin", fields)

    site.add_file(
        "1",
        avro_bytes(
            [("G3", 1, ("can",))],
            {
                "value": "string",
                "n": "int",
                "origin": build_origin_schema(bus="string"),
            },
        ),
    )
    site.add_file(
        "2",
        avro_bytes(
            [((7, 2), 2**40, 5)],
            {
                "origin": build_origin_schema(frame="int", bus="int"),
                "n": "long",
                "value": "int",
            },
        ),
    )
    site.add_file("3", avro_bytes([("x",)], {"value": "string"}))
    paths = frame(spark, zip("123"), "path string")
    df = sessions.read_session_messages(paths, f"{site.source}/", files_per_scan=1)
    assert not any(str(site.source) in file for file in df.inputFiles())
    assert set(
        collect_multiset(df.select("value", "n", "origin.bus", "origin.frame"))
    ) == {
        ("G3", 1, "can", None),
        ("5", 2**40, "2", 7),
        ("x", None, None, None),
    }
    explicit_schema_df = sessions.read_session_messages(
        paths, f"{site.source}/", "n string, absent int"
    )
    assert set(collect_multiset(explicit_schema_df.select("n", "absent"))) == {
        ("1", None),
        (str(2**40), None),
        (None, None),
    }


def test_scan_reuses_probed_schema_without_rereading_header(spark, site):
    fields = {"day": {"type": "int", "logicalType": "date"}, "odd-name": "bytes"}
    site.add_file(
        "1", avro_bytes([], fields | {"origin": record("Origin", {"bus": "string"})})
    )
    expected = sessions.read_avro(spark, [f"{site.source}/1"]).schema
    ready = sessions.validate_sessions(
        frame(spark, [("1",)], "path string"), f"{site.source}/"
    )
    site.add_file("1", b"no header any more")
    assert next(sessions.scan_sessions(ready)).schema == expected


def test_listing_includes_all_files_except_checksums(spark, site):
    paths = {f"{i % 1100}/deep/{i}" for i in range(1200)}
    paths |= {"top", "_temporary/x", "7/.x.crc"}
    for path in [*paths, ".top.crc"]:
        site.add_file(path, b"" if path == "top" else b"<html/>")
    listing = list_session_files(spark, str(site.source)).select(
        "path", "byte_count", "magic"
    )
    assert collect_multiset(listing) == Counter(
        (p, 0, b"") if p == "top" else (p, 7, b"<htm") for p in paths
    )


def test_small_date_partitioned_tree_is_listed_by_multiple_tasks(spark, site):
    for day in range(30):
        site.add_file(f"2024/03/{day:02d}/a.avro", b"")
    listing = list_files(spark, str(site.source))
    assert listing.count() == 30
    assert len(listing.select(input_file_name()).distinct().collect()) > 1


@pytest.fixture(params=["direct", "mounted"])
def delivery(site, request):
    nested_fields = {
        "value": "int",
        "origin": record("Origin", {"bus": "string"}),
        "flags": {"type": "array", "items": "string"},
    }
    deflated = avro_bytes(ROWS, codec="deflate")
    files = {
        "plain": avro_bytes([*ROWS, ("a", None, "", None)]),
        "nested": avro_bytes(
            [(1, ("can",), []), (None, None, None)], nested_fields, "deflate"
        ),
        "no-records": avro_bytes([]),
        "_hidden": b"",
        "empty": b"",
        "short": b"Obj",
        # Synthetic corruption: a truncated file, and a file with zeroed bytes inside a block.
        "cut": deflated[:-20],
        "garbled": deflated[:-40] + bytes(20) + deflated[-20:],
    }
    for path, content in files.items():
        site.add_file(path, content)
    return str(site.source) if request.param == "direct" else f"{site.mount()}/source"
