import json
import os
import signal
from dataclasses import asdict
from datetime import datetime
from pathlib import Path
from threading import Timer

import pytest

from signalyard.cli import main
from signalyard.settings import load_export_settings, load_ingest_settings
from signalyard.streaming.views import SessionCompleteness
from tests.deployment import Deployment, collect_multiset, messages_of

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def write_text_file(path: Path, text: str) -> str:
    path.write_text(text)
    return str(path)


def test_loads_example_settings(spark):
    assert load_ingest_settings(spark, str(EXAMPLES_DIR / "ingest.yaml")).budget == 5e8
    assert (
        load_export_settings(spark, str(EXAMPLES_DIR / "export.yaml")).sink.kind
        == "folder"
    )


def test_loads_legacy_settings_files(spark, tmp_path):
    yaml_text = """
        inputDir: in/
        inputDbCat: cat
        outputDir: lake
        outputDbCat: done
        outputSignalMap: map
        tmpDir: tmp
        sessionIDColNameDbCat: trip
        moduleColName: bus
        filesizeColName: rows
        maxBatchSizeMillonOfMessages: 100000000000000
        minBatchTimeSeconds: 7"""
    settings = load_ingest_settings(
        spark, write_text_file(tmp_path / "old.yaml", yaml_text)
    )
    assert (
        settings.ledger_path,
        settings.id_col,
        settings.signal_col,
        settings.size_col,
    ) == (
        "done",
        "trip",
        "bus",
        "rows",
    )
    assert (settings.budget, settings.interval_seconds, settings.csv_escape) == (
        1e20,
        7,
        "\\",
    )

    yaml_text = """
        inputDir: lake
        checkpointLocation: c
        tableReferenceSink: p:d.t
        timeColName: event_time
        proxyHost: None
        bigQueryGcsBucket: b"""
    sink = load_export_settings(
        spark, write_text_file(tmp_path / "export.yaml", yaml_text)
    ).sink
    assert (sink.kind, sink.options) == (
        "stream",
        {"table": "p:d.t", "temporaryGcsBucket": "b"},
    )


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"bugdet": 1}, "unknown settings"),
        ({"budget": -1}, "negative"),
        ({"map_path": "x", "lake_path": "x/"}, "folder each"),
    ],
)
def test_rejects_invalid_settings(spark, site, change, message):
    with pytest.raises(ValueError, match=message):
        load_ingest_settings(
            spark,
            write_text_file(
                site.root / "s.json", json.dumps(asdict(site.settings()) | change)
            ),
        )


def test_routine_commands_end_to_end(spark, site, capsys):
    site.add_sessions({"a": messages_of("a", 4)})
    site.add_catalog([("late", "late.avro", "1")])
    ingest_config = write_text_file(
        site.root / "ingest.json", json.dumps(asdict(site.settings()))
    )
    paths = {
        "lake_path": site.lake,
        "checkpoint_path": site.root / "state",
        "target": site.root / "target",
    }
    export_config = write_text_file(
        site.root / "export.toml",
        "".join(f'{key} = "{path}"\n' for key, path in paths.items()),
    )

    def run_and_read(*args: str):
        output_path = site.root / f"result-{len(list(site.root.iterdir()))}"
        assert main([*args, "--output", str(output_path)]) == 0
        return spark.read.parquet(str(output_path))

    assert (
        main(["ingest", ingest_config, "--once"])
        == main(["export", export_config, "--once"])
        == main(["audit", ingest_config])
        == 0
    )
    assert (
        "check_name=ledger, expected_rows=2, actual_rows=1" in capsys.readouterr().out
    )
    assert run_and_read("reconcile", export_config).count() == 0
    assert run_and_read("read", str(site.lake), "rpm").count() == 2
    assert main(["read", str(site.lake), "rpm"]) == 0
    assert [
        json.loads(line)["value"] for line in capsys.readouterr().out.splitlines()
    ] == ["1", "3"]
    assert set(
        collect_multiset(
            run_and_read("report", "reconcile_session_counts", ingest_config)
        )
    ) == {
        ("a", 4.0, 4, 0, 4, True, True),
        ("late", 1.0, 0, 0, 0, False, False),
    }
    (lag_row,) = run_and_read("report", "ingestion_lag", ingest_config).collect()
    assert lag_row.row_count == 4 and site.lake_files()[0].name.startswith(
        f"{lag_row.written_at:%Y%m%dT%H%M%S%f}"
    )
    assert collect_multiset(
        run_and_read("report", "lake_partition_stats", ingest_config).select(
            "file_count"
        )
    ) == {(1,): 2}
    assert (
        main(
            ["follow", "completeness", ingest_config, str(site.root / "view"), "--once"]
        )
        == 0
    )
    assert (
        SessionCompleteness(str(site.root / "view"), None).read(spark).first().status
        == "complete"
    )

    site.add_lake_file(messages_of("a", 1), folder=5)
    assert main(["audit", ingest_config]) == 1
    assert main(["rebuild-map", ingest_config]) == 0 and site.map_names() == [
        "rpm",
        "speed",
        "speed",
    ]
    repair_df = run_and_read(
        "report",
        "repair_lake",
        ingest_config,
        "--write-to",
        str(site.root / "repaired"),
    )
    assert set(collect_multiset(repair_df)) == {("a", 5, 0, 1, 4)}
    with pytest.raises(SystemExit, match="--cutoff and --write-to"):
        main(["report", "expire_old_sessions", ingest_config])


def test_migrate_follow_restore_and_roll_back_commands(spark, site, capsys):
    (site.root / "new").mkdir()
    new_site = Deployment(spark, site.root / "new")
    site.add_lake_file(messages_of("old", 1), written_at=datetime(2024, 3, 1))
    new_site.add_sessions({"a": messages_of("a", 2)})
    old_config, new_config = (
        write_text_file(s.root / "s.json", json.dumps(asdict(s.settings())))
        for s in (site, new_site)
    )

    assert (
        main(["adopt", old_config])
        == main(["migrate", old_config, new_config])
        == main(["damaged", new_config])
        == 0
    )
    view_path = str(site.root / "view")
    assert (
        main(
            ["follow", "completeness", new_config, view_path, "--once", "--by-batches"]
        )
        == 0
    )
    assert main(["restore", str(new_site.lake), str(site.root / "restored")]) == 0
    assert main(["roll-back", new_config, "2024-03-02"]) == 0

    status_df = (
        SessionCompleteness(view_path, None)
        .read(spark)
        .select("db_catalog_key", "status")
    )
    assert dict(status_df.collect()) == {"a": "complete", "old": "unlisted"}
    assert len(list(site.root.glob("restored/sessions/*/*.avro"))) == 2
    assert capsys.readouterr().out.splitlines() == ["listed 1 files", '{"id":"a"}']
    assert new_site.lake_rows() == site.lake_rows()


def test_sigterm_stops_running_job(spark, site):
    settings = {
        "lake_path": str(site.lake),
        "checkpoint_path": str(site.root / "state"),
        "target": str(site.root / "t"),
    }
    original_handler = signal.getsignal(signal.SIGTERM)

    def terminate_once_running():
        if signal.getsignal(signal.SIGTERM) is original_handler:
            Timer(0.2, terminate_once_running).start()
        else:
            os.kill(os.getpid(), signal.SIGTERM)

    Timer(0.2, terminate_once_running).start()
    assert (
        main(
            ["export", write_text_file(site.root / "export.json", json.dumps(settings))]
        )
        == 0
    )
    assert spark.streams.active == []
