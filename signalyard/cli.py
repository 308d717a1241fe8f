"""The command line: `python -m signalyard COMMAND`, or `__main__.py` under spark-submit."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from signalyard.plans import inspection, maintenance
from signalyard.plans.audit import Audit
from signalyard.plans.batches import finish_open_batches
from signalyard.plans.ingest import drain_backlog, run_cycle
from signalyard.plans.ledger import compact_ledger
from signalyard.plans.migration import migrate_site
from signalyard.plans.reconcile import reconcile_target
from signalyard.plans.recovery import recover_interrupted
from signalyard.plans.restore import restore_sessions
from signalyard.plans.rollback import roll_back
from signalyard.plans.salvage import salvage_files
from signalyard.plans.stores import Stores
from signalyard.plans.verdicts import BlockValidationCache
from signalyard.queries import catalog, estimates, lake, messages, series
from signalyard.queries.tables import LiveTables
from signalyard.session import build_session
from signalyard.settings import load_export_settings, load_ingest_settings
from signalyard.sources.batch_lists import register_unlisted_files
from signalyard.sources.lake import read_lake, read_signals, with_written_at
from signalyard.sources.scratch import scratch_scope
from signalyard.sources.targets import Target
from signalyard.streaming import export, views
from signalyard.streaming.ingest import start_ingestion
from signalyard.streaming.jobs import (
    AVAILABLE_NOW,
    RunningJob,
    processing_time_trigger,
    follow_lake,
)
from signalyard.streaming.listed import follow_listed

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (catalog, lake, messages, series, estimates)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_SETTINGS_SUFFIXES = (".yaml", ".yml", ".toml", ".json")
_REPORT_FLAGS = {"cutoff": "--cutoff", "output_path": "--write-to"}
_DERIVED_TABLES = ("windows", "latest", "completeness", "trips", "dedup", "quarantine")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("signalyard").setLevel(logging.INFO)
    spark = build_session(f"signalyard {args.command}", args.master)
    with scratch_scope(spark):
        return args.run(spark, args) or 0


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest sessions, until stopped unless told otherwise."""
    settings = load_ingest_settings(spark, args.settings)
    if args.once:
        run_cycle(spark, settings)
    elif args.drain:
        drain_backlog(spark, settings)
    else:
        _run_until_signalled(start_ingestion(spark, settings))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the lake into the target table."""
    settings = load_export_settings(spark, args.settings)
    trigger = AVAILABLE_NOW if args.once else None
    _run_until_signalled(export.start_export(spark, settings, trigger))


def _audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the integrity checks. Exits with 1 if anything but pending sessions differs."""
    audit = Audit(spark, load_ingest_settings(spark, args.settings))
    if args.output:
        details = {"data": audit.data, "map": audit.signal_map, "ledger": audit.ledger}
        for name, check in details.items():
            check().write.parquet(f"{args.output}/{name}")
    checks = audit.summary().collect()
    for check in checks:
        print(", ".join(f"{name}={value}" for name, value in check.asDict().items()))
    return int(
        any(
            c.extra_rows or (c.missing_rows and c.check_name != "ledger")
            for c in checks
        )
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Complete sessions that are partly in the lake but not in the ledger."""
    recover_interrupted(spark, load_ingest_settings(spark, args.settings))


def _rebuild_map(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the signal map with what the lake holds."""
    settings = load_ingest_settings(spark, args.settings)
    rows = read_lake(
        spark, settings.lake_path, settings.signal_col, [settings.signal_col]
    )
    Stores(spark, settings).signal_map().rebuild(rows)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add to the export's target what it lacks, and report extra rows."""
    settings = load_export_settings(spark, args.settings)
    rows = read_lake(spark, settings.lake_path, columns=settings.columns)
    columns = rows.columns if settings.hash_col else settings.columns
    expected = export.as_exported(rows, columns, settings.time_col)
    _output_result(reconcile_target(expected, settings.sink), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of the lake with the fewest files of bounded size."""
    rows = with_written_at(read_lake(spark, args.lake, columns=None))
    _output_result(maintenance.compact_lake(rows, args.max_rows, args.new_lake), args)


def _compact_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the ledger's files into one, and index its ids. No ingestion may run meanwhile."""
    compact_ledger(spark, load_ingest_settings(spark, args.settings))


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo the ingestion runs from a time on, and list their sessions. Stop other jobs first."""
    if rollback := roll_back(
        spark, load_ingest_settings(spark, args.settings), args.since
    ):
        _output_result(rollback.sessions(), args)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy lake, signal map and ledger to a new site, verify them, and ingest what waits there."""
    old, new = (load_ingest_settings(spark, path) for path in (args.old, args.new))
    migrate_site(spark, old, new)
    drain_backlog(spark, new)


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a lake back into one Avro file per session, with a catalog."""
    restore_sessions(read_lake(spark, args.lake), args.new_folder)


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put the files of other writers on the lake's batch lists. No ingestion may run meanwhile."""
    settings = load_ingest_settings(spark, args.settings)
    finish_open_batches(spark, settings)
    print(f"listed {register_unlisted_files(spark, settings.lake_path)} files")


def _damaged(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the sessions in which ingestion has found a block that can't be decoded."""
    _output_result(
        BlockValidationCache(
            spark, load_ingest_settings(spark, args.settings)
        ).damaged(),
        args,
    )


def _salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the damaged files of a folder without their bad blocks."""
    _output_result(
        salvage_files(spark, args.folder, args.new_folder, args.report), args
    )


def _read(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch signals from the lake by name."""
    _output_result(read_signals(spark, args.lake, args.signals), args)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a folder of raw session files."""
    check = inspection.schema_drift if args.schemas else inspection.inspect_files
    _output_result(check(spark, args.folder), args)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report on a snapshot folder, or on the ingestion that a settings file describes."""
    report = REPORTS[args.name]
    is_live = args.source.endswith(_SETTINGS_SUFFIXES)
    needed = [
        name for name in _REPORT_FLAGS if name in inspect.signature(report).parameters
    ]
    options = {
        name: getattr(args, name)
        for name in _REPORT_FLAGS
        if getattr(args, name) is not None
    }
    if list(options) != needed:
        flags = " and ".join(_REPORT_FLAGS[name] for name in needed)
        raise SystemExit(f"{args.name} needs {flags or 'no option but --output'}")
    source = load_ingest_settings(spark, args.source) if is_live else args.source
    _output_result(report(spark, source, **options), args)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a derived table current from the lake of an ingestion."""
    settings = load_ingest_settings(spark, args.settings)
    follow = follow_listed if args.by_batches else follow_lake
    stream = follow(spark, settings.lake_path, written_at=args.name == "completeness")
    trigger = (
        AVAILABLE_NOW
        if args.once
        else processing_time_trigger(settings.interval_seconds)
    )
    table = f"{args.path}/table"
    checkpoint = f"{args.path}/checkpoint"

    def current_catalog(session: SparkSession) -> DataFrame:
        return LiveTables(session, settings).catalog

    if args.name == "dedup":
        job = export.start_deduplicated_export(stream, table, checkpoint, trigger)
    elif args.name == "quarantine":
        quarantine = Target(f"{args.path}/quarantine")
        job = export.start_export_with_quarantine(
            stream, Target(table), quarantine, checkpoint, trigger
        )
    else:
        view = {
            "windows": views.SignalWindows(args.path),
            "latest": views.LatestValues(args.path, current_catalog),
            "completeness": views.SessionCompleteness(args.path, current_catalog),
            "trips": views.VehicleTrips(args.path, current_catalog),
        }[args.name]
        job = view.start(stream, trigger)
    _run_until_signalled(job)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    elif args.preview is not None:
        result.show(args.preview, truncate=48)
    else:
        # One partition at a time, so that a result of any size can be piped on.
        lines = result.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
        for (line,) in lines.toLocalIterator():
            print(line)


def _run_until_signalled(job: RunningJob) -> None:
    """Wait for a job. SIGTERM and SIGINT let it finish its current batch first."""
    signalled = Event()
    handlers = {
        number: signal.signal(number, lambda *_: signalled.set())
        for number in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        while not job.wait(0.5):
            if signalled.is_set():
                job.stop()
                break
    finally:
        for number, handler in handlers.items():
            signal.signal(number, handler)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="signalyard", description="Ingest, export and analyse signal telemetry."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one from spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *arguments: str, has_result: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for argument in arguments:
            added.add_argument(argument)
        if has_result:
            form = added.add_mutually_exclusive_group()
            form.add_argument(
                "--output", help="write Parquet to this new folder, not JSON lines"
            )
            form.add_argument(
                "--preview", type=int, metavar="N", help="show N rows as a table"
            )
        return added

    extent = command(_ingest, "settings").add_mutually_exclusive_group()
    extent.add_argument("--once", action="store_true", help="run one cycle")
    extent.add_argument(
        "--drain", action="store_true", help="run cycles until one admits nothing"
    )
    command(_export, "settings").add_argument(
        "--once", action="store_true", help="stop when caught up"
    )
    command(_audit, "settings", has_result=True)
    command(_recover, "settings")
    command(_rebuild_map, "settings")
    command(_compact_ledger, "settings")
    command(_roll_back, "settings", has_result=True).add_argument(
        "since",
        type=datetime.fromisoformat,
        help="ISO date or time, in UTC unless it has a zone",
    )
    command(_migrate, "old", "new")
    command(_restore, "lake", "new_folder")
    command(_adopt, "settings")
    command(_damaged, "settings", has_result=True)
    command(_salvage, "folder", "new_folder", "report", has_result=True)
    command(_reconcile, "settings", has_result=True)
    command(_compact, "lake", "new_lake", has_result=True).add_argument(
        "--max-rows", type=int, default=20_000_000, help="most rows in one file"
    )
    command(_read, "lake", has_result=True).add_argument("signals", nargs="+")
    command(_inspect, "folder", has_result=True).add_argument(
        "--schemas", action="store_true", help="compare the files' schemas instead"
    )
    report = command(_report, has_result=True)
    report.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help=", ".join(sorted(REPORTS))
    )
    report.add_argument("source")
    report.add_argument(
        "--write-to",
        dest="output_path",
        help="new folder for what it writes, like a repaired lake",
    )
    report.add_argument(
        "--cutoff", type=float, help="epoch seconds before which sessions expire"
    )
    follow = command(_follow)
    follow.add_argument("name", choices=_DERIVED_TABLES)
    follow.add_argument("settings")
    follow.add_argument("path", help="folder for the table and its checkpoint")
    follow.add_argument(
        "--by-batches", action="store_true", help="go by the lake's batch lists"
    )
    follow.add_argument("--once", action="store_true", help="stop when caught up")
    return parser
