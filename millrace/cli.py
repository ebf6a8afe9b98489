"""Command-line interface: run loaders and monitors as services, inspect their tables, and run built-in jobs."""

import argparse
import inspect
import logging
import signal
import threading
import tomllib
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from millrace.execution import repeating
from millrace.folders import Folder
from millrace.jobs.compaction import Compaction
from millrace.operators.shapes import legacy_format, standard_format
from millrace.plans.catalogue import ready_made_jobs
from millrace.routes import ROW_SHAPES, STANDARD_ROUTES, Pace, Route, load_routes
from millrace.session import build_session
from millrace.sinks.database import DatabaseTarget
from millrace.sinks.quarantine import Quarantine
from millrace.sinks.reports import BatchReports, queue_reports
from millrace.sinks.targets import ConsoleTarget, ParquetTarget, Target
from millrace.sources.broker import KafkaSource, LogSource, MessageSource
from millrace.sources.database import Database
from millrace.sources.tables import SCHEMAS
from millrace.streaming.alarms import VibrationAlarms
from millrace.streaming.faults import FaultContexts
from millrace.streaming.ingest import ChangedSettingsError, Ingestion, Takeover
from millrace.streaming.job import supervise
from millrace.streaming.latest import LatestDevices, LatestMessages
from millrace.streaming.outages import SensorOutages
from millrace.streaming.queued import QueuedIngestion
from millrace.streaming.resends import DistinctContents
from millrace.streaming.sessions import SenderSessions
from millrace.streaming.spool import EnvelopeSpool
from millrace.streaming.wide_table import RegisterTable
from millrace.streaming.windows import SignalWindows

MONITORS = {
    "latest-messages": LatestMessages,
    "latest-devices": LatestDevices,
    "distinct-contents": DistinctContents,
    "signal-windows": SignalWindows,
    "sender-sessions": SenderSessions,
    "vibration-alarms": VibrationAlarms,
    "fault-contexts": FaultContexts,
    "sensor-outages": SensorOutages,
    "register-table": RegisterTable,
    "envelope-spool": EnvelopeSpool,
}


def _read_connection_settings(args: argparse.Namespace, section: str) -> dict[str, str]:
    """A section of the ``--connections`` file, which keeps credentials off the command line."""
    settings = (
        tomllib.loads(args.connections.read_text("utf-8")) if args.connections else {}
    )
    return {name: str(value) for name, value in settings.get(section, {}).items()}


def _source(spark: SparkSession, args: argparse.Namespace) -> MessageSource:
    if args.log:
        return LogSource(Folder(spark, args.log))
    starting_offsets = "earliest" if args.from_earliest else "latest"
    return KafkaSource(
        spark,
        args.kafka,
        starting_offsets,
        extra_options=_read_connection_settings(args, "kafka"),
    )


def _build_target(folder: Folder, args: argparse.Namespace) -> Target:
    if args.target == "database":
        properties = _read_connection_settings(args, "database")
        if "url" not in properties:
            raise SystemExit(
                "--target database needs a --connections file with a url in its [database] section"
            )
        url = properties.pop("url")
        return DatabaseTarget(
            Database(folder.spark, url, properties), adopt=args.adopt_tables
        )
    return ConsoleTarget() if args.target == "console" else ParquetTarget(folder)


def _load_routes(spark: SparkSession, args: argparse.Namespace) -> list[Route]:
    if args.routes_table:
        return load_routes(
            spark.read.schema(SCHEMAS["topic_routes"]).parquet(args.routes_table)
        )
    route_specs = args.route or [
        (route.topic, route.target_table, route.row_shape) for route in STANDARD_ROUTES
    ]
    return [Route(*spec, Pace(args.poll_ms, args.flush_ms)) for spec in route_specs]


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so jobs can finish their current batch before stopping."""
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _build_ingestion(args: argparse.Namespace) -> Ingestion:
    folder = Folder(build_session(), args.out)
    row_format = legacy_format if args.legacy_format else standard_format
    return Ingestion(
        folder,
        _load_routes(folder.spark, args),
        _build_target(folder, args),
        row_format,
        args.confirm_changes,
    )


def _build_compaction(args: argparse.Namespace) -> Compaction:
    return Compaction(args.file_mb * 2**20, args.grace_seconds)


def _ingest(args: argparse.Namespace) -> None:
    """Stream topics into their target tables."""
    ingestion = _build_ingestion(args)
    spark = ingestion.folder.spark
    intervals = Pace(args.poll_ms, args.flush_ms)
    source = _source(spark, args)
    if args.take_over:
        source = Takeover(
            source,
            spark.read.schema(SCHEMAS["offset_commits"]).parquet(args.take_over),
            ingestion.home,
        )
    with _stop_on_signal() as stop_event, ExitStack() as stack:
        if args.compact_every:
            compaction = _build_compaction(args)
            stack.enter_context(
                repeating(
                    spark,
                    lambda: compaction.of_folder(ingestion.home),
                    args.compact_every,
                )
            )
        if not args.queued:
            supervise(ingestion.start(source, continuous=not args.once), stop_event)
        elif args.once:
            QueuedIngestion(ingestion).catch_up(source, intervals, stop_event)
        else:
            QueuedIngestion(ingestion).serve(source, intervals, stop_event)


def _replay(args: argparse.Namespace) -> None:
    """Repair quarantined messages and write their rows as normal ingestion would."""
    _build_ingestion(args).replay()


def _compact(args: argparse.Namespace) -> None:
    """Compact small files in the loaders' tables. Safe to use while the loaders are running."""
    _build_compaction(args).of_folder(Folder(build_session(), args.out))


def _monitor(args: argparse.Namespace) -> None:
    """Keep a monitor's table up to date from the stream."""
    spark = build_session()
    monitor = MONITORS[args.name](Folder(spark, args.out) / args.name)
    with _stop_on_signal() as stop_event:
        supervise(
            [
                monitor.start(
                    _source(spark, args),
                    None if args.once else Pace(args.poll_ms, args.flush_ms),
                )
            ],
            stop_event,
        )


def _peek(args: argparse.Namespace) -> None:
    """Show a monitor's table, or the loaders' counts, queue sizes or quarantine, even while they are running."""
    folder = Folder(build_session(), args.out)
    if args.name in MONITORS:
        df = MONITORS[args.name](folder / args.name).read()
    elif args.name == "counts":
        df = BatchReports(folder).totals()
    elif args.name == "queue":
        df = queue_reports(folder).read().orderBy("flushed_at", ascending=False)
    else:
        df = Quarantine(folder).held_as_text()
    df.show(args.rows, truncate=False)


def _run(args: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables."""
    job = ready_made_jobs()[args.name]
    options = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result_df = job(build_session(), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _list_jobs(args: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in ready_made_jobs().items():
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a live cluster"
    )
    group.add_argument(
        "--log",
        metavar="PATH",
        help="a retained log: a Parquet file, or a folder that receives files",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for checkpoints and tables; use it again to resume",
    )
    parser.add_argument(
        "--connections",
        type=Path,
        metavar="FILE",
        help="TOML file with [kafka] and [database]",
    )
    parser.add_argument(
        "--from-earliest",
        action="store_true",
        help="begin with Kafka's oldest messages",
    )
    parser.add_argument(
        "--poll-ms",
        type=int,
        default=Pace.poll_ms,
        help="how often an idle job asks for messages",
    )
    parser.add_argument(
        "--flush-ms",
        type=int,
        default=Pace.flush_ms,
        help="how often a busy job writes",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is available now, and exit"
    )


def _add_route_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--route",
        nargs=3,
        action="append",
        metavar=("TOPIC", "TABLE", "SHAPE"),
        help=f"SHAPE is {' or '.join(ROW_SHAPES)}; can be repeated; by default the topics ble and plc are routed",
    )
    group.add_argument(
        "--routes-table",
        metavar="PATH",
        help="Parquet table of routes, with their own intervals",
    )
    parser.add_argument(
        "--target", choices=["parquet", "database", "console"], default="parquet"
    )
    parser.add_argument(
        "--adopt-tables",
        action="store_true",
        help="add origin columns to the old loader's tables",
    )
    parser.add_argument(
        "--legacy-format",
        action="store_true",
        help="write the old loader's text format",
    )
    parser.add_argument(
        "--confirm-changes",
        action="store_true",
        help="go on although a topic's settings changed",
    )


def _add_compaction_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--file-mb",
        type=int,
        default=Compaction.file_bytes // 2**20,
        help="size of compacted files",
    )
    parser.add_argument(
        "--grace-seconds",
        type=float,
        default=Compaction.grace_seconds,
        help="how long replaced files stay readable",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed arguments hold the selected command's handler in ``action``."""
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    ingest = add_command("ingest", _ingest)
    _add_stream_options(ingest)
    _add_route_options(ingest)
    ingest.add_argument(
        "--take-over",
        metavar="PATH",
        help="Parquet table of a stopped loader's offset commits",
    )
    ingest.add_argument(
        "--queued",
        action="store_true",
        help="queue messages on disk, to outlast target outages",
    )
    ingest.add_argument(
        "--compact-every",
        type=float,
        metavar="SECONDS",
        help="compact the tables in the background",
    )
    _add_compaction_options(ingest)

    replay = add_command("replay", _replay)
    replay.add_argument(
        "--out", required=True, help="the folder that ingestion was started with"
    )
    replay.add_argument(
        "--connections", type=Path, metavar="FILE", help="TOML file with [database]"
    )
    replay.set_defaults(poll_ms=Pace.poll_ms, flush_ms=Pace.flush_ms)
    _add_route_options(replay)

    compact = add_command("compact", _compact)
    compact.add_argument(
        "--out", required=True, help="the folder that ingestion was started with"
    )
    _add_compaction_options(compact)

    monitor = add_command("monitor", _monitor)
    monitor.add_argument("name", choices=MONITORS)
    _add_stream_options(monitor)

    peek = add_command("peek", _peek)
    peek.add_argument("name", choices=[*MONITORS, "counts", "queue", "quarantine"])
    peek.add_argument(
        "--out", required=True, help="the folder that the job was started with"
    )
    peek.add_argument("--rows", type=int, default=20, help="how many rows to show")

    run = add_command("run", _run)
    run.add_argument(
        "name", choices=ready_made_jobs(), metavar="JOB", help="see the command 'jobs'"
    )
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument(
        "--out",
        help="folder for the tables that the job writes; use it again to resume",
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result here as Parquet instead of showing it",
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to show")

    add_command("jobs", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    try:
        args.action(args)
    except ChangedSettingsError as error:
        raise SystemExit(f"{error} with --confirm-changes") from error
