"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from curbwatch import schemas
from curbwatch.jobs import corrections, detection, exports, uploads
from curbwatch.jobs.incremental import IncrementalDetector
from curbwatch.jobs.policy_store import (
    PolicyStore,
    load_validated_catalogue,
    publish_policy_list,
)
from curbwatch.operators.applicability import Check
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.violations import VIOLATION_COLUMNS, Mode
from curbwatch.queries import (
    estimates,
    files,
    matches,
    policies,
    reports,
    streams,
    violations,
)
from curbwatch.session import build_session
from curbwatch.settings import (
    DAY_MS,
    DEFAULT_TIMING,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    Timing,
)
from curbwatch.sources.feeds import read_policy_feed_files, stream_event_files
from curbwatch.sources.json_files import read_events, read_files, read_policies
from curbwatch.sources.keyed_table import KeyedTable
from curbwatch.sources.sinks import Outputs
from curbwatch.streaming.dashboard import PolicyCountStream, VehicleStateStream
from curbwatch.streaming.ingest import IngestStream
from curbwatch.streaming.intake import FileStager
from curbwatch.streaming.job import StreamJob
from curbwatch.streaming.no_wait import NoWaitViolationStream
from curbwatch.streaming.notices import (
    JsonNoticeStream,
    MatchNoticeStream,
    TimeoutStream,
)
from curbwatch.streaming.violations import (
    JsonViolationStream,
    LivePolicyViolationStream,
    MatchUpdateStream,
    OverstayAlertStream,
    ViolationStream,
)

Arguments = argparse.Namespace

_DURATION_UNITS = {"ms": 1, "s": SECOND_MS, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}


def duration_ms(text: str) -> int:
    """Parse a duration such as ``90s``, ``10m`` or ``2d`` into milliseconds."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if match is None:
        raise argparse.ArgumentTypeError(
            f"not a duration such as 90s, 10m or 2d: {text}"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


def _timing(args: Arguments) -> Timing:
    return Timing(args.gap, args.timeout, args.tolerance)


def _catalogue(spark: SparkSession, args: Arguments) -> Catalogue:
    return load_validated_catalogue(
        read_policies(spark, args.policies, args.policy_format), Outputs(args.output)
    )


def _read_policy_versions(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.POLICY_VERSIONS_SCHEMA).parquet(args.policy_feed)


def _policy_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.policy_format == "json":
        return read_policy_feed_files(spark, args.policy_feed, args.by_file_times)
    return _read_policy_versions(spark, args)


def _read_event_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.source_format == "json":
        return stream_event_files(spark, args.source, args.by_file_times)
    return _whole_writes(spark, args, schemas.EVENTS_SCHEMA)


def _whole_writes(spark: SparkSession, args: Arguments, schema: str) -> DataFrame:
    stager = FileStager(
        spark,
        f"{args.output}/intake",
        source=args.source,
        schema=schema,
        has_ended=args.until == "end",
    )
    if args.until == "stopped":
        stager.start(stager.files(), f"{args.interval} milliseconds")
    else:
        stager.catch_up(stager.files())
    return stager.inbox.stream()


def _load_violation_table(spark: SparkSession, args: Arguments) -> KeyedTable:
    table = corrections.open_violation_table(spark, args.output)
    if args.start_from and not table.labels():
        table.replace(
            spark.read.parquet(args.start_from).select(*VIOLATION_COLUMNS), "import"
        )
    return table


def detect(spark: SparkSession, args: Arguments) -> None:
    """Detect violations in stored events using a single policy list."""
    events = read_events(spark, args.events, args.event_format)
    policy_entries = read_policies(spark, args.policies, args.policy_format)
    outputs = Outputs(args.output, args.output_format)
    detection.run_detection(
        events, policy_entries, outputs, args.mode, _timing(args), args.enforce
    )


def detect_as_of(spark: SparkSession, args: Arguments) -> None:
    """Detect violations in stored events using the policy versions in effect at event time."""
    events = read_events(spark, args.events, args.event_format)
    outputs = Outputs(args.output, args.output_format)
    detection.run_detection_as_of(
        events, _policy_feed(spark, args), outputs, args.mode, _timing(args)
    )


def detect_uploads(spark: SparkSession, args: Arguments) -> None:
    """Load directories of JSON array files, report malformed files, and write all fired windows."""
    event_files = read_files(spark, args.events)
    policy_files = read_files(spark, args.policies)
    uploads.run_detection_from_files(
        event_files, policy_files, Outputs(args.output), _timing(args), args.strict
    )


def replay_uploads(spark: SparkSession, args: Arguments) -> None:
    """Replay directories of JSON array files in event-time order and publish fired windows as JSON Lines."""
    event_files = read_files(spark, args.events)
    policy_files = read_files(spark, args.policies)
    uploads.replay_files(
        event_files, policy_files, args.output, _timing(args), args.batches
    )


def import_events(spark: SparkSession, args: Arguments) -> None:
    """Parse a directory of JSON array files into a typed event table and report malformed files."""
    uploads.load_event_files(
        read_files(spark, args.events), Outputs(args.output), args.strict
    )


def validate(spark: SparkSession, args: Arguments) -> None:
    """Validate a policy list, writing the entries in force and the rejected entries with their reasons."""
    publish_policy_list(
        read_policies(spark, args.policies, args.policy_format), Outputs(args.output)
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Export another job's violations as JSON Lines."""
    exports.export_violations(spark.read.parquet(args.violations), args.output)


def load_events(spark: SparkSession, args: Arguments) -> None:
    """Apply an incremental load of events to a stored violation table."""
    detector = IncrementalDetector(
        spark, args.output, _catalogue(spark, args), _timing(args)
    )
    detector.apply(args.load_id, read_events(spark, args.events))


def load_policies(spark: SparkSession, args: Arguments) -> None:
    """Upsert one load of policy versions into a stored catalogue."""
    PolicyStore(spark, args.output).upsert(
        args.load_id, _read_policy_versions(spark, args)
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill a stored violation table by applying the feed's latest policy versions retroactively."""
    policy_entries = read_policies(spark, args.policies, args.policy_format)
    corrected_catalogue = corrections.build_corrected_catalogue(
        policy_entries, _policy_feed(spark, args)
    )
    table = _load_violation_table(spark, args)
    events = read_events(spark, args.events)
    corrections.backfill_violations(
        table, events, Catalogue.of(policy_entries), corrected_catalogue, _timing(args)
    )


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Reconcile a stored violation table with the events that a streaming job excluded."""
    table = _load_violation_table(spark, args)
    events = read_events(spark, args.events)
    excluded_events = read_events(spark, args.set_aside) if args.set_aside else None
    corrections.reconcile_late_events(
        table, events, _catalogue(spark, args), _timing(args), excluded_events
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a directory of tables and write the result."""
    Outputs(args.output, args.output_format).write(
        args.name, _QUERIES[args.name](spark, args.tables)
    )


def stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest raw queue messages into a deduplicated event table and quarantine invalid messages."""
    _run_stream(
        IngestStream(spark, args.output),
        _whole_writes(spark, args, schemas.MESSAGES_SCHEMA),
        args,
    )


def _run_stream(job: StreamJob, source: DataFrame, args: Arguments) -> None:
    if args.until == "stopped":
        job.start(source, f"{args.interval} milliseconds")
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(source)
    if args.until == "end":
        job.finish()


def _build_stream_command(kind: type[StreamJob]) -> tuple[Callable, list[str]]:
    """Return the command handler for an event streaming job and the CLI options derived from the job's fields."""
    fields = {
        name: _JOB_FIELDS[name]
        for name in inspect.signature(kind).parameters
        if name in _JOB_FIELDS
    }

    def run(spark: SparkSession, args: Arguments) -> None:
        job = kind(
            spark,
            args.output,
            **{name: build(spark, args) for name, (build, _) in fields.items()},
        )
        _run_stream(job, _read_event_stream(spark, args), args)

    run.__doc__ = kind.__doc__
    job_options = (option for _, options in fields.values() for option in options)
    return run, [*_STREAM_OPTIONS, "--source-format", "--by-file-times", *job_options]


_QUERIES = {
    name: function
    for module in (estimates, files, matches, policies, reports, streams, violations)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "name": {
        "choices": sorted(_QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--output": {
        "required": True,
        "help": "the folder under which the job keeps all that it writes",
    },
    "--output-format": {"choices": ["parquet", "json", "noop"], "default": "parquet"},
    "--tables": {
        "required": True,
        "help": "a folder with one <name>.parquet per table",
    },
    "--events": {"required": True, "help": "the events to judge"},
    "--event-format": {"choices": ["parquet", "json", "jsonl"], "default": "parquet"},
    "--policies": {"required": True, "help": "the policy list"},
    "--policy-format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--policy-feed": {"required": True, "help": "the feed of policy versions"},
    "--gap": {
        "type": duration_ms,
        "default": DEFAULT_TIMING.gap_ms,
        "help": "the longest pause in a session (10m)",
    },
    "--timeout": {
        "type": duration_ms,
        "default": DEFAULT_TIMING.timeout_ms,
        "help": "the longest silence (2d)",
    },
    "--tolerance": {
        "type": duration_ms,
        "default": DEFAULT_TIMING.tolerance_ms,
        "help": "the longest delay (10m)",
    },
    "--mode": {"type": Mode, "choices": list(Mode), "default": Mode.INTENDED},
    "--enforce": {"type": Check, "choices": list(Check), "nargs": "+", "default": ()},
    "--strict": {"action": "store_true", "help": "fail on a malformed file"},
    "--load-id": {"required": True, "help": "a name for this load, such as its date"},
    "--violations": {"required": True, "help": "another job's violations output"},
    "--start-from": {
        "help": "violations that another job wrote, to fill the stored table with if it is new"
    },
    "--set-aside": {
        "help": "a continuous job's set_aside output; by default, the late events"
    },
    "--source": {"required": True, "help": "the folder of files to follow"},
    "--source-format": {"choices": ["parquet", "json"], "default": "parquet"},
    "--interval": {
        "type": duration_ms,
        "default": MINUTE_MS,
        "help": "the time between batches (1m)",
    },
    "--batches": {
        "type": int,
        "default": 3,
        "help": "into how many batches to cut the replay (3)",
    },
    "--by-file-times": {
        "action": "store_true",
        "help": "time JSON files by their last change; by default events are on time and policies apply from the start",
    },
    "--until": {
        "choices": ["stopped", "caught-up", "end"],
        "default": "stopped",
        "help": "run until stopped, until caught up, or until caught up and then close all that is open",
    },
}
_POLICY_LIST_OPTIONS = ("--policies", "--policy-format")
_POLICY_FEED_OPTIONS = ("--policy-feed", "--policy-format", "--by-file-times")
_STREAM_OPTIONS = ("--source", "--interval", "--until")
_TIMING_OPTIONS = ("--gap", "--timeout", "--tolerance")
_DETECTION_OPTIONS = (
    "--events",
    "--event-format",
    "--output-format",
    "--mode",
    *_TIMING_OPTIONS,
)

# Maps each streaming job field to its factory function and the CLI options it needs.
_JOB_FIELDS = {
    "catalogue": (_catalogue, _POLICY_LIST_OPTIONS),
    "policy_feed": (
        lambda spark, args: partial(_policy_feed, spark, args),
        _POLICY_FEED_OPTIONS,
    ),
    "timing": (lambda _, args: _timing(args), _TIMING_OPTIONS),
    "mode": (lambda _, args: args.mode, ["--mode"]),
    "enforce": (lambda _, args: args.enforce, ["--enforce"]),
}

_COMMANDS = {
    "detect": (detect, [*_DETECTION_OPTIONS, *_POLICY_LIST_OPTIONS, "--enforce"]),
    "detect-as-of": (detect_as_of, [*_DETECTION_OPTIONS, *_POLICY_FEED_OPTIONS]),
    "detect-uploads": (
        detect_uploads,
        ["--events", "--policies", "--strict", *_TIMING_OPTIONS],
    ),
    "replay-uploads": (
        replay_uploads,
        ["--events", "--policies", "--batches", *_TIMING_OPTIONS],
    ),
    "import-events": (import_events, ["--events", "--strict"]),
    "validate": (validate, _POLICY_LIST_OPTIONS),
    "export": (export, ["--violations"]),
    "load-events": (
        load_events,
        ["--events", "--load-id", *_POLICY_LIST_OPTIONS, *_TIMING_OPTIONS],
    ),
    "load-policies": (load_policies, ["--policy-feed", "--load-id"]),
    "backfill": (
        backfill,
        [
            "--events",
            *_POLICY_LIST_OPTIONS,
            *_POLICY_FEED_OPTIONS,
            "--start-from",
            *_TIMING_OPTIONS,
        ],
    ),
    "reconcile": (
        reconcile,
        [
            "--events",
            *_POLICY_LIST_OPTIONS,
            "--start-from",
            "--set-aside",
            *_TIMING_OPTIONS,
        ],
    ),
    "stream-ingest": (stream_ingest, _STREAM_OPTIONS),
    "stream-updates": _build_stream_command(MatchUpdateStream),
    "stream-violations": _build_stream_command(ViolationStream),
    "stream-violations-json": _build_stream_command(JsonViolationStream),
    "stream-live": _build_stream_command(LivePolicyViolationStream),
    "stream-no-wait": _build_stream_command(NoWaitViolationStream),
    "stream-alerts": _build_stream_command(OverstayAlertStream),
    "stream-timeouts": _build_stream_command(TimeoutStream),
    "stream-notices": _build_stream_command(MatchNoticeStream),
    "stream-notices-json": _build_stream_command(JsonNoticeStream),
    "stream-counts": _build_stream_command(PolicyCountStream),
    "stream-vehicles": _build_stream_command(VehicleStateStream),
    "query": (query, ["name", "--tables", "--output-format"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "curbwatch", description="Check vehicle telemetry against zone policies."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        summary = handler.__doc__.splitlines()[0].replace("``", "'")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in dict.fromkeys((*options, "--output")):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbwatch").setLevel(logging.INFO)
    args.run(build_session(), args)
