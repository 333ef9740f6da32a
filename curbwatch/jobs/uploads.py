"""Jobs that process uploaded JSON array files, read from a table or from a directory with ``read_files``."""

from dataclasses import replace

from pyspark.sql import DataFrame

from curbwatch.jobs.detection import DetectionResult, publish_detection
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.policies import ignored_policies
from curbwatch.operators.violations import fired_windows
from curbwatch.plans.concurrency import run_concurrently
from curbwatch.settings import DEFAULT_TIMING, Timing
from curbwatch.sources.feeds import with_zero_arrival_delay
from curbwatch.sources.json_files import (
    ParsedFiles,
    with_upload_order,
    parse_event_files,
    parse_policy_files,
)
from curbwatch.sources.sinks import Outputs
from curbwatch.streaming.replay import replay
from curbwatch.streaming.violations import JsonViolationStream


def _write_parsed_files(
    parsed: ParsedFiles, outputs: Outputs, output_name: str, strict: bool
) -> ParsedFiles:
    if strict:
        parsed.raise_if_malformed()
    stored = replace(parsed, entries=outputs.write(output_name, parsed.entries))
    outputs.write(f"{output_name}_malformed", stored.malformed)
    return stored


def load_event_files(
    files: DataFrame, outputs: Outputs, strict: bool = False
) -> ParsedFiles:
    """Write the parsed ``events`` and list malformed files in ``events_malformed``, or raise on them if ``strict``."""
    return _write_parsed_files(parse_event_files(files), outputs, "events", strict)


def load_policy_files(
    files: DataFrame, outputs: Outputs, strict: bool = False
) -> ParsedFiles:
    """Write the parsed ``policies`` and list malformed files in ``policies_malformed``, or raise on them if ``strict``."""
    return _write_parsed_files(parse_policy_files(files), outputs, "policies", strict)


def run_detection_from_files(
    event_files: DataFrame,
    policy_files: DataFrame,
    outputs: Outputs,
    timing: Timing = DEFAULT_TIMING,
    strict: bool = False,
) -> DetectionResult:
    """Run end-to-end detection on files and write all fired windows, with ``confirmed`` true for actual violations.

    Upload order is used as arrival order, so a window's first event is identified by file ID and entry number.
    """
    events, policies = _load_events_and_policies(
        event_files, policy_files, outputs, strict
    )

    def detect_fired_windows() -> DataFrame:
        return _unpack_first_arrival_no(
            fired_windows(events, Catalogue.of(policies), timing)
        )

    return publish_detection(
        detect_fired_windows, events, ignored_policies(policies, "entry_no.*"), outputs
    )


def replay_files(
    event_files: DataFrame,
    policy_files: DataFrame,
    folder: str,
    timing: Timing = DEFAULT_TIMING,
    n_batches: int = 3,
) -> DataFrame:
    """Replay stored files through ``JsonViolationStream`` using event time only, and return the published windows.

    Events are replayed in event-time order even if files overlap, so none is late and an outlier timestamp cannot
    affect other events. Policies apply from the start. An interrupted replay resumes where it stopped.
    """
    outputs = Outputs(folder)
    events, policies = _load_events_and_policies(
        event_files, policy_files, outputs, strict=False
    )
    outputs.write("ignored_policies", ignored_policies(policies, "entry_no.*"))
    job = JsonViolationStream(
        events.sparkSession, folder, catalogue=Catalogue.of(policies), timing=timing
    )
    replay(job, with_zero_arrival_delay(events), n_deliveries=n_batches)
    return _unpack_first_arrival_no(job.read("violations"))


def _load_events_and_policies(
    event_files: DataFrame, policy_files: DataFrame, outputs: Outputs, strict: bool
) -> list[DataFrame]:
    return run_concurrently(
        event_files.sparkSession,
        lambda: with_upload_order(
            load_event_files(event_files, outputs, strict).entries, "arrival_no"
        ),
        lambda: with_upload_order(
            load_policy_files(policy_files, outputs, strict).entries, "entry_no"
        ),
    )


def _unpack_first_arrival_no(windows: DataFrame) -> DataFrame:
    first_event_exprs = (
        "first_arrival_no.file_id AS first_file_id",
        "first_arrival_no.entry_no AS first_entry_no",
    )
    return windows.selectExpr(
        "policy_id",
        *first_event_exprs,
        *windows.drop("policy_id", "first_arrival_no").columns,
    )
