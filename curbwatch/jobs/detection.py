"""End-to-end batch detection of speed and time violations from policies and historical events."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbwatch.functions.readings import has_vehicle_and_timestamp
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.policies import ignored_policies
from curbwatch.operators.versions import PolicyTimeline
from curbwatch.operators.violations import (
    Mode,
    detect_violations,
    detect_violations_as_of,
)
from curbwatch.plans.concurrency import run_concurrently
from curbwatch.settings import DEFAULT_TIMING, Timing
from curbwatch.sources.sinks import Outputs

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DetectionResult:
    """The output of a detection run and a summary of its excluded inputs.

    Attributes:
        violations: The speed and time outputs, read back as one DataFrame.
        ignored_policies: The position, ID and ``reason`` of each invalid policy entry or version.
        n_unusable_events: The number of events missing a vehicle ID or timestamp.
    """

    violations: DataFrame
    ignored_policies: DataFrame
    n_unusable_events: int


def publish_detection(
    detect: Callable[[], DataFrame],
    events: DataFrame,
    invalid_policies: DataFrame,
    outputs: Outputs,
) -> DetectionResult:
    """Write the violations returned by ``detect`` while concurrently reporting on invalid inputs."""
    result = DetectionResult(
        *run_concurrently(
            events.sparkSession,
            lambda: outputs.write_by_type("violations", detect()),
            lambda: outputs.write("ignored_policies", invalid_policies),
            lambda: events.filter(~has_vehicle_and_timestamp()).count(),
        )
    )
    logger.info("Wrote speed and time violations to %s", outputs.path("violations"))
    logger.info(
        "Listed the ignored invalid policies in %s", outputs.path("ignored_policies")
    )
    logger.info(
        "Left out %d events that lack a vehicle or a time", result.n_unusable_events
    )
    return result


def run_detection(
    events: DataFrame,
    policies: DataFrame,
    outputs: Outputs,
    mode: str = Mode.INTENDED,
    timing: Timing = DEFAULT_TIMING,
    enforce: Collection[str] = (),
) -> DetectionResult:
    """Evaluate all events against a single policy list."""
    return publish_detection(
        lambda: detect_violations(
            events, Catalogue.of(policies), mode, timing, enforce
        ),
        events,
        ignored_policies(policies, "entry_no"),
        outputs,
    )


def run_detection_as_of(
    events: DataFrame,
    versions: DataFrame,
    outputs: Outputs,
    mode: str = Mode.INTENDED,
    timing: Timing = DEFAULT_TIMING,
) -> DetectionResult:
    """Evaluate each event against the policy versions in effect at its event time."""
    return publish_detection(
        lambda: detect_violations_as_of(
            events, PolicyTimeline.of(versions), mode, timing
        ),
        events,
        ignored_policies(versions, "version_no"),
        outputs,
    )
