"""Check vehicle telemetry against zone-based speed and dwell-time policies, in batch and streaming jobs."""

from curbwatch.operators.applicability import ALL_CHECKS, Check
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import match_policies, match_updates
from curbwatch.operators.versions import PolicyTimeline
from curbwatch.operators.violations import (
    Mode,
    detect_violations,
    detect_violations_as_of,
)
from curbwatch.session import build_session
from curbwatch.settings import Timing
from curbwatch.sources.json_files import read_events, read_policies
from curbwatch.sources.sinks import Outputs
from curbwatch.sources.tables import Tables

__all__ = [
    "ALL_CHECKS",
    "Catalogue",
    "Check",
    "Mode",
    "Outputs",
    "PolicyTimeline",
    "Tables",
    "Timing",
    "build_session",
    "detect_violations",
    "detect_violations_as_of",
    "match_policies",
    "match_updates",
    "read_events",
    "read_policies",
]
