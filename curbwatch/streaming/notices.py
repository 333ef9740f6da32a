"""Streaming notices for vehicles that time out or match a new policy version."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from curbwatch.functions.clock import add_duration_sql
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.notices import NOTICE_COLUMNS, match_notices, vehicle_timeouts
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.settings import Timing
from curbwatch.sources import wire
from curbwatch.streaming.event_time import (
    EventTimeJob,
    LivePolicyJob,
    BatchContext,
    FinalizedInterval,
)
from curbwatch.streaming.job import StateSnapshot, BatchResult


@dataclass(kw_only=True)
class TimeoutStream(EventTimeJob):
    """Publishes a release notice to ``notices`` when the watermark passes a vehicle's timeout."""

    catalogue: Catalogue

    def due(
        self, interval: FinalizedInterval, state: StateSnapshot
    ) -> DataFrame | None:
        return _get_expiring_events(interval, state, self.timing)

    def settle(self, context: BatchContext, state: StateSnapshot) -> BatchResult:
        notices = vehicle_timeouts(
            context.events, self.catalogue, context.now_ms, self.timing
        )
        return BatchResult({"notices": notices.select(*NOTICE_COLUMNS)})


@dataclass(kw_only=True)
class MatchNoticeStream(LivePolicyJob):
    """Publishes match and release notices to ``notices``, applying policy changes while it runs."""

    def due(
        self, interval: FinalizedInterval, state: StateSnapshot
    ) -> DataFrame | None:
        """Return expiring events, or all last events if a new version takes effect, as any active vehicle may match."""
        if self.policies.timeline.versions.rows.filter(
            interval.covers("valid_from_ms")
        ).isEmpty():
            return _get_expiring_events(interval, state, self.timing)
        return state.versions("last_events")

    def settle(self, context: BatchContext, state: StateSnapshot) -> BatchResult:
        notices = match_notices(
            context.events, self.policies.timeline, context.now_ms, self.timing
        )
        return BatchResult({"notices": notices.filter(context.covers("notice_ts_ms"))})


@dataclass(kw_only=True)
class JsonNoticeStream(MatchNoticeStream):
    """Publishes each match and release to ``notices_json`` as a JSON line with the full event and policy version.

    ``notices`` contains the same notices with a ``json_text`` column.
    """

    def settle(self, context: BatchContext, state: StateSnapshot) -> BatchResult:
        notices = super().settle(context, state).outputs["notices"]
        readings = context.events.select("arrival_no", "vehicle_type", "zones", "speed")
        versions = Lookup.of(
            self.policies.versions.dropDuplicates(["version_no"]).drop("policy_id")
        )
        enriched = versions.join_to(notices.join(readings, "arrival_no"), "version_no")
        documents = materialize(
            enriched.select(
                *notices.columns,
                wire.as_json(wire.notice_document()).alias("json_text")
            )
        )
        return BatchResult(
            {"notices": documents, "notices_json": documents.select("json_text")}
        )


def _get_expiring_events(
    interval: FinalizedInterval, state: StateSnapshot, timing: Timing
) -> DataFrame | None:
    last_events = state.versions("last_events")
    return last_events and last_events.filter(
        interval.covers(add_duration_sql("ts_ms", timing.timeout_ms))
    )
