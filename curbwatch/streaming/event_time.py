"""Event-time processing for streaming jobs: event validation, watermarking and ordering."""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, timestamp_millis, when

from curbwatch.functions.clock import FIRST_MS, LAST_MS
from curbwatch.functions.readings import (
    is_clock_ahead,
    is_late,
    has_vehicle_and_timestamp,
)
from curbwatch.operators.policies import ignored_policies
from curbwatch.operators.versions import PolicyTimeline
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.ranking import last_per_key
from curbwatch.plans.slices import SlicedFrame
from curbwatch.schemas import EVENT_ORDER, VEHICLE_KEY
from curbwatch.settings import DEFAULT_TIMING, SMALL_STATE_BYTES, Timing
from curbwatch.sources import filesystem
from curbwatch.streaming.job import (
    StateUpdate,
    StateSnapshot,
    BatchResult,
    StreamJob,
    union_with_previous,
)

# Returns the current contents of the policy feed, e.g. ``Inbox.contents``.
PolicyFeed = Callable[[], DataFrame]


def since(ts_col: str, clock_ms: int, duration_ms: int = 0) -> str:
    """Build a SQL predicate that checks whether ``ts_col`` is at or after ``clock_ms - duration_ms``."""
    return f"{ts_col} >= {max(clock_ms - duration_ms, FIRST_MS)}"


def event_rejection_reason(timing: Timing) -> Column:
    """Return the reason a streaming job rejects an event, or null if it is valid. Depends only on the row itself."""
    return (
        when(~has_vehicle_and_timestamp(), "incomplete")
        .when(is_late(timing), "late")
        .when(is_clock_ahead(timing), "ahead")
    )


def advance_clock(df: DataFrame, ts_col: str, previous_ms: int) -> int:
    """Return the greater of the maximum ``ts_col`` value and ``previous_ms``, keeping the clock monotonic."""
    return df.selectExpr(f"greatest(max({ts_col}), {previous_ms})").first()[0]


def with_event_time(events: DataFrame, delay_ms: int = 0) -> DataFrame:
    """Add an ``event_time`` column derived from ``ts_ms``, with a watermark delay of ``delay_ms``."""
    timestamped_events = events.withColumn("event_time", timestamp_millis("ts_ms"))
    return timestamped_events.withWatermark("event_time", f"{delay_ms} milliseconds")


class LivePolicies:
    """A running job's view of a policy feed. The timeline is only rebuilt when the feed changes.

    The feed is polled on every batch, so updates need no restart and an idle feed does not block progress. A version
    must be in the feed by the time events received ``tolerance_ms`` after it are delivered.
    """

    versions: DataFrame
    timeline: PolicyTimeline

    def __init__(self, feed: PolicyFeed) -> None:
        self._feed, self._digest = feed, None

    def refresh(self, state: StateSnapshot) -> BatchResult:
        """Reload the feed and return any invalid versions that have not been reported yet."""
        versions = self._feed()
        if (
            digest := versions.selectExpr("count(*)", "sum(hash(*))").first()
        ) != self._digest:
            self.versions, self.timeline, self._digest = (
                versions,
                PolicyTimeline.of(versions),
                digest,
            )
        unreported_versions = ignored_policies(self.versions, "version_no")
        if list(digest) == state.values.get("policy_digest"):
            unreported_versions = unreported_versions.filter("false")
        elif reported_versions := state.versions("reported_versions"):
            unreported_versions = unreported_versions.join(
                reported_versions, "version_no", "left_anti"
            )
        state_updates = {
            "reported_versions": StateUpdate(unreported_versions, ["version_no"])
        }
        return BatchResult(
            {"ignored_policies": unreported_versions},
            state_updates,
            {"policy_digest": list(digest)},
        )


@dataclass(frozen=True)
class FinalizedInterval:
    """The event-time interval ``[from_ms, until_ms)`` finalized by a batch. No further events are accepted for it.

    ``now_ms`` is the time up to which inactivity is measured.
    """

    from_ms: int
    until_ms: int
    now_ms: int

    def covers(self, ts_col: str) -> Column:
        upper_bound_expr = (
            f"{ts_col} < {self.until_ms}" if self.until_ms <= LAST_MS else "true"
        )
        return expr(f"{ts_col} >= {self.from_ms} AND {upper_bound_expr}")


@dataclass(frozen=True)
class BatchContext(FinalizedInterval):
    """A finalized interval and the data needed to process it.

    Attributes:
        vehicles: Returns the vehicles with an event or a result due in the interval. Only their state can change.
        fresh: The valid events in the interval.
        last_events: The latest event per vehicle before the interval, covering at least the active ``vehicles``.
    """

    vehicles: Callable[[], Lookup]
    fresh: DataFrame
    last_events: DataFrame | None = None

    @property
    def events(self) -> DataFrame:
        return union_with_previous(self.fresh, self.last_events)

    def recall(
        self,
        state: StateSnapshot,
        table_name: str,
        key_cols: Sequence[str],
        retention_filter: str,
    ) -> DataFrame | None:
        """Load a state table's unexpired rows for this batch's vehicles, or for all vehicles if the table is small."""
        versions = state.versions(table_name)
        if versions is None or filesystem.get_input_bytes(
            versions
        ) < SMALL_STATE_BYTES.get(state.spark):
            return state.recall(
                table_name, key_cols, lambda df: df.filter(retention_filter)
            )
        return load_vehicle_state(
            state, self.vehicles(), table_name, key_cols, retention_filter
        )

    def histories(self) -> SlicedFrame:
        """Return each vehicle's event history, with ``is_fresh`` flagging the events in the interval.

        Computing the flag before the shuffle keeps the interval bounds out of downstream stages, so their generated
        code is identical across batches and does not need recompiling.
        """
        events = self.events.withColumn("is_fresh", self.covers("ts_ms"))
        return SlicedFrame.of(events, VEHICLE_KEY, EVENT_ORDER, like=self.fresh)


def load_vehicle_state(
    state: StateSnapshot,
    vehicles: Lookup,
    table_name: str,
    key_cols: Sequence[str],
    retention_filter: str,
) -> DataFrame | None:
    def filter_to_vehicles(df: DataFrame) -> DataFrame:
        return vehicles.join_to(
            df.filter(retention_filter), *VEHICLE_KEY, how="left_semi", hot_keys=False
        )

    return state.recall(table_name, key_cols, filter_to_vehicles)


@dataclass(kw_only=True)
class EventTimeJob(StreamJob):
    """A job that processes events in event-time order, although they arrive in ``received_at_ms`` order.

    Events are accepted if their event time is within the tolerance of their arrival time. The receiver's clock minus
    the tolerance is therefore a watermark that no tracker's clock can affect. Valid events are buffered until the
    watermark passes them. Rejected events go to the ``set_aside`` output with a ``reason``, as do events that the
    source delivers after their interval was finalized.
    """

    timing: Timing = DEFAULT_TIMING

    @abstractmethod
    def settle(self, context: BatchContext, state: StateSnapshot) -> BatchResult:
        """Compute the results that become final in the batch's interval."""

    def due(
        self, interval: FinalizedInterval, state: StateSnapshot
    ) -> DataFrame | None:
        """Return state rows for vehicles that may produce a result in the interval even without a new event."""
        return None

    def begin(self, state: StateSnapshot) -> BatchResult:
        """Run any setup needed before each interval is processed."""
        return BatchResult()

    def process(self, batch_df: DataFrame, state: StateSnapshot) -> BatchResult:
        clock_ms = advance_clock(
            batch_df, "received_at_ms", state.values.get("clock_ms", FIRST_MS)
        )
        from_ms = state.values.get("settled_ms", FIRST_MS)
        until_ms = max(from_ms, clock_ms - self.timing.tolerance_ms)
        interval = FinalizedInterval(from_ms, until_ms, until_ms)

        classified_events = batch_df.withColumn(
            "reason",
            event_rejection_reason(self.timing).when(
                col("ts_ms") < from_ms, "overtaken"
            ),
        )
        valid_events = classified_events.filter("reason IS NULL").drop("reason")
        ready_events = union_with_previous(
            valid_events, state.versions("held_events")
        ).filter(interval.covers("ts_ms"))
        is_buffered = since("ts_ms", until_ms)
        is_active = since("ts_ms", until_ms, self.timing.timeout_ms)
        return self._step(interval, ready_events, state) | BatchResult(
            outputs={"set_aside": classified_events.filter("reason IS NOT NULL")},
            tables={
                "held_events": StateUpdate(
                    valid_events.filter(is_buffered), ["arrival_no"], is_buffered
                ),
                "last_events": StateUpdate(
                    last_per_key(
                        ready_events.filter(is_active), VEHICLE_KEY, EVENT_ORDER
                    ),
                    VEHICLE_KEY,
                    is_active,
                ),
            },
            values={"clock_ms": clock_ms, "settled_ms": until_ms},
        )

    def flush(self, state: StateSnapshot) -> dict[str, DataFrame]:
        interval = FinalizedInterval(
            state.values["settled_ms"], LAST_MS + 1, state.values["clock_ms"]
        )
        buffered_events = (
            state.versions("held_events")
            .filter(interval.covers("ts_ms"))
            .drop("written_in")
        )
        return self._step(interval, buffered_events, state).outputs

    def _step(
        self, interval: FinalizedInterval, ready_events: DataFrame, state: StateSnapshot
    ) -> BatchResult:
        setup_result = self.begin(state)
        get_vehicles = cache(
            lambda: Lookup.of(
                union_with_previous(
                    ready_events.select(*VEHICLE_KEY), self.due(interval, state)
                ).distinct()
            )
        )
        context = BatchContext(
            **vars(interval), vehicles=get_vehicles, fresh=ready_events
        )
        was_active = since("ts_ms", interval.from_ms, self.timing.timeout_ms)
        last_events = context.recall(state, "last_events", VEHICLE_KEY, was_active)
        return setup_result | self.settle(
            replace(context, last_events=last_events), state
        )


@dataclass(kw_only=True)
class LivePolicyJob(EventTimeJob):
    """An event-time job that picks up policy changes while it runs."""

    policy_feed: PolicyFeed

    def __post_init__(self) -> None:
        self.policies = LivePolicies(self.policy_feed)

    def begin(self, state: StateSnapshot) -> BatchResult:
        return self.policies.refresh(state)
