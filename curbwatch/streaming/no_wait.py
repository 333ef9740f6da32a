"""The lowest-latency violation job, which processes events without buffering."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from curbwatch.functions.clock import FIRST_MS, add_duration_sql
from curbwatch.functions.readings import is_clock_ahead, has_vehicle_and_timestamp
from curbwatch.operators.arrival import (
    build_panes_on_arrival,
    updates_on_arrival,
    with_event_clock,
)
from curbwatch.operators.violations import WINDOW_COLUMNS, Mode
from curbwatch.plans.concurrency import run_concurrently
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.ranking import last_per_key
from curbwatch.schemas import VEHICLE_KEY
from curbwatch.settings import DEFAULT_TIMING, Timing
from curbwatch.streaming.event_time import (
    LivePolicies,
    PolicyFeed,
    advance_clock,
    load_vehicle_state,
    since,
)
from curbwatch.streaming.job import (
    StateUpdate,
    StateSnapshot,
    BatchResult,
    StreamJob,
    partition_by_policy_type,
    union_with_previous,
)
from curbwatch.streaming.violations import SESSION_KEY

_READING_COLUMNS = (
    "arrival_no",
    "vehicle_id",
    "zones",
    "speed",
    "ts_ms",
    "received_at_ms",
)


@dataclass(kw_only=True)
class NoWaitViolationStream(StreamJob):
    """Processes events and policies in arrival order and publishes each window in the batch that closes it.

    The trade-off is that late events are evaluated out of order, and dropped if their window has expired; see
    ``curbwatch.operators.arrival``. Every fired window goes to ``violations``, with ``confirmed`` true for actual
    violations. Future-dated events go to ``set_aside``, since a single one would expire every vehicle's windows.
    """

    policy_feed: PolicyFeed
    timing: Timing = DEFAULT_TIMING

    def __post_init__(self) -> None:
        self.policies = LivePolicies(self.policy_feed)

    def process(self, batch: DataFrame, state: StateSnapshot) -> BatchResult:
        flagged = batch.withColumn(
            "reason",
            when(~has_vehicle_and_timestamp(), "incomplete").when(
                is_clock_ahead(self.timing), "ahead"
            ),
        )
        valid_events = flagged.filter("reason IS NULL").select(*_READING_COLUMNS)
        prev_clock_ms = state.values.get("clock_ms", FIRST_MS)
        clock_ms = advance_clock(valid_events, "ts_ms", prev_clock_ms)
        was_open = self._is_open(prev_clock_ms)
        is_open = self._is_open(clock_ms)

        tails = state.versions("tails")
        expiring = tails and tails.filter(
            f"NOT closed AND {was_open} AND NOT {is_open}"
        )
        policy_result, vehicles, with_clock = run_concurrently(
            self.spark,
            lambda: self.policies.refresh(state),
            lambda: Lookup.of(
                union_with_previous(
                    valid_events.select(*VEHICLE_KEY), expiring
                ).distinct()
            ),
            lambda: with_event_clock(valid_events, self.timing),
        )
        with_clock = with_clock.withColumns(
            {
                "clock_ms": expr(f"greatest(clock_ms, {prev_clock_ms})"),
                "is_new": lit(True),
            }
        )
        prev_events = load_vehicle_state(
            state, vehicles, "last_events", VEHICLE_KEY, self._is_live(prev_clock_ms)
        )
        events = materialize(union_with_previous(with_clock, prev_events))
        updates = updates_on_arrival(events, self.policies.timeline, self.timing)
        open_panes = load_vehicle_state(state, vehicles, "tails", SESSION_KEY, was_open)
        panes = materialize(
            build_panes_on_arrival(
                updates.holding(updates.rows.filter("is_new")), open_panes, self.timing
            )
        )

        finalized_panes = panes.filter(f"if(closed, has_news, NOT {is_open})")
        last_events = last_per_key(
            events.filter("is_new"), VEHICLE_KEY, ["arrival_no"]
        ).withColumn("is_new", lit(False))
        new_tails = last_per_key(
            panes.filter(f"has_news AND {is_open}"), SESSION_KEY, ["first_arrival_no"]
        )
        return policy_result | BatchResult(
            outputs={
                "set_aside": flagged.filter("reason IS NOT NULL"),
                **self._fire(finalized_panes),
            },
            tables={
                "last_events": StateUpdate(
                    last_events, VEHICLE_KEY, self._is_live(clock_ms)
                ),
                "tails": StateUpdate(new_tails, SESSION_KEY, is_open),
            },
            values={"clock_ms": clock_ms},
        )

    def flush(self, state: StateSnapshot) -> dict[str, DataFrame]:
        is_open = self._is_open(state.values["clock_ms"])
        return self._fire(
            state.recall(
                "tails", SESSION_KEY, lambda tails: tails.filter(is_open)
            ).filter("NOT closed")
        )

    def _is_open(self, clock_ms: int) -> str:
        return since("reach_ms", clock_ms, self.timing.gap_ms - 1)

    def _is_live(self, clock_ms: int) -> str:
        """Build the retention predicate for ``last_events``.

        A late event is retained as long as the row it superseded would be, so that row cannot reappear.
        """
        return since("greatest(ts_ms, clock_ms)", clock_ms, self.timing.timeout_ms)

    def _fire(self, panes: DataFrame) -> dict[str, DataFrame]:
        windows = (
            panes.filter(Mode.LITERAL.reports())
            .withColumn(
                "end_ms", expr(add_duration_sql("reach_ms", self.timing.gap_ms))
            )
            .select(
                *WINDOW_COLUMNS,
                "version_no",
                Mode.INTENDED.reports().alias("confirmed"),
            )
        )
        return partition_by_policy_type("violations", windows)
