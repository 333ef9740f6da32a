"""Streaming fleet views: windowed counts per policy and the current state of each vehicle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_millis, window

from curbwatch.functions.clock import FIRST_MS
from curbwatch.functions.readings import is_clock_ahead, has_vehicle_and_timestamp
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.fleet import with_policy_ids
from curbwatch.operators.matching import match_policies
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.ranking import last_per_key
from curbwatch.schemas import EVENT_ORDER, VEHICLE_KEY
from curbwatch.settings import DEFAULT_TIMING, MINUTE_MS, Timing
from curbwatch.streaming.event_time import (
    advance_clock,
    load_vehicle_state,
    event_rejection_reason,
    since,
    with_event_time,
)
from curbwatch.streaming.job import (
    StateUpdate,
    StateSnapshot,
    BatchResult,
    StreamJob,
    union_with_previous,
)


@dataclass(kw_only=True)
class PolicyCountStream(StreamJob):
    """Writes match, vehicle and speeding counts per policy and window to ``counts`` once the window closes.

    The watermarked aggregation also groups by vehicle, which spreads a hot policy across all tasks. All rows for a
    window are emitted in the same micro-batch, where they are rolled up per policy. Events that are not on time go to
    ``set_aside``, as do events that the source delivers after their window was published.
    """

    catalogue: Catalogue
    window_ms: int = 15 * MINUTE_MS
    timing: Timing = DEFAULT_TIMING

    def prepare(self, source_df: DataFrame) -> DataFrame:
        classified_events = source_df.withColumn(
            "reason", event_rejection_reason(self.timing)
        )
        valid_events = with_event_time(
            classified_events.filter("reason IS NULL"), self._delay_ms
        )
        vehicle_counts = (
            match_policies(valid_events, self.catalogue)
            .groupBy(
                window("event_time", f"{self.window_ms} milliseconds"),
                "policy_id",
                "vehicle_id",
            )
            .agg(expr("count(*) AS count"), expr("sum(int(is_violating)) AS sum"))
        )
        return vehicle_counts.unionByName(
            classified_events.selectExpr("struct(*) AS event"), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, state: StateSnapshot) -> BatchResult:
        """Output the counts for closed windows, along with any rejected events.

        Spark silently drops rows for published windows, so its watermark is mirrored here to identify those rows.
        A batch publishes up to the maximum event time of the previous batches minus the watermark delay.
        """
        events = batch_df.filter("event IS NOT NULL").select("event.*")
        max_event_ms, published_ms = (
            state.values.get(name, FIRST_MS) for name in ("peak_ms", "published_ms")
        )
        # Spark's watermark starts at the epoch.
        first_open_ms = max(published_ms, 0) // self.window_ms * self.window_ms
        classified_events = events.withColumn(
            "reason",
            expr(f"nvl(reason, if(ts_ms < {first_open_ms}, 'overtaken', null))"),
        )
        return BatchResult(
            outputs={
                "counts": _aggregate_policy_counts(batch_df.filter("event IS NULL")),
                "set_aside": classified_events.filter("reason IS NOT NULL"),
            },
            values={
                "peak_ms": advance_clock(
                    events.filter("reason IS NULL"), "ts_ms", max_event_ms
                ),
                "published_ms": max(published_ms, max_event_ms - self._delay_ms),
            },
        )

    @property
    def _delay_ms(self) -> int:
        """The watermark delay: twice the tolerance, since valid events can be skewed that far in either direction."""
        return 2 * self.timing.tolerance_ms

    def flush(self, state: StateSnapshot) -> dict[str, DataFrame]:
        open_windows = self.spark.read.format("statestore").load(self.checkpoint)
        return {
            "counts": _aggregate_policy_counts(open_windows.select("key.*", "value.*"))
        }


def _aggregate_policy_counts(vehicle_counts: DataFrame) -> DataFrame:
    """Roll up per-vehicle counts by policy and window.

    ``count`` and ``sum`` hold a vehicle's matches and violating readings, named to match the state store's columns.
    """
    return vehicle_counts.groupBy(
        "policy_id", unix_millis("window.start").alias("window_start_ms")
    ).agg(
        expr("sum(count) AS n_matches"),
        expr("count(*) AS n_vehicles"),
        expr("sum(sum) AS n_violating"),
        expr("count_if(sum > 0) AS n_offenders"),
    )


@dataclass(kw_only=True)
class VehicleStateStream(StreamJob):
    """Maintains a table of each active vehicle's latest event and matched policies.

    A late event is still applied if it is the vehicle's most recent one.
    """

    catalogue: Catalogue
    timing: Timing = DEFAULT_TIMING

    def process(self, batch_df: DataFrame, state: StateSnapshot) -> BatchResult:
        clock_ms = advance_clock(
            batch_df, "received_at_ms", state.values.get("clock_ms", FIRST_MS)
        )
        is_active = since("ts_ms", clock_ms, self.timing.timeout_ms)
        valid_events = batch_df.filter(
            has_vehicle_and_timestamp() & ~is_clock_ahead(self.timing)
        ).filter(is_active)
        latest_events = Lookup.of(last_per_key(valid_events, VEHICLE_KEY, EVENT_ORDER))
        stored_vehicles = load_vehicle_state(
            state, latest_events, "vehicles", VEHICLE_KEY, is_active
        )
        updated_vehicles = materialize(
            last_per_key(
                union_with_previous(latest_events.rows, stored_vehicles),
                VEHICLE_KEY,
                EVENT_ORDER,
            )
        )
        state_update = StateUpdate(
            with_policy_ids(updated_vehicles, self.catalogue), VEHICLE_KEY, is_active
        )
        return BatchResult(
            tables={"vehicles": state_update}, values={"clock_ms": clock_ms}
        )

    def vehicles(self) -> DataFrame | None:
        """Return the table as of the last completed batch, if any. It is readable until the batch after next starts."""
        state = self.memory()
        is_active = since(
            "ts_ms", state.values.get("clock_ms", FIRST_MS), self.timing.timeout_ms
        )
        return state.recall("vehicles", VEHICLE_KEY, lambda df: df.filter(is_active))
