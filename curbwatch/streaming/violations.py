"""Streaming policy matching and violation detection in event-time order."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, nvl

from curbwatch.functions.clock import add_duration_sql, within_duration_sql
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import UPDATE_COLUMNS, build_update_feed
from curbwatch.operators.panes import build_microbatch_panes
from curbwatch.operators.sessions import (
    POLICY,
    to_base_units,
    build_policy_pane_spec,
    with_pane_bounds,
)
from curbwatch.operators.versions import build_update_feed_as_of
from curbwatch.operators.violations import WINDOW_COLUMNS, Mode, drop_redundant_updates
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.slices import SlicedFrame, MergeableAggregate
from curbwatch.schemas import TIME
from curbwatch.settings import Timing
from curbwatch.sources import wire
from curbwatch.streaming.event_time import (
    EventTimeJob,
    LivePolicyJob,
    BatchContext,
    FinalizedInterval,
    since,
)
from curbwatch.streaming.job import (
    StateUpdate,
    StateSnapshot,
    BatchResult,
    partition_by_policy_type,
)

_STAY_KEY = ("vehicle_id", "policy_id")
SESSION_KEY = ("vehicle_id", *POLICY)


@dataclass(kw_only=True)
class MatchUpdateStream(EventTimeJob):
    """Publishes matches and exits to ``updates``, partitioned by policy type."""

    catalogue: Catalogue
    enforce: Collection[str] = ()

    def settle(self, context: BatchContext, state: StateSnapshot) -> BatchResult:
        feed = build_update_feed(
            context.histories(), self.catalogue, self.timing, self.enforce
        )
        updates = materialize(feed.rows.filter("is_fresh").select(*UPDATE_COLUMNS))
        return BatchResult(partition_by_policy_type("updates", updates))


@dataclass(kw_only=True)
class ViolationStream(EventTimeJob):
    """Publishes each violation to ``violations``, partitioned by policy type, once its pane closes.

    ``closed_by`` records whether the vehicle left the zone, became compliant, or was inactive for the session gap.
    """

    catalogue: Catalogue
    mode: str = Mode.INTENDED
    enforce: Collection[str] = ()

    def due(
        self, interval: FinalizedInterval, state: StateSnapshot
    ) -> DataFrame | None:
        return _get_expiring_panes(interval, state, self.timing)

    def settle(self, context: BatchContext, state: StateSnapshot) -> BatchResult:
        feed = build_update_feed(
            context.histories(), self.catalogue, self.timing, self.enforce
        )
        mode = Mode(self.mode)
        if mode is Mode.INTENDED:
            feed = drop_redundant_updates(feed, self.timing.gap_ms, self.timing)
        closed_panes, result = _close_panes(feed, context, state, mode, self.timing)
        return result | BatchResult(self.outputs_of(closed_panes))

    def outputs_of(self, closed_panes: DataFrame) -> dict[str, DataFrame]:
        return partition_by_policy_type(
            "violations", closed_panes.select(*Mode(self.mode).columns, "closed_by")
        )


@dataclass(kw_only=True)
class JsonViolationStream(ViolationStream):
    """Publishes each fired window as a JSON line to ``violations_json``, partitioned by policy type.

    ``violations`` contains the same windows with a ``json_text`` column, and ``confirmed`` true for actual violations.
    """

    mode: str = Mode.LITERAL

    def outputs_of(self, closed_panes: DataFrame) -> dict[str, DataFrame]:
        document = wire.as_json(wire.violation_document()).alias("json_text")
        windows = closed_panes.select(
            *WINDOW_COLUMNS, Mode.INTENDED.reports().alias("confirmed"), document
        )
        json_outputs = {
            name: df.select("json_text")
            for name, df in partition_by_policy_type("violations_json", windows).items()
        }
        return partition_by_policy_type("violations", windows) | json_outputs


@dataclass(kw_only=True)
class LivePolicyViolationStream(LivePolicyJob):
    """Publishes each violation with its ``version_no`` to ``violations``, applying policy changes while it runs."""

    mode: str = Mode.INTENDED

    def due(
        self, interval: FinalizedInterval, state: StateSnapshot
    ) -> DataFrame | None:
        return _get_expiring_panes(interval, state, self.timing)

    def settle(self, context: BatchContext, state: StateSnapshot) -> BatchResult:
        feed = build_update_feed_as_of(
            context.histories(), self.policies.timeline, self.timing
        )
        mode = Mode(self.mode)
        closed_panes, result = _close_panes(
            feed, context, state, mode, self.timing, "version_no"
        )
        return result | BatchResult(
            partition_by_policy_type(
                "violations",
                closed_panes.select(*mode.columns, "version_no", "closed_by"),
            )
        )


def _get_expiring_panes(
    interval: FinalizedInterval, state: StateSnapshot, timing: Timing
) -> DataFrame | None:
    tails = state.versions("tails")
    return tails and tails.filter(
        ~col("closed") & interval.covers(add_duration_sql("last_ts_ms", timing.gap_ms))
    )


def _close_panes(
    feed: SlicedFrame,
    context: BatchContext,
    state: StateSnapshot,
    mode: Mode,
    timing: Timing,
    *opening_cols: str,
) -> tuple[DataFrame, BatchResult]:
    """Return the reportable panes finalized in this batch, along with the state update.

    A pane is finalized at its closing update, or otherwise at its ``end_ms``. The latest pane of an active session is
    kept in state even if it is closed, to preserve the session start time.
    """
    was_open, is_open = (
        since("last_ts_ms", clock_ms, timing.gap_ms)
        for clock_ms in (context.from_ms, context.until_ms)
    )
    new_updates = feed.holding(feed.rows.filter("is_fresh"))
    prev_tails = context.recall(state, "tails", SESSION_KEY, was_open)
    panes = build_microbatch_panes(
        new_updates,
        build_policy_pane_spec(timing, *opening_cols),
        mode.reports(),
        prev_tails,
    )
    closed_panes = with_pane_bounds(panes, timing).filter(
        mode.reports() & context.covers("if(closed, last_ts_ms, end_ms)")
    )
    tails = panes.filter(f"is_tail AND last_ts_ms >= {context.from_ms} AND {is_open}")
    return closed_panes, BatchResult(
        tables={"tails": StateUpdate(tails, SESSION_KEY, is_open)}
    )


@dataclass(kw_only=True)
class OverstayAlertStream(EventTimeJob):
    """Publishes to ``alerts`` the first event at which a stay reaches its limit, without waiting for it to end."""

    catalogue: Catalogue

    def settle(self, context: BatchContext, state: StateSnapshot) -> BatchResult:
        was_open, is_open = (
            since("ts_ms", clock_ms, self.timing.gap_ms)
            for clock_ms in (context.from_ms, context.until_ms)
        )
        matches = materialize(
            self._matches_in_stays(
                context, context.recall(state, "open_stays", _STAY_KEY, was_open)
            )
        )
        alerts = (
            matches.withColumn("stayed_ms", expr("ts_ms - first_ts_ms"))
            .filter(
                "stayed_ms >= limit_ms AND (seen_ms IS NULL OR seen_ms - first_ts_ms < limit_ms)"
            )
            .select(
                "policy_id",
                "arrival_no",
                "vehicle_id",
                "first_ts_ms",
                "ts_ms",
                "stayed_ms",
            )
        )
        open_stays = (
            matches.filter(is_open)
            .groupBy(*_STAY_KEY)
            .agg(expr("max(first_ts_ms) AS first_ts_ms"), expr("max(ts_ms) AS ts_ms"))
        )
        return BatchResult(
            {"alerts": alerts},
            {"open_stays": StateUpdate(open_stays, _STAY_KEY, is_open)},
        )

    def _matches_in_stays(
        self, context: BatchContext, open_stays: DataFrame | None
    ) -> DataFrame:
        """Return new time-policy matches with their stay's start (``first_ts_ms``) and previous match (``seen_ms``)."""
        feed = build_update_feed(
            context.histories(), self.catalogue.of_type(TIME), self.timing
        )
        within_gap = within_duration_sql("ts_ms", "prev_ts_ms", self.timing.gap_ms)
        matches = feed.rows.filter("is_fresh AND matched").select(
            *feed.partition,
            *feed.order,
            "policy_id",
            to_base_units("rule_maximum").alias("limit_ms"),
            expr(f"if(prev_matched AND {within_gap}, prev_ts_ms, null) AS seen_ms"),
        )
        entry_ts_agg = MergeableAggregate(
            "max", expr("if(seen_ms IS NULL, ts_ms, null)")
        )
        matches = (
            feed.holding(matches)
            .pinned()
            .with_running("policy_id", first_ts_ms=entry_ts_agg)
            .rows
        )
        if open_stays is None:
            return matches
        entry_times = Lookup.of(
            open_stays.selectExpr(*_STAY_KEY, "first_ts_ms AS entry_ms")
        )
        return entry_times.join_to(matches, *_STAY_KEY, how="left").withColumn(
            "first_ts_ms", nvl("first_ts_ms", "entry_ms")
        )
