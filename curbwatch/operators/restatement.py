"""Incrementally reprocess only the history that new events can affect.

The unit of reprocessing is one vehicle and UTC day. Consecutive days whose events are within the session gap form a
*stretch*, and sessions never cross stretches. A new event can affect the rest of its stretch, as well as the exits
emitted for the vehicle's next event.

A tracker that reports continuously has its entire history in one stretch. To resume partway through a stretch,
persist ``day_tails``, the end-of-day snapshots of pane and session state.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
)

from curbwatch.functions.clock import (
    add_duration_sql,
    within_duration_sql,
    period_index,
)
from curbwatch.functions.readings import has_vehicle_and_timestamp
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import build_update_feed, build_vehicle_histories
from curbwatch.operators.panes import resume_panes
from curbwatch.operators.sessions import POLICY, build_policy_pane_spec
from curbwatch.operators.violations import Mode, drop_redundant_updates
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup, salted_join
from curbwatch.plans.ranking import last_per_key
from curbwatch.plans.slices import SlicedFrame
from curbwatch.settings import DAY_MS, Timing

VEHICLE_DAY = ("vehicle_id", "day")
DAY_SPANS_SCHEMA = "vehicle_id STRING, day BIGINT, first_ms BIGINT, last_ms BIGINT"
DAY_TAILS_SCHEMA = """
    vehicle_id STRING, day BIGINT, policy_id STRING, policy_type STRING, start_ms BIGINT, first_arrival_no BIGINT,
    first_ts_ms BIGINT, last_ts_ms BIGINT, limit_ms DOUBLE, n_updates BIGINT, closed BOOLEAN, exited BOOLEAN
"""


def compute_day_spans(events: DataFrame, *group_cols: str) -> DataFrame:
    """Return the first and last event time per vehicle, day and any additional ``group_cols``."""
    return (
        _with_day(events.filter(has_vehicle_and_timestamp()), "ts_ms")
        .groupBy(*VEHICLE_DAY, *group_cols)
        .agg(expr("min(ts_ms) AS first_ms"), expr("max(ts_ms) AS last_ms"))
    )


def _with_day(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("day", period_index(timestamp_col, DAY_MS))


def _join_vehicle_days(
    df: DataFrame, days: Lookup, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join to ``days``, which grows with the fleet. If it is too large to broadcast, salt only the hot vehicles."""
    return (
        days.join_to(df, *join_keys, how=how)
        if days.is_broadcast
        else salted_join(df, days.rows, *join_keys, how=how)
    )


@dataclass(frozen=True)
class RestatementScope:
    """The ``stale`` vehicle days, on which violations may now end differently, plus the day before each stale run."""

    days: Lookup
    timing: Timing

    @classmethod
    def of(
        cls, day_spans: DataFrame, timing: Timing, whole_stretches: bool = False
    ) -> RestatementScope:
        """Build the scope from ``compute_day_spans`` over all history, with ``is_new`` flagging spans of new events.

        With ``whole_stretches``, no tails are needed: regular detection on in-scope events is correct for stale days.
        """
        day_window = Window.partitionBy("vehicle_id").orderBy("day")
        stretch_window = Window.partitionBy("vehicle_id", "stretch")
        is_affected = expr("bool_or(is_new OR follows_new AND remembers)")
        within_lookback_sql = within_duration_sql(
            "first_ms", "earlier_ms", max(timing.timeout_ms, timing.gap_ms)
        )
        within_gap_sql = within_duration_sql("first_ms", "earlier_ms", timing.gap_ms)
        days = (
            day_spans.groupBy(*VEHICLE_DAY)
            .agg(
                expr("min(first_ms) first_ms"),
                expr("max(last_ms) last_ms"),
                expr("bool_or(is_new) is_new"),
            )
            .withColumn("earlier_ms", lag("last_ms").over(day_window))
            .withColumn("follows_new", lag("is_new").over(day_window))
            .withColumn("remembers", expr(f"{within_lookback_sql} <=> true"))
            .withColumn(
                "stretch", expr(f"count_if(NOT {within_gap_sql})").over(day_window)
            )
            .withColumn(
                "stale",
                is_affected.over(
                    stretch_window if whole_stretches else stretch_window.orderBy("day")
                ),
            )
            .withColumn(
                "precedes_stale", lead(expr("stale AND remembers")).over(day_window)
            )
            .filter("stale OR precedes_stale")
        )
        return cls(
            Lookup.of(days.select(*VEHICLE_DAY, "stale", "stretch", "last_ms")), timing
        )

    def within(self, df: DataFrame, timestamp_col: str = "last_ts_ms") -> DataFrame:
        """Filter to rows whose ``timestamp_col`` is on an in-scope day. ``df`` is computed once for any scope size."""
        if not self.days.is_broadcast:
            df = materialize(df)
        return _join_vehicle_days(
            _with_day(df, timestamp_col), self.days, *VEHICLE_DAY, how="left_semi"
        ).selectExpr(*df.columns)

    def of_vehicles(self, df: DataFrame) -> DataFrame:
        """Filter to rows of vehicles with at least one day in scope."""
        vehicles = self.days.reshape(lambda days: days.select("vehicle_id"))
        return _join_vehicle_days(
            df, vehicles, "vehicle_id", how="left_semi"
        ).selectExpr(*df.columns)

    def on_stale_days(self, violations: DataFrame) -> DataFrame:
        """Filter to violations, or their change records, that end on a stale day."""
        return replace(self, days=self._days_where("stale")).within(violations)

    def feed(self, events: DataFrame, catalogue: Catalogue) -> SlicedFrame:
        """Return non-redundant updates for in-scope events. Hot vehicles are sliced first so the join runs once."""
        histories = build_vehicle_histories(events)
        histories = histories.holding(
            _join_vehicle_days(
                _with_day(histories.rows, "ts_ms"), self.days, *VEHICLE_DAY
            )
        )
        return drop_redundant_updates(
            build_update_feed(histories, catalogue, self.timing),
            self.timing.gap_ms,
            self.timing,
        )

    def open_panes(self, tails: DataFrame) -> DataFrame:
        """Return the panes from which the stale days resume.

        ``tails`` holds previous ``day_tails`` results, each tagged with an increasing ``generation``.
        """
        latest_generation = F.max("generation").over(Window.partitionBy(*VEHICLE_DAY))
        return materialize(
            self._days_where("NOT stale")
            .join_to(tails, *VEHICLE_DAY, hot_keys=False)
            .withColumn("is_newest", col("generation") == latest_generation)
            .filter("is_newest AND policy_id IS NOT NULL")
        )

    def resume(
        self, events: DataFrame, catalogue: Catalogue, open_panes: DataFrame
    ) -> DataFrame:
        """Recompute the panes ending on stale days that are violations or last until midnight.

        The result may also contain a few earlier panes. ``events`` must include all in-scope events.
        """
        feed = self.feed(events, catalogue)
        spec = replace(build_policy_pane_spec(self.timing), by=(*POLICY, "stretch"))
        pane_filter = Mode.INTENDED.reports() | self._lasts_until_midnight()
        starts_near_midnight = pmod("first_ts_ms", lit(DAY_MS)) < self.timing.gap_ms
        stale_feed = feed.holding(feed.rows.filter("stale"))
        return materialize(
            resume_panes(
                stale_feed, spec, pane_filter, open_panes, starts_near_midnight
            )
        )

    def day_tails(self, panes: DataFrame) -> DataFrame:
        """Return an end-of-day snapshot of the latest resumed pane for each stale day and policy.

        A day with no session to carry over gets one tombstone row with a null policy, which supersedes its old tails.
        """
        stale_days = self._days_where("stale").rows.select(*VEHICLE_DAY, "last_ms")
        carryover_days = sequence(
            period_index("first_ts_ms", DAY_MS), self._expiry_day() - 1
        )
        candidates = panes.filter(self._lasts_until_midnight()).withColumn(
            "day", explode(carryover_days)
        )
        latest_panes = last_per_key(
            candidates, [*VEHICLE_DAY, "policy_id"], ["first_ts_ms", "first_arrival_no"]
        )
        end_of_day_exprs = {
            "closed": expr("closed AND last_ts_ms <= last_ms"),
            "last_ts_ms": least("last_ts_ms", "last_ms"),
        }
        return (
            stale_days.join(latest_panes, list(VEHICLE_DAY), "left")
            .withColumns(end_of_day_exprs)
            .drop("last_ms", "stretch")
        )

    def _days_where(self, condition: str) -> Lookup:
        return self.days.reshape(lambda days: days.filter(condition))

    def _expiry_day(self) -> Column:
        return period_index(add_duration_sql("last_ts_ms", self.timing.gap_ms), DAY_MS)

    def _lasts_until_midnight(self) -> Column:
        return self._expiry_day() > period_index("first_ts_ms", DAY_MS)
