"""Detect policy violations from panes."""

from collections.abc import Collection, Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from curbwatch.functions.clock import within_duration_sql
from curbwatch.functions.rules import is_violating
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import build_update_feed, build_vehicle_histories
from curbwatch.operators.panes import build_panes
from curbwatch.operators.sessions import (
    of_type,
    build_policy_pane_spec,
    with_pane_bounds,
)
from curbwatch.operators.versions import PolicyTimeline, build_update_feed_as_of
from curbwatch.plans.slices import SlicedFrame
from curbwatch.schemas import SPEED, TIME
from curbwatch.settings import DEFAULT_TIMING, Timing

WINDOW_COLUMNS = (
    "policy_id",
    "first_arrival_no",
    "policy_type",
    "vehicle_id",
    "start_ms",
    "end_ms",
)
VIOLATION_COLUMNS = (*WINDOW_COLUMNS, "first_ts_ms", "last_ts_ms", "duration_ms")


class Mode(StrEnum):
    """Controls which panes are reported.

    ``INTENDED`` reports confirmed violations: speed panes with a violating reading, and stays that reach their limit.
    ``LITERAL`` reports every window that fires: all speed panes, even a single compliant reading or exit, and all
    stays regardless of duration. It exists for reconciliation with consumers that were built on that feed.
    """

    INTENDED = "intended"
    LITERAL = "literal"

    def reports(self) -> Column:
        """Return a non-null predicate that selects the panes reported in this mode."""
        has_non_closing_update = "n_updates > int(closed)"
        if self is Mode.LITERAL:
            return expr(f"policy_type = '{SPEED}' OR {has_non_closing_update}")
        return expr(
            f"if(policy_type = '{SPEED}', {has_non_closing_update}, (last_ts_ms - first_ts_ms >= limit_ms) <=> true)"
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return WINDOW_COLUMNS if self is Mode.LITERAL else VIOLATION_COLUMNS


def drop_redundant_updates(
    feed: SlicedFrame, gap_ms: int | str, timing: Timing
) -> SlicedFrame:
    """Drop updates that cannot affect a confirmed violation from ``build_update_feed`` output, before sorting.

    A match is redundant if it has the same violation status as the previous event and is followed by another update.
    The first and last event in each gap-sized time bucket are kept, so no new gap can split a session. Session starts
    and violation spans are preserved exactly; counts of updates and of compliant panes are not.
    """
    period_ms = f"least({gap_ms}, {timing.timeout_ms})"
    same_period_sql = within_duration_sql(
        "next_in_slice_ms", "prev_ts_ms", f"pmod(next_in_slice_ms, {period_ms})"
    )
    is_interior_match = expr(f"matched AND {same_period_sql}")
    is_unchanged = (col("is_violating") == is_violating("prev_speed")) & col(
        "prev_matched"
    )
    return feed.holding(
        feed.rows.filter(~(is_interior_match & is_unchanged).eqNullSafe(True))
    )


def extract_violations(
    feed: SlicedFrame,
    mode: str = Mode.INTENDED,
    timing: Timing = DEFAULT_TIMING,
    opening: Sequence[str] = (),
) -> DataFrame:
    """Return the violations in an update feed, each with the ``opening`` columns of its first update.

    ``start_ms`` and ``end_ms`` are the session window bounds at the time the pane closed, so violations in the same
    session share a start time. ``first_ts_ms`` and ``last_ts_ms`` give the observed time range.
    """
    mode = Mode(mode)
    panes = build_panes(feed, build_policy_pane_spec(timing, *opening), mode.reports())
    return with_pane_bounds(panes, timing).select(*mode.columns, *opening)


def speed_violations(
    feed: SlicedFrame, mode: str = Mode.INTENDED, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Return speeding episodes: consecutive violating readings ended by a compliant reading, an exit or inactivity."""
    return extract_violations(of_type(feed, SPEED), mode, timing)


def time_violations(
    feed: SlicedFrame, mode: str = Mode.INTENDED, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Return overstays: stays whose dwell time, including the exit, reaches or exceeds the policy limit."""
    return extract_violations(of_type(feed, TIME), mode, timing)


def detect_violations(
    events: DataFrame,
    catalogue: Catalogue,
    mode: str = Mode.INTENDED,
    timing: Timing = DEFAULT_TIMING,
    enforce: Collection[str] = (),
    opening: Sequence[str] = (),
) -> DataFrame:
    """Detect violations of zone speed and dwell time limits. Events are shuffled only once."""
    feed = build_update_feed(
        build_vehicle_histories(events), catalogue, timing, enforce
    )
    if mode == Mode.INTENDED:
        feed = drop_redundant_updates(feed, timing.gap_ms, timing)
    return extract_violations(feed, mode, timing, opening)


def fired_windows(
    events: DataFrame, catalogue: Catalogue, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Evaluate both modes in one pass, returning every fired window with actual violations flagged ``confirmed``."""
    feed = build_update_feed(build_vehicle_histories(events), catalogue, timing)
    panes = with_pane_bounds(
        build_panes(feed, build_policy_pane_spec(timing), Mode.LITERAL.reports()),
        timing,
    )
    return panes.select(*WINDOW_COLUMNS, Mode.INTENDED.reports().alias("confirmed"))


def detect_violations_as_of(
    events: DataFrame,
    timeline: PolicyTimeline,
    mode: str = Mode.INTENDED,
    timing: Timing = DEFAULT_TIMING,
) -> DataFrame:
    """Detect violations against point-in-time policies, each with the ``version_no`` in force when it began."""
    return extract_violations(
        build_update_feed_as_of(build_vehicle_histories(events), timeline, timing),
        mode,
        timing,
        ["version_no"],
    )
