"""Process events in arrival order, with zero allowed lateness.

The *event clock* acts as the watermark: it is the maximum event time seen so far across the feed. A session window
ends one gap after its latest update, and expires when the watermark reaches that point. An out-of-order update is
accepted if its own window is still open or touches its group's open session; otherwise it is dropped.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from curbwatch.functions.clock import add_duration_sql, within_duration_sql
from curbwatch.functions.readings import is_clock_ahead, has_vehicle_and_timestamp
from curbwatch.operators.sessions import POLICY, build_policy_pane_spec
from curbwatch.operators.versions import PolicyTimeline, build_updates_from_steps
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.slices import SLICE_COLUMN, SlicedFrame, MergeableAggregate
from curbwatch.schemas import VEHICLE_KEY
from curbwatch.settings import Timing


def with_event_clock(events: DataFrame, timing: Timing) -> DataFrame:
    """Add ``clock_ms`` to valid events: the maximum event time of earlier arrivals, ignoring clocks that run ahead."""
    max_trusted_ts = MergeableAggregate(
        "max", when(~is_clock_ahead(timing), col("ts_ms"))
    )
    feed = SlicedFrame.of(
        events.filter(has_vehicle_and_timestamp()), [], ["arrival_no"]
    )
    return feed.with_running(exclusive=True, clock_ms=max_trusted_ts).rows.selectExpr(
        *events.columns, "clock_ms"
    )


def updates_on_arrival(
    events: DataFrame, timeline: PolicyTimeline, timing: Timing
) -> SlicedFrame:
    """Build matches and exits for events with ``clock_ms``, using the previous arrival and policies received so far."""
    steps = SlicedFrame.of(events, VEHICLE_KEY, ["arrival_no"]).with_previous(
        "ts_ms", "zones", "received_at_ms"
    )
    within_timeout = expr(
        within_duration_sql(
            "greatest(clock_ms, ts_ms)", "prev_ts_ms", timing.timeout_ms
        )
    )
    return build_updates_from_steps(steps, timeline, "received_at_ms", within_timeout)


def build_panes_on_arrival(
    updates: SlicedFrame, tails: DataFrame | None, timing: Timing
) -> DataFrame:
    """Group updates into panes in arrival order, resuming from ``tails``, each group's latest pane so far.

    ``start_ms`` and ``reach_ms`` are the session's minimum and maximum event time up to the end of the pane;
    ``first_ts_ms`` and ``last_ts_ms`` are the pane's own. ``has_news`` is false for a tail that no update extended.
    Each update starts as a single-update pane fragment, so that updates and tails share the same merge logic.
    """
    spec = build_policy_pane_spec(timing)
    gap_ms = timing.gap_ms
    fragments = updates.rows.withColumns(
        {"closed": spec.closes, **spec.opening}
    ).selectExpr(
        *updates.partition,
        *POLICY,
        "arrival_no AS first_arrival_no",
        "true AS has_news",
        "version_no",
        "limit_ms",
        "closed",
        "1L AS n_updates",
        *(
            f"ts_ms AS {name}"
            for name in ("first_ts_ms", "last_ts_ms", "start_ms", "reach_ms")
        ),
        f"if({add_duration_sql('ts_ms', gap_ms)} <= clock_ms, null, ts_ms) AS punctual_ms",
        "clock_ms",
    )
    order_by = ("first_arrival_no",)
    if not updates.is_split:
        return _merge_unsliced_feed(
            gap_ms,
            SlicedFrame(fragments, VEHICLE_KEY, order_by, updates.n_tasks),
            tails,
        )

    # Materialize and re-slice only the fragments of skewed (split) vehicles. The rest keep their partitioning.
    skewed = materialize(fragments.filter(f"{SLICE_COLUMN} > 0"))
    skewed_tails = None
    if tails is not None:
        slice_counts = Lookup.of(
            skewed.groupBy(*VEHICLE_KEY).agg(F.max(SLICE_COLUMN).alias("n_slices"))
        )
        tagged_tails = slice_counts.join_to(
            tails, *VEHICLE_KEY, how="left", hot_keys=False
        ).fillna(0, "n_slices")
        tails = tagged_tails.filter("n_slices = 0")
        skewed_tails = tagged_tails.filter("n_slices > 0").drop("n_slices")
    unsplit = fragments.filter(f"{SLICE_COLUMN} = 0").withColumnRenamed(
        SLICE_COLUMN, "n_slices"
    )
    unsplit_panes = _merge_unsliced_feed(
        gap_ms,
        SlicedFrame(unsplit, (*VEHICLE_KEY, "n_slices"), order_by, updates.n_tasks),
        tails,
    )
    resliced = SlicedFrame.of(
        _union_tails(skewed.drop(SLICE_COLUMN), skewed_tails),
        VEHICLE_KEY,
        order_by,
        like=skewed,
    )
    return unsplit_panes.drop("n_slices").unionByName(
        resliced.in_two_parts(partial(_merge_pane_fragments, gap_ms))
    )


def _union_tails(fragments: DataFrame, tails: DataFrame | None) -> DataFrame:
    if tails is None:
        return fragments
    return fragments.unionByName(
        tails.withColumn("has_news", lit(False)), allowMissingColumns=True
    )


def _merge_unsliced_feed(
    gap_ms: int, feed: SlicedFrame, tails: DataFrame | None
) -> DataFrame:
    """Merge fragments and tails into panes, co-partitioning the tails so the union doesn't shuffle the fragments."""
    return _merge_pane_fragments(
        gap_ms, feed.holding(_union_tails(feed.rows, tails and feed.spread(tails)))
    )


def _merge_pane_fragments(gap_ms: int, feed: SlicedFrame) -> DataFrame:
    """Merge fragments into panes using four running aggregates, each of which depends on the previous one.

    ``punctual_ms`` is null for a late update whose own window had expired; it never opens or extends a session.

    1. ``open_ms``, the session's latest event time before a fragment, determines whether the fragment joins it.
    2. ``session`` identifies each session by the arrival number of the fragment that opened it.
    3. ``anchor_ms``, the session's earliest on-time timestamp, determines whether a late update is within the gap.
    4. ``last_closer`` is the grouping key shared by the fragments of one pane.
    """
    feed = feed.with_running(
        *POLICY,
        exclusive=True,
        open_ms=MergeableAggregate("max", expr("nvl2(punctual_ms, reach_ms, null)")),
    )
    expiry_ms = add_duration_sql("open_ms", gap_ms)
    in_session = f"({expiry_ms} > clock_ms AND {expiry_ms} >= start_ms) <=> true"
    feed = feed.holding(
        feed.rows.filter(f"punctual_ms IS NOT NULL OR {in_session}")
    ).pinned()
    feed = feed.with_running(
        *POLICY,
        session=MergeableAggregate(
            "max", expr(f"if({in_session}, null, first_arrival_no)")
        ),
    ).pinned()

    session_key = (*POLICY, "session")
    feed = feed.with_running(
        *session_key, anchor_ms=MergeableAggregate("min", col("punctual_ms"))
    )
    feed = feed.holding(
        feed.rows.filter(within_duration_sql("anchor_ms", "reach_ms", gap_ms))
    ).pinned()
    feed = feed.with_running(
        *session_key,
        exclusive=True,
        last_closer=MergeableAggregate(
            "max", expr("if(closed, first_arrival_no, null)")
        ),
        earlier_start_ms=MergeableAggregate("min", col("start_ms")),
    )
    return (
        feed.rows.groupBy(*feed.keys, *session_key, "last_closer")
        .agg(
            *(
                expr(f"min({name}) AS {name}")
                for name in ("first_arrival_no", "first_ts_ms")
            ),
            *(
                expr(f"max({name}) AS {name}")
                for name in ("last_ts_ms", "closed", "has_news")
            ),
            *(
                expr(f"min_by({name}, first_arrival_no) AS {name}")
                for name in ("version_no", "limit_ms")
            ),
            expr("sum(n_updates) AS n_updates"),
            expr("min(least(start_ms, earlier_start_ms)) AS start_ms"),
            expr("max(greatest(reach_ms, open_ms)) AS reach_ms"),
            expr("min(anchor_ms) AS punctual_ms"),
        )
        .drop("session", "last_closer")
    )
