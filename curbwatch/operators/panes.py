"""Session windows that can also be closed by a row, which Spark's ``session_window`` cannot express.

A *session* is a sequence of rows in a group where consecutive rows are at most the session gap apart. A *pane* is the
part of a session up to and including a closing row, or up to the end of the session.

Panes are first built within each slice of a vehicle's history. Only the first and last pane of a slice (its *edges*)
can cross a slice boundary, so only those two are shuffled by group and merged. In streaming, the state from previous
micro-batches is merged in as an additional slice.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from curbwatch.functions.clock import within_duration_sql
from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.slices import SLICE_COLUMN, SlicedFrame, MergeableAggregate


@dataclass(frozen=True)
class PaneSpec:
    """Defines how rows with ``ts_ms``, ``arrival_no`` and ``matched`` are split into panes and aggregated.

    Every pane includes its grouping columns, ``start_ms`` (the session start), ``first_arrival_no``,
    ``first_ts_ms``, ``last_ts_ms``, ``n_updates``, and the ``closed`` and ``exited`` flags of its last row.

    Attributes:
        by: Grouping columns in addition to the vehicle key. Must not be null.
        gap_ms: Maximum gap within a session, as a number or a SQL expression over the ``by`` columns.
        closes: Predicate that is true for rows that close a pane. Must not be null.
        opening: Additional columns to take from the first row of a pane.
        closing: Additional columns to take from the last row of a pane.
        totals: Aggregates over the rows of a pane.
        numbered: Whether to add ``pane_no``, the 1-based index of the pane within its session.
    """

    by: tuple[str, ...]
    gap_ms: int | str
    closes: Column
    opening: Mapping[str, Column] = field(default_factory=dict)
    closing: Mapping[str, Column] = field(default_factory=dict)
    totals: Mapping[str, MergeableAggregate] = field(default_factory=dict)
    numbered: bool = False

    @property
    def first_columns(self) -> list[str]:
        return ["first_arrival_no", "first_ts_ms", *self.opening]

    @property
    def last_columns(self) -> list[str]:
        return ["last_ts_ms", "closed", "exited", *self.closing]


def build_panes(
    feed: SlicedFrame, spec: PaneSpec, pane_filter: Column | None = None
) -> DataFrame:
    """Return one row per pane matching ``pane_filter``. Other panes are dropped before checkpointing or shuffling."""
    pane_filter = lit(True) if pane_filter is None else pane_filter
    fragments = _build_pane_fragments(feed, spec)
    if feed.is_split:
        fragments = _merge_across_slices(
            fragments,
            feed.keys,
            spec,
            pane_filter,
            expr(f"{SLICE_COLUMN} > 0 AND (is_head OR is_tail)"),
        )
    return fragments.filter(pane_filter).drop(SLICE_COLUMN, "is_head", "is_tail")


def build_microbatch_panes(
    feed: SlicedFrame, spec: PaneSpec, pane_filter: Column, tails: DataFrame | None
) -> DataFrame:
    """Return a micro-batch's panes matching ``pane_filter``, plus each group's latest pane, flagged ``is_tail``.

    ``tails`` holds the flagged rows of the previous batch. They are extended by new rows or returned unchanged.
    When there are no hot keys, all panes of a group fit in one task and are merged there without a join.
    """
    fragments = _build_pane_fragments(feed, spec)
    is_edge = expr("is_head OR is_tail")
    output_filter = pane_filter | col("is_tail")
    if tails is not None:
        fragments = _union_previous_tails(fragments, tails)
    if feed.is_split:
        return _merge_across_slices(
            fragments, feed.keys, spec, pane_filter, is_edge
        ).filter(output_filter)
    group = [*feed.keys, *spec.by]
    linked_fragments = _link_edges(
        feed.spread(fragments.filter(pane_filter | is_edge), *group), group, spec
    )
    return materialize(
        _merge_linked_fragments(linked_fragments, group, spec).filter(output_filter)
    )


def resume_panes(
    feed: SlicedFrame,
    spec: PaneSpec,
    pane_filter: Column,
    tails: DataFrame,
    may_resume: Column,
) -> DataFrame:
    """Return the panes matching ``pane_filter`` for a feed in which a few groups resume from ``tails``.

    ``may_resume`` must be non-null, and true for every first pane within the session gap of its group's tail. Other
    panes are shuffled for merging only if their vehicle is split across slices.
    """
    is_edge = expr(f"{SLICE_COLUMN} != 0 AND (is_head OR is_tail)") | (
        col("is_head") & may_resume
    )
    fragments = _union_previous_tails(_build_pane_fragments(feed, spec), tails)
    return (
        _merge_across_slices(fragments, feed.keys, spec, pane_filter, is_edge)
        .filter(pane_filter)
        .drop("is_tail")
    )


def _union_previous_tails(fragments: DataFrame, tails: DataFrame) -> DataFrame:
    previous_tails = tails.withColumns(
        {SLICE_COLUMN: lit(-1), "is_head": lit(True), "is_tail": lit(True)}
    )
    return fragments.unionByName(previous_tails.selectExpr(*fragments.columns))


def _in_same_session(ms: str, earlier_ms: str, spec: PaneSpec) -> Column:
    """Check that both timestamps are non-null and within the session gap."""
    return expr(f"{within_duration_sql(ms, earlier_ms, spec.gap_ms)} <=> true")


def _build_pane_fragments(feed: SlicedFrame, spec: PaneSpec) -> DataFrame:
    """Build the panes within each slice. Each is derived from its last row, which takes one sort and no groupBy."""
    ordered_window = feed.window(*spec.by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def forward_fill(flag_col: str, value: Column) -> Column:
        return last(when(col(flag_col), value), ignorenulls=True).over(running_window)

    ts_ms = col("ts_ms")
    first_row_exprs = {
        "first_arrival_no": col("arrival_no"),
        "first_ts_ms": ts_ms,
        "first_row_no": col("row_no"),
    }
    if spec.opening:
        # Wrap the values in a struct so the forward fill does not skip nulls in a pane's first row.
        first_row_exprs["opening"] = struct(
            *(value.alias(name) for name, value in spec.opening.items())
        )
    df = (
        feed.spread(feed.rows)
        .withColumns({"closed": spec.closes, **spec.closing})
        .withColumns(
            {
                "row_no": row_number().over(ordered_window),
                "earlier_ms": lag("ts_ms").over(ordered_window),
                "later_ms": lead("ts_ms").over(ordered_window),
                "follows_closer": lag("closed").over(ordered_window),
            }
        )
        .withColumn("opens_session", ~_in_same_session("ts_ms", "earlier_ms", spec))
        .withColumn("opens_pane", expr("opens_session OR follows_closer"))
        .withColumns(
            {
                "start_ms": forward_fill("opens_session", ts_ms),
                **{
                    name: forward_fill("opens_pane", value)
                    for name, value in first_row_exprs.items()
                },
            }
        )
    )
    if spec.totals:
        pane_window = Window.partitionBy(*feed.partition, *spec.by, "first_row_no")
        df = df.withColumns(
            {
                name: agg.of(agg.value).over(pane_window)
                for name, agg in spec.totals.items()
            }
        )
    df = df.filter(col("closed") | ~_in_same_session("later_ms", "ts_ms", spec))
    if spec.numbered:
        df = df.withColumn(
            "pane_no",
            row_number().over(feed.window(*spec.by, "start_ms")).cast("bigint"),
        )
    return df.selectExpr(
        *feed.keys,
        *spec.by,
        "start_ms",
        *(["pane_no"] if spec.numbered else []),
        "first_arrival_no",
        "first_ts_ms",
        *(f"opening.{name}" for name in spec.opening),
        "ts_ms AS last_ts_ms",
        "bigint(row_no - first_row_no + 1) AS n_updates",
        "closed",
        "NOT matched AS exited",
        *spec.closing,
        *spec.totals,
        SLICE_COLUMN if feed.is_split else f"0 AS {SLICE_COLUMN}",
        "first_row_no = 1 AS is_head",
        "later_ms IS NULL AS is_tail",
    )


def _merge_across_slices(
    fragments: DataFrame,
    keys: Sequence[str],
    spec: PaneSpec,
    pane_filter: Column,
    is_edge: Column,
) -> DataFrame:
    """Merge panes split by slice boundaries, and correct each pane's session start and number for the full session."""
    group = [*keys, *spec.by]
    fragments = materialize(fragments.filter(pane_filter | is_edge))
    edges = Lookup.of(_link_edges(fragments.filter(is_edge), group, spec))
    merged_panes = _merge_linked_fragments(edges.rows, group, spec)

    corrections = {"start_ms": expr("nvl(session_ms, start_ms)")}
    if spec.numbered:
        corrections["pane_no"] = expr("pane_no + nvl(n_earlier, 0)")
    session_keys = [*group, SLICE_COLUMN, "start_ms"]
    resumed_sessions = edges.reshape(
        lambda df: df.filter("resumes_session").select(
            *session_keys, "session_ms", "n_earlier"
        )
    )
    if not edges.is_broadcast:
        # Few edges resume a session. Sized separately, they may be broadcast, which avoids shuffling the other panes.
        resumed_sessions = Lookup.of(resumed_sessions.rows)
    interior_panes = resumed_sessions.join_to(
        fragments.filter(~is_edge), *session_keys, how="left", hot_keys=False
    ).withColumns(corrections)
    return merged_panes.unionByName(interior_panes.selectExpr(*merged_panes.columns))


def _merge_linked_fragments(
    linked_fragments: DataFrame, group: list[str], spec: PaneSpec
) -> DataFrame:
    """Aggregate the fragments that ``_link_edges`` assigned to the same pane into one row."""
    merged_panes = linked_fragments.groupBy(*group, "joined_pane").agg(
        expr("min(session_ms) AS start_ms"),
        *([expr("min(pane_no + n_earlier) AS pane_no")] if spec.numbered else []),
        *(
            expr(f"min_by({name}, {SLICE_COLUMN}) AS {name}")
            for name in spec.first_columns
        ),
        *(
            expr(f"max_by({name}, {SLICE_COLUMN}) AS {name}")
            for name in spec.last_columns
        ),
        expr("sum(n_updates) AS n_updates"),
        *(agg.of(name).alias(name) for name, agg in spec.totals.items()),
        expr("bool_or(is_latest) AS is_tail"),
    )
    return merged_panes.drop("joined_pane")


def _link_edges(edges: DataFrame, group: list[str], spec: PaneSpec) -> DataFrame:
    """Link each slice's first and last pane to the preceding ones. A group has at most two such rows per slice.

    Adds ``session_ms`` (the actual session start), ``n_earlier`` (the number of panes the session completed in earlier
    slices) and ``joined_pane`` (an ID shared by all fragments of a pane). Any interior panes also get these columns.
    """
    ordered_window = Window.partitionBy(*group).orderBy(
        SLICE_COLUMN, "is_tail", desc("is_head"), "start_ms"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    resumes_session = col("is_head") & _in_same_session(
        "first_ts_ms", "prior_last_ts_ms", spec
    )
    new_session_start_ms = expr(
        "if(resumes_session OR start_ms = prior_start_ms, null, start_ms)"
    )
    linked_edges = (
        edges.withColumns(
            {
                **{
                    f"prior_{name}": lag(name).over(ordered_window)
                    for name in ("start_ms", "last_ts_ms", "closed")
                },
                "is_latest": isnull(lead(SLICE_COLUMN).over(ordered_window)),
            }
        )
        .withColumn("resumes_session", resumes_session)
        .withColumns(
            {
                "session_ms": F.max(new_session_start_ms).over(running_window),
                "joined_pane": expr(
                    "count_if(NOT resumes_session OR prior_closed)"
                ).over(running_window),
            }
        )
    )
    if not spec.numbered:
        return linked_edges.withColumn("n_earlier", lit(0))
    previous_slices_window = (
        Window.partitionBy(*group, "session_ms")
        .orderBy(SLICE_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    completed_pane_count = expr("sum(if(is_tail, pane_no - int(NOT closed), 0))").over(
        previous_slices_window
    )
    return linked_edges.withColumn("n_earlier", coalesce(completed_pane_count, lit(0)))
