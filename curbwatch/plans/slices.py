"""Ordered window functions over skewed keys.

A window partitioned by vehicle sorts a high-volume tracker's entire history in one task, and salting would separate
adjacent rows. Instead, each hot key is *range-partitioned* into slices and windows run per slice, with minimal state
(one adjacent row or one running aggregate) carried across each boundary. The results match those of a plain window.
Other keys are not split, and if there are no hot keys the plan is just the plain window.

Spark sizes a window's tasks by shuffle bytes, up to a fixed number of tasks. That does not account for each row later
fanning out to its zones and policies and being sorted again, so this module derives the task count from the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    collect_list,
    greatest,
    lag,
    lead,
    least,
    sort_array,
    struct,
)

from curbwatch.plans.lineage import materialize
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.search import with_rank
from curbwatch.plans.sizing import estimate_task_count
from curbwatch.settings import MIN_HOT_KEY_ROWS, ROWS_PER_TASK, SHUFFLE_PARTITIONS

# 0 for an unsplit key; the slices of a split key are numbered from 1.
SLICE_COLUMN = "slice_no"
_ENDS_SLICE_COLUMN = "ends_slice"

# The number of slices for a key at the hot-key threshold, and the number of rows sampled per slice.
_SLICES_PER_HOT_KEY = 4
_SAMPLES_PER_SLICE = 16
# Approximate cap on slices per table. Bounds the size of the sample and of the broadcast slice boundaries.
_MAX_SLICES = 100_000


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged by applying the same function again."""

    function: Literal["sum", "min", "max"]
    value: Column

    def of(self, value: Column | str) -> Column:
        return call_function(self.function, value)

    def of_both(self, left: str, right: str) -> Column:
        if self.function == "sum":
            return F.expr(f"coalesce({left} + {right}, {left}, {right})")
        return least(left, right) if self.function == "min" else greatest(left, right)


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame with its window ``keys`` and ``order``, plus a ``slice_no`` column if any key was split.

    Windows run in ``n_tasks`` tasks. If one task could sort all rows, ``n_tasks`` is None and Spark chooses the count.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    n_tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> SlicedFrame:
        """Slice the hot keys of ``df``, or the whole table if there are no keys.

        Key and sort columns must not be null. Finding the slice boundaries scans them up to twice. If ``df`` is
        expensive to compute, materialize it first, or pass a cheaper table with most of the same rows as ``like``.
        """
        sizing_df = df if like is None else like
        n_rows, max_key_rows = _estimate_row_counts(sizing_df, keys)
        unsplit = cls(
            df,
            tuple(keys),
            tuple(order_by),
            estimate_task_count(df.sparkSession, n_rows),
        )
        boundaries = _find_slice_boundaries(
            sizing_df, keys, order_by, n_rows, max_key_rows
        )
        if boundaries is None:
            return unsplit
        if keys:
            df = boundaries.join_to(df, *keys, how="left")
        else:
            df = df.withColumn("cuts", boundaries.rows.scalar())
        sort_key = f"struct({', '.join(order_by)})"
        df = with_rank(
            df,
            "n_cuts_before",
            "cuts",
            sort_key,
            boundaries.rows.selectExpr("max(size(cuts))").first()[0],
        )
        slice_columns = {
            SLICE_COLUMN: F.expr("if(cuts IS NULL, 0, n_cuts_before + 1)"),
            _ENDS_SLICE_COLUMN: F.expr(f"get(cuts, n_cuts_before) <=> {sort_key}"),
        }
        return unsplit.holding(
            df.withColumns(slice_columns).drop("cuts", "n_cuts_before")
        )

    @property
    def is_split(self) -> bool:
        return SLICE_COLUMN in self.rows.columns

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice. Keep them in every projection and grouping to avoid another shuffle."""
        return [*self.keys, SLICE_COLUMN] if self.is_split else list(self.keys)

    @property
    def labels(self) -> list[str]:
        """The columns that a grouping must keep for ``with_previous`` or ``with_next`` to work on its result."""
        return (
            [*self.partition, _ENDS_SLICE_COLUMN] if self.is_split else self.partition
        )

    def holding(self, df: DataFrame) -> SlicedFrame:
        """Wrap ``df``, which must be derived from this frame's rows, with the same slicing."""
        return replace(self, rows=df)

    def spread(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Repartition derived rows by ``partition_by`` (default: by slice), with no shuffle if already so partitioned."""
        return (
            df
            if self.n_tasks is None
            else df.repartition(self.n_tasks, *(partition_by or self.partition))
        )

    def window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.partition, *extra_keys).orderBy(*self.order)

    def with_previous(self, *columns: str, **slice_exprs: Column) -> SlicedFrame:
        """Add ``prev_<column>`` from the previous row with the same key. The sort order must have no ties.

        ``slice_exprs`` are additional window functions to evaluate in the same pass. They see only the row's slice.
        """
        return self._with_neighbour(
            {f"prev_{name}": lag(name) for name in columns} | slice_exprs,
            keep_lent=False,
        )

    def with_next(self, *columns: str) -> SlicedFrame:
        """Add ``next_<column>`` from the next row with the same key. The sort order must have no ties."""
        shifted = self._with_neighbour(
            {f"next_{name}": lead(name) for name in columns}, keep_lent=True
        )
        # The retained boundary rows now start the next slice, so the end-of-slice flag is no longer valid.
        return self.holding(shifted.rows.drop(_ENDS_SLICE_COLUMN))

    def _with_neighbour(
        self, window_exprs: Mapping[str, Column], keep_lent: bool
    ) -> SlicedFrame:
        """Apply lag/lead, copying each slice's last row into the next and keeping the copy with the correct neighbour."""
        window = self.window()
        window_columns = {
            name: expr.over(window) for name, expr in window_exprs.items()
        }
        if not self.is_split:
            return self.holding(self.spread(self.rows).withColumns(window_columns))
        replicated_df = self.rows.withColumn(
            "lent", F.expr(f"explode(if({_ENDS_SLICE_COLUMN}, array(0, 1), array(0)))")
        )
        return self.holding(
            self.spread(
                replicated_df.withColumn(SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} + lent"))
            )
            .withColumns(window_columns)
            .filter(f"NOT {_ENDS_SLICE_COLUMN} OR lent = {int(keep_lent)}")
            .drop("lent")
        )

    def with_running(
        self,
        *extra_keys: str,
        exclusive: bool = False,
        **aggregates: MergeableAggregate,
    ) -> SlicedFrame:
        """Add running aggregates per key and ``extra_keys``, excluding the current row if ``exclusive``.

        Split rows are scanned twice, once for the per-slice aggregates. Call ``pinned`` first if they are expensive.
        """
        running_window = self.window(*extra_keys).rowsBetween(
            Window.unboundedPreceding, -1 if exclusive else Window.currentRow
        )
        running_columns = {
            name: agg.of(agg.value).over(running_window)
            for name, agg in aggregates.items()
        }
        within_slice_df = self.spread(self.rows).withColumns(running_columns)
        if not self.is_split:
            return self.holding(within_slice_df)

        group_keys = [*self.keys, *extra_keys]
        preceding_slices = (
            Window.partitionBy(*group_keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_df = (
            self.rows.filter(f"{SLICE_COLUMN} > 0")
            .groupBy(*group_keys, SLICE_COLUMN)
            .agg(*(agg.of(agg.value).alias(name) for name, agg in aggregates.items()))
            .withColumns(
                {
                    f"carried_{name}": agg.of(name).over(preceding_slices)
                    for name, agg in aggregates.items()
                }
            )
            .drop(*aggregates)
        )
        return self.holding(
            Lookup.of(carryover_df)
            .join_to(
                within_slice_df, *group_keys, SLICE_COLUMN, how="left", hot_keys=False
            )
            .withColumns(
                {
                    name: agg.of_both(name, f"carried_{name}")
                    for name, agg in aggregates.items()
                }
            )
            .drop(*(f"carried_{name}" for name in aggregates))
        )

    def in_two_parts(self, transform: Callable[[SlicedFrame], DataFrame]) -> DataFrame:
        """Transform unsplit and split keys separately and union the results, so only split keys incur extra passes."""
        if not self.is_split:
            return transform(self)
        unsplit = self.holding(
            self.rows.filter(f"{SLICE_COLUMN} = 0").drop(
                SLICE_COLUMN, _ENDS_SLICE_COLUMN
            )
        )
        return transform(unsplit).unionByName(
            transform(self.holding(self.rows.filter(f"{SLICE_COLUMN} > 0")).pinned())
        )

    def pinned(self) -> SlicedFrame:
        """Materialize the rows if they are split."""
        return self.holding(materialize(self.rows)) if self.is_split else self


def _min_hot_key_rows(spark: SparkSession, keys: Sequence[str]) -> int:
    return max(MIN_HOT_KEY_ROWS.get(spark) if keys else 0, _SLICES_PER_HOT_KEY)


def _estimate_row_counts(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Estimate the total row count and the row count of the largest key from a sample."""
    fraction = min(
        1.0,
        _SLICES_PER_HOT_KEY
        * _SAMPLES_PER_SLICE
        / _min_hot_key_rows(df.sparkSession, keys),
    )
    key_counts = (
        df.selectExpr(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.expr(f"ceil(count(*) / {fraction}D) AS size"))
    )
    return tuple(
        key_counts.selectExpr("nvl(sum(size), 0)", "nvl(max(size), 0)").first()
    )


def _find_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_rows: int,
    max_key_rows: int,
) -> Lookup | None:
    """Return one row per hot key with the sorted upper bounds of its slices, or None if there are no hot keys.

    The hot-key threshold is half the average rows per shuffle partition or half the rows per task, whichever is lower.
    Sampling is used only to detect hot keys and choose boundaries; every row is still processed.
    """
    spark = df.sparkSession
    base_threshold = (
        min(n_rows // SHUFFLE_PARTITIONS.get(spark), ROWS_PER_TASK.get(spark)) // 2
    )
    hot_key_threshold = max(
        _min_hot_key_rows(spark, keys),
        base_threshold,
        n_rows * _SLICES_PER_HOT_KEY // _MAX_SLICES,
    )
    if max_key_rows < hot_key_threshold:
        return None

    rows_per_slice = hot_key_threshold // _SLICES_PER_HOT_KEY
    stride = min(rows_per_slice, _SAMPLES_PER_SLICE)
    boundaries = Lookup.of(
        df.select(*keys, *order_by)
        .sample(stride / rows_per_slice, seed=0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_by))).alias("sampled"))
        .selectExpr(
            *keys,
            f"filter(sampled, (position, index) -> (index + 1) % {stride} = 0) AS cuts",
        )
        .filter(f"size(cuts) >= {_SLICES_PER_HOT_KEY}")
    )
    return None if boundaries.is_empty else boundaries
