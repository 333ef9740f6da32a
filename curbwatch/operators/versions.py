"""Point-in-time policy matching: each event is matched against the versions received by its event time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, first, posexplode_outer

from curbwatch.functions.clock import LAST_MS, within_duration_sql
from curbwatch.functions.readings import has_vehicle_and_timestamp
from curbwatch.functions.rules import is_violating, policy_zones
from curbwatch.operators.matching import (
    UPDATE_COLUMNS,
    as_updates,
    build_vehicle_histories,
    with_step_zones,
)
from curbwatch.operators.policies import policy_history, with_governing_rule
from curbwatch.plans.lookup import Lookup
from curbwatch.plans.search import with_rank
from curbwatch.plans.slices import SlicedFrame
from curbwatch.settings import DEFAULT_TIMING, Timing


@dataclass(frozen=True)
class PolicyTimeline:
    """All valid policy versions, organized so that frequent updates do not slow down the join.

    Events are joined to zone validity intervals (*spells*): consecutive revisions in which a policy lists a zone. A
    policy whose limit changes hourly therefore still has one row per zone. The revision is then found by binary search.
    """

    versions: Lookup
    most_revisions: int

    @classmethod
    def of(cls, versions: DataFrame) -> PolicyTimeline:
        history = with_governing_rule(policy_history(versions)).withColumn(
            "policy_zones", policy_zones()
        )
        lookup = Lookup.of(
            history.selectExpr(
                "policy_id",
                "revision",
                "valid_from_ms",
                f"coalesce(valid_to_ms, {LAST_MS}) AS valid_to_ms",
                "policy_zones",
                "struct(version_no, policy_type, rule_id, rule_units, rule_minimum, rule_maximum) AS terms",
            )
        )
        return cls(lookup, lookup.rows.selectExpr("max(revision)").first()[0] or 0)

    def spells_over(
        self, df: DataFrame, zones: Column, from_ms: str, to_ms: str
    ) -> DataFrame:
        """Join each row to the validity intervals of its zones that overlap ``[from_ms, to_ms]``.

        Adds the zone's index ``zone_pos``, and the interval's ``policy_id``, ``first_revision``, ``last_revision``,
        ``spell_from_ms`` and ``spell_to_ms``.
        """
        return (
            self.versions.reshape(_zone_validity_intervals)
            .join_to(
                df.select("*", posexplode_outer(zones).alias("zone_pos", "zone_id")),
                "zone_id",
            )
            .filter(f"spell_from_ms <= {to_ms} AND spell_to_ms > {from_ms}")
        )

    def with_revisions_at(self, df: DataFrame, **timestamp_cols: str) -> DataFrame:
        """For each ``name=column``, add ``name`` with the policy's revision as of that timestamp, or 0 if none."""
        df = self.versions.reshape(_collect_version_times).join_to(df, "policy_id")
        for name, timestamp_col in timestamp_cols.items():
            df = with_rank(
                df, name, "arrivals", timestamp_col, self.most_revisions, inclusive=True
            )
        return df.drop("arrivals")

    def with_terms(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Add the version number, arrival time, type and governing rule, joining on ``policy_id`` and ``revision``."""
        columns = ("policy_id", "revision", "valid_from_ms", "terms.*", *extra_cols)
        return self.versions.reshape(
            lambda versions: versions.select(*columns)
        ).join_to(df, "policy_id", "revision")


def _zone_validity_intervals(versions: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("policy_id", "zone_id").orderBy("revision")
    )
    return (
        versions.withColumn("zone_id", explode("policy_zones"))
        .withColumn("spell", col("revision") - row_number)
        .groupBy("policy_id", "zone_id", "spell")
        .agg(
            expr("min(revision) AS first_revision"),
            expr("max(revision) AS last_revision"),
            expr("min(valid_from_ms) AS spell_from_ms"),
            expr("max(valid_to_ms) AS spell_to_ms"),
        )
        .drop("spell")
    )


def _collect_version_times(versions: DataFrame) -> DataFrame:
    return versions.groupBy("policy_id").agg(
        expr("sort_array(collect_list(valid_from_ms)) AS arrivals")
    )


def match_policies_as_of(events: DataFrame, timeline: PolicyTimeline) -> DataFrame:
    """Return one row per valid event and matching policy as of the event time, with ``is_violating``.

    Each pair is emitted only for its first shared zone, which avoids a shuffle to deduplicate.
    """
    pairs = timeline.spells_over(
        events.filter(has_vehicle_and_timestamp()), col("zones"), "ts_ms", "ts_ms"
    )
    return (
        timeline.with_terms(
            timeline.with_revisions_at(pairs, revision="ts_ms"), "policy_zones"
        )
        .filter(
            "array_position(zones, get(array_intersect(zones, policy_zones), 0)) = zone_pos + 1"
        )
        .drop(
            "zone_id",
            "zone_pos",
            "first_revision",
            "last_revision",
            "spell_from_ms",
            "spell_to_ms",
        )
        .withColumn("is_violating", is_violating())
    )


def build_update_feed_as_of(
    histories: SlicedFrame, timeline: PolicyTimeline, timing: Timing = DEFAULT_TIMING
) -> SlicedFrame:
    """Build point-in-time matches and exits, each with the ``version_no`` in force at its event time.

    A vehicle can also exit a policy that only applied to it between two of its events because of a new version.
    """
    steps = histories.with_previous("ts_ms", "zones")
    return build_updates_from_steps(
        steps,
        timeline,
        "ts_ms",
        expr(within_duration_sql("ts_ms", "prev_ts_ms", timing.timeout_ms)),
    )


def build_updates_from_steps(
    steps: SlicedFrame,
    timeline: PolicyTimeline,
    as_of_col: str,
    include_previous: Column,
) -> SlicedFrame:
    """Build matches and exits from events that have ``prev_zones`` and ``prev_<as_of_col>`` columns.

    ``as_of_col`` is the policy lookup timestamp. The previous event is used only where ``include_previous`` is true.
    """
    df = with_step_zones(steps.rows, include_previous)
    pairs = (
        timeline.spells_over(
            df, col("step_zones"), f"least(prev_{as_of_col}, {as_of_col})", as_of_col
        )
        .withColumn(
            "matched", expr(f"zone_pos < size(zones) AND spell_to_ms > {as_of_col}")
        )
        .filter("matched OR stayed OR zone_pos >= size(zones)")
        .groupBy(*steps.partition, "arrival_no", "policy_id")
        .agg(
            expr("bool_or(matched) AS matched"),
            *(first(name).alias(name) for name in _event_columns(steps)),
        )
    )
    return steps.holding(
        as_updates(
            timeline.with_terms(timeline.with_revisions_at(pairs, revision=as_of_col))
        )
    )


def _event_columns(steps: SlicedFrame) -> list[str]:
    return [
        name
        for name in steps.rows.columns
        if name not in (*steps.partition, "arrival_no")
    ]


def match_updates_as_of(
    events: DataFrame, timeline: PolicyTimeline, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Return the point-in-time change feed of matches and exits. Policy versions never apply retroactively."""
    return build_update_feed_as_of(
        build_vehicle_histories(events), timeline, timing
    ).rows.select(*UPDATE_COLUMNS, "version_no")
