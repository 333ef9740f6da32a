"""Match events to policies by zone, and detect when a vehicle exits a policy's zones."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lead, when

from curbwatch.functions.clock import within_duration_sql
from curbwatch.functions.readings import has_vehicle_and_timestamp
from curbwatch.functions.rules import (
    at_least,
    violates_bounds,
    first_violated_rule_no,
    is_violating,
    unit_conversion_factor,
)
from curbwatch.functions.sets import is_empty, has_overlap
from curbwatch.operators.applicability import Check, applies, with_overriders
from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.policies import explode_rules
from curbwatch.plans.slices import SlicedFrame
from curbwatch.schemas import EVENT_ORDER, SPEED, TIME, VEHICLE_KEY
from curbwatch.settings import DEFAULT_TIMING, Timing

UPDATE_COLUMNS = (
    "policy_id",
    "arrival_no",
    "policy_type",
    "vehicle_id",
    "ts_ms",
    "speed",
    "matched",
    "rule_id",
    "rule_units",
    "rule_minimum",
    "rule_maximum",
)

# Whether the policy covers any of the previous event's zones. Cheap checks short-circuit most rows.
_WAS_INSIDE = """
    stayed OR array_position(prev_zones, shared_zone) > 0
    OR size(policy_zones) > 1 AND size(array_intersect(prev_zones, policy_zones)) > 0
"""


def build_vehicle_histories(events: DataFrame) -> SlicedFrame:
    """Return each vehicle's valid events in event-time order, with skewed vehicles split across several tasks."""
    return SlicedFrame.of(
        events.filter(has_vehicle_and_timestamp()), VEHICLE_KEY, EVENT_ORDER
    )


def match_policies(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return one row per valid event and policy that share a zone, with the columns of both and ``is_violating``."""
    matches = catalogue.match(events.filter(has_vehicle_and_timestamp()), col("zones"))
    return matches.withColumn("is_violating", is_violating()).drop(
        "shared_zone", "zone_pos"
    )


def build_update_feed(
    histories: SlicedFrame,
    catalogue: Catalogue,
    timing: Timing = DEFAULT_TIMING,
    enforce: Collection[str] = (),
) -> SlicedFrame:
    """Build one update per event and policy matched by either that event or the vehicle's previous one.

    If only the previous event matched, the update is an exit, with ``matched`` false. A previous event older than the
    timeout produces no exits. Matches and exits come from a single join on the combined zones of both events.
    ``enforce`` lists additional checks (see ``Check``) that a match must pass; failing one counts as leaving the zone.

    Rows keep their event and policy columns, plus ``prev_matched``, ``prev_ts_ms`` and ``prev_speed``.
    Spark prunes the unused columns.
    """
    checks = {Check(name) for name in enforce}
    if Check.SPEED_UNITS in checks:
        catalogue = catalogue.in_kph()
    steps = histories.with_previous(
        "ts_ms", "zones", "vehicle_type", "speed", next_in_slice_ms=lead("ts_ms")
    )
    rows = with_step_zones(
        steps.rows, expr(within_duration_sql("ts_ms", "prev_ts_ms", timing.timeout_ms))
    )
    pairs = catalogue.match(rows, col("step_zones"))
    if Check.SUPERSESSION in checks:
        pairs = with_overriders(pairs, catalogue)
    pairs = pairs.withColumns(
        {
            "matched": expr("zone_pos < size(zones)") & applies(checks),
            "prev_matched": expr(_WAS_INSIDE) & applies(checks, "prev_"),
        }
    )
    return histories.holding(
        as_updates(pairs.filter("matched OR prev_matched") if checks else pairs)
    )


def with_step_zones(steps: DataFrame, within_timeout: Column) -> DataFrame:
    """Add ``step_zones``: an event's ``zones``, followed by its ``prev_zones`` unless the two are equal (``stayed``).

    A zone's index therefore identifies which event it came from. Null arrays become empty, as does ``prev_zones``
    unless ``within_timeout`` is true.
    """
    zone_cols = {
        "zones": col("zones"),
        "prev_zones": when(within_timeout, col("prev_zones")),
    }
    return (
        steps.withColumns(
            {name: coalesce(zones, array()) for name, zones in zone_cols.items()}
        )
        .withColumn("stayed", expr("zones = prev_zones"))
        .withColumn("step_zones", expr("if(stayed, zones, concat(zones, prev_zones))"))
    )


def as_updates(pairs: DataFrame) -> DataFrame:
    """Null out the rule bounds for exits and the speed for time policies, then add ``is_violating``."""
    masked_cols = {
        "speed": expr(f"if(policy_type = '{SPEED}', speed, null)"),
        "rule_minimum": expr("if(matched, rule_minimum, null)"),
        "rule_maximum": expr("if(matched, rule_maximum, null)"),
    }
    return pairs.withColumns(masked_cols).withColumn("is_violating", is_violating())


def feed_from_stored_updates(updates: DataFrame) -> SlicedFrame:
    """Build a feed from stored ``match_updates`` output, to compute sessions and violations without rematching."""
    return SlicedFrame.of(as_updates(updates), VEHICLE_KEY, EVENT_ORDER)


def match_updates(
    events: DataFrame,
    catalogue: Catalogue,
    timing: Timing = DEFAULT_TIMING,
    enforce: Collection[str] = (),
) -> DataFrame:
    """Return the change feed of matches and exits. A match is emitted for every event, not only on entry."""
    return build_update_feed(
        build_vehicle_histories(events), catalogue, timing, enforce
    ).rows.select(*UPDATE_COLUMNS)


def policy_exits(
    events: DataFrame, catalogue: Catalogue, timing: Timing = DEFAULT_TIMING
) -> DataFrame:
    """Return all exits, with the time last seen inside and whether the exit is due to a missing position."""
    exits = build_update_feed(
        build_vehicle_histories(events), catalogue, timing
    ).rows.filter("NOT matched")
    return exits.select(
        "policy_id",
        "arrival_no",
        "policy_type",
        "rule_id",
        "vehicle_id",
        "ts_ms",
        col("prev_ts_ms").alias("last_inside_ms"),
        is_empty("zones").alias("no_position"),
    )


def split_by_type(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split updates or violations into speed-policy and time-policy rows, dropping ``speed`` from the latter."""
    return df.filter(f"policy_type = '{SPEED}'"), df.filter(
        f"policy_type = '{TIME}'"
    ).drop("speed")


def with_first_violated_rule(matches: DataFrame) -> DataFrame:
    """Add the position and id of the first rule whose speed bounds a match violates, regardless of the rule's zones."""
    with_rule_no = matches.withColumn("violated_rule_no", first_violated_rule_no())
    return with_rule_no.withColumn(
        "violated_rule_id", expr("get(rules, violated_rule_no - 1).rule_id")
    )


def zone_rule_breaches(events: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return readings that breach any speed rule, not only the governing one, using each rule's own zones and units."""
    bounds_kph = {
        bound: col(f"rule.{bound}") * unit_conversion_factor("rule.units")
        for bound in ("minimum", "maximum")
    }
    is_over = at_least("speed", "maximum")
    return (
        explode_rules(match_policies(events, catalogue.of_type(SPEED)))
        .withColumns(bounds_kph)
        .filter(violates_bounds() & has_overlap("zones", "rule.zones"))
        .select(
            "policy_id",
            "arrival_no",
            "rule_no",
            "vehicle_id",
            "ts_ms",
            "speed",
            when(is_over, "over").otherwise("under").alias("breach"),
            when(is_over, col("maximum")).otherwise(col("minimum")).alias("bound_kph"),
            col("is_violating").alias("already_flagged"),
        )
    )
