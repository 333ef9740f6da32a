"""Column expressions for policy rule validation, zone matching and violation checks."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from curbwatch.functions.sets import to_sorted_set, has_overlap
from curbwatch.schemas import POLICY_TYPES, SPEED, TIME
from curbwatch.settings import HOUR_MS, MINUTE_MS, SECOND_MS

# Supported rule units and their conversion factors to event units: kph for speeds, milliseconds for dwell times.
SPEED_UNITS = {"kph": 1.0, "mph": 1.609344}
TIME_UNITS = {"seconds": SECOND_MS, "minutes": MINUTE_MS, "hours": HOUR_MS}


def unit_conversion_factor(units_col: str) -> Column:
    """Return the factor that converts a bound from the units in ``units_col`` to kph or milliseconds."""
    cases = " ".join(
        f"WHEN '{unit}' THEN {factor}D"
        for unit, factor in (SPEED_UNITS | TIME_UNITS).items()
    )
    return expr(f"CASE {units_col} {cases} END")


def _to_sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


_RULE_ERROR_SQL = f"""
    CASE WHEN NOT (rule.policy_type IN ({_to_sql_list(POLICY_TYPES)})) <=> true THEN 'unknown_type'
         WHEN NOT if(rule.policy_type = '{SPEED}',
                     rule.units IN ({_to_sql_list(SPEED_UNITS)}),
                     rule.units IN ({_to_sql_list(TIME_UNITS)})) <=> true THEN 'bad_units'
         WHEN rule.policy_type = '{TIME}' AND rule.maximum IS NULL THEN 'no_maximum'
    END
"""


def rule_validation_error() -> Column:
    """Return the validation error for the row's ``rule``, or null if it is valid. Speed rules may omit bounds."""
    return expr(_RULE_ERROR_SQL)


def policy_validation_error() -> Column:
    """Return the validation error for the row's policy, or null if it is valid."""
    return expr(f"""
        CASE WHEN policy_id IS NULL THEN 'no_id'
             WHEN rules IS NULL OR size(rules) = 0 THEN 'no_rules'
             WHEN exists(rules, rule -> {_RULE_ERROR_SQL} IS NOT NULL) THEN 'invalid_rule'
             WHEN exists(rules, rule -> NOT rule.policy_type <=> policy_type) THEN 'type_mismatch'
        END
    """)


def policy_zones() -> Column:
    """Return the distinct zones across all of the row's ``rules``."""
    return to_sorted_set(expr("flatten(array_compact(rules.zones))"))


def in_policy_zones(zones: Column | str = "zones") -> Column:
    """Check whether any of the row's ``rules`` shares a zone with the event."""
    return has_overlap(zones, policy_zones())


def _at_least_sql(value: str, bound: str) -> str:
    return f"({value} >= {bound} AND NOT isnan({value})) <=> true"


def at_least(value: str, bound: str) -> Column:
    """Check ``value >= bound``, returning false for null or NaN (which Spark orders above every number)."""
    return expr(_at_least_sql(value, bound))


def violates_bounds(
    speed: str = "speed", minimum: str = "minimum", maximum: str = "maximum"
) -> Column:
    """Check whether the speed violates either bound. A speed exactly at a bound counts as a violation."""
    return expr(f"{_at_least_sql(speed, maximum)} OR {_at_least_sql(minimum, speed)}")


def is_violating(speed: str = "speed") -> Column:
    """Check whether a match violates the speed bounds on its row. Always false for exits, which have no bounds."""
    return expr(f"policy_type = '{SPEED}'") & violates_bounds(
        speed, "rule_minimum", "rule_maximum"
    )


def first_violated_rule_no() -> Column:
    """Return the 1-based index of the first violated rule in a speed policy's ``rules``, or null if there is none."""
    flags_sql = f"transform(rules, rule -> {_at_least_sql('speed', 'rule.maximum')} OR {_at_least_sql('rule.minimum', 'speed')})"
    return expr(
        f"if(policy_type = '{SPEED}', nullif(int(array_position({flags_sql}, true)), 0), null)"
    )
