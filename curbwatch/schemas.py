"""Schemas of the stored feeds. Columns ending in ``_ms`` hold epoch milliseconds."""

# Policy and vehicle types, exactly as they appear in the feeds.
SPEED, TIME = "Speed", "Time"
POLICY_TYPES = (SPEED, TIME)
VEHICLE_TYPES = ("Bike", "Car", "Scooter")

# A vehicle's events are ordered by event time, with arrival order as the tiebreaker to give a total order.
VEHICLE_KEY = ("vehicle_id",)
EVENT_ORDER = ("ts_ms", "arrival_no")

EVENTS_SCHEMA = """
    arrival_no BIGINT, event_id STRING, vehicle_id STRING, vehicle_type STRING, zones ARRAY<STRING>,
    speed DOUBLE, ts_ms BIGINT, received_at_ms BIGINT
"""

RULES_SCHEMA = """ARRAY<STRUCT<
    rule_id: STRING, rule_name: STRING, policy_type: STRING, units: STRING,
    minimum: DOUBLE, maximum: DOUBLE, zones: ARRAY<STRING>
>>"""
MATCHES_SCHEMA = "STRUCT<vehicle_types: ARRAY<STRING>>"
_POLICY_FIELDS = f"""
    policy_id STRING, policy_name STRING, description STRING, policy_type STRING, rules {RULES_SCHEMA},
    starts_at_ms BIGINT, ends_at_ms BIGINT, matches {MATCHES_SCHEMA}, supersedes ARRAY<STRING>
"""
POLICIES_SCHEMA = f"entry_no BIGINT, {_POLICY_FIELDS}"
POLICY_VERSIONS_SCHEMA = f"version_no BIGINT, {_POLICY_FIELDS}, received_at_ms BIGINT"

MESSAGES_SCHEMA = "message_id BIGINT, received_at_ms BIGINT, json_text STRING"
FILES_SCHEMA = "file_id BIGINT, file_name STRING, json_text STRING"
ZONE_DIRECTORY_SCHEMA = "zone_id STRING, zone_name STRING, zone_kind STRING"

VIOLATIONS_SCHEMA = """
    policy_id STRING, first_arrival_no BIGINT, policy_type STRING, vehicle_id STRING, start_ms BIGINT, end_ms BIGINT,
    first_ts_ms BIGINT, last_ts_ms BIGINT, duration_ms BIGINT
"""
VIOLATION_KEY = ("policy_id", "first_arrival_no")
