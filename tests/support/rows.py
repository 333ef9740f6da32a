"""Builders for small test tables. All ids, names and readings in the tests are synthetic."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbwatch import Catalogue, schemas
from curbwatch.settings import MINUTE_MS


def make_rule(
    zones: Sequence | None = ("z",),
    maximum=None,
    minimum=None,
    units="kph",
    kind="Speed",
    rule_id="r",
) -> dict:
    zones = None if zones is None else list(zones)
    return dict(
        rule_id=rule_id,
        policy_type=kind,
        units=units,
        minimum=minimum,
        maximum=maximum,
        zones=zones,
    )


def make_policy(
    policy_id: str | None, *rules: dict | None, kind: str | None = "Speed", **fields
) -> dict:
    return {"policy_id": policy_id, "policy_type": kind, "rules": list(rules), **fields}


def make_speed_policy(
    policy_id: str = "p", maximum: float | None = 60, zones: Sequence = ("z",), **fields
) -> dict:
    return make_policy(policy_id, make_rule(zones, maximum), **fields)


def make_time_policy(
    policy_id: str = "t",
    minutes: float = 5,
    zones: Sequence = ("z",),
    minimum=None,
    **fields
) -> dict:
    return make_policy(
        policy_id,
        make_rule(zones, minutes, minimum, "minutes", "Time"),
        kind="Time",
        **fields
    )


def event(
    minute: float,
    speed: float | None = 0,
    zones: Sequence | None = ("z",),
    vehicle="v",
    **fields
) -> dict:
    """Build an event whose arrival time equals its event time, unless overridden in ``fields``."""
    ts_ms = round(minute * MINUTE_MS)
    zones = None if zones is None else list(zones)
    row = dict(
        vehicle_id=vehicle,
        vehicle_type="Car",
        zones=zones,
        speed=speed,
        ts_ms=ts_ms,
        received_at_ms=ts_ms,
    )
    return row | fields


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Build an Arrow table with the given DDL schema. The first column defaults to the 1-based row number."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [{arrow_schema.names[0]: row_no} | row for row_no, row in enumerate(rows, 1)],
        arrow_schema,
    )


def table(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_events_df(spark: SparkSession, *events: dict) -> DataFrame:
    return table(spark, events, schemas.EVENTS_SCHEMA)


def make_policies_df(spark: SparkSession, *policies: dict) -> DataFrame:
    return table(spark, policies, schemas.POLICIES_SCHEMA)


def versions_table(spark: SparkSession, *versions: tuple[float, dict]) -> DataFrame:
    """Build a policy feed DataFrame from ``(arrival minute, policy)`` pairs."""
    rows = (
        {**version, "received_at_ms": round(minute * MINUTE_MS)}
        for minute, version in versions
    )
    return table(spark, rows, schemas.POLICY_VERSIONS_SCHEMA)


def make_catalogue(spark: SparkSession, *policies: dict) -> Catalogue:
    return Catalogue.of(make_policies_df(spark, *policies))
