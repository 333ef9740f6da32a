"""Queries that run each streaming job over a full replay of the stored feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbwatch import schemas
from curbwatch.functions.sets import join_distinct_ids
from curbwatch.jobs.policy_store import load_validated_catalogue
from curbwatch.jobs.uploads import replay_files
from curbwatch.operators.violations import Mode
from curbwatch.plans.lineage import create_scratch_dir
from curbwatch.sources.feeds import Inbox
from curbwatch.sources.sinks import Outputs
from curbwatch.sources.tables import Tables
from curbwatch.streaming.dashboard import PolicyCountStream, VehicleStateStream
from curbwatch.streaming.ingest import IngestStream
from curbwatch.streaming.job import StreamJob
from curbwatch.streaming.no_wait import NoWaitViolationStream
from curbwatch.streaming.notices import (
    JsonNoticeStream,
    MatchNoticeStream,
    TimeoutStream,
)
from curbwatch.streaming.replay import replay
from curbwatch.streaming.violations import (
    LivePolicyViolationStream,
    MatchUpdateStream,
    OverstayAlertStream,
    ViolationStream,
)

_NOTICE_COLUMNS = (
    "version_no",
    "arrival_no",
    "matched",
    "policy_id",
    "event_id",
    "vehicle_id",
    "ts_ms",
    "notice_ts_ms",
)


def _run_replay(
    spark: SparkSession,
    folder: str,
    kind: Callable[..., StreamJob],
    policy_type: str | None = None,
    **options,
) -> StreamJob:
    """Replay all events against the policy list, optionally filtered by ``policy_type``, and return the job."""
    tables = Tables(spark, folder)
    scratch_dir = create_scratch_dir(spark, "stream")
    catalogue = load_validated_catalogue(tables.policies, Outputs(scratch_dir))
    if policy_type is not None:
        catalogue = catalogue.of_type(policy_type)
    job = kind(spark, scratch_dir, catalogue=catalogue, **options)
    replay(job, tables.events)
    return job


def _run_replay_with_live_policies(
    spark: SparkSession, folder: str, kind: Callable[..., StreamJob]
) -> StreamJob:
    """Replay all events together with the policy version feed, and return the job."""
    tables = Tables(spark, folder)
    scratch_dir = create_scratch_dir(spark, "stream")
    policy_inbox = Inbox(
        spark, f"{scratch_dir}/policy_inbox", schemas.POLICY_VERSIONS_SCHEMA
    )
    job = kind(spark, scratch_dir, policy_feed=policy_inbox.contents)
    replay(job, tables.events, (tables.policy_versions, policy_inbox))
    return job


def stream_ingest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ingestion result for each queue message: its stored event or its quarantine status."""
    job = IngestStream(spark, create_scratch_dir(spark, "stream"))
    replay(job, Tables(spark, folder).event_messages)
    stored_events = job.read("events").select(
        col("arrival_no").alias("message_id"),
        lit("stored").alias("status"),
        "event_id",
        "vehicle_id",
        "vehicle_type",
        join_distinct_ids("zones").alias("zone_ids"),
        "speed",
        "ts_ms",
    )
    return stored_events.unionByName(
        job.read("quarantine").select("message_id", "status"), allowMissingColumns=True
    )


def stream_match_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matches and exits emitted by the streaming job."""
    return _run_replay(spark, folder, MatchUpdateStream).read("updates")


def stream_speed_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return speed violations, each emitted once the vehicle slowed down, left the zone or stopped reporting."""
    return _run_replay(spark, folder, ViolationStream, schemas.SPEED).read("violations")


def stream_time_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return overstays, each emitted once the vehicle left the zone or stopped reporting."""
    return _run_replay(spark, folder, ViolationStream, schemas.TIME).read("violations")


def stream_violations_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Return every speed and time window that fired, whether or not it is a violation."""
    return (
        _run_replay(spark, folder, ViolationStream, mode=Mode.LITERAL)
        .read("violations")
        .drop("closed_by")
    )


def stream_violations_live_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the violations emitted while policies were being added and replaced."""
    return (
        _run_replay_with_live_policies(spark, folder, LivePolicyViolationStream)
        .read("violations")
        .drop("closed_by")
    )


def stream_violations_no_wait(spark: SparkSession, folder: str) -> DataFrame:
    """Return the windows that fire when events and policies are processed immediately, in arrival order."""
    return _run_replay_with_live_policies(spark, folder, NoWaitViolationStream).read(
        "violations"
    )


def stream_overstay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts raised as soon as a vehicle's dwell time reached the limit."""
    return _run_replay(spark, folder, OverstayAlertStream).read("alerts")


def stream_vehicle_timeouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timeout notices emitted after two days of vehicle inactivity."""
    return _run_replay(spark, folder, TimeoutStream).read("notices")


def stream_match_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single notice feed of vehicles rematched by new policy versions and vehicles that timed out."""
    return (
        _run_replay_with_live_policies(spark, folder, MatchNoticeStream)
        .read("notices")
        .select(*_NOTICE_COLUMNS)
    )


def stream_notices_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rematch and timeout notices emitted as JSON lines, each with the full event and policy version."""
    return (
        _run_replay_with_live_policies(spark, folder, JsonNoticeStream)
        .read("notices")
        .select(*_NOTICE_COLUMNS, "json_text")
    )


def stream_violations_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the uploaded events by event time and return the windows emitted as JSON lines."""
    tables = Tables(spark, folder)
    return replay_files(
        tables.event_files, tables.policy_files, create_scratch_dir(spark, "stream")
    )


def stream_policy_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches, vehicles and violating readings per policy and 15-minute window."""
    return _run_replay(spark, folder, PolicyCountStream).read("counts")


def stream_vehicle_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest event and matching policies for each vehicle that is active at the end of the feed."""
    vehicles = _run_replay(spark, folder, VehicleStateStream).vehicles()
    return vehicles.withColumn("policy_ids", join_distinct_ids("policy_ids")).select(
        "vehicle_id",
        "arrival_no",
        "event_id",
        "vehicle_type",
        "speed",
        "ts_ms",
        "policy_ids",
    )
