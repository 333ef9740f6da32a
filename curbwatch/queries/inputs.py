"""Shared helpers for loading and computing query inputs."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators.catalogue import Catalogue
from curbwatch.operators.matching import build_update_feed, build_vehicle_histories
from curbwatch.operators.versions import PolicyTimeline
from curbwatch.operators.violations import detect_violations
from curbwatch.plans.slices import SlicedFrame
from curbwatch.sources.tables import Tables


def load_events_and_catalogue(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Catalogue]:
    tables = Tables(spark, folder)
    return tables.events, Catalogue.of(tables.policies)


def load_events_and_timeline(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, PolicyTimeline]:
    tables = Tables(spark, folder)
    return tables.events, PolicyTimeline.of(tables.policy_versions)


def compute_all_updates(spark: SparkSession, folder: str) -> SlicedFrame:
    events, catalogue = load_events_and_catalogue(spark, folder)
    return build_update_feed(build_vehicle_histories(events), catalogue)


def compute_all_violations(spark: SparkSession, folder: str) -> DataFrame:
    return detect_violations(*load_events_and_catalogue(spark, folder))
