"""Parse and deduplicate raw queue messages into a clean event table."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from curbwatch.plans.lineage import materialize
from curbwatch.plans.ranking import top_per_key
from curbwatch.sources import wire
from curbwatch.sources.strict_json import parse_strictly
from curbwatch.streaming.job import StateSnapshot, BatchResult, StreamJob

_EVENT_COLUMNS = ("event_id", "vehicle_id", "vehicle_type", "zones", "speed", "ts_ms")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into event columns and add a ``fault`` column: ``malformed``, ``incomplete`` or null."""
    fault_sql = """
        CASE WHEN document IS NULL THEN 'malformed'
             WHEN event_id IS NULL OR vehicle_id IS NULL OR ts_ms IS NULL THEN 'incomplete' END
    """
    parsed = parse_strictly(messages, wire.EVENT).withColumns(
        wire.event_columns(col("document"))
    )
    return parsed.withColumn("fault", expr(fault_sql)).drop("document")


@dataclass
class IngestStream(StreamJob):
    """Appends deduplicated events to ``events`` and rejected messages to ``quarantine``, with raw text and ``status``.

    Spark's state store keeps a running count per message id and event id, so batch cost is independent of output size.
    An id is new if and only if its count in this batch equals its running count. Unlike ``dropDuplicates``, counting
    allows partial aggregation before the shuffle and lets this job choose which duplicate to keep.
    """

    output_mode: ClassVar[str] = "update"

    def prepare(self, source: DataFrame) -> DataFrame:
        messages = parse_messages(source)
        return messages.unionByName(
            _count_occurrences(messages), allowMissingColumns=True
        )

    def process(self, batch: DataFrame, state: StateSnapshot) -> BatchResult:
        batch_messages = batch.filter("id IS NULL").drop("id", "n_sightings")
        running_counts = batch.filter("id IS NOT NULL").select("id", "n_sightings")
        new_ids = materialize(
            _count_occurrences(batch_messages).join(
                running_counts, ["id", "n_sightings"], "left_semi"
            )
        )

        def deduplicate(messages: DataFrame, id_type: str) -> DataFrame:
            earliest = top_per_key(
                messages, [f"{id_type}_id"], ["received_at_ms", "message_id"], 1
            ).drop("place")
            return earliest.join(
                new_ids, expr(f"id = concat('{id_type}:', {id_type}_id)"), "left_semi"
            )

        accepted = deduplicate(batch_messages.filter("fault IS NULL"), "event")
        quarantine = (
            deduplicate(batch_messages, "message")
            .join(accepted.select("message_id"), "message_id", "left_anti")
            .selectExpr(
                "message_id",
                "received_at_ms",
                "json_text",
                "nvl(fault, 'resend') AS status",
            )
        )
        events = accepted.selectExpr(
            "message_id AS arrival_no", *_EVENT_COLUMNS, "received_at_ms"
        )
        return BatchResult({"events": events, "quarantine": quarantine})


def _count_occurrences(messages: DataFrame) -> DataFrame:
    ids_sql = "array(concat('message:', message_id), if(fault IS NULL, concat('event:', event_id), null))"
    occurrences = messages.selectExpr(f"explode({ids_sql}) AS id").filter(
        "id IS NOT NULL"
    )
    return occurrences.groupBy("id").agg(expr("count(*) AS n_sightings"))
