"""Replay historical data through a streaming job, for testing or backfills."""

from pyspark.sql import DataFrame

from curbwatch.plans.concurrency import run_concurrently
from curbwatch.sources import filesystem
from curbwatch.sources.feeds import (
    Inbox,
    compute_delivery_boundaries,
    build_period_filters,
)
from curbwatch.streaming.job import StreamJob


def replay(
    job: StreamJob,
    feed: DataFrame,
    *side_feeds: tuple[DataFrame, Inbox],
    n_deliveries: int = 3,
) -> None:
    """Replay a stored feed through a job in ``received_at_ms`` order, then flush its pending outputs.

    ``side_feeds`` are (table, inbox) pairs, such as the policy feed, delivered in sync with the main feed. Each main
    feed delivery is written while the previous batch runs. An interrupted replay resumes where it stopped.
    """
    inbox = Inbox(job.spark, f"{job.folder}/inbox", feed.schema.toDDL())
    plan_path = f"{job.folder}/replay.json"
    if (plan := filesystem.read_json_metadata(job.spark, plan_path)) is None:
        filesystem.write_note(
            job.spark,
            plan_path,
            plan := {"cuts": compute_delivery_boundaries(feed, n_deliveries)},
        )
    period_filters = build_period_filters(plan["cuts"])

    def deliver(delivery_no: int, *feeds: tuple[DataFrame, Inbox]) -> None:
        if delivery_no < len(period_filters):
            for df, destination in feeds:
                destination.deliver(df.filter(period_filters[delivery_no]), delivery_no)

    def apply_and_deliver(batch: DataFrame, batch_id: int) -> None:
        deliver(batch_id, *side_feeds)
        run_concurrently(
            job.spark,
            lambda: job.apply(batch, batch_id),
            lambda: deliver(batch_id + 1, (feed, inbox)),
        )

    deliver(0, (feed, inbox))
    query = job.writer(inbox.stream()).foreachBatch(apply_and_deliver).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    job.finish()
