"""Exactly-once delivery of requests to the fetchers from a queue that is repeatedly republished."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.operators import queue
from crawlshelf.sources.folders import Source
from crawlshelf.sources.following import read_versions
from crawlshelf.sources.scratch import materialize
from crawlshelf.sources.table import Table
from crawlshelf.streaming.runner import TriggerConfig, StreamJob

DELIVERY_SCHEMA = (
    "request_id bigint, version_day date, place bigint, url string, kind string, priority int, bypass_dedup boolean, "
    "queue_length bigint"
)
# Label prefix for the versions published by this job.
_DAILY = "daily"


def stream_queue_delivery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    interval_seconds: int | None = None,
) -> DataFrame:
    """Stream the versions of `queued_requests` and append each request once to `deliveries`, in priority order.

    A queue published by a job such as shared_queue_load is streamed directly. Raw request files are first published
    as daily snapshots, each containing that day's new requests and any earlier ones not yet attempted.

    A request is delivered from the first committed version containing its id. `place` is its rank among that version's
    deliveries, `queue_length` is the version's total row count, and `version_day` is the date of its latest request.
    """
    job = StreamJob(
        "queue_delivery",
        spark,
        input_dir,
        output_dir,
        checkpoint_dir,
        TriggerConfig(None, interval_seconds),
    )
    deliveries = job.own_table("deliveries", DELIVERY_SCHEMA)
    output_queue = job.output.table("queued_requests")
    input_queue = job.source.published("queued_requests")
    if not input_queue or (
        input_queue.path == output_queue.path
        and input_queue.versions[-1].label.startswith(_DAILY)
    ):
        _publish_by_day(job.source, output_queue)
    path = (input_queue or output_queue).path

    def process_batch(batch_df: DataFrame, label: str) -> None:
        version_numbers = {
            row.version_no for row in batch_df.select("version_no").distinct().collect()
        }
        stats_df = (
            read_versions(Table(spark, path, output_queue.schema), version_numbers)
            .groupBy("version_no")
            .agg(
                F.max(F.to_date("queued_at")).alias("version_day"),
                F.count("*").alias("queue_length"),
            )
        )
        # The stats are small enough to broadcast: one row per version in this batch.
        ranked_df = queue.rank_by_serving_order(batch_df, "version_no").join(
            F.broadcast(stats_df), "version_no"
        )
        deliveries.append(ranked_df.select(deliveries.rows_of([]).columns), label)

    # Leave the batch size unlimited so that a version is never split across micro-batches.
    job.for_each_batch(
        lambda: job.follow("queued_requests", path).stream(spark.readStream),
        process_batch,
    )
    return deliveries.read()


def _publish_by_day(source: Source, table: Table) -> None:
    """Publish daily queue snapshots. A day is republished only if new requests arrived for it or an earlier day."""
    requests_df = source.read("queued_requests", raw=True)
    dated_df = materialize(
        queue.with_queue_date_range(requests_df, source.read("fetch_log")),
        partition_by="last_day",
    )
    daily_counts = sorted(dated_df.groupBy("first_day").count().collect())
    for (day, _), cumulative_count in zip(
        daily_counts, accumulate(count for _, count in daily_counts)
    ):
        snapshot_df = dated_df.where(
            (F.col("first_day") <= day)
            & (F.isnull("last_day") | (F.col("last_day") >= day))
        )
        table.replace(
            snapshot_df.select(requests_df.columns),
            f"{_DAILY}_{day}_{cumulative_count}",
        )
    if not table.exists():
        table.replace(requests_df, _DAILY)
