"""The crawl loop: dispatch URLs to external fetchers and process their responses.

Fetchers read the `fetch_batch` table through `get_due_requests` and write files to `crawl_pages` and `fetch_log`. Each
micro-batch of those files is one crawl cycle. The library itself makes no network requests.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.functions import times, urls
from crawlshelf.operators import frontier, merge, records, seeds
from crawlshelf.operators.attempts import MAX_RETRIES, RetryDelays
from crawlshelf.operators.domains import AllowList
from crawlshelf.operators.pages import is_ok
from crawlshelf.operators.queue import HOST_BUDGET
from crawlshelf.sources.catalogue import CatalogueSink
from crawlshelf.streaming.frontier import (
    aggregate_links,
    get_links_and_seen_fingerprints,
    was_seen,
)
from crawlshelf.streaming.runner import TriggerConfig, StreamJob, deduplicate_stream
from crawlshelf.streaming.serving import HostQueues

CRAWL_STATE_SCHEMA = (
    "fingerprint string, canonical_url string, host string, kind string, priority int, failures bigint, "
    "state string, due_at timestamp_ntz, waiting boolean"
)


def live_crawl_loop(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    budget: int = HOST_BUDGET,
    max_retries: int = MAX_RETRIES,
    delays: RetryDelays = RetryDelays(),
) -> DataFrame:
    """Process new responses, enqueue their links, update the catalogue and publish the next fetch batch.

    `crawl_state` tracks each URL to crawl as 'fetched', 'given_up' or 'waiting'. A URL stays in `fetch_batch` until a
    response arrives. After a failure it is queued behind its host's other URLs, and `get_due_requests` excludes it
    until its `due_at`. Once no URLs are waiting, the fetched URLs are added to `seen_fingerprints`, and a job with an
    interval trigger stops.
    """
    job = StreamJob("crawl", spark, input_dir, output_dir, checkpoint_dir, pace)
    queues = HostQueues(
        job,
        "crawl_state",
        CRAWL_STATE_SCHEMA,
        "fetch_batch",
        budget,
        [F.asc_nulls_first("due_at")],
    )
    sink = CatalogueSink(job.source, job.output)

    def build_stream() -> DataFrame:
        pages_df = job.stream("crawl_pages")
        log_df = job.stream("fetch_log")
        records_df = records.harvest(
            records.parse_pages(pages_df.where("kind = 'detail'")), log_df
        )
        updates_df = _crawl_state_updates(job, pages_df, log_df, max_retries, delays)
        return updates_df.unionByName(
            records_df.select(F.struct("*").alias("record")), allowMissingColumns=True
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sink.apply(
            merge.changes_from_harvest(
                batch_df.where(F.isnotnull("record")).select("record.*")
            ),
            label,
        )
        queues.update(batch_df.where(F.isnull("record")).drop("record"), label)
        if pace.interval_seconds and queues.upcoming.read().isEmpty():
            job.finish()

    job.for_each_batch(build_stream, process_batch)
    if queues.upcoming.read().isEmpty():
        fetched_df = queues.urls.read().where("state = 'fetched'").select("fingerprint")
        seen_df = job.output.current("seen_fingerprints", job.source)
        job.output.extend(
            "seen_fingerprints",
            job.source,
            fetched_df.join(seen_df, "fingerprint", "left_anti"),
        )
    return queues.with_slots().drop("waiting")


def get_due_requests(fetch_batch: DataFrame, now: datetime) -> DataFrame:
    """Return the requests that are ready to fetch at `now`, as measured by the crawler's clock.

    Retries sort last, by due time, so a retry still in backoff never displaces a due request from the batch.
    """
    return fetch_batch.where(
        F.isnull("due_at")
        | (F.col("due_at") <= F.lit(now.isoformat()).cast("timestamp_ntz"))
    )


def _crawl_state_updates(
    job: StreamJob,
    pages_df: DataFrame,
    log_df: DataFrame,
    max_retries: int,
    delays: RetryDelays,
) -> DataFrame:
    """Return the CRAWL_STATE_SCHEMA rows updated by each batch. Unusable pages and logged errors count as failures."""
    allow_list = AllowList(job.source.read("allowed_domains"))
    seeds_df = frontier.with_fingerprints(
        allow_list.onsite(seeds.build_start_requests(job.stream("start_urls")))
    )
    errors_df = deduplicate_stream(
        log_df.where(F.isnotnull("error_kind")).select("event_id", "url", "ts"),
        "event_id",
    )
    responses_df = (
        pages_df.select(
            "url", is_ok(), F.col("fetched_at") + delays.for_page(F.col("capture_id"))
        )
        .union(
            errors_df.select(
                "url", F.lit(False), F.col("ts") + times.seconds(delays.attempt)
            )
        )
        .toDF("url", "usable", "retry_at")
    )
    failure_count = F.count_if(~F.col("usable"))
    state = (
        F.when(F.bool_or("usable"), "fetched")
        .when(failure_count > max_retries, "given_up")
        .otherwise("waiting")
    )
    return (
        get_links_and_seen_fingerprints(job, pages_df)
        .unionByName(seeds_df, allowMissingColumns=True)
        .unionByName(
            responses_df.withColumn("fingerprint", urls.fingerprint(F.col("url"))),
            allowMissingColumns=True,
        )
        .groupBy("fingerprint")
        .agg(
            aggregate_links(F.max, "canonical_url", was_seen()).alias("canonical_url"),
            aggregate_links(F.min, "kind", was_seen()).alias("kind"),
            aggregate_links(F.max, "priority", was_seen()).alias("priority"),
            failure_count.alias("failures"),
            state.alias("state"),
            F.when(state == "waiting", F.max("retry_at")).alias("due_at"),
        )
        .where(F.isnotnull("canonical_url"))
        .withColumns(
            {
                "host": urls.host(F.col("canonical_url")),
                "waiting": F.col("state") == "waiting",
            }
        )
    )
