"""Jobs that prioritise, rate-limit and monitor the request queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.functions import urls
from crawlshelf.operators import attempts, frontier, links, queue, seeds
from crawlshelf.operators.domains import AllowList
from crawlshelf.operators.hosts import DELAY_SECONDS
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.scratch import materialize


def _read_requests_and_log(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = Source(spark, input_dir)
    return source.read("queued_requests"), source.read("fetch_log")


def crawl_resume(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume a crawl by rebuilding `pending_queue` in dequeue order from the persisted requests and the fetch log."""
    requests, fetch_log = _read_requests_and_log(spark, input_dir)
    allow_list = AllowList(Source(spark, input_dir).read("allowed_domains"))
    pending = Output(spark, output_dir).publish(
        "pending_queue",
        queue.rebuild_pending_queue(allow_list.onsite(requests), fetch_log),
    )
    return pending.drop("queued_at")


def shared_queue_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: str = "2025-03-15 00:00:00",
    retry_wait: float = attempts.RetryDelays.attempt,
) -> DataFrame:
    """Merge seed URLs, new links and due retries with the pending requests, and publish them as `queued_requests`.

    Seed URLs are queued at `run_time`. New links are added to `seen_fingerprints` only after the queue is written, so
    an interrupted run never leaves a URL marked as seen but not queued.
    """
    source = Source(spark, input_dir)
    output = Output(spark, output_dir)
    requests, fetch_log, pages = map(
        source.read, ("queued_requests", "fetch_log", "crawl_pages")
    )
    allow_list = AllowList(source.read("allowed_domains"))

    def with_origin(origin: str, df: DataFrame, id_column: str) -> DataFrame:
        available_columns = [
            name for name in (*requests.columns, "pos") if name in df.columns
        ]
        return df.select(
            *available_columns,
            F.lit(origin).alias("origin"),
            F.col(id_column).alias("source_id")
        )

    discovered = materialize(links.links_to_requests(links.find_links(pages)))
    admitted = frontier.admit_links(
        frontier.with_fingerprints(allow_list.onsite(discovered)),
        source.read("seen_fingerprints"),
    )
    link_requests = queue.find_unrequested_links(admitted, requests).withColumn(
        "queued_at", F.col("fetched_at")
    )
    seed_requests = allow_list.onsite(
        seeds.build_start_requests(source.read("start_urls"))
    )
    retries = attempts.get_pending_retry_requests(
        attempts.schedule_retries(
            fetch_log, pages, attempts.RetryDelays(*[retry_wait] * 3)
        )
    )
    queues = [
        with_origin(
            "stored",
            queue.find_unattempted_requests(allow_list.onsite(requests), fetch_log),
            "request_id",
        ),
        with_origin(
            "start",
            seed_requests.withColumn(
                "queued_at", F.lit(run_time).cast("timestamp_ntz")
            ),
            "entry_id",
        ),
        with_origin("link", link_requests, "capture_id"),
        allow_list.onsite(retries),
    ]
    (max_id,) = (
        requests.select("request_id")
        .union(fetch_log.select("request_id"))
        .agg(F.max("request_id"))
        .first()
    )
    shared_queue = output.publish(
        "queued_requests", queue.merge_queues(queues, max_id or 0)
    )

    fingerprints = frontier.with_fingerprints(
        shared_queue.where("origin = 'link' and not bypass_dedup")
    ).select("fingerprint")
    seen = output.current("seen_fingerprints", source)
    output.extend(
        "seen_fingerprints", source, fingerprints.join(seen, "fingerprint", "left_anti")
    )
    columns = ["kind", "priority", "bypass_dedup", "queued_at", "queue_pos"]
    return shared_queue.select(
        "origin",
        "source_id",
        "pos",
        urls.canonical(F.col("url")).alias("canonical_url"),
        *columns
    )


def next_request_batch(
    spark: SparkSession, input_dir: str, size: int = 100
) -> DataFrame:
    """Select the next batch of pending requests, detail pages first."""
    batch = queue.get_next_batch(
        queue.waiting(*_read_requests_and_log(spark, input_dir)), size
    )
    return batch.select("place", "request_id", "url", "kind", "priority", "queued_at")


def host_budget(
    spark: SparkSession, input_dir: str, budget: int = queue.HOST_BUDGET
) -> DataFrame:
    """Select pending URLs for one fetch cycle, limited to `budget` per host."""
    return queue.apply_host_budget(
        queue.waiting(*_read_requests_and_log(spark, input_dir)), budget
    )


def host_fetch_schedule(
    spark: SparkSession, input_dir: str, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Compute each request's earliest fetch time that respects the per-host crawl delay."""
    return queue.compute_earliest_fetch_times(
        Source(spark, input_dir).read("queued_requests"), delay_seconds
    )


def queue_wait_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how long requests of each kind and priority wait for their first attempt."""
    return queue.summarize_wait_times(*_read_requests_and_log(spark, input_dir))


def queue_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the hourly backlog of pending requests per host."""
    return queue.backlog(*_read_requests_and_log(spark, input_dir))
