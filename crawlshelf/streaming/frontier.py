"""Streaming jobs that maintain the crawl frontier and the seen set across micro-batches and restarts.

Per-URL state is kept as an aggregate in Spark's state store. The seen set is loaded into that state once, with the
first batch, so later batches do not have to read it.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlshelf.functions import urls
from crawlshelf.operators import frontier, links
from crawlshelf.operators.domains import AllowList
from crawlshelf.operators.queue import HOST_BUDGET
from crawlshelf.operators.skew import top_per_group
from crawlshelf.schemas import SCHEMAS
from crawlshelf.sources.table import Table
from crawlshelf.streaming.runner import (
    TriggerConfig,
    StreamJob,
    deduplicate_within_watermark,
)
from crawlshelf.streaming.serving import HostQueues

FRONTIER_SCHEMA = (
    "fingerprint string, canonical_url string, priority int, bypass_dedup boolean, "
    "first_found timestamp_ntz, links bigint"
)
QUEUED_URL_SCHEMA = (
    "fingerprint string, canonical_url string, host string, priority int, last_found timestamp_ntz, "
    "last_fetched timestamp_ntz, waiting boolean"
)
ADMITTED_REQUEST_SCHEMA = (
    f"{SCHEMAS['queued_requests']}, canonical_url string, fingerprint string"
)


def get_links_and_seen_fingerprints(job: StreamJob, pages: DataFrame) -> DataFrame:
    """Return the on-site links of incoming pages, plus the seen set's fingerprints, emitted once and flagged `seen`."""
    allow_list = AllowList(job.source.read("allowed_domains"))
    return _union_seen_fingerprints(
        job,
        frontier.with_fingerprints(
            allow_list.onsite(links.links_to_requests(links.find_links(pages)))
        ),
    )


def was_seen() -> Column:
    """Return an aggregate that is true if a fingerprint is in the seen set.

    Apply it to the output of `get_links_and_seen_fingerprints`, grouped by fingerprint.
    """
    return F.count("seen") > 0


def aggregate_links(
    agg_func: Callable[[Column], Column], column_name: str, bypass_only: Column
) -> Column:
    """Aggregate a column over a URL's links. Where `bypass_only` is true, use only links that bypass deduplication."""
    value = F.col(column_name)
    return F.when(
        bypass_only, agg_func(F.when(F.col("bypass_dedup"), value))
    ).otherwise(agg_func(value))


def _union_seen_fingerprints(job: StreamJob, df: DataFrame) -> DataFrame:
    return df.unionByName(
        job.seed("seen_fingerprints").withColumn("seen", F.lit(True)),
        allowMissingColumns=True,
    )


def _top_urls_per_host(
    next_urls_table: Table, updates: DataFrame, budget: int
) -> DataFrame:
    """Recompute the top `budget` URLs for each updated host.

    An update never worsens a URL's sort key, so only the previous top URLs and the updated URLs need to be ranked.
    """
    updates = updates.withColumn("host", urls.host(F.col("canonical_url")))
    unchanged = next_urls_table.look_up(updates.select("host")).rows.join(
        updates, "fingerprint", "left_anti"
    )
    order = [F.desc("priority"), F.col("first_found"), F.col("canonical_url")]
    return top_per_group(
        unchanged.select(updates.columns).union(updates),
        ["host"],
        order,
        budget,
        "slot",
    )


def stream_frontier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    budget: int = HOST_BUDGET,
) -> DataFrame:
    """Aggregate links from incoming pages into `url_frontier` and publish each host's `next_urls` after every batch."""
    job = StreamJob("frontier", spark, input_dir, output_dir, checkpoint_dir, pace)
    frontier_table = job.own_table("url_frontier", FRONTIER_SCHEMA)
    next_urls_table = job.own_table(
        "next_urls", f"{FRONTIER_SCHEMA}, host string, slot int"
    )

    def write_batch(updates: DataFrame, label: str) -> None:
        next_urls_table.append(
            next_urls_table.in_key_order(
                _top_urls_per_host(next_urls_table, updates, budget)
            ),
            label,
        )
        frontier_table.append(updates, label)

    job.for_each_batch(lambda: _frontier_updates(job), write_batch)
    return frontier_table.read()


def _frontier_updates(job: StreamJob) -> DataFrame:
    """Return a stream of the FRONTIER_SCHEMA rows updated by each batch."""
    per_url = (
        get_links_and_seen_fingerprints(job, job.stream("crawl_pages"))
        .groupBy("fingerprint")
        .agg(
            F.max("canonical_url").alias("canonical_url"),
            aggregate_links(F.max, "priority", was_seen()).alias("priority"),
            F.bool_or("bypass_dedup").alias("bypass_dedup"),
            aggregate_links(F.min, "fetched_at", was_seen()).alias("first_found"),
            aggregate_links(F.count, "priority", was_seen()).alias("links"),
        )
    )
    return per_url.where("links > 0")


def stream_frontier_serving(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    budget: int = HOST_BUDGET,
) -> DataFrame:
    """Maintain `url_queue` for a live crawl: enqueue discovered links, dequeue fetched URLs and refresh `next_urls`.

    Any page or logged attempt counts as a fetch. Only a link that bypasses deduplication can requeue a URL.
    """
    job = StreamJob(
        "frontier_serving", spark, input_dir, output_dir, checkpoint_dir, pace
    )
    queues = HostQueues(job, "url_queue", QUEUED_URL_SCHEMA, "next_urls", budget)
    job.for_each_batch(lambda: _queued_url_updates(job), queues.update)
    return queues.with_slots().where("waiting").drop("waiting")


def _queued_url_updates(job: StreamJob) -> DataFrame:
    """Return a stream of the QUEUED_URL_SCHEMA rows updated by each batch."""
    pages = job.stream("crawl_pages")
    fetches = (
        job.stream("fetch_log")
        .select("url", "ts")
        .union(pages.select("url", "fetched_at"))
    )
    fetches = fetches.select(urls.fingerprint(F.col("url")).alias("fingerprint"), "ts")
    is_known = was_seen() | (F.count("ts") > 0)
    return (
        get_links_and_seen_fingerprints(job, pages)
        .unionByName(fetches, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(
            aggregate_links(F.max, "canonical_url", was_seen()).alias("canonical_url"),
            aggregate_links(F.max, "priority", is_known).alias("priority"),
            aggregate_links(F.max, "fetched_at", is_known).alias("last_found"),
            F.max("ts").alias("last_fetched"),
        )
        .where(F.isnotnull("canonical_url"))
        .withColumn("host", urls.host(F.col("canonical_url")))
        .withColumn(
            "waiting",
            F.expr("last_fetched IS NULL OR (last_found > last_fetched) IS TRUE"),
        )
    )


def stream_request_dedup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate incoming requests into `passed_requests` and return the admitted counts per URL.

    Admits one request per unseen URL, plus every request that bypasses deduplication.
    """
    job = StreamJob("request_dedup", spark, input_dir, output_dir, checkpoint_dir, pace)
    admitted_table = job.own_table("passed_requests", ADMITTED_REQUEST_SCHEMA)
    job.for_each_batch(lambda: _deduplicate_requests(job), admitted_table.append)
    counts = [
        F.count_if(~F.col("bypass_dedup")).alias("passed_new"),
        F.count_if("bypass_dedup").alias("passed_bypass"),
    ]
    return admitted_table.read().groupBy("fingerprint", "canonical_url").agg(*counts)


def _deduplicate_requests(job: StreamJob) -> DataFrame:
    requests = job.stream("queued_requests")
    candidates = requests.where("not bypass_dedup").select(
        urls.fingerprint(F.col("url")).alias("fingerprint"),
        F.struct("*").alias("request"),
    )
    # In a stream, current_timestamp() is the batch timestamp, even on replay. A URL is new if no other batch had it.
    new_requests = (
        _union_seen_fingerprints(job, candidates)
        .withColumn("batch", F.current_timestamp())
        .groupBy("fingerprint")
        .agg(
            F.min("request").alias("request"),
            ((F.min("batch") == F.max("batch")) & ~was_seen()).alias("is_new"),
        )
        .where("is_new")
        .select("request.*")
    )
    return frontier.with_fingerprints(
        new_requests.union(requests.where("bypass_dedup"))
    )


def stream_request_dedup_bounded(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    horizon_hours: int = 72,
) -> DataFrame:
    """Deduplicate incoming requests into `recently_new_requests`, using a watermark to bound the state.

    The trade-off is that a URL is admitted again after `horizon_hours`, and a request that arrives more than
    `horizon_hours` late is dropped. Files must arrive in event-time order.
    """
    job = StreamJob(
        "request_dedup_bounded", spark, input_dir, output_dir, checkpoint_dir, pace
    )
    output_path = f"{job.output.path}/recently_new_requests"

    def build_writer() -> DataStreamWriter:
        requests = frontier.with_fingerprints(job.stream("queued_requests"))
        return (
            _deduplicate_recent_requests(requests, horizon_hours)
            .writeStream.format("parquet")
            .option("path", output_path)
        )

    job.run(build_writer)
    admitted = spark.read.schema(ADMITTED_REQUEST_SCHEMA).parquet(output_path)
    return admitted.select(
        "request_id", "url", "fingerprint", "queued_at", "bypass_dedup"
    )


def _deduplicate_recent_requests(requests: DataFrame, horizon_hours: int) -> DataFrame:
    # Watermarks do not support TIMESTAMP_NTZ, so interpret `queued_at` as UTC.
    event_time = F.timestamp_seconds(F.lit(0)) + (
        F.col("queued_at") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    watermarked = (
        requests.where("not bypass_dedup")
        .withColumn("instant", event_time)
        .withWatermark("instant", f"{horizon_hours} hours")
    )
    return (
        deduplicate_within_watermark(watermarked, "fingerprint")
        .drop("instant")
        .union(requests.where("bypass_dedup"))
    )
