"""Jobs that decide which URLs enter the crawl frontier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.operators import frontier, links, seeds
from crawlshelf.operators.domains import AllowList
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.scratch import materialize


def start_queue_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite `start_queue` with the decoded seed URLs, and return each entry's outcome and the queue length.

    Entries that are not valid URLs are written to `rejected_starts` with their raw bytes.
    """
    entries = Source(spark, input_dir).read("start_urls")
    output = Output(spark, output_dir)
    rejected = output.publish("rejected_starts", seeds.get_rejected_entries(entries))
    queue = output.publish("start_queue", seeds.start_queue(entries))
    outcomes = queue.withColumn("outcome", F.lit("queued")).unionByName(
        rejected, allowMissingColumns=True
    )
    queue_length = F.lit(queue.count()).cast("bigint")
    return outcomes.select(
        "entry_id", "url", "outcome", "queue_pos", queue_length.alias("queue_length")
    )


def url_fingerprint(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the canonical form and fingerprint of each distinct requested URL."""
    return frontier.with_fingerprints(
        Source(spark, input_dir).read("queued_requests").select("url").distinct()
    )


def url_routing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a parser and record key to each requested URL, and count requests with a mismatched parser."""
    return frontier.route_urls(Source(spark, input_dir).read("queued_requests"))


def offsite_split(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split requests by the host allow-list into the tables `onsite_requests` and `offsite_requests`."""
    source = Source(spark, input_dir)
    output = Output(spark, output_dir)
    matched = AllowList(source.read("allowed_domains")).match(
        source.read("queued_requests")
    )
    onsite = output.publish("onsite_requests", matched.where("onsite"))
    offsite = output.publish("offsite_requests", matched.where("not onsite"))
    return onsite.union(offsite).select(
        "request_id", "host", "onsite", "matched_domain"
    )


def request_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep the earliest request per fingerprint, plus all requests that bypass deduplication."""
    columns = ("request_id", "url", "fingerprint", "kind", "priority", "bypass_dedup")
    requests = frontier.with_fingerprints(
        Source(spark, input_dir).read("queued_requests")
    )
    return frontier.deduplicate(requests.select(*columns, "queued_at")).select(
        *columns, "dropped"
    )


def unseen_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter out requests for URLs seen in previous runs."""
    source = Source(spark, input_dir)
    columns = ("request_id", "url", "fingerprint", "bypass_dedup")
    requests = frontier.with_fingerprints(source.read("queued_requests")).select(
        *columns
    )
    return frontier.drop_seen(requests, source.read("seen_fingerprints")).select(
        *columns, "was_seen"
    )


def seen_set_reconcile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the seen set with the fetch log, and publish the repaired `seen_fingerprints`."""
    source = Source(spark, input_dir)
    output = Output(spark, output_dir)
    reconciled = materialize(
        frontier.reconcile_seen_set(
            output.current("seen_fingerprints", source), source.read("fetch_log")
        )
    )
    output.publish("seen_fingerprints", reconciled.select("fingerprint"))
    return reconciled


def frontier_cycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract links from stored pages and add the on-site, unseen ones to `frontier` and `seen_fingerprints`.

    Off-site links go to `offsite_links`. The seen set is written last, so an interrupted run never leaves a URL
    marked as seen but not queued. Links are keyed by page and position, so a rerun enqueues no duplicates.
    """
    source = Source(spark, input_dir)
    output = Output(spark, output_dir)
    seen = output.current("seen_fingerprints", source)
    allow_list = AllowList(source.read("allowed_domains"))
    discovered = materialize(
        links.links_to_requests(links.find_links(source.read("crawl_pages")))
    )
    output.table("offsite_links").append(allow_list.offsite(discovered))
    admitted = frontier.admit_links(
        frontier.with_fingerprints(allow_list.onsite(discovered)).drop("url"), seen
    )
    columns = (
        "capture_id",
        "pos",
        "parent_url",
        "canonical_url",
        "fingerprint",
        "kind",
        "priority",
        "bypass_dedup",
    )
    admitted = output.table("frontier").append(admitted.select(*columns))
    output.extend(
        "seen_fingerprints",
        source,
        admitted.where("not bypass_dedup").select("fingerprint"),
    )
    return admitted
