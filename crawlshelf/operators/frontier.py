"""Crawl frontier admission: URL fingerprinting, seen-set filtering and deduplication.

A request with `bypass_dedup` is always admitted, and it neither suppresses duplicates nor marks its URL as seen.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import urls
from crawlshelf.operators.attempts import deduplicate_attempts, succeeded
from crawlshelf.operators.skew import first_per_group, salted_join

QUEUE_ORDER = ("queued_at", "request_id")
DISCOVERY_ORDER = ("fetched_at", "capture_id", "pos")


def with_fingerprints(requests: DataFrame) -> DataFrame:
    """Add `canonical_url` and `fingerprint`."""
    canonical = requests.withColumn("canonical_url", urls.canonical(F.col("url")))
    return canonical.withColumn("fingerprint", urls.digest(F.col("canonical_url")))


def route_urls(requests: DataFrame) -> DataFrame:
    """Return each URL's parser route, record key, request count and number of requests with a mismatched `kind`."""
    url = F.col("url")
    return (
        requests.groupBy("url", urls.route(url).alias("route"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("kind") != urls.route(url)).alias("misrouted"),
        )
        .select(
            "url",
            "route",
            urls.record_key(url, "unknown").alias("book_id"),
            "requests",
            "misrouted",
        )
    )


def deduplicate(
    requests: DataFrame, order_by: Sequence[str] = QUEUE_ORDER
) -> DataFrame:
    """Keep the first request per `fingerprint` and record the number of duplicates removed in `dropped`."""
    deduplicated = first_per_group(
        requests.where("not bypass_dedup"),
        ["fingerprint"],
        order_by,
        dropped=F.count("*") - 1,
    )
    return deduplicated.unionByName(
        requests.where("bypass_dedup").withColumn("dropped", F.lit(0))
    )


def drop_seen(requests: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop requests whose `fingerprint` is in the seen set; keep `bypass_dedup` ones and flag them `was_seen`."""
    flagged = salted_join(
        requests,
        seen.select("fingerprint", F.lit(True).alias("was_seen")),
        ["fingerprint"],
        "left",
    )
    return flagged.fillna({"was_seen": False}).where("bypass_dedup or not was_seen")


def admit_links(links: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the discovered links to add to the frontier. Deduplicating first avoids hot keys in the join."""
    deduplicated = first_per_group(
        links.where("not bypass_dedup"), ["fingerprint"], DISCOVERY_ORDER
    )
    return links.where("bypass_dedup").unionByName(
        deduplicated.join(seen, "fingerprint", "left_anti")
    )


def reconcile_seen_set(seen: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Compare the seen set with the URLs that were fetched successfully."""
    fetched = (
        deduplicate_attempts(fetch_log.where(succeeded()), "url", "ts")
        .groupBy(urls.fingerprint(F.col("url")).alias("fingerprint"))
        .agg(F.count("*").alias("fetches"), F.min("ts").alias("first_fetched"))
    )
    state = (
        F.when(F.isnull("fetches"), "seen_only")
        .when(F.isnull("stored"), "fetched_only")
        .otherwise("both")
    )
    return (
        seen.withColumn("stored", F.lit(True))
        .join(fetched, "fingerprint", "full")
        .select(
            "fingerprint",
            state.alias("state"),
            F.coalesce("fetches", F.lit(0)).alias("fetches"),
            "first_fetched",
        )
    )
