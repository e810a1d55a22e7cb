"""Jobs that load, compact and analyse the page store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.operators import layouts, pages
from crawlshelf.operators.picking import union_selected_rows, split_by_ids
from crawlshelf.operators.skew import salted_join
from crawlshelf.schemas import SCHEMAS
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.scratch import materialize


def page_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw responses into the page store, partitioned by fetch day, and quarantine invalid or duplicate rows.

    Publishes the store as `crawl_pages` for downstream jobs, and rejected rows as `page_quarantine`. The load is
    idempotent: reloading the same files adds no rows to either table.
    """
    output = Output(spark, output_dir)
    store = output.table(
        "crawl_pages", f"{SCHEMAS['crawl_pages']}, delivery string, fetch_day date"
    )
    quarantine = output.table(
        "page_quarantine", f"{SCHEMAS['crawl_pages']}, outcome string"
    )
    incoming = Source(spark, input_dir).read("crawl_pages", raw=True)
    # Only the few rejection candidates are compared with other pages. All other bodies are written directly from the scan.
    candidate_keys = materialize(
        pages.find_rejection_candidates(incoming, store.read())
    )
    incoming_matches, stored_matches = (
        salted_join(df.drop("html"), candidate_keys, candidate_keys.columns)
        for df in (incoming, store.read())
    )
    splits = split_by_ids(incoming, incoming_matches.select("capture_id"))
    candidates = materialize(pages.with_delivery_digest(union_selected_rows(splits)))
    outcomes = materialize(pages.classify_incoming_pages(candidates, stored_matches))
    loaded_ids = stored_matches.select("capture_id").union(
        quarantine.read().select("capture_id")
    )
    classified = _with_bodies(
        materialize(outcomes.join(loaded_ids, "capture_id", "left_anti")), candidates
    )
    quarantine.append(
        classified.where("outcome != 'accepted'").drop("delivery", "fetch_day")
    )
    accepted = classified.where("outcome = 'accepted'").drop("outcome")
    *leading_dfs, last_df = (
        pages.with_delivery_digest(split.others) for split in splits
    )
    for df in (*leading_dfs, last_df.unionByName(accepted)):
        store.append(df, partition_by=["fetch_day"])
    all_outcomes = incoming.join(outcomes, "capture_id", "left").fillna(
        {"outcome": "accepted"}
    )
    return all_outcomes.select(
        "capture_id", "outcome", F.to_date("fetched_at").alias("fetch_day")
    )


def _with_bodies(selected_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Join a materialized selection to its pages on `capture_id`, without shuffling unselected pages."""
    return union_selected_rows(
        split_by_ids(pages_df, selected_df.select("capture_id"))
    ).join(selected_df, "capture_id")


def page_verdict(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify every stored page as usable, blocked or broken."""
    classified = pages.classify(Source(spark, input_dir).read("crawl_pages"))
    return classified.select("capture_id", "url", "kind", "body_bytes", "verdict")


def status_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Route responses to parsing or error handling by HTTP status and page kind."""
    return pages.route_by_status(Source(spark, input_dir).read("crawl_pages"))


def host_page_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate page counts and sizes by host and verdict, to identify hosts that block the crawler."""
    return pages.summarize_host_health(Source(spark, input_dir).read("crawl_pages"))


def latest_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the store to the latest usable capture of each URL. Publishes `latest_pages`, including bodies."""
    stored = Source(spark, input_dir).read("crawl_pages")
    latest = pages.get_latest_captures(stored)
    compacted = _with_bodies(materialize(latest), stored.drop("fetched_at"))
    return (
        Output(spark, output_dir)
        .publish("latest_pages", compacted)
        .select(latest.columns)
    )


def page_layout_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Cluster stored pages by layout and flag the layouts that the extractor does not recognise.

    Publishes each page's layout assignment as `page_layouts`.
    """
    assignments = layouts.assign_layouts(
        Source(spark, input_dir).read("crawl_pages"), min_similarity
    )
    return layouts.summarize_layouts(
        Output(spark, output_dir).publish("page_layouts", assignments)
    )
