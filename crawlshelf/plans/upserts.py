"""Jobs that update the catalogue and report on the changes.

They start from the latest catalogue published in `output_dir`, falling back to the one in `input_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlshelf.operators import catalogue, feed, history, keys, merge, records
from crawlshelf.sources.catalogue import (
    apply_changes,
    read_current_catalogue,
    route_records_to_changes,
    publish_catalogue,
)
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.scratch import materialize


def _upsert_records(
    source: Source, output: Output, incoming: DataFrame, clear_errors: bool = False
) -> DataFrame:
    return apply_changes(
        source, output, route_records_to_changes(output, incoming), clear_errors
    )


def catalogue_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming records into `book_catalogue` field by field. Records without a key go to `keyless_records`."""
    source = Source(spark, input_dir)
    output = Output(spark, output_dir)
    _upsert_records(source, output, source.read("book_records"))
    return catalogue.flatten_books(output.current("book_catalogue", source))


def catalogue_upsert_clear_errors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like `catalogue_upsert`, but a later successful record clears the book's stored error."""
    source = Source(spark, input_dir)
    merged = _upsert_records(
        source,
        Output(spark, output_dir),
        source.read("book_records"),
        clear_errors=True,
    )
    return merged.select(
        "book_id", "title", "rating_score", "crawl_time", "error_info", "cleared"
    )


def harvest_to_catalogue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract records from stored pages and failed fetches, and upsert them into `book_catalogue`.

    Also publishes `pages_set_aside` and `merge_counts`.
    """
    source = Source(spark, input_dir)
    output = Output(spark, output_dir)
    parsed = materialize(records.parse_pages(source.read("crawl_pages")))
    output.publish("pages_set_aside", records.set_aside(parsed))
    apply_changes(
        source,
        output,
        merge.changes_from_harvest(records.harvest(parsed, source.read("fetch_log"))),
    )
    return catalogue.flatten_books(output.current("book_catalogue", source))


def record_feed_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append harvested records to the `book_records` feed, upsert it into the catalogue, and report per-book outcomes.

    The feed is append-only and no record is appended twice, so it can be used as a streaming source.
    """
    source = Source(spark, input_dir)
    output = Output(spark, output_dir)
    parsed = materialize(
        records.parse_pages(source.read("crawl_pages").where("kind = 'detail'"))
    )
    harvested = records.harvest(parsed, source.read("fetch_log"))
    table = output.table("book_records", feed.FEED_SCHEMA)
    new_records = feed.find_new_records(
        table.read(), source.read("book_records", schema=feed.FEED_SCHEMA), harvested
    )
    table.append(new_records, after=table.last_number())
    return feed.summarize_merge_outcomes(
        table.read(), _upsert_records(source, output, table.read())
    )


def clock_key_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace timestamp-based keys with URL-based keys, so that each URL has one row. Returns the key mapping."""
    output = Output(spark, output_dir)
    books = read_current_catalogue(Source(spark, input_dir), output)
    publish_catalogue(output, keys.repair_timestamp_keys(books))
    return keys.plan_timestamp_key_repairs(books)


def catalogue_range_layout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, ranges: int = 16
) -> DataFrame:
    """Publish the catalogue as `catalogue_ranges` in balanced, sorted range partitions. Returns each book's position."""
    output = Output(spark, output_dir)
    books = output.current("book_catalogue", Source(spark, input_dir))
    keys.require_unique(books)
    published = output.publish(
        "catalogue_ranges",
        keys.partition_by_key_range(books, ranges),
        partition_by=["range_no"],
    )
    return keys.with_key_positions(published).select(
        "book_id", "range_no", "key_pos", "title", "crawl_time"
    )


def merge_report(
    spark: SparkSession, input_dir: str, batch_size: int = history.SINK_BATCH_SIZE
) -> DataFrame:
    """Count inserts, updates and no-ops per worker and record batch."""
    source = Source(spark, input_dir)
    return history.count_batch_effects(
        source.read("book_catalogue"), source.read("book_records"), batch_size
    )


def field_change_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the change history of each book's main fields, with the validity period of each new value."""
    source = Source(spark, input_dir)
    return history.build_field_history(
        source.read("book_catalogue"), source.read("book_records")
    )
