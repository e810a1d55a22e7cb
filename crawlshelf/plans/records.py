"""Jobs that build and audit book records before they are merged into the catalogue."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.operators import audit, history, keys, records
from crawlshelf.schemas import BOOK_FIELDS
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.scratch import materialize


def detail_page_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse usable detail pages into `page_records`, and write skipped pages to `pages_set_aside` with a reason."""
    pages = Source(spark, input_dir).read("crawl_pages")
    output = Output(spark, output_dir)
    parsed = materialize(records.parse_pages(pages.where("kind = 'detail'")))
    output.publish("pages_set_aside", records.set_aside(parsed))
    books = output.publish("page_records", records.from_pages(parsed))
    projected = books.select(F.col("source_id").alias("capture_id"), *BOOK_FIELDS).drop(
        "error_info"
    )
    return projected.withColumn("js_tags", F.array_join("js_tags", "|"))


def fetch_failure_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert failed fetches into sparse `failure_records` for the catalogue."""
    failures = records.from_failures(Source(spark, input_dir).read("fetch_log"))
    published = Output(spark, output_dir).publish("failure_records", failures)
    return published.select(F.col("source_id").alias("event_id"), *records.ERROR_FIELDS)


def record_union(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union parsed records, parse errors and fetch errors into `harvested_records`."""
    source = Source(spark, input_dir)
    parsed = materialize(
        records.parse_pages(source.read("crawl_pages").where("kind = 'detail'"))
    )
    published = Output(spark, output_dir).publish(
        "harvested_records", records.harvest(parsed, source.read("fetch_log"))
    )
    return published.select(
        "origin",
        "source_id",
        *records.ERROR_FIELDS,
        F.size("present").alias("field_count"),
    )


def record_stages(
    spark: SparkSession,
    input_dir: str,
    stages: Iterable[records.Stage] = records.STANDARD_STAGES,
) -> DataFrame:
    """Run numbered pipeline stages; the defaults drop keyless and error records and fill missing crawl times."""
    deduplicated = (
        Source(spark, input_dir).read("book_records").dropDuplicates(["event_id"])
    )
    processed = records.run_stages(
        deduplicated.withColumn("time_filled", F.lit(False)), stages
    )
    return processed.select(
        "event_id", "book_id", "crawl_time", "time_filled", "dropped_at"
    )


def key_uniqueness_check(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Return duplicate record keys. With `strict`, raise `DuplicateKeyError` if there are any."""
    duplicates = keys.find_duplicate_keys(Source(spark, input_dir).read("book_records"))
    if strict and (examples := duplicates.take(3)):
        raise keys.DuplicateKeyError(
            f"several records carry the keys {[row.book_id for row in examples]}"
        )
    return duplicates


def record_field_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often each record field is absent, null, a placeholder or populated."""
    return records.field_coverage(Source(spark, input_dir).read("book_records"))


def book_loss_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace every book from the queue to the catalogue, to find where it was lost. Publishes `books_per_stage`."""
    tables = (
        "queued_requests",
        "fetch_log",
        "crawl_pages",
        "book_records",
        "book_catalogue",
    )
    book_stages = materialize(audit.stages(*map(Source(spark, input_dir).read, tables)))
    Output(spark, output_dir).publish(
        "books_per_stage", book_stages.groupBy("stage").agg(F.count("*").alias("books"))
    )
    return book_stages


def rating_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the change in each book's rating and vote count between its first and last crawl."""
    return history.compute_rating_trends(Source(spark, input_dir).read("book_records"))
