"""Decode and validate raw seed URL entries, and build the crawl's start queue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import urls
from crawlshelf.functions.text import trim_ascii
from crawlshelf.operators.running import build_ordered_groups, row_number


def decode(entries: DataFrame) -> DataFrame:
    """Add each entry's decoded `url` and validation `outcome`: 'queued', 'bad_utf8' or 'not_url'."""
    url = F.col("url")
    outcome = (
        F.when(url.isNull(), "bad_utf8")
        .when(urls.is_web_url(url), "queued")
        .otherwise("not_url")
    )
    decoded_text = trim_ascii(F.try_validate_utf8(F.col("raw").cast("string")))
    return entries.withColumn("url", decoded_text).withColumn("outcome", outcome)


def accepted(entries: DataFrame) -> DataFrame:
    return decode(entries).where(F.col("outcome") == "queued").select("entry_id", "url")


def build_start_requests(entries: DataFrame) -> DataFrame:
    """Convert the accepted entries to index page requests that bypass deduplication."""
    return accepted(entries).withColumns(
        {"kind": F.lit("index"), "priority": F.lit(0), "bypass_dedup": F.lit(True)}
    )


def get_rejected_entries(entries: DataFrame) -> DataFrame:
    return decode(entries).where(F.col("outcome") != "queued")


def start_queue(entries: DataFrame) -> DataFrame:
    """Return the accepted entries with their `queue_pos`. The queue is LIFO, so the last entry pushed is first."""
    newest_first = F.bitwise_not("entry_id")
    return (
        build_ordered_groups(accepted(entries), [], [newest_first])
        .add(queue_pos=row_number())
        .rows
    )
