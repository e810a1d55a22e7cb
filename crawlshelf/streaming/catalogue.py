"""Streaming upserts into the catalogue from incoming records or pages.

Each micro-batch reads and writes only the affected books. Every field tracks the change that set it, so the result
does not depend on late arrivals or batch boundaries. Batch jobs publish to the same catalogue, so books are read from
that table instead of being kept in streaming state.
"""

from pyspark.sql import DataFrame, SparkSession

from crawlshelf.operators import catalogue, merge, records
from crawlshelf.sources.catalogue import CatalogueSink
from crawlshelf.streaming.runner import TriggerConfig, StreamJob


def stream_catalogue_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert incoming records into `book_catalogue`. Records without a key are written to `keyless_records`."""
    job = StreamJob(
        "catalogue_upsert", spark, input_dir, output_dir, checkpoint_dir, pace
    )
    sink = CatalogueSink(job.source, job.output)
    keyless_table = job.output.table("keyless_records")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        keyless_table.append(batch_df.where(~records.has_key()).distinct(), label)
        sink.apply(merge.changes_from_records(batch_df), label)

    job.for_each_batch(lambda: job.stream("book_records"), process_batch)
    return catalogue.flatten_books(sink.books.read())


def stream_harvest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Extract books from incoming pages and upsert them into `book_catalogue`."""
    job = StreamJob("harvest", spark, input_dir, output_dir, checkpoint_dir, pace)
    sink = CatalogueSink(job.source, job.output)

    def process_batch(parsed_df: DataFrame, label: str) -> None:
        sink.apply(merge.changes_from_harvest(records.from_pages(parsed_df)), label)

    job.for_each_batch(
        lambda: records.parse_pages(job.stream("crawl_pages").where("kind = 'detail'")),
        process_batch,
    )
    return catalogue.flatten_books(sink.books.read())
