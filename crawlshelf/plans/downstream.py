"""Jobs that publish catalogue changes to downstream consumers and stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.operators import documents, merge
from crawlshelf.schemas import BOOK_FIELDS
from crawlshelf.sources import files
from crawlshelf.sources.catalogue import CatalogueSink, route_records_to_changes
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.scratch import materialize, scratch_scope


def catalogue_change_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each day's records into `book_catalogue` as one batch, and append the changes to `catalogue_changes`.

    The change feed contains the full row of each inserted or updated book. Per-batch read and write counts go to
    `batch_merge_counts`, and records without a key go to `keyless_records`. Days whose records are unchanged since
    their last commit are skipped, so the job is resumable and idempotent. Returns one row per batch and book.
    """
    source = Source(spark, input_dir)
    output = Output(spark, output_dir)
    sink = CatalogueSink(source, output)
    change_feed = output.table("catalogue_changes")
    changes = route_records_to_changes(output, source.read("book_records")).withColumn(
        "batch_day", F.to_date("received_at")
    )
    events = materialize(changes.select("batch_day", "book_id", "event_id").distinct())
    net_changes = materialize(
        merge.compact_changes(changes, "batch_day"), partition_by="batch_day"
    )
    label = F.concat_ws(
        "_",
        "batch_day",
        F.count("*"),
        F.hex(F.bit_xor(F.xxhash64("event_id", "book_id"))),
    )
    batches = sorted(events.groupBy("batch_day").agg(label).collect())
    day = F.substring_index("batch", "_", 1).cast("date").alias("batch_day")
    outcome = F.col("effect").alias("outcome")
    for batch_day, label in batches:
        with scratch_scope(spark):
            merged = sink.commit(
                net_changes.where(F.col("batch_day") == batch_day).drop("batch_day"),
                label,
            )
        change_feed.append(
            merged.where("effect != 'unchanged'").select(
                day, outcome, "changed_fields", *BOOK_FIELDS
            ),
            label,
        )

    committed = sink.books.rows_of(
        [version for _, label in batches for version in sink.books.labelled(label)]
    )
    books = committed.select(
        day, "book_id", outcome, "changed_fields", "title", "rating_score", "crawl_time"
    )
    record_counts = events.groupBy("batch_day", "book_id").agg(
        F.count("*").alias("record_count")
    )
    return record_counts.join(books, ["batch_day", "book_id"])


def document_store_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one JSON update per book for an external document store, with exactly the fields its records set.

    Updates are written as JSON Lines and found in the latest committed version of `book_updates`. Applying them to
    the stored books gives the same result as `catalogue_upsert`. Records without a key go to `keyless_records`.
    """
    output = Output(spark, output_dir)
    changes = route_records_to_changes(
        output, Source(spark, input_dir).read("book_records")
    )
    writer = documents.update_documents(merge.compact_changes(changes)).write.options(
        **files.NO_SUCCESS_MARKER_OPTIONS
    )
    export = output.table("book_updates").commit(writer.text)
    return documents.describe_documents(spark.read.text(export.path).toDF("document"))
