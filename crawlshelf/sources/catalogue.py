"""Publishing the catalogue, which always has unique keys and is sorted by key."""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.operators import keys, merge, records
from crawlshelf.sources.claims import ConcurrentWrite, retry_on_conflict
from crawlshelf.sources.folders import Output, Source


def read_current_catalogue(source: Source, output: Output) -> DataFrame:
    """Read the current catalogue, including field versions if present."""
    return output.current("book_catalogue", source, merge.VERSIONED_BOOK_SCHEMA)


def publish_catalogue(output: Output, books: DataFrame) -> DataFrame:
    """Validate key uniqueness, write and read back. `books` is evaluated more than once, so it should be cheap."""
    keys.require_unique(books)
    return output.publish("book_catalogue", keys.in_key_order(books))


def route_records_to_changes(output: Output, incoming: DataFrame) -> DataFrame:
    """Convert records to changes. Records without a key are appended to `keyless_records` instead."""
    output.table("keyless_records").append(
        incoming.where(~records.has_key()).distinct()
    )
    return merge.changes_from_records(incoming)


def apply_changes(
    source: Source, output: Output, changes: DataFrame, clear_errors: bool = False
) -> DataFrame:
    """Upsert `changes` into the current catalogue and publish it along with `merge_counts`. Returns the merged rows."""
    books = read_current_catalogue(source, output)
    keys.require_unique(books)
    merged = output.publish(
        "book_catalogue", merge.upsert(books, changes, clear_errors)
    )
    output.publish("merge_counts", merged.select(merge.effect_counts()))
    return merged


class CatalogueSink:
    """Incrementally upserts batches into `book_catalogue`, at a cost that scales with the batch size.

    Each batch reads only the files that may contain its keys and appends the merged rows. Merge counts and I/O metrics
    are recorded in `batch_merge_counts`. Multiple sinks may share a catalogue: on a write conflict, the batch is merged
    again against the latest version.
    """

    def __init__(self, source: Source, output: Output):
        if not (table := output.table("book_catalogue")).exists():
            keys.require_unique(
                books := source.read(
                    "book_catalogue", schema=merge.VERSIONED_BOOK_SCHEMA
                )
            )
            # If several sinks start concurrently, only the first commits the initial load.
            with suppress(ConcurrentWrite):
                table.replace(keys.in_key_order(books), after=0)
        schema = f"{merge.VERSIONED_BOOK_SCHEMA}, changed_fields string, effect string, batch string"
        self.books = output.table("book_catalogue", schema)
        self.counts = output.table("batch_merge_counts")

    def apply(self, changes: DataFrame, label: str) -> DataFrame:
        return self.commit(merge.compact_changes(changes), label)

    def commit(self, compacted_changes: DataFrame, label: str) -> DataFrame:
        """Upsert the output of `compact_changes`, unless `label` is already committed. Returns the batch's merged rows."""
        if self.counts.labelled(label):
            return self.books.rows_of(self.books.labelled(label))
        return retry_on_conflict(lambda: self._merge(compacted_changes, label))

    def _merge(self, compacted_changes: DataFrame, label: str) -> DataFrame:
        lookup = self.books.look_up(compacted_changes.select("book_id"))
        num_versions_before = len(self.books.versions)
        books = merge.upsert_versioned(lookup.rows, compacted_changes).withColumn(
            "batch", F.lit(label)
        )
        merged = self.books.append(books, label, after=self.books.last_number())
        compacted_versions = self.books.versions[num_versions_before:-1]
        io_metrics = {
            "files_opened": F.lit(lookup.files_opened),
            "rows_read": F.lit(lookup.rows_in_those_files),
            "rows_written": F.count("*"),
            "rows_compacted": F.lit(
                self.books.rows_of(compacted_versions).count()
                if compacted_versions
                else 0
            ),
        }
        metric_columns = (
            metric.cast("bigint").alias(name) for name, metric in io_metrics.items()
        )
        self.counts.append(
            merged.select(
                F.lit(label).alias("batch"), *merge.effect_counts(), *metric_columns
            ),
            label,
        )
        return merged
