"""Catalogue primary keys: uniqueness checks, repair of timestamp-based keys, and range partitioning."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlshelf.functions import books, urls
from crawlshelf.functions.text import is_full_match
from crawlshelf.operators.records import has_key

# Books without a numeric ID get a synthetic key with one of these prefixes. Old catalogues append epoch seconds.
_SYNTHETIC_KEY_PATTERN = "(?:unknown|error|failed)_"
BOOKS_PER_FILE = 2_000_000


class DuplicateKeyError(ValueError):
    """Raised when a table that requires unique keys contains duplicates."""


def require_unique(df: DataFrame, key: str = "book_id") -> None:
    """Raise `DuplicateKeyError` if `key` is not unique. Call this before publishing."""
    if duplicates := df.groupBy(key).count().where(F.col("count") > 1).take(3):
        raise DuplicateKeyError(
            f"{key} is not unique, for example {[row[key] for row in duplicates]}"
        )


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Find keys shared by multiple records, flagging a `collision` when different URLs share a synthetic key."""
    counts = (
        records.where(has_key())
        .select("event_id", "book_id", "url")
        .distinct()
        .groupBy("book_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("url").alias("url_count"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
        )
    )
    is_collision = ~books.is_numeric_book_id(F.col("book_id")) & (
        F.col("url_count") >= 2
    )
    return counts.where("record_count >= 2").withColumn("collision", is_collision)


def _with_new_ids(catalogue: DataFrame) -> DataFrame:
    """Add `new_id`: a URL-derived key for rows with a timestamp-based key, otherwise null."""
    new_id = F.concat(
        F.substring_index("book_id", "_", 1), F.lit("_"), urls.digest(F.col("url"))
    )
    return catalogue.withColumn(
        "new_id",
        F.when(
            is_full_match(F.col("book_id"), f"{_SYNTHETIC_KEY_PATTERN}[0-9]+"), new_id
        ),
    )


def _has_synthetic_key() -> Column:
    return F.col("book_id").rlike(rf"\A{_SYNTHETIC_KEY_PATTERN}")


def _resolve_key_conflicts(catalogue: DataFrame) -> DataFrame:
    """Select the latest row per repaired `key` as `winner`. Ties prefer the row that already has that key."""
    priority = F.struct("crawl_time", F.isnull("new_id"), "book_id")
    return (
        _with_new_ids(catalogue.where(_has_synthetic_key()))
        .groupBy(F.coalesce("new_id", "book_id").alias("key"))
        .agg(F.max_by(F.struct(*catalogue.columns), priority).alias("winner"))
    )


def plan_timestamp_key_repairs(catalogue: DataFrame) -> DataFrame:
    """Map each timestamp-based key to its replacement, flagging whether its row is `kept` after deduplication."""
    book_keys = catalogue.select("book_id", "url", "crawl_time")
    repairs = _with_new_ids(book_keys).where(F.isnotnull("new_id"))
    retained_ids = _resolve_key_conflicts(book_keys).select(
        "winner.book_id", F.lit(True).alias("kept")
    )
    repairs = repairs.join(retained_ids, "book_id", "left").fillna({"kept": False})
    return repairs.select(
        F.col("book_id").alias("old_id"), "new_id", "url", "crawl_time", "kept"
    )


def repair_timestamp_keys(catalogue: DataFrame) -> DataFrame:
    """Return the catalogue with the repairs described by `plan_timestamp_key_repairs` applied."""
    repaired = (
        _resolve_key_conflicts(catalogue)
        .select("key", "winner.*")
        .withColumn("book_id", F.col("key"))
        .drop("key")
    )
    return catalogue.where(~_has_synthetic_key()).unionByName(repaired)


def in_key_order(catalogue: DataFrame) -> DataFrame:
    """Range-partition and sort by key so files and row groups cover disjoint ranges, enabling data skipping."""
    return catalogue.repartitionByRange("book_id").sortWithinPartitions("book_id")


def partition_by_key_range(
    catalogue: DataFrame, ranges: int, books_per_file: int = BOOKS_PER_FILE
) -> DataFrame:
    """Partition like `in_key_order` and add a balanced `range_no`. Large ranges span multiple tasks and files."""
    files_per_range = max(1, math.ceil(catalogue.count() / (ranges * books_per_file)))
    range_no = F.floor(F.spark_partition_id() / files_per_range).cast("int") + 1
    partitioned = catalogue.repartitionByRange(
        ranges * files_per_range, "book_id"
    ).withColumn("range_no", range_no)
    return partitioned.sortWithinPartitions("range_no", "book_id")


def with_key_positions(stored_catalogue: DataFrame) -> DataFrame:
    """Add `key_pos`, the 1-based row position when files written from `partition_by_key_range` are read in order."""
    rows = stored_catalogue.select("*", "_metadata.file_path", "_metadata.row_index")
    file_stats = rows.groupBy("range_no", "file_path").agg(
        F.min("book_id").alias("first_key"), F.count("*").alias("books")
    )
    file_offset = F.sum("books").over(Window.orderBy("range_no", "first_key")) - F.col(
        "books"
    )
    with_offsets = rows.join(
        file_stats.select("file_path", file_offset.alias("earlier")), "file_path"
    )
    return with_offsets.select(
        *stored_catalogue.columns,
        (F.col("earlier") + F.col("row_index") + 1).alias("key_pos"),
    )
