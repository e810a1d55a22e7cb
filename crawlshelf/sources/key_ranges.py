"""File pruning for key lookups, based on each file's minimum and maximum key."""

from functools import reduce
from operator import or_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.operators.running import (
    next_non_null,
    build_ordered_groups,
    running_sum,
)

# Keys are also pushed down to the scan as at most this many intervals, so Parquet can skip pages within a file.
MAX_PUSHDOWN_INTERVALS = 16


class KeyRangeFilter(NamedTuple):
    files: list[str]
    """Candidate files as relative `<directory>/<name>` paths, so that the table can be moved."""
    rows: int
    """Total row count of those files."""
    within: Column
    """Pushdown predicate that matches all lookup keys, with few false positives."""


def get_file_key_ranges(scan_df: DataFrame, key: str) -> DataFrame:
    """Return each scanned `file` with its minimum key (`first`), maximum key (`last`) and row count (`rows`)."""
    file = F.substring_index("_metadata.file_path", "/", -2).alias("file")
    return scan_df.groupBy(file).agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count("*").alias("rows")
    )


def cover(ranges_df: DataFrame, keys_df: DataFrame) -> KeyRangeFilter:
    """Find the files in `ranges_df` that may contain the lookup keys, and build a pushdown predicate for them.

    `keys_df` must be materialized and have a single column of distinct, non-null values.

    Keys and range starts are sorted together, and a file is selected if the next key after its start is within its
    range. This range join avoids comparing every key with every file, and collects only file metadata and interval
    bounds to the driver.
    """
    (key,), key_count = keys_df.columns, max(keys_df.count(), 1)
    points_df = ranges_df.unionByName(
        keys_df.select(F.col(key).alias("key")), allowMissingColumns=True
    )
    ordered = build_ordered_groups(
        points_df, [], [F.coalesce("key", "first"), F.isnull("file"), "file"]
    ).add(
        next_key=next_non_null(F.col("key")),
        later_keys=running_sum(F.isnull("file").cast("int"), backward=True),
    )
    interval_id = F.ceil(F.col("later_keys") * MAX_PUSHDOWN_INTERVALS / key_count)
    summary_rows = (
        ordered.rows.where("file IS NULL OR next_key <= last")
        .groupBy("file", "rows", interval_id)
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .collect()
    )
    predicates = (
        F.col(key).between(row.low, row.high) for row in summary_rows if not row.file
    )
    file_row_counts = {unquote(row.file): row.rows for row in summary_rows if row.file}
    return KeyRangeFilter(
        sorted(file_row_counts),
        sum(file_row_counts.values()),
        reduce(or_, predicates, F.lit(False)),
    )
