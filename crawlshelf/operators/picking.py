"""Split a table of large rows by exact membership in a set of ids, without shuffling the rows."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.sources.scratch import materialize

# Maximum number of 64-bit bitmap words per broadcast.
MAX_WORDS = 1 << 21


class FileGroupSplit(NamedTuple):
    """The matched and unmatched rows of one file group."""

    picked: DataFrame
    others: DataFrame


def split_by_ids(scan: DataFrame, selected_ids: DataFrame) -> list[FileGroupSplit]:
    """Split a file scan by whether each row's unique integer id is in the single-column `selected_ids`.

    The selected ids of each file are encoded as a bitmap. Files are grouped so that a group's bitmaps have at most
    MAX_WORDS words, and each group's scan opens only its own files. Process the groups sequentially.
    """
    (key,), file_path = selected_ids.columns, F.col("_metadata.file_path")
    word_index = F.shiftright(key, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col(key).bitwiseAND(63).cast("int")
    )
    ids_by_file = scan.select(key, file_path.alias("file")).join(
        selected_ids, key, "left_semi"
    )
    bitmaps = materialize(
        ids_by_file.groupBy("file", word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_selected = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    splits = []
    for start_path, end_path, word_count in _group_files(
        sorted(bitmaps.groupBy("file").count().collect())
    ):
        words = bitmaps.where(
            (F.col("file") >= start_path) & (F.col("file") < end_path)
        ).drop("file")
        words = F.broadcast(words) if word_count <= MAX_WORDS else words
        rows = scan.where((file_path >= start_path) & (file_path < end_path))
        splits.append(
            FileGroupSplit(
                rows.join(words, is_selected, "left_semi"),
                rows.join(words, is_selected, "left_anti"),
            )
        )
    return splits


def union_selected_rows(splits: list[FileGroupSplit]) -> DataFrame:
    """Union each group's selected rows. Materialize all but the last, so no plan holds two groups' bitmaps."""
    return reduce(
        DataFrame.union,
        (materialize(split.picked) for split in splits[:-1]),
        splits[-1].picked,
    )


def _group_files(word_counts: list[tuple[str, int]]) -> Iterator[tuple[str, str, int]]:
    """Yield half-open ranges covering all file paths, with word counts. Only a single file can exceed MAX_WORDS."""
    start_path, total_words = "", 0
    for file_path, word_count in word_counts:
        if total_words and total_words + word_count > MAX_WORDS:
            yield start_path, file_path, total_words
            start_path, total_words = file_path, 0
        total_words += word_count
    yield start_path, chr(0x10FFFF), total_words
