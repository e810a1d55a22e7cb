"""Move bounded amounts of configuration data, such as rules and search terms, between DataFrames and the driver."""

import json
from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def literal_rows(rows: Sequence[dict], schema: str) -> Column:
    """Return the rows as a literal array of structs."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")


def local_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a DataFrame from a literal in the query plan. Unlike createDataFrame, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(F.inline(literal_rows(rows, schema)))


def iter_row_chunks(df: DataFrame, chunk_size: int) -> Iterator[list[Row]]:
    """Yield the rows of `df` in order, `chunk_size` at a time. Only the last chunk may be shorter or empty."""
    if len(head := df.take(chunk_size)) < chunk_size:
        yield head
        return
    row_iterator = df.toLocalIterator()
    while chunk := list(islice(row_iterator, chunk_size)):
        yield chunk
