"""Helpers for writing synthetic input tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.operators.skew import MIN_SHARE_SETTING
from crawlshelf.schemas import SCHEMAS
from crawlshelf.sources.folders import Output
from crawlshelf.sources.scratch import materialize
from crawlshelf.sources.table import Table
from crawlshelf.statements import load_sql

START = datetime(2025, 3, 9, 1, 50)
SITE = "https://books.a.example"
PADDING = "<!--" + "." * 1000 + "-->"
# Force the large-input code paths on tiny tables: hot key handling, group splitting and shuffle joins.
LARGE_INPUT_CONFIG = {
    MIN_SHARE_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def page(capture_id: int, url: str, kind: str, body: str, **overrides) -> dict:
    """Build a valid crawl page row, with its HTML padded to full size."""
    row = {
        "capture_id": capture_id,
        "url": url,
        "kind": kind,
        "status": 200,
        "html": PADDING + body,
    }
    return (
        row
        | {"final_url": None, "fetched_at": at(capture_id), "node": "w1"}
        | overrides
    )


def attempt(
    event_id: int, url: str, seconds: float, status: int | None = 200, **fields
) -> dict:
    return {
        "event_id": event_id,
        "url": url,
        "kind": "detail",
        "node": "w1",
        "ts": at(seconds),
        "status": status,
    } | fields


def record(event_id: int, book_id: str | None, **fields) -> dict:
    """Build a book record that sets exactly the given fields."""
    row = {
        "event_id": event_id,
        "node": "w1",
        "received_at": at(event_id),
        "book_id": book_id,
    }
    return row | fields | {"present": ["book_id", *fields]}


def to_arrow(rows: Iterable[dict], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def frame(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, schema), schema)


def evaluate(
    spark: SparkSession, column_fn: Callable[..., Column], *columns: list[str | None]
) -> list:
    """Apply a column function to lists of strings and return the results in input order."""
    inputs = pa.table(
        {f"text{n}": pa.array(values, pa.string()) for n, values in enumerate(columns)}
    )
    df = materialize(
        spark.createDataFrame(inputs.append_column("n", [range(len(inputs))]))
    )
    results = df.select(
        "n", column_fn(*map(F.col, inputs.column_names)).alias("result")
    ).collect()
    return [row.result for row in sorted(results)]


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append a Parquet file to each given table in `folder`. Any other missing tables are created empty."""
    for name, schema in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                to_arrow(tables.get(name, []), schema),
                path / f"part-{len(list(path.iterdir()))}.parquet",
            )
    return str(folder)


def read_table(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows_of(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def published(spark: SparkSession, folder: str | Path, name: str) -> list[dict]:
    return rows_of(Output(spark, str(folder)).table(name).read())


def stated_result(job: str, folder: str | Path) -> list[dict]:
    """Run the job's reference SQL in DuckDB against the tables in `folder` and return the rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        result = connection.sql(load_sql(job))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""

    def sort_rows(rows: Iterable[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: repr(
                [item for item in sorted(row.items()) if not isinstance(item[1], float)]
            ),
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right and type(left) is type(right)

    actual = sort_rows(rows_of(actual) if isinstance(actual, DataFrame) else actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert row.keys() == expected_row.keys(), (list(row), list(expected_row))
        differences = {
            col: (row[col], expected_row[col])
            for col in row
            if not values_match(row[col], expected_row[col])
        }
        assert not differences, f"(got, wanted) {differences} in {row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


@contextmanager
def failing_write(name: str, after_writing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the first append to table `name`, and expect the block to raise it."""
    original_append = Table.append

    def append_or_fail(table: Table, *args, **kwargs) -> DataFrame:
        should_fail = table.path.endswith(f"/{name}")
        written_df = (
            original_append(table, *args, **kwargs)
            if after_writing or not should_fail
            else None
        )
        if should_fail:
            raise OSError("simulated stop")
        return written_df

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Table, "append", append_or_fail)
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in reversed(original_conf.items()):
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)
