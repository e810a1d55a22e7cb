"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("clutter") for name in names.split()})


def with_unhashable_columns(df: DataFrame) -> DataFrame:
    """Add map and variant columns, which Spark can neither hash nor compare."""
    return df.withColumns(
        {
            "meta.data": F.create_map(F.lit("a"), F.lit(1)),
            "raw": F.parse_json(F.lit("[1]")),
        }
    )


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def stored(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(sql: str, data_dir: str, *tables: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in tables:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).fetchall()
