"""Readers for the supported input file formats, shared by batch and streaming jobs."""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

Reader = DataFrameReader | DataStreamReader


def _read_parquet(reader: Reader, path: str, schema: str) -> DataFrame:
    return reader.schema(schema).parquet(path)


def _read_json_lines(reader: Reader, path: str, schema: str) -> DataFrame:
    """Read JSON Lines, as exported by crawlers and document stores. A malformed line fails the job.

    Unknown keys are ignored. A missing `present` list defaults to the record's JSON keys, even those with null values.
    """
    lines_df = reader.text(path).where(F.trim("value") != "")
    document = F.from_json("value", schema, {"mode": "FAILFAST"})
    parsed_df = lines_df.select("value", document.alias("document")).select(
        "value", "document.*"
    )
    if "present" in parsed_df.columns:
        parsed_df = parsed_df.withColumn(
            "present", F.coalesce("present", F.json_object_keys("value"))
        )
    return parsed_df.drop("value")


# Keyed by file extension.
FORMAT_READERS = {"parquet": _read_parquet, "jsonl": _read_json_lines}
