"""Read a job's tables from its input directories and publish results to its output directory."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from crawlshelf.schemas import BUCKET_COLUMNS, PRIMARY_KEYS, SCHEMAS
from crawlshelf.sources import files
from crawlshelf.sources.bucketed import BucketedTable
from crawlshelf.sources.formats import FORMAT_READERS, Reader
from crawlshelf.sources.scratch import unique_scratch_path
from crawlshelf.sources.table import Table

log = logging.getLogger(__name__)


class Source:
    """Input tables resolved from a comma-separated list of directories. The first match takes precedence.

    A table is either raw input (a file or directory named `<name>.parquet` or `<name>.jsonl`) or a table `<name>`
    published by an upstream job. An entry `<name>=<path>` maps a table name to any output with a compatible schema.
    """

    def __init__(self, spark: SparkSession, folders: str):
        self.spark = spark
        self.folders = str(folders).split(",")

    def read(
        self, name: str, raw: bool = False, schema: str | None = None
    ) -> DataFrame:
        """Read a table. With `raw`, read the raw files even if a job has published a table of that name."""
        location = self._locate(name, raw)
        schema = schema or SCHEMAS[name]
        if (table := _open_table(self.spark, name, location, schema)).exists():
            return table.read()
        return self._load(self.spark.read, location, location, schema)

    def published(self, name: str) -> Table | None:
        """Return the published table, or None if the input consists of raw files."""
        table = Table(self.spark, self._locate(name), SCHEMAS[name])
        return table if table.exists() else None

    def stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Stream the raw files of a table that is not `published` as they arrive, oldest first."""
        location = stream_path = self._locate(name)
        if files.glob(self.spark, f"{location}/version=*"):
            raise FileNotFoundError(f"no version of {location} is finished yet")
        if files.is_file(self.spark, location):
            # A file stream requires a directory or a glob, so express a single file as a glob.
            stream_path = f"{location[:-1]}[{location[-1]}]"
        return self._load(
            reader.options(**files.UNLIMITED_FILE_AGE_OPTIONS),
            location,
            stream_path,
            SCHEMAS[name],
        )

    def _load(
        self, reader: Reader, location: str, paths: str, schema: str
    ) -> DataFrame:
        return FORMAT_READERS.get(
            location.rpartition(".")[2], FORMAT_READERS["parquet"]
        )(reader, paths, schema)

    def _locate(self, name: str, raw: bool = False) -> str:
        for folder in self.folders:
            if (alias_parts := folder.partition("="))[1] and alias_parts[0] in SCHEMAS:
                if alias_parts[0] == name:
                    return alias_parts[2]
                continue
            if not raw and Table(self.spark, f"{folder}/{name}").exists():
                return f"{folder}/{name}"
            for extension in FORMAT_READERS:
                if files.exists(self.spark, raw_path := f"{folder}/{name}.{extension}"):
                    return raw_path
        raise FileNotFoundError(
            f"there is no table {name} in {', '.join(self.folders)}"
        )


class Output:
    """A directory of published tables. Defaults to a new directory on shared storage.

    Publishing or extending a table that was read with `current` raises ConcurrentWrite if it has changed since.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or unique_scratch_path(spark, "output"))
        self._read_at: dict[str, int] = {}
        log.info("publishing to %s", self.path)

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return _open_table(
            self.spark, name, f"{self.path}/{name}", schema or SCHEMAS.get(name)
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return its rows, read back from storage."""
        expected_version = self._read_at.pop(name, None)
        return self.table(name, df.schema).replace(
            df, partition_by=partition_by, after=expected_version
        )

    def current(
        self, name: str, source: Source, schema: str | None = None
    ) -> DataFrame:
        """Read the latest published state of a table that persists across runs, falling back to `source`."""
        table = self.table(name, schema)
        self._read_at[name] = table.last_number()
        return table.read() if table.exists() else source.read(name, schema=schema)

    def extend(self, name: str, source: Source, df: DataFrame) -> None:
        """Append rows to the `current` table. Only the first run copies the existing rows from `source`."""
        table = self.table(name)
        expected_version = self._read_at.pop(name, None)
        table.append(
            df if table.exists() else source.read(name).unionByName(df),
            after=expected_version,
        )

    def store_model(self, name: str, model: PipelineModel) -> str:
        """Save a model to a timestamped directory alongside its earlier versions and return the path."""
        path = f"{self.path}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        model.save(path)
        return path

    def report(self, name: str, **metrics: float | None) -> None:
        """Log metrics and publish them as a single-row table."""
        log.info("%s: %s", name, metrics)
        columns = [
            (F.lit(None).cast("double") if value is None else F.lit(value)).alias(
                metric
            )
            for metric, value in metrics.items()
        ]
        self.publish(name, self.spark.range(1, numPartitions=1).select(columns))


def _open_table(
    spark: SparkSession, name: str, path: str, schema: StructType | str | None
) -> Table:
    if name in BUCKET_COLUMNS:
        return BucketedTable(spark, path, SCHEMAS[name], BUCKET_COLUMNS[name])
    return Table(spark, path, schema, PRIMARY_KEYS.get(name, ()))
