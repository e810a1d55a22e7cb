"""Bucketed tables that joins never need to shuffle, such as the seen set, which grows larger than any link batch."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crawlshelf.sources import files
from crawlshelf.sources.table import MAX_LIVE_VERSIONS, Table, find_compaction_start


class BucketedTable(Table):
    """A versioned table in Spark's bucketed layout. `replace` sets the bucket count to the shuffle partition count.

    Spark only gets bucketing metadata from its catalog, so each read and write temporarily registers an external table.
    The version label stores the bucket count and cannot be set by the caller.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, column: str):
        super().__init__(spark, path, schema)
        self.column = column

    def read(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        if not (num_buckets := self._buckets()):
            return super().read(transform)
        path_glob = f"{files.qualify_path(self.spark, self.path)}/{{{','.join(version.name for version in self.live())}}}"
        with self._catalog_entry() as name:
            bucket_spec = f"CLUSTERED BY ({self.column}) INTO {num_buckets} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema}) USING parquet {bucket_spec} LOCATION {path_glob!r}"
            )
            return transform(self.spark.table(name))

    def _merge_if_due(self) -> None:
        if len(versions := self.live()) >= MAX_LIVE_VERSIONS:
            to_compact = versions[
                find_compaction_start(
                    [
                        files.size_in_bytes(self.spark, version.path)
                        for version in versions
                    ]
                ) :
            ]
            self._write(self.rows_of(to_compact), f"from{to_compact[0].first}")

    def _write(
        self,
        df: DataFrame,
        extent: str,
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        existing_num_buckets = None if extent == "full" else self._buckets()
        num_buckets = existing_num_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = df.repartition(num_buckets, self.column)
        writer = repartitioned.write.bucketBy(num_buckets, self.column).options(
            **files.NO_SUCCESS_MARKER_OPTIONS
        )

        def write_version(path: str) -> None:
            with self._catalog_entry() as name:
                writer.option("path", files.qualify_path(self.spark, path)).saveAsTable(
                    name, "parquet"
                )

        return self.rows_of([self.commit(write_version, extent, str(num_buckets))])

    def _buckets(self) -> int | None:
        """Return the bucket count if all live versions share the same one, otherwise None."""
        labels = {version.label for version in self.live()}
        return (
            int(label)
            if len(labels) == 1 and (label := labels.pop()).isdigit()
            else None
        )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop it on exit. Its files and DataFrames remain valid."""
        name = f"crawlshelf_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
