"""Shared utilities for streaming jobs: triggers, idempotent batch processing and deduplication."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from crawlshelf.schemas import SCHEMAS
from crawlshelf.session import overridden
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.following import TableFollower
from crawlshelf.sources.scratch import materialize, scratch_scope
from crawlshelf.sources.table import Table

DEDUPLICATION_SALTS = 64
# Cap the batch size when processing a backlog, so that little progress is lost if the job stops.
BATCH_BYTES_PER_CORE = 1 << 30

# Use RocksDB because exact deduplication keeps state for every row, which outgrows the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    files_per_batch: int | None = None
    """Maximum number of files per micro-batch."""
    interval_seconds: int | None = None
    """If set, the job keeps running and polls for new files at this interval."""


class StreamJob:
    """A single run of a streaming job, with its input, output and checkpoint directories."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None,
        checkpoint_dir: str | None,
        pace: TriggerConfig,
    ):
        self.spark, self.pace = spark, pace
        self.source = Source(spark, input_dir)
        self.output = Output(spark, output_dir)
        self.checkpoint_dir = str(
            checkpoint_dir or f"{self.output.path}/checkpoints/{name}"
        )
        self._followers: dict[str, TableFollower] = {}
        self._own_tables: list[Table] = []
        self._is_finished = False

    def own_table(self, name: str, schema: str) -> Table:
        """Register an output table tied to this checkpoint, since another would append the same input again."""
        self._own_tables.append(self.output.table(name, schema))
        return self._own_tables[-1]

    def stream(self, table: str) -> DataFrame:
        """Read an input table as a stream, from either incoming files or the versions published by an upstream job."""
        reader = self.spark.readStream
        cores = self.spark.sparkContext.defaultParallelism
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
        if published := self.source.published(table):
            return self.follow(table, published.path).stream(reader).drop("version_no")
        return self.source.stream(table, reader)

    def follow(self, table: str, path: str) -> TableFollower:
        """Register a follower that tracks this job's progress through the input table published at `path`."""
        self._followers[table] = TableFollower(
            self.spark, path, SCHEMAS[table], f"{self.checkpoint_dir}/followed/{table}"
        )
        return self._followers[table]

    def seed(self, table: str) -> DataFrame:
        """Snapshot a table on the job's first run and stream all of it in the first batch, to initialize state."""
        snapshot = Table(self.spark, f"{self.checkpoint_dir}/seeds/{table}")
        snapshot.replace(self.source.read(table), "seed")
        return self.spark.readStream.schema(SCHEMAS[table]).parquet(
            snapshot.versions[0].path
        )

    def finish(self) -> None:
        """Signal a long-running job to stop once it has processed all available input."""
        self._is_finished = True

    def run(self, build_writer: Callable[[], DataStreamWriter]) -> None:
        """Run a streaming query, rebuilding it on the same checkpoint whenever a followed table has a new version."""
        self._run_once(build_writer())
        while (
            self.pace.interval_seconds and not self._is_finished and self._is_outdated()
        ):
            self._run_once(build_writer())

    def _run_once(self, writer: DataStreamWriter) -> None:
        interval = self.pace.interval_seconds
        trigger = (
            {"processingTime": f"{interval} seconds"}
            if interval
            else {"availableNow": True}
        )
        missing_conf = {
            name: value
            for name, value in STATE_STORE_DEFAULTS.items()
            if self.spark.conf.get(name, None) is None
        }
        with overridden(self.spark, missing_conf):
            query = (
                writer.option("checkpointLocation", self.checkpoint_dir)
                .trigger(**trigger)
                .start()
            )
        try:
            while not query.awaitTermination(interval or 1):
                if interval and (self._is_finished or self._is_outdated()):
                    query.processAllAvailable()
                    break
        finally:
            query.stop()

    def _is_outdated(self) -> bool:
        return any(follower.has_news() for follower in self._followers.values())

    def for_each_batch(
        self,
        build_stream: Callable[[], DataFrame],
        handler: Callable[[DataFrame, str], None],
        mode: str = "update",
    ) -> None:
        """Call `handler` with each materialized micro-batch and a label that is stable across replays.

        `handler` must write with that label. If it fails, the job stops and the next run retries the same batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )[:8]
            for table in self._own_tables:
                if any(
                    version.label and not version.label.startswith(query_id)
                    for version in table.versions
                ):
                    raise RuntimeError(
                        f"{table.path} belongs to another checkpoint; use that one or a new output folder"
                    )
            with scratch_scope(self.spark):
                # AQE is disabled in a stateful stream's session, so move the batch to the job's session.
                handler(
                    materialize(batch_df, self.spark), f"{query_id}-batch-{batch_id}"
                )

        self.run(
            lambda: build_stream()
            .writeStream.outputMode(mode)
            .foreachBatch(process_batch)
        )


def deduplicate_locally(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate on `key` within each Arrow batch, since stateful operators have no map-side combine."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on `key` across batches and restarts."""
    return deduplicate_locally(stream, key).dropDuplicates([key])


def deduplicate_within_watermark(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on `key` within the watermark delay.

    Hot keys are first reduced by a salted pass, which must be watermark-aware to avoid keeping a late row instead of
    an on-time one. Salts are deterministic across task retries as long as `stream` is read directly from files.
    """
    salted = stream.withColumn("_salt", (F.rand(0) * DEDUPLICATION_SALTS).cast("int"))
    return (
        salted.dropDuplicatesWithinWatermark([key, "_salt"])
        .drop("_salt")
        .dropDuplicatesWithinWatermark([key])
    )
