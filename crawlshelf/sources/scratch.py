"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from crawlshelf.session import overridden
from crawlshelf.sources import files

# Once a table is written, the shuffle files that produced it are never read again.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without; its folder ends with it."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    files.make_temporary_folder(
        spark, temp_dir := f"{tempfile.gettempdir()}/crawlshelf-{uuid.uuid4().hex}"
    )
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def unique_scratch_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_dir(spark)}/crawlshelf-{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back, which truncates lineage and gives Spark accurate size statistics.

    The table is deleted when the enclosing `scratch_scope` exits, or otherwise when the application does. It is read
    back in `spark`, which defaults to the session of `rows`. Filters on `partition_by` benefit from partition pruning.
    """
    spark = spark or rows.sparkSession
    scratch_dir = unique_scratch_path(spark, "scratch")
    files.make_temporary_folder(spark, scratch_dir)
    if (scope_dirs := _scope.get()) is not None:
        scope_dirs.append(scratch_dir)
    with overridden(rows.sparkSession, SHUFFLE_CLEANUP_CONFIG):
        rows.write.parquet(
            f"{scratch_dir}/rows", partitionBy=partition_by, compression="zstd"
        )
    materialized_df = spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")
    _folders[materialized_df] = scratch_dir
    return materialized_df


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    with scratch_scope(spark):
        materialized_df = materialize(compute())
        _scope.get().remove(_folders[materialized_df])
    if (scope_dirs := _scope.get()) is not None:
        scope_dirs.append(_folders[materialized_df])
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete tables created by `materialize` early. No pending computation may still depend on them."""
    for df in dfs:
        files.remove_temporary_folder(df.sparkSession, _folders.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits. Results must be published by then."""
    scope_dirs: list[str] = []
    token = _scope.set(scope_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scope_dirs:
            files.remove_temporary_folder(spark, scratch_dir)
