from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crawlshelf.sources import files
from crawlshelf.sources.bucketed import BucketedTable
from crawlshelf.sources.folders import Source
from crawlshelf.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    scratch_scope,
    shared_dir,
)
from crawlshelf.sources.table import MAX_LIVE_VERSIONS, Table
from tests.support.tables import settings


def ids(df):
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        Table(spark, str(tmp_path)).replace(
            spark.range(9).where(F.assert_true(F.col("id") < 8, "broken").isNull())
        )
    table = Table(spark, str(tmp_path))
    assert ids(table.read()) == [0, 1, 2]
    table.replace(spark.range(1))
    assert ids(Table(spark, str(tmp_path)).read()) == [0]
    assert len(table.superseded()) == 1


def test_append_is_idempotent_per_label(spark, tmp_path):
    for label in ("a", "b", "a"):
        Table(spark, str(tmp_path)).append(spark.range(2), label)
    assert ids(Table(spark, str(tmp_path)).read()) == [0, 0, 1, 1]


def test_bucketed_table_compacts_small_versions_and_preserves_bucket_count(
    spark, few_partitions, tmp_path
):
    table = BucketedTable(spark, str(tmp_path), "id bigint", "id")
    for i in range(MAX_LIVE_VERSIONS + 1):
        with settings(spark, {"spark.sql.shuffle.partitions": str(2 + i)}):
            table.append(spark.range(i, i + 1, numPartitions=1))
    assert ids(table.read().distinct()) == list(range(MAX_LIVE_VERSIONS + 1))
    assert [version.label for version in table.live()] == ["2", "2"]


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fetch_log"):
        Source(spark, str(tmp_path)).read("fetch_log")


def test_scratch_tables_use_checkpoint_dir_and_are_removed_on_scope_exit(
    spark, tmp_path
):
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(tmp_path),
    }
    with settings(spark, conf), scratch_scope(spark):
        assert ids(materialize(spark.range(2))) == [0, 1]
        assert ids(
            materialize_with_cleanup(
                spark, lambda: materialize(spark.range(3)).where("id > 1")
            )
        ) == [2]
        assert list(tmp_path.rglob("*.parquet")) and len(list(tmp_path.iterdir())) == 2
    assert not list(tmp_path.iterdir())


def test_remove_temporary_folder_ignores_unmanaged_directories(spark, tmp_path):
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
