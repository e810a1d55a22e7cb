"""Test keyed tables: file pruning by key range on lookup, and compaction of small versions."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlshelf.sources.table import (
    MAX_LIVE_VERSIONS,
    TOMBSTONE_COLUMN,
    Table,
    find_compaction_start,
)
from tests.support.plans import watched
from tests.support.tables import LARGE_INPUT_CONFIG, frame, settings

pytestmark = pytest.mark.usefixtures("few_partitions")


def keys(spark, values):
    return frame(spark, [{"id": value} for value in values], "id bigint")


@pytest.mark.parametrize("session", [{}, LARGE_INPUT_CONFIG])
def test_lookup_of_any_size_prunes_files_by_key_range(spark, tmp_path, session):
    table = Table(spark, str(tmp_path / "a b%20"), key=["id"])
    with settings(spark, session | {"spark.sql.files.maxRecordsPerFile": "2000"}):
        table.replace(table.in_key_order(spark.range(0, 100_000, 2)))
        ids_per_file = [
            pq.read_table(file)["id"].to_pylist()
            for file in Path(table.path).glob("version=*/*.parquet")
        ]
        for lookup_keys in (
            [],
            [-1, None, 100_000],
            [0, 7, 7, 99_998],
            [*range(2500), *range(70_000, 72_500)],
        ):
            result, key_set = table.look_up(keys(spark, lookup_keys)), set(
                lookup_keys
            ) - {None}
            candidates = [
                ids
                for ids in ids_per_file
                if any(ids[0] <= key <= ids[-1] for key in key_set)
            ]
            with watched(spark) as metrics:
                assert sorted(row.id for row in result.rows.collect()) == sorted(
                    key_set & set(range(0, 100_000, 2))
                )
            assert (result.files_opened, result.rows_in_those_files) == (
                len(candidates),
                sum(map(len, candidates)),
            )
            assert metrics.rows_read <= result.rows_in_those_files + 2 * len(
                lookup_keys
            )


def test_compacts_small_versions_without_rewriting_base(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"])
    rng = random.Random(0)
    table.replace(
        spark.range(200_000).withColumns(
            {"write": F.lit(-1), TOMBSTONE_COLUMN: F.lit(False)}
        )
    )
    expected = dict.fromkeys(range(12), -1)
    for batch in range(2 * MAX_LIVE_VERSIONS):
        rows = [
            {"id": key, "write": batch, TOMBSTONE_COLUMN: rng.random() < 0.4}
            for key in rng.sample(range(12), 2)
        ]
        table.append(
            frame(spark, rows, f"id bigint, write int, {TOMBSTONE_COLUMN} boolean"),
            f"batch-{batch}",
        )
        expected |= {
            row["id"]: None if row[TOMBSTONE_COLUMN] else batch for row in rows
        }
        assert len(table.live()) <= MAX_LIVE_VERSIONS
    reopened, expected = Table(spark, str(tmp_path), key=["id"]), {
        k: v for k, v in expected.items() if v is not None
    }
    assert dict(reopened.read().where("id < 12").collect()) == expected
    assert dict(reopened.look_up(keys(spark, range(12))).rows.collect()) == expected
    assert (
        reopened.live()[0].number == 1
        and len(reopened.superseded()) >= MAX_LIVE_VERSIONS
    )


def test_open_table_picks_up_versions_committed_by_another_writer(spark, tmp_path):
    def make_df(writer, *ids):
        return keys(spark, ids).withColumn("by", F.lit(writer))

    open_table = Table(spark, str(tmp_path), key=["id"])
    open_table.replace(make_df("nobody", 1, 2))
    Table(spark, str(tmp_path), key=["id"]).replace(make_df("batch", 1, 2))
    assert dict(open_table.look_up(keys(spark, [2])).rows.collect()) == {2: "batch"}
    Table(spark, str(tmp_path), key=["id"]).replace(make_df("batch", 1, 2, 3))
    open_table.append(make_df("stream", 2), "batch-1")
    assert dict(Table(spark, str(tmp_path), key=["id"]).read().collect()) == {
        1: "batch",
        2: "stream",
        3: "batch",
    }


def test_catch_up_finds_new_versions_across_gaps_and_skips_uncommitted(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    committed_versions = []
    (tmp_path / "version=000000500.delta..unfinished").mkdir()
    for version_numbers in ([], [1], [9], [10, 19], [], [99, 100, 101, 2000]):
        for number in version_numbers:
            (version_dir := tmp_path / f"version={number:09d}.delta..token").mkdir()
            (version_dir / "_SUCCESS").touch()
        committed_versions += version_numbers
        table.catch_up()
        assert [version.number for version in table.versions] == committed_versions


def test_compaction_rewrites_base_when_deltas_reach_comparable_size(spark, tmp_path):
    table = Table(spark, str(tmp_path), key=["id"])
    last_batch = MAX_LIVE_VERSIONS
    for batch in range(last_batch + 1):
        table.append(
            spark.range(batch, batch + 2, numPartitions=1).withColumn(
                "write", F.lit(batch)
            )
        )
    assert dict(table.read().collect()) == {
        key: min(key, last_batch) for key in range(last_batch + 2)
    }
    assert len(table.superseded()) == MAX_LIVE_VERSIONS


@pytest.mark.parametrize(("batches", "rewrites"), [(200, 6), (20_000, 20)])
def test_write_amplification_is_bounded_for_many_small_batches(batches, rewrites):
    sizes, total_rewritten = [10**12], 0
    for _ in range(batches):
        if len(sizes) >= MAX_LIVE_VERSIONS:
            start = find_compaction_start(sizes)
            sizes[start:] = [sum(sizes[start:])]
            total_rewritten += sizes[-1]
        sizes.append(1000)
        assert len(sizes) <= MAX_LIVE_VERSIONS
    assert total_rewritten < rewrites * 1000 * batches
