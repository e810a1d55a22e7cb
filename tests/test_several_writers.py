"""Concurrent writes to the same table do not lose rows."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from crawlshelf.operators import merge
from crawlshelf.plans.upserts import catalogue_upsert
from crawlshelf.schemas import SCHEMAS
from crawlshelf.sources import claims, files
from crawlshelf.sources.bucketed import BucketedTable
from crawlshelf.sources.catalogue import CatalogueSink
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.table import MAX_LIVE_VERSIONS, Table
from tests.support.tables import frame, published, record, write_tables

pytestmark = pytest.mark.usefixtures("few_partitions")


def ids(spark, path):
    return sorted(row.id for row in Table(spark, str(path)).read().collect())


def inject_concurrent_job(monkeypatch, target, func_name, concurrent_job):
    """Patch `target` to run `concurrent_job` once, just before the next call to `func_name`."""
    original = getattr(target, func_name)

    def wrapper(*args, **kwargs):
        monkeypatch.setattr(target, func_name, original)
        concurrent_job()
        return original(*args, **kwargs)

    monkeypatch.setattr(target, func_name, wrapper)


@pytest.fixture
def stored(tmp_path):
    books = [{"book_id": "1", "title": "old"}]
    records = [record(9, "1", crawl_time="9", title="new")]
    return write_tables(tmp_path / "in", book_catalogue=books, book_records=records)


@pytest.fixture
def send(spark, stored, tmp_path):
    """Return a function that upserts the given fields of the stored book, using a new sink for each call."""

    def upsert_fields(event_id, **fields):
        records_df = frame(
            spark,
            [record(event_id, "1", crawl_time=str(event_id), **fields)],
            SCHEMAS["book_records"],
        )
        sink = CatalogueSink(Source(spark, stored), Output(spark, tmp_path))
        sink.apply(merge.changes_from_records(records_df), f"batch-{event_id}")

    return upsert_fields


def read_titles_and_prices(spark, output_dir):
    return [
        (book["title"], book["price"])
        for book in published(spark, output_dir, "book_catalogue")
    ]


def test_exactly_one_concurrent_commit_succeeds_per_version(spark, tmp_path):
    num_writers, numbers = 6, range(1, 16)
    barrier = Barrier(num_writers, timeout=60)

    def commit_versions(writer_id):
        for number in numbers:
            (tmp_path / (name := f"version={number:09d}.delta..{writer_id}")).mkdir()
            barrier.wait()
            try:
                claims.finish(spark, str(tmp_path), number, name)
            except claims.ConcurrentWrite:
                continue
            yield name

    with ThreadPoolExecutor(num_writers) as pool:
        committed = sorted(
            name
            for names in pool.map(list, map(commit_versions, range(num_writers)))
            for name in names
        )
    versions = Table(spark, str(tmp_path)).versions
    assert [version.name for version in versions] == committed and [
        version.number for version in versions
    ] == [*numbers]


@pytest.mark.parametrize("layout", [(Table,), (BucketedTable, "id bigint", "id")])
def test_append_retries_with_next_version_on_conflict(
    spark, tmp_path, monkeypatch, layout
):
    table, concurrent_table = (
        layout[0](spark, str(tmp_path), *layout[1:]) for _ in range(2)
    )
    inject_concurrent_job(
        monkeypatch, claims, "finish", lambda: concurrent_table.append(spark.range(2))
    )
    table.append(spark.range(2, 4))
    assert ids(spark, tmp_path) == [0, 1, 2, 3]
    assert (
        len(list(tmp_path.glob("version=*"))) == 3
        and len(list(tmp_path.glob("version=*/_SUCCESS"))) == 2
    )


def test_concurrent_appends_of_same_batch_are_idempotent(spark, tmp_path, monkeypatch):
    def append_batch():
        Table(spark, str(tmp_path)).append(spark.range(2), "batch-0")

    inject_concurrent_job(monkeypatch, claims, "finish", append_batch)
    append_batch()
    assert ids(spark, tmp_path) == [0, 1]


def test_compaction_preserves_concurrently_appended_rows(spark, tmp_path, monkeypatch):
    def append_row(row_id):
        Table(spark, str(tmp_path), key=["id"]).append(
            spark.range(row_id, row_id + 1, numPartitions=1)
        )

    for row_id in range(MAX_LIVE_VERSIONS):
        append_row(row_id)
    inject_concurrent_job(monkeypatch, claims, "finish", lambda: append_row(-1))
    append_row(-2)
    assert ids(spark, tmp_path) == list(range(-2, MAX_LIVE_VERSIONS))


def test_append_succeeds_after_interrupted_commit_or_deleted_version(spark, tmp_path):
    Table(spark, str(tmp_path)).append(spark.range(1))
    next(tmp_path.glob(f"version=*/{files.SUCCESS_MARKER}")).unlink()
    Table(spark, str(tmp_path)).append(spark.range(1, 2))
    assert ids(spark, tmp_path) == [0, 1]
    shutil.rmtree(max(tmp_path.glob("version=*")))
    Table(spark, str(tmp_path)).append(spark.range(2, 3), after=1)
    assert ids(spark, tmp_path) == [0, 2]


@pytest.mark.parametrize("moment", [(claims, "finish"), (merge, "upsert_versioned")])
def test_concurrent_sinks_do_not_lose_field_updates(
    spark, tmp_path, monkeypatch, send, moment
):
    inject_concurrent_job(monkeypatch, *moment, lambda: send(1, price="9"))
    send(2, title="new")
    assert read_titles_and_prices(spark, tmp_path) == [("new", "9")]
    assert sorted(
        row["batch"] for row in published(spark, tmp_path, "batch_merge_counts")
    ) == ["batch-1", "batch-2"]


def test_batch_upsert_fails_instead_of_overwriting_concurrent_sink_write(
    spark, tmp_path, monkeypatch, stored, send
):
    inject_concurrent_job(monkeypatch, merge, "upsert", lambda: send(1, price="9"))
    with pytest.raises(claims.ConcurrentWrite, match="book_catalogue"):
        catalogue_upsert(spark, stored, tmp_path)
    assert read_titles_and_prices(spark, tmp_path) == [("old", "9")]
    catalogue_upsert(spark, stored, tmp_path)
    assert read_titles_and_prices(spark, tmp_path) == [("new", "9")]
