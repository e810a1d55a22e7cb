"""Test that a stream over a published table reads only committed versions, and each row exactly once."""

import os
import shutil
import threading
import time
from pathlib import Path

import pytest

from crawlshelf.plans.queue import shared_queue_load
from crawlshelf.schemas import SCHEMAS
from crawlshelf.sources.folders import Output
from crawlshelf.streaming import frontier, pages
from crawlshelf.streaming.delivery import stream_queue_delivery
from crawlshelf.streaming.runner import TriggerConfig, StreamJob
from tests.support.tables import (
    SITE,
    assert_same_rows,
    at,
    attempt,
    failing_write,
    frame,
    page,
    published,
    stated_result,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

SECONDS_PER_DAY = 86_400


def request(request_id, seconds=0, priority=0):
    row = {
        "request_id": request_id,
        "url": SITE,
        "kind": "list",
        "priority": priority,
        "bypass_dedup": True,
    }
    return row | {"queued_at": at(seconds)}


def publish(spark, output_dir, name, rows):
    """Publish a new table version and return the path of the _SUCCESS marker that commits it."""
    Output(spark, output_dir).publish(name, frame(spark, rows, SCHEMAS[name]))
    return max(Path(output_dir, name).glob("version=*/_SUCCESS"))


@pytest.mark.parametrize(
    ("job", "table", "row", "count"),
    [
        (
            frontier.stream_request_dedup,
            "queued_requests",
            request,
            "sum(passed_bypass)",
        ),
        (
            pages.stream_page_intake,
            "crawl_pages",
            lambda capture_id: page(capture_id, SITE, "index", ""),
            "count(*)",
        ),
    ],
)
def test_reads_only_new_rows_from_committed_versions(
    spark, tmp_path, job, table, row, count
):
    def run_and_count():
        return (
            job(spark, f"{published_dir},{input_dir}", tmp_path / "out")
            .selectExpr(count)
            .first()[0]
        )

    published_dir = tmp_path / "shelf"
    input_dir = write_tables(tmp_path / "data")
    first_marker = publish(spark, published_dir, table, map(row, [1, 2, 3]))
    assert run_and_count() == 3
    publish(spark, published_dir, table, map(row, [2, 3]))
    shutil.rmtree(first_marker.parent)
    (
        latest_marker := publish(spark, published_dir, table, map(row, [1, 3, 4]))
    ).unlink()
    assert run_and_count() == 3
    latest_marker.touch()
    assert run_and_count() == 4


def consume_new_request_ids(spark, input_dir, output_dir):
    """Run the stream once from its checkpoint and return the sorted request IDs it reads."""
    job = StreamJob("any", spark, input_dir, output_dir, None, TriggerConfig())
    rows = []
    job.for_each_batch(
        lambda: job.stream("queued_requests"),
        lambda batch_df, _: rows.extend(batch_df.collect()),
    )
    return sorted(row.request_id for row in rows)


def test_deduplicates_reappended_rows(spark, tmp_path):
    def append(*ids):
        Output(spark, tmp_path).table("queued_requests").append(
            frame(spark, map(request, ids), schema)
        )

    schema = SCHEMAS["queued_requests"]
    append(1, 2)
    append(2, 3)
    assert consume_new_request_ids(spark, tmp_path, tmp_path / "out") == [1, 2, 3]
    append(1, 3, 4)
    append(5)
    with failing_write("overlapping", after_writing=True):
        consume_new_request_ids(spark, tmp_path, tmp_path / "out")
    assert consume_new_request_ids(spark, tmp_path, tmp_path / "out") == [4, 5]
    copied_rows = published(
        spark, tmp_path / "out/checkpoints/any/followed/queued_requests", "new_rows"
    )
    assert sorted(row["request_id"] for row in copied_rows) == [3, 4]


def test_reads_backfilled_file_regardless_of_age(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", queued_requests=[request(1)])
    assert consume_new_request_ids(spark, input_dir, tmp_path / "out") == [1]
    write_tables(tmp_path / "in", queued_requests=[request(2)])
    os.utime(
        f"{input_dir}/queued_requests.parquet/part-1.parquet",
        (SECONDS_PER_DAY, SECONDS_PER_DAY),
    )
    assert consume_new_request_ids(spark, input_dir, tmp_path / "out") == [2]


def test_running_stream_reads_newly_committed_versions(spark, tmp_path):
    job = StreamJob(
        "any",
        spark,
        tmp_path,
        tmp_path / "out",
        None,
        TriggerConfig(interval_seconds=1),
    )
    batches = []

    def process_batch(batch_df, label):
        batches.append(sorted(row.request_id for row in batch_df.collect()))
        if len(batches) == 2:
            job.finish()

    publish(spark, tmp_path, "queued_requests", [request(1)])
    thread = threading.Thread(
        target=job.for_each_batch,
        args=(lambda: job.stream("queued_requests"), process_batch),
    )
    thread.start()
    while thread.is_alive() and not batches:
        time.sleep(0.1)
    publish(spark, tmp_path, "queued_requests", [request(1), request(2)])
    thread.join(120)
    job.finish()
    assert batches == [[1], [2]]


def test_table_with_uncommitted_first_version_is_not_read_as_plain_files(
    spark, tmp_path
):
    publish(spark, tmp_path, "crawl_pages", [page(1, SITE, "index", "")]).unlink()
    with pytest.raises(FileNotFoundError, match="is finished yet"):
        pages.stream_page_intake(spark, f"crawl_pages={tmp_path}/crawl_pages")


def test_delivers_requests_exactly_once_across_restarts_and_days(spark, tmp_path):
    def run_delivery():
        return stream_queue_delivery(spark, input_dir, tmp_path / "out")

    attempts = [
        attempt(1, SITE, 5, request_id=1),
        attempt(2, SITE, SECONDS_PER_DAY, request_id=2),
    ]
    requests = [request(1), request(2, 9, priority=1), request(3, SECONDS_PER_DAY)]
    input_dir = write_tables(
        tmp_path / "in", queued_requests=requests, fetch_log=attempts
    )
    with failing_write("new_rows"):
        run_delivery()
    write_tables(
        tmp_path / "in",
        queued_requests=[
            request(5, 2 * SECONDS_PER_DAY),
            request(4, 2 * SECONDS_PER_DAY),
        ],
    )
    with failing_write("deliveries", after_writing=True):
        run_delivery()
    publish(spark, tmp_path / "out", "queued_requests", [request(1), request(2, 9, 1)])
    deliveries_df = run_delivery()
    assert_same_rows(deliveries_df, stated_result("stream_queue_delivery", input_dir))
    queue_positions = sorted(
        deliveries_df.select("request_id", "place", "queue_length").collect()
    )
    assert queue_positions == [(1, 2, 2), (2, 1, 2), (3, 1, 2), (4, 1, 3), (5, 2, 3)]
    assert len(Output(spark, tmp_path / "out").table("queued_requests").versions) == 4


def test_delivers_published_shared_queue_in_priority_order(
    spark, awkward_dir, tmp_path
):
    shared_queue_load(spark, awkward_dir, tmp_path)
    deliveries = (
        stream_queue_delivery(spark, tmp_path, tmp_path).orderBy("place").collect()
    )
    queue = published(spark, tmp_path, "queued_requests")
    queue.sort(key=lambda row: (-row["priority"], row["queued_at"], row["request_id"]))
    assert [row.request_id for row in deliveries] == [
        row["request_id"] for row in queue
    ]
    assert {row.queue_length for row in deliveries} == {len(queue)}
