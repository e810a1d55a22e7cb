"""Streaming results match batch results regardless of micro-batch boundaries, input order, failures and replays."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from crawlshelf.jobs import get_all_jobs
from crawlshelf.plans import upserts
from crawlshelf.streaming import catalogue, frontier, monitors, pages, serving
from crawlshelf.streaming.runner import TriggerConfig
from tests.support import naive
from tests.support.awkward import make_edge_case_tables
from tests.support.expected import EXPECTED_RESULT_BUILDERS
from tests.support.tables import (
    SITE,
    assert_same_rows,
    at,
    attempt,
    failing_write,
    page,
    published,
    record,
    rows_of,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

# Maps each job to its streaming input tables and its main output table.
STREAMS = {
    "stream_catalogue_upsert": (["book_records"], "book_catalogue"),
    "stream_harvest": (["crawl_pages"], "book_catalogue"),
    "stream_frontier": (["crawl_pages"], "url_frontier"),
    "stream_frontier_serving": (["crawl_pages", "fetch_log"], "url_queue"),
    "stream_request_dedup": (["queued_requests"], "passed_requests"),
    "stream_attempt_ledger": (["fetch_log"], "url_ledger"),
    "stream_host_availability": (["fetch_log"], "host_hours"),
    "stream_worker_activity": (["fetch_log"], "worker_runs"),
    "stream_overdue_requests": (["queued_requests", "fetch_log"], "watched_requests"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_failures_and_replays(
    spark, awkward_dir, tmp_path, name
):
    stream_tables, output_table = STREAMS[name]
    tables = make_edge_case_tables()
    stream_rows = {
        table: random.Random(1).sample(tables[table], len(tables.pop(table)))
        for table in stream_tables
    }
    input_dir = write_tables(tmp_path / "in", **tables)

    def run_batch(batch_index):
        write_tables(
            tmp_path / "in",
            **{table: rows[batch_index::4] for table, rows in stream_rows.items()},
        )
        return get_all_jobs()[name](
            spark, input_dir, tmp_path / "out", pace=TriggerConfig(files_per_batch=1)
        )

    run_batch(0)
    with failing_write(output_table):
        run_batch(1)
    with failing_write(output_table, after_writing=True):
        run_batch(2)
    assert_same_rows(run_batch(3), EXPECTED_RESULT_BUILDERS[name](awkward_dir))


def test_pages_are_written_once_and_partitioned_by_verdict(spark, tmp_path):
    for batch in (
        [page(1, SITE, "index", "")],
        [],
        [page(2, SITE, "index", "", status=403)],
    ):
        result_df = pages.stream_page_intake(
            spark, write_tables(tmp_path / "in", crawl_pages=batch), tmp_path
        )
    assert sorted((row.capture_id, row.verdict) for row in result_df.collect()) == [
        (1, "ok"),
        (2, "forbidden"),
    ]
    assert {path.name for path in tmp_path.glob("classified_pages/shelf=*")} == {
        "shelf=ok",
        "shelf=set_aside",
    }


def test_late_record_updates_only_fields_without_newer_values(spark, tmp_path):
    batches = [
        [record(1, "1", crawl_time="2", title="new"), record(9, None)],
        [record(2, "1", crawl_time="1", title="old", price="5"), record(9, None)],
        [record(3, "1", crawl_time="0", price="4")],
    ]
    for batch in batches:
        input_dir = write_tables(tmp_path / "in", book_records=batch)
        result_df = catalogue.stream_catalogue_upsert(
            spark, input_dir, tmp_path, tmp_path / "elsewhere"
        )
    assert [(row.title, row.price, row.crawl_time) for row in result_df.collect()] == [
        ("new", "5", "2")
    ]
    counts = sorted(
        published(spark, tmp_path, "batch_merge_counts"), key=lambda row: row["batch"]
    )
    assert [(row["inserted"], row["modified"], row["unchanged"]) for row in counts] == [
        (1, 0, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]
    assert [
        row["event_id"] for row in published(spark, tmp_path, "keyless_records")
    ] == [9]


@pytest.mark.parametrize(
    ("stream", "batch_job"),
    [
        (catalogue.stream_catalogue_upsert, upserts.clock_key_repair),
        (catalogue.stream_harvest, upserts.catalogue_upsert),
    ],
)
def test_late_record_does_not_overwrite_newer_value_after_batch_job(
    spark, tmp_path, stream, batch_job
):
    def write_input(row_id, title):
        if stream is catalogue.stream_harvest:
            tables = {
                "crawl_pages": [
                    page(row_id, f"{SITE}/subject/1/", "detail", f"<h1><span>{title}")
                ]
            }
        else:
            tables = {"book_records": [record(row_id, "1", title=title)]}
        return write_tables(tmp_path / "in", **tables)

    stream(spark, input_dir := write_input(5, "new"), tmp_path)
    batch_job(spark, input_dir, tmp_path)
    assert [
        row.title for row in stream(spark, write_input(1, "old"), tmp_path).collect()
    ] == ["new"]


def test_queue_head_is_refilled_as_urls_are_fetched(spark, tmp_path, monkeypatch):
    def run_batch(linked="", fetched=""):
        links = "".join(f'<a href="/{name}"></a>' for name in linked)
        attempts = [attempt(ord(name), f"{SITE}/{name}", 0) for name in fetched]
        new_pages = [page(len(linked), SITE, "list", f'<div class="info"><h2>{links}')]
        input_dir = write_tables(
            tmp_path / "in", crawl_pages=new_pages, fetch_log=attempts
        )
        frontier.stream_frontier_serving(spark, input_dir, tmp_path, budget=1)
        return [
            row["canonical_url"].removeprefix(SITE)
            for row in published(spark, tmp_path, "next_urls")
        ]

    monkeypatch.setattr(serving, "RESERVE_BUDGETS", 2)
    # Use enough domains that they are joined to the stream instead of combined into a single regex.
    domains = ["a.example", "books.a.example", *(f"{n}.test" for n in range(200))]
    write_tables(
        tmp_path / "in", allowed_domains=[{"domain_name": name} for name in domains]
    )
    assert run_batch(linked="abcde") == ["/a"]
    assert run_batch(linked="z", fetched="ac") == ["/b"]
    assert run_batch(fetched="b") == ["/d"]


def test_each_batch_publishes_next_urls_per_host(spark, tmp_path):
    def make_list_page(capture_id, *hrefs):
        links = "".join(f'<a href="{href}"></a>' for href in hrefs)
        return page(
            capture_id,
            f"{SITE}/tag/x",
            "list",
            f'<div class="info"><h2>{links}</h2></div><span class="next"><a href="/next">',
        )

    def run_batch(new_page):
        frontier.stream_frontier(
            spark,
            write_tables(tmp_path / "in", crawl_pages=[new_page]),
            tmp_path,
            budget=2,
        )
        rows = sorted(
            published(spark, tmp_path, "next_urls"),
            key=lambda row: (row["host"], row["slot"]),
        )
        return [row["canonical_url"].removeprefix(SITE) for row in rows]

    write_tables(tmp_path / "in", allowed_domains=[{"domain_name": "a.example"}])
    assert run_batch(make_list_page(1, "/z", "//m.a.example/")) == [
        "/z",
        "/next",
        "https://m.a.example/",
    ]
    assert run_batch(make_list_page(2, "/b", "/z")) == [
        "/z",
        "/b",
        "https://m.a.example/",
    ]


def test_rejects_output_written_with_different_checkpoint(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", fetch_log=[attempt(1, SITE, 0, 403)])
    monitors.stream_attempt_ledger(spark, input_dir, tmp_path, tmp_path / "first")
    with pytest.raises(StreamingQueryException, match="belongs to another checkpoint"):
        monitors.stream_attempt_ledger(spark, input_dir, tmp_path, tmp_path / "second")
    assert [row["refused"] for row in published(spark, tmp_path, "url_ledger")] == [1]


def test_late_attempt_merges_two_worker_sessions(spark, tmp_path):
    def run_batch(*seconds):
        input_dir = write_tables(
            tmp_path / "in",
            fetch_log=[attempt(int(second), SITE, second) for second in seconds],
        )
        sessions = rows_of(monitors.stream_worker_activity(spark, input_dir, tmp_path))
        return sorted(
            (row["started_at"], row["attempts"], row["resumed_at"]) for row in sessions
        )

    assert run_batch(0, 600, 900.5) == [
        (at(0), 1, at(600)),
        (at(600), 1, at(900.5)),
        (at(900.5), 1, None),
    ]
    assert run_batch(300) == [(at(0), 3, at(900.5)), (at(900.5), 1, None)]


def test_bounded_deduplication_expires_state_past_watermark(spark, tmp_path):
    def run_batch(*request_specs):
        requests = [
            {
                "request_id": request_id,
                "url": f"{SITE}/{path}",
                "queued_at": at(hours * 3600),
                "bypass_dedup": path == "bypass",
            }
            for request_id, path, hours in request_specs
        ]
        result_df = frontier.stream_request_dedup_bounded(
            spark, write_tables(tmp_path / "in", queued_requests=requests), tmp_path
        )
        assert all(
            row.fingerprint == naive.fingerprint(row.url) for row in result_df.collect()
        )
        return sorted(row.request_id for row in result_df.collect())

    assert run_batch((1, "a", 0), (2, "bypass", 0), (3, "bypass", 0)) == [1, 2, 3]
    assert run_batch((4, "a#again", 71), (5, "b", 150)) == [1, 2, 3, 5]
    assert run_batch(
        (6, "a", 151),
        (7, "b", 151),
        (8, "too-late", 1),
        (9, "bypass", 1),
        (10, "c", 79),
    ) == [1, 2, 3, 5, 6, 9, 10]
