"""Test that consumers can reconstruct the upsert result from either the change feed or the document export."""

import json
from pathlib import Path

import pytest

from crawlshelf.operators import documents
from crawlshelf.plans.downstream import catalogue_change_feed, document_store_export
from crawlshelf.plans.upserts import catalogue_upsert
from crawlshelf.schemas import BOOK_FIELDS
from tests.support.tables import (
    assert_same_rows,
    at,
    failing_write,
    published,
    read_table,
    record,
    stated_result,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


def with_received_day(day, row):
    return row | {"received_at": at(day * 86_400)}


def test_change_feed_handles_failures_replays_and_late_arriving_files(spark, tmp_path):
    def read_feed():
        rows = published(spark, tmp_path, "catalogue_changes")
        assert all(BOOK_FIELDS.keys() <= row.keys() for row in rows)
        return sorted(
            (row["batch_day"].day, row["book_id"], row["outcome"], row["title"])
            for row in rows
        )

    day1 = [
        record(1, "1", crawl_time="5", title="new"),
        record(2, None),
        record(3, "2", crawl_time="5", title="b"),
    ]
    day2 = [
        with_received_day(1, record(4, "1", crawl_time="4", title="late")),
        with_received_day(1, record(5, "2", crawl_time="6")),
    ]
    existing_books = [{"book_id": "1", "title": "old"}, {"book_id": "9"}]
    input_dir = write_tables(
        tmp_path / "in", book_catalogue=existing_books, book_records=day1 + day2 + day1
    )
    with failing_write("book_catalogue", after_writing=True):
        catalogue_change_feed(spark, input_dir, tmp_path)
    for _ in range(2):
        result_df = catalogue_change_feed(spark, input_dir, tmp_path)
        assert_same_rows(result_df, stated_result("catalogue_change_feed", input_dir))
        assert read_feed() == [
            (9, "1", "modified", "new"),
            (9, "2", "inserted", "b"),
            (10, "2", "modified", "b"),
        ]
    merge_counts = sorted(
        published(spark, tmp_path, "batch_merge_counts"), key=lambda row: row["batch"]
    )
    assert [(row["rows_written"], row["unchanged"]) for row in merge_counts] == [
        (2, 0),
        (2, 1),
    ]
    assert merge_counts[1]["rows_read"] == 4
    assert [
        row["event_id"] for row in published(spark, tmp_path, "keyless_records")
    ] == [2]

    write_tables(
        tmp_path / "in", book_records=[with_received_day(1, record(6, "3", title="c"))]
    )
    catalogue_change_feed(spark, input_dir, tmp_path)
    assert read_feed()[3:] == [(10, "3", "inserted", "c")]


def test_applying_exported_updates_matches_upsert(spark, sample_dir, tmp_path):
    books = {row["book_id"]: row for row in read_table(sample_dir, "book_catalogue")}
    for row in document_store_export(spark, sample_dir).collect():
        fields = json.loads(row.document)
        books[row.book_id] = books.get(row.book_id, dict.fromkeys(BOOK_FIELDS)) | fields
        field_names = sorted(fields.keys() - {"book_id"})
        assert row.value_fields == ",".join(
            name for name in field_names if fields[name] is not None
        )
        assert row.null_fields == ",".join(
            name for name in field_names if fields[name] is None
        )
    catalogue_upsert(spark, sample_dir, tmp_path)
    assert_same_rows(published(spark, tmp_path, "book_catalogue"), books.values())


def test_export_distinguishes_missing_from_null_and_survives_failed_run(
    spark, tmp_path, monkeypatch
):
    fields = {
        "title": '{"a\n\r }',
        "price": None,
        "isbn": "",
        "js_tags": ["}", None, "}"],
        "rating_people": 3,
    }
    records = [
        record(1, "{1}", crawl_time="1", price="9"),
        record(2, "{1}", crawl_time="2", **fields),
        record(3, ""),
    ]
    input_dir = write_tables(tmp_path / "in", book_records=records)
    (row,) = document_store_export(spark, input_dir, tmp_path).collect()
    assert json.loads(row.document) == {"book_id": "{1}", "crawl_time": "2"} | fields
    assert (row.value_fields, row.null_fields) == (
        "crawl_time,isbn,js_tags,rating_people,title",
        "price",
    )
    assert [
        row["event_id"] for row in published(spark, tmp_path, "keyless_records")
    ] == [3]

    monkeypatch.setattr(
        documents,
        "update_documents",
        lambda df: df.selectExpr("string(raise_error('broken'))"),
    )
    with pytest.raises(Exception, match="broken"):
        document_store_export(spark, input_dir, tmp_path)
    (success_marker,) = Path(tmp_path, "book_updates").glob("version=*/_SUCCESS")
    assert (
        b"".join(
            file.read_bytes() for file in success_marker.parent.glob("*.txt")
        ).decode()
        == row.document + "\n"
    )
