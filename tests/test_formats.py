import json

import pytest

from crawlshelf.plans import catalogue, pages, upserts
from crawlshelf.schemas import SCHEMAS
from crawlshelf.sources.folders import Source
from crawlshelf.streaming.catalogue import stream_catalogue_upsert
from tests.support.tables import SITE, assert_same_rows, page, read_table


def write_json_lines(path, *documents):
    path.write_text(
        "".join(
            f"{json.dumps(document, ensure_ascii=False)}\n\n" for document in documents
        ),
        "utf-8",
    )


@pytest.mark.parametrize("name", SCHEMAS)
def test_every_table_round_trips_through_json_lines(spark, awkward_dir, tmp_path, name):
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    Source(spark, awkward_dir).read(name).write.options(**json_options).json(
        str(tmp_path / f"{name}.jsonl")
    )
    assert_same_rows(Source(spark, tmp_path).read(name), read_table(awkward_dir, name))


@pytest.mark.parametrize("job", [upserts.catalogue_upsert, stream_catalogue_upsert])
def test_upsert_sets_only_fields_present_in_document(spark, tmp_path, job):
    existing_book = {
        "_id": {"internal": 1},
        "book_id": "1",
        "title": "雾灯",
        "rating_score": "9.1",
        "price": "3",
    }
    metadata = {"event_id": 1, "node": "w1", "received_at": "2025-03-09T02:30:00"}
    write_json_lines(tmp_path / "book_catalogue.jsonl", existing_book)
    write_json_lines(
        tmp_path / "book_records.jsonl",
        metadata | {"book_id": "1", "rating_score": None, "price": "4"},
    )
    result_df = job(spark, tmp_path).select(
        "title", "rating_score", "price", "crawl_time"
    )
    assert [tuple(book) for book in result_df.collect()] == [
        ("雾灯", None, "4", "2025-03-09 02:30:00")
    ]


def test_latest_pages_supports_json_lines(spark, tmp_path):
    rows = (
        page(capture_id, SITE, "index", "") | {"fetched_at": "2025-03-09T02:30:00"}
        for capture_id in (1, 2)
    )
    write_json_lines(tmp_path / "crawl_pages.jsonl", *rows)
    assert [
        row.capture_id for row in pages.latest_pages(spark, tmp_path).collect()
    ] == [2]


def test_malformed_json_line_raises(spark, tmp_path):
    # The second line is deliberately truncated.
    (tmp_path / "book_catalogue.jsonl").write_text(
        '{"book_id": "1", "title": "a"}\n{"book_id": "2", "tit'
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        catalogue.title_search(spark, tmp_path, "a").collect()
