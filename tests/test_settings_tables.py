"""Tests for jobs driven by user configuration: extraction rules, search terms, allow-lists and stages."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from crawlshelf.functions.patterns import InvalidPattern
from crawlshelf.jobs import get_all_jobs
from crawlshelf.operators import rules, search
from crawlshelf.operators.domains import AllowList
from crawlshelf.operators.pages import filter_full_detail_pages
from crawlshelf.operators.records import Stage
from crawlshelf.plans import catalogue, extraction, records
from crawlshelf.schemas import SCHEMAS
from crawlshelf.sources.folders import Source
from tests.support.plans import watched
from tests.support.tables import (
    LARGE_INPUT_CONFIG,
    assert_same_rows,
    frame,
    published,
    record,
    settings,
    stated_result,
    write_tables,
)


def test_invalid_rules_are_reported(spark, awkward_dir, tmp_path):
    extraction.rule_extraction(spark, awkward_dir, tmp_path)
    errors = {
        row["rule_id"]: row["problem"]
        for row in published(spark, tmp_path, "unusable_rules")
    }
    assert errors.keys() == {1, 2}
    assert "missing )" in errors[1] and "no group" in errors[2]


def test_rules_batched_across_scans_are_applied_in_order(spark, awkward_dir):
    source = Source(spark, awkward_dir)
    book_rules = source.read("extract_rules").where("rule_set = 'book'")
    pages = filter_full_detail_pages(source.read("crawl_pages"))
    extracted, invalid_rules = rules.extract_fields(pages, book_rules, rules_per_scan=2)
    expected = stated_result("rule_extraction", awkward_dir)
    assert_same_rows(
        extracted.select("capture_id", "field_name", "field_value", "tier"), expected
    )
    assert invalid_rules.count() == 2


def make_tiered_rules(spark, *patterns):
    rows = [
        {"rule_id": n, "field_name": "f", "tier": n, "regex": pattern}
        for n, pattern in enumerate(patterns, 1)
    ]
    return frame(spark, rows, SCHEMAS["extract_rules"])


@pytest.mark.parametrize(
    "repeated", [r"(?:.|\n)*", r"(?:\s|\S)+?", r"(?:[^<]|<(?!/body))*", r"(?:ab|\n)*"]
)
def test_repeated_group_matches_long_page(spark, repeated):
    body = "ab\n" * 60_000 + "ab"
    pages = frame(spark, [{"html": f"<body class=x>{body}</body>"}], "html string")
    assert (
        rules.extract_fields(
            pages, make_tiered_rules(spark, f"<body[^>]*>({repeated})</body>")
        )
        .rows.first()
        .field_value
        == body
    )


def test_match_timeout_fails_job_and_reports_rule_and_page(spark):
    slow_pattern = "^((?:a|aa)+)$"
    texts = ["aa", "a" * 99 + "b"]
    pages = frame(
        spark,
        [{"page_id": n, "html": text} for n, text in enumerate(texts)],
        "page_id int, html string",
    )
    extracted = rules.extract_fields(
        pages, make_tiered_rules(spark, "(b)", slow_pattern), match_seconds=0.2
    ).rows
    assert sorted(extracted.collect()) == [(0, "f", "aa", 2), (1, "f", "b", 1)]
    with pytest.raises(
        Exception, match='rule 1 takes more than 0.2 seconds on page {"page_id":1}'
    ):
        rules.extract_fields(
            pages, make_tiered_rules(spark, slow_pattern, "(b)"), match_seconds=0.2
        ).rows.collect()


def test_finds_match_after_long_paragraph(spark):
    pages = frame(
        spark, [{"html": f"<p>{'word ' * 200_000}</p><p>320 pages</p>"}], "html string"
    )
    assert rules.extract_fields(
        pages, make_tiered_rules(spark, "([^<>]+) pages</p>")
    ).rows.first() == ("f", "320", 1)


def test_jvm_and_python_rules_for_one_field_apply_same_cleaning(spark):
    texts = ["[ <i>abab</i> ]", "( x )", "[]", None]
    pages = frame(
        spark,
        [{"page_id": n, "html": text} for n, text in enumerate(texts)],
        "page_id int, html string",
    )
    mixed_rules = make_tiered_rules(spark, r"\[((?:ab|[^\]])*)\]", r"\((.*)\)").fillna(
        {"strip_tags": True, "default_value": "none"}
    )
    extracted = sorted(rules.extract_fields(pages, mixed_rules).rows.collect())
    assert [row[2:] for row in extracted] == [
        ("abab", 1),
        ("x", 2),
        ("none", 0),
        ("none", 0),
    ]


def test_extract_links_returns_empty_then_non_empty_match_at_same_offset(spark):
    pages = frame(spark, [{"html": "ab"}], "url string, html string")
    links = rules.extract_links(pages, make_tiered_rules(spark, "(a*?)")).rows.orderBy(
        "pos"
    )
    assert [row.href for row in links.collect()] == ["", "a", "", ""]


@pytest.mark.parametrize(
    "job",
    [
        "rule_extraction",
        "rule_coverage",
        "layout_drift",
        "rule_link_edges",
        "title_search",
    ],
)
def test_common_patterns_run_without_python_udfs(spark, sample_dir, job):
    with watched(spark) as execution:
        assert get_all_jobs()[job](spark, sample_dir).collect()
    assert not any("Python" in plan for plan in execution.plans)
    assert (
        execution.scans_of(sample_dir, "title" if job == "title_search" else "html")
        == 1
    )


def test_saved_searches_use_perl_regex_syntax(spark):
    expected = {
        "^[[:digit:]]+$": "42",
        "a{b}": "A{b}",
        "(?#c)xyz": "xyz",
        "(?P<a>w)(?P=a)?": "WW",
        "q{e}": "q{e}",
    }
    titles = frame(
        spark,
        [{"title": title} for title in [*expected.values(), "dig", "q"]],
        SCHEMAS["book_catalogue"],
    )
    terms = [
        {"term_id": n, "keyword": keyword, "is_literal": False}
        for n, keyword in enumerate(expected)
    ]
    matches, skipped = search.run_saved_searches(
        titles, frame(spark, terms, SCHEMAS["search_terms"])
    )
    assert [row.title for row in matches.orderBy("term_id").collect()] == list(
        expected.values()
    )
    assert skipped.isEmpty()


def test_skipped_search_terms_are_reported(spark, awkward_dir, tmp_path):
    catalogue.title_search_batch(spark, awkward_dir, tmp_path)
    assert {row["keyword"] for row in published(spark, tmp_path, "skipped_terms")} == {
        "(3",
        "",
        None,
    }


def searched(spark, data_dir, titles, keywords, literal=False):
    """Run the batch title search and return the matches as sorted (term index, title index) pairs."""
    books = [{"book_id": str(n), "title": title} for n, title in enumerate(titles)]
    terms = [
        {"term_id": n, "keyword": keyword, "is_literal": literal}
        for n, keyword in enumerate(keywords)
    ]
    matches = catalogue.title_search_batch(
        spark,
        write_tables(data_dir, book_catalogue=books, search_terms=terms),
        data_dir,
    )
    return sorted((row.term_id, int(row.book_id)) for row in matches.collect())


@pytest.mark.parametrize("session", [{}, LARGE_INPUT_CONFIG])
def test_large_term_batch_scans_once_and_matches_naive_search(spark, tmp_path, session):
    rng = random.Random(1)
    titles = [
        "".join(rng.choices("abcdeABCéÉ雾灯.+( \\", k=rng.randrange(40)))
        for _ in range(300)
    ]
    title_offsets = (
        (title, rng.randrange(len(title)))
        for title in rng.choices([t for t in titles if t], k=10_000)
    )
    keywords = [
        title[start : start + rng.randrange(2, 14)].swapcase()
        for title, start in title_offsets
    ]
    with settings(spark, session), watched(spark) as execution:
        matches = searched(spark, tmp_path, titles, keywords, literal=True)
    pairs = product(
        enumerate(map(str.lower, keywords)), enumerate(map(str.lower, titles))
    )
    assert matches == [
        (term_id, book_id)
        for (term_id, keyword), (book_id, title) in pairs
        if keyword in title
    ]
    assert execution.scans_of("book_catalogue.parquet", "title") == 1


def test_batch_search_handles_mixed_pattern_types(spark, tmp_path):
    titles = [
        "Fog Lamp",
        "ΟΔΟΣ",
        "İz",
        "abab",
        "1984",
        "",
        None,
        "Straße",
        "\u212aelvin",
    ]
    expected = {
        "fog|lamp": [0],
        "(?V1)(?V0)x": [],
        "οδος$": [1],
        "iz": [2],
        r"^(ab)\g{-1}$": [3],
        r"^\d+$": [4],
        "^$": [5],
        "STRAẞE": [7],
        "strasse": [],
        "(?:kel|ab)+(?:vin)?$": [3, 8],
        "(?:kel|kelv|ab)+(?:vin)?$": [3, 8],
    }
    matches = searched(spark, tmp_path, titles, expected)
    assert matches == [
        (term_id, book_id)
        for term_id, book_ids in enumerate(expected.values())
        for book_id in book_ids
    ]
    assert [row["term_id"] for row in published(spark, tmp_path, "skipped_terms")] == [
        1
    ]


@pytest.mark.parametrize(
    ("keyword", "literal", "found"),
    [
        ("", False, []),
        ("a$", False, ["A"]),
        ("[$]", False, ["a$ \\E"]),
        ("A$ \\e", True, ["a$ \\E"]),
        (r"\Q$\E", False, ["a$ \\E"]),
        (r"^(?:a\n?)+$", False, ["A", "a\n"]),
        (r"^(?:a|a\n)+$", False, ["A", "a\n"]),
    ],
)
def test_title_search_modes(spark, keyword, literal, found):
    titles = frame(
        spark,
        [{"title": title} for title in ("A", "a\n", "a$ \\E", None)],
        "title string",
    )
    assert [
        row.title for row in search.search_by_title(titles, keyword, literal).collect()
    ] == found


def test_invalid_keyword_raises_before_search_runs(spark, awkward_dir):
    with pytest.raises(InvalidPattern, match="invalid regular expression '\\(3'"):
        catalogue.title_search(spark, awkward_dir, "(3")


def test_allow_list_above_inline_limit_returns_same_matches(
    spark, awkward_dir, as_if_large
):
    source = Source(spark, awkward_dir)
    matched = AllowList(source.read("allowed_domains"), max_inline=1).match(
        source.read("queued_requests")
    )
    assert_same_rows(
        matched.select("request_id", "host", "onsite", "matched_domain"),
        stated_result("offsite_split", awkward_dir),
    )


def test_empty_allow_list_rejects_all_requests(spark, awkward_dir):
    allow_list = AllowList(frame(spark, [{"domain_name": ""}], "domain_name string"))
    assert allow_list.onsite(
        Source(spark, awkward_dir).read("queued_requests")
    ).isEmpty()


def test_stages_run_in_numeric_order_and_skip_dropped_records(spark, tmp_path):
    stages = [
        Stage(30, updates=lambda: {"book_id": F.lit("kept")}),
        Stage(20, drops=lambda: F.col("book_id") == "A"),
        Stage(10, updates=lambda: {"book_id": F.upper("book_id")}),
    ]
    input_dir = write_tables(tmp_path, book_records=[record(1, "a"), record(2, None)])
    result = (
        records.record_stages(spark, input_dir, stages)
        .orderBy("event_id")
        .select("book_id", "dropped_at")
    )
    assert [tuple(row) for row in result.collect()] == [("A", 20), ("kept", None)]
