"""Tests that models outperform a baseline on held-out data and are free of data leakage."""

from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from crawlshelf.models import failures, ratings
from crawlshelf.plans import pages, predictions
from crawlshelf.schemas import SCHEMAS
from crawlshelf.sources.folders import Output, Source
from tests.support.tables import (
    SITE,
    assert_same_rows,
    attempt,
    frame,
    page,
    published,
    read_table,
    rows_of,
    write_tables,
)


def is_held_out(book):
    return book["book_id"].endswith(("0", "5"))


def test_failures_are_ranked_above_successes(spark, samples, tmp_path):
    result = rows_of(
        predictions.fetch_failure_model(spark, samples / "sf0.1", tmp_path)
    )
    test_labels = {
        row["event_id"]: row["status"] != 200
        for row in read_table(samples / "sf0.1", "fetch_log")
        if row["ts"].day >= 11
    }
    assert sorted((row["event_id"], row["failed"]) for row in result) == sorted(
        test_labels.items()
    )
    ranks = [
        rank
        for rank, row in enumerate(
            sorted(result, key=lambda row: row["failure_chance"])
        )
        if row["failed"]
    ]
    auc = (fmean(ranks) - (len(ranks) - 1) / 2) / (len(result) - len(ranks))
    assert auc > 0.78
    assert published(spark, tmp_path, "failure_model_quality")[0][
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)

    model = PipelineModel.load(str(next(tmp_path.glob("failure_model/*"))))
    examples = failures.build_examples(
        Source(spark, samples / "sf0.1").read("fetch_log")
    )
    assert_same_rows(failures.predict(model, examples.where("day(ts) >= 11")), result)


def test_failure_features_use_only_earlier_attempts(spark):
    def get_features_at_5s(statuses):
        log = [
            attempt(n, SITE, seconds, status)
            for n, (seconds, status) in enumerate(zip((0, 5, 5, 9), statuses))
        ]
        examples = failures.build_examples(frame(spark, log, SCHEMAS["fetch_log"]))
        return (
            examples.where("event_id in (1, 2)")
            .select(failures.FEATURES)
            .distinct()
            .collect()
        )

    assert get_features_at_5s([403, 200, 200, 200]) == get_features_at_5s(
        [403, 403, None, 429]
    )
    assert get_features_at_5s([403, 200, 200, 200]) != get_features_at_5s(
        [200, 200, 200, 200]
    )


@pytest.mark.parametrize("train_before", ["2025-03-10", "2000-01-01"])
def test_failure_probabilities_are_valid_even_without_training_data(
    spark, awkward_dir, train_before
):
    result = rows_of(
        predictions.fetch_failure_model(spark, awkward_dir, train_before=train_before)
    )
    assert result and all(0 <= row["failure_chance"] <= 1 for row in result)


def test_rating_model_beats_mean_baseline_and_saved_model_reproduces_predictions(
    spark, samples, tmp_path
):
    result = rows_of(predictions.rating_model(spark, samples / "sf0.1", tmp_path))
    (metrics,) = published(spark, tmp_path, "rating_model_quality")
    rmse = (
        fmean(
            (row["predicted"] - row["score"]) ** 2
            for row in result
            if row["split"] == "test"
        )
        ** 0.5
    )
    assert rmse == pytest.approx(metrics["test_rmse"])
    assert rmse < 0.8 * metrics["training_mean_rmse"]

    model = Output(spark, tmp_path).table("rating_model").read()
    examples = ratings.examples(Source(spark, samples / "sf0.1").read("book_catalogue"))
    train_features = {
        feature
        for row in rows_of(examples.where("split = 'train'"))
        for feature in row["traits"]
    }
    assert sorted(row["trait"] for row in rows_of(model)) == sorted(
        {"*", *train_features}
    )
    assert_same_rows(ratings.predict(model, examples.where("split != 'train'")), result)


def test_tag_suggestions_exceed_minimum_hit_rate(spark, samples, tmp_path):
    suggested = {}
    for row in rows_of(predictions.tag_suggestions(spark, samples / "sf0.1", tmp_path)):
        suggested.setdefault(row["book_id"], {})[row["tag"]] = row["place"]
    tags = {
        book["book_id"]: set(filter(None, book["js_tags"] or []))
        for book in read_table(samples / "sf0.1", "book_catalogue")
    }
    assert suggested.keys() == {
        book_id
        for book_id in tags
        if is_held_out({"book_id": book_id}) or not tags[book_id]
    }
    assert all(sorted(ranks.values()) == [1, 2, 3] for ranks in suggested.values())
    hit_rate = fmean(
        bool(tags[book_id] & ranks.keys())
        for book_id, ranks in suggested.items()
        if tags[book_id]
    )
    assert hit_rate > 0.45
    assert published(spark, tmp_path, "tag_model_quality")[0][
        "hit_share"
    ] == pytest.approx(hit_rate)


@pytest.mark.parametrize(
    ("job", "answer"),
    [
        (predictions.rating_model, {"rating_score": "1.0"}),
        (predictions.tag_suggestions, {"js_tags": ["leak"]}),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, answer
):
    relabelled = [
        book | answer if is_held_out(book) else book
        for book in read_table(awkward_dir, "book_catalogue")
    ]
    expected = rows_of(job(spark, awkward_dir).drop("split", "score"))
    assert expected and all(None not in row.values() for row in expected)
    assert_same_rows(
        job(spark, write_tables(tmp_path, book_catalogue=relabelled)).drop(
            "split", "score"
        ),
        expected,
    )


def test_layout_clustering_tolerates_small_variations_and_detects_new_markup(
    spark, tmp_path
):
    def make_divs(*classes):
        return "".join(
            f'<div class="{name}">text</div>' for name in ("nav", "footer", *classes)
        )

    base = '<div id="info"></div>' + make_divs("cover", "rating", "intro", "row-17")
    bodies = {
        "known": [
            base,
            base + make_divs("offers"),
            base.replace("17", "4") + "<!-- <div id=decoy> -->",
        ],
        "unrecognised": ['<dl id="facts"></dl>' + make_divs("hero", "stars")] * 2,
        "blocked": [make_divs("notice") + "验证码"],
    }
    rows = [
        page(n, SITE, "detail", text)
        for n, text in enumerate(text for group in bodies.values() for text in group)
    ]
    layouts = rows_of(
        pages.page_layout_clusters(
            spark, write_tables(tmp_path / "in", crawl_pages=rows), tmp_path
        )
    )
    assert sorted((row["finding"], row["page_count"]) for row in layouts) == [
        ("blocked", 1),
        ("known", 3),
        ("unrecognised", 2),
    ]
    assert len(published(spark, tmp_path, "page_layouts")) == len(rows)


def test_layout_clusters_count_pages_with_no_extracted_values(spark, tmp_path):
    cells = [
        '<a href="x">',
        '<a href="y">',
        "no link",
        '<a href="z">',
        '<a href="javascript:x">',
    ]
    rows = [
        page(n, SITE, "index", f'<div class="article"><table><td>{cell}')
        for n, cell in enumerate(cells)
    ]
    (layout,) = rows_of(
        pages.page_layout_clusters(spark, write_tables(tmp_path, crawl_pages=rows))
    )
    assert (layout["ok_pages"], layout["missed_pages"], layout["finding"]) == (
        5,
        2,
        "patchy",
    )
