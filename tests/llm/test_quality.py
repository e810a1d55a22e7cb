import math
import zlib

import numpy as np
import pytest

from crawlshelf.llm.jobs import quality_scores
from crawlshelf.llm.quality import (
    CHARACTER_CLASSES,
    GRAM_BUCKETS,
    LOGIT_BIN_WIDTH,
    fit_bradley_terry,
    add_features,
    train_ranker,
)
from crawlshelf.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns, frame, prose, stored, words

LABELS_SCHEMA = "doc_id long, quality int"


def junk(seed, count):
    """Generate synthetic, deliberately corrupted text to use as a low-quality example."""
    return [
        "$$$ ".join(words(seed, count)),
        "!! ".join(words(seed, count)).upper(),
        "buy " * count,
    ][seed % 3]


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [
        (doc_id, (junk if doc_id % 4 == 0 else prose)(doc_id, 40 + doc_id))
        for doc_id in range(200)
    ]
    return materialize(
        add_features(
            with_conflicting_columns(frame(spark, rows), "quality features step")
        )
    )


@pytest.fixture(scope="module")
def labels(spark):
    clean_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)]
    return frame(
        spark,
        [
            *clean_labels,
            *clean_labels[:5],
            (1, 0),
            (2, None),
            (None, 1),
            (999, 0),
            (3, 7),
        ],
        LABELS_SCHEMA,
    )


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    wins = rng.random(len(differences)) < 1 / (1 + np.exp(-differences @ true_weights))
    assert fit_bradley_terry(
        np.where(wins[:, None], differences, -differences)
    ) == pytest.approx(true_weights, abs=0.05)


def reference_features(text):
    data = (text or "").encode()
    tokens = data.lower().split()
    four_grams = list(zip(tokens, tokens[1:], tokens[2:], tokens[3:]))
    counts = [
        sum(len(word) <= 3 for word in tokens),
        sum(len(word) > 20 for word in tokens),
    ]
    return [
        *(
            (sum(chr(byte) in char_class for byte in data) / max(len(data), 1)) ** 0.5
            for char_class in CHARACTER_CLASSES.values()
        ),
        *(
            count / max(len(tokens), 1)
            for count in [*counts, sum(a == b for a, b in zip(tokens, tokens[1:]))]
        ),
        (1 - len(set(tokens)) / len(tokens)) ** 4 if tokens else 0,
        1 - len(set(four_grams)) / len(four_grams) if four_grams else 0,
        *(max(1 - len(tokens) / min_words, 0) for min_words in (10, 30, 100)),
    ]


def test_features_match_reference(spark):
    texts = [
        None,
        "",
        "One",
        "a A\na|{é} " + "x" * 21,
        *(junk(seed, 20) for seed in range(3)),
        prose(1, 200),
    ]
    for row in add_features(frame(spark, enumerate(texts))).collect():
        assert row.features[:-GRAM_BUCKETS] == pytest.approx(
            reference_features(row.text), abs=1e-6
        )
        assert sum(row.features[-GRAM_BUCKETS:]) == pytest.approx(
            float(bool(row.text)), abs=1e-6
        )


def test_fitted_weights_minimize_pairwise_loss():
    def loss(weights):
        return (
            np.mean([math.log(1 + math.exp(-pair @ weights)) for pair in differences])
            + 0.05 * weights @ weights
        )

    differences = np.random.default_rng(1).normal(0.3, size=(200, 4))
    fitted_weights = fit_bradley_terry(differences, ridge=0.1)
    assert all(
        loss(fitted_weights) < loss(fitted_weights + delta)
        for delta in np.vstack([np.eye(4), -np.eye(4)]) / 1000
    )


def test_threshold_maximizes_training_accuracy(spark, lessons):
    noisy_labels = {
        doc_id: int((doc_id % 4 > 0) != (doc_id % 7 == 0)) for doc_id in range(200)
    }
    predictions = (
        train_ranker(lessons, frame(spark, noisy_labels.items(), LABELS_SCHEMA))
        .judge(lessons)
        .collect()
    )
    scaled_logits = {
        row.doc_id: math.log(row.score / (1 - row.score)) / LOGIT_BIN_WIDTH
        for row in predictions
    }
    # A threshold cannot separate documents whose logits are within one bin width of each other.
    thresholds = [
        threshold
        for threshold in scaled_logits.values()
        if not any(
            threshold - 1 < logit < threshold for logit in scaled_logits.values()
        )
    ]
    max_correct = max(
        sum(
            (scaled_logits[doc_id] >= threshold) == label
            for doc_id, label in noisy_labels.items()
        )
        for threshold in thresholds
    )
    assert (
        sum(row.predicted == noisy_labels[row.doc_id] for row in predictions)
        >= max_correct
    )


def test_ranker_separates_structurally_similar_texts_by_vocabulary(spark):
    def make_text(doc_id):
        topic_words = ["casino", "jackpot"] if doc_id % 2 else ["garden", "harvest"]
        return " ".join(
            topic_words[i % 2] if i % 3 == 0 else word
            for i, word in enumerate(words(doc_id, 90))
        )

    docs = materialize(
        add_features(
            frame(spark, [(doc_id, make_text(doc_id)) for doc_id in range(120)])
        )
    )
    ranker = train_ranker(
        docs,
        frame(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA),
    )
    assert all(
        row.predicted == 1 - row.doc_id % 2 for row in ranker.judge(docs).collect()
    )


def test_handles_edge_case_rows(spark, lessons, labels):
    ranker = train_ranker(lessons, labels, max_examples=15)
    assert ranker.rejected_share == 0.25
    texts = [
        None,
        "",
        prose(7, 90),
        prose(7, 90),
        prose(8, 60_000),
        prose(9, 500) + " " + junk(9, 400_000),
    ]
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]), "score predicted features"
    )
    predictions = (
        ranker.judge(add_features(docs)).select("score", "predicted").collect()
    )
    assert predictions[0] == predictions[1] and predictions[2] == predictions[3]
    assert [row.predicted for row in predictions[2:]] == [1, 1, 1, 0]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )


def test_explicit_rejection_quantile_is_computed_over_all_documents(lessons, labels):
    ranker = train_ranker(lessons, labels, rejected_share=0.6)
    assert ranker.rejected_share == pytest.approx(0.6, abs=0.05)
    assert ranker.judge(lessons).where("predicted = 0").count() == round(
        200 * ranker.rejected_share
    )


def test_keeps_all_documents_without_preference_pairs(spark, lessons):
    predictions = train_ranker(lessons, frame(spark, [(1, 1)], LABELS_SCHEMA)).judge(
        lessons
    )
    assert predictions.select("score", "predicted").distinct().collect() == [(0.5, 1)]


def test_handles_empty_input(spark, labels):
    docs = add_features(frame(spark, []))
    assert train_ranker(docs, labels).judge(docs).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert predictions.keys() == {
        doc["doc_id"] for doc in stored(sample_dir, "documents")
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out_labels = [
        label
        for label in stored(sample_dir, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].predicted == label["quality"]
                for label in held_out_labels
            ]
        )
        > 0.93
    )
