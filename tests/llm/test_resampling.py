import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlshelf.llm import hashed_grams
from crawlshelf.llm.hashed_grams import GramCacheConfig, continued, fit_hasher
from crawlshelf.llm.jobs import importance_resampling
from crawlshelf.llm.resampling import draw, fit_importance, load_importance
from tests.llm.corpus import (
    with_unhashable_columns,
    with_conflicting_columns,
    frame,
    prose,
    stored,
)

OUTPUT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def plain_buckets(text):
    words = reference_words(text)
    ngrams = (
        words[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(words) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_resampling(docs, targets):
    features = [plain_buckets(text) for _, text in docs]
    corpus_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in plain_buckets(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[n] + 1)
                * corpus_total
                / ((corpus_counts[n] + 1) * target_total)
            )
        )
        for n in range(10_000)
    ]
    rows, eligible = [], []
    for (doc_id, text), buckets in zip(docs, features):
        weight = sum(log_ratios[n] for n in buckets)
        id_hash = int(hashlib.sha256(b"42:%d" % doc_id).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append([doc_id, len(buckets), weight, score, None])
        eligible += rows[-1:] * (len(reference_words(text)) >= 20)
    for rank, row in enumerate(
        sorted(eligible, key=lambda row: (-row[3], row[0]))[: 5 * len(eligible) // 100],
        1,
    ):
        row[-1] = rank
    return Counter(map(tuple, rows))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.binary(max_size=60) | st.binary(min_size=47, max_size=50),
            st.integers(0, 2**32 - 1),
        )
    )
)
def test_vectorized_crc32_matches_zlib(spans):
    data = np.frombuffer(b"".join(span for span, _ in spans), np.uint8)
    lengths = np.array([len(span) for span, _ in spans], np.int64)
    checksums = continued(
        np.array([state for _, state in spans], np.uint32),
        data,
        np.cumsum(lengths) - lengths,
        lengths,
    )
    assert checksums.tolist() == [zlib.crc32(*span) for span in spans]


@pytest.mark.parametrize(
    "head",
    [
        GramCacheConfig(),
        GramCacheConfig(words=5, pairs=30),
        GramCacheConfig(documents=0),
    ],
)
def test_edge_case_rows_match_reference_across_cache_configs(spark, as_if_large, head):
    texts = [
        None,
        "",
        "?!",
        "one",
        "One_TWO",
        "É é 书😀\0x9 @A[z`{",
        "x" * 100_000 + " y " + "x" * 48,
        prose(0, 400_000),
    ]
    docs = list(
        enumerate(texts + [prose(seed % 50, 19 + seed % 3) for seed in range(150)], -3)
    )
    docs += docs[20:23]
    targets = [prose(1, 21), prose(2, 40), None]
    docs_df = with_unhashable_columns(
        with_conflicting_columns(
            frame(spark, docs), "weight weighed first count score rank"
        )
    )
    model = fit_importance(docs_df, frame(spark, enumerate(targets)), head=head)
    assert Counter(
        draw(model.weigh(docs_df)).select(*OUTPUT_COLUMNS).collect()
    ) == reference_resampling(docs, targets)


def test_only_uncached_ngrams_are_hashed_from_bytes(spark, monkeypatch):
    def crc32_spy(states, data, starts, lengths):
        hashed_spans.append(
            [
                bytes(data[start : start + length])
                for start, length in zip(starts, lengths)
            ]
        )
        return continued(states, data, starts, lengths)

    hasher = fit_hasher(
        frame(spark, [(1, "of the 1 of the 2")]), order=3, buckets=10_000
    )
    hashed_spans = []
    monkeypatch.setattr(hashed_grams, "continued", crc32_spy)
    buckets = [
        bucket
        for bucket_ids, _ in hasher.features(pa.array(["Of the rare of"]))
        for bucket in bucket_ids
    ]
    assert buckets == plain_buckets("of the rare of")
    assert hashed_spans == [[b"rare"], [b" rare", b" of"], [b" rare", b" of"]]


def test_sampling_breaks_ties_by_smallest_id_and_skips_null_ids(spark, as_if_large):
    schema = "doc_id long, n_words long, weight long"
    noise_rows = draw(frame(spark, [(n, 20, 0) for n in range(59)], schema)).collect()
    tied_df = frame(
        spark,
        [(None, 20, 10**9), *((row.doc_id, 20, -row.score) for row in noise_rows)],
        schema,
    )
    actual = draw(
        with_unhashable_columns(
            with_conflicting_columns(tied_df, "row merit place rank")
        )
    ).collect()
    assert {row.doc_id: row.rank for row in actual if row.rank} == {0: 1, 1: 2}
    assert Counter((row.score, row.place) for row in actual) == {
        (0, "clutter"): 59,
        (None, "clutter"): 1,
    }


def test_saved_model_updated_with_new_documents_and_target_matches_full_refit(
    spark, tmp_path
):
    docs = list(enumerate([None, *(prose(seed % 30, 25) for seed in range(60))]))
    targets = [prose(3, 25), prose(4, 9)]
    initial_df = frame(spark, docs[:40])
    incremental_df = frame(spark, docs[40:])
    fit_importance(initial_df, frame(spark, [(0, prose(1, 25))])).save(spark, tmp_path)
    model = (
        load_importance(tmp_path, incremental_df)
        .with_documents(incremental_df)
        .aimed_at(frame(spark, enumerate(targets)))
    )
    assert Counter(
        draw(model.weigh(frame(spark, docs))).select(*OUTPUT_COLUMNS).collect()
    ) == reference_resampling(docs, targets)


def test_sample_has_lower_kl_divergence_than_corpus_or_other_documents(spark):
    def reference_kl_divergence(texts):
        corpus_counts, target_counts = (
            Counter([*range(10_000), *sum(map(plain_buckets, dataset), [])])
            for dataset in (texts, targets)
        )
        corpus_total = corpus_counts.total()
        target_total = target_counts.total()
        probabilities = (
            (target_counts[n] / target_total, corpus_counts[n] / corpus_total)
            for n in range(10_000)
        )
        return pytest.approx(sum(p * math.log(p / q) for p, q in probabilities))

    texts = [prose(seed % 20, 200) for seed in range(100)]
    targets = [prose(7, 200)] * 5
    docs = frame(spark, enumerate(texts))
    model = fit_importance(docs, frame(spark, enumerate(targets)))
    sample_divergence = model.divergence(
        docs.join(draw(model.weigh(docs)).where("rank > 0"), "doc_id")
    )
    assert sample_divergence == reference_kl_divergence(
        targets
    ) and model.divergence() == reference_kl_divergence(texts)
    assert model.divergence(docs.limit(0)) == reference_kl_divergence([])
    assert sample_divergence < min(
        model.divergence(), model.divergence(docs.where("doc_id < 5"))
    )


def test_handles_empty_inputs(spark):
    docs, empty_df = [(1, "a b a")], frame(spark, [])
    assert draw(fit_importance(empty_df, frame(spark, docs)).weigh(empty_df)).isEmpty()
    actual = draw(
        fit_importance(frame(spark, docs), empty_df).weigh(frame(spark, docs))
    )
    assert Counter(actual.select(*OUTPUT_COLUMNS).collect()) == reference_resampling(
        docs, []
    )


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    docs = [(doc["doc_id"], doc["text"]) for doc in stored(sample_dir, "documents")]
    expected = reference_resampling(
        docs, [item["text"] for item in stored(sample_dir, "benchmark")]
    )
    assert Counter(importance_resampling(spark, sample_dir).collect()) == expected
