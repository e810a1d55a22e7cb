from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from crawlshelf.llm.jobs import source_mix, plan_standard_mix
from crawlshelf.llm.mixing import add_sampling_columns, plan_mix
from tests.llm.corpus import (
    with_unhashable_columns,
    with_conflicting_columns,
    frame,
    prose,
    stored,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in sizes.keys() - capped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in sizes.keys() - capped
            if scale * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return {source: scale * weights[source] for source in sources} | capped
        capped |= newly_capped


def assert_near_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_job_meets_source_targets(spark, sample_dir):
    rows = source_mix(spark, sample_dir).collect()
    sizes = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in stored(sample_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert_near_targets(rows)


def test_handles_edge_case_rows(spark):
    sources = [None, "", "Z", "a", "￿", "😀"]
    rows = [
        (doc_id, prose(doc_id, 1 + doc_id % 40), sources[doc_id % 6])
        for doc_id in range(120)
    ]
    rows += [
        (200, None, "a"),
        (201, " \n", "empty"),
        (None, "no\xa0id\x0bhere", "Z"),
        (202, prose(0, 50_000), "long"),
    ]
    rows += [(203, "same row", "")] * 2
    docs = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "size target copies key doc rank cutoff"
    )
    allocations = (
        plan_standard_mix(docs)[1]
        .allot(add_sampling_columns(docs))
        .withColumn("taken", F.expr("size * copies"))
        .collect()
    )
    assert len(allocations) == len(rows) and {
        (row.key, row.doc, row.cutoff) for row in allocations
    } == {("clutter",) * 3}
    assert {row.doc_id: row.size for row in allocations}.items() >= {
        (200, 0),
        (201, 0),
        (None, 2),
        (202, 50_000),
    }
    assert_near_targets(allocations)


def test_skewed_source_samples_top_pareto_ranked_documents(spark, as_if_large):
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 7), "hot" if doc_id < 900 else "unwanted")
        for doc_id in range(1000)
    ]
    docs = add_sampling_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), preference=F.col("doc_id") % 2
    )
    mix = plan_mix(
        docs,
        frame(
            spark, [("hot", 1.0), ("absent", 9.0), ("unwanted", None)], WEIGHTS_SCHEMA
        ),
        total_ratio=1.3,
    )
    copy_counts = Counter(row.doc_id for row in mix.take(docs.repartition(3)).collect())

    all_rows = docs.collect()
    hot_rows = [row for row in all_rows if row.source == "hot"]
    hot_size = sum(row.size for row in hot_rows)
    remainder = 1.3 * sum(row.size for row in all_rows) - hot_size
    fraction = remainder / hot_size
    mean_preference = sum(row.size * row.preference for row in hot_rows) / hot_size

    def pareto_rank(row):
        inclusion_prob = fraction + fraction * (1 - fraction) * (
            row.preference - mean_preference
        )
        return row.draw / (1 - row.draw) / (inclusion_prob / (1 - inclusion_prob))

    hot_rows.sort(key=pareto_rank)
    size_errors = [
        abs(running_total - remainder)
        for running_total in accumulate((row.size for row in hot_rows), initial=0)
    ]
    sample = hot_rows[: size_errors.index(min(size_errors))]
    assert copy_counts == Counter(row.doc_id for row in hot_rows + sample)
    assert sum(row.preference for row in sample) > 0.58 * len(sample)


def test_skewed_source_preserves_map_and_variant_columns(spark, as_if_large):
    docs = add_sampling_columns(
        with_unhashable_columns(
            frame(
                spark,
                [(doc_id, "a b", "web") for doc_id in range(200)],
                DOCUMENTS_SCHEMA,
            )
        )
    )
    sampled = (
        plan_mix(docs, frame(spark, [("web", 1.0)], WEIGHTS_SCHEMA), 1.5)
        .take(docs)
        .collect()
    )
    assert [(row["meta.data"], row.raw.toJson()) for row in sampled] == [
        ({"a": 1}, "[1]")
    ] * 300


def test_handles_empty_input(spark):
    sizes, mix = plan_standard_mix(frame(spark, [], DOCUMENTS_SCHEMA))
    assert mix.take(sizes).collect() == []
