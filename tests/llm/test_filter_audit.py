import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlshelf.llm.filter_audit import (
    audit_filters,
    find_cheapest_orders,
    compute_document_signals,
    evaluate_filters,
)
from crawlshelf.llm.jobs import filter_interactions
from crawlshelf.llm.statements import FILTER_INTERACTIONS_SQL
from crawlshelf.llm.transducer import Transducer, WordSpans
from crawlshelf.llm.words import WORD
from tests.llm.corpus import (
    with_unhashable_columns,
    with_conflicting_columns,
    frame,
    prose,
    run_duckdb_query,
)

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"
TEXT_FRAGMENTS = [
    "a",
    "A",
    "abcdefgh",
    "é",
    "书",
    "😀",
    "\0",
    " ",
    "\n",
    "\v",
    "\x1c",
    "\xa0",
    "#",
    "|",
]


def plain_counts(text):
    text = text or ""
    words = re.findall(WORD, text)
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(text),
        len(re.findall("[#$%&*|]", text)),
    )


def count_with_transducer(texts):
    return [
        tuple(counts.values())
        for counts in Transducer().count(pa.array(texts, pa.string())).to_pylist()
    ]


def reference_audit(docs, labels):
    """Compute the expected audit by brute force, applying the filters sequentially in every order."""

    def get_failed_filters(doc_id, text):
        words, distinct, capitals, code_points, symbols = plain_counts(text)
        is_duplicate = any(
            None not in (doc_id, other_id)
            and other_id < doc_id
            and (other_text or "") == (text or "")
            for other_id, other_text, _ in docs
        )
        conditions = (
            words < 100,
            100 * distinct < 80 * words,
            100 * capitals > 10 * code_points,
            symbols,
            is_duplicate,
        )
        return {name for name, fails in zip("ABCDE", conditions) if fails}

    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} - {None} for index in (1, 2)
    )
    rows, shapley = [], Counter()
    for part in {lang or "" for _, _, lang in docs}:
        part_docs = [
            (doc_id, get_failed_filters(doc_id, text))
            for doc_id, text, lang in docs
            if (lang or "") == part
        ]
        for order in permutations("ABCDE"):
            remaining = part_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(name in failed for _, failed in part_docs) - len(
                    removed
                )
                unique = sum(failed == {name} for _, failed in part_docs)
                removed_per_label = [
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (good_ids, toxic_ids)
                ]
                rows.append(
                    (
                        part,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *removed_per_label,
                        name,
                    )
                )
                shapley[part, name] += len(removed)
    return sorted((*row[:-1], shapley[row[0], row[-1]], row[-1]) for row in rows)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_transducer_counts_match_reference(texts):
    assert count_with_transducer(texts) == list(map(plain_counts, texts))


def test_words_are_compared_by_bytes_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        WordSpans, "hashes", lambda spans: np.zeros(len(spans.starts), np.uint64)
    )
    prefix = "x" * 23
    texts = [
        f"{prefix}a {prefix}b {prefix}a {prefix} a a\0 a\0\0 {prefix}a{prefix} {prefix}b{prefix}",
        "a a",
        prose(1, 300),
    ]
    assert count_with_transducer(texts) == list(map(plain_counts, texts))


def test_audit_matches_reference_on_edge_cases_and_threshold_boundaries(
    spark, as_if_large
):
    def make_text(word_count, distinct_count):
        return " ".join(f"w{n % distinct_count}" for n in range(word_count))

    texts = [
        None,
        "",
        " ",
        make_text(99, 99),
        make_text(100, 80),
        make_text(100, 79),
        "A" + "é" * 9,
        "A" + "é" * 8,
        "a|b",
    ]
    texts += [
        make_text(100, 100),
        make_text(100, 100),
        make_text(400_000, 390_000),
        "x" * 3_000_000,
    ]
    docs = [
        (doc_id, text, ["en", None, "", "de"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    docs += [docs[4], docs[10], (None, texts[4], "en"), (-1, "a|b", "fr")]
    labels = [
        (0, 1, 0),
        (3, 1, 1),
        (3, 0, 1),
        (5, None, None),
        (10, 1, 0),
        (None, 1, 1),
        (99, 1, 1),
    ]
    docs_df = with_unhashable_columns(
        with_conflicting_columns(
            frame(spark, docs, DOCS), "part digest counts words is_copy failed toxic"
        )
    )
    actual = audit_filters(
        compute_document_signals(docs_df),
        with_conflicting_columns(frame(spark, labels, LABELS), "part good"),
    )
    assert sorted(actual.collect()) == reference_audit(docs, labels)


def test_audit_supports_custom_filters_and_grouping_column(spark):
    docs = frame(
        spark,
        [(1, "a!", "x"), (2, "a b!", "x"), (3, "a b", "x")],
        "doc_id long, text string, source string",
    )
    signals = compute_document_signals(docs, part="source", symbols="!")
    labels = frame(spark, [], LABELS)
    actual = audit_filters(
        signals, labels, {"S": F.col("words") < 2, "X": "symbols > 0"}
    )
    assert sorted(
        actual.select("filter_order", "step", "removed", "shapley").collect()
    ) == [
        ("SX", 1, 1, 1),
        ("SX", 2, 1, 3),
        ("XS", 1, 2, 3),
        ("XS", 2, 0, 1),
    ]
    with pytest.raises(ValueError, match="one character"):
        audit_filters(signals, labels, {"short": "words < 2"})


def test_verdicts_list_failed_filters_and_cheapest_order_matches_brute_force(spark):
    texts = [None, "a", "a#", "a b#", "a b#", "A B", "a b", "a c#"]
    docs = [(doc_id, text, "en") for doc_id, text in enumerate(texts)] + [
        (None, "a b", None)
    ]
    filters = {
        "S": "words < 2",
        "X": "symbols > 0",
        "E": "is_copy",
        "C": "nullif(capitals, 0) > 0",
    }
    signals = compute_document_signals(frame(spark, docs, DOCS))
    costs = {"S": 1, "X": 1.25, "E": 20}
    verdicts = evaluate_filters(
        with_conflicting_columns(signals, "failed removed_by"), filters
    ).collect()
    expected = dict(enumerate(["S", "S", "SX", "X", "XE", "C", "", "X"])) | {None: ""}
    assert {row.doc_id: ("".join(row.failed), row.removed_by) for row in verdicts} == {
        doc_id: (failed, failed[:1] or None) for doc_id, failed in expected.items()
    }

    def compute_cost(order):
        remaining, total = [row.failed for row in verdicts if row.part == "en"], 0
        for name in order:
            total += costs.get(name, 0) * len(remaining)
            remaining = [failed for failed in remaining if name not in failed]
        return total

    orders = sorted(
        (compute_cost(order), "".join(order)) for order in permutations(filters)
    )
    actual = find_cheapest_orders(
        audit_filters(signals, frame(spark, [], LABELS), filters), costs
    )
    assert sorted(actual.collect()) == [
        ("", "CESX", 22.25, 22.25),
        ("en", orders[0][1], orders[0][0], orders[-1][0]),
    ]


def test_empty_input_returns_no_rows(spark):
    signals = compute_document_signals(frame(spark, [], DOCS))
    audit = audit_filters(signals, frame(spark, [(1, 1, 1)], LABELS))
    assert (
        audit.isEmpty()
        and find_cheapest_orders(audit, {}).isEmpty()
        and evaluate_filters(signals).isEmpty()
    )


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_query(
        FILTER_INTERACTIONS_SQL, sample_dir, "documents", "labels"
    )
    assert sorted(filter_interactions(spark, sample_dir).collect()) == sorted(expected)
