import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlshelf.llm.jobs import suffix_array_dedup
from crawlshelf.llm.repeats import deduplicate_substrings
from crawlshelf.llm.suffixes import build_suffix_array
from tests.llm.corpus import with_conflicting_columns, frame, prose, stored
from tests.support.plans import watched


def brute_force_repeats(rows, width):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = [True] * width
            seen.add(data[start : start + width])
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (doc_id, len(data), tuple((run[0], len(run)) for run in runs), kept_bytes)
        )
    return results


def assert_matches_brute_force(docs, rows, width, **options):
    actual = deduplicate_substrings(docs, width, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert Counter(actual) == Counter(brute_force_repeats(rows, width))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=80).map(bytes), st.integers(1, 25)
)
def test_suffixes_are_sorted_and_bucketed_by_prefix(text, depth):
    suffixes, bucket_pointers = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == list(range(len(text))) and prefixes == sorted(prefixes)
    bucket_windows = {
        (bucket_pointers[start], text[start : start + depth])
        for start in range(len(text) - depth + 1)
    }
    assert (
        len(bucket_windows)
        == len(dict(bucket_windows))
        == len({window for _, window in bucket_windows})
    )


def test_sorts_block_too_large_for_packed_keys():
    data = np.random.default_rng(0).integers(0, 256, 1 << 23, dtype=np.uint8)
    data[-50:] = data[:50]
    bucket_pointers = build_suffix_array(data, 50)[1]
    assert (
        bucket_pointers[0] == bucket_pointers[-50]
        and np.count_nonzero(np.bincount(bucket_pointers) > 1) == 1
    )


def test_handles_edge_case_rows(spark):
    passage = prose(1, 60)
    rows = [
        (5, passage),
        (2, f"é{passage[:100]}é"),
        (7, f"x{passage[150:249]}x"),
        (8, None),
        (9, ""),
        (10, "a" * 100),
        (11, "b" * 101),
        (12, "\0語" * 90),
        (13, passage[:50]),
        (14, passage[50:100]),
        (None, prose(2, 40)),
        (20, prose(2, 40)),
        (21, prose(3, 40)),
        (21, prose(3, 40)),
        (-1, passage[-120:]),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(
            frame(spark, rows), "bytes row start kept spans digest"
        ),
        rows,
        100,
    )


@pytest.mark.parametrize("width, block_bytes", [(2, 64), (9, 64), (24, 512)])
def test_matches_brute_force_with_small_blocks_and_skewed_anchors(
    spark, as_if_large, width, block_bytes
):
    rng = random.Random(width)
    parts = [
        "a",
        "b",
        "ab",
        "é",
        " the same old phrase ",
        *(prose(seed, 6) for seed in range(8)),
    ]
    rows = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(30))))
        for doc_id in range(90)
    ]
    assert_matches_brute_force(frame(spark, rows), rows, width, block_bytes=block_bytes)


def test_shuffle_scales_linearly_when_hot_phrase_occurrences_exceed_block_size(spark):
    def measure_shuffle_ratio(count):
        rows = [
            (seed, f"{prose(seed, 25)}{prose(0, 40)[:95]}{prose(-seed - 10**6, 25)}")
            for seed in range(1, count)
        ]
        with watched(spark) as metrics:
            assert_matches_brute_force(
                frame(spark, rows), rows, 100, block_bytes=1 << 16
            )
        return metrics.bytes_shuffled / sum(len(text) for _, text in rows)

    assert measure_shuffle_ratio(4000) < 1.5 * measure_shuffle_ratio(1000)


def test_removes_distant_duplicates_in_multi_block_document(spark):
    passage = prose(4, 50)
    rows = [(1, passage + prose(5, 120_000) + passage + "ha" * 200_000), (2, passage)]
    assert_matches_brute_force(frame(spark, rows), rows, 100)


def test_handles_empty_input(spark):
    assert deduplicate_substrings(frame(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeats(rows, 100)
    ]
    assert (
        sorted(map(tuple, suffix_array_dedup(spark, sample_dir).collect())) == expected
    )
