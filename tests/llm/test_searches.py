from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from crawlshelf.llm import vectors
from crawlshelf.llm.jobs import approximate_neighbours, exact_neighbours
from crawlshelf.llm.metric_tree import build_metric_forest, build_tree, search_tree
from crawlshelf.llm.multi_index import Codebooks, build_multi_index
from crawlshelf.llm.statements import TOP_QUANTIZED_INNER_PRODUCTS_SQL
from tests.llm.corpus import with_conflicting_columns, frame, run_duckdb_query, stored
from tests.support.plans import watched

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
INVALID_VECTORS = [
    (900, None),
    (910, [1.0, None, 0.0, 0.0, 0.0]),
    (920, [float("nan")] * 5),
    (930, [float("-inf")] * 5),
    (940, []),
    (None, [9.0] * 5),
]
ZERO_VECTOR = (960, [0.0] * 5)
WRONG_DIMENSION_VECTORS = [(950 + i, [float(i), *[0.5] * 40_000]) for i in range(3)]


def brute_force_search(rows, query_stride, k):
    scores_by_query = defaultdict(dict)
    for query_id, query in (row for row in rows if row[0] % query_stride == 0):
        for vec_id, vector in (
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        ):
            score = np.cumsum(np.multiply(query, vector))[-1].item()
            scores_by_query[query_id][vec_id] = max(
                score, scores_by_query[query_id].get(vec_id, score)
            )
    return sorted(
        (query_id, rank, vec_id, score)
        for query_id, scores in scores_by_query.items()
        for rank, (vec_id, score) in enumerate(
            sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k], 1
        )
    )


def make_edge_case_vectors():
    """Generate vectors with widely varying norms, a third of them identical, plus duplicate rows and IDs."""
    rng = np.random.default_rng(0)
    embeddings = (rng.normal(size=(300, 5)) * rng.lognormal(size=(300, 1))).astype(
        np.float32
    )
    embeddings[::3] = embeddings[0]
    rows = list(enumerate(embeddings.tolist(), -20))
    return [*rows, *rows[:25], (40, rows[7][1]), *WRONG_DIMENSION_VECTORS]


def run_search(spark, build, rows, k, **options):
    df = with_conflicting_columns(
        frame(spark, rows, EMBEDDINGS_SCHEMA),
        "vector shard cell score rank query_id lot",
    )
    return sorted(
        map(
            tuple, build(df).search(df.where("vec_id % 10 = 0"), k, **options).collect()
        )
    )


def test_cells_are_traversed_by_descending_inner_product():
    rng = np.random.default_rng(1)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    inner_products = np.add.outer(
        codebooks.front @ query[:2], codebooks.back @ query[2:]
    ).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(-inner_products).tolist()


def test_multi_index_is_exact_with_full_budget(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 150)
    rows = make_edge_case_vectors()
    actual = run_search(
        spark,
        lambda df: build_multi_index(df, 500, 200),
        [*rows, *INVALID_VECTORS, ZERO_VECTOR],
        7,
        budget=999,
    )
    assert actual == brute_force_search(rows, 10, 7)


def test_small_budget_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    embeddings = (
        rng.normal(size=(12, 16))[np.arange(1200) // 100]
        + rng.normal(size=(1200, 16)) / 5
    )
    rows = list(
        enumerate(
            (embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True))
            .astype(np.float32)
            .tolist()
        )
    )
    retrieved_pairs = {
        (hit[0], hit[2])
        for hit in run_search(spark, build_multi_index, rows, 5, budget=150)
    }
    assert (
        np.mean(
            [
                (hit[0], hit[2]) in retrieved_pairs
                for hit in brute_force_search(rows, 10, 5)
            ]
        )
        > 0.9
    )


def test_approximate_job_has_high_recall_and_exact_scores(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in stored(sample_dir, "embeddings")
    ]
    actual = sorted(map(tuple, approximate_neighbours(spark, sample_dir).collect()))
    ground_truth = brute_force_search(rows, 20, len(rows))
    ranks = {
        (query_id, vec_id, score): rank
        for query_id, rank, vec_id, score in ground_truth
    }
    assert [hit[:2] for hit in actual] == [
        hit[:2] for hit in ground_truth if hit[1] <= 20
    ]
    assert (
        np.mean(
            [
                ranks[query_id, vec_id, score] <= 20
                for query_id, _, vec_id, score in actual
            ]
        )
        >= 0.95
    )


def test_metric_forest_is_exact_on_edge_case_vectors(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_COMPONENTS", 150)
    rows = [
        *make_edge_case_vectors(),
        ZERO_VECTOR,
        (971, [1e7, 0.0, 0.0, 0.0, 0.0]),
        (972, [0.0, 2.0**38, 1 / 256, 0.0, 0.0]),
    ]
    rows_with_invalid = [*rows, *INVALID_VECTORS]
    actual = run_search(
        spark,
        lambda df: build_metric_forest(df, page_entries=4, shard_components=500),
        rows_with_invalid,
        5,
    )
    assert actual == brute_force_search(
        [
            (vec_id, np.floor(256 * np.array(vector)).astype(int))
            for vec_id, vector in rows
        ],
        10,
        5,
    )


def test_score_overflow_raises_only_for_top_k_results(spark):
    rows = [(0, [1.0]), (1, [2.0]), (2, [-1e30])]
    assert run_search(spark, build_metric_forest, rows, 1) == [(0, 1, 1, 256 * 512)]
    with pytest.raises(Exception, match="score of vector 2 for query 0 does not fit"):
        run_search(spark, build_metric_forest, rows, 2)


@pytest.mark.parametrize(
    "build", [build_multi_index, partial(build_metric_forest, page_entries=32)]
)
def test_shuffle_scales_linearly_for_clustered_vectors(spark, build):
    def measure_shuffle_bytes(count):
        rng = np.random.default_rng(count)
        embeddings = (
            rng.normal(size=(count // 100, 32))[np.arange(count) // 100]
            + rng.normal(size=(count, 32)) / 20
        )
        rows = enumerate(
            (embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True))
            .astype(np.float32)
            .tolist()
        )
        with watched(spark) as metrics:
            assert (
                len(run_search(spark, partial(build, shard_components=8000), rows, 5))
                == count // 2
            )
        return metrics.bytes_shuffled

    assert measure_shuffle_bytes(8000) < 5 * measure_shuffle_bytes(2000)


@pytest.mark.parametrize("spread", [3, 1000])
def test_tree_search_prunes_most_candidates_and_preserves_ties(spread):
    embeddings = np.random.default_rng(3).integers(-spread, spread, (4000, 3))
    pages = build_tree(np.arange(4000), embeddings, 16)
    total_products = 0
    for query_id in range(40):
        neighbours, n_products = search_tree(pages, embeddings[query_id], 5, query_id)
        assert (
            list(neighbours)
            == [
                vec_id
                for vec_id in np.argsort(
                    -embeddings @ embeddings[query_id], kind="stable"
                )
                if vec_id != query_id
            ][:5]
        )
        total_products += n_products
    assert total_products < 0.2 * 40 * len(embeddings)


@pytest.mark.parametrize("build", [build_multi_index, build_metric_forest])
def test_handles_few_or_no_candidates(spark, build):
    assert run_search(spark, build, [], 5) == []
    assert [
        hit[:3] for hit in run_search(spark, build, [(0, [1.0]), (1, [-1.0])], 5)
    ] == [(0, 1, 1)]


def test_exact_job_matches_reference_sql(spark, sample_dir):
    actual = sorted(map(tuple, exact_neighbours(spark, sample_dir).collect()))
    assert actual == sorted(
        run_duckdb_query(TOP_QUANTIZED_INNER_PRODUCTS_SQL, sample_dir, "embeddings")
    )
