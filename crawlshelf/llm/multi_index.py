"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell. A
query probes cells in order of the sum of its two subvector distances (negated inner products) until it reaches its
candidate budget. The candidates are then reranked using their original vectors. Cells are packed into shards, with
large cells split across several, and each query is routed only to the shards that contain its probed cells.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.llm.batches import to_matrix
from crawlshelf.llm.vectors import (
    SHARD_COMPONENTS,
    ShardLayout,
    union_hits,
    filter_finite_vectors,
    top_k_indices,
    prepare_queries,
    rank_hits,
    search_shards,
    split_by_dimension,
)
from crawlshelf.sources.scratch import materialize

MAX_CENTROIDS = 1024
ENTRIES_PER_CELL = 8
KMEANS_ITERATIONS = 10
CALIBRATION_QUERIES = 200
TASK_QUERIES = 256

_REQUEST_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query": pa.list_(pa.float64()),
        "shard": pa.int32(),
        "cells": pa.list_(pa.int32()),
    }
)
_HIT_SCHEMA = "query_id long, vec_id long, score double"
_HIT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Codebooks:
    front: np.ndarray
    back: np.ndarray

    def cells_of(self, vectors: pa.Array) -> pa.Array:
        front, back = np.hsplit(to_matrix(vectors), [self.front.shape[1]])
        return pa.array(
            _nearest_centroids(front, self.front) * len(self.back)
            + _nearest_centroids(back, self.back),
            pa.int32(),
        )

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        front, back = np.split(query, [self.front.shape[1]])
        return self.front @ -front, self.back @ -back

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of summed distance, using the multi-sequence algorithm."""
        distances = self.distances(query)
        width = len(self.back)
        rows, columns = (
            np.argsort(half_distances, kind="stable").tolist()
            for half_distances in distances
        )
        front, back = (np.sort(half_distances).tolist() for half_distances in distances)
        frontier = [(front[0] + back[0], 0, 0)]
        while frontier:
            _, row, column = frontier[0]
            yield rows[row] * width + columns[column]
            if column + 1 < width:
                heapq.heapreplace(
                    frontier, (front[row] + back[column + 1], row, column + 1)
                )
            else:
                heapq.heappop(frontier)
            if column == 0 and row + 1 < len(front):
                heapq.heappush(frontier, (front[row + 1] + back[0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with one sub-index per vector dimension. Created by `build_multi_index`."""

    by_length: dict[int, "_Cells"]

    def search(
        self,
        queries: DataFrame,
        count: int,
        budget: int | None = None,
        recall: float = 0.97,
    ) -> DataFrame:
        """Return the top `count` hits for each query (vec_id, embedding) as `query_id`, `rank`, `vec_id` and `score`.

        Each query reranks `budget` candidates, rounded up to whole cells. The default is the smallest budget that
        achieves `recall` on a sample of the queries. Ties are broken by smallest id, and self-matches are excluded.
        Queries are filtered like the indexed vectors. Rows that share an id are deduplicated, keeping the best score.
        """
        hits = []
        for dimension, index in self.by_length.items():
            prepared = prepare_queries(_filter_valid_vectors(queries), dimension)
            hits.append(
                index.hits(
                    prepared,
                    count,
                    max(budget or index.budget_for(prepared, count, recall), count + 1),
                )
            )
        return rank_hits(union_hits(queries.sparkSession, hits, _HIT_SCHEMA), count)


@dataclass(frozen=True)
class _Cells:
    """The sub-index for all vectors of the same dimension."""

    codebooks: Codebooks
    entries: DataFrame
    layout: ShardLayout

    def hits(self, queries: DataFrame, count: int, budget: int) -> DataFrame:
        # Queries are small but expensive to process, so size the partitions by row count rather than bytes.
        requests = queries.repartition(queries.count() // TASK_QUERIES + 1).mapInArrow(
            partial(_build_shard_requests, self.codebooks, self.layout, budget),
            "query_id long, query array<double>, shard int, cells array<int>",
        )
        return search_shards(
            self.entries,
            requests,
            lambda entries, shard_requests: _rerank(entries, shard_requests, count),
            _HIT_SCHEMA,
        )

    def budget_for(self, queries: DataFrame, count: int, recall: float) -> int:
        """Estimate the candidate budget needed to achieve `recall`.

        Runs an exhaustive search on a sample of queries and counts the entries scanned to reach each true neighbour.
        """
        sample = materialize(
            queries.orderBy(F.xxhash64("query_id", "query")).limit(CALIBRATION_QUERIES)
        )
        neighbours = materialize(
            rank_hits(self.hits(sample, count, int(self.layout.offsets[-1])), count)
        )
        neighbour_cells = (
            neighbours.join(self.entries, "vec_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("cell").alias("cell"))
        )
        query_cells = (
            neighbour_cells.groupBy("query_id")
            .agg(F.collect_list("cell").alias("cells"))
            .join(sample, "query_id")
        )
        cell_sizes = np.diff(self.layout.offsets)
        required_budgets = [0]
        for row in query_cells.collect():
            cell_distances = np.add.outer(
                *self.codebooks.distances(np.array(row.query))
            ).ravel()
            required_budgets.extend(
                cell_sizes @ (cell_distances < cell_distances[cell]) + 1
                for cell in row.cells
            )
        return int(np.quantile(required_budgets, recall, method="higher"))


def build_multi_index(
    embeddings: DataFrame,
    sample_components: int = 2_000_000,
    shard_components: int = SHARD_COMPONENTS,
) -> MultiIndex:
    """Index (vec_id, embedding) rows, training the codebooks on a sample of `sample_components` vector components.

    Rows are skipped if the id or vector is null, or if the vector is all zeros or contains a null or non-finite value.
    Vectors are indexed and searched separately by dimension, with no limit on dimension. Other columns are ignored.
    Searching an empty index returns no rows.
    """
    indexes_by_dimension = {}
    for space in split_by_dimension(_filter_valid_vectors(embeddings)):
        sample = space.sample(sample_components // space.length + 1)
        num_centroids = min(
            MAX_CENTROIDS, math.isqrt(space.count // ENTRIES_PER_CELL) + 1
        )
        codebooks = Codebooks(
            *(
                _kmeans(half, num_centroids)
                for half in np.hsplit(sample, [space.length // 2])
            )
        )
        entries_and_layout = space.filed(
            codebooks.cells_of,
            len(codebooks.front) * len(codebooks.back),
            shard_components,
        )
        indexes_by_dimension[space.length] = _Cells(codebooks, *entries_and_layout)
    return MultiIndex(indexes_by_dimension)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).where(F.exists("vector", lambda x: x != 0))


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * points @ centroids.T).argmin(1)


def _kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, initialised from the first `count` points. Assumes random point order."""
    centroids = points[:count].copy()
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        cluster_sums = np.zeros_like(centroids)
        np.add.at(cluster_sums, labels, points)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, cluster_sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _build_shard_requests(
    codebooks: Codebooks,
    layout: ShardLayout,
    budget: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    cell_sizes = np.diff(layout.offsets).tolist()
    for batch in batches:
        for query_id, query in zip(
            batch["query_id"].to_pylist(), to_matrix(batch["query"])
        ):
            cells, num_candidates = [], 0
            for cell in codebooks.traverse(query):
                if cell_sizes[cell]:
                    cells.append(cell)
                    if (num_candidates := num_candidates + cell_sizes[cell]) >= budget:
                        break
            shards, shard_cells = zip(*layout.by_shard(np.array(cells, np.int32)))
            yield pa.record_batch(
                [[query_id] * len(shards), [query] * len(shards), shards, shard_cells],
                _REQUEST_ARROW_SCHEMA,
            )


def _rerank(entries: pa.Table, requests: pa.Table, count: int) -> pa.Table:
    """Score each cell of a shard against the queries that probe it, keeping a running top `count` per query."""
    if not entries.num_rows or not requests.num_rows:
        return _HIT_ARROW_SCHEMA.empty_table()
    entries = entries.sort_by("cell")
    vectors = to_matrix(entries["vector"])
    vec_ids = entries["vec_id"].to_numpy()
    queries = to_matrix(requests["query"])
    query_ids = requests["query_id"].to_numpy()
    cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    cell_order = np.argsort(
        probe_cells := pc.list_flatten(requests["cells"]).to_numpy(), kind="stable"
    )
    probe_cells = probe_cells[cell_order]
    probe_queries = pc.list_parent_indices(requests["cells"]).to_numpy()[cell_order]

    # Rounding in a matrix product varies by position, so it is only used as a prefilter, with this tolerance.
    tolerance = 1e-12 * np.abs(queries).sum(1) * np.abs(vectors).max()
    thresholds = np.full(len(queries), -np.inf)
    candidates, num_pending = [], 0
    for cell, start, stop in zip(cells, starts, [*starts[1:], len(vec_ids)]):
        query_indices = probe_queries[
            probe_cells.searchsorted(cell) : probe_cells.searchsorted(cell, "right")
        ]
        for offset in range(start, stop, 256):
            products = (
                queries[query_indices] @ vectors[offset : min(offset + 256, stop)].T
            )
            rows, columns = np.nonzero(products >= thresholds[query_indices, None])
            candidates.append(np.stack([query_indices[rows], columns + offset]))
            if (num_pending := num_pending + len(rows)) > 2 * count * len(
                queries
            ) or min(offset + 256, stop) == len(vec_ids):
                pairs = np.hstack(candidates)
                pairs = pairs[:, query_ids[pairs[0]] != vec_ids[pairs[1]]]
                scores = sum(
                    query[pairs[0]] * vector[pairs[1]]
                    for query, vector in zip(queries.T, vectors.T)
                )
                top_k = top_k_indices(pairs[0], vec_ids[pairs[1]], scores, count)
                pairs, scores = pairs[:, top_k], scores[top_k]
                is_kth = (
                    np.arange(len(top_k)) - np.searchsorted(pairs[0], pairs[0])
                    == count - 1
                )
                thresholds[pairs[0, is_kth]] = (
                    scores[is_kth] - tolerance[pairs[0, is_kth]]
                )
                candidates, num_pending = [pairs], 0
    return pa.table(
        [query_ids[pairs[0]], vec_ids[pairs[1]], scores], schema=_HIT_ARROW_SCHEMA
    )
