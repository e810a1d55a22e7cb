"""Exact maximum inner product search over integer vectors using M-trees (Ciaccia, Patella and Zezula, 1997).

An extra coordinate lifts all vectors of a shard onto a sphere, where a larger inner product with a query means a
smaller Euclidean distance. Each shard has its own tree, stored as one row per page. Each entry stores its distance
to the page's routing object and, if it has a child page, the covering radius of that subtree. Queries traverse pages
best-first. Both stored values bound distances by the triangle inequality, so entries and whole pages can be pruned
without being scored.

Every task holds a global root page above the trees. Its entries are regions with covering radii, and neighbouring
regions share a shard. A query first searches its most promising shard to get a score threshold, and is then routed
only to shards whose regions can meet it. Bounds include a rounding tolerance; scores, ranks and ties are exact.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.llm.batches import to_matrix
from crawlshelf.llm.vectors import (
    SHARD_COMPONENTS,
    ShardLayout,
    VectorSpace,
    union_hits,
    filter_finite_vectors,
    prepare_queries,
    rank_hits,
    search_shards,
    split_by_dimension,
)
from crawlshelf.sources.scratch import materialize

PAGE_ENTRIES = 256
# Maximum number of entries in the root page, which also never holds more vector components than a shard.
ROOT_ENTRIES = 1024

# Vectors store integers as doubles, whose sums are exact below this threshold.
_DOUBLE_INTEGER_THRESHOLD = 2.0**52
_LONG = np.iinfo(np.int64)
_PAGE_SCHEMA = """shard int, page int, ids array<long>, vectors array<double>, lifts array<double>,
    parent_distances array<double>, radii array<double>, children array<long>"""
_REQUEST_SCHEMA = "query_id long, query array<double>, floor long, shard int"
_HIT_SCHEMA = "query_id long, vec_id long, score long"
_HIT_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class Page(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: np.ndarray
    """Child page index of each entry; empty for a leaf page."""


@dataclass(frozen=True)
class Root:
    """Regions for vectors of one dimension. Every vector lies within its region's radius of the routing object."""

    routers: np.ndarray
    radii: np.ndarray
    layout: ShardLayout

    def shards_for(self, query: np.ndarray, min_score: int | None) -> list[int]:
        """Return the shard to search first or, if `min_score` is given, all other shards that could meet it."""
        regions = np.flatnonzero(np.diff(self.layout.offsets))
        products = (self.routers @ query)[regions]
        norm = np.linalg.norm(query)
        first_shard = (
            self.layout.offsets[regions[products.argmax()]] // self.layout.shard_size
        )
        if min_score is None:
            return [first_shard]
        candidates = regions[
            products + norm * self.radii[regions]
            >= (min_score if min_score > _LONG.min else -np.inf)
        ]
        return [
            shard
            for shard, _ in self.layout.by_shard(candidates)
            if shard != first_shard
        ]

    def requests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (query, min_score) in enumerate(
                zip(to_matrix(batch["query"]), batch["floor"].to_pylist())
            ):
                shards = pa.array(self.shards_for(query, min_score), pa.int32())
                yield batch.take(np.full(len(shards), index)).append_column(
                    "shard", shards
                )


@dataclass(frozen=True)
class MetricForest:
    """Sharded M-tree index, created by `build_metric_forest`."""

    by_length: dict[int, tuple[Root, DataFrame]]
    scale: int

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        """Return the top `count` hits for each query (vec_id, embedding) as `query_id`, `rank`, `vec_id` and `score`.

        Ties go to the smaller id, and a query never matches its own id. Queries are quantized and filtered like the
        indexed vectors. Rows that share an id are deduplicated, keeping the best score. If a score in the result
        overflows 64 bits, the job fails with an error identifying the pair.
        """
        quantized = _quantize_vectors(queries, self.scale)
        hits = (
            _search_shards(*trees, prepare_queries(quantized, dim), count)
            for dim, trees in self.by_length.items()
        )
        message = F.format_string(
            "the score of vector %d for query %d does not fit 64 bits",
            "vec_id",
            "query_id",
        )
        score = F.when(
            F.col("score").isin(_LONG.min, _LONG.max), F.raise_error(message)
        ).otherwise(F.col("score"))
        return rank_hits(
            union_hits(queries.sparkSession, hits, _HIT_SCHEMA), count
        ).withColumn("score", score)


def build_metric_forest(
    embeddings: DataFrame,
    scale: int = 256,
    page_entries: int = PAGE_ENTRIES,
    shard_components: int = SHARD_COMPONENTS,
) -> MetricForest:
    """Index every row (vec_id, embedding), quantizing each component x to floor(scale * x).

    Rows are skipped if the id or vector is null, or if any component is null or non-finite. Each dimension, however
    large, is indexed and searched separately, and large components are scored with arbitrary-precision integers.
    Other columns are ignored. An empty index returns no hits. Page and shard sizes never affect the results.
    """
    spaces = split_by_dimension(_quantize_vectors(embeddings, scale))
    return MetricForest(
        {
            space.length: _build_shard_trees(space, page_entries, shard_components)
            for space in spaces
        },
        scale,
    )


def _build_shard_trees(
    space: VectorSpace, page_entries: int, shard_components: int
) -> tuple[Root, DataFrame]:
    n_regions = min(
        ROOT_ENTRIES, SHARD_COMPONENTS // space.length, 4 * space.count // page_entries
    )
    routers = _order_by_nearest_neighbour(space.sample(max(n_regions, 1)))

    def assign_regions(vectors: pa.Array) -> pa.Array:
        return pa.array(
            ((routers**2).sum(1) - 2 * to_matrix(vectors) @ routers.T).argmin(1),
            pa.int32(),
        )

    def compute_radii(vectors: pa.Array, cells: pa.Array) -> pa.Array:
        """Return each vector's distance to its routing object, padded for rounding error in the inner products."""
        centres = routers[cells.to_numpy()]
        distances = np.linalg.norm(to_matrix(vectors) - centres, axis=1)
        return pa.array(
            distances + 1e-9 * (distances + np.linalg.norm(centres, axis=1))
        )

    def build_pages(shard: pa.Table) -> pa.Table:
        pages = build_tree(
            shard["vec_id"].to_numpy(), to_matrix(shard["vector"]), page_entries
        )
        columns = {
            name: [array.ravel() for array in values]
            for name, values in zip(Page._fields, zip(*pages))
        }
        page_ids = np.arange(len(pages), dtype=np.int32)
        return pa.table(
            {"shard": pa.repeat(shard["shard"][0], len(pages)), "page": page_ids}
            | columns
        )

    entries, layout = space.filed(assign_regions, len(routers), shard_components)
    radii = dict(
        entries.groupBy("cell")
        .agg(F.max(F.arrow_udf(compute_radii, "double")("vector", "cell")))
        .collect()
    )
    root = Root(
        routers,
        np.array([radii.get(region, 0.0) for region in range(len(routers))]),
        layout,
    )
    return root, materialize(
        entries.groupBy("shard").applyInArrow(build_pages, _PAGE_SCHEMA)
    )


def _search_shards(
    root: Root, pages: DataFrame, queries: DataFrame, count: int
) -> DataFrame:
    def route_and_search(pending_queries: DataFrame) -> DataFrame:
        requests = pending_queries.mapInArrow(
            lambda batches: root.requests(batches), _REQUEST_SCHEMA
        )
        return search_shards(
            pages,
            requests,
            lambda shard, batch: _search_shard(shard, batch, count),
            _HIT_SCHEMA,
        )

    initial_hits = materialize(
        route_and_search(queries.withColumn("floor", F.lit(None).cast("long")))
    )
    thresholds = queries.join(
        rank_hits(initial_hits, count).where(F.col("rank") == count), "query_id", "left"
    )
    return initial_hits.union(
        route_and_search(
            thresholds.select(
                *queries.columns, F.coalesce("score", F.lit(_LONG.min)).alias("floor")
            )
        )
    )


def _order_by_nearest_neighbour(points: np.ndarray) -> np.ndarray:
    """Order the points greedily so that each is followed by its nearest unvisited neighbour."""
    relative_distances = (points**2).sum(1) - 2 * points @ points.T
    order = [0]
    while len(order) < len(points):
        relative_distances[:, order[-1]] = np.inf
        order.append(relative_distances[order[-1]].argmin())
    return points[order]


def build_tree(ids: np.ndarray, vectors: np.ndarray, capacity: int) -> list[Page]:
    """Bulk-load a tree: sample routing objects, assign each vector to the nearest, and recurse. The root comes last."""
    squared_norms = (vectors * vectors).sum(1)
    lifts = np.sqrt(squared_norms.max() - squared_norms)
    points = np.column_stack([vectors, lifts])
    rng = np.random.default_rng(0)
    pages = []

    def add_page(members: np.ndarray, router: int) -> int:
        entries, radii, children = members, np.zeros(len(members)), []
        if len(members) > capacity:
            fanout = max(2, min(capacity, 2 * len(members) // capacity))
            routers = rng.choice(members, fanout, replace=False)
            nearest = (points[members] @ points[routers].T).argmax(1)
            if np.bincount(nearest).max() > 0.9 * len(members):
                # Duplicate vectors cannot be separated by distance, so split them by sort position.
                order = np.argsort(points[members] @ points[routers[0]])
                nearest[order] = np.arange(len(members)) * fanout // len(members)
                routers[nearest] = members
            entries = routers[np.unique(nearest)]
            groups = [members[nearest == index] for index in np.unique(nearest)]
            radii = np.array(
                [
                    compute_distances(group, entry).max()
                    for group, entry in zip(groups, entries)
                ]
            )
            children = [add_page(group, entry) for group, entry in zip(groups, entries)]
        entry_fields = ids[entries], vectors[entries], lifts[entries]
        pages.append(
            Page(
                *entry_fields,
                compute_distances(entries, router),
                radii,
                np.array(children, np.int64),
            )
        )
        return len(pages) - 1

    def compute_distances(members: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(points[members] - points[centre], axis=1)

    add_page(np.arange(len(ids)), 0)
    return pages


def search_tree(
    pages: list[Page],
    query: np.ndarray,
    count: int,
    query_id: int,
    min_score: float = -np.inf,
) -> tuple[dict[int, int], int]:
    """Return the top scores of at least `min_score`, keyed by id, and the number of inner products computed."""
    root = pages[-1]
    squared_norm_sum = (
        float(query @ query)
        + float(root.vectors[0] @ root.vectors[0])
        + root.lifts[0] ** 2
    )
    if not np.isfinite(4 * squared_norm_sum):
        raise OverflowError(f"the scores for query {query_id} are beyond all range")
    tolerance = 1e-6 * np.sqrt(squared_norm_sum)
    to_exact = (
        np.frompyfunc(int, 1, 1)
        if squared_norm_sum >= _DOUBLE_INTEGER_THRESHOLD
        else np.asarray
    )

    def score_to_distance(scores: np.ndarray | int) -> np.ndarray:
        return np.sqrt(np.maximum(squared_norm_sum - 2 * np.asarray(scores, float), 0))

    top_scores: dict[int, int] = {}
    query = to_exact(query)
    search_radius = score_to_distance(min_score) + tolerance
    n_scored = 0
    queue = [(0.0, len(pages) - 1, 0.0)]
    while queue and queue[0][0] <= search_radius:
        _, page_id, router_distance = heapq.heappop(queue)
        page = pages[page_id]
        candidates = (
            np.abs(page.parent_distances - router_distance) - page.radii
            <= search_radius
        ).nonzero()[0]
        scores = to_exact(page.vectors[candidates]) @ query
        n_scored += len(candidates)
        if len(page.children):
            entry_distances = score_to_distance(scores)
            lower_bounds = entry_distances - page.radii[candidates]
            for child in zip(
                lower_bounds.tolist(),
                page.children[candidates].tolist(),
                entry_distances.tolist(),
            ):
                heapq.heappush(queue, child)
        elif (meets_threshold := scores >= min_score).any():
            for vec_id, score in zip(
                page.ids[candidates[meets_threshold]].tolist(),
                map(int, scores[meets_threshold]),
            ):
                top_scores[vec_id] = max(score, top_scores.get(vec_id, score))
            top_scores.pop(query_id, None)
            top_scores = dict(
                sorted(top_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:count]
            )
            if len(top_scores) == count:
                min_score = min(top_scores.values())
                search_radius = score_to_distance(min_score) + tolerance
    return top_scores, n_scored


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    """Scale and floor finite vectors. Doubles of magnitude _DOUBLE_INTEGER_THRESHOLD or more are already integers."""
    quantized = F.transform(
        "vector",
        lambda x: F.when(
            F.abs(x * scale) < _DOUBLE_INTEGER_THRESHOLD, F.floor(x * scale)
        ).otherwise(x * scale),
    )
    return filter_finite_vectors(df).withColumn("vector", quantized)


def _search_shard(shard: pa.Table, requests: pa.Table, count: int) -> pa.Table:
    if not shard.num_rows or not requests.num_rows:
        return _HIT_ARROW_SCHEMA.empty_table()
    columns = shard.sort_by("page").select(Page._fields).columns
    pages = [Page(*(cell.values.to_numpy() for cell in row)) for row in zip(*columns)]
    pages = [
        page._replace(vectors=page.vectors.reshape(len(page.ids), -1)) for page in pages
    ]
    min_scores = (
        score if score is not None and score > _LONG.min else -np.inf
        for score in requests["floor"].to_pylist()
    )
    hits = [
        {
            "query_id": query_id,
            "vec_id": vec_id,
            "score": min(max(score, _LONG.min), _LONG.max),
        }
        for query_id, query, min_score in zip(
            requests["query_id"].to_pylist(), to_matrix(requests["query"]), min_scores
        )
        for vec_id, score in search_tree(pages, query, count, query_id, min_score)[
            0
        ].items()
    ]
    return pa.Table.from_pylist(hits, _HIT_ARROW_SCHEMA)
