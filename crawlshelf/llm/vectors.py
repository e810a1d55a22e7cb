"""Shared vector search utilities: vector validation, sharding, cogrouping shards with queries, and ranking."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crawlshelf.llm.batches import apply_in_chunks, to_matrix, sizes_to_offsets, ranges
from crawlshelf.operators.skew import salted_join, top_per_group
from crawlshelf.sources.local import local_table
from crawlshelf.sources.scratch import materialize

SHARD_COMPONENTS = 1 << 20
# Request blocks are the same size as shards, so replicating a shard per block adds no more data than the requests.
BLOCK_COMPONENTS = SHARD_COMPONENTS


@dataclass(frozen=True)
class ShardLayout:
    """Layout of index entries, ordered by cell and split into shards of about `shard_size` entries."""

    offsets: np.ndarray
    shard_size: int

    def place(self, cells: pa.Array, row_hashes: pa.Array) -> pa.Array:
        starts = self.offsets[cells.to_numpy()]
        stops = self.offsets[cells.to_numpy() + 1]
        return pa.array(
            (starts + row_hashes.to_numpy() % (stops - starts)) // self.shard_size,
            pa.int32(),
        )

    def by_shard(self, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group non-empty cells by the shards that contain them."""
        cells = np.sort(cells)
        first_shards = self.offsets[cells] // self.shard_size
        shard_counts = (
            (self.offsets[cells + 1] - 1) // self.shard_size - first_shards + 1
        )
        shards, starts = np.unique(
            ranges(first_shards, shard_counts), return_index=True
        )
        return zip(
            shards.tolist(), np.split(np.repeat(cells, shard_counts), starts[1:])
        )


@dataclass(frozen=True)
class VectorSpace:
    """Materialized vectors of one dimension, each with a uniformly distributed hash in `lot`.

    Inner products are only defined between vectors of the same dimension.
    """

    vectors: DataFrame
    length: int
    count: int

    def sample(self, size: int) -> np.ndarray:
        sampled = self.vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(size)
        return to_matrix(sampled.select("vector").toArrow()["vector"])

    def filed(
        self,
        assign_cells: Callable[[pa.Array], pa.Array],
        cells: int,
        shard_components: int,
    ) -> tuple[DataFrame, ShardLayout]:
        """Assign each vector a `cell` and a `shard`. Adjacent cells share a shard; a large cell spans several."""
        assigned = materialize(
            self.vectors.withColumn(
                "cell",
                apply_in_chunks(assign_cells, "vector", "int", 4096 * self.length),
            )
        )
        sizes = np.zeros(cells, np.int64)
        cell_counts = assigned.groupBy("cell").count().toArrow()
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        layout = ShardLayout(
            sizes_to_offsets(sizes), shard_components // self.length + 1
        )
        shard = F.arrow_udf(
            lambda cells, row_hashes: layout.place(cells, row_hashes), "int"
        )("cell", "lot")
        return assigned.select("vec_id", "vector", "cell", shard.alias("shard")), layout


def filter_finite_vectors(rows: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` as a `vector` of doubles, dropping rows with null, empty or non-finite values."""
    vectors = rows.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.isnotnull(x) & (F.abs(x) < math.inf))
    return vectors.where(F.isnotnull("vec_id") & (F.size("vector") > 0) & is_finite)


def split_by_dimension(vectors: DataFrame) -> list[VectorSpace]:
    hashed = materialize(
        vectors.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )
    dimension_counts = hashed.groupBy(F.size("vector")).count().collect()
    return [
        VectorSpace(hashed.where(F.size("vector") == length), length, count)
        for length, count in dimension_counts
    ]


def prepare_queries(vectors: DataFrame, length: int) -> DataFrame:
    return materialize(
        vectors.where(F.size("vector") == length).toDF("query_id", "query").distinct()
    )


def search_shards(
    index: DataFrame,
    requests: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `search_fn` to each `shard` and each block of its requests. Shards without requests are skipped."""
    requests = materialize(requests)
    request_size = sum(
        F.size(field.name) if isinstance(field.dataType, ArrayType) else 1
        for field in requests.schema
    )
    block_counts = materialize(
        requests.groupBy("shard").agg(
            F.ceil(F.sum(request_size) / BLOCK_COMPONENTS).alias("blocks")
        )
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    request_block = F.pmod(F.xxhash64("query_id", "query"), F.col("blocks"))
    replicas = (
        index.join(block_counts, "shard")
        .withColumn("block", F.explode(all_blocks))
        .drop("blocks")
    )
    requests = (
        salted_join(requests, block_counts, ["shard"])
        .withColumn("block", request_block)
        .drop("blocks")
    )
    return (
        replicas.groupBy("shard", "block")
        .cogroup(requests.groupBy("shard", "block"))
        .applyInArrow(search_fn, schema)
    )


def union_hits(
    spark: SparkSession, hits: Iterable[DataFrame], schema: str
) -> DataFrame:
    return reduce(DataFrame.union, hits, local_table(spark, [], schema))


def top_k_indices(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each query's top `count` distinct IDs, ordered by query and descending score."""
    id_order = np.lexsort([-scores, ids, query_ids])
    is_first = np.ones(len(ids), bool)
    is_first[1:] = (np.diff(query_ids[id_order]) != 0) | (np.diff(ids[id_order]) != 0)
    indices = id_order[is_first]
    indices = indices[np.lexsort([-scores[indices], query_ids[indices]])]
    sorted_query_ids = query_ids[indices]
    return indices[
        np.arange(len(indices)) - np.searchsorted(sorted_query_ids, sorted_query_ids)
        < count
    ]


def rank_hits(hits: DataFrame, count: int) -> DataFrame:
    """Return each query's top `count` hits across all shards: `query_id`, 1-based `rank`, `vec_id` and `score`."""
    deduplicated = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_hits = top_per_group(
        deduplicated, ["query_id"], [F.desc("score"), F.col("vec_id")], count, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")
