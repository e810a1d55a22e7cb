"""Select documents that resemble a target using importance resampling (DSIR; Xie, Santurkar, Ma and Liang, 2023).

The corpus and target are each modeled as a distribution over hashed n-gram buckets. A document's weight is the log
ratio of the two, summed over its features. Gumbel top-k sampling then selects documents without replacement, in
proportion to that ratio. Logarithms are stored as integer thousandths, so sums do not depend on evaluation order.

A model stores exact bucket counts, so it can be saved, updated incrementally with new documents or given a new target
without rescanning the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.functions.columns import expand_struct
from crawlshelf.llm.batches import (
    apply_in_chunks,
    sizes_to_offsets,
    iter_chunks,
    segment_sums,
)
from crawlshelf.llm.hashed_grams import GramHasher, GramCacheConfig, fit_hasher
from crawlshelf.operators.running import build_ordered_groups, row_number
from crawlshelf.sources.scratch import materialize
from crawlshelf.sources.table import Table

LOG_SCALE = 1000
# Accuracy for percentile_approx: the relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 1000


@dataclass(frozen=True)
class ImportanceModel:
    hasher: Broadcast[GramHasher]
    corpus_totals: np.ndarray
    target_totals: np.ndarray

    @cached_property
    def gains(self) -> np.ndarray:
        """Per-bucket log ratio of smoothed target to corpus probability, scaled by LOG_SCALE and rounded down."""
        corpus_counts = self.corpus_totals + 1
        target_counts = self.target_totals + 1
        ratios = (
            target_counts
            * float(corpus_counts.sum())
            / (corpus_counts * float(target_counts.sum()))
        )
        return np.floor(LOG_SCALE * np.log(ratios)).astype(np.int64)

    def with_documents(self, docs: DataFrame) -> Self:
        """Return a model with `docs` added to the corpus. Scans only `docs`; previously seen rows are counted again."""
        return replace(
            self,
            corpus_totals=self.corpus_totals + compute_bucket_totals(docs, self.hasher),
        )

    def aimed_at(self, target: DataFrame) -> Self:
        """Return a model with the same corpus and a new target. Scans only `target`."""
        return replace(self, target_totals=compute_bucket_totals(target, self.hasher))

    def divergence(self, selection: DataFrame | None = None) -> float:
        """Return the Kullback-Leibler divergence of the target from the corpus, or from `selection` if given, in nats.

        An effective sample has lower divergence than a random sample of the same size. Buckets are smoothed as in
        `gains`, so an empty selection is treated as a uniform distribution.
        """
        totals = (
            self.corpus_totals
            if selection is None
            else compute_bucket_totals(selection, self.hasher)
        )
        source_probs, target_probs = (
            (counts + 1) / (counts + 1).sum() for counts in (totals, self.target_totals)
        )
        return float(target_probs @ np.log(target_probs / source_probs))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the counts as a new table version with one row per bucket, readable by `load_importance`."""
        totals = {
            "bucket": np.arange(len(self.gains)),
            "corpus": self.corpus_totals,
            "target": self.target_totals,
        }
        totals_df = spark.createDataFrame(pa.table(totals)).withColumn(
            "order", F.lit(self.hasher.value.order)
        )
        Table(spark, str(path)).replace(totals_df)

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and the `n_words`, `n_features` and `weight` of each full `text` (0 if it has no words)."""
        compute_weights = partial(_compute_weights, self.hasher, self.gains)
        weight_stats = apply_in_chunks(
            compute_weights, "text", "n_words long, n_features long, weight long"
        )
        return docs.select("doc_id", weight_stats.alias("weighed")).select(
            "doc_id", "weighed.*"
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    order: int = 3,
    buckets: int = 10_000,
    head: GramCacheConfig = GramCacheConfig(),
) -> ImportanceModel:
    """Fit a model with add-one smoothing by counting word n-grams of length 1 to `order` in both tables' `text`.

    Duplicate rows are counted each time, null text has no features, and an empty table yields a uniform distribution.
    """
    if order < 1 or buckets < 1:
        raise ValueError("order and buckets must be at least 1")
    hasher = docs.sparkSession.sparkContext.broadcast(
        fit_hasher(docs, order, buckets, head)
    )
    return ImportanceModel(
        hasher,
        compute_bucket_totals(docs, hasher),
        compute_bucket_totals(target, hasher),
    )


def load_importance(
    path: str, docs: DataFrame, head: GramCacheConfig = GramCacheConfig()
) -> ImportanceModel:
    """Load the latest model saved at `path`.

    `docs` are the documents to be processed. They are only used to build the n-gram cache and do not affect results.
    """
    stored = Table(docs.sparkSession, str(path)).read().toArrow().sort_by("bucket")
    hasher = docs.sparkSession.sparkContext.broadcast(
        fit_hasher(docs, stored["order"][0].as_py(), len(stored), head)
    )
    return ImportanceModel(
        hasher, stored["corpus"].to_numpy(), stored["target"].to_numpy()
    )


def compute_bucket_totals(docs: DataFrame, hasher: Broadcast[GramHasher]) -> np.ndarray:
    """Return exact feature counts per bucket. Each task pre-aggregates and shuffles at most one row per bucket."""
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_buckets, hasher), "bucket long, count long"
    )
    buckets, counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count")).toArrow().columns
    )
    totals = np.zeros(hasher.value.buckets, np.int64)
    totals[buckets.to_numpy()] = counts.to_numpy()
    return totals


def draw(
    weighted_docs: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42
) -> DataFrame:
    """Add a `score` to each row and a one-based `rank` to each sampled row.

    Samples the top `percent` by score of the rows with an id and at least `min_words`, rounding the count down and
    breaking ties by ascending id. The noise depends only on the seed and id, so results are deterministic and duplicate
    rows get consecutive ranks. Rows with a null id get a null score. Other columns are preserved.
    """
    score = F.col("weight") + _gumbel_noise(seed)
    eligible_score = F.when(F.col("n_words") >= min_words, score)
    scored = materialize(
        weighted_docs.select(
            F.struct("*").alias("row"),
            score.alias("score"),
            eligible_score.alias("merit"),
        )
    )
    # Avoid a full sort by ranking only the rows at or above a conservative lower bound on the cutoff score.
    cutoff_quantile = max(0.0, 1 - percent / 100 - 2 / _ACCURACY)
    num_eligible, min_score = scored.agg(
        F.count("merit"), F.percentile_approx("merit", cutoff_quantile, _ACCURACY)
    ).first()
    is_candidate = F.coalesce(F.col("merit") >= F.lit(min_score), F.lit(False))
    ranked = (
        build_ordered_groups(
            scored.where(is_candidate), [], [-F.col("merit"), F.col("row.doc_id")]
        )
        .add(place=row_number())
        .rows
    )
    all_rows = ranked.unionByName(scored.where(~is_candidate), allowMissingColumns=True)
    rank = F.when(F.col("place") <= num_eligible * percent // 100, F.col("place"))
    return expand_struct(all_rows, "row", score=F.col("score"), rank=rank)


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-LOG_SCALE * F.ln(-F.ln(uniform)))


def _compute_weights(
    hasher: Broadcast[GramHasher], gains: np.ndarray, texts: pa.Array
) -> pa.Array:
    counts = []
    weights = np.zeros(len(texts), np.int64)
    for buckets, ngram_counts in hasher.value.features(texts):
        counts.append(ngram_counts)
        weights += segment_sums(gains.take(buckets), sizes_to_offsets(ngram_counts))
    return pa.StructArray.from_arrays(
        [counts[0], sum(counts), weights], ["n_words", "n_features", "weight"]
    )


def _count_buckets(
    hasher: Broadcast[GramHasher], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(hasher.value.buckets, np.int64)
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            for buckets, _ in hasher.value.features(batch["text"][chunk]):
                totals += np.bincount(buckets, minlength=len(totals))
    yield pa.record_batch(
        {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
    )
