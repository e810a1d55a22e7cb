"""A document quality classifier based on pairwise ranking (Bradley and Terry, 1952).

A document's logit is a weighted sum of its text features. The probability that one document is preferred to another
is the sigmoid of the difference between their logits. The weights are learned from preference pairs and only define
a ranking, so the classification threshold is set at a quantile of the logits over the whole corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.llm.batches import (
    apply_in_chunks,
    flatten_bytes,
    to_matrix,
    from_matrix,
    segment_sums,
)
from crawlshelf.llm.words import (
    TokenizedTexts,
    mix64,
    build_shingle_sets,
    tokenize_texts,
)
from crawlshelf.operators.skew import salted_join
from crawlshelf.sources.scratch import materialize

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "punctuation": ".,;:",
    "exclamations": "!?",
    "separators": "|/\\_~",
    "brackets": "<>{}[]",
    "symbols": "#$%&*+=@^`",
}
# Number of hashed unigram and bigram features, which let the ranker capture a text's topic.
GRAM_BUCKETS = 48
FEATURES = [
    *CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_words",
    "repeated_phrases",
    "under_10_words",
    "under_30_words",
    "under_100_words",
    *(f"grams_{bucket}" for bucket in range(GRAM_BUCKETS)),
]
PAIRS_PER_EXAMPLE = 8
# Logits are counted in fixed-width bins, which makes quantiles exact and deterministic.
LOGIT_BIN_WIDTH = 0.01

_CLASS_MEMBERSHIP = np.array(
    [
        [chr(byte) in members for members in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)


def add_features(docs: DataFrame) -> DataFrame:
    """Add or replace `features`, values in [0, 1] computed from the full `text`. Null text is treated as empty."""
    return docs.withColumn(
        "features", apply_in_chunks(_extract_features, "text", "array<float>")
    )


@dataclass(frozen=True)
class Ranker:
    weights: list[float]
    threshold: float
    rejected_share: float
    """The fraction of the training corpus below the threshold."""

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score` and `predicted` (1 if the score is at least 0.5) on the output of `add_features`.

        The score is the probability of being preferred to a document at the threshold. It depends only on the full
        text, so identical texts get the same score and null text scores the same as empty text. Empty input yields no
        rows. Other columns are preserved.
        """
        score = 1 / (1 + F.exp(self.threshold - _logit(self.weights)))
        return docs.withColumn("score", score).withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int")
        )


def train_ranker(
    docs: DataFrame,
    labels: DataFrame,
    rejected_share: float | None = None,
    max_examples: int = 20_000,
) -> Ranker:
    """Train a ranker on materialized `add_features` output and `labels` (doc_id, quality), ranking 1 above 0.

    The weights are fitted on at most `max_examples` labelled documents per class, sampled by hash. The threshold is
    the `rejected_share` quantile of all documents or, if omitted, the quantile with the best accuracy on all labels.
    Documents with equal logits fall on the same side. Labels that are null, have no id or conflict are ignored. If
    either class has no examples, there are no preference pairs and every document scores 0.5.
    """
    docs = docs.select("doc_id", "features")
    quality = F.col("quality").cast("int")
    mean_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(quality).alias("quality"))
    )
    examples = materialize(
        salted_join(docs, mean_labels.where("quality in (0, 1)"), ["doc_id"])
    )
    positives, negatives = (
        _sample(examples.where(F.col("quality") == label), max_examples)
        for label in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return Ranker([0.0] * len(FEATURES), 0.0, 0.0)
    weights = fit_bradley_terry(
        _pairwise_differences(to_matrix(positives), to_matrix(negatives))
    ).tolist()

    logit_bin = F.floor(_logit(weights) / LOGIT_BIN_WIDTH).alias("step")
    binned = docs.select(logit_bin, F.lit(1).alias("docs"), F.lit(0).alias("gain"))
    binned = binned.union(examples.select(logit_bin, F.lit(0), 1 - 2 * quality))
    # Features are in [0, 1], so the weights alone bound the number of bins collected to the driver.
    histogram = binned.groupBy("step").agg(F.sum("docs"), F.sum("gain")).collect()
    return Ranker(
        weights, *_quantile_threshold(*np.array(sorted(histogram)).T, rejected_share)
    )


def fit_bradley_terry(differences: np.ndarray, ridge: float = 1e-4) -> np.ndarray:
    """Fit weights by Newton's method, minimizing regularized mean logistic loss on winner-minus-loser features."""
    weights = np.zeros(differences.shape[1])
    for _ in range(50):
        gradient = ridge * weights
        hessian = ridge * np.eye(len(weights))
        for pairs in (
            chunk.astype(float)
            for chunk in np.array_split(differences, len(differences) // 8192 + 1)
        ):
            error_prob = np.exp(-np.logaddexp(0, pairs @ weights))
            gradient -= error_prob @ pairs / len(differences)
            hessian += (
                pairs.T * (error_prob * (1 - error_prob)) @ pairs / len(differences)
            )
        newton_step = np.linalg.solve(hessian, gradient)
        weights -= newton_step
        if np.abs(newton_step).max() < 1e-8:
            break
    return weights


def _sample(examples: DataFrame, size: int) -> pa.ChunkedArray:
    """Return the features of the `size` examples with the lowest id hashes.

    Prefiltering by hash means only slightly more than `size` rows reach the single task that applies the limit.
    """
    id_hash = F.xxhash64("doc_id")
    fraction = (1.1 * size + 100) / max(examples.count(), 1)
    return (
        examples.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "features")
        .limit(size)
        .toArrow()["features"]
    )


def _pairwise_differences(positives: np.ndarray, negatives: np.ndarray) -> np.ndarray:
    """Pair each example with several from the other class and return the positive-minus-negative features."""
    pair_indices = np.arange(PAIRS_PER_EXAMPLE * max(len(positives), len(negatives)))
    differences = positives[pair_indices % len(positives)]
    differences -= negatives[
        np.random.default_rng(0).permutation(pair_indices) % len(negatives)
    ]
    return differences


def _quantile_threshold(
    bins: np.ndarray,
    doc_counts: np.ndarray,
    gains: np.ndarray,
    rejected_share: float | None,
) -> tuple[float, float]:
    """Return a threshold midway between two non-empty bins and the fraction of documents below it."""
    thresholds = (
        np.concatenate([[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]])
        * LOGIT_BIN_WIDTH
    )
    quantiles = np.append(0, doc_counts.cumsum()) / doc_counts.sum()
    objective = (
        np.append(0, gains.cumsum())
        if rejected_share is None
        else -np.abs(quantiles - rejected_share)
    )
    gaps = np.concatenate([[0], np.diff(bins), [0]])
    best_index = np.lexsort([gaps, objective])[-1]
    return float(thresholds[best_index]), float(quantiles[best_index])


def _logit(weights: list[float]) -> Column:
    terms = F.zip_with(
        "features",
        F.lit(weights),
        lambda feature, weight: feature.cast("double") * weight,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _extract_features(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_ratios = (
        byte_counts @ _CLASS_MEMBERSHIP / np.maximum(np.diff(offsets), 1)[:, None]
    )
    words = tokenize_texts(texts)
    word_counts = np.diff(words.offsets)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        distinct_counts = np.array(
            [len(shingles) for shingles in build_shingle_sets(words, n)]
        )
        return 1 - np.maximum(distinct_counts, 1) / np.maximum(word_counts - n + 1, 1)

    repeats_previous = words.hashes == np.roll(words.hashes, 1)
    repeats_previous[words.offsets[:-1][word_counts > 0]] = False
    word_masks = words.lengths <= 3, words.lengths > 20, repeats_previous
    word_ratios = [
        segment_sums(mask, words.offsets) / np.maximum(word_counts, 1)
        for mask in word_masks
    ]
    length_features = [
        np.maximum(1 - word_counts / cutoff, 0) for cutoff in (10, 30, 100)
    ]
    # Long prose naturally repeats many words; the fourth power suppresses all but highly repetitive texts.
    columns = [
        np.sqrt(class_ratios),
        *word_ratios,
        duplicate_ngram_ratio(1) ** 4,
        duplicate_ngram_ratio(4),
        *length_features,
        _gram_shares(words),
    ]
    return from_matrix(np.column_stack(columns).astype(np.float32))


def _gram_shares(words: TokenizedTexts) -> np.ndarray:
    """Return the fraction of each text's unigrams and bigrams in each hash bucket."""
    word_counts = np.diff(words.offsets)
    doc_indices = np.repeat(np.arange(len(word_counts)), word_counts)
    is_bigram = doc_indices[1:] == doc_indices[:-1]
    hashes = np.concatenate(
        [words.hashes, (mix64(words.hashes[:-1]) + words.hashes[1:])[is_bigram]]
    )
    flat_indices = np.concatenate(
        [doc_indices, doc_indices[1:][is_bigram]]
    ) * GRAM_BUCKETS + (hashes % GRAM_BUCKETS).view(np.int64)
    counts = np.bincount(
        flat_indices, minlength=len(word_counts) * GRAM_BUCKETS
    ).reshape(-1, GRAM_BUCKETS)
    return counts / np.maximum(2 * word_counts - 1, 1)[:, None]
