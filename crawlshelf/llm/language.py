"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest matching context.
If the byte is unseen in that context, an escape is encoded (method C: the escape count is the number of distinct
bytes in the context) and the model backs off to the next shorter context, excluding the bytes already ruled out.
Counts are not updated during scoring. The predicted language is the one that encodes the text in the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.llm.batches import (
    CHUNK_BYTES,
    apply_in_chunks,
    flatten_bytes,
    sizes_to_offsets,
    iter_chunks,
    segment_sums,
)
from crawlshelf.operators.running import build_ordered_groups, running_sum
from crawlshelf.sources.scratch import materialize

UNDETERMINED = "und"
MAX_ORDER = 5
MAX_LANGUAGES = 4096

# An n-gram is packed into an integer. From low to high bits: last byte, context, and a sentinel bit marking the length.
_GRAM_BITS = 8 * (MAX_ORDER + 1) + 1
_SPACE = 0x20
_LETTERS = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


class ContextTree:
    """Static PPM statistics for one language. The input must include all suffixes of every n-gram."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.grams, self.counts = pd.Index(grams), counts
        nodes, contexts = pd.factorize(grams >> 8)
        self.contexts = pd.Index(contexts)
        self.totals = np.bincount(nodes, counts)
        self.kinds = np.bincount(nodes)
        lengths = np.log2(grams).astype(np.int64) // 8
        # Counts of each context's bytes in its parent context, where they are excluded after an escape.
        parent_counts = np.where(
            lengths > 1,
            counts[self.grams.get_indexer(_gram_suffixes(grams, lengths - 1))],
            0,
        )
        self.ruled_out = np.bincount(nodes, parent_counts)

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding `order` bytes."""
        probabilities = np.ones(len(grams))
        excluded = np.zeros(len(grams))
        is_unmatched = np.ones(len(grams), bool)
        for length in range(order + 1, 0, -1):
            rows = np.flatnonzero(is_unmatched)
            suffixes = _gram_suffixes(grams[rows], length)
            nodes = self.contexts.get_indexer(suffixes >> 8)
            rows = rows[nodes >= 0]
            suffixes = suffixes[nodes >= 0]
            nodes = nodes[nodes >= 0]
            gram_indices = self.grams.get_indexer(suffixes)
            weights = np.where(
                gram_indices >= 0, self.counts[gram_indices], self.kinds[nodes]
            )
            probabilities[rows] *= weights / (
                self.totals[nodes] - excluded[rows] + self.kinds[nodes]
            )
            excluded[rows], is_unmatched[rows] = self.ruled_out[nodes], gram_indices < 0
        probabilities[is_unmatched] /= 256 - self.kinds[self.contexts.get_loc(1)]
        return -np.log2(probabilities)


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and its posterior probability `score`, using only `text`.

        Null texts and texts without letters get 'und' with score 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first. Each row is scored independently on its full text, so duplicate
        rows get the same result and empty input returns no rows. Other columns are passed through.
        """
        prediction = apply_in_chunks(
            self._guess, F.make_valid_utf8("text"), "lang string, score double"
        )
        scored = docs.withColumn("lang_pred", prediction)
        return scored.withColumns(
            {"lang_pred": F.col("lang_pred.lang"), "score": F.col("lang_pred.score")}
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams, offsets in _iter_grams(texts, self.order):
            codes, unique_grams = pd.factorize(grams)
            for column, tree in enumerate(self.trees.values()):
                bits[:, column] += segment_sums(
                    tree.code_lengths(unique_grams, self.order)[codes], offsets
                )
        return bits

    def _guess(self, texts: pa.Array) -> pa.Array:
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.trees:
            has_letter = pc.fill_null(
                pc.match_substring_regex(texts, r"\pL"), False
            ).to_numpy(zero_copy_only=False)
            bits = self.code_lengths(texts)[has_letter]
            langs[has_letter] = np.array(list(self.trees), object)[bits.argmin(1)]
            scores[has_letter] = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), scores], ["lang", "score"]
        )


def train_languages(
    docs: DataFrame, order: int = 4, sample_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a model with contexts of up to `order` bytes on a sample of the rows with non-null `text` and `lang`.

    `sample_bytes` bounds the model size and is split equally across languages: each samples whole texts in hash order
    until it reaches its quota. Duplicate rows are counted separately. Text is lowercased and runs of ASCII digits,
    punctuation and whitespace collapse to one space, since these reflect a text's source more than its language.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    labelled = docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    ).dropna()
    hashes = materialize(
        labelled.selectExpr(
            "lang", "xxhash64(text) AS lot", "octet_length(text) AS size"
        ).distinct()
    )
    names = sorted(
        row.lang for row in hashes.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not names:
        return LanguageModel(order, {})
    sampled_hashes = (
        build_ordered_groups(hashes, ["lang"], ["lot", "size"])
        .add(taken=running_sum(F.col("size")))
        .rows
    )
    sampled_hashes = sampled_hashes.where(
        F.col("taken") - F.col("size") < sample_bytes / len(names)
    )
    # Safe to broadcast: one row per language, so at most MAX_LANGUAGES rows.
    hash_cutoffs = F.broadcast(
        sampled_hashes.groupBy("lang").agg(F.max("lot").alias("last"))
    )
    sample = labelled.join(hash_cutoffs, "lang").where(
        F.xxhash64("text") <= F.col("last")
    )
    full_grams = sample.mapInArrow(
        partial(_count_grams, names, order), "lang long, gram long, count long"
    )
    suffixes = F.array(
        *(
            F.col("gram") % (1 << 8 * length) + (1 << 8 * length)
            for length in range(1, order + 2)
        )
    )
    total = F.sum("count").alias("count")
    counts = (
        full_grams.groupBy("lang", "gram")
        .agg(total)
        .withColumn("gram", F.explode(suffixes))
    )
    langs, grams, counts = (
        column.to_numpy()
        for column in counts.groupBy("lang", "gram").agg(total).toArrow().columns
    )
    trees = {
        names[lang]: ContextTree(grams[langs == lang], counts[langs == lang])
        for lang in np.unique(langs)
    }
    return LanguageModel(order, trees)


def _count_grams(
    names: list[str], order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = pc.index_in(batch["lang"], pa.array(names)).to_numpy().astype(np.int64)
        for chunk in iter_chunks(batch["text"]):
            for grams, offsets in _iter_grams(batch["text"][chunk], order):
                keys = np.repeat(langs[chunk] << _GRAM_BITS, np.diff(offsets)) | grams
                keys, counts = np.unique(keys, return_counts=True)
                yield pa.record_batch(
                    {
                        "lang": keys >> _GRAM_BITS,
                        "gram": keys % (1 << _GRAM_BITS),
                        "count": counts,
                    }
                )


def _iter_grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of packed n-grams, one per byte of the normalized texts, along with per-text offsets.

    The context at the start of each text is padded with spaces.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _LETTERS[data]
    follows_letter = np.concatenate([[False], data != _SPACE])
    follows_letter[offsets] = False
    keep_mask = (data != _SPACE) | follows_letter[:-1]
    data = data[keep_mask]
    offsets = sizes_to_offsets(segment_sums(keep_mask, offsets))
    history = [data]
    for _ in range(order):
        lagged = np.insert(history[-1], 0, _SPACE)
        lagged[offsets] = _SPACE
        history.append(lagged[:-1])
    for start in range(0, len(data), CHUNK_BYTES):
        grams = np.ones(min(CHUNK_BYTES, len(data) - start), np.int64)
        for lagged in reversed(history):
            grams <<= 8
            grams |= lagged[start : start + len(grams)]
        yield grams, np.clip(offsets - start, 0, len(grams))


def _gram_suffixes(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return grams & (sentinel_bit - 1) | sentinel_bit
