"""CRC-32 feature hashing of word n-grams, with a precomputed cache for the most frequent ones.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A feature is a sequence of
words joined by single spaces. The head of the vocabulary is cached and broadcast: the CRC state of each frequent word,
and the state and bucket of each frequent bigram. On a cache miss, the CRC is computed over the feature's last word,
resuming from the state of the preceding words. Both paths give the same bucket, so the cache only affects speed.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.llm.batches import binary, flatten_bytes, sizes_to_offsets, iter_chunks
from crawlshelf.sources.scratch import materialize

# Longer words are hashed individually and never cached, which bounds the cache size in bytes.
LONG_WORD_BYTES = 48

_SPACE = 0x20
_WORD_BYTES = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else _SPACE
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)
# CRC lookup table: the effect of each byte on a zeroed register. zlib inverts the register before and after.
_CRC_STEPS = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class GramCacheConfig:
    words: int = 1 << 15
    pairs: int = 1 << 16
    documents: int = 2000
    """Approximate number of documents sampled to find the frequent words and bigrams."""


class _WordSpans:
    """Tokenized texts, stored as word spans over a buffer in which all non-word bytes are spaces."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(texts)
        self.data = np.insert(_WORD_BYTES.take(data), offsets, _SPACE)
        in_word = self.data != _SPACE
        self.starts, stops = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        self.lengths = stops - self.starts
        self.counts = np.diff(
            np.searchsorted(self.starts, offsets + np.arange(len(offsets)))
        )
        self.texts = np.repeat(np.arange(len(texts)), self.counts)
        self.spellings = binary(self.data[in_word], sizes_to_offsets(self.lengths))

    def run_ends(self, size: int) -> np.ndarray:
        """Return the index of the last word of each n-gram of `size` words (at least two) within a single text."""
        return (
            np.flatnonzero(self.texts[size - 1 :] == self.texts[: 1 - size]) + size - 1
        )

    def hashed(self, words: np.ndarray) -> np.ndarray:
        return continued(
            np.zeros(len(words), np.uint32),
            self.data,
            self.starts[words],
            self.lengths[words],
        )

    def appended(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Extend the CRC state of the feature preceding each given word with a space and that word."""
        return continued(
            states[words - 1],
            self.data,
            self.starts[words] - 1,
            self.lengths[words] + 1,
        )


class GramHasher:
    """Hashes n-grams of up to `order` words. Caches `words` (first, state) and `pairs` (first, second, state)."""

    def __init__(self, words: pa.Table, pairs: pa.Table, order: int, buckets: int):
        self.order, self.buckets = order, buckets
        self.words = words["first"].combine_chunks()
        self.word_states = words["state"].to_numpy().astype(np.uint32)
        keys = self._pair_keys(
            self._numbers(pairs["first"]), self._numbers(pairs["second"])
        )
        self.pairs = pd.Index(keys[keys >= 0])
        self.pair_states = pairs["state"].to_numpy().astype(np.uint32)[keys >= 0]
        self.pair_buckets = self.pair_states % buckets

    def features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the bucket of every feature and the feature count per text, for unigrams, then bigrams and so on."""
        words = _WordSpans(texts)
        word_ids = self._numbers(words.spellings)
        states = np.empty(len(word_ids), np.uint32)
        hits = np.flatnonzero(word_ids >= 0)
        misses = np.flatnonzero(word_ids < 0)
        states[hits], states[misses] = self.word_states[word_ids[hits]], words.hashed(
            misses
        )
        yield states % self.buckets, words.counts
        for size in range(2, self.order + 1):
            ends = words.run_ends(size)
            buckets = np.empty_like(states)
            next_states = np.empty_like(states)
            misses = ends
            if size == 2:
                pair_ids = self.pairs.get_indexer(
                    self._pair_keys(word_ids[ends - 1], word_ids[ends])
                )
                hits = ends[pair_ids >= 0]
                misses = ends[pair_ids < 0]
                pair_ids = pair_ids[pair_ids >= 0]
                next_states[hits], buckets[hits] = (
                    self.pair_states[pair_ids],
                    self.pair_buckets[pair_ids],
                )
            computed_states = words.appended(states, misses)
            next_states[misses], buckets[misses], states = (
                computed_states,
                computed_states % self.buckets,
                next_states,
            )
            yield buckets[ends], np.maximum(words.counts - size + 1, 0)

    def _numbers(self, tokens: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return each word's index in the cache, or -1 on a miss."""
        return (
            pc.fill_null(pc.index_in(tokens, self.words), -1)
            .to_numpy()
            .astype(np.int64)
        )

    def _pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.where(
            (first >= 0) & (second >= 0), first * len(self.words) + second, -1
        )


def fit_hasher(
    docs: DataFrame, order: int, buckets: int, head: GramCacheConfig = GramCacheConfig()
) -> GramHasher:
    """Build a hasher that caches the most frequent words and bigrams in `text`, using a few megabytes at most."""
    sample = docs.select("text").sample(
        min(1.0, head.documents / max(docs.count(), 1)), seed=0
    )
    counts = sample.mapInArrow(
        _count_short_grams, "first binary, second binary, count long"
    )
    counts = materialize(
        counts.groupBy("first", "second").agg(F.sum("count").alias("count"))
    )

    def collect_top_grams(grams: DataFrame, limit: int) -> pa.Table:
        gram_bytes = F.coalesce(F.concat("first", F.lit(b" "), "second"), "first")
        top_grams = grams.orderBy(F.desc("count"), "first", "second").limit(limit)
        return top_grams.select(
            "first", "second", F.crc32(gram_bytes).alias("state")
        ).toArrow()

    words = counts.where("second is null")
    pairs = counts.where("second is not null")
    return GramHasher(
        collect_top_grams(words, head.words),
        collect_top_grams(pairs, head.pairs),
        order,
        buckets,
    )


def continued(
    states: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute `zlib.crc32(span, state)` vectorized across spans, one byte position at a time."""
    steps = np.where(lengths > LONG_WORD_BYTES, 0, lengths).astype(np.uint8)
    sort_order = np.argsort(steps, kind="stable")
    registers = ~states[sort_order]
    offsets = starts[sort_order]
    for step, n_finished in enumerate(np.cumsum(np.bincount(steps))[:-1]):
        active = registers[n_finished:]
        table_indices = active.astype(np.uint8) ^ data[step:].take(offsets[n_finished:])
        active >>= 8
        active ^= _CRC_STEPS.take(table_indices)
    results = np.empty_like(states)
    results[sort_order] = ~registers
    for span in np.flatnonzero(lengths > LONG_WORD_BYTES):
        results[span] = zlib.crc32(
            data[starts[span] : starts[span] + lengths[span]], states[span]
        )
    return results


def _count_short_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the short words and their bigrams that occur more than once in a chunk. `second` is null for unigrams."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            words = _WordSpans(batch["text"][chunk])
            encoded, ends = words.spellings.dictionary_encode(), words.run_ends(2)
            is_short = words.lengths <= LONG_WORD_BYTES
            codes = encoded.indices.to_numpy().astype(np.int64)
            ends = ends[is_short[ends - 1] & is_short[ends]]
            grams = np.concatenate(
                [codes[is_short] << 32, codes[ends - 1] << 32 | codes[ends] + 1]
            )
            grams, counts = np.unique(grams, return_counts=True)
            first, second = np.divmod(grams[counts > 1], 1 << 32)
            decoded = [
                encoded.dictionary.take(code)
                for code in (first, pa.array(second - 1, mask=second == 0))
            ]
            yield pa.record_batch(
                [*decoded, counts[counts > 1]], ["first", "second", "count"]
            )
