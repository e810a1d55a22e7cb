"""Tokenization and word shingling with 64-bit hashes. Text is ASCII-lowercased and split on ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crawlshelf.llm.batches import binary, flatten_bytes, sizes_to_offsets, ranges

WORD = r"[^\x20\x09-\x0D]+"
# The multipliers of the SplitMix64 generator's output function.
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    """The start offset of each text's tokens, followed by the end offset of the last text."""


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def tokenize_texts(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[: len(data)])
    lengths = np.flatnonzero(in_word & ~continues_word[1 : len(data) + 1]) + 1 - starts
    encoded = binary(data[in_word], sizes_to_offsets(lengths)).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return TokenizedTexts(
        hashes[encoded.indices.to_numpy()], lengths, np.searchsorted(starts, offsets)
    )


def build_shingle_sets(tokens: TokenizedTexts, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text with fewer than `shingle_size` words produces one shingle, or none if it has no words.
    """
    word_counts = np.diff(tokens.offsets)
    starts = sizes_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[ranges(starts[:-1], word_counts)] = tokens.hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        shingles = (
            shingles * MIX_MULTIPLIERS[0] + padded[offset : offset + len(shingles)]
        )
    shingles = mix64(shingles)
    stops = starts[:-1] + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        _distinct(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
