"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), for one block of text within a task."""

import numpy as np


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data`, sorted by the first `depth` bytes, and each position's bucket pointer.

    Suffixes are first bucketed by their leading q-gram, and each points to the first slot of its bucket. A bucket with
    multiple suffixes is sorted by the pointers at a given offset and split where they differ. The updated pointers
    immediately become sort keys for the sub-buckets, so the offset can grow to the full sorted prefix length. All
    unresolved buckets are refined in one vectorized step. Suffixes of at least `depth` bytes share a pointer if and
    only if their first `depth` bytes match.
    """
    size = len(data)
    index_bits = len(data).bit_length()
    keys, q = _encode_qgrams(data, depth, 1 << 63 - index_bits)
    suffixes = np.empty(size, np.int32)
    pointers = np.zeros(size + depth, np.int32)
    sorted_depth = q
    slots = positions = np.arange(size)
    while len(slots):
        # Suffixes with a common prefix longer than a few words usually keep matching, so few of their buckets split.
        keys, positions = _sort_by_key(
            keys, positions, index_bits, nearly_sorted=sorted_depth > 2 * q
        )
        is_boundary = np.ones(len(slots) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        buckets = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        suffixes[slots], pointers[positions] = positions, buckets
        if sorted_depth == depth:
            break
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots.take(unresolved)
        positions = positions.take(unresolved)
        offset = min(sorted_depth, depth - sorted_depth)
        keys = buckets.take(unresolved) << index_bits | pointers[offset:].take(
            positions
        )
        sorted_depth += offset
    return suffixes, pointers[:size]


def _encode_qgrams(data: np.ndarray, depth: int, limit: int) -> tuple[np.ndarray, int]:
    """Return each position's q-gram encoded as an integer below `limit`, and q. Smaller alphabets allow a larger q."""
    in_alphabet = np.bincount(data, minlength=256) > 0
    in_alphabet[0] = True
    alphabet_size = int(in_alphabet.sum())
    q = max(
        length
        for length in range(1, min(depth, 64) + 1)
        if alphabet_size**length <= limit
    )
    ranks = np.append(
        (in_alphabet.cumsum() - 1).astype(np.uint8).take(data), np.zeros(q, np.uint8)
    )
    keys = np.zeros(len(data), np.int64)
    for offset in range(q):
        keys *= alphabet_size
        keys += ranks[offset : offset + len(data)]
    return keys, q


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, index_bits: int, nearly_sorted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key, packing each pair into one int64 when it fits to avoid a much slower argsort."""
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    packed = keys << index_bits | positions
    packed.sort(stable=nearly_sorted)
    return packed >> index_bits, packed & ((1 << index_bits) - 1)
