"""Compute word and character counts in a single pass with a table-driven byte transducer.

The state machine is either between words or inside one. A transition table gives the next state, and an output table
gives the events to emit for each state and byte. The next state depends only on the input byte, so lookups are
vectorized across a whole batch. Emitted word spans are deduplicated in an open-addressing hash table, which compares
their bytes so that hash collisions never merge different words.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlshelf.llm.batches import (
    apply_in_chunks,
    flatten_bytes,
    sizes_to_offsets,
    ranges,
)
from crawlshelf.llm.words import MIX_MULTIPLIERS, mix64

WHITESPACE_BYTES = b" \t\n\v\f\r"
SYMBOLS = "#$%&*|"
COUNT_FIELDS = ("words", "distinct_words", "capitals", "code_points", "symbols")

BETWEEN, INSIDE = 0, 1
WORD_EDGE = 1
CAPITAL = 2
CONTINUATION = 4
SYMBOL = 8

# Small enough for each batch's hash table to fit in the CPU cache.
_BATCH_BYTES = 1 << 18
_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


class Transducer:
    """Byte-level state machine that computes text statistics.

    Words are delimited by ASCII whitespace, and only A-Z count as capitals. `symbols` must be ASCII.
    """

    def __init__(self, symbols: str = SYMBOLS):
        self.next_state = np.full(256, INSIDE, np.uint16)
        self.next_state[list(WHITESPACE_BYTES)] = BETWEEN
        self.events = np.zeros((2, 256), np.uint8)
        for state in (BETWEEN, INSIDE):
            self.events[state, self.next_state != state] |= WORD_EDGE
        self.events[:, ord("A") : ord("Z") + 1] |= CAPITAL
        self.events[:, 0x80:0xC0] |= CONTINUATION
        self.events[:, list(symbols.encode("ascii"))] |= SYMBOL

    def counts(self, texts: Column | str) -> Column:
        """Return a struct of `COUNT_FIELDS` for each full text. Words are case-sensitive; null text yields zeros."""
        result_type = ", ".join(f"{name} long" for name in COUNT_FIELDS)
        return apply_in_chunks(
            self.count, F.make_valid_utf8(texts), result_type, _BATCH_BYTES
        )

    def count(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets)
        # Append a space to each text to terminate its last word and reset the state machine.
        data, offsets = np.insert(
            data, offsets[1:], WHITESPACE_BYTES[0]
        ), sizes_to_offsets(sizes + 1)
        lookup_keys = data.astype(np.uint16)
        lookup_keys[1:] |= self.next_state.take(data[:-1]) << 8
        emitted = self.events.take(lookup_keys)

        def find_positions(event: int) -> np.ndarray:
            return np.flatnonzero(emitted & event != 0)

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(positions, offsets))

        starts, stops = find_positions(WORD_EDGE).reshape(-1, 2).T
        word_counts = count_per_text(starts)
        spans = WordSpans(
            data, starts, stops - starts, np.repeat(np.arange(len(texts)), word_counts)
        )
        distinct_counts = np.bincount(
            spans.texts[spans.distinct()], minlength=len(texts)
        )
        capitals, continuations, symbols = (
            count_per_text(find_positions(event))
            for event in (CAPITAL, CONTINUATION, SYMBOL)
        )
        return pa.StructArray.from_arrays(
            [word_counts, distinct_counts, capitals, sizes - continuations, symbols],
            COUNT_FIELDS,
        )


class WordSpans:
    """Word spans in a shared buffer, each tagged with its text's index. Bytes are read in place in 8-byte chunks."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        text_indices: np.ndarray,
    ):
        self.starts = starts
        self.lengths = lengths
        self.texts = text_indices
        self._chunk_at = np.ndarray(
            len(data),
            "<u8",
            np.append(data, np.zeros(_CHUNK_BYTES, np.uint8)),
            strides=1,
        )
        self._heads = self._chunks(starts, lengths)
        self._shapes = (text_indices << 32 | lengths).astype(np.uint64)

    def distinct(self) -> np.ndarray:
        """Return the index of one span per distinct word in each text.

        Uses vectorized linear probing. In each round, one of the spans probing an empty slot claims it, spans equal
        to their slot's entry are resolved, and the rest advance to the next slot.
        """
        table = np.full(2 << len(self.starts).bit_length(), -1, np.int32)
        pending = np.arange(len(self.starts))
        slots = self.hashes().astype(np.int64)
        while len(pending):
            slots &= len(table) - 1
            empty = np.flatnonzero(table[slots] < 0)
            table[slots[empty]] = pending[empty]
            collisions = np.flatnonzero(~self._equal(pending, table[slots]))
            pending = pending[collisions]
            slots = slots[collisions] + 1
        return table[table >= 0]

    def hashes(self) -> np.ndarray:
        hashes = mix64(self._heads) + self._shapes
        if len(long_spans := np.flatnonzero(self.lengths > _CHUNK_BYTES)):
            chunks, byte_offsets, tail_starts = self._tails(long_spans)
            hashes[long_spans] += np.add.reduceat(
                mix64(chunks + byte_offsets.astype(np.uint64) * MIX_MULTIPLIERS[0]),
                tail_starts,
            )
        return mix64(hashes)

    def _equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        equal = (self._heads[left] == self._heads[right]) & (
            self._shapes[left] == self._shapes[right]
        )
        if len(
            unverified := np.flatnonzero(
                equal & (left != right) & (self.lengths[left] > _CHUNK_BYTES)
            )
        ):
            (left_chunks, _, tail_starts), (right_chunks, _, _) = self._tails(
                left[unverified]
            ), self._tails(right[unverified])
            equal[unverified] = np.logical_and.reduceat(
                left_chunks == right_chunks, tail_starts
            )
        return equal

    def _tails(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read every chunk after the first for the given multi-chunk spans.

        Returns the chunks, each chunk's byte offset within its span, and the index at which each span's chunks start.
        """
        counts = (self.lengths[spans] - 1) // _CHUNK_BYTES
        byte_offsets = _CHUNK_BYTES * ranges(np.ones_like(counts), counts)
        span_indices = np.repeat(spans, counts)
        chunks = self._chunks(
            self.starts[span_indices] + byte_offsets,
            self.lengths[span_indices] - byte_offsets,
        )
        return chunks, byte_offsets, sizes_to_offsets(counts)[:-1]

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._chunk_at[starts] & _PREFIX_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
