"""SentencePiece encoding and decoding, using suffix arrays to match pieces.

The distinct words in a batch are concatenated and indexed with a suffix array. A binary search finds all occurrences
of each vocabulary piece, and each occurrence becomes a lattice edge between two byte positions. The edges are sorted
by position and relaxed, vectorized across words, to find the best path through each word.

In a unigram model, any edge may follow any other. In a BPE model, two pieces may be adjacent only if BPE encodes their
concatenation as the same two pieces. Exactly one path satisfies this constraint, and it is the BPE tokenization.
"""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.llm.batches import (
    binary,
    apply_in_chunks,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    iter_chunks,
    ranges,
)
from crawlshelf.llm.suffixes import build_suffix_array

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
BATCH_BYTES = 4 << 20
INDEX_BYTES = 1 << 17
# Size of the per-task cache of BPE pair compatibility checks. A prime size reduces hash collisions.
PAIR_SLOTS = 2_000_003

_UNREACHED = float("-inf")


class Vocabulary:
    """A SentencePiece vocabulary indexed by token id.

    `pieces` uses literal spaces, with None for control and byte pieces. `byte_ids` maps each byte to its fallback id.
    """

    def __init__(
        self,
        pieces: Sequence[str | None],
        scores: Sequence[float],
        byte_ids: Sequence[int],
        by_merges: bool,
    ):
        self.pieces, self.by_merges = pieces, by_merges
        self.scores = np.array(scores)
        self.byte_ids = np.array(byte_ids)
        self.score_of = {piece: score for piece, score in zip(pieces, scores) if piece}
        spellings = [(piece or "").encode() for piece in pieces]
        for byte, token_id in enumerate(byte_ids):
            spellings[token_id] = bytes([byte])
        self.spellings = pa.array(spellings, pa.binary())
        self.sizes = np.array([len(encoded) for encoded in spellings])
        sorted_pieces = sorted(
            (spellings[token_id], token_id)
            for token_id, piece in enumerate(pieces)
            if piece
        )
        self.searched_ids = np.array([token_id for _, token_id in sorted_pieces])
        # 0xFF never occurs in UTF-8, so all suffixes that start with a piece sort between these two bounds.
        self.upper_bounds = np.array(
            [encoded + b"\xff" for encoded, _ in sorted_pieces]
        )
        self.lower_bounds = np.array(
            [encoded for encoded, _ in sorted_pieces], self.upper_bounds.dtype
        )
        # A character boundary is a word boundary if the byte pair spanning it does not occur in any piece.
        self.ends_word = np.arange(1 << 16) & 0xC0 != 0x80
        self.ends_word[
            _byte_pairs(np.frombuffer(b"\xff".join(spellings), np.uint8))
        ] = False

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, from TOKENIZER_DIR by default. It must be lossless: byte fallback, no normalization."""
        model = sentencepiece.SentencePieceProcessor(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "A  ﬁ\n"
        if not all(map(model.is_byte, byte_ids)) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", SPACE_MARK):
            raise ValueError(
                "the model must have byte fallback, add a leading space and leave text as it is"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = [
            (
                None
                if any(check(token_id) for check in special_checks)
                else model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            )
            for token_id in range(len(model))
        ]
        scores = [model.get_score(token_id) for token_id in range(len(model))]
        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        return cls(
            pieces,
            scores,
            byte_ids,
            by_merges=all(score.is_integer() for score in scores),
        )

    def stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether applying BPE merges to the concatenation of two pieces yields the same two pieces."""
        left_piece = self.pieces[left_id] or ""
        right_piece = self.pieces[right_id] or ""
        get_score = self.score_of.get
        symbols = list(left_piece + right_piece)
        scores = [
            get_score(left + right, _UNREACHED)
            for left, right in zip(symbols, symbols[1:])
        ]
        boundary = len(left_piece) - 1
        while scores and (best_score := max(scores)) > _UNREACHED:
            if (pos := scores.index(best_score)) == boundary:
                return False
            boundary -= pos < boundary
            symbols[pos] += symbols.pop(pos + 1)
            del scores[pos]
            if pos:
                scores[pos - 1] = get_score(symbols[pos - 1] + symbols[pos], _UNREACHED)
            if pos < len(scores):
                scores[pos] = get_score(symbols[pos] + symbols[pos + 1], _UNREACHED)
        return len(symbols) == bool(left_piece) + bool(right_piece)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` and add or replace `token_ids`. Null text yields null, and empty text yields an empty array.

    The ids match the SentencePiece library, except that a literal U+2581 is encoded as bytes instead of being treated
    as a space, so that every text round-trips. Invalid UTF-8 is replaced with U+FFFD. Ties between unigram paths go to
    the path with the longest final piece. Rows are encoded independently and without truncation, so duplicate rows get
    the same ids and empty input yields no rows. Other columns are preserved.
    """
    ids = apply_in_chunks(
        _Encoder(vocabulary).encode,
        F.make_valid_utf8("text"),
        "array<int>",
        BATCH_BYTES,
    )
    return docs.withColumn("token_ids", ids)


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `encode`, but also decode in the same pass and add or replace `intact`, true if the text round-trips."""
    encoder = _Encoder(vocabulary)

    def check_round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        intact = pc.equal(
            _decode_batch(vocabulary.spellings, ids), texts.cast(pa.binary())
        )
        return pa.StructArray.from_arrays(
            [ids, pc.coalesce(intact, texts.is_null())], ["ids", "intact"]
        )

    result = apply_in_chunks(
        check_round_trip,
        F.make_valid_utf8("text"),
        "ids array<int>, intact boolean",
        BATCH_BYTES,
    )
    output_columns = {
        "token_ids": F.col("token_ids.ids"),
        "intact": F.col("token_ids.intact"),
    }
    return docs.withColumn("token_ids", result).withColumns(output_columns)


def decode_token_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, skipping control, null and out-of-vocabulary ids. Invalid UTF-8 becomes U+FFFD."""
    decoded = apply_in_chunks(
        partial(_decode_batch, vocabulary.spellings), token_ids, "binary", 1 << 19
    )
    return F.make_valid_utf8(decoded.cast("string"))


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @cached_property
    def verdicts(self) -> np.ndarray:
        """Direct-mapped cache of `stay_apart` results. Each occupied slot holds `2 * pair_key + result`."""
        return np.full(PAIR_SLOTS, -1)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self.vocabulary.ends_word[_byte_pairs(data)]
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary(data, word_offsets).dictionary_encode()
        path_chunks = [
            self._best_paths(*flatten_bytes(words.dictionary[chunk]))
            for chunk in iter_chunks(words.dictionary, INDEX_BYTES)
        ]
        paths = (
            pa.chunked_array(path_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        ids = to_list_array(
            paths.values,
            paths.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )
        return pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids

    def _best_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return each word's token ids by relaxing edges from left to right, then backtracking from the end."""
        vocabulary = self.vocabulary
        best_scores = np.full(len(data) + 1, _UNREACHED)
        last_ids = np.full(len(data) + 1, vocabulary.byte_ids[0])
        best_scores[0] = 0
        for starts, stops, piece_ids in self._waves(data, offsets):
            if vocabulary.by_merges:
                selected = self._may_follow(last_ids[starts], piece_ids)
            else:
                path_scores = best_scores[starts] + vocabulary.scores[piece_ids]
                np.maximum.at(best_scores, stops, path_scores)
                selected = np.flatnonzero(path_scores == best_scores[stops])[::-1]
            last_ids[stops[selected]] = piece_ids[selected]
        path = []
        pos = len(data)
        sizes = vocabulary.sizes[last_ids].tolist()
        while pos:
            path.append(pos)
            pos -= sizes[pos]
        stops = np.array(path[::-1])
        return to_list_array(
            last_ids[stops].astype(np.int32), np.searchsorted(stops, offsets, "right")
        )

    def _may_follow(
        self, previous_ids: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        vocab_size = len(self.vocabulary.pieces)
        pair_keys = previous_ids * vocab_size + piece_ids
        entries = self.verdicts[pair_keys % PAIR_SLOTS]
        if (is_miss := entries >> 1 != pair_keys).any():
            new_keys, inverse = np.unique(pair_keys[is_miss], return_inverse=True)
            new_entries = 2 * new_keys + [
                self.vocabulary.stay_apart(*divmod(key, vocab_size))
                for key in new_keys.tolist()
            ]
            self.verdicts[new_keys % PAIR_SLOTS], entries[is_miss] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).nonzero()[0]

    def _waves(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of within-word edges (starts, stops, piece ids), each depending only on earlier batches.

        A position that no edge spans lies on every path, so the search restarts there as if from position 0.
        Very long words are indexed in multiple chunks.
        """
        depth = self.vocabulary.upper_bounds.itemsize
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        for chunk_start in range(0, len(data), INDEX_BYTES):
            context_start = max(0, chunk_start - 2 * depth)
            starts, piece_ids = self._occurrences(
                data[context_start : chunk_start + INDEX_BYTES + depth], depth
            )
            starts += context_start
            stops = starts + self.vocabulary.sizes[piece_ids]
            stops[stops > word_ends[starts]] = 0
            is_segment_start = starts >= np.append(0, np.maximum.accumulate(stops)[:-1])
            segment_starts = np.maximum.accumulate(starts * is_segment_start)
            edge_indices = np.flatnonzero(
                (stops > chunk_start) & (stops <= chunk_start + INDEX_BYTES)
            )
            sort_keys = np.sort(
                (stops - np.maximum(segment_starts, chunk_start))[edge_indices] << 32
                | edge_indices
            )
            edges = np.stack(
                [starts * (starts > segment_starts), stops, piece_ids]
            ).take(sort_keys & 0xFFFFFFFF, axis=1)
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(sort_keys >> 32)) + 1, len(sort_keys)]
            ):
                yield edges[:, start:end]

    def _occurrences(
        self, data: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece match, sorted by start. Unknown characters use byte fallback."""
        vocabulary = self.vocabulary
        suffixes = build_suffix_array(data, depth)[0]
        prefixes = (
            sliding_window_view(np.pad(data, (0, depth)), depth)[suffixes]
            .view(f"S{depth}")
            .ravel()
        )
        first_match = np.searchsorted(prefixes, vocabulary.lower_bounds)
        counts = np.searchsorted(prefixes, vocabulary.upper_bounds) - first_match
        starts = suffixes[ranges(first_match, counts)]
        piece_ids = np.repeat(vocabulary.searched_ids, counts)

        char_indices = np.cumsum(data & 0xC0 != 0x80)
        is_known = np.zeros(len(data) + 1, bool)
        is_known[
            char_indices[
                starts[
                    char_indices[starts]
                    == char_indices[starts + vocabulary.sizes[piece_ids] - 1]
                ]
            ]
        ] = True
        fallback_starts = np.flatnonzero(~is_known[char_indices])
        edges = np.append(starts, fallback_starts) << 32 | np.append(
            piece_ids, vocabulary.byte_ids[data[fallback_starts]]
        )
        edges.sort()
        return edges >> 32, edges & 0xFFFFFFFF


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _decode_batch(spellings: pa.Array, token_ids: pa.Array) -> pa.Array:
    ids = token_ids.flatten()
    is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(spellings)))
    data, offsets = flatten_bytes(spellings.take(pc.if_else(is_known, ids, None)))
    texts = binary(
        data,
        offsets[
            sizes_to_offsets(
                pc.fill_null(pc.list_value_length(token_ids), 0).to_numpy()
            )
        ],
    )
    texts = pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )
    return pc.if_else(token_ids.is_valid(), texts, None)
