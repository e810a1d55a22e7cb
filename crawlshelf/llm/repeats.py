"""Exact substring deduplication using suffix arrays.

A window is a minimum-length substring of one document. In a suffix array sorted to that depth, identical windows share
a bucket, and all but the earliest are duplicates. The corpus does not fit in one task, so there are two stages:

1. Documents are sorted to colocate similar ones, and a suffix array is built for each block. This finds most
   duplicates, regardless of the number of copies.
2. Each remaining window is keyed by its anchor (minimizer), its minimum q-gram hash, which identical windows share.
   Spans of windows whose anchor occurs elsewhere are partitioned into blocks by anchor and compared with new suffix
   arrays.

Hashes are used only for partitioning; matches are verified on bytes. A skewed anchor with too much text for one block,
such as a phrase that occurs in many contexts, is salted across several blocks, and its remaining windows are compared
again under a finer key. Identical windows have their anchor at the same offset, and all windows in a range of offsets
overlap in a core region around it. The finer key is a hash of that core, and each further round halves the ranges.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.llm.batches import (
    binary,
    apply_in_chunks,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    iter_chunks,
    ranges,
    segment_sums,
)
from crawlshelf.llm.suffixes import build_suffix_array
from crawlshelf.llm.words import MIX_MULTIPLIERS
from crawlshelf.operators.sieve import bloom_prefilter
from crawlshelf.operators.skew import salted_join_with_counts
from crawlshelf.sources.scratch import materialize

BLOCK_BYTES = 1 << 18
BLOCKS_PER_ANCHOR = 4

# Document sort order. The last two columns only break ties between rows with the same id.
_SORT_COLUMNS = ["doc_id", "digest", "row"]
_DOCUMENT_SCHEMA = "doc_id long, digest long, row long, bytes binary"
_SPAN_SCHEMA = "start int, size int"


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from `text` every byte covered by a substring of `min_bytes` that also starts earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by offset. Returns one row per input row with `doc_id`, `n_bytes`, the
    maximal removed `spans` (zero-based start, size) and the `kept` bytes, which may start or end inside a multibyte
    character. `block_bytes` controls per-task memory and does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id are separate documents ordered by
    text hash, so one of several identical rows keeps its text. Long texts are searched in full across multiple
    blocks. Empty input yields no rows. Other columns are ignored.
    """
    if not 2 <= min_bytes <= block_bytes:
        raise ValueError("min_bytes must be between 2 and block_bytes")
    scanned_docs = materialize(_find_local_repeats(docs, min_bytes, block_bytes))
    cross_block_repeats = _find_cross_block_repeats(
        _get_candidate_spans(scanned_docs, min_bytes, block_bytes),
        min_bytes,
        block_bytes,
    )
    cross_block_repeats = materialize(
        cross_block_repeats.groupBy("row").agg(
            F.collect_list(F.struct("start", "size")).alias("distant")
        )
    )
    repeats = F.concat("repeats", F.coalesce("distant", F.array())).alias("repeats")
    return (
        scanned_docs.join(cross_block_repeats, "row", "left")
        .select("doc_id", "bytes", repeats)
        .mapInArrow(
            partial(_remove_spans, min_bytes),
            f"doc_id long, n_bytes long, spans array<struct<{_SPAN_SCHEMA}>>, kept binary",
        )
    )


def _find_local_repeats(docs: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Return each document with its within-block `repeats` and its other windows as same-anchor spans (`stretches`)."""
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    partition_keys = ["lowest", "digest", "doc_id"]
    return (
        docs.select(F.col("doc_id").cast("long"), content.alias("bytes"))
        .withColumn(
            "lowest",
            apply_in_chunks(
                partial(_min_gram_hashes, width), "bytes", "long", block_bytes
            ),
        )
        .withColumn("digest", F.xxhash64("bytes"))
        .repartitionByRange(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .select(
            "doc_id", "digest", F.monotonically_increasing_id().alias("row"), "bytes"
        )
        .mapInArrow(
            partial(_scan_blocks, width, block_bytes),
            f"{_DOCUMENT_SCHEMA}, repeats array<struct<{_SPAN_SCHEMA}>>, stretches array<struct<{_SPAN_SCHEMA}, anchor long>>",
        )
    )


def _find_shared_anchors(spans: DataFrame, width: int, block_bytes: int) -> DataFrame:
    """Return each `anchor` shared by multiple spans, with the span `count` and the number of salt buckets (`parts`)."""
    num_salts = F.ceil(
        F.sum(F.col("size") + width - 1) / (BLOCKS_PER_ANCHOR * block_bytes)
    ).alias("parts")
    return materialize(
        spans.groupBy("anchor")
        .agg(F.count("*").alias("count"), num_salts)
        .where("count > 1")
    )


def _get_candidate_spans(
    scanned_docs: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    """Return the spans that share an anchor with another span, along with their bytes."""
    spans = scanned_docs.select("row", F.inline("stretches"))
    shared_anchors = _find_shared_anchors(spans, width, block_bytes)
    span_list = F.collect_list(F.struct("start", "size", "anchor", "parts")).alias(
        "wanted"
    )
    spans_by_doc = materialize(
        salted_join_with_counts(spans, shared_anchors, ["anchor"])
        .groupBy("row")
        .agg(span_list)
    )
    return (
        scanned_docs.join(spans_by_doc, "row")
        .select(*_SORT_COLUMNS, "bytes", "wanted")
        .mapInArrow(
            partial(_extract_span_bytes, width),
            f"{_DOCUMENT_SCHEMA}, {_SPAN_SCHEMA}, anchor long, parts long",
        )
    )


def _find_cross_block_repeats(
    spans: DataFrame, width: int, block_bytes: int
) -> DataFrame:
    """Find duplicates across blocks, refining keys until all spans sharing a key have been compared in one block."""
    repeats_by_round, offsets_per_key = [], width
    while True:
        offsets_per_key = max(offsets_per_key // 2, 1)
        compared = materialize(
            _compare_spans(materialize(spans), width, block_bytes, offsets_per_key)
        )
        repeats_by_round.append(
            compared.where("anchor is null").select("row", "start", "size")
        )
        if (unresolved := compared.where("anchor is not null")).isEmpty():
            return reduce(DataFrame.union, repeats_by_round)
        shared_anchors = _find_shared_anchors(unresolved, width, block_bytes)
        spans = salted_join_with_counts(
            bloom_prefilter(unresolved, shared_anchors, "anchor"),
            shared_anchors,
            ["anchor"],
        )


def _compare_spans(
    spans: DataFrame, width: int, block_bytes: int, offsets_per_key: int
) -> DataFrame:
    """Return runs of duplicate windows (null `anchor`) and the other windows of salted anchors (refined `anchor`)."""
    total_bytes = spans.agg(F.sum(F.col("size") + width - 1)).first()[0] or 0
    salt = F.pmod(F.xxhash64("row", "start"), F.col("parts"))
    block_id = F.pmod(
        F.xxhash64("anchor", salt), F.lit(total_bytes // block_bytes + 1)
    ).alias("block")

    def find_block_repeats(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "ascending") for name in [*_SORT_COLUMNS, "start"]]
        )
        data, offsets = flatten_bytes(block["bytes"])

        def build_span_table(
            starts: np.ndarray,
            sizes: np.ndarray,
            span_bytes: pa.Array,
            anchors: pa.Array,
        ) -> pa.Table:
            span_indices = np.searchsorted(offsets, starts, "right") - 1
            starts = (
                starts - offsets[span_indices] + block["start"].to_numpy()[span_indices]
            ).astype(np.int32)
            columns = [
                *block.select(_SORT_COLUMNS).take(span_indices).columns,
                span_bytes,
                starts,
                sizes,
                anchors,
            ]
            return pa.table(
                columns, [*_SORT_COLUMNS, "bytes", "start", "size", "anchor"]
            )

        is_window = _window_starts(offsets, width)
        starts, sizes = _find_runs(
            is_duplicate := _mark_duplicate_windows(data, is_window, width)
        )
        repeats = build_span_table(
            starts,
            sizes,
            pa.nulls(len(starts), pa.binary()),
            pa.nulls(len(starts), pa.int64()),
        )
        is_unresolved = (
            is_window
            & ~is_duplicate
            & np.repeat(block["parts"].to_numpy() > 1, np.diff(offsets))
        )
        if not is_unresolved.any():
            return repeats
        starts, sizes, keys = _refine_spans(
            data, offsets, is_unresolved, width, offsets_per_key
        )
        span_bytes = binary(
            data[ranges(starts, sizes + width - 1)], sizes_to_offsets(sizes + width - 1)
        )
        return pa.concat_tables(
            [repeats, build_span_table(starts, sizes, span_bytes, keys)]
        )

    blocks = spans.select(block_id, *_SORT_COLUMNS, "start", "bytes", "parts").groupBy(
        "block"
    )
    return blocks.applyInArrow(
        find_block_repeats, f"{_DOCUMENT_SCHEMA}, {_SPAN_SCHEMA}, anchor long"
    )


def _refine_spans(
    data: np.ndarray,
    offsets: np.ndarray,
    is_unresolved: np.ndarray,
    width: int,
    offsets_per_key: int,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split windows into runs by anchor offset range and return each run's start, size and core hash."""
    hashes = _gram_hashes(data, width)[0]
    anchors = np.repeat(_compute_anchors(data, width)[offsets[:-1]], np.diff(offsets))
    anchor_positions = np.flatnonzero(hashes == anchors[: len(hashes)])
    windows = np.flatnonzero(is_unresolved)
    # A core starts where the last possible window in its offset range would start.
    core_starts = np.zeros(len(data), np.int64)
    core_starts[windows] = (
        windows
        + (anchor_positions[np.searchsorted(anchor_positions, windows)] - windows)
        % offsets_per_key
    )
    starts, sizes = _find_runs(is_unresolved, core_starts != np.roll(core_starts, 1))
    keys = (
        xxhash.xxh3_64_intdigest(data[pos : pos + width - offsets_per_key + 1]) >> 1
        for pos in core_starts[starts]
    )
    return starts, sizes, pa.array(keys, pa.int64())


def _scan_blocks(
    width: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["bytes"], block_bytes):
            docs = batch[chunk].sort_by([(name, "ascending") for name in _SORT_COLUMNS])
            data, offsets = flatten_bytes(docs["bytes"])
            is_window = _window_starts(offsets, width)
            is_duplicate = np.zeros(len(data), bool)
            anchors = np.zeros(len(data), np.int64)
            for block_start in range(0, len(data) - width + 1, block_bytes):
                block = data[block_start : block_start + block_bytes + width - 1]
                starts = slice(block_start, block_start + len(block) - width + 1)
                is_duplicate[starts] = _mark_duplicate_windows(
                    block, is_window[starts], width
                )
                anchors[starts] = _compute_anchors(block, width)
            # Spans never cross block boundaries, so the windows within a span are known to be distinct.
            breaks = anchors != np.roll(anchors, 1)
            breaks[::block_bytes] = True
            starts, sizes = _find_runs(is_window & ~is_duplicate, breaks)
            docs = docs.append_column(
                "repeats", _group_runs_by_document(offsets, *_find_runs(is_duplicate))
            )
            yield docs.append_column(
                "stretches",
                _group_runs_by_document(offsets, starts, sizes, anchor=anchors[starts]),
            )


def _mark_duplicate_windows(
    data: np.ndarray, is_window: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the windows that share a suffix bucket with an earlier window."""
    starts = np.flatnonzero(is_window)
    buckets = build_suffix_array(data, width)[1][starts]
    first_occurrence = np.full(len(data) + 1, len(data))
    np.minimum.at(first_occurrence, buckets, starts)
    is_duplicate = np.zeros_like(is_window)
    is_duplicate[starts] = first_occurrence[buckets] < starts
    return is_duplicate


def _extract_span_bytes(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["bytes"], BLOCK_BYTES):
            docs = batch[chunk]
            data, offsets = flatten_bytes(docs["bytes"])
            doc_indices, starts, sizes = _flatten_spans(docs["wanted"], offsets, width)
            span_bytes = binary(data[ranges(starts, sizes)], sizes_to_offsets(sizes))
            spans = docs["wanted"].flatten()
            columns = [
                *docs.select(_SORT_COLUMNS).take(doc_indices).columns,
                span_bytes,
                *spans.flatten(),
            ]
            yield pa.record_batch(
                columns, names=[*_SORT_COLUMNS, "bytes", *spans.type.names]
            )


def _remove_spans(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["bytes"]):
            docs = batch[chunk]
            data, offsets = flatten_bytes(docs["bytes"])
            _, starts, sizes = _flatten_spans(docs["repeats"], offsets, width)
            is_removed = np.zeros(len(data), bool)
            is_doc_start = np.zeros(len(data) + 1, bool)
            for start, stop in zip(starts.tolist(), (starts + sizes).tolist()):
                is_removed[start:stop] = True
            is_doc_start[offsets] = True
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_bytes": np.diff(offsets),
                    "spans": _group_runs_by_document(
                        offsets, *_find_runs(is_removed, is_doc_start[:-1])
                    ),
                    "kept": binary(
                        data[~is_removed],
                        sizes_to_offsets(segment_sums(~is_removed, offsets)),
                    ),
                }
            )


def _gram_hashes(data: np.ndarray, width: int) -> tuple[np.ndarray, int]:
    """Return the q-gram hash at each position, and q, the largest power of two no greater than `width / 2`."""
    gram_size = 8 if width >= 16 else 1
    hashes = np.ndarray(
        max(len(data) - gram_size + 1, 0), f"<u{gram_size}", data, strides=1
    ).astype(np.uint64)
    while 4 * gram_size <= width:
        next_hashes = hashes[gram_size:]
        hashes = hashes[: len(next_hashes)] * MIX_MULTIPLIERS[0]
        hashes ^= hashes >> 29
        hashes += next_hashes
        gram_size *= 2
    return (hashes * MIX_MULTIPLIERS[1]).view(np.int64), gram_size


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    min_hashes, bytes_covered = _gram_hashes(data, width)
    grams_covered = 1
    while bytes_covered < width:
        step = min(grams_covered, width - bytes_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        grams_covered = grams_covered + step
        bytes_covered = bytes_covered + step
    return min_hashes


def _min_gram_hashes(width: int, texts: pa.Array) -> pa.Array:
    """Return each text's minimum q-gram hash (MinHash). More similar texts are more likely to share it."""
    data, offsets = flatten_bytes(texts)
    hashes, gram_size = _gram_hashes(data, width)
    bounds = zip(offsets.tolist(), (offsets[1:] - gram_size + 1).tolist())
    return pa.array(
        [hashes[start:stop].min() if start < stop else 0 for start, stop in bounds],
        pa.int64(),
    )


def _window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    tail_sizes = np.minimum(np.diff(offsets), width - 1)
    is_window = np.ones(offsets[-1], bool)
    is_window[ranges(offsets[1:] - tail_sizes, tail_sizes)] = False
    return is_window


def _find_runs(
    mask: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of the runs of true values in `mask`, starting a new run at every break."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    if breaks is not None:
        continues_run[:-1] &= ~breaks
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, (np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts).astype(
        np.int32
    )


def _group_runs_by_document(
    offsets: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    """Group runs in the concatenated text into one list per document, with document-relative starts."""
    list_offsets = np.searchsorted(starts, offsets)
    starts = (starts - np.repeat(offsets[:-1], np.diff(list_offsets))).astype(np.int32)
    return to_list_array(
        pa.StructArray.from_arrays(
            [starts, sizes, *extra_fields.values()], ["start", "size", *extra_fields]
        ),
        list_offsets,
    )


def _flatten_spans(
    spans_by_doc: pa.Array, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index of each span of windows, and its byte offset and size in the concatenated text."""
    doc_indices = np.repeat(
        np.arange(len(spans_by_doc)), pc.list_value_length(spans_by_doc).to_numpy()
    )
    spans = spans_by_doc.flatten()
    return (
        doc_indices,
        offsets[doc_indices] + spans.field("start").to_numpy(),
        spans.field("size").to_numpy() + width - 1,
    )
