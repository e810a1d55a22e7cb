"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets a small set of half keys, each built from a few minhashes. Every pair of half keys is the key of
one hash table, so 48 minhashes cover 120 tables, where standard banding would need 720. Documents that collide in a
table are candidates and are verified on their full shingle sets. With the defaults, the false negative probability
is 0.000006 at similarity 0.85 and 0.0002 at 0.8.

Candidate pairs are never materialized. Each bucket's pivot is the member whose half keys are most frequent, and all
buckets with the same pivot form a candidate group. A task verifies one group and emits only its connected components.
Groups too large for one task are split into blocks, with the pivot replicated to each. A second pass across blocks is
needed only for members that are not yet connected to the pivot and share enough shingles with the group to possibly
have a match. These are shuffled as their symmetric difference from the pivot, so thousands fit in one task.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions.columns import to_comparable
from crawlshelf.llm.batches import (
    apply_in_chunks,
    to_matrix,
    from_matrix,
    sizes_to_offsets,
    ranges,
    segment_sums,
)
from crawlshelf.llm.words import mix64, build_shingle_sets, tokenize_texts
from crawlshelf.operators.graph import connected_components
from crawlshelf.operators.sieve import BloomFilter
from crawlshelf.operators.skew import (
    salted_join_with_counts,
    first_per_group,
    salted_join,
)
from crawlshelf.sources.scratch import materialize, materialize_with_cleanup

BLOCK_SHINGLES = 200_000
# Fixed overhead added to each member's shingle count, which also bounds the number of members per block.
MEMBER_WEIGHT = 1_000
# Number of precomputed hashes that fit in the memory a task needs to compute one shingle from text.
HASHES_PER_SHINGLE = 4
PREFIX_MARGIN = 8

_COMPONENT_SCHEMA = "pivot long, member long, doc_id long, root long, tied boolean"
_VERIFICATION_SCHEMA = f"{_COMPONENT_SCHEMA}, n_shingles long, halves array<long>, prefix array<long>, changes array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Two texts match if their word shingle sets have at least `percent` Jaccard similarity."""

    percent: int = 80
    shingle_words: int = 5
    half_keys: int = 16
    hashes_per_half: int = 3

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the distinct shingle count, shingle set fingerprint and half keys of each text."""
        shingle_sets = build_shingle_sets(tokenize_texts(texts), self.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            mix64(
                np.arange(1, self.half_keys * self.hashes_per_half + 1, dtype=np.uint64)
            )
            | 1
        )
        minhashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        half_keys = np.zeros((len(shingle_sets), self.half_keys), np.uint64)
        half_keys[sizes > 0] = (
            mix64(minhashes)
            .reshape(self.half_keys, self.hashes_per_half, len(starts))
            .sum(1)
            .T
        )
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
            pa.binary(),
        )
        columns = [sizes, fingerprints, from_matrix(half_keys.view(np.int64))]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "halves"]
        )

    def verify(self, members: pa.Table) -> pa.Table:
        """Verify one block of candidates on their full texts and merge matches into components.

        If the group is split across blocks, each member also gets `changes`, the symmetric difference between its
        shingles and the pivot's, and `prefix`, its first few shingles that are not in the pivot.
        """
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in build_shingle_sets(
                tokenize_texts(members["text"]), self.shingle_words
            )
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        pivot = shingle_sets[members["tied"].to_numpy().argmax()]
        prefixes = diffs = [None] * len(shingle_sets)
        if members["is_split"][0].as_py():
            non_pivot_shingles = [
                shingles[~np.isin(shingles, pivot, assume_unique=True)]
                for shingles in shingle_sets
            ]
            prefix_lengths = sizes * (100 - self.percent) // 100 + 1 + PREFIX_MARGIN
            prefixes = [
                shingles[:length]
                for shingles, length in zip(non_pivot_shingles, prefix_lengths)
            ]
            diffs = [
                np.setxor1d(shingles, pivot, assume_unique=True)
                for shingles in shingle_sets
            ]
        columns = self._united(members, shingle_sets, sizes) | {
            "n_shingles": sizes,
            "halves": members["halves"],
        }
        list_type = pa.list_(pa.int64())
        return pa.table(
            columns
            | {
                "prefix": pa.array(prefixes, list_type),
                "changes": pa.array(diffs, list_type),
            }
        )

    def verify_changes(self, members: pa.Table) -> pa.Table:
        """Verify one block of candidates on their `changes` and merge matches into components.

        This is exact because two shingle sets have the same symmetric difference as their `changes`.
        """
        diffs = [diff.values.to_numpy() for diff in members["changes"]]
        return pa.table(self._united(members, diffs, members["n_shingles"].to_numpy()))

    def _united(
        self, members: pa.Table, hash_sets: list[np.ndarray], sizes: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute each member's component `root` and whether it is connected to the pivot (`tied`).

        Members already marked `tied` start in the same component.
        """
        lengths = np.array([len(hashes) for hashes in hash_sets])
        half_keys = to_matrix(members["halves"]).T.copy()
        offsets = sizes_to_offsets(lengths)
        encoded = pa.array(np.concatenate(hash_sets)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        in_member = np.zeros(len(encoded.dictionary), bool)
        labels = np.where(members["tied"].to_numpy(), -1, np.arange(len(hash_sets)))
        for member in range(1, len(hash_sets)):
            shares_bucket = (half_keys[:, :member] == half_keys[:, member, None]).sum(
                0, dtype=np.int16
            ) >= 2
            candidates = np.flatnonzero(
                shares_bucket & (labels[:member] != labels[member])
            )
            in_member[member_codes := codes[offsets[member] : offsets[member + 1]]] = (
                True
            )
            overlap = segment_sums(
                in_member[codes[ranges(offsets[candidates], lengths[candidates])]],
                sizes_to_offsets(lengths[candidates]),
            )
            in_member[member_codes] = False
            total_size = sizes[member] + sizes[candidates]
            diff_size = lengths[member] + lengths[candidates] - 2 * overlap
            if len(
                matches := candidates[
                    100 * (total_size - diff_size)
                    >= self.percent * (total_size + diff_size)
                ]
            ):
                merged_labels = np.append(labels[matches], labels[member])
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        roots = np.full(len(hash_sets) + 1, np.iinfo(np.int64).max)
        np.minimum.at(roots, labels, members["doc_id"].to_numpy())
        id_columns = {name: members[name] for name in ("pivot", "member", "doc_id")}
        return id_columns | {"root": roots[labels], "tied": labels < 0}


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the connected component. Texts that are null or have no words match nothing.
    Rows that share an id are treated as one document, with the matches of all their texts. Rows with a null id have
    no matches or component and are kept. The similarity threshold is inclusive, and long texts are not truncated.
    Empty input returns no rows, and other columns are ignored. `block_shingles` controls per-task memory and does
    not affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text"
    )
    sketch = apply_in_chunks(
        similarity.sketch,
        "text",
        "n_shingles long, fingerprint binary, halves array<long>",
    )
    sketches = materialize(
        texts.withColumn("sketch", sketch).select("doc_id", "digest", "sketch.*")
    )
    valid_sketches = sketches.where("doc_id is not null and n_shingles > 0")
    unique_sketches = first_per_group(
        valid_sketches, ["fingerprint"], ["doc_id", "digest"], count=F.count("*")
    )
    unique_sketches = materialize(
        unique_sketches.withColumn("member", F.monotonically_increasing_id())
    )

    representatives = unique_sketches.where("count > 1").select(
        "fingerprint", "count", F.col("doc_id").alias("root")
    )
    exact_matches = salted_join_with_counts(
        valid_sketches.select("fingerprint", "doc_id"), representatives, ["fingerprint"]
    )
    edges = exact_matches.select("doc_id", "root").union(
        _find_verified_edges(unique_sketches, texts, similarity, block_shingles)
    )
    components = connected_components(
        edges.toDF("src", "dst").where("src != dst")
    ).toDF("doc_id", "component")
    return (
        salted_join(
            sketches.select("doc_id", "digest", "n_shingles"),
            components,
            ["doc_id"],
            "left",
        )
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.equal_null("doc_id", "component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` kept by `near_duplicate_groups`, with all columns and identical rows deduplicated."""
    dropped_ids = materialize_with_cleanup(
        docs.sparkSession,
        lambda: near_duplicate_groups(docs, similarity)
        .where("not kept")
        .select("doc_id")
        .distinct(),
    )
    retained_docs = salted_join(
        docs.select("doc_id", F.struct("*").alias("doc")),
        dropped_ids,
        ["doc_id"],
        "left_anti",
    )
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return retained_docs.select("doc.*")
    # Comparing whole rows shuffles their texts, so skip it for rows whose id is known to be unique.
    bloom_filter = BloomFilter(duplicate_ids)
    candidates = bloom_filter.candidates(retained_docs).withColumn(
        "content", to_comparable(F.col("doc"), docs.schema)
    )
    return (
        bloom_filter.others(retained_docs)
        .select("doc.*")
        .union(candidates.dropDuplicates(["content"]).select("doc.*"))
    )


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return (`pivot`, `member`) rows, reassigning each pivot's members to the top-ranked pivot of its own buckets."""
    bucket_pivots = materialize(_find_bucket_pivots(sketches))
    pivot_mapping = bucket_pivots.groupBy(F.col("member").alias("pivot")).agg(
        F.max("pivot")["member"].alias("heir")
    )
    reassigned = salted_join(
        bucket_pivots.withColumn("pivot", F.col("pivot.member")),
        pivot_mapping,
        ["pivot"],
    )
    return reassigned.select(
        F.col("heir").alias("pivot"),
        F.explode(F.array("member", "heir")).alias("member"),
    ).distinct()


def _find_bucket_pivots(sketches: DataFrame) -> DataFrame:
    """Pair each `member` with the `pivot` of each of its buckets. Unique half keys cannot collide and are skipped."""
    half_keys = sketches.select("member", F.explode("halves").alias("half"))
    shared_half_keys = materialize(half_keys.groupBy("half").count().where("count > 1"))
    halves_col = F.col("halves")
    bucket_keys = F.transform(
        halves_col,
        lambda x, i: F.transform(F.slice(halves_col, 1, i), lambda y: F.xxhash64(x, y)),
    )
    entries = materialize(
        salted_join_with_counts(half_keys, shared_half_keys, ["half"])
        .groupBy("member")
        .agg(
            F.sort_array(F.collect_list("half")).alias("halves"),
            F.sum("count").alias("typicality"),
        )
    ).select("member", "typicality", F.explode(F.flatten(bucket_keys)).alias("key"))
    pivot = F.max(F.struct("typicality", "member")).alias("pivot")
    buckets = materialize(
        entries.groupBy("key")
        .agg(pivot, F.count("*").alias("count"))
        .where("count > 1")
    )
    return (
        salted_join_with_counts(entries.drop("typicality"), buckets, ["key"])
        .select("pivot", "member")
        .distinct()
    )


def _find_verified_edges(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return (`doc_id`, `root`) edges that span the connected components of the verified candidate pairs."""
    groups = materialize(_build_candidate_groups(sketches))
    candidates = sketches.join(groups.select("member").distinct(), "member")
    candidate_texts = BloomFilter(candidates.select("doc_id", "digest")).candidates(
        texts
    )
    unique_texts = candidate_texts.dropDuplicates(["doc_id", "digest"])
    candidate_docs = materialize(
        candidates.join(unique_texts, ["doc_id", "digest"]).select(
            "member", "doc_id", "n_shingles", "halves", "text"
        )
    )
    member_sizes = groups.join(candidate_docs.select("member", "n_shingles"), "member")
    weight = F.col("n_shingles") + MEMBER_WEIGHT
    block_counts = member_sizes.groupBy("pivot").agg(
        _block_count(weight, block_shingles).alias("blocks")
    )
    split_groups = materialize(block_counts.where("blocks > 1"))
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_pivot = F.col("member") == F.col("pivot")
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_block_id(num_blocks))
    )
    block_assignments = salted_join(groups, split_groups, ["pivot"], "left").select(
        "pivot",
        "member",
        is_pivot.alias("tied"),
        (num_blocks > 1).alias("is_split"),
        F.explode(block_ids).alias("block"),
    )
    blocks = block_assignments.join(
        candidate_docs.drop("n_shingles"), "member"
    ).groupBy("pivot", "block")
    block_results = materialize(
        blocks.applyInArrow(
            lambda members: similarity.verify(members), _VERIFICATION_SCHEMA
        )
    )
    edges = block_results.select("doc_id", "root")
    if split_groups.isEmpty():
        return edges
    cross_block_candidates = _apply_prefix_filter(
        block_results.where("prefix is not null"), similarity.percent
    )
    block_pairs = _replicate_across_blocks(
        cross_block_candidates, HASHES_PER_SHINGLE * block_shingles
    ).groupBy("pivot", "low", "high")
    return edges.union(
        block_pairs.applyInArrow(
            lambda members: similarity.verify_changes(members), _COMPONENT_SCHEMA
        ).select(edges.columns)
    )


def _apply_prefix_filter(block_results: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop members that cannot match any other member of their group. The prefix filter has no false negatives.

    Shingles are ordered by hash, with the pivot's last. A set's prefix length is the number of shingles a match may
    be missing plus PREFIX_MARGIN + 1, so similar sets share at least PREFIX_MARGIN + 1 prefix shingles. A member
    cannot reach that overlap if more of its prefix shingles are unique to it than a match may be missing.
    """
    unique_counts = (
        block_results.select(
            "pivot", "member", "n_shingles", F.explode("prefix").alias("shingle")
        )
        .groupBy("pivot", "shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in ("member", "n_shingles")),
        )
        .where("holders = 1")
        .groupBy("pivot", "member", "n_shingles")
        .agg(F.count("*").alias("own"))
    )
    cannot_match = 100 * F.col("own") > (100 - threshold_percent) * F.col("n_shingles")
    pruned_members = materialize(
        unique_counts.where(cannot_match).select("pivot", "member")
    )
    return materialize(
        block_results.drop("root", "prefix").join(
            pruned_members, ["pivot", "member"], "left_anti"
        )
    )


def _replicate_across_blocks(members: DataFrame, block_hashes: int) -> DataFrame:
    """Replicate rows so each block of members not connected to the pivot is paired with every block in its group.

    Members already connected to the pivot (`tied`) do not need to be compared with each other.
    """
    is_connected = F.col("tied")
    unconnected_blocks = F.col("loose_blocks")
    connected_blocks = F.col("tied_blocks")
    weight = F.size("changes") + F.size("halves")
    block_counts = members.groupBy("pivot").agg(
        _block_count(F.when(is_connected, 0).otherwise(weight), block_hashes).alias(
            "loose_blocks"
        ),
        _block_count(F.when(is_connected, weight).otherwise(0), block_hashes).alias(
            "tied_blocks"
        ),
    )
    block_id = F.when(
        is_connected, unconnected_blocks + _block_id(connected_blocks)
    ).otherwise(_block_id(unconnected_blocks))
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(is_connected, unconnected_blocks).otherwise(
            unconnected_blocks + connected_blocks
        )
        - 1,
    )
    return (
        salted_join(
            members, materialize(block_counts.where(unconnected_blocks > 0)), ["pivot"]
        )
        .select(
            *members.columns,
            block_id.alias("own"),
            F.explode(paired_block_ids).alias("met"),
        )
        .withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")})
    )


def _block_count(weight: Column, capacity: int) -> Column:
    return F.ceil(F.sum(weight) / capacity)


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("member"), num_blocks)
