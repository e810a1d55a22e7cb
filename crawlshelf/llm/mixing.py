"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source's target is a multiple of its size. The integer part of that multiple is the guaranteed number of copies of
each document. For the fractional part, each document gets an inclusion probability and is ranked by its random odds
divided by its inclusion odds. Documents are sampled in rank order, up to the cutoff at which the cumulative word
count is closest to the target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions.columns import expand_struct
from crawlshelf.llm.words import WORD
from crawlshelf.operators.running import build_ordered_groups, row_number, running_sum
from crawlshelf.operators.skew import salted_join
from crawlshelf.sources.scratch import materialize

# Word count at which the default preference is 0.5, halfway between a fragment and a full text.
FRAGMENT_WORDS = 100


def add_sampling_columns(
    docs: DataFrame, seed: int = 0, preference: Column | None = None
) -> DataFrame:
    """Add or replace `size` (word count), `draw` (deterministic uniform value) and `preference` (clamped to [0, 1]).

    Within a source, documents with a higher preference are more likely to be sampled. The default favours full texts
    over fragments. The draw is a seeded hash of `doc_id` and `text`, so identical rows are sampled together.
    """
    sized_docs = docs.withColumn(
        "size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    )
    if preference is None:
        preference = F.col("size") / (F.col("size") + FRAGMENT_WORDS)
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    return sized_docs.withColumns(
        {
            "draw": draw,
            "preference": F.least(F.greatest(preference, F.lit(0.0)), F.lit(1.0)),
        }
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    numbered = (
        build_ordered_groups(sources, [], [F.isnull("source"), "source"])
        .add(place=row_number())
        .rows
    )
    weights = F.lit([float(weight) for weight in pattern])
    return numbered.select(
        "source",
        weights[((F.col("place") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


@dataclass(frozen=True)
class MixPlan:
    """Per-source sampling targets and rank cutoffs. Created by `plan_mix`."""

    sources: DataFrame

    def allot(self, docs: DataFrame) -> DataFrame:
        """Add or replace `source_size`, `target` and `copies` on the output of `add_sampling_columns`."""
        is_sampled = F.coalesce(_sampling_rank() <= F.col("cutoff"), F.lit(False))
        copies = F.when(
            F.col("doc.size") > 0, F.col("certain") + is_sampled.cast("int")
        ).otherwise(0)
        new_columns = {
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "copies": copies.cast("int"),
        }
        return expand_struct(_join_sources(docs, self.sources), "doc", **new_columns)

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy of a document and a zero-based `copy` index.

        `docs` must have the columns from `add_sampling_columns`.
        """
        exploded = self.allot(docs).withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies")))
        )
        return exploded.where("copy < copies")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_repeats: float = 2.0,
) -> MixPlan:
    """Allocate `total_ratio` times the total word count across sources according to `weights` (source, weight).

    Each target is capped at `max_repeats` times the source's size, and the excess is redistributed by weight. Each
    source's sampled word count is within half a document of its target, counting identical rows as one document. A
    null source is treated like any other. Sources without a positive weight and documents without words are never
    sampled. Documents are never truncated, rank ties are included or excluded together, and empty input produces an
    empty mix.

    `docs` must have the columns from `add_sampling_columns`. It is scanned several times, so it should be a
    materialized table without the text column.
    """
    docs = docs.select("source", "size", "draw", "preference")
    sources = materialize(
        _compute_source_targets(docs, weights, total_ratio, max_repeats)
    )
    eligible = _join_sources(docs, sources).where("doc.size > 0 and fraction > 0")
    ranks = eligible.groupBy("key", "remainder", _sampling_rank().alias("rank")).agg(
        F.sum("doc.size").alias("words")
    )
    cutoffs = (
        build_ordered_groups(materialize(ranks), ["key"], ["rank"])
        .add(reached=running_sum(F.col("words")))
        .rows.where("reached - words / 2 <= remainder")
        .groupBy("key")
        .agg(F.max("rank").alias("cutoff"))
    )
    return MixPlan(materialize(sources.join(cutoffs, "key", "left")))


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, total_ratio: float, max_repeats: float
) -> DataFrame:
    size = F.col("source_size")
    weight = F.col("weight")
    mean_preference = F.try_divide(
        F.sum(F.col("preference").cast("decimal(10,9)") * F.col("size")), F.sum("size")
    )
    sizes = docs.groupBy(_null_safe_join_key()).agg(
        F.sum("size").alias("source_size"),
        mean_preference.cast("double").alias("usual"),
    )
    positive_weights = (
        weights.where(weight > 0)
        .groupBy(_null_safe_join_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = materialize(sizes.join(positive_weights, "key", "left"))
    budget = total_ratio * (sources.agg(F.sum(size)).first()[0] or 0)

    # Water-filling: sources reach their cap in order of size / weight. Assuming the wrong number of capped sources
    # underestimates the words per unit weight left for the rest, so the maximum over all choices is the correct value.
    cumulative = build_ordered_groups(
        sources.where(weight > 0), [], [size / weight, "key"]
    ).add(
        size_so_far=running_sum(size),
        weight_from_here=running_sum(weight, backward=True),
    )
    remaining_budget = budget - max_repeats * (F.col("size_so_far") - size)
    words_per_weight = (
        cumulative.rows.agg(
            F.max(remaining_budget / F.col("weight_from_here"))
        ).first()[0]
        or 0.0
    )
    target = F.least(
        words_per_weight * F.coalesce(weight, F.lit(0.0)), float(max_repeats) * size
    )
    full_copies = F.floor(F.coalesce(F.try_divide(target, size), F.lit(0.0)))
    remainder = target - full_copies * size
    return sources.withColumns(
        {
            "target": target,
            "certain": full_copies,
            "remainder": remainder,
            "fraction": F.try_divide(remainder, size),
        }
    )


def _sampling_rank() -> Column:
    """Return the Pareto sampling rank: random odds divided by inclusion odds.

    The inclusion probability is f + f(1 - f)d, where f is the source's sampling fraction and d is the document's
    preference minus the source's size-weighted mean. It lies between 0 and 1 and meets the target in expectation.
    """
    fraction = F.col("fraction")
    draw = F.col("doc.draw")
    delta = F.col("doc.preference") - F.col("usual")
    p_include = fraction * (1 + (1 - fraction) * delta)
    p_exclude = (1 - fraction) * (1 - fraction * delta)
    return draw / (1 - draw) * F.try_divide(p_exclude, p_include)


def _null_safe_join_key() -> Column:
    """Wrap `source` in a struct so that null sources match in joins."""
    return F.struct("source").alias("key")


def _join_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    return salted_join(
        docs.select(_null_safe_join_key(), F.struct("*").alias("doc")), sources, ["key"]
    )
