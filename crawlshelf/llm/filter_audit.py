"""Audit the overlap between document filters and what each one removes under every filter order.

Texts are scanned once, and each document is reduced to the set of filters it fails. What a step removes depends
only on its filter and the set of preceding filters, so the metrics for all orders derive from counts of these sets.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlshelf.functions.columns import is_true
from crawlshelf.llm.transducer import SYMBOLS, Transducer
from crawlshelf.sources.local import literal_rows
from crawlshelf.sources.scratch import materialize

# Maps each filter's letter to its failure condition on the output of `compute_document_signals`.
STANDARD_FILTERS = {
    "A": "words < 100",
    "B": "100 * distinct_words < 80 * words",
    "C": "100 * capitals > 10 * code_points",
    "D": "symbols > 0",
    "E": "is_copy",
}
# The report has a row for each step of each order: 35,280 per part for seven filters.
MAX_FILTERS = 7


def compute_document_signals(
    docs: DataFrame, part: str = "lang", symbols: str = SYMBOLS
) -> DataFrame:
    """Return `doc_id`, `part`, the transducer's counts for `text` and an `is_copy` flag for each row.

    A row is a duplicate if a row with a smaller id, in any part, has the same text. Rows that share an id are
    therefore not duplicates of each other, and rows with a null id are excluded from duplicate detection. A null
    text or part is treated as empty. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    signals = docs.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        Transducer(symbols).counts(text).alias("counts"),
    )
    signals = materialize(signals.select("doc_id", "part", "digest", "counts.*"))
    # Including the id in the join key avoids skew when a text has many duplicates.
    originals = signals.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(False).alias("is_copy")
    )
    flagged = signals.join(originals, ["digest", "doc_id"], "left").drop("digest")
    return flagged.withColumn("is_copy", F.coalesce("is_copy", F.isnotnull("doc_id")))


def audit_filters(
    signals: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column | str] = STANDARD_FILTERS,
) -> DataFrame:
    """Return the following document counts for each `part`, `filter_order` and `step`, including zero counts.

    - `kept` and `removed`: remaining after the step and removed by it;
    - `redundant`: fail the step's `filter` but were removed earlier;
    - `unique_fails`: fail only the step's filter;
    - `good_lost` and `toxic_lost`: removed by the step, with `quality` or `toxic` equal to 1 in `labels`;
    - `shapley`: removed by the step's filter, summed over all orders.

    A null condition counts as a pass. Duplicate rows are counted separately. A document with multiple labels is
    positive if any of them is 1. Empty input returns no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"the audit takes 1 to {MAX_FILTERS} filters, each named by one character"
        )
    failure_mask = F.col("failed")
    filter_bit = F.col("own")
    fails = failure_mask.bitwiseAND(filter_bit) != 0
    failed_earlier = failure_mask.bitwiseAND(F.col("earlier")) != 0
    metrics = {
        "kept": ("documents", ~fails & ~failed_earlier),
        "removed": ("documents", fails & ~failed_earlier),
        "redundant": ("documents", fails & failed_earlier),
        "unique_fails": ("documents", failure_mask == filter_bit),
        "good_lost": ("good", fails & ~failed_earlier),
        "toxic_lost": ("toxic", fails & ~failed_earlier),
    }
    totals = [
        F.sum(F.when(cond, F.col(column)).otherwise(0)).alias(name)
        for name, (column, cond) in metrics.items()
    ]
    return (
        _count_failure_sets(signals, labels, list(filters.values()))
        .select("*", F.inline(_enumerate_filter_states(list(filters))))
        .groupBy("part", "filter", "earlier", "step", "orders")
        .agg(*totals)
        .withColumn(
            "shapley",
            F.sum(F.col("removed") * F.size("orders")).over(
                Window.partitionBy("part", "filter")
            ),
        )
        .select(
            "part",
            F.explode("orders").alias("filter_order"),
            "step",
            *metrics,
            "shapley",
            "filter",
        )
    )


def find_cheapest_orders(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the cheapest `filter_order`, its `cost` and the `worst_cost` of any order for each `part` of an audit.

    All orders keep the same documents, but a filter incurs a cost for every document it evaluates. `costs` maps each
    filter to its cost per document; missing filters cost 0. Ties are broken alphabetically.
    """
    unit_cost = F.coalesce(
        *(F.when(F.col("filter") == name, float(cost)) for name, cost in costs.items()),
        F.lit(0.0),
    )
    step_costs = F.sort_array(
        F.collect_list(unit_cost * (F.col("kept") + F.col("removed")))
    )
    # Sum each order's few step costs in ascending order so that equivalent orders get identical floating-point totals.
    orders = audit.groupBy("part", "filter_order").agg(
        F.aggregate(step_costs, F.lit(0.0), lambda acc, x: acc + x).alias("cost")
    )
    best = F.min(F.struct("cost", "filter_order")).alias("best")
    worst = F.max("cost").alias("worst_cost")
    return (
        orders.groupBy("part")
        .agg(best, worst)
        .select("part", "best.filter_order", "best.cost", "worst_cost")
    )


def evaluate_filters(
    signals: DataFrame, filters: Mapping[str, Column | str] = STANDARD_FILTERS
) -> DataFrame:
    """Return the row-level results behind an audit: `doc_id`, `part` and the filters each row `failed`.

    `removed_by` is the first failed filter in the order of `filters`, or null if the row passes them all.
    """
    failures = F.array(
        *(F.when(_fails(condition), name) for name, condition in filters.items())
    ).cast("array<string>")
    evaluated = signals.select(
        "doc_id", "part", F.array_compact(failures).alias("failed")
    )
    return evaluated.withColumn("removed_by", F.get("failed", 0))


def _fails(condition: Column | str) -> Column:
    return is_true(F.expr(condition) if isinstance(condition, str) else condition)


def _count_failure_sets(
    signals: DataFrame, labels: DataFrame, conditions: Sequence[Column | str]
) -> DataFrame:
    """Count all `documents` and those labelled `good` or `toxic`, grouped by part and `failed` filter bitmask."""
    failure_mask = sum(
        _fails(condition).cast("int") * (1 << index)
        for index, condition in enumerate(conditions)
    )
    flags = labels.groupBy("doc_id").agg(
        F.expr("bool_or(quality = 1) AS good"), F.expr("bool_or(toxic = 1) AS toxic")
    )
    return (
        signals.select("doc_id", "part", failure_mask.alias("failed"))
        .join(flags, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("documents"),
            F.count_if("good").alias("good"),
            F.count_if("toxic").alias("toxic"),
        )
    )


def _enumerate_filter_states(names: Sequence[str]) -> Column:
    """List every combination of a filter and a set of `earlier` filters, with the `orders` in which it occurs."""
    bits = {name: 1 << index for index, name in enumerate(names)}
    orders = defaultdict(list)
    for order in permutations(names):
        for index, name in enumerate(order):
            orders[name, sum(bits[previous] for previous in order[:index])].append(
                "".join(order)
            )
    rows = [
        {
            "filter": name,
            "own": bits[name],
            "earlier": mask,
            "step": mask.bit_count() + 1,
            "orders": state_orders,
        }
        for (name, mask), state_orders in orders.items()
    ]
    return literal_rows(
        rows, "filter string, own int, earlier int, step int, orders array<string>"
    )
