"""Skew-resistant running aggregates over ordered groups: row numbers, sums, maxima, previous and next values.

A plain window function processes each group in a single task. Here, a group that exceeds the target rows per task
is range-partitioned into slices using sampled boundaries. The window runs within each slice, and the result is
combined with a carry-over from preceding slices, computed from a summary with one row per slice. Small groups are
not split and incur no overhead.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crawlshelf.functions.columns import evaluate_once
from crawlshelf.operators.skew import key_hash, sample_for_skew

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of a running aggregate. Null values are ignored."""

    value: Column
    fold: Callable[[Column], Column]
    """The aggregate function applied over an ordered window frame."""
    combine: Callable[[Column, Column], Column]
    """Merges the result within a slice with the carry-over from preceding slices."""
    pick: Callable[[Column, Column], Column] | None = None
    """For an order-dependent `fold`, the aggregate function that selects the same value from unordered rows."""
    inclusive: bool = True
    backward: bool = False


def running_sum(value: Column, backward: bool = False) -> RunningAggregate:
    """Sum up to and including the current row or, if `backward`, from the current row to the end."""
    return RunningAggregate(
        value,
        F.sum,
        lambda slice_sum, carry: F.coalesce(slice_sum + carry, slice_sum, carry),
        backward=backward,
    )


def row_number() -> RunningAggregate:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def previous_non_null(value: Column) -> RunningAggregate:
    """Select the last non-null value before the current row."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        F.coalesce,
        F.max_by,
        inclusive=False,
    )


def next_non_null(value: Column) -> RunningAggregate:
    """Select the first non-null value after the current row."""
    return replace(previous_non_null(value), pick=F.min_by, backward=True)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`. Create with `build_ordered_groups`."""

    sliced: DataFrame
    keys: list[str]
    order: list[Column]
    is_cut: Column | None = None
    """True for rows in groups that were split into slices; None if no group was split."""

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def add(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add a column for each running aggregate. Subsequent calls reuse the same shuffle."""
        partition_keys = (
            self.keys if self.is_cut is None else [*self.keys, _SLICE_COLUMN]
        )
        windows = {
            frame_options: _window_spec(partition_keys, self.order, *frame_options)
            for frame_options in {
                (agg.backward, agg.inclusive) for agg in aggregates.values()
            }
        }
        df = self.sliced.withColumns(
            {
                name: agg.fold(agg.value).over(windows[agg.backward, agg.inclusive])
                for name, agg in aggregates.items()
            }
        )
        if self.is_cut is not None:
            # Safe to broadcast: there are at most about two slices per shuffle partition, regardless of data size.
            carry_over = F.broadcast(self._carried(aggregates))
            df = df.withColumn("_part", F.struct(*partition_keys)).join(
                carry_over, "_part", "left"
            )
            combined = {
                name: agg.combine(F.col(name), F.col(f"_carried.{name}"))
                for name, agg in aggregates.items()
            }
            df = df.withColumns(combined).drop("_part", "_carried")
        return replace(self, sliced=df)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the carry-over into each slice of a split group from earlier slices (later ones if `backward`)."""
        sort_key = F.struct(*self.order)

        def aggregate_slice(agg: RunningAggregate) -> Column:
            return (
                agg.pick(agg.value, F.when(F.isnotnull(agg.value), sort_key))
                if agg.pick
                else agg.fold(agg.value)
            )

        slice_summaries = (
            self.sliced.where(self.is_cut)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
            )
        )
        windows = {
            backward: _window_spec(self.keys, [F.col(_SLICE_COLUMN)], backward, False)
            for backward in (False, True)
        }
        carry_columns = [
            agg.fold(F.col(name)).over(windows[agg.backward]).alias(name)
            for name, agg in aggregates.items()
        ]
        return slice_summaries.select(
            F.struct(*self.keys, _SLICE_COLUMN).alias("_part"),
            F.struct(*carry_columns).alias("_carried"),
        )


def build_ordered_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Prepare `df` for running aggregates. `order` is ascending and must have no ties; empty `keys` means one group.

    `df` is scanned more than once, so it should be a materialized table or a cheap projection of one.
    """
    order = [F.col(column) if isinstance(column, str) else column for column in order]
    sort_key = F.struct(
        key_hash(keys).alias("hashed"),
        *(column.alias(f"by{i}") for i, column in enumerate(order)),
    )
    sort_keys_df = df.select(sort_key.alias("point"))
    split_points = _compute_slice_bounds(sort_keys_df)
    if not split_points:
        return OrderedGroups(df, list(keys), order)
    bounds_json = f"[{','.join(point_json for _, point_json in split_points)}]"
    bounds = F.sort_array(
        F.from_json(
            F.lit(bounds_json), ArrayType(sort_keys_df.schema["point"].dataType)
        )
    )
    is_split = key_hash(keys).isin(
        sorted({hash_value for hash_value, _ in split_points})
    )
    slice_id = F.when(
        is_split,
        evaluate_once(
            sort_key, lambda row_key: _count_below(bounds, len(split_points), row_key)
        ),
    )
    return OrderedGroups(
        df.withColumn(_SLICE_COLUMN, slice_id), list(keys), order, is_split
    )


def _compute_slice_bounds(sort_keys_df: DataFrame) -> list[tuple[int, str]]:
    """Sample the boundaries of task-sized slices as (key hash, JSON sort key), about one per shuffle partition."""
    sample_result = sample_for_skew(sort_keys_df)
    if not sample_result:
        return []
    sample, samples_per_task = sample_result
    numbered = sample.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("point.hashed").orderBy("point")),
    )
    return (
        numbered.where(F.col("number") % samples_per_task == 0)
        .select("point.hashed", F.to_json("point"))
        .collect()
    )


def _count_below(bounds: Column, num_bounds: int, sort_key: Column) -> Column:
    """Count the elements of the sorted array `bounds` that are less than `sort_key`, using binary search."""

    def advance(acc: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, acc + stride - 1) < sort_key, acc + stride
        ).otherwise(acc)

    return F.aggregate(
        F.lit([1 << power for power in reversed(range(num_bounds.bit_length()))]),
        F.lit(0),
        advance,
    )


def _window_spec(
    partition_keys: Sequence[str],
    order: Sequence[Column],
    backward: bool,
    inclusive: bool,
):
    """Build a running window. `backward` reverses the sort, as Spark recomputes unbounded-following frames per row."""
    window = Window.partitionBy(*partition_keys).orderBy(
        *(column.desc() if backward else column for column in order)
    )
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
