"""Joins and rankings that stay parallel under data skew.

Sampling only affects how work is partitioned across tasks. Every row is processed, and results do not depend on
the sample.
"""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlshelf.functions.columns import to_comparable

MIN_SHARE_SETTING = "spark.crawlshelf.minShareRows"
MIN_SHARE_ROWS = 10_000
SAMPLES_PER_SHARE = 20
RANKING_SALTS = 64


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")


def _salt(rows: DataFrame, num_salts: int) -> Column:
    return F.pmod(
        F.hash(
            *(to_comparable(F.col(field.name), field.dataType) for field in rows.schema)
        ),
        F.lit(num_salts),
    )


def _target_rows_per_task(spark: SparkSession, total_rows: int) -> int:
    min_rows = int(spark.conf.get(MIN_SHARE_SETTING, str(MIN_SHARE_ROWS)))
    return max(
        min_rows,
        math.ceil(total_rows / int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def sample_for_skew(rows: DataFrame) -> tuple[DataFrame, int] | None:
    """Return a sample and the number of sampled rows that represent one task, or None if the input fits one task.

    The sample has about SAMPLES_PER_SHARE rows per shuffle partition, regardless of input size.
    """
    total_rows = rows.count()
    rows_per_task = _target_rows_per_task(rows.sparkSession, total_rows)
    if total_rows <= rows_per_task:
        return None
    samples_per_task = min(SAMPLES_PER_SHARE, rows_per_task)
    return rows.sample(samples_per_task / rows_per_task, seed=0), samples_per_task


def will_be_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of `df` is within Spark's auto broadcast join threshold."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        plan.stats().sizeInBytes()
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class HotKeys:
    """The keys whose row count exceeds the target rows per task. There are at most about as many as there are tasks."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows, self.keys = rows, list(keys)

    @cached_property
    def shares(self) -> dict[int, int]:
        """A mapping from each hot key's hash to the estimated number of tasks its rows would fill."""
        sample_result = sample_for_skew(self._rows.select(self.keys))
        if not sample_result:
            return {}
        sample, samples_per_task = sample_result
        hot_key_counts = (
            sample.groupBy(key_hash(self.keys))
            .count()
            .where(F.col("count") > samples_per_task)
        )
        return {
            hash_value: math.ceil(count / samples_per_task)
            for hash_value, count in hot_key_counts.collect()
        }

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to a table with few rows per key, salting hot keys and replicating their `lookup` rows."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be of type {how!r}")
        if will_be_broadcast(lookup) or not self.shares:
            return rows.join(lookup, self.keys, how)
        # Use several salts per task, because some salts hash to the same partition.
        num_salts = 4 * max(self.shares.values())
        is_hot_key = key_hash(self.keys).isin(list(self.shares))
        salted_rows = rows.withColumn(
            "_salt", F.when(is_hot_key, _salt(rows, num_salts)).otherwise(0)
        )
        max_salt = F.when(is_hot_key, num_salts - 1).otherwise(0)
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        return salted_rows.join(replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )


class _PrecountedHotKeys(HotKeys):
    """Hot keys detected from a table with a precomputed `count` per key."""

    @cached_property
    def shares(self) -> dict[int, int]:
        total_rows, max_count = self._rows.agg(F.sum("count"), F.max("count")).first()
        if not total_rows or max_count <= (
            rows_per_task := _target_rows_per_task(self._rows.sparkSession, total_rows)
        ):
            return {}
        hot_key_counts = self._rows.where(F.col("count") > rows_per_task).select(
            key_hash(self.keys), "count"
        )
        return {
            hash_value: math.ceil(count / rows_per_task)
            for hash_value, count in hot_key_counts.collect()
        }


def salted_join_with_counts(
    rows: DataFrame, counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `rows` to its materialized key counts, using `count` to find and salt hot keys. Scans `rows` only once."""
    return _PrecountedHotKeys(counts, keys).join(rows, counts)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a one-off `HotKeys.join`. `rows` is scanned more than once, so it should be a materialized table.

    Salts are derived from row content, so they are deterministic across task retries. Duplicate rows get the same
    salt and should be aggregated or deduplicated first.
    """
    return HotKeys(rows, keys).join(rows, lookup, how)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, with their 1-based rank in `rank_column`.

    Each group is first ranked within salted partitions, so the final ranking sees at most `limit` rows per salt.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_keys: Column | str
    ) -> DataFrame:
        ranked = candidates.withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order)),
        )
        return ranked.where(F.col(rank_column) <= limit)

    return rank_and_limit(
        rank_and_limit(rows, *keys, _salt(rows, RANKING_SALTS)), *keys
    )


def top_overall(rows: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows, ranked from 1 in a leading `place` column. Each task keeps only `limit` rows."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .select(F.row_number().over(Window.orderBy(*order)).alias("place"), "*")
    )


def first_per_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row of each group, plus group aggregates. Both use partial aggregation before the shuffle."""
    first_row = F.min_by(F.struct(*rows.columns), F.struct(*order)).alias("_first")
    agg_columns = [agg.alias(name) for name, agg in aggregates.items()]
    return (
        rows.groupBy(*keys).agg(first_row, *agg_columns).select("_first.*", *aggregates)
    )
