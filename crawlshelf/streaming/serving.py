"""Incrementally maintain each host's next URLs as URLs are added to and removed from an unbounded queue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlshelf.operators.skew import top_per_group
from crawlshelf.sources.scratch import materialize
from crawlshelf.sources.table import TOMBSTONE_COLUMN
from crawlshelf.streaming.runner import StreamJob

RESERVE_BUDGETS = 32


class HostQueues:
    """Maintains a table of URLs with a `waiting` flag and publishes each host's top `budget` waiting URLs.

    A batch updates only the queue heads of the hosts it contains. Each head caches up to RESERVE_BUDGETS * `budget`
    URLs. A truncated head ends in an `edge` row, a boundary marker up to which the head is complete. Once a head is
    drained to that boundary, it is refilled from the full queue table. All three tables are range-partitioned by host,
    so other hosts' files are skipped and a large host is split across many files.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        next_urls_name: str,
        budget: int,
        leading_order: Sequence[Column] = (),
    ):
        if budget < 1:
            raise ValueError("the budget must allow at least one request per host")
        self.budget = budget
        self._order = [
            *leading_order,
            F.desc("priority"),
            F.col("canonical_url"),
            F.desc("edge"),
        ]
        self.urls = job.own_table(name, schema)
        entry_type = f"struct<slot int, edge boolean, {schema}>"
        self.heads = job.own_table(
            f"{name}_heads", f"host string, head array<{entry_type}>"
        )
        self.upcoming = job.own_table(
            next_urls_name, f"{schema}, slot int, {TOMBSTONE_COLUMN} boolean"
        )

    def update(self, updates: DataFrame, label: str) -> None:
        """Upsert one batch of rows (fingerprint, canonical_url, host, priority, waiting, ...) into the queues."""
        updates = self.urls.append(self.urls.in_key_order(updates), label)
        # Record the new files' host ranges now, so that a later refill does not have to scan them.
        self.urls.file_ranges()
        hosts, entry = updates.select("host").distinct(), F.struct(
            "slot", "edge", *updates.columns
        )
        heads = (
            self._current_heads(updates)
            .groupBy("host")
            .agg(F.sort_array(F.collect_list(entry)).alias("head"))
        )
        stored_heads = self.heads.append(
            self.heads.in_key_order(hosts.join(heads, "host", "left")), label
        )
        slots = stored_heads.select(
            "*", F.explode(F.sequence(F.lit(1), F.lit(self.budget))).alias("slot")
        )
        entry = F.try_element_at("head", "slot")
        fields = (
            F.col(name) if name == "host" else entry[name].alias(name)
            for name in updates.columns
        )
        next_urls = slots.select(
            *fields, "slot", F.isnull(entry).alias(TOMBSTONE_COLUMN)
        )
        self.upcoming.append(self.upcoming.in_key_order(next_urls), label)

    def with_slots(self) -> DataFrame:
        """Return all URLs with their `slot`, which is null for URLs outside the published list."""
        return self.urls.read().join(
            self.upcoming.read().select("fingerprint", "slot"), "fingerprint", "left"
        )

    def _current_heads(self, updates: DataFrame) -> DataFrame:
        previous_heads = (
            self.heads.look_up(updates.select("host"))
            .rows.select(F.inline("head"))
            .drop("slot")
        )
        unchanged = previous_heads.where("not edge").join(
            updates, "fingerprint", "left_anti"
        )
        heads = materialize(
            self._heads(updates, previous_heads.where("edge"), unchanged)
        )
        hosts_to_refill = heads.where(
            F.col("edge") & (F.col("slot") <= self.budget)
        ).select("host")
        if hosts_to_refill.isEmpty():
            return heads
        return heads.join(hosts_to_refill, "host", "left_anti").unionByName(
            self._heads(self.urls.look_up(hosts_to_refill).rows)
        )

    def _heads(self, urls: DataFrame, *earlier: DataFrame) -> DataFrame:
        candidates = urls.where("waiting").withColumn("edge", F.lit(False))
        head_size = RESERVE_BUDGETS * self.budget
        for df in earlier:
            candidates = candidates.unionByName(df)
        return (
            top_per_group(candidates, ["host"], self._order, head_size + 1, "slot")
            .withColumn("edge", F.col("edge") | (F.col("slot") > head_size))
            .withColumn(
                "last",
                F.min(F.when(F.col("edge"), F.col("slot"))).over(
                    Window.partitionBy("host")
                ),
            )
            .where("last is null or slot <= last")
            .drop("last")
        )
