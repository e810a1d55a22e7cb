"""Versioned output tables with atomic commits.

Every write goes to a new Parquet directory, `version=<number>.<extent>.<label>.<token>`, and is committed once
`_SUCCESS` exists. The extent specifies which earlier versions it supersedes: all (`full`), none (`delta`) or those
from a given number onward (`from<number>`). Versions are never renamed, overwritten or deleted, so a failed run leaves
the table unchanged, even on object stores. Concurrent commits are serialized through `claims`.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlshelf.operators.sieve import bloom_prefilter
from crawlshelf.operators.skew import salted_join
from crawlshelf.sources import claims, files
from crawlshelf.sources.key_ranges import cover, get_file_key_ranges
from crawlshelf.sources.scratch import materialize

# Compaction keeps a keyed table at or below this many live versions.
MAX_LIVE_VERSIONS = 8
# Lookups read whole files in the worst case, so cap the files of keyed tables unless maxRecordsPerFile is already set.
ROWS_PER_KEYED_FILE = 250_000
# In a keyed table, a row with this column set to true marks its key as deleted.
TOMBSTONE_COLUMN = "removed"


class Version(NamedTuple):
    number: int
    first: int
    """Lowest version number this version covers. It supersedes earlier versions from that number onward."""
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "Version":
        number, extent, label = (
            path.rpartition("/version=")[2].rpartition(".")[0].split(".", 2)
        )
        first = {"full": 0, "delta": number}.get(extent, extent.removeprefix("from"))
        return cls(int(number), int(first), label, path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Lookup(NamedTuple):
    rows: DataFrame
    files_opened: int
    rows_in_those_files: int


class Table:
    """A table made up of its live (not superseded) versions. With a `key`, appends are upserts."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.versions = self._finished("*")
        self._ranges: Table | None = None

    def exists(self) -> bool:
        return bool(self.versions)

    def last_number(self) -> int:
        return self.versions[-1].number if self.versions else 0

    def catch_up(self) -> None:
        """Load versions newly committed by other jobs, without listing the directories of older versions."""
        latest = f"{self.last_number():09d}"
        newer_patterns = (
            f"{latest[:i]}[{int(digit) + 1}-9]"
            for i, digit in enumerate(latest)
            if digit != "9"
        )
        self.versions += self._finished(f"{{{','.join(newer_patterns)}}}*")

    def live(self) -> list[Version]:
        live: list[Version] = []
        for version in self.versions:
            while live and live[-1].number >= version.first:
                live.pop()
            live.append(version)
        return live

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions, for cleanup by a retention policy."""
        live = set(self.live())
        return [version.path for version in self.versions if version not in live]

    def labelled(self, label: str) -> list[Version]:
        return [
            version for version in self.versions if label and version.label == label
        ]

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot.

        Only the deltas are deduplicated, so the base version keeps predicate pushdown and column pruning.
        `key_filter` can exclude keys before the versions are merged.
        """
        if not self.key:
            return key_filter(self.rows_of(self.live()))
        return _drop_tombstones(self._reconciled(self.live(), key_filter)).drop(
            TOMBSTONE_COLUMN
        )

    def rows_of(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows of the given versions as written, without merging them."""
        return self._scan([version.path for version in versions]).drop("version")

    def look_up(self, keys_df: DataFrame) -> Lookup:
        """Look up the current rows whose first key column matches a value in the single-column `keys_df`.

        Regardless of the number of keys, only files whose key range contains one of them are read. Write rows with
        `in_key_order` to keep those ranges narrow.
        """
        keys_df = materialize(keys_df.where(F.isnotnull(self.key[0])).distinct())
        self.catch_up()
        if not self.exists():
            return Lookup(self.read(), 0, 0)
        range_filter = cover(self.file_ranges(), keys_df)
        scan_df = self._scan([f"{self.path}/{file}" for file in range_filter.files])
        pruned_df = bloom_prefilter(
            scan_df.where(range_filter.within), keys_df, self.key[0]
        )
        # A prefix of a composite key, such as a host, may be skewed, so salt the join.
        matched_df = (
            salted_join(pruned_df, keys_df, keys_df.columns)
            if len(self.key) > 1
            else pruned_df.join(keys_df, self.key)
        )
        current_df = _drop_tombstones(
            self._newest_per_key(matched_df.select(scan_df.columns))
        ).drop(TOMBSTONE_COLUMN)
        return Lookup(current_df, len(range_filter.files), range_filter.rows)

    def file_ranges(self) -> DataFrame:
        """Return the key ranges of the live files. They are computed once per version and stored with the table."""
        self._ranges = self._ranges or Table(self.spark, f"{self.path}/_key_ranges")
        labels = {
            version: f"{version.number}-{version.path.rpartition('.')[2]}"
            for version in self.live()
        }
        for version, label in labels.items():
            if not self._ranges.labelled(label):
                self._ranges.append(
                    get_file_key_ranges(self._scan([version.path]), self.key[0]), label
                )
        return self._ranges.rows_of(
            [self._ranges.labelled(label)[0] for label in labels.values()]
        )

    def in_key_order(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*self.key).sortWithinPartitions(self.key)

    def replace(
        self,
        rows: DataFrame,
        label: str = "",
        partition_by: Sequence[str] = (),
        after: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and read them back. See `append` for `label` and `after`."""
        return self._in_turn(
            lambda: self._write(rows, "full", label, partition_by), after
        )

    def append(
        self,
        rows: DataFrame,
        label: str = "",
        partition_by: Sequence[str] = (),
        after: int | None = None,
    ) -> DataFrame:
        """Append `rows` and read them back. Each label is written only once, so replays are idempotent.

        If `rows` were derived from this table, pass its `last_number` at read time as `after`. ConcurrentWrite is then
        raised if another job has committed since, which prevents lost updates.
        """

        def write_delta() -> DataFrame:
            if not self.labelled(label):
                self._merge_if_due()
            return self._write(rows, "delta", label, partition_by)

        return self._in_turn(write_delta, after)

    def commit(
        self, write: Callable[[str], None], extent: str = "full", label: str = ""
    ) -> Version:
        """Write and commit the next version. The commit succeeds only if this writer claims the version number.

        `write` must populate the given directory without creating a success marker.
        """
        number = claims.next_version_number(self.spark, self.path, self.last_number())
        version = Version.at(
            f"{self.path}/version={number:09d}.{extent}.{label}.{uuid.uuid4().hex[:8]}"
        )
        write(version.path)
        claims.finish(self.spark, self.path, number, version.name)
        self.versions.append(version)
        return version

    def _in_turn(self, write: Callable[[], DataFrame], after: int | None) -> DataFrame:
        def attempt_write() -> DataFrame:
            self.catch_up()
            if after not in (None, self.last_number()):
                raise claims.ConcurrentWrite(self.path)
            return write()

        return (
            claims.retry_on_conflict(attempt_write)
            if after is None
            else attempt_write()
        )

    def _finished(self, pattern: str) -> list[Version]:
        markers = files.glob(
            self.spark, f"{self.path}/version={pattern}/{files.SUCCESS_MARKER}"
        )
        return [Version.at(marker.rpartition("/")[0]) for marker in markers]

    def _write(
        self,
        rows: DataFrame,
        extent: str,
        label: str = "",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        self.schema = self.schema or rows.schema
        writer = rows.write.options(**files.NO_SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_by
        )
        if self.key and self.spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0":
            writer = writer.option("maxRecordsPerFile", ROWS_PER_KEYED_FILE)
        return self.rows_of(
            self.labelled(label) or [self.commit(writer.parquet, extent, label)]
        )

    def _merge_if_due(self) -> None:
        if not self.key or len(live := self.live()) < MAX_LIVE_VERSIONS:
            return
        start = find_compaction_start(
            [files.size_in_bytes(self.spark, version.path) for version in live]
        )
        merged_df = self._reconciled(live[start:])
        df, extent = (
            (merged_df, f"from{live[start].first}")
            if start
            else (_drop_tombstones(merged_df), "full")
        )
        self._write(self.in_key_order(df), extent)

    def _reconciled(
        self, versions: Sequence[Version], key_filter: Callable = lambda df: df
    ) -> DataFrame:
        base_df = key_filter(self.rows_of(versions[:1]))
        if len(versions) < 2:
            return base_df
        deltas_df = key_filter(self._scan([version.path for version in versions[1:]]))
        unchanged_df = base_df.join(deltas_df, self.key, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.union(
            self._newest_per_key(deltas_df).select(base_df.columns)
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read version directories or their files. Multiple paths add a `version` column that sorts in commit order."""
        if not paths and self.schema is None:
            if not self.exists():
                raise FileNotFoundError(f"no table has been published at {self.path}")
            return self.rows_of(self.versions[-1:]).limit(0)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return (
            reader.option("basePath", self.path) if len(paths) > 1 else reader
        ).parquet(*paths)

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        if "version" not in rows.columns:
            return rows
        columns = rows.drop("version").columns
        latest_values = [
            F.max_by(name, "version").alias(name)
            for name in rows.columns
            if name not in self.key
        ]
        return rows.groupBy(self.key).agg(*latest_values).select(columns)


def find_compaction_start(sizes: Sequence[int]) -> int:
    """Return the index of the first version to compact.

    This is the oldest version no larger than all later ones combined, or else the one closest to that. Sizes therefore
    decrease geometrically, each row is rewritten only a few times, and the base version is rewritten only once the
    deltas approach its size.
    """
    return min(
        range(len(sizes) - 1),
        key=lambda i: max(sizes[i] / (1 + sum(sizes[i + 1 :])), 1),
    )


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.where(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)
        if TOMBSTONE_COLUMN in rows.columns
        else rows
    )
