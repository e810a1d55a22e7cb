"""Stream the committed versions of a published table, deduplicating rows across versions.

A file stream is unaware of commits, so it is given the committed version directories instead of the table root.
Each version's ids are checked against those already delivered. The first version, and any appended version with only
new ids, is read in place. For every other version, the stream reads a copy containing only the new rows.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from crawlshelf.sources import files
from crawlshelf.sources.scratch import materialize, scratch_scope
from crawlshelf.sources.table import Table, Version


class TableFollower:
    """Tracks one stream's progress through a table in `state_dir`. The first column is used as the row id."""

    def __init__(self, spark: SparkSession, path: str, schema: str, state_dir: str):
        self.spark, self.schema = spark, schema
        self.table = Table(spark, path, schema)
        self._delivered = Table(
            spark, f"{state_dir}/delivered", "id bigint, version_no int", key=["id"]
        )
        self._overlapping = Table(spark, f"{state_dir}/overlapping", "version_no int")
        self._new_rows = Table(
            spark, f"{state_dir}/new_rows", f"{schema}, version_no int"
        )

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream the rows of the committed versions, each with the `version_no` in which it first appears."""
        while _last_processed_version(self._new_rows) < self._newest():
            with scratch_scope(self.spark):
                self._admit()
        in_place_df = _load(reader, self.table, self._read_in_place())
        return in_place_df.select("*", _version_number()).union(
            _load(reader, self._new_rows, self._new_rows.versions)
        )

    def has_news(self) -> bool:
        """Return whether a new version has been committed since this follower was created."""
        return Table(self.spark, self.table.path).versions[-1].number > self._newest()

    def _newest(self) -> int:
        return self.table.versions[-1].number

    def _admit(self) -> None:
        """Record each id's first version, then copy the new rows. Resumes safely if interrupted between the steps."""
        start = _last_processed_version(self._new_rows)
        end = (
            last_recorded
            if (last_recorded := _last_processed_version(self._delivered)) > start
            else self._newest()
        )
        pending = [
            version for version in self.table.versions if start < version.number <= end
        ]
        first_seen_df = (
            self._identified(pending)
            .groupBy("id")
            .agg(F.min("version_no").alias("version_no"))
        )
        if self._delivered.exists():
            first_seen_df = materialize(first_seen_df)
            first_seen_df = first_seen_df.join(
                self._delivered.look_up(first_seen_df.select("id")).rows,
                "id",
                "left_anti",
            )
        first_seen_df = self._delivered.append(
            self._delivered.in_key_order(first_seen_df), str(end)
        )
        self._note_overlaps(pending, first_seen_df, str(end))
        in_place = set(self._read_in_place())
        to_copy_df = self._identified(
            [version for version in pending if version not in in_place]
        )
        self._new_rows.append(
            to_copy_df.join(first_seen_df, ["id", "version_no"], "left_semi").drop(
                "id"
            ),
            str(end),
        )

    def _note_overlaps(
        self, pending: list[Version], first_seen_df: DataFrame, label: str
    ) -> None:
        """Record appended versions that repeat ids from an earlier version, e.g. when a publisher replays a batch."""
        if appended := [
            version
            for version in pending
            if _is_append_only(version) and version.number > 1
        ]:
            duplicates_df = self._identified(appended).join(
                first_seen_df, ["id", "version_no"], "left_anti"
            )
            if not duplicates_df.isEmpty():
                self._overlapping.append(
                    duplicates_df.select("version_no").distinct(), label
                )

    def _read_in_place(self) -> list[Version]:
        overlap_rows = (
            self._overlapping.read().collect() if self._overlapping.exists() else []
        )
        overlapping = {row.version_no for row in overlap_rows}
        return [
            version
            for version in self.table.versions
            if _is_append_only(version) and version.number not in overlapping
        ]

    def _identified(self, versions: list[Version]) -> DataFrame:
        """Read `versions` with an `id` column, falling back to a hash of the row's values when its id is null."""
        df = read_versions(self.table, {version.number for version in versions})
        return df.withColumn("id", F.coalesce(df[0], F.xxhash64(*df.columns[:-1])))


def read_versions(table: Table, version_numbers: Collection[int]) -> DataFrame:
    """Read all rows of the given versions with their `version_no`, including rows already delivered."""
    reader = table.spark.read.schema(table.schema).option("recursiveFileLookup", "true")
    paths = (
        version.path for version in table.versions if version.number in version_numbers
    )
    return reader.parquet(*paths).select("*", _version_number())


def _version_number() -> Column:
    return (
        F.regexp_extract("_metadata.file_path", r".*/version=([0-9]+)\.", 1)
        .cast("int")
        .alias("version_no")
    )


def _is_append_only(version: Version) -> bool:
    return version.number in (1, version.first)


def _last_processed_version(state_table: Table) -> int:
    """Return the latest source version number recorded in a follower's state table, or 0 if there is none."""
    return max(
        (int(version.label) for version in state_table.versions if version.label),
        default=0,
    )


def _load(reader: DataStreamReader, table: Table, versions: list[Version]) -> DataFrame:
    names = ",".join(["version=none", *(version.name for version in versions)])
    reader = reader.schema(table.schema).options(
        recursiveFileLookup="true", **files.UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.parquet(f"{table.path}/{{{names}}}")
