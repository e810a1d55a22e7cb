"""Field-level upserts of book records with last-write-wins semantics.

A change is a record with a key and a `version`, the struct that orders the changes of one book. A book's
changes are pre-aggregated to one row before the shuffle, so hot keys do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.operators.records import (
    has_key,
    record_time,
    is_field_set,
    with_field_flags,
)
from crawlshelf.schemas import BOOK, VALUE_FIELDS

_VERSIONS_TYPE = f"struct<{', '.join(f'{name}: string' for name in VALUE_FIELDS)}>"
# A published catalogue stores a version per field to distinguish late-arriving changes from new ones.
VERSIONED_BOOK_SCHEMA = f"{BOOK}, versions {_VERSIONS_TYPE}"


def _as_changes(records: DataFrame, rank: Column, sequence_col: str) -> DataFrame:
    version = F.struct(
        F.col("crawl_time").alias("time"),
        rank.alias("rank"),
        F.col(sequence_col).alias("sequence"),
    )
    return with_field_flags(records).withColumn("version", version)


def changes_from_records(records: DataFrame) -> DataFrame:
    """Convert delivered records to changes versioned by crawl time, then arrival. Drop records without a key."""
    return _as_changes(
        records.where(has_key()).withColumn("crawl_time", record_time()),
        F.lit(0),
        "event_id",
    )


def changes_from_harvest(records: DataFrame) -> DataFrame:
    """Convert harvested records to changes. Within the same second, a failed fetch sorts before a page."""
    return _as_changes(
        records, (F.col("origin") != "fetch_error").cast("int"), "source_id"
    )


def change_sets_field(field: str) -> Column:
    return F.lit(True) if field == "crawl_time" else is_field_set(field)


def _version_stamp() -> Column:
    """Encode the version as a compact string that preserves its sort order."""
    time = F.replace("version.time", F.lit("\0"), F.lit("\0\1"))
    sequence = F.lpad(F.hex(F.col("version.sequence").bitwiseXOR(-(1 << 63))), 16, "0")
    return F.concat(time, F.lit("\0\0"), F.col("version.rank").cast("string"), sequence)


def compact_changes(changes: DataFrame, *batch_cols: str) -> DataFrame:
    """Aggregate changes by book and `batch_cols` into a `new` struct with the latest (stamp, value) of each field.

    A field's entry is null if no change sets it.
    """
    latest = [
        F.max(
            F.when(change_sets_field(name), F.expr(f"struct(stamp, {name} AS value)"))
        )
        for name in VALUE_FIELDS
    ]
    updates = F.struct(
        *(update.alias(name) for name, update in zip(VALUE_FIELDS, latest))
    )
    return (
        changes.withColumn("stamp", _version_stamp())
        .groupBy(*batch_cols, "book_id")
        .agg(updates.alias("new"))
    )


def _pair_rows_with_updates(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Pair each book's existing row (`old`) with its field updates (`new`).

    Both sides are range-partitioned by key, so the single shuffle of the stored rows also gives their write order.
    """
    versions = (
        "versions"
        if "versions" in catalogue.columns
        else F.lit(None).cast(_VERSIONS_TYPE).alias("versions")
    )
    return (
        catalogue.select("book_id", F.struct(*VALUE_FIELDS, versions).alias("old"))
        .unionByName(updates, allowMissingColumns=True)
        .repartitionByRange("book_id")
        .groupBy("book_id")
        .agg(*(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")))
    )


def _apply_updates(paired: DataFrame, condition: str, *extra_cols: str) -> DataFrame:
    """Apply each field update that satisfies `condition`, a SQL predicate with a `{field}` placeholder."""

    def build_merge_expr(field: str, new_attr: str, old_struct: str) -> str:
        return f"IF({condition.format(field=field)}, new.{field}.{new_attr}, {old_struct}.{field}) AS {field}"

    versions = ", ".join(
        build_merge_expr(name, "stamp", "old.versions") for name in VALUE_FIELDS
    )
    values = [build_merge_expr(name, "value", "old") for name in VALUE_FIELDS]
    changed_fields = ", ".join(
        f"IF({name} <=> old.{name}, NULL, '{name}')" for name in sorted(VALUE_FIELDS)
    )
    effect = (
        F.when(F.isnull("old"), "inserted")
        .when(F.col("changed_fields") != "", "modified")
        .otherwise("unchanged")
    )
    return (
        paired.selectExpr(
            "book_id", *values, f"struct({versions}) AS versions", *extra_cols, "old"
        )
        .withColumn("changed_fields", F.expr(f"concat_ws(',', {changed_fields})"))
        .withColumn("effect", effect)
        .drop("old")
        .sortWithinPartitions("book_id")
    )


def upsert(
    catalogue: DataFrame, changes: DataFrame, clear_errors: bool = False
) -> DataFrame:
    """Upsert changes and return the catalogue in key order, with `versions`, `changed_fields` and `effect`.

    `effect` is 'inserted', 'modified' or 'unchanged'. Stored values are treated as older than all changes. With
    `clear_errors`, a book whose latest change is a success has its `error_info` removed and is marked `cleared`.
    """
    paired = _pair_rows_with_updates(catalogue, compact_changes(changes))
    condition = "new.{field} IS NOT NULL"
    if not clear_errors:
        return _apply_updates(paired, condition)
    succeeded = ~F.equal_null("new.crawl_time.stamp", "new.error_info.stamp")
    error = F.expr("IF(new.error_info IS NULL, old.error_info, new.error_info.value)")
    without_error = F.col("new").withField(
        "error_info", F.expr("struct(new.crawl_time.stamp, string(NULL) AS value)")
    )
    paired = paired.withColumn("cleared", succeeded & F.isnotnull(error))
    return _apply_updates(
        paired.withColumn(
            "new", F.when(succeeded, without_error).otherwise(F.col("new"))
        ),
        condition,
        "cleared",
    )


def upsert_versioned(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """Like `upsert`, but take the output of `compact_changes` and skip fields whose stored version is newer."""
    return _apply_updates(
        _pair_rows_with_updates(catalogue, updates),
        "new.{field}.stamp >= coalesce(old.versions.{field}, '')",
    )


def effect_counts() -> list[Column]:
    """Return aggregate expressions that count the rows for each `effect`."""
    return [
        F.count_if(F.col("effect") == effect).alias(effect)
        for effect in ("inserted", "modified", "unchanged")
    ]
