"""Web archives stored as seekable Zstandard bundles, allowing random access without decompressing the whole file.

An archive is a directory. Its `bundles` are `.warc.zst` files made of independent frames of complete records,
followed by a seek table. Its `index` is a Parquet table that maps each record ID to a bundle, a frame and an
offset in that frame. Tasks read and write bundles directly, on any file system that Arrow supports.

Only bundles listed in the index belong to the archive, and Spark commits the index last. Bundles are
content-addressed and renamed into place once fully written, so failed or duplicate task attempts add no records.

Frames are independent, so corruption affects only the records in corrupt frames: `Archive.losses` lists them, and
all others can still be fetched. Bundles are self-describing, so `rebuild_index` can recover a lost index.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlshelf.llm import warc
from crawlshelf.llm.batches import CHUNK_BYTES
from crawlshelf.llm.seekable import CorruptArchiveError, SeekableReader, SeekableWriter
from crawlshelf.operators.picking import split_by_ids
from crawlshelf.operators.skew import (
    salted_join_with_counts,
    first_per_group,
    salted_join,
)
from crawlshelf.sources import files
from crawlshelf.sources.scratch import materialize

INDEX_SCHEMA = (
    "record_id string, page_id long, url string, payload_record string, bundle string, frame int, offset int, "
    "length long"
)

_ROWS_PER_BATCH = 2000


@dataclass(frozen=True)
class ArchiveOptions:
    frame_bytes: int = 1 << 20
    """A frame is closed once its records reach this size. Larger frames compress better but slow down lookups."""
    bundle_bytes: int = 64 << 20
    """A bundle is closed once its frames reach this size. Each task buffers one bundle in memory."""
    level: int = 3


class Archive:
    """An archive committed by `write_archive`. Reading corrupt data fails the job with an error naming the bundle."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))
        if not files.has_success_marker(spark, f"{self.folder}/index"):
            raise FileNotFoundError(f"there is no finished archive in {folder}")
        self.index = spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self, payloads: bool = True) -> DataFrame:
        """Decompress, validate and return all records with schema `warc.RECORD_SCHEMA`. Revisits have null payloads."""
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bundles = self.index.select("bundle").distinct().repartition(num_partitions)
        records = _map_partitions(
            bundles, partial(_scan, self.folder, payloads), warc.RECORD_SCHEMA
        )
        return records if payloads else records.drop("payload")

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by `record_id`, reading only the frames that contain them."""
        return self._read(
            self.index.join(record_ids.select("record_id").distinct(), "record_id"),
            warc.RECORD_SCHEMA,
        )

    def pages(self) -> DataFrame:
        """Return each page's `page_id`, `url` and `html`. Revisits resolve via the index, so no payload is shuffled."""
        location = F.min(F.struct("bundle", "frame", "offset")).alias("place")
        locations = (
            self.index.where("record_id = payload_record")
            .groupBy("payload_record")
            .agg(location)
        )
        entries = salted_join(
            self.index.select("page_id", "url", "payload_record"),
            locations,
            ["payload_record"],
        )
        records = self._read(
            entries.select("page_id", "url", "place.*"),
            "page_id long, url string, payload binary",
        )
        return records.select(
            "page_id", "url", F.col("payload").cast("string").alias("html")
        )

    def losses(self) -> DataFrame:
        """Return the `record_id`, `page_id`, `url` and `problem` of each page that must be archived again.

        Every frame is decompressed and validated. A page is lost if its record, or the response it revisits, is
        unreadable. All records in a bundle are lost if the bundle is missing or has no valid seek table.
        An intact archive returns no rows.
        """
        frame_key = ["bundle", "frame"]
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        frames = (
            self.index.select(frame_key)
            .distinct()
            .repartition(num_partitions, "bundle")
            .sortWithinPartitions(frame_key)
        )
        corrupt_frames = materialize(
            _map_partitions(
                frames,
                partial(_find_corrupt_frames, self.folder),
                "bundle string, frame int, problem string",
            )
        )
        lost_responses = self.index.where("record_id = payload_record").join(
            corrupt_frames, frame_key
        )
        lost_payloads = materialize(
            lost_responses.groupBy("payload_record").agg(
                F.min("problem").alias("inherited")
            )
        )
        return (
            salted_join(self.index, lost_payloads, ["payload_record"], "left")
            .join(corrupt_frames, frame_key, "left")
            .select(
                "record_id",
                "page_id",
                "url",
                F.coalesce("problem", "inherited").alias("problem"),
            )
            .where(F.isnotnull("problem"))
        )

    def _read(self, entries: DataFrame, schema: str) -> DataFrame:
        """Read the records for the given index entries.

        Range partitioning co-locates entries of the same frame and splits heavily shared payloads by page ID.
        """
        sort_cols = ["bundle", "frame", "offset", "page_id"]
        sorted_entries = (
            materialize(entries)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(sort_cols)
        )
        return _map_partitions(
            sorted_entries, partial(_read_indexed_records, self.folder), schema
        )


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    packing: ArchiveOptions = ArchiveOptions(),
) -> Archive:
    """Write a new archive with one record per (page_id, url, html) row, timestamped with `date` (default: now).

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the row with the highest page ID is stored as a response and the others as revisits. Rows tied for
    that ID are all responses, null IDs rank lowest, and identical rows share a record ID. A frame grows to fit an
    oversized page. Empty input produces an empty archive, and extra columns are ignored.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, str(folder))
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"an archive already exists in {folder}")
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_bundles = partial(_write_partition, folder, timestamp, packing)
    *earlier_parts, last_part = (
        _map_partitions(part, write_bundles, INDEX_SCHEMA)
        for part in _plan_records(pages, min_revisit_bytes)
    )
    index = reduce(DataFrame.union, map(materialize, earlier_parts), last_part)
    index.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(f"{folder}/index")
    return Archive(spark, folder)


def rebuild_index(spark: SparkSession, folder: str) -> Archive:
    """Rebuild a missing `index` from the seek tables and records in `bundles`.

    Records are deduplicated across bundles and identical rows, and indexed with the URL as stored in the record.
    With no bundles, the archive is empty. The job fails if a bundle is corrupt or the index already exists.
    """
    folder = files.qualify_path(spark, str(folder))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bundle_files = spark.read.load(
        f"{folder}/bundles", "binaryFile", pathGlobFilter="*.warc.zst"
    )
    bundles = bundle_files.select(
        F.substring_index("path", "/", -1).alias("bundle")
    ).repartition(num_partitions)
    entries = _map_partitions(bundles, partial(_entries, folder), INDEX_SCHEMA)
    index = first_per_group(entries, ["record_id"], ["bundle", "frame", "offset"])
    index.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(f"{folder}/index")
    return Archive(spark, folder)


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> list[DataFrame]:
    """Return the records to write, split into DataFrames to be processed sequentially.

    ID bitmaps filter revisits out of the scan, so payloads move from source file to bundle without a shuffle.
    A join is needed only for revisits whose page ID is ambiguous: null, or shared with a response.
    """
    source = _ensure_file_backed(
        pages.select(F.col("page_id").cast("long"), "url", "html")
    )
    metadata = materialize(_add_record_metadata(source).drop("payload"))
    revisits = materialize(
        _find_revisits(metadata.where(F.col("payload_bytes") >= min_revisit_bytes))
    )
    total_counts, revisit_counts = (
        df.groupBy("page_id").count() for df in (metadata, revisits)
    )
    revisit_only_ids = materialize(
        total_counts.join(revisit_counts, ["page_id", "count"]).select("page_id")
    )
    parts = [
        _add_record_metadata(split.others)
        for split in split_by_ids(source, revisit_only_ids)
    ]

    join_key = F.struct("page_id", "content")
    ambiguous_revisits = salted_join(
        revisits.select("page_id", "content", "record_id"),
        revisit_only_ids,
        ["page_id"],
        "left_anti",
    )
    if not ambiguous_revisits.isEmpty():
        revisit_keys = materialize(
            ambiguous_revisits.select(join_key.alias("revisit")).distinct()
        )
        parts = [
            part.join(revisit_keys, join_key == F.col("revisit"), "left_anti")
            for part in parts
        ]
    revisit_parts = [revisits.limit(0)] * (len(parts) - 1) + [revisits]
    return [
        part.unionByName(df, allowMissingColumns=True).drop("content")
        for part, df in zip(parts, revisit_parts)
    ]


def _ensure_file_backed(rows: DataFrame) -> DataFrame:
    """Return the DataFrame unchanged if every row comes from a file; otherwise materialize it."""
    with suppress(AnalysisException):
        if (
            rows.inputFiles()
            and rows.select("_metadata.file_path").where("file_path IS NULL").isEmpty()
        ):
            return rows
    return materialize(rows)


def _add_record_metadata(pages: DataFrame) -> DataFrame:
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    return (
        pages.select("page_id", F.make_valid_utf8("url").alias("url"), payload)
        .withColumn("content", F.unhex(F.sha2("payload", 256)))
        .withColumn("record_id", _record_id())
        .withColumns(
            {
                "payload_bytes": F.length("payload").cast("long"),
                "sha1": F.unhex(F.sha1("payload")),
            }
        )
    )


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Find duplicate payloads by SHA-256, since the SHA-1 stored in records is vulnerable to crafted collisions."""
    canonical_record = F.max(F.struct("page_id", "record_id")).alias("holder")
    duplicates = materialize(
        metadata.groupBy("content")
        .agg(canonical_record, F.count("*").alias("count"))
        .where("count > 1")
    )
    return (
        salted_join_with_counts(metadata, duplicates, ["content"])
        .where("NOT page_id <=> holder.page_id")
        .selectExpr(
            *metadata.columns,
            "holder.page_id AS refers_to",
            "holder.record_id AS refers_to_record",
        )
    )


def _record_id() -> Column:
    """Derive a deterministic UUIDv8 from the row, so a revisit can reference a response that is not yet written."""
    digest = F.sha2(F.to_json(F.struct("page_id", "url", "content")), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _write_partition(
    folder: str, date: str, packing: ArchiveOptions, rows: Iterable[dict]
) -> Iterator[dict]:
    """Write one partition's records to bundles and yield their index entries."""
    frames = _build_frames(rows, date, packing.frame_bytes)
    while True:
        writer, entries = SeekableWriter(packing.level), []
        for content, frame_entries in frames:
            entries.append(
                pa.RecordBatch.from_pylist(
                    [entry | {"frame": writer.frames} for entry in frame_entries]
                )
            )
            writer.add_frame(content)
            if writer.size >= packing.bundle_bytes:
                break
        if not entries:
            return
        bundle = _write_bundle(folder, writer.finish())
        yield from (entry | {"bundle": bundle} for entry in _rows(entries))


def _build_frames(
    rows: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[dict]]]:
    content, entries = bytearray(), []
    for row in rows:
        record_type = "revisit" if row["refers_to_record"] else "response"
        record = warc.WarcRecord(
            record_type=record_type,
            payload_digest=warc.encode_base32(row.pop("sha1")),
            **row,
        )
        serialized = warc.serialize_record(record, date)
        entry = {name: row[name] for name in ("record_id", "page_id", "url")}
        payload_record_id = record.refers_to_record or record.record_id
        entries.append(
            entry
            | {
                "payload_record": payload_record_id,
                "offset": len(content),
                "length": len(serialized),
            }
        )
        content += serialized
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _scan(folder: str, payloads: bool, bundles: Iterable[dict]) -> Iterator[dict]:
    for row in bundles:
        with _open_bundle(folder, row["bundle"]) as reader:
            for frame_index in range(reader.frames):
                for record in warc.iter_records(reader.frame(frame_index)):
                    yield (
                        record if payloads else record._replace(payload=None)
                    )._asdict()


def _entries(folder: str, bundles: Iterable[dict]) -> Iterator[dict]:
    for row in bundles:
        with _open_bundle(folder, row["bundle"]) as reader:
            for frame_index in range(reader.frames):
                for record, span in warc.iter_records_with_offsets(
                    reader.frame(frame_index)
                ):
                    location = row | {
                        "frame": frame_index,
                        "offset": span.start,
                        "length": len(span),
                    }
                    identifiers = {
                        "record_id": record.record_id,
                        "page_id": record.page_id,
                        "url": record.url,
                    }
                    yield location | identifiers | {
                        "payload_record": record.refers_to_record or record.record_id
                    }


def _find_corrupt_frames(folder: str, frames: Iterable[dict]) -> Iterator[dict]:
    """Yield the corrupt or missing frames from sorted input. Transient file system errors fail the task instead."""
    for bundle, bundle_frames in groupby(frames, itemgetter("bundle")):
        try:
            with _open_bundle(folder, bundle) as reader:
                for row in bundle_frames:
                    try:
                        reader.frame(row["frame"])
                    except CorruptArchiveError as error:
                        yield row | {"problem": f"bundle {bundle} is damaged: {error}"}
        except CorruptArchiveError as error:
            yield from [row | {"problem": str(error)} for row in bundle_frames]
        except FileNotFoundError:
            yield from [
                row | {"problem": f"bundle {bundle} is missing"}
                for row in bundle_frames
            ]


def _read_indexed_records(folder: str, entries: Iterable[dict]) -> Iterator[dict]:
    """Yield each sorted index entry merged with the fields of the record it points to."""
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with _open_bundle(folder, bundle) as reader:
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                content = reader.frame(frame_index)
                for entry in frame_entries:
                    yield next(
                        warc.iter_records(content, entry["offset"])
                    )._asdict() | entry


def _write_bundle(folder: str, data: bytearray) -> str:
    (fs, path), name = (
        _resolve_bundle_folder(folder),
        f"{xxhash.xxh3_128_hexdigest(data)}.warc.zst",
    )
    fs.create_dir(path)
    with fs.open_output_stream(
        temp_path := f"{path}/.{uuid.uuid4().hex}.open", compression=None
    ) as file:
        file.write(data)
    fs.move(temp_path, f"{path}/{name}")
    return name


@contextmanager
def _open_bundle(folder: str, bundle: str) -> Iterator[SeekableReader]:
    fs, path = _resolve_bundle_folder(folder)
    with fs.open_input_file(f"{path}/{bundle}") as file:
        try:
            yield SeekableReader(file)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"bundle {bundle} is damaged: {error}") from None


def _resolve_bundle_folder(folder: str) -> tuple[FileSystem, str]:
    """Resolve an archive's Hadoop URI to the Arrow file system and path of its bundles directory."""
    if folder.startswith("file:"):
        return LocalFileSystem(), f"{folder.removeprefix('file:')}/bundles"
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", f"{folder}/bundles"))


def _map_partitions(
    rows: DataFrame, function: Callable[[Iterable[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply a generator to each partition's rows, returning its output to Spark in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, payload_bytes = [], 0
        for result in function(_rows(batches)):
            results.append(result)
            payload_bytes += len(result.get("payload") or b"")
            if payload_bytes >= CHUNK_BYTES or len(results) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(results, arrow_schema)
                results, payload_bytes = [], 0
        if results:
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * CHUNK_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_chunk):
            yield from batch.slice(start, rows_per_chunk).to_pylist()
