"""Write and read WARC archives that are sorted by URL, byte-for-byte reproducible, and committed atomically.

Records are range-partitioned into shards of roughly equal size, with boundaries that depend only on the input pages.
Each task writes one shard in order, rolling over to a new file before the compressed size limit is exceeded. Files are
renamed to their final paths only when complete, and task retries are idempotent: they write the same bytes to the same
names. The manifest listing the files is committed last, and readers only read the files it lists.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    length,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from branchtally.llm import warc_records
from branchtally.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from branchtally.llm.corpus import (
    Batches,
    as_bytes,
    eager_shuffle_cleanup,
    deduplicate_by_id,
    configure_python_workers,
    materialize,
    as_text,
)
from branchtally.operators.frames import union_by_name
from branchtally.operators.joins import lookup_join
from branchtally.session import get_target_parallelism
from branchtally.sources.filesystem import HadoopFolder

MANIFEST = "manifest"
HEADER_BYTES = 512
SAMPLES_PER_SHARD = 16
# Target compressed bytes per read task. If files are larger than this, each task reads one file.
READ_BYTES = 128 << 20

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding and file size settings for an archive.

    Each shard holds about ``shard_bytes`` before compression, with the shard count clamped between ``min_shards`` and
    ``max_shards``. Only a single-page file can exceed ``max_file_bytes``. Payloads smaller than ``min_revisit_bytes``
    are never deduplicated.
    """

    prefix: str = "pages"
    max_file_bytes: int = 1_000_000_000
    shard_bytes: int = 4 << 30
    min_shards: int = 64
    max_shards: int = 32_768
    min_revisit_bytes: int = 0


class _Record(NamedTuple):
    shard: int
    url: str
    content: bytes


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder and return the manifest.

    Identical payloads are deduplicated: the page with the highest id is written as a response record and the rest as
    revisit records. Null ``html`` becomes an empty payload. A null or empty ``url`` sorts first and is written as
    ``urn:page:<id>``. Whitespace and control characters in URLs are percent-encoded, and ties on URL are broken by id.
    Rows with a null ``page_id`` are dropped, and for duplicate ids the row with the greatest ``html`` is kept. Pages
    are never split across records. Other columns are ignored. Empty input produces an empty manifest. Raises
    ``FileExistsError`` if the folder is not empty.
    """
    spark = pages.sparkSession
    target = HadoopFolder(spark, folder)
    if target.exists(".") and target.names():
        raise FileExistsError(target.location)
    configure_python_workers(spark)
    pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        as_text("url").alias("url"),
        as_bytes("html").alias("payload"),
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")
    page_metadata = pages.selectExpr(
        "page_id",
        "url",
        "length(payload) AS size",
        "unhex(sha2(payload, 256)) AS content",
    )
    page_metadata = materialize(page_metadata, "page-sizes")
    location = target.location
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        for shard, records in groupby(
            _encode_records(batches, date), attrgetter("shard")
        ):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(records, shard, location, date, layout)),
                _MANIFEST_SCHEMA,
            )

    # Each revisit marker row sorts immediately before its page, so payloads are shuffled only once.
    pages_with_markers = union_by_name(
        [
            pages,
            _find_revisits(page_metadata, layout.min_revisit_bytes).withColumn(
                "payload", lit(b"")
            ),
        ]
    )
    sorted_pages = _partition_by_range(
        pages_with_markers, page_metadata, layout
    ).sortWithinPartitions("url", "page_id", col("original").isNull())
    with eager_shuffle_cleanup(spark):
        sorted_pages.mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        ).write.json(target.path(MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's name, page count, size, SHA-256 and URL range. Raises if the archive was not committed."""
    source = HadoopFolder(spark, folder)
    if not source.exists(f"{MANIFEST}/_SUCCESS"):
        raise FileNotFoundError(f"{source.location} holds no committed archive")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        source.path(MANIFEST)
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page records of a committed archive, validating their digests and each file's record count.

    Revisit records have a null ``payload``, and ``refers_to_record`` holds the ``record_id`` of the original response.
    """
    configure_python_workers(spark)
    location = HadoopFolder(spark, folder).location

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(location, entry["file"], entry["records"])

    manifest = read_manifest(spark, folder)
    n_files, total_bytes = manifest.agg(count("*"), zeroifnull(F.sum("bytes"))).first()
    n_partitions = min(
        max(total_bytes // READ_BYTES, get_target_parallelism(spark)), max(n_files, 1)
    )
    partitioned_files = manifest.select("file", "records").repartitionByRange(
        n_partitions, "file"
    )
    return partitioned_files.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads from ``read_archive`` records, adding the full ``payload_bytes`` and the ``refers_to`` page id."""
    record_metadata = materialize(
        records.withColumn("size", length("payload").cast("long")).drop("payload"),
        "archive-listing",
    )
    responses = record_metadata.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "size"
    )
    revisits = lookup_join(
        record_metadata.where("record_type = 'revisit'").drop("size"),
        originals,
        "refers_to_record",
        "left",
    )
    return union_by_name([responses, revisits]).withColumnRenamed(
        "size", "payload_bytes"
    )


def _find_revisits(page_metadata: DataFrame, min_bytes: int) -> DataFrame:
    eligible = page_metadata.where(col("size") >= min_bytes)
    original = F.max(struct("page_id", "url")).alias("original")
    groups = eligible.groupBy("content").agg(original, count("*").alias("n"))
    duplicates = lookup_join(eligible, groups.where("n > 1"), "content")
    return duplicates.where("page_id != original.page_id").select(
        "page_id", "url", "original"
    )


def _partition_by_range(
    records: DataFrame, page_metadata: DataFrame, layout: ArchiveLayout
) -> DataFrame:
    """Add a ``shard`` column with each record's range index, and repartition to one partition per shard.

    Spark's range partitioner resamples on every run, and its sample depends on the input partitioning. This uses a
    deterministic sample instead, drawn by id hash, weighted by page size and bounded by the layout.
    """
    weight = col("size") + HEADER_BYTES
    target_shards = math.ceil(
        (page_metadata.agg(F.sum(weight)).first()[0] or 0) / layout.shard_bytes
    )
    n_shards = min(max(target_shards, layout.min_shards), layout.max_shards)
    priority = shiftrightunsigned(xxhash64("page_id"), 1) / weight
    sample = (
        page_metadata.orderBy(priority, "page_id")
        .limit(n_shards * SAMPLES_PER_SHARD)
        .select("url", "page_id")
        .toArrow()
    )
    sample_keys = sorted(zip(*sample.to_pydict().values()))
    boundaries = page_metadata.sparkSession.sparkContext.broadcast(
        sample_keys[SAMPLES_PER_SHARD::SAMPLES_PER_SHARD]
    )

    @arrow_udf("int")
    def assign_shard(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        sort_keys = zip(urls.to_pylist(), page_ids.to_pylist())
        return pa.array(
            [bisect_right(boundaries.value, sort_key) for sort_key in sort_keys],
            pa.int32(),
        )

    return records.withColumn("shard", assign_shard("url", "page_id")).repartitionById(
        n_shards, "shard"
    )


def _encode_records(batches: Batches, date: str) -> Iterator[_Record]:
    original = None
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["payload"]):
            for row in batch[chunk_slice].to_pylist():
                if row["original"]:
                    original = (row["original"]["page_id"], row["original"]["url"])
                    continue
                content = warc_records.build_page_record(
                    row["page_id"], row["url"], row["payload"], date, original
                )
                original = None
                yield _Record(row["shard"], row["url"], content)


def _write_shard(
    records: Iterator[_Record],
    shard: int,
    location: str,
    date: str,
    layout: ArchiveLayout,
) -> Iterator[dict]:
    """Write one shard and yield a manifest entry for each file."""
    filesystem, folder = _resolve_filesystem(location)
    filesystem.create_dir(folder)
    record, file_index = next(records), 0
    while record:
        name = f"{layout.prefix}-{shard:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
        info_record = warc_records.build_info_record(name, date)
        checksum = hashlib.sha256(info_record)
        entry = {
            "file": name,
            "records": 0,
            "bytes": len(info_record),
            "first_url": record.url,
        }
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            stream.write(info_record)
            while record and (
                not entry["records"]
                or entry["bytes"] + len(record.content) <= layout.max_file_bytes
            ):
                stream.write(record.content)
                checksum.update(record.content)
                entry["records"] += 1
                entry["bytes"] += len(record.content)
                entry["last_url"] = record.url
                record = next(records, None)
        filesystem.move(temp_path, f"{folder}/{name}")
        yield entry | {"sha256": checksum.hexdigest()}
        file_index += 1


def _read_file(location: str, name: str, expected: int) -> Batches:
    filesystem, folder = _resolve_filesystem(location)
    rows, buffered_bytes, n_records = [], 0, 0
    with filesystem.open_input_stream(
        f"{folder}/{name}", compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for headers, block in warc_records.read_records(stream):
            if headers["WARC-Type"] == "warcinfo":
                continue
            payload = (
                warc_records.http_payload(block)
                if headers["WARC-Type"] == "response"
                else None
            )
            digest = (
                headers["WARC-Payload-Digest"]
                if payload is None
                else warc_records.digest(payload)
            )
            rows.append(
                {
                    "file": name,
                    "page_id": int(headers[warc_records.PAGE_ID]),
                    "url": headers["WARC-Target-URI"],
                    "record_type": headers["WARC-Type"],
                    "record_id": headers["WARC-Record-ID"],
                    "refers_to_record": headers.get("WARC-Refers-To"),
                    "payload_digest": digest,
                    "payload": payload,
                }
            )
            buffered_bytes, n_records = buffered_bytes + len(block), n_records + 1
            if buffered_bytes >= 4 * CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if n_records != expected:
        raise ValueError(
            f"{name} holds {n_records} pages, and the manifest lists {expected}"
        )
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    scheme, _, path = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
