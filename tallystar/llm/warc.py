"""Read and write web pages as sharded WARC archives that are byte-identical across runs.

Pages are range-partitioned and sorted by id into shards whose boundaries depend only on the pages.
Each task streams its shard into files that roll over at a compressed size limit. Each file is
written under a temporary name and renamed when complete. The final name includes a content digest,
so task retries are idempotent. The manifest is committed last and is the only source of truth for
readers.

Tasks access the directory through PyArrow: a shared mount, HDFS, S3, GCS or Azure.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    length,
    lit,
    lpad,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.llm import warc_format
from tallystar.llm.corpus import text_or_empty, configure_arrow_batch_size
from tallystar.llm.splitters import make_range_partitioner, split_points_by_weight
from tallystar.sources import filesystem
from tallystar.sources.workspace import scratch

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_MANIFEST_NAME = "manifest"
_HEADER_BYTES = 500
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard and file sizing. It is independent of the cluster, so that runs are reproducible.

    A shard holds about `shard_bytes` before compression, or less if needed to reach roughly
    `min_shards`. A file holds up to `file_bytes` after compression, but always at least one record.
    """

    file_bytes: int = 1 << 30
    shard_bytes: int = 4 << 30
    min_shards: int = 32


def write_archive(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write one record dated `date` per (`page_id`, `url`, `html`) row and return the manifest.

    Payloads are deduplicated: the page with the smallest id becomes a response record and the rest
    become revisit records that refer to it. Raises `FileExistsError` if `path` holds a committed
    archive; an archive left incomplete by a failed run is rewritten.

    Null `html` becomes an empty payload. A null or empty URL becomes `about:blank`, and characters
    invalid in a URI are percent-encoded. Rows that tie for the smallest id are all responses. Null
    ids sort last and are never referenced. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    spark = pages.sparkSession
    path = filesystem.qualify_path(spark, path)
    if filesystem.exists(spark, f"{path}/{_MANIFEST_NAME}"):
        raise FileExistsError(f"{path} already holds an archive.")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows(batch))
        if first_row := next(rows, None):
            records = _iter_page_records(chain([first_row], rows), date)
            entries = _write_files(
                records, path, first_row["shard"], date, layout.file_bytes
            )
            yield pa.RecordBatch.from_pylist(entries, MANIFEST_SCHEMA)

    configure_arrow_batch_size(spark)
    keyed_pages = _with_digest_and_key(pages)
    with scratch(spark) as save:
        weight = (length("payload").cast("long") + _HEADER_BYTES).alias("weight")
        index = save(keyed_pages.select("key", "page_id", "digest", weight))
        total_bytes = index.agg(F.sum("weight")).first()[0] or 0
        bytes_per_shard = min(layout.shard_bytes, total_bytes / layout.min_shards)
        split_points = split_points_by_weight(index, col("weight"), bytes_per_shard)
        # A revisit marker sorts just before its page, which avoids a join against the payloads.
        revisit_markers = _find_revisits(index, save(_find_duplicate_payloads(index)))
        rows = keyed_pages.drop("digest").unionByName(
            revisit_markers, allowMissingColumns=True
        )
        shards = (
            rows.withColumn("shard", make_range_partitioner(spark, split_points)("key"))
            .repartitionById(len(split_points) + 1, "shard")
            .sortWithinPartitions("key", asc_nulls_last("original"), "url")
        )
        entries = save(
            shards.mapInArrow(write_shard, from_arrow_schema(MANIFEST_SCHEMA))
        )
        filesystem.replace_output(
            spark, path, _MANIFEST_NAME, entries.orderBy("file").write.json
        )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per committed file, with its name, page record count, size and SHA-256."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        f"{path}/{_MANIFEST_NAME}"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in the manifest as `RECORD_SCHEMA` rows. Revisits have a null `payload`.

    Files are streamed. The job fails on a digest mismatch or a record count mismatch.
    """
    path = filesystem.qualify_path(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(path, entry["file"], entry["records"])

    manifest = read_manifest(spark, path)
    repartitioned = manifest.repartitionByRange(max(manifest.count(), 1), "file")
    return repartitioned.mapInArrow(read_files, from_arrow_schema(RECORD_SCHEMA))


def _with_digest_and_key(pages: DataFrame) -> DataFrame:
    """Add the payload's `digest`, and a binary `key` that sorts by id and then by digest."""
    payload = text_or_empty("html").cast("binary").alias("payload")
    typed = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    unsigned_hex = lpad(F.hex(col("page_id").bitwiseXOR(-(2**63))), 18, "0")
    key = concat(unhex(coalesce(unsigned_hex, lit("FF"))), "digest")
    return typed.withColumn("digest", unhex(sha2("payload", 256))).withColumn(
        "key", key
    )


def _find_duplicate_payloads(index: DataFrame) -> DataFrame:
    groups = index.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")
    )
    return groups.where("n > 1 AND original IS NOT NULL").drop("n")


def _find_revisits(index: DataFrame, duplicates: DataFrame) -> DataFrame:
    is_revisit = ~col("page_id").eqNullSafe(col("original"))
    return index.join(duplicates, "digest").where(is_revisit).select("key", "original")


def _iter_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def _iter_page_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    key, original_id, copy_index = None, None, 0
    for row in rows:
        if row["key"] != key:
            key = row["key"]
            original_id = row["original"]
            copy_index = 0
        if row["original"] is None:
            page = row["page_id"], row["url"], row["payload"]
            yield warc_format.build_page_record(date, *page, original_id, copy_index)
            copy_index += 1


def _write_files(
    records: Iterator[bytes], path: str, shard: int, date: str, max_bytes: int
) -> list[dict]:
    fs, root = _resolve_filesystem(path)
    fs.create_dir(f"{root}/_pending")
    entries, record = [], next(records, None)
    while record is not None:
        temp_path = f"{root}/_pending/{uuid4().hex}"
        warcinfo = warc_format.build_warcinfo_record(date, shard, len(entries))
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            file.write(warcinfo)
            while record is not None and (not count or size + len(record) <= max_bytes):
                file.write(record)
                digest.update(record)
                size, count, record = size + len(record), count + 1, next(records, None)
        name = f"{shard:06d}-{len(entries):05d}-{digest.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{root}/{name}")
        entries.append(
            {
                "file": name,
                "records": count,
                "bytes": size,
                "sha256": digest.hexdigest(),
            }
        )
    return entries


def _read_file(path: str, name: str, expected_count: int) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(path)
    pages, size, count = [], 0, 0
    with fs.open_input_stream(f"{root}/{name}", compression=None) as file:
        for count, page in enumerate(warc_format.read_pages(file), 1):
            pages.append({**page, "file": name})
            size += len(page["payload"] or b"") + _HEADER_BYTES
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pages, RECORD_SCHEMA)
                pages, size = [], 0
    if count != expected_count:
        raise ValueError(
            f"{name} has {count} records, but the manifest lists {expected_count}."
        )
    yield pa.RecordBatch.from_pylist(pages, RECORD_SCHEMA)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
