"""Read and write pages as a sharded WARC archive.

Output is byte-for-byte deterministic regardless of input partitioning. Records are range-partitioned
and sorted by `page_id`, with boundaries that depend only on the data. Each task writes its shard to
files that roll over at a compressed size limit, using a temporary name until a file is complete.
Task retries are idempotent: they write the same bytes to the same paths. The archive is committed by
renaming its manifest into place, and readers open only the files listed in the manifest.

Executors access the folder through Arrow: a shared mount, `hdfs://`, `s3a://` or `gs://`.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from base64 import b32decode
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm import batches, warc_records
from tickflow.operators.joins import join_lookup
from tickflow.sources import folders
from tickflow.sources.workspace import materialize_to_parquet

_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page long, last_page long"
_RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
# Pages sampled per shard boundary. More samples give more evenly sized shards.
_SAMPLES_PER_SHARD = 16
# Past this limit shards grow in size instead, which bounds the sample and the broadcast boundaries.
_MAX_SHARDS = 200_000
# Approximate header overhead per record.
_HEADER_BYTES = 512


@dataclass(frozen=True)
class Layout:
    """Sharding, deduplication and metadata settings for an archive.

    Each shard holds about `shard_bytes` of uncompressed pages. Compressed files are limited to
    `file_bytes`, unless a single record is larger. Identical payloads of at least `revisit_bytes`
    are deduplicated. Pages have no timestamp, so every record uses `date`.
    """

    shard_bytes: int = 64 * 2**20
    file_bytes: int = 32 * 2**20
    revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


def write(pages: DataFrame, folder: str, layout: Layout = Layout()) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the manifest.

    Among pages with the same large payload, the highest `page_id` is stored as the response and the
    rest as revisits. Null HTML becomes an empty payload, and a null URL becomes `about:blank`.
    Duplicate rows are all written. A row with a null id is always a response. An existing archive
    is never overwritten.
    """
    spark = pages.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    folders.make_folder(spark, folder)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    columns = (
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url"),
        F.sha1(payload),
        payload,
    )
    records = pages.select(*columns).toDF("page_id", "url", "digest", "payload")
    index = materialize_to_parquet(
        records.withColumn("bytes", F.length("payload")).drop("payload"), "warc-index"
    )
    boundaries = _compute_shard_boundaries(index, layout.shard_bytes)

    # Union the small revisit metadata instead of joining it, so payloads are shuffled only once.
    combined = records.unionByName(
        _find_revisits(index, layout), allowMissingColumns=True
    )
    sharded = combined.withColumn("shard", _assign_shard(spark, boundaries))
    sort_keys = ["shard", "page_id", "digest"]
    original = F.max("original").over(Window.partitionBy(*sort_keys).orderBy("url"))
    sorted_records = (
        sharded.repartitionById(len(boundaries) + 1, "shard")
        .withColumn("original", original)
        .where(F.col("payload").isNotNull())
        .sortWithinPartitions(*sort_keys, "url")
    )
    manifest_schema = pa.schema(batches.to_arrow_data_type(_MANIFEST_SCHEMA))
    manifest = sorted_records.mapInArrow(
        lambda partition: _write_shards(partition, folder, layout, manifest_schema),
        _MANIFEST_SCHEMA,
    )
    temp_path = f"{folder}/manifest-{uuid4().hex}.open"
    manifest.write.parquet(temp_path)
    folders.commit_path(spark, temp_path, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive file's name, record count, size, SHA-256 and first and last `page_id`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Stream pages from an archive's files, failing on any corrupt or incomplete file.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload. For a revisit,
    `payload` is null and `refers_to` is the `page_id` of the record that stores it.
    """
    folder = folders.qualify_path(spark, folder)
    schema = pa.schema(batches.to_arrow_data_type(_RECORDS_SCHEMA))

    def read_files(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (
            entry for batch in manifest_batches for entry in batch.to_pylist()
        ):
            for row in _read_file(folder, entry["file"], entry["records"]):
                rows.append(row)
                buffered_bytes += _HEADER_BYTES + row["payload_bytes"]
                if buffered_bytes >= batches.SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = read_manifest(spark, folder).select("file", "records")
    return files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(
        read_files, _RECORDS_SCHEMA
    )


def _find_revisits(index: DataFrame, layout: Layout) -> DataFrame:
    large_pages = index.where(F.col("bytes") >= layout.revisit_bytes).dropna(
        subset="page_id"
    )
    original = F.max(F.struct("page_id", "url")).alias("original")
    duplicate_digests = (
        large_pages.groupBy("digest")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = join_lookup(
        large_pages,
        materialize_to_parquet(duplicate_digests, "originals"),
        ["digest"],
        "page_id",
        "inner",
    )
    return duplicates.where("page_id != original.page_id").select(
        "page_id", "digest", "original"
    )


def _compute_shard_boundaries(index: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the starting id of each shard after the first, from a size-weighted hash sample."""
    record_bytes = F.col("bytes").cast("long") + _HEADER_BYTES
    total_bytes = index.select(F.zeroifnull(F.sum(record_bytes))).first()[0]
    bytes_per_sample = (
        max(shard_bytes, total_bytes // _MAX_SHARDS) // _SAMPLES_PER_SHARD + 1
    )
    is_sampled = F.pmod(F.xxhash64("page_id"), F.lit(bytes_per_sample)) < record_bytes
    sample = index.where(is_sampled).select("page_id").dropna().distinct().toArrow()
    return np.sort(sample["page_id"].to_numpy())[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _assign_shard(spark: SparkSession, boundaries: np.ndarray) -> Column:
    boundaries_bc = spark.sparkContext.broadcast(boundaries)

    def find_shard(page_ids: pa.Array) -> pa.Array:
        filled_ids = page_ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(
            np.searchsorted(boundaries_bc.value, filled_ids, "right"), pa.int32()
        )

    return F.arrow_udf(find_shard, "int")("page_id")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write_shards(
    sorted_batches: Iterator[pa.RecordBatch],
    folder: str,
    layout: Layout,
    manifest_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in sorted_batches
        for row_slice in batches.iter_slices(batch["payload"])
        for row in batch[row_slice].to_pylist()
    )
    for shard, pages in groupby(rows, itemgetter("shard")):
        yield pa.RecordBatch.from_pylist(
            list(_write_shard(shard, pages, folder, layout)), manifest_schema
        )


def _write_shard(
    shard: int, pages: Iterator[dict], folder: str, layout: Layout
) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    get_fields = itemgetter("page_id", "url", "payload", "original")
    records = (
        (p["page_id"], warc_records.build_page_record(*get_fields(p), layout.date))
        for p in pages
    )
    members = (
        (page_id, warc_records.compress_record(record)) for page_id, record in records
    )
    page_id, member = next(members)
    for file_index in count():
        file_name = f"pages-{shard:07}-{file_index:05}.warc.gz"
        temp_path = f"{path}/{file_name}-{uuid4().hex}.open"
        warcinfo = warc_records.compress_record(
            warc_records.build_info_record(file_name, layout.date)
        )
        digest = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        record_count = 0
        first_page = page_id
        with file_system.open_output_stream(
            temp_path, None, buffer_size=2**20
        ) as stream:
            stream.write(warcinfo)
            while member and (
                not record_count or size + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                digest.update(member)
                size, record_count, last_page = (
                    size + len(member),
                    record_count + 1,
                    page_id,
                )
                page_id, member = next(members, (None, None))
        file_system.move(temp_path, f"{path}/{file_name}")
        yield {
            "file": file_name,
            "records": record_count,
            "bytes": size,
            "sha256": digest.hexdigest(),
            "first_page": first_page,
            "last_page": last_page,
        }
        if not member:
            return


def _read_file(folder: str, file_name: str, expected_records: int) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(folder)
    with file_system.open_input_stream(f"{path}/{file_name}", None) as raw, gzip.open(
        raw
    ) as stream:
        for record in warc_records.read_records(stream):
            if record.fields["warc-type"] != "warcinfo":
                expected_records -= 1
                yield _record_to_page(record)
    if expected_records:
        raise ValueError(
            f"{file_name} does not hold the records that the manifest lists"
        )


def _record_to_page(record: warc_records.Record) -> dict:
    def get_int_field(name: str) -> int | None:
        value = record.fields.get(name.lower())
        return None if value is None else int(value)

    block = io.BytesIO(record.block)
    http_headers = warc_records.read_fields(block)
    record_type = record.fields["warc-type"]
    digest = record.fields["warc-payload-digest"]
    payload = block.read() if record_type == "response" else None
    if payload is not None and warc_records.labelled_digest(payload) != digest:
        raise ValueError(f"the payload of {record.fields['warc-record-id']} is damaged")
    return {
        "page_id": get_int_field(warc_records.PAGE_ID),
        "url": record.fields["warc-target-uri"],
        "record_type": record_type,
        "refers_to": get_int_field(warc_records.REFERS_TO_PAGE),
        "payload_bytes": int(http_headers["content-length"]),
        "payload_digest": b32decode(digest.removeprefix("sha1:")).hex(),
        "payload": payload,
    }
