"""Web archives written in sorted shards, so that the same pages produce byte-identical files.

::

    archive/pages-00000-00000.warc.gz   shard 0, first file: one gzip member per record, in URL order
    archive/pages-00000-00001.warc.gz   shard 0, after the first file reached its size limit
    archive/_manifest/                  one row per file; its ``_SUCCESS`` marker commits the archive

Spark's range partitioner uses sampling, so its boundaries vary between runs. Shard boundaries are instead derived
from exact cumulative sizes. Both boundaries and duplicate payloads are found on a narrow index table, so the
payloads are shuffled only once.

Each file is written under a hidden temporary name and renamed on completion. Task retries are idempotent, and
readers open only files listed in the manifest, so a lost executor never exposes partial output.
"""

import gzip
import hashlib
import io
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from greffe.llm.warc_records import (
    Capture,
    CorruptArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from greffe.operators.keyed import lookup
from greffe.operators.ordered import with_preceding_values
from greffe.sources.workspace import HadoopFolder, materialize

_MANIFEST_FOLDER = "_manifest"
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_HEADER_BYTES = 500
_URL_SORT_CHARS = 200
_BATCH_BYTES = 4 << 20
_GZIP_WBITS = 31


@dataclass(frozen=True)
class ArchiveSettings:
    """Sharding and deduplication settings for an archive.

    A shard is the key range written by one task. It holds about ``shard_bytes`` of records, or more if needed to
    stay within ``max_shards``. A file rolls over before its compressed size would exceed ``max_file_bytes``,
    unless it has no pages yet. Payloads of at least ``min_revisit_bytes`` are deduplicated. Pages have no
    timestamp, so all records use ``date``.
    """

    shard_bytes: int = 16 << 20
    max_shards: int = 50_000
    max_file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 0
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def _compute_shard_boundaries(
    index: DataFrame, settings: ArchiveSettings
) -> np.ndarray:
    """Collect the start key of every shard but the first: fewer than ``max_shards`` keys, each of bounded length."""
    record_bytes = F.col("n_bytes").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    bytes_per_shard = math.ceil(
        total_bytes
        / min(math.ceil(total_bytes / settings.shard_bytes), settings.max_shards)
    )
    offsets = with_preceding_values(
        index.select("key", "n_bytes"), [], ["key"], totals={"before": record_bytes}
    )
    start_keys = offsets.groupBy(F.expr(f"before DIV {bytes_per_shard}")).agg(
        F.min("key").alias("key")
    )
    return np.array(sorted({row.key for row in start_keys.collect()})[1:], object)


def _find_revisit_records(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate record's ``key`` and its ``original``, the highest-id record with the same payload."""
    eligible = index.where(F.col("n_bytes") >= min_bytes)
    originals = eligible.groupBy("content_hash").agg(
        F.max(F.struct("page_id", "url", "key")).alias("original")
    )
    matched = lookup(
        eligible.select("key", "content_hash"), originals, ["content_hash"]
    )
    return matched.where("key != original.key").select("key", "original")


def _iter_compressed_records(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[tuple[str | None, bytes]]:
    for key, key_rows in groupby(rows, itemgetter("key")):
        for occurrence, row in enumerate(key_rows):
            page = Capture(
                row["page_id"], row["url"], f"{key} {occurrence}" if occurrence else key
            )
            record = build_page_record(
                page,
                row["payload"],
                row["original"] and Capture(**row["original"]),
                settings.date,
            )
            yield row["url"], zlib.compress(
                record, settings.compression_level, _GZIP_WBITS
            )


def _write_shard(
    uri: str, shard: int, rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[dict]:
    """Write a shard's sorted rows to one or more files, yielding a manifest row for each file."""
    filesystem, folder = FileSystem.from_uri(uri)
    records = _iter_compressed_records(rows, settings)
    file_index = 0
    next_record = next(records)
    while next_record:
        name = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
        warcinfo = zlib.compress(
            build_warcinfo_record(name, settings.date),
            settings.compression_level,
            _GZIP_WBITS,
        )
        first_url = next_record[0]
        n_records = 0
        checksum = hashlib.sha256(warcinfo)
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            n_bytes = stream.write(warcinfo)
            while next_record and (
                not n_records
                or n_bytes + len(next_record[1]) <= settings.max_file_bytes
            ):
                checksum.update(next_record[1])
                n_bytes += stream.write(next_record[1])
                n_records += 1
                next_record = next(records, None)
        filesystem.move(temp_path, f"{folder}/{name}")
        yield dict(
            zip(
                _MANIFEST_SCHEMA.names,
                (name, n_records, n_bytes, checksum.hexdigest(), first_url),
            )
        )
        file_index += 1


def write_archive(
    pages: DataFrame, path: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    The target folder must be new or empty. Among pages with identical payloads, the one with the highest id is
    written as a response and the rest as revisit records. Null HTML becomes an empty payload, a null URL becomes
    ``urn:page:<id>``, and a null id stays null and ranks lowest. Duplicate rows are each written with their own
    record id. A record that exceeds the file size limit gets its own file. Other columns are ignored, and empty
    input produces an archive with no files.
    """
    folder = HadoopFolder(pages.sparkSession, path)
    if folder.names():
        raise FileExistsError(
            f"{path} isn't empty, and an archive never replaces anything"
        )
    folder.make("")
    uri = folder.arrow_uri()

    payload = "coalesce(CAST(CAST(html AS string) AS binary), X'')"
    # Sort by URL, with the id and a hash as tie-breakers so that records with the same URL can span shards.
    key = f"concat_ws(' ', left(url, {_URL_SORT_CHARS}), lpad(hex(page_id), 16, '0'), hex(xxhash64(url, payload)))"
    records = pages.selectExpr(
        "CAST(page_id AS bigint)", "CAST(url AS string)", f"{payload} AS payload"
    )
    records = records.withColumn("key", F.expr(key))
    index = records.selectExpr(
        "key",
        "page_id",
        "url",
        "length(payload) AS n_bytes",
        "sha2(payload, 256) AS content_hash",
    )
    index = materialize(index)
    boundaries = _compute_shard_boundaries(index, settings)

    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries, keys.to_numpy(zero_copy_only=False), "right"),
            pa.int32(),
        )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, len(batch), 256)
        )
        sorted_rows = (row for chunk in chunks for row in chunk.to_pylist())
        for shard, shard_rows in groupby(sorted_rows, itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(uri, shard, shard_rows, settings)), _MANIFEST_SCHEMA
            )

    # Union the revisit references in as separate rows to avoid a join against the payloads.
    sharded = (
        records.unionByName(
            _find_revisit_records(index, settings.min_revisit_bytes),
            allowMissingColumns=True,
        )
        .withColumn("shard", F.arrow_udf(assign_shards, "int")("key"))
        .repartitionById(len(boundaries) + 1, "shard")
        .withColumn(
            "original", F.max("original").over(Window.partitionBy("shard", "key"))
        )
        .where("payload IS NOT NULL")
        .sortWithinPartitions("shard", "key")
    )
    sharded.mapInArrow(write_shards, from_arrow_schema(_MANIFEST_SCHEMA)).write.parquet(
        f"{folder.path}/{_MANIFEST_FOLDER}"
    )
    return read_manifest(pages.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file``, ``n_records``, ``n_bytes``, ``sha256`` and ``first_url`` per file of a committed archive."""
    folder = HadoopFolder(spark, path)
    if not folder.has(f"{_MANIFEST_FOLDER}/_SUCCESS"):
        raise FileNotFoundError(f"no committed archive in {path}")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder.path}/{_MANIFEST_FOLDER}"
    )


def read_archive(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read all page records in an archive, with the ``warc_records.PageRecord`` fields and the source ``file``.

    Files are streamed by the executors. A digest, length or record count mismatch fails the job.
    """
    uri = HadoopFolder(spark, path).arrow_uri()
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_file(name: str, n_expected: int) -> Iterator[pa.RecordBatch]:
        filesystem, folder = FileSystem.from_uri(uri)
        rows, n_bytes, n_read = [], 0, 0
        with filesystem.open_input_stream(
            f"{folder}/{name}", compression=None
        ) as stream:
            for n_read, record in enumerate(
                read_records(gzip.open(io.BufferedReader(stream, 1 << 20))), 1
            ):
                rows.append({**record._asdict(), "file": name})
                n_bytes += record.payload_bytes + _HEADER_BYTES
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        if n_read != n_expected:
            raise CorruptArchiveError(
                f"{name} holds {n_read} records, not {n_expected}"
            )
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from read_file(entry["file"], entry["n_records"])

    files = read_manifest(spark, path).select("file", "n_records")
    return files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(
        read_files, from_arrow_schema(schema)
    )
