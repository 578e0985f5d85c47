"""Archives of downloaded filing texts and PDF documents.

Each archive has two tables: an append-only ``contents`` table and a narrow ``index`` of each path's current
version. A merge selects downloads using only their ids and timestamps, and shuffles content only for those it
writes. Merges are idempotent, so an interrupted merge can safely be retried.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greffe.functions.paths import parse_filing_keys
from greffe.operators.documents import (
    DOCUMENT_KEYS,
    deduplicate_documents,
    filter_valid_documents,
)
from greffe.operators.filings import DOWNLOAD_ORDER, filter_valid_filings
from greffe.operators.keyed import filter_newer_than_stored, get_latest_per_key, lookup
from greffe.sources.table import Table
from greffe.sources.workspace import materialize


def with_digest(df: DataFrame, content: str) -> DataFrame:
    """Add the byte size and SHA-256 digest of the binary or UTF-8 text column named by ``content``."""
    return df.selectExpr(
        "*",
        f"bigint(octet_length({content})) AS n_bytes",
        f"sha2({content}, 256) AS sha256",
    )


def fetch_selected_downloads(selected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return the full rows of the ``selected`` downloads, deduplicated by ``download_id``.

    The ids are materialized first so Spark knows their size and, if small, avoids shuffling the other downloads.
    """
    matched = downloads.join(
        materialize(selected.select("download_id")), "download_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("download_id").orderBy("download_id")
    )
    return (
        matched.withColumn("_delivery", row_number)
        .filter("_delivery = 1")
        .select(*downloads.columns)
    )


def _filter_downloads(downloads: DataFrame, wanted: DataFrame | None) -> DataFrame:
    return (
        downloads
        if wanted is None
        else lookup(downloads, wanted.distinct(), wanted.columns, "left_semi")
    )


class _Archive:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], content: str):
        self._index = Table(spark, f"{path}/index", keys)
        self._contents = Table(spark, f"{path}/contents", compact_after=None)
        self._content = content

    def index(self) -> DataFrame:
        """Return each archived file's path, download metadata, size and digest without reading its content."""
        return self._index.read()

    def read(self) -> DataFrame:
        """Return the ``index`` joined with each file's content."""
        contents = fetch_selected_downloads(
            self._index.read(),
            self._contents.read().select("download_id", self._content),
        )
        return self.index().join(contents, "download_id")

    def _store(self, selected: DataFrame, downloads: DataFrame) -> None:
        appended = self._contents.append(
            with_digest(fetch_selected_downloads(selected, downloads), self._content)
        ).last_written()
        self._index.upsert(appended.drop(self._content))


class FilingArchive(_Archive):
    """Filing texts (``csv_text``) keyed by path. The latest download is kept regardless of merge order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/filing_archive", ["path"], "csv_text")
        self._versions = Table(spark, f"{folder}/filing_archive/versions")

    def merge(
        self, downloads: DataFrame, wanted: DataFrame | None = None
    ) -> "FilingArchive":
        """Merge valid ``downloads``, optionally only those whose ``path`` or ``download_id`` is in ``wanted``."""
        filings = filter_valid_filings(downloads)
        versions = self._versions.append(
            _filter_downloads(filings.drop("csv_text"), wanted)
        ).last_written()
        selected = get_latest_per_key(versions, ["path"], DOWNLOAD_ORDER)
        if self._index.exists():
            selected = filter_newer_than_stored(
                selected, self._index.read(), ["path"], DOWNLOAD_ORDER
            )
        self._store(selected, filings)
        return self

    def index(self) -> DataFrame:
        """Return each archived filing's path, keys, download metadata, size, digest and version count."""
        versions = (
            self._versions.read()
            .groupBy("path")
            .agg(F.count_distinct("download_id").alias("n_versions"))
        )
        return (
            super()
            .index()
            .join(versions, "path", "left")
            .select("*", *parse_filing_keys("path"))
        )


class DocumentArchive(_Archive):
    """PDF bytes (``content``) keyed by kind and path. Filings are overwritten; statutes keep their first copy."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/document_archive", DOCUMENT_KEYS, "content")

    def merge(
        self, downloads: DataFrame, wanted: DataFrame | None = None
    ) -> "DocumentArchive":
        """Merge valid ``downloads``, optionally only those whose ``path`` or ``download_id`` is in ``wanted``."""
        documents = filter_valid_documents(downloads)
        selected = deduplicate_documents(
            _filter_downloads(documents.drop("content"), wanted)
        )
        if self._index.exists():
            existing = self.index().select(
                *DOCUMENT_KEYS, F.struct(*DOWNLOAD_ORDER).alias("stored")
            )
            is_newer_filing = (F.col("kind") == "filing_pdf") & (
                F.struct(*DOWNLOAD_ORDER) > F.col("stored")
            )
            selected = selected.join(existing, DOCUMENT_KEYS, "left").filter(
                F.col("stored").isNull() | is_newer_filing
            )
        self._store(selected, documents)
        return self
