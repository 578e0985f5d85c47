"""I/O for the collectors' one-file-per-document layout: ``csv/<enterprise>/<year>_<reference>.csv``.

Files are written, listed and read on executors, so no single machine holds the whole directory tree. Millions of
small files are still slow to list and open: read a tree once and save the result as Parquet.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from greffe.functions.paths import parse_filing_keys, is_safe_relative_path
from greffe.functions.text import filing_fields, split_lines
from greffe.operators.accounts import FILING_KEYS
from greffe.sources.workspace import HadoopFolder

_BATCH_BYTES = 16 << 20
_BATCH_ENTRIES = 10_000


def land_files(files_df: DataFrame, root: str) -> int:
    """Write each row's ``content`` (bytes, or text as UTF-8) to its ``path`` under ``root``; return the file count.

    Executors write in parallel. Each file is written to a hidden temporary path and then renamed, so a failed or
    retried task never exposes a partial file. A path that could escape ``root`` fails the job.
    """
    folder = HadoopFolder(files_df.sparkSession, root)
    folder.make("")
    root_uri = folder.arrow_uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                parent_dir = f"{base_path}/{path}".rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{base_path}/{path}")
            yield pa.record_batch({"n_files": [batch.num_rows]})

    invalid_path_error = F.raise_error(
        F.concat_ws(" ", F.lit("not a plain relative path:"), "path")
    )
    validated_df = files_df.select(
        F.when(is_safe_relative_path(F.col("path")), F.col("path"))
        .otherwise(invalid_path_error)
        .alias("path"),
        F.col("content").cast("binary"),
    )
    return (
        validated_df.mapInArrow(write_files, "n_files bigint")
        .agg(F.sum("n_files"))
        .first()[0]
        or 0
    )


def _repartition_paths(paths_df: DataFrame) -> DataFrame:
    """Repartition paths across all cores. The rows are so small that AQE would coalesce them into a few tasks."""
    spark = paths_df.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return paths_df.repartition(
        max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism), "path"
    )


def list_folder_entries(
    folders_df: DataFrame, root: str, file_type: FileType
) -> DataFrame:
    """List the ``path`` of each file or subfolder directly under each folder ``path``, all relative to ``root``.

    Entries whose names start with a dot or an underscore are skipped, and a missing folder is treated as empty.
    """
    root_uri = HadoopFolder(folders_df.sparkSession, root).arrow_uri()

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, base_path), paths = FileSystem.from_uri(root_uri), []
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            for entry in filesystem.get_file_info(
                FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            ):
                if entry.type == file_type and not entry.base_name.startswith(
                    (".", "_")
                ):
                    paths.append(f"{folder}/{entry.base_name}")
                if len(paths) == _BATCH_ENTRIES:
                    yield pa.record_batch({"path": paths})
                    paths = []
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    return folders_df.select("path").mapInArrow(list_entries, "path string")


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add a binary ``content`` column read from each row's ``path`` under ``root``. Empty files yield empty bytes."""
    root_uri = HadoopFolder(files_df.sparkSession, root).arrow_uri()

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(root_uri)
        for batch in batches:
            contents, n_bytes = [], 0
            for stop, path in enumerate(batch["path"].to_pylist(), 1):
                with filesystem.open_input_file(f"{base_path}/{path}") as stream:
                    contents.append(stream.read())
                n_bytes += len(contents[-1])
                if n_bytes >= _BATCH_BYTES or stop == len(batch):
                    yield batch[stop - len(contents) : stop].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    return _repartition_paths(files_df).mapInArrow(
        read_contents,
        StructType([*files_df.schema, StructField("content", BinaryType())]),
    )


def parse_ledger_lines(filings_df: DataFrame, source_col: str = "path") -> DataFrame:
    """Parse filings (``path``, ``csv_text``) into one ledger row per line, skipping empty and space-only lines.

    The text is parsed as headerless CSV with two string columns. Filing keys are derived from the path only, and
    ``source_col`` is carried through to each output row.
    """
    lines = split_lines(F.regexp_replace("csv_text", r"^\x{FEFF}", ""))
    return (
        filings_df.select(source_col, *parse_filing_keys("path"), "csv_text")
        .select(source_col, *FILING_KEYS, F.posexplode(lines).alias("index", "line"))
        .filter("trim(line) != ''")
        # Wrap the parser in a generator so that pushed-down filters can't make Spark parse the line again.
        .select(
            source_col,
            *FILING_KEYS,
            F.expr("index + 1 AS line_no"),
            F.inline(F.array(filing_fields(F.col("line")))),
        )
    )


def read_ledger_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ledger rows from all files matching ``csv/*/*.csv`` under ``root``."""
    if not HadoopFolder(spark, root).has():
        raise FileNotFoundError(f"no folder {root}")
    folders_df = list_folder_entries(
        spark.sql("SELECT 'csv' AS path"), root, FileType.Directory
    )
    files_df = read_files(
        list_folder_entries(_repartition_paths(folders_df), root, FileType.File).filter(
            "endswith(path, '.csv')"
        ),
        root,
    )
    return parse_ledger_lines(
        files_df.select("path", F.col("content").cast("string").alias("csv_text"))
    )
