"""Shared storage utilities: folder access on the cluster's file system, and reliable lineage truncation."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greffe.session import default_settings, is_local

MAX_BROADCAST_ROWS = 100_000
_PASSES_PER_TABLE = 6
# Keep row groups small even when a single row is several megabytes, to bound reader and writer memory.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every executor."""
        return self._fs.makeQualified(self._child("")).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return ``uri`` with a PyArrow-compatible scheme, for tasks that open files directly."""
        return re.sub("^s3[an]:", "s3:", self.uri())

    def has(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        entries = self._fs.listStatus(self._child("")) if self.has() else []
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def next_numbered(self) -> str:
        """Return the path of the next numbered subfolder (0001, 0002, ...), so that output is never overwritten."""
        next_number = (
            max((int(name) for name in self.names() if name.isdecimal()), default=0) + 1
        )
        return f"{self.path}/{next_number:04d}"

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)


def get_shared_root(spark: SparkSession) -> str:
    """The folder all executors share, ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="greffe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return the folder for a job's tables: ``output_dir`` if given, otherwise a new path in shared storage."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_root(spark)}/greffe-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table in shared storage and clean up the resulting shuffle files.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size.
    """
    spark = df.sparkSession
    path = resolve_output_folder(df.sparkSession, None)
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_pass(df: DataFrame, iteration: int) -> DataFrame:
    """Checkpoint the result of one iteration of a job, materializing it as a table every few iterations instead.

    A checkpoint inherits Spark's size estimate, which every self-join squares: after about 25 iterations,
    computing the estimate takes longer than the job itself. A table has a known size, which resets the estimate.
    """
    return checkpoint(df) if iteration % _PASSES_PER_TABLE else materialize(df)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a DataFrame of narrow rows and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark can't tell at planning time that an aggregate is small, and would start shuffling the other side of the join.
    """
    df = checkpoint(df)
    return F.broadcast(df) if df.count() <= max_rows else df
