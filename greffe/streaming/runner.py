"""Helpers for reading logs as streams, processing the available micro-batches, and replaying stored logs."""

import uuid
from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greffe.session import default_settings, is_local
from greffe.sources.inputs import SCHEMAS
from greffe.sources.workspace import HadoopFolder

# State grows with the number of companies, so it is kept on disk rather than on the executors' heaps.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_log_stream(
    spark: SparkSession, input_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read the log ``name`` as a stream of Parquet files, discovered recursively under ``<input_dir>/<name>``.

    If ``max_batch_bytes`` is set, a backlog is split into micro-batches of approximately that size.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(f"{input_dir}/{name}")


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``write_batch(df, batch_id)`` for each micro-batch of new or updated rows since the last checkpoint."""
    spark = stream_df.sparkSession
    settings = dict(STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    with default_settings(spark, settings):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_logs(
    logs: Mapping[str, DataFrame], input_dir: str, n_batches: int
) -> Iterator[dict[str, DataFrame]]:
    """Replay stored logs in batches, e.g. for a backfill, yielding the streaming DataFrames after each batch.

    Every row is delivered exactly once, in no particular order. Each batch is moved into ``input_dir`` as a unit,
    and empty batches are still written.
    """
    spark = next(iter(logs.values())).sparkSession
    folder = HadoopFolder(spark, input_dir)
    replay_id = uuid.uuid4().hex
    for name, log_df in logs.items():
        batched_df = log_df.withColumn(
            "delivery", F.pmod(F.xxhash64(log_df.columns[0]), F.lit(n_batches))
        )
        batched_df.write.partitionBy("delivery").parquet(
            f"{input_dir}/staged/{replay_id}/{name}"
        )
        folder.make(name)
    streams = {name: read_log_stream(spark, input_dir, name) for name in logs}
    for batch_index in range(n_batches):
        for name, log_df in logs.items():
            staging_path = f"staged/{replay_id}/{name}/delivery={batch_index}"
            target_path = f"{name}/{replay_id}-{batch_index}"
            if folder.has(staging_path):
                folder.move(staging_path, target_path)
            else:
                log_df.filter(F.lit(False)).write.parquet(f"{input_dir}/{target_path}")
        yield streams
