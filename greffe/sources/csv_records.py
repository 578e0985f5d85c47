"""Splittable record reader for CSV files of any size whose quoted fields may contain line breaks.

Spark's multiline reader uses a single task per file. This reader evaluates each line for both possible starting
states, outside and inside a quoted field, then resolves each split's actual starting state from small per-split
summaries. A quote opens a quoted field only at the start of the field; anywhere else it is a literal character.
"""

import csv
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from greffe.sources.inputs import InputSchemaError
from greffe.sources.workspace import MAX_BROADCAST_ROWS, materialize

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
# Match a line that ends inside a quoted field, given that it starts outside or inside one, respectively.
_OPENS_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_CONTINUES_QUOTE_PATTERN = (
    rf'{_QUOTED_CONTENT_PATTERN}(?:\z|"[^,]*+,{_OPENS_QUOTE_PATTERN})'
)


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field, so its record boundaries can't be determined."""


def _materialize_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``file``, ``split`` and ``row``. Materialized because a rescan may split differently."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("text"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").rlike(f"^{_OPENS_QUOTE_PATTERN}").alias("opens"),
        F.col("value").rlike(f"^{_CONTINUES_QUOTE_PATTERN}").alias("stays_open"),
    )
    return materialize(lines)


def _summarize_splits(lines: DataFrame) -> list[Row]:
    """Collect one summary row per split, in read order. This is no more than Spark holds to plan the scan.

    A line whose ending quote state is independent of its starting state resets the state (``settled``).
    Any other line either preserves the state or toggles it (``swaps``).
    """
    splits = lines.groupBy("file", "split").agg(
        F.expr("min(row) AS first_row"),
        F.expr("count(*) AS n_lines"),
        F.expr("min_by(IF(split = 0, text, NULL), row) AS header"),
        F.expr("bool_or(opens) AS has_opening"),
        F.expr("min(row) FILTER (WHERE NOT stays_open) AS first_closing"),
        F.expr("max(struct(row, opens)) FILTER (WHERE opens = stays_open) AS settled"),
        F.expr("collect_list(row) FILTER (WHERE opens AND NOT stays_open) AS swaps"),
    )
    toggled = F.expr(
        "size(filter(swaps, row -> row > coalesce(settled.row, -1))) % 2 = 1"
    )
    return sorted(
        splits.withColumn("swaps", toggled).collect(),
        key=lambda split: (unquote(split.file), split.split),
    )


def _compute_split_offsets(splits: list[Row]) -> pa.Table:
    """Compute each split's offset (``shift``) from row ids to global line positions, and its run ids.

    A run is a group of complete records. Rows up to ``spill_end`` continue a record from an earlier split,
    so they belong to ``spill_run``.
    """
    offsets, n_lines = [], 0
    for file, file_splits in groupby(splits, lambda split: split.file):
        in_quotes, run = False, None
        for split in file_splits:
            last_row = split.first_row + split.n_lines - 1
            closing_row = (
                last_row if split.first_closing is None else split.first_closing
            )
            spill_end = closing_row if in_quotes else -1
            header_row = split.first_row if split.split == 0 else -1
            offsets.append(
                (
                    file,
                    split.split,
                    n_lines - split.first_row,
                    header_row,
                    spill_end,
                    run or 0,
                    n_lines,
                )
            )
            run = n_lines if spill_end < last_row else run
            in_quotes = (
                split.settled.opens if split.settled else in_quotes
            ) != split.swaps
            n_lines += split.n_lines
        if in_quotes:
            raise UnclosedQuoteError(f"{file} ends inside a quoted cell")
    return pa.table(
        list(zip(*offsets)),
        ["file", "split", "shift", "header_row", "spill_end", "spill_run", "own_run"],
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record. Each window partition is one run, roughly the size of a split."""
    window = (
        Window.partitionBy("run")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_reset = F.last(
        F.expr("IF(opens = stays_open, int(opens) + n_swaps, NULL)"), ignorenulls=True
    ).over(window)
    record_index = F.count_if(~F.col("ends_inside")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], "\n"
    )
    return (
        lines.withColumn("run", F.expr("IF(row <= spill_end, spill_run, own_run)"))
        .withColumn(
            "n_swaps", F.count_if(F.expr("opens AND NOT stays_open")).over(window)
        )
        .withColumn(
            "ends_inside",
            (F.coalesce(last_reset, F.lit(0)) + F.col("n_swaps")) % 2 == 1,
        )
        .withColumn("record", record_index)
        .groupBy("run", "record")
        .agg(F.min("place").alias("place"), text.alias("text"))
    )


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header of a file, folder or glob, and each non-empty record's ``text`` and position (``place``).

    Lines end with LF or CRLF, and line breaks inside a field are preserved. Every file must begin with the same
    single-line header. Records are shuffled only if a field contains a line break.
    """
    lines = _materialize_lines(spark, path)
    splits = _summarize_splits(lines)
    headers = {
        tuple(next(csv.reader([split.header])))
        for split in splits
        if split.header is not None
    }
    if len(headers) != 1:
        raise InputSchemaError(
            f"the files of {path} must have one and the same header, not {sorted(headers)}"
        )

    offsets = spark.createDataFrame(_compute_split_offsets(splits))
    indexed_lines = (
        lines.join(
            F.broadcast(offsets) if len(splits) <= MAX_BROADCAST_ROWS else offsets,
            ["file", "split"],
        )
        .filter("row != header_row")
        .withColumn("place", F.expr("row + shift"))
    )
    records = (
        _merge_multiline_records(indexed_lines)
        if any(split.has_opening for split in splits)
        else indexed_lines
    )
    trimmed = records.select(
        "place", F.regexp_replace("text", r"\r\z", "").alias("text")
    )
    return list(headers.pop()), trimmed.filter("text != ''")
