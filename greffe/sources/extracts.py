"""Read the company register's CSV extracts as strings and load them into bronze tables."""

import re
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from greffe.operators.keyed import lookup
from greffe.operators.ordered import with_preceding_values
from greffe.session import run_concurrently
from greffe.sources.csv_records import read_records
from greffe.sources.inputs import SCHEMAS, InputSchemaError, declared_columns
from greffe.sources.table import Table
from greffe.sources.workspace import broadcast_if_small, checkpoint

# Maps each bronze table to its source extract, which is either a single file or a folder of files.
EXTRACTS = {
    "enterprise": "enterprise.csv",
    "denomination": "denomination.csv",
    "address": "address.csv",
    "activity": "activity.csv",
    "contact": "contact.csv",
    "establishment": "establishment.csv",
    "branch": "branch.csv",
    "registry_code": "code.csv",
    "meta": "meta.csv",
}
# Source headers that still differ from our column names after conversion to snake_case.
HEADER_ALIASES = {
    "language": "lang",
    "municipality_fr": "municipality",
    "street_fr": "street",
    "value": "contact_value",
}

# Strings that are read as null; these are the defaults of pandas' CSV reader.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBERING_BLOCK_SIZE = 250_000


def required_columns(table_name: str) -> list[str]:
    """Return the columns required downstream, or an empty list for the two extracts that no job reads."""
    return (
        [name for name in declared_columns(table_name) if name != "src_pos"]
        if table_name in SCHEMAS
        else []
    )


def _normalize_column_name(header: str, required_cols: Collection[str]) -> str:
    name = re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", header).lower()
    return HEADER_ALIASES[name] if HEADER_ALIASES.get(name) in required_cols else name


def read_extract(
    spark: SparkSession,
    path: str,
    required_cols: Collection[str] = (),
    na_values: Sequence[str] = NA_VALUES,
) -> DataFrame:
    """Read an extract as untrimmed string columns with snake_case names, plus the source position ``src_pos``.

    ``src_pos`` increases by file path and then by record position within the file, and may have gaps.
    """
    header, records_df = read_records(spark, path)
    column_names = [_normalize_column_name(name, required_cols) for name in header]
    if missing_cols := [name for name in required_cols if name not in column_names]:
        raise InputSchemaError(f"{path} lacks the required columns {missing_cols}")

    schema = ", ".join(f"cell{index} string" for index in range(len(column_names)))
    # Wrap the parser in a generator so that pushed-down filters can't make Spark parse the record again.
    parsed_df = records_df.select(
        F.inline(F.array(F.from_csv("text", schema, {"escape": '"'}))), "place"
    )
    na_literals = [F.lit(value) for value in na_values]
    columns = (
        F.when(~parsed_df[i].isin(na_literals), parsed_df[i]).alias(name)
        for i, name in enumerate(column_names)
    )
    return parsed_df.select(*columns, F.col("place").alias("src_pos"))


def number_records(extract_df: DataFrame) -> DataFrame:
    """Replace an extract's ``src_pos`` with a consecutive, 1-based ``position``.

    Row numbers are assigned within blocks of ``src_pos`` values, then offset by the row counts of preceding blocks.
    """
    records_df = extract_df.withColumn(
        "_block", F.expr(f"src_pos div {_NUMBERING_BLOCK_SIZE}")
    )
    records_df = checkpoint(
        records_df.withColumn(
            "_row", F.row_number().over(Window.partitionBy("_block").orderBy("src_pos"))
        )
    )
    offsets_df = with_preceding_values(
        records_df.groupBy("_block").count(),
        [],
        ["_block"],
        totals={"_offset": F.col("count")},
    )
    numbered_df = lookup(
        records_df, broadcast_if_small(offsets_df.drop("count")), ["_block"]
    )
    return numbered_df.select(
        F.expr("_offset + _row AS position"), *extract_df.drop("src_pos").columns
    )


def load_bronze(spark: SparkSession, extract_dir: str, bronze_dir: str) -> DataFrame:
    """Load each extract into a bronze table, replacing any previous load, and return load statistics.

    All headers are validated before anything is written. The result has each table's ``n_rows`` and
    ``n_null_cells``, plus a ``total`` row with their sums.
    """

    def read_source(name: str) -> DataFrame:
        return read_extract(
            spark, f"{extract_dir}/{EXTRACTS[name]}", required_columns(name)
        )

    def load_table(name: str) -> DataFrame:
        bronze_df = (
            Table(spark, f"{bronze_dir}/{name}").replace(extract_dfs[name]).read()
        )
        null_count_expr = " + ".join(
            f"count_if(`{column}` IS NULL)" for column in bronze_df.columns
        )
        return bronze_df.selectExpr(
            f"'{name}' AS name",
            "count(*) AS n_rows",
            f"{null_count_expr} AS n_null_cells",
        )

    extract_dfs = dict(zip(EXTRACTS, run_concurrently(spark, read_source, EXTRACTS)))
    counts_df = reduce(
        DataFrame.unionByName, run_concurrently(spark, load_table, EXTRACTS)
    )
    return (
        counts_df.rollup("name")
        .agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_null_cells").alias("n_null_cells")
        )
        .selectExpr("coalesce(name, 'total') AS table_name", "n_rows", "n_null_cells")
    )
