"""Shared test helpers for building small input tables and comparing results against DuckDB."""

import io
import math
import os
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from greffe.sources.inputs import SCHEMAS, declared_columns

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_timestamp(minutes: float) -> datetime:
    """Return the timestamp `minutes` minutes after 2026-07-10 00:00."""
    return datetime(2026, 7, 10) + timedelta(minutes=minutes)


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow input table from tuples or dicts. Missing columns are filled with nulls."""
    columns = declared_columns(table_name)
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def make_input_df(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_inputs(data_dir: Path, **tables: list) -> str:
    """Write all input tables to `data_dir` as Parquet and return its path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value]
    return value is not None, value


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_equal(list(left.items()), list(right.items()))
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_item.type)
            or actual_item.type == expected_item.type
        ), (actual_item, expected_item)
    assert len(actual) == len(expected), (len(actual), len(expected))
    for actual_item, expected_item in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        assert _values_equal(actual_item, expected_item), (actual_item, expected_item)


def page(fields: dict | None = None, directors: list | None = None) -> str:
    """Build the HTML for a registry page with labelled fields and an optional directors section."""
    rows = [
        f"<tr><td>{label}</td><td>{value}</td></tr>"
        for label, value in (fields or {}).items()
    ]
    if directors is not None:
        rows.append("<tr><td><h2>Fonctions</h2></td></tr>")
        for director in directors:
            name, role = (director, "Gérant") if isinstance(director, str) else director
            rows.append(f"<tr><td>{role}</td><td>{name}</td><td>2020</td></tr>")
    return f"<table>{''.join(rows)}</table>"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]
