"""Jobs that ingest raw files into input tables. Their ``out_dir`` is the ``data_dir`` of the other jobs."""

from pyspark.sql import DataFrame, SparkSession

from greffe.sources.extracts import load_bronze
from greffe.sources.filing_files import read_ledger_files
from greffe.sources.inputs import declared_columns
from greffe.sources.table import Table
from greffe.sources.workspace import resolve_output_folder


def import_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the register's nine CSV extracts as bronze tables and return a load summary."""
    return load_bronze(spark, data_dir, resolve_output_folder(spark, out_dir))


def import_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the filing files ``csv/<enterprise>/<year>_<reference>.csv`` once and write them to the ledger table."""
    lines = (
        read_ledger_files(spark, data_dir)
        .select(*declared_columns("ledger"))
        .fillna({"reference": ""})
    )
    # Write evenly sized files clustered by enterprise, so partial aggregation reduces downstream shuffles.
    rebalanced_lines = lines.hint("rebalance", "enterprise")
    return (
        Table(spark, f"{resolve_output_folder(spark, out_dir)}/ledger")
        .replace(rebalanced_lines)
        .read()
    )
