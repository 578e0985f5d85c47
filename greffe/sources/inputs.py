"""The input tables: the company register, the ledger of filed accounts, and the collectors' logs."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from greffe.sources.table import Table
from greffe.sources.workspace import HadoopFolder

# ``src_pos`` is a register row's position in its extract and defines "first" and "last". In the four log tables,
# the first column is an ID; rows with the same ID are duplicates, and IDs don't imply chronological order.
SCHEMAS = {
    "enterprise": "enterprise_number string, status string, type_of_enterprise string, "
    "juridical_form string, start_date string, src_pos bigint",
    "denomination": "src_pos bigint, entity_number string, lang string, type_of_denomination string, "
    "denomination string",
    "address": "src_pos bigint, entity_number string, type_of_address string, zipcode string, "
    "municipality string, street string, house_number string",
    "activity": "src_pos bigint, entity_number string, nace_version string, nace_code string, "
    "classification string",
    "contact": "src_pos bigint, entity_number string, contact_type string, contact_value string",
    "establishment": "establishment_number string, enterprise_number string, start_date string, "
    "src_pos bigint",
    "registry_code": "src_pos bigint, category string, code string, lang string, description string",
    "ledger": "enterprise string, fiscal_year int, reference string, line_no int, code string, "
    "raw_value string",
    "listing_response": "response_id bigint, service string, enterprise string, page_offset int, "
    "fetched_at timestamp_ntz, status_code int, content_type string, body string",
    "download": "download_id bigint, kind string, target_path string, fetched_at timestamp_ntz, "
    "status_code int, content_type string, csv_text string, pdf_bytes binary",
    "registry_page": "capture_id bigint, enterprise string, fetched_at timestamp_ntz, html string",
    "fetch_outcome": "event_id bigint, enterprise_number string, collector string, ts timestamp_ntz, "
    "status_code int, n_items int, message string",
}


class InputSchemaError(ValueError):
    """Raised when an input is missing required columns."""


def declared_columns(name: str) -> dict[str, str]:
    """Return a mapping of column name to data type for an input table."""
    return dict(column.split() for column in SCHEMAS[name].split(", "))


class Inputs:
    """Access to the input tables in a folder by name, e.g. ``inputs["ledger"]``.

    An input is either a Parquet file or folder named ``<name>.parquet``, or a ``Table`` named ``<name>``
    written by one of the jobs in ``greffe.plans.imports``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, folder)

    def __contains__(self, name: str) -> bool:
        return self._folder.has(f"{name}.parquet") or self._folder.has(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.spark.read.schema(SCHEMAS[name]))

    def on_all_cores(self, name: str) -> DataFrame:
        """Read a table with at least one partition per core, for expensive per-row processing.

        The table is only shuffled if it has fewer input splits than there are cores.
        """
        df = self[name]
        n_cores = self.spark.sparkContext.defaultParallelism
        return (
            df
            if df.rdd.getNumPartitions() >= n_cores
            else df.repartition(n_cores, df.columns[0])
        )

    def check(self, name: str) -> None:
        """Validate that a table has all declared columns, since a read would silently fill missing ones with nulls."""
        actual_cols = self._read(name, self.spark.read).columns
        if missing_cols := [
            column for column in declared_columns(name) if column not in actual_cols
        ]:
            raise InputSchemaError(
                f"{name} in {self._folder.path} lacks the required columns {missing_cols}"
            )

    def _read(self, name: str, reader: DataFrameReader) -> DataFrame:
        if self._folder.has(name) and not self._folder.has(f"{name}.parquet"):
            return Table(self.spark, f"{self._folder.path}/{name}").read()
        return reader.parquet(f"{self._folder.path}/{name}.parquet")
