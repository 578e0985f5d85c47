"""Versioned Parquet tables with atomic replace and upsert.

Plain Parquet supports neither ``MERGE`` nor an atomic overwrite, so each write goes to a new version folder and
is committed only once its marker file exists::

    gold/00000001-snapshot/   all rows
    gold/00000002-changes/    updates, inserts and deletes on top of earlier versions

Nothing is overwritten or removed: a failed job leaves the table unchanged, a previously read DataFrame stays
valid, and the cost of an upsert is proportional to its changes. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from greffe.operators.keyed import upsert_rows, require_unique
from greffe.sources.workspace import HadoopFolder, resolve_output_folder

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT, _CHANGES = "snapshot", "changes"
_VERSION_PATTERN = re.compile(f"([0-9]+)-(?:{_SNAPSHOT}|{_CHANGES})")
_DELETED_COLUMN = "_deleted"


class Table:
    """A versioned Parquet table stored under ``path``.

    Upserts match on ``keys``, which must be non-null. Keys are saved in the table metadata, so readers can omit them.
    Filters on the ``partition_by`` columns prune partitions. If the table has keys, they must include these columns.

    Compaction is tiered: once a level has more than ``compact_after`` versions, they are merged into one version at
    the next level, so a row is rewritten a logarithmic number of times. ``None`` disables compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_after: int | None = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        self._folder = HadoopFolder(spark, path)
        self._partition_by = list(partition_by)
        self._compact_after = compact_after
        self._last_write = None

    def exists(self) -> bool:
        return self._state() is not None

    def live_versions(self) -> list[str]:
        """Return the version folders a read uses, oldest first. Others can be expired once no job is reading them."""
        return list(state["live"]) if (state := self._state()) else []

    def read(self) -> DataFrame:
        """Read the current rows; later writes are not visible in the returned DataFrame."""
        if not (state := self._state()):
            raise FileNotFoundError(f"no finished write in {self._folder.path}")
        schema = StructType.fromJson(state["schema"])
        versions = list(state["live"])
        if len(versions) == 1 or not state["keys"]:
            return self._scan(state, schema, versions)
        snapshot_df = self._scan(state, schema, versions[:1]).withColumn(
            _DELETED_COLUMN, F.lit(False)
        )
        merged_df = upsert_rows(
            snapshot_df, self._net_changes(state, versions[1:]), state["keys"]
        )
        return merged_df.filter(f"{_DELETED_COLUMN} IS NOT TRUE").select(*schema.names)

    def last_written(self) -> DataFrame:
        """Read back the rows from this instance's latest write, for incremental downstream processing."""
        return self._scan(*self._last_write)

    def replace(self, df: DataFrame, check_keys: bool = False) -> "Table":
        """Replace the table's contents with ``df``. If ``check_keys`` is set, reject duplicate keys."""
        state = {
            "schema": df.schema.jsonValue(),
            "keys": self.keys,
            "partition_by": self._partition_by,
            "live": {},
        }
        state = self._write(df, state, check_keys=check_keys)
        self._last_write = state, df.schema, list(state["live"])
        return self

    def upsert(
        self, df: DataFrame, deleted: str | None = None, check_keys: bool = False
    ) -> "Table":
        """Upsert whole rows by key. ``deleted`` names an optional boolean column that marks keys for deletion."""
        if not self.keys:
            raise ValueError("an upsert needs a table with keys")
        if deleted and self.exists():
            df = df.withColumnRenamed(deleted, _DELETED_COLUMN)
        elif deleted:
            df = df.filter(f"{deleted} IS NOT TRUE").drop(deleted)
        return self.append(df, check_keys)

    def append(self, df: DataFrame, check_keys: bool = False) -> "Table":
        """Append rows, compacting accumulated versions as needed to keep reads cheap."""
        if not (state := self._state()):
            return self.replace(df, check_keys)
        self._require_fit(df, state)
        state = self._write(df, state, check_keys=check_keys)
        self._last_write = state, df.schema, list(state["live"])[-1:]
        compaction_level = 0
        while self._compact_after:
            to_compact = [
                version
                for version, level in state["live"].items()
                if level == compaction_level
            ]
            if len(to_compact) <= self._compact_after:
                break
            remaining = {
                version: level
                for version, level in state["live"].items()
                if version not in to_compact
            }
            merged_df, compaction_level = (
                self._net_changes(state, to_compact) if remaining else self.read()
            ), compaction_level + 1
            state = self._write(
                merged_df, state | {"live": remaining}, compaction_level
            )
        return self

    def _versions(self) -> list[str]:
        return [
            name for name in self._folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _state(self) -> dict | None:
        """Load the latest commit marker: table metadata and the ``live`` versions with their compaction levels."""
        markers = (
            f"{version}/{_COMMIT_MARKER}" for version in reversed(self._versions())
        )
        return next(
            (
                json.loads(self._folder.read_text(name))
                for name in markers
                if self._folder.has(name)
            ),
            None,
        )

    def _require_fit(self, df: DataFrame, state: dict) -> None:
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(state["schema"])
        }
        actual_types = {
            name: dtype for name, dtype in df.dtypes if name != _DELETED_COLUMN
        }
        if actual_types != expected_types:
            raise ValueError(
                f"{self._folder.path} has the columns {expected_types}, not {actual_types}"
            )
        if self.keys != state["keys"]:
            raise ValueError(
                f"{self._folder.path} has the keys {state['keys']}, not {self.keys}"
            )

    def _scan(
        self, state: dict, schema: StructType, versions: Sequence[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        paths = [f"{self._folder.path}/{name}" for name in versions]
        if not state["partition_by"]:
            return reader.parquet(*paths)
        # Spark's partition discovery supports only one root path per read.
        return reduce(DataFrame.union, map(reader.parquet, paths)).select(*schema.names)

    def _net_changes(self, state: dict, versions: Sequence[str]) -> DataFrame:
        """Merge consecutive change versions, keeping the latest row per key, including tombstones."""
        schema = StructType.fromJson(state["schema"])
        if not state["keys"]:
            return self._scan(state, schema, versions)
        change_schema = StructType(
            [*schema, StructField(_DELETED_COLUMN, BooleanType())]
        )
        if len(versions) == 1:
            return self._scan(state, change_schema, versions)
        change_dfs = (
            self._scan(state, change_schema, [name]).withColumn("_version", F.lit(name))
            for name in versions
        )
        row_num = F.row_number().over(
            Window.partitionBy(*state["keys"]).orderBy(F.desc("_version"))
        )
        return (
            reduce(DataFrame.union, change_dfs)
            .withColumn("_age", row_num)
            .filter("_age = 1")
            .drop("_version", "_age")
        )

    def _write(
        self,
        df: DataFrame,
        state: dict,
        compaction_level: int = 0,
        check_keys: bool = False,
    ) -> dict:
        """Commit ``df`` on top of the live versions in ``state`` and return the new state."""
        version_number = 1 + max(
            (int(_VERSION_PATTERN.fullmatch(name)[1]) for name in self._versions()),
            default=0,
        )
        version = f"{version_number:08d}-{_CHANGES if state['live'] else _SNAPSHOT}"
        output_df = (
            df.hint("rebalance", *state["partition_by"])
            if state["partition_by"] and state["keys"]
            else df
        )
        output_df.write.parquet(
            f"{self._folder.path}/{version}", partitionBy=state["partition_by"] or None
        )
        if check_keys:
            require_unique(self._scan(state, df.schema, [version]), self.keys)
        state = state | {"live": state["live"] | {version: compaction_level}}
        self._folder.publish_text(f"{version}/{_COMMIT_MARKER}", json.dumps(state))
        return state


def create_scratch_table(spark: SparkSession) -> Table:
    """Create a scratch table in shared storage, to which an iterative job appends the results of each iteration."""
    return Table(spark, resolve_output_folder(spark, None))
