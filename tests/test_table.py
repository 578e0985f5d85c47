import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from greffe.operators.keyed import DuplicateKeyError
from greffe.sources.table import Table
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "value string, key int")


@pytest.fixture
def table(spark, tmp_path, rows):
    return Table(spark, tmp_path / "a table", ["key"], compact_after=3).replace(
        rows(("a", 1), ("b", 2))
    )


def test_upsert_replaces_entire_row_with_latest_version(table, rows):
    table.upsert(rows(("x", 2), ("c", 3))).upsert(rows((None, 2)))
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 1), ("c", 3)]


def test_keys_are_required_for_writes_but_not_reads(spark, tmp_path, table, rows):
    table.upsert(rows(("x", 2)))
    unkeyed_table = Table(spark, tmp_path / "a table")
    assert collect_sorted_rows(unkeyed_table.read()) == [("a", 1), ("x", 2)]
    with pytest.raises(ValueError, match="keys"):
        unkeyed_table.append(rows(("y", 2)))


def test_deleted_key_can_be_reinserted(table, rows):
    table.upsert(
        rows(("x", 1), ("y", 2)).selectExpr("*", "key = 1 AS gone"), deleted="gone"
    )
    assert collect_sorted_rows(table.read()) == [("y", 2)]
    assert collect_sorted_rows(table.upsert(rows(("z", 1))).read()) == [
        ("y", 2),
        ("z", 1),
    ]


def test_replace_overwrites_rows_without_invalidating_earlier_reads(table, rows):
    previous_df = table.upsert(rows(("c", 3))).read()
    assert collect_sorted_rows(table.replace(rows(("z", 9))).read()) == [("z", 9)]
    assert previous_df.count() == 3


def test_accumulated_changes_are_compacted_into_snapshot(table, rows):
    for key in range(3):
        table.upsert(rows(("new", key)))
    assert len(table.live_versions()) == 1
    assert collect_sorted_rows(table.read()) == [("new", 0), ("new", 1), ("new", 2)]
    assert collect_sorted_rows(table.last_written()) == [("new", 2)]


def test_upsert_rejects_duplicate_keys_and_leaves_table_unchanged(table, rows):
    with pytest.raises(DuplicateKeyError):
        table.upsert(rows(("x", 3), ("y", 3)), check_keys=True)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(rows(("x", 1), ("y", 2)).filter("assert_true(key = 1) IS NULL"))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    assert table.upsert(rows(("c", 3))).read().count() == 3


def test_upsert_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError, match="columns"):
        table.upsert(rows(("x", 1)).drop("value"))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path / "absent").read()


def test_later_compactions_preserve_snapshot_and_tombstones(spark, tmp_path, rows):
    table = Table(spark, tmp_path, ["key"], compact_after=2).replace(
        rows(("a", 1), ("b", 2))
    )
    for key in range(3, 7):
        table.upsert(rows(("new", key)))
    table.upsert(rows(("a", 1)).selectExpr("*", "true AS gone"), deleted="gone")
    assert table.live_versions() == ["00000004-snapshot", "00000008-changes"]
    assert collect_sorted_rows(table.read(), "key") == [(key,) for key in range(2, 7)]
