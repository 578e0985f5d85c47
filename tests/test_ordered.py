"""Test that the ordered operators match per-group window results, even when a group spans every partition."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from greffe.operators.ordered import (
    compute_exact_quantiles,
    get_top_n_per_group,
    with_preceding_values,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    keys = ["hot"] * 900 + [None] * 400 + [str(rng.randrange(40)) for _ in range(200)]
    return [
        (key, position, rng.choice([None, 0.0, 0.0, rng.random()]))
        for position, key in enumerate(keys)
    ]


@pytest.fixture
def rows(spark, records, configured):
    with configured({"spark.sql.shuffle.partitions": "13"}):
        yield spark.createDataFrame(records, "key string, place int, value double")


def test_running_totals_and_previous_values_carry_across_partitions(rows):
    sparse_col = F.when(F.col("place") % 500 == 499, F.col("place"))
    window = (
        Window.partitionBy("key")
        .orderBy(F.desc("place"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = rows.select(
        "*",
        F.coalesce(F.sum("place").over(window), F.lit(0)),
        F.last(sparse_col, True).over(window),
    )
    actual_df = with_preceding_values(
        rows,
        ["key"],
        [F.desc("place")],
        {"total": F.col("place")},
        {"last_rare": sparse_col},
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_top_n_above_group_limit_threshold_matches_window_result(rows, configured):
    expected = collect_sorted_rows(get_top_n_per_group(rows, ["key"], ["place"], 300))
    with configured({"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        assert (
            collect_sorted_rows(get_top_n_per_group(rows, ["key"], ["place"], 300))
            == expected
        )


def test_quantiles_match_numpy(rows, records):
    probabilities = {"low": 0.0, "q1": 0.25, "q3": 0.75, "p99": 0.99, "high": 1.0}
    actual = collect_sorted_rows(
        compute_exact_quantiles(rows, ["key"], "value", probabilities)
    )
    assert {row[0] for row in actual} == {
        key for key, _, value in records if value is not None
    }
    for key, n_values, *quantiles in actual:
        values = [
            value
            for record_key, _, value in records
            if record_key == key and value is not None
        ]
        assert n_values == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )
