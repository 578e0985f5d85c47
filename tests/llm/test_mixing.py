import random
import re
from collections import Counter

import pytest

from greffe.llm.mixing import (
    apply_mix,
    assign_round_robin_weights,
    plan_mix,
    with_source_targets,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import get_executed_plan, collect_sorted_rows


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    rows = [(1, "", None, source) for source in ["b", None, "B", "é", "", "b"]]
    weights_df = assign_round_robin_weights(make_documents_df(spark, rows), (5, 2, 1))
    assert collect_sorted_rows(weights_df) == [
        (None, 2),
        ("", 5),
        ("B", 2),
        ("b", 1),
        ("é", 5),
    ]


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 90, 2.0),
        ("c", 100, 1.0),
        ("d", 100, 1.0),
        ("e", 0, 5.0),
    ]
    targets_df = with_source_targets(
        spark.createDataFrame(rows, "source string, source_size long, weight double"),
        1.5,
        2,
    )
    assert collect_sorted_rows(targets_df, "source", "target") == [
        ("a", 20),
        ("b", 180),
        ("c", 125),
        ("d", 125),
        ("e", 0),
    ]


def test_each_source_is_within_half_a_document_of_its_target(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "c", "d", None], [9, 1, 2, 3, 3], k=900)
    rows = [
        (n, "w " * rng.randint(1, 60), None, source) for n, source in enumerate(sources)
    ]
    rows += [(-n, text, None, "hot") for n, text in enumerate(EDGE_CASE_TEXTS, 1)] + [
        (None, "no id", None, "hot")
    ] * 2
    corpus_df = make_documents_df(spark, rows)
    weights_df = assign_round_robin_weights(corpus_df, (5, 2, 1))
    plan_df = plan_mix(corpus_df, weights_df, budget=1.5, fan_in=8)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(plan_df))

    plan_rows = plan_df.collect()
    expected_sizes = Counter(
        (row[0], len(re.findall("[^\x20\x09-\x0d]+", row[1] or ""))) for row in rows
    )
    assert Counter((row.doc_id, row.size) for row in plan_rows) == expected_sizes
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan_rows)
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan_rows if row.source == source) - target)
            <= 30
        )
    assert all(
        (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        for row in plan_rows
    )

    mixed_df = apply_mix(corpus_df, plan_df)
    assert mixed_df.columns == corpus_df.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == Counter(
        (row.doc_id,) for row in plan_rows for _ in range(row.copies)
    )
    assert collect_sorted_rows(
        plan_mix(
            make_documents_df(spark, rows[::-1]).repartition(5),
            weights_df,
            1.5,
            fan_in=8,
        )
    ) == collect_sorted_rows(plan_df)


def test_sampling_is_independent_of_document_length_and_excludes_unweighted_sources(
    spark,
):
    corpus_df = spark.range(12_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', IF(id % 2 = 0, 1, 40)) AS text",
        "IF(id < 10, 'other', 'web') AS source",
    )
    plan_df = plan_mix(
        corpus_df, spark.sql("SELECT 'web' AS source, 1d AS weight"), budget=0.3
    )
    sampling_rates = [
        rate
        for *_, rate in collect_sorted_rows(
            plan_df.groupBy("source", "size").avg("copies")
        )
    ]
    assert sampling_rates == pytest.approx([0, 0, 0.3, 0.3], abs=0.02)


def test_empty_table_produces_empty_mix(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        apply_mix(
            empty_df, plan_mix(empty_df, assign_round_robin_weights(empty_df, (1,)))
        ).collect()
        == []
    )
