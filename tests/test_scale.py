"""Test the physical plan properties that jobs rely on to handle large tables and skewed keys."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from greffe.analytics.quality import with_invalid_reason
from greffe.operators.accounts import compute_yearly_measures
from greffe.operators.documents import deduplicate_documents, filter_valid_documents
from greffe.operators.filings import build_figures_history
from greffe.operators.keyed import lookup, apply_bloom_filter
from greffe.operators.registry import build_silver, nest_register
from greffe.plans import dashboard, directors, filings, network, register
from greffe.sources.inputs import Inputs
from greffe.sources.workspace import broadcast_if_small, get_shared_root
from tests.awkward_data import EdgeCaseGenerator
from tests.support import (
    get_executed_plan,
    make_input_df,
    collect_sorted_rows,
    sample_dir,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_gold_uses_one_filtered_scan_and_one_shuffle(spark):
    plan = get_executed_plan(
        compute_yearly_measures(Inputs(spark, sample_dir("sf0.001"))["ledger"])
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_sum" in plan and "PushedFilters: []" not in plan
    assert (
        "ReadSchema: struct<enterprise:string,fiscal_year:int,code:string,raw_value:string>"
        in plan
    )


def test_search_prunes_amount_column(spark):
    assert "raw_value" not in get_executed_plan(
        dashboard.company_search(spark, sample_dir("sf0.001"))
    )


def test_recent_deposits_applies_group_limit_before_shuffle(spark):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(filings.recent_deposits(spark, sample_dir("sf0.001"))),
    )


@pytest.mark.parametrize(
    ("job", "costly_step"),
    [
        (directors.directors_page_extract, "MapInArrow"),
        (directors.directors_backlog, "MapInArrow"),
        (network.director_mandates, "MapInArrow"),
        (register.shared_address_hubs, "ArrowEvalPython"),
        (filings.deposit_fetch_plan, "from_json(StructField(body"),
        (filings.ledger_csv_scan, "from_csv"),
        (filings.filing_text_parse, "from_csv"),
        (filings.filing_kpis, "from_csv"),
    ],
)
def test_text_is_parsed_once(spark, job, costly_step):
    assert get_executed_plan(job(spark, sample_dir("sf0.001"))).count(costly_step) == 1


def test_document_deduplication_does_not_shuffle_binary_content(spark):
    plan = get_executed_plan(
        deduplicate_documents(
            filter_valid_documents(Inputs(spark, sample_dir("sf0.001"))["download"])
        )
    )
    operator_lines = [
        line
        for line in plan.splitlines()
        if re.search("Aggregate|Sort|Exchange|Project", line)
    ]
    assert operator_lines and not any(
        re.search("pdf_bytes|content#", line) for line in operator_lines
    )


@pytest.mark.parametrize("build", [nest_register, build_silver])
def test_unknown_enterprises_are_filtered_before_collect_list(spark, build):
    plan = get_executed_plan(build(Inputs(spark, sample_dir("sf0.001"))))
    subplans = plan.split("partial_collect_list")[1:]
    assert len(subplans) == 5 and all("LeftSemi" in subplan for subplan in subplans)


def test_figures_history_evaluates_input_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    figures_df = filings.filing_kpis(spark, sample_dir("sf0.001"))
    build_figures_history(
        figures_df.mapInArrow(count_rows, figures_df.schema)
    ).collect()
    assert row_counter.value == figures_df.count()


def test_duplicates_are_detected_across_blocks_of_long_filing(spark):
    ledger_df = make_input_df(spark, "ledger", EdgeCaseGenerator(seed=3).ledger())
    assert collect_sorted_rows(
        with_invalid_reason(ledger_df, block_lines=5)
    ) == collect_sorted_rows(with_invalid_reason(ledger_df))


def test_lookup_uses_skew_join_for_hot_key(spark, configured):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 20 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    with configured(NO_BROADCAST | skew_join_conf):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max(F.col("value") % F.col("count")))
        )


@pytest.mark.parametrize(("max_words", "most_passing"), [(1000, 1500), (2, 20_000)])
def test_size_limited_bloom_filter_has_no_false_negatives(
    spark, max_words, most_passing
):
    filtered_df = apply_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 20), "id", max_words
    )
    assert (
        filtered_df.filter("id % 20 = 0").count()
        == 1000
        <= filtered_df.count()
        <= most_passing
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_table_is_broadcast_only_within_row_limit(
    spark, configured, max_rows, is_broadcast
):
    with configured(NO_BROADCAST):
        joined_df = lookup(
            spark.range(100), broadcast_if_small(spark.range(10), max_rows), ["id"]
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) is is_broadcast


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
