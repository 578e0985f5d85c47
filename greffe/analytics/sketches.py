"""Distributions estimated with mergeable sketches, whose size doesn't depend on the number of companies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.operators.accounts import MEASURES, filter_valid_keys
from greffe.session import default_settings
from greffe.sources.workspace import checkpoint

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2 ** 14 HyperLogLog registers give a standard error below 1%.
HLL_PRECISION = 14


def estimate_measure_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of each measure's non-null values per year, and include their exact count."""
    fractions_sql = ", ".join(f"{percentile:d} / 100" for percentile in percentiles)
    summaries_sql = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n_values, "
        f"percentile_approx(double({name}), array({fractions_sql}), {QUANTILE_ACCURACY}) AS estimates)"
        for name in MEASURES
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        facts.groupBy("fiscal_year")
        .agg(F.expr(f"array({summaries_sql}) AS summaries"))
        .select("fiscal_year", F.inline("summaries"))
        .select(
            "fiscal_year",
            "measure",
            "n_values",
            F.explode(percentile_map).alias("percent", "estimate"),
        )
        .select("fiscal_year", "measure", "percent", "n_values", "estimate")
    )


def estimate_account_usage(ledger: DataFrame) -> DataFrame:
    """Count lines and estimate distinct companies per account code, for each year and for ``all``.

    The overall estimate merges the yearly sketches, so the ledger is read once.
    """
    yearly_sketches = (
        filter_valid_keys(ledger)
        .withColumn("code", F.trim("code"))
        .filter("substring(code, 1, 1) BETWEEN '0' AND '9'")
        .groupBy("code", "fiscal_year")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("enterprise", HLL_PRECISION).alias("users"),
        )
    )
    # By default, a task with more than 128 groups falls back to sort-based aggregation and sorts its whole input.
    with default_settings(
        ledger.sparkSession,
        {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"},
    ):
        yearly_sketches = checkpoint(yearly_sketches)
    return (
        yearly_sketches.withColumn(
            "period", F.expr("explode(array(string(fiscal_year), 'all'))")
        )
        .groupBy("code", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_enterprises"),
        )
    )
