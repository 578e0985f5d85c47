"""Data collection coverage metrics for the cohort."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.functions.identifiers import undotted
from greffe.operators.accounts import YEAR_KEYS
from greffe.operators.registry import with_start_date

# Processing states of a year's accounts, most advanced first.
PROGRESS = ["in_gold", "downloaded", "csv_missing", "pdf_only"]


def get_company_year_status(
    cohort: DataFrame,
    gold: DataFrame,
    archived: DataFrame,
    plan: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    """Return the processing state of the annual accounts for each cohort member and year.

    ``gold``, ``archived`` and ``plan`` are unioned and aggregated to one row per company-year, then joined once.
    """
    stages = [
        gold.selectExpr(*YEAR_KEYS, "'in_gold' AS state"),
        archived.selectExpr(*YEAR_KEYS, "'downloaded' AS state"),
        plan.selectExpr(
            *YEAR_KEYS, "IF(csv_path IS NULL, 'pdf_only', 'csv_missing') AS state"
        ),
    ]
    most_advanced_state = F.min_by(
        "state", F.array_position(F.lit(PROGRESS), F.col("state"))
    ).alias("state")
    year_states = (
        reduce(DataFrame.unionByName, stages)
        .groupBy(*YEAR_KEYS)
        .agg(most_advanced_state)
    )
    company_years = with_start_date(cohort).select(
        "enterprise_number",
        "start_date",
        undotted("enterprise_number").alias("enterprise"),
        F.explode(F.lit(list(years))).alias("fiscal_year"),
    )
    return company_years.join(year_states, YEAR_KEYS, "left").selectExpr(
        "enterprise_number",
        "fiscal_year",
        "coalesce(state, IF(year(start_date) > fiscal_year, 'not_started', 'not_listed')) AS state",
    )


def get_cohort_zones(cohort: DataFrame) -> DataFrame:
    """Return each cohort member's ``zone`` and its ``enterprise`` key in the collectors' undotted format."""
    return cohort.select("zone", undotted("enterprise_number").alias("enterprise"))


def coverage_by_zone(
    members: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the cohort size and the number of members present in each dataset, per ``zone`` and for ``all``."""
    tagged_dfs = [
        df.select("enterprise", F.lit(name).alias("holding"))
        for name, df in datasets.items()
    ]
    flags = [F.expr(f"bool_or(holding = '{name}') AS {name}") for name in datasets]
    presence = (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("enterprise").agg(*flags)
    )
    # Unlike a rollup, this produces a grand total row even when the cohort is empty.
    total_row = members.sparkSession.sql("SELECT 'all' AS zone")
    return (
        members.join(presence, "enterprise", "left")
        .withColumn("zone", F.expr("explode(array(zone, 'all'))"))
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("zone")
        .agg(
            F.count("enterprise").alias("n_cohort"),
            *(F.count_if(name).alias(name) for name in datasets),
        )
    )
