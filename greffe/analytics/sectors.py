"""Sector-level statistics and peer comparisons. ``facts`` are yearly measures with a ``division``.

Sector sizes can be heavily skewed, so ranks and exact quantiles come from
``greffe.operators.ordered`` rather than from a window or a ``percentile`` per sector.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greffe.functions.amounts import percentage
from greffe.operators.accounts import RATIOS, YEAR_KEYS
from greffe.operators.keyed import lookup
from greffe.operators.ordered import (
    compute_exact_quantiles,
    get_top_n_per_group,
    compute_value_ranks,
)
from greffe.sources.workspace import broadcast_if_small, checkpoint

SECTOR_KEYS = ["division", "fiscal_year"]
RANKED_RATIOS = ["marge_nette", "roe", "taux_endettement"]
# Scale factor and outlier threshold for the modified z-score of Iglewicz and Hoaglin.
MAD_SCALE = 0.6745
OUTLIER_THRESHOLD = 3.5


def compute_ratio_quartiles(facts: DataFrame) -> DataFrame:
    """Compute the exact quartiles of each ratio's non-null values per sector and year."""
    ratio_values = facts.unpivot(SECTOR_KEYS, RATIOS, "ratio", "value")
    quartiles = compute_exact_quantiles(
        ratio_values,
        [*SECTOR_KEYS, "ratio"],
        "value",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
    )
    return quartiles.withColumnRenamed("n_values", "n_companies")


def compute_zone_totals(facts: DataFrame) -> DataFrame:
    """Compute yearly totals by sector and ``zone``, by each alone and overall; rolled-up columns are set to ``all``.

    Subtotals are rolled up from the finest grain, so the facts are aggregated once rather than four times.
    The margin covers only companies that disclose a revenue.
    """
    measure_exprs = {
        "n_companies": "1",
        "n_loss_making": "int(resultat_net < 0)",
        "chiffre_affaires": "chiffre_affaires",
        "resultat_net": "resultat_net",
        "fonds_propres": "fonds_propres",
        "disclosed_revenue": "IF(chiffre_affaires > 0, chiffre_affaires, NULL)",
        "disclosed_result": "IF(chiffre_affaires > 0, resultat_net, NULL)",
    }
    keys = ["fiscal_year", "division", "zone"]
    base_totals = facts.groupBy(*keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in measure_exprs.items())
    )
    grouping_sets = [
        keys,
        ["fiscal_year", "division"],
        ["fiscal_year", "zone"],
        ["fiscal_year"],
    ]
    return (
        base_totals.groupingSets(grouping_sets, *keys)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measure_exprs))
        .fillna("all", ["division", "zone"])
        .withColumn("marge_nette", percentage("disclosed_result", "disclosed_revenue"))
        .drop("disclosed_revenue", "disclosed_result")
    )


def get_largest_companies(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` companies by revenue per sector and year, with their share of total sector revenue."""
    revenues = checkpoint(
        facts.filter("chiffre_affaires > 0").select(
            *SECTOR_KEYS, "enterprise", "chiffre_affaires"
        )
    )
    sector_totals = revenues.groupBy(*SECTOR_KEYS).agg(
        F.sum("chiffre_affaires").alias("market")
    )
    top_companies = get_top_n_per_group(
        revenues, SECTOR_KEYS, [F.desc("chiffre_affaires"), "enterprise"], top_n
    )
    cumulative_revenue = F.sum("chiffre_affaires").over(
        Window.partitionBy(*SECTOR_KEYS).orderBy("rank")
    )
    return (
        top_companies.withColumn("so_far", cumulative_revenue)
        .join(sector_totals, SECTOR_KEYS)
        .withColumn("share_pct", percentage("chiffre_affaires", "market"))
        .withColumn("cumulative_share_pct", percentage("so_far", "market"))
        .drop("market", "so_far")
    )


def compute_ratio_percentiles(facts: DataFrame) -> DataFrame:
    """Compute, per ratio, the percentage of a company's sector peers with a lower value, compared at six decimals."""
    keys = [*SECTOR_KEYS, "ratio"]
    rounded = checkpoint(
        facts.select(
            "enterprise",
            *SECTOR_KEYS,
            *(F.round(name, 6).alias(name) for name in RANKED_RATIOS),
        )
    )
    ratio_values = rounded.unpivot(
        ["enterprise", *SECTOR_KEYS], RANKED_RATIOS, "ratio", "value"
    )
    percentiles = compute_value_ranks(ratio_values, keys, "value").selectExpr(
        *keys, "value", "try_divide(100d * n_lower, n_values - 1) AS percentile"
    )
    pivot_aggs = [
        F.expr(f"max(IF(ratio = '{name}', percentile, NULL)) AS {name}_percentile")
        for name in RANKED_RATIOS
    ]
    return (
        lookup(ratio_values, percentiles, [*keys, "value"])
        .groupBy(*YEAR_KEYS, "division")
        .agg(*pivot_aggs)
    )


def find_margin_outliers(
    facts: DataFrame, min_peers: int = 5, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find company-years whose net margin has an absolute modified z-score above ``threshold`` in their sector."""

    def with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        medians = compute_exact_quantiles(
            df, SECTOR_KEYS, value_col, {output_col: 0.5}
        ).filter(F.col("n_values") >= min_peers)
        return lookup(
            df, broadcast_if_small(medians.drop("n_values")), SECTOR_KEYS, "inner"
        )

    margins = checkpoint(
        facts.filter("marge_nette IS NOT NULL").select(
            *YEAR_KEYS, "division", "marge_nette"
        )
    )
    deviations = with_median(margins, "marge_nette", "median").withColumn(
        "deviation", F.expr("abs(marge_nette - median)")
    )
    scored = with_median(deviations, "deviation", "mad").withColumn(
        "score", F.expr(f"try_divide({MAD_SCALE}d * (marge_nette - median), mad)")
    )
    return scored.filter(F.abs("score") > threshold).drop("deviation")
