"""Predict next-year losses, cessation of activity and undisclosed revenue from a company's accounts.

Features are clipped ratios and logarithms, so an outlier such as a misplaced decimal point can't dominate a fit.
"""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greffe.models.fitting import (
    ModelRun,
    classify,
    fit_predict_log_scale,
    with_feature_vector,
)
from greffe.operators.accounts import (
    ACCOUNTS,
    YEAR_KEYS,
    get_latest_year_records,
    compute_yearly_totals,
)
from greffe.operators.cohort import ACTIVE, STOPPED

# Accounts omitted from the gold layer that are strong indicators of company size and financial health.
DETAIL_ACCOUNTS = {
    "added_value": ("9900",),
    "pay": ("62",),
    "depreciation": ("630",),
    "interest": ("65",),
    "fixed_assets": ("21/28",),
    "receivables": ("40/41",),
    "total_assets": ("20/58",),
    "short_debts": ("42/48",),
    "suppliers": ("44",),
}

# Financial health indicators, each in [-1, 1], or null if it can't be computed from the accounts.
HEALTH_FEATURES = {
    "made_loss": "double(resultat_net < 0)",
    "net_return": "tanh(8 * try_divide(resultat_net, abs(total_assets)))",
    "operating_return": "tanh(8 * try_divide(ebit, abs(total_assets)))",
    "operating_margin": "tanh(3 * try_divide(ebit, abs(added_value)))",
    "net_margin": "tanh(8 * try_divide(resultat_net, abs(chiffre_affaires)))",
    "solvency": "tanh(2 * try_divide(fonds_propres, abs(total_assets)))",
    "liquidity": "tanh(3 * try_divide(tresorerie, abs(total_assets)))",
    "interest_burden": "tanh(10 * try_divide(interest, abs(added_value)))",
}
# Amounts that abridged accounts still disclose.
SIZE_AMOUNTS = [*DETAIL_ACCOUNTS, "ebit", "fonds_propres", "tresorerie"]


def is_held_out(enterprise_col: str) -> Column:
    """Flag the 20% of companies held out for evaluation, based on the last digit of the enterprise number."""
    return F.substring(enterprise_col, -1, 1).isin("0", "1")


def compute_yearly_details(ledger: DataFrame) -> DataFrame:
    """Return the gold layer's company-years with gold and detail amounts as doubles, filling missing values with 0."""
    accounts = ACCOUNTS | DETAIL_ACCOUNTS
    totals = compute_yearly_totals(ledger, accounts).filter("reported")
    return totals.selectExpr(
        *YEAR_KEYS, *(f"double(coalesce({name}, 0)) AS {name}" for name in accounts)
    )


def _with_health_features(company_years: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add yearly health indicators and their running means; return the DataFrame and the feature expressions."""
    running_window = "OVER (PARTITION BY enterprise ORDER BY fiscal_year)"
    enriched = company_years.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in HEALTH_FEATURES.items())
    )
    enriched = enriched.selectExpr(
        "*",
        *(f"avg({name}) {running_window} AS usual_{name}" for name in HEALTH_FEATURES),
    )
    return enriched, [
        *HEALTH_FEATURES,
        *(f"usual_{name}" for name in HEALTH_FEATURES),
        "log10(1 + abs(total_assets)) / 3",
    ]


def _logistic_regression() -> GeneralizedLinearRegression:
    """Build a binomial GLM. With few features, IRLS needs far fewer passes over the data than a gradient method."""
    return GeneralizedLinearRegression(family="binomial", regParam=0.02, tol=1e-2)


def predict_losses(
    company_years: DataFrame, run: ModelRun, last_training_year: int
) -> DataFrame:
    """Predict the probability of a next-year loss for each company-year after ``last_training_year``."""
    next_year_window = (
        Window.partitionBy("enterprise").orderBy("fiscal_year").rangeBetween(1, 1)
    )
    enriched, features = _with_health_features(company_years)
    examples = with_feature_vector(enriched, features).select(
        *YEAR_KEYS,
        "features",
        (F.max("resultat_net").over(next_year_window) < 0).alias("label"),
        (F.col("fiscal_year") <= last_training_year).alias("is_training"),
        (F.col("fiscal_year") > last_training_year).alias("is_held_out"),
    )
    scored = classify(examples, _logistic_regression(), run).filter("is_held_out")
    return scored.selectExpr(*YEAR_KEYS, "label AS next_year_loss", "probability")


def predict_cessations(
    company_years: DataFrame, run: ModelRun, last_year: int
) -> DataFrame:
    """Predict the probability that each active or stopped company has stopped, from accounts up to ``last_year``."""
    eligible = company_years.filter(
        (F.col("fiscal_year") <= last_year) & F.col("status").isin(ACTIVE, STOPPED)
    )
    enriched, features = _with_health_features(eligible)
    examples = with_feature_vector(get_latest_year_records(enriched), features).select(
        "enterprise",
        "features",
        (F.col("status") == STOPPED).alias("label"),
        (~is_held_out("enterprise")).alias("is_training"),
        is_held_out("enterprise").alias("is_held_out"),
    )
    scored = classify(examples, _logistic_regression(), run)
    return scored.selectExpr(
        "enterprise", "is_held_out AS held_out", "label AS stopped", "probability"
    )


def estimate_revenues(company_years: DataFrame, run: ModelRun) -> DataFrame:
    """Estimate revenue for each company-year from the amounts that abridged accounts also disclose."""
    # Centre each log amount on the mean of those present, so that a missing amount is imputed as that mean.
    log_amounts = [f"ln(abs({name}))" for name in SIZE_AMOUNTS]
    non_null = f"array_compact(array({', '.join(log_amounts)}))"
    with_size = company_years.withColumn(
        "size",
        F.expr(
            f"try_divide(reduce({non_null}, 0d, (a, b) -> a + b), size({non_null}))"
        ),
    )
    features = [
        "size",
        "double(size IS NULL)",
        *(f"3 * tanh(({expr} - size) / 3)" for expr in log_amounts),
        *(f"double({name} = 0)" for name in SIZE_AMOUNTS),
    ]
    examples = with_feature_vector(with_size, features).select(
        *YEAR_KEYS,
        "features",
        F.expr("IF(chiffre_affaires > 0, chiffre_affaires, NULL) AS label"),
        (~is_held_out("enterprise")).alias("is_training"),
        is_held_out("enterprise").alias("is_held_out"),
    )
    role = "CASE WHEN label IS NULL THEN 'missing' WHEN is_held_out THEN 'held_out' ELSE 'train' END"
    return fit_predict_log_scale(examples, run).selectExpr(
        *YEAR_KEYS, f"{role} AS role", "label AS revenue", "estimate"
    )
