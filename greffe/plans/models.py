"""Jobs that fit a model and save it with its predictions and holdout evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from greffe.models import accounts
from greffe.models.fitting import ModelRun
from greffe.models.lodging import predict_lodging
from greffe.models.segments import segment_companies
from greffe.operators.accounts import get_latest_year_records
from greffe.operators.companies import with_division, with_company_attributes
from greffe.plans.accounts import load_gold_facts
from greffe.sources.inputs import Inputs
from greffe.sources.table import Table
from greffe.sources.workspace import resolve_output_folder


def _load_detailed_years(inputs: Inputs, *attributes: str) -> DataFrame:
    companies = with_division(inputs["enterprise"], inputs["activity"])
    return with_company_attributes(
        accounts.compute_yearly_details(inputs["ledger"]), companies, *attributes
    )


def next_year_loss_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_training_year: int = 2022,
) -> DataFrame:
    """Predict each company's probability of a loss in the following year, training on earlier years."""
    run = ModelRun(spark, f"{resolve_output_folder(spark, out_dir)}/loss_model")
    yearly_details = _load_detailed_years(Inputs(spark, data_dir), "division")
    return run.store_predictions(
        accounts.predict_losses(yearly_details, run, last_training_year)
    )


def cessation_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_year: int = 2021,
) -> DataFrame:
    """Predict each company's probability of ceasing activity from its accounts up to ``last_year``."""
    run = ModelRun(spark, f"{resolve_output_folder(spark, out_dir)}/cessation_model")
    yearly_details = _load_detailed_years(Inputs(spark, data_dir), "division", "status")
    return run.store_predictions(
        accounts.predict_cessations(yearly_details, run, last_year)
    )


def missing_revenue_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate revenue for every company-year, to impute it for abridged accounts that don't disclose it."""
    run = ModelRun(spark, f"{resolve_output_folder(spark, out_dir)}/revenue_model")
    yearly_details = _load_detailed_years(Inputs(spark, data_dir), "division")
    return run.store_predictions(accounts.estimate_revenues(yearly_details, run))


def lodging_from_name_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each company's probability of being in the lodging sector, using only its names."""
    inputs = Inputs(spark, data_dir)
    run = ModelRun(spark, f"{resolve_output_folder(spark, out_dir)}/lodging_model")
    companies = with_division(inputs["enterprise"], inputs["activity"])
    return run.store_predictions(
        predict_lodging(companies, inputs["denomination"], run)
    )


def financial_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_segments: int = 6,
    gold_dir: str | None = None,
) -> DataFrame:
    """Cluster companies by revenue, profitability and gearing, and write segment assignments, centroids and sizes."""
    folder = resolve_output_folder(spark, out_dir)
    latest_facts = get_latest_year_records(
        load_gold_facts(Inputs(spark, data_dir), gold_dir)
    )
    segments = segment_companies(
        latest_facts, Table(spark, f"{folder}/segment_centres"), n_segments
    )
    return Table(spark, f"{folder}/segments").replace(segments).read()
