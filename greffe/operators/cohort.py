"""Select the cohort of companies that the collectors process."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Register codes for active and stopped enterprises, and for legal persons.
ACTIVE, STOPPED = "AC", "ST"
LEGAL_PERSON = "2"
# NACE codes of the lodging sector.
LODGING_CODES = (
    "55100",
    "55201",
    "55202",
    "55203",
    "55204",
    "55209",
    "55300",
    "55400",
    "55900",
)
# Legal forms of public bodies, which are excluded from the cohort.
EXCLUDED_FORMS = (
    "110",
    "114",
    "116",
    "117",
    "301",
    "302",
    "303",
    "310",
    "320",
    "330",
    "340",
    "350",
    "400",
    "411",
    "412",
    "413",
    "414",
    "415",
    "416",
    "417",
    "418",
    "419",
    "420",
)
# Legal forms that are founded without a notarial deed.
FORMS_WITHOUT_DEED = ("009", "017", "018", "025", "026", "027", "051", "052")


def _is_form_allowed(excluded_forms: Sequence[str]) -> Column:
    """Check that the legal form is not excluded. A null form is always allowed."""
    return F.col("juridical_form").isNull() | ~F.col("juridical_form").isin(
        *excluded_forms
    )


def _eligibility_rules(excluded_forms: Sequence[str]) -> dict[str, Column]:
    """Return the predicates an enterprise's register row must satisfy, keyed by exclusion reason."""
    return {
        "not_active": F.col("status").eqNullSafe(ACTIVE),
        "not_legal_person": F.col("type_of_enterprise").eqNullSafe(LEGAL_PERSON),
        "excluded_form": _is_form_allowed(excluded_forms),
    }


def _filter_eligible(df: DataFrame, excluded_forms: Sequence[str]) -> DataFrame:
    return reduce(DataFrame.where, _eligibility_rules(excluded_forms).values(), df)


def deduplicate_activity_codes(activity: DataFrame) -> DataFrame:
    """Deduplicate activities by enterprise and NACE code, keeping the lowest ``src_pos``.

    The first occurrence takes precedence: ``is_main`` is true if that row is a main activity, while
    ``ever_main`` is true if any row for the code is.
    """
    return (
        activity.groupBy(F.col("entity_number").alias("enterprise_number"), "nace_code")
        .agg(
            F.expr("min(src_pos) AS src_pos"),
            F.expr("min(IF(classification = 'MAIN', src_pos, NULL)) AS main_pos"),
        )
        .selectExpr(
            "* EXCEPT (main_pos)",
            "src_pos <=> main_pos AS is_main",
            "main_pos IS NOT NULL AS ever_main",
        )
    )


def select_cohort(
    enterprise: DataFrame,
    activity: DataFrame,
    sector_codes: Sequence[str] = LODGING_CODES,
    excluded_forms: Sequence[str] = EXCLUDED_FORMS,
) -> DataFrame:
    """Select active legal persons with an allowed legal form and a main activity in the sector."""
    sector_activities = deduplicate_activity_codes(
        activity.filter(F.col("nace_code").isin(*sector_codes))
    ).filter("is_main")
    return _filter_eligible(enterprise, excluded_forms).join(
        sector_activities, "enterprise_number", "left_semi"
    )


def filter_cohort_records(
    silver: DataFrame,
    sector_codes: Sequence[str] = LODGING_CODES,
    excluded_forms: Sequence[str] = EXCLUDED_FORMS,
) -> DataFrame:
    """Filter silver records to the same cohort as ``select_cohort``, without a join."""
    in_sector = F.exists(
        "activities",
        lambda entry: (entry["classification"] == "MAIN")
        & entry["nace_code"].isin(*sector_codes),
    )
    return _filter_eligible(silver, excluded_forms).filter(in_sector)


def get_exclusion_reasons(
    enterprise: DataFrame,
    activity: DataFrame,
    sector_codes: Sequence[str] = LODGING_CODES,
    excluded_forms: Sequence[str] = EXCLUDED_FORMS,
) -> DataFrame:
    """Return the first failed rule, or ``selected``, for each enterprise with any activity in the sector."""
    sector_summary = (
        deduplicate_activity_codes(
            activity.filter(F.col("nace_code").isin(*sector_codes))
        )
        .groupBy("enterprise_number")
        .agg(
            F.sort_array(F.collect_list("nace_code")).alias("lodging_codes"),
            F.when(F.bool_or("is_main"), "selected")
            .when(F.bool_or("ever_main"), "hidden_main")
            .otherwise("secondary_only")
            .alias("by_activity"),
        )
    )
    failures = [
        F.when(~predicate, reason)
        for reason, predicate in _eligibility_rules(excluded_forms).items()
    ]
    reason = F.coalesce(*failures, "by_activity").alias("reason")
    return enterprise.join(sector_summary, "enterprise_number").select(
        "enterprise_number", "lodging_codes", reason
    )


def with_statute_check_flag(
    enterprise: DataFrame,
    active_status: str = ACTIVE,
    exempt_forms: Sequence[str] = FORMS_WITHOUT_DEED,
) -> DataFrame:
    """Add ``needs_check``, true for active enterprises whose legal form may require a notarial deed."""
    return enterprise.withColumn(
        "needs_check",
        F.col("status").eqNullSafe(active_status) & _is_form_allowed(exempt_forms),
    )
