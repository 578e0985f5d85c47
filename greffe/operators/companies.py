"""Single-valued company attributes (name, sector, postal zone) and the panel that joins them to accounts.

Each attribute matches the first entry in the company's silver record, but is aggregated from the flat table.
No arrays are collected, so an enterprise with many rows adds only scan cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.functions.identifiers import format_dotted_number
from greffe.operators.accounts import YEAR_KEYS
from greffe.operators.cohort import deduplicate_activity_codes, select_cohort
from greffe.operators.keyed import with_membership
from greffe.operators.registry import Register, is_official_name, is_registered_seat

UNKNOWN = "unknown"
ZIPCODE = r"^[0-9]{4}\z"
PANEL_ATTRIBUTES = [
    "name",
    "status",
    "zipcode",
    "zone",
    "main_nace",
    "division",
    "in_cohort",
]
PANEL_AMOUNTS = [
    "chiffre_affaires",
    "ebit",
    "resultat_net",
    "fonds_propres",
    "dettes_financieres",
]

# Default attribute values for companies missing from the register.
_UNREGISTERED_DEFAULTS = {"division": UNKNOWN, "zone": UNKNOWN, "in_cohort": False}


def get_first_value_per_entity(
    child_df: DataFrame, value_col: str, output_col: str, key: str = "enterprise_number"
) -> DataFrame:
    """Return each entity's number as ``key`` and its first ``value_col``, even if null, as ``output_col``."""
    return child_df.groupBy(F.col("entity_number").alias(key)).agg(
        F.min_by(value_col, "src_pos").alias(output_col)
    )


def with_name(companies: DataFrame, denomination: DataFrame) -> DataFrame:
    """Add ``name``, the first official denomination."""
    names = get_first_value_per_entity(
        denomination.filter(is_official_name(denomination)), "denomination", "name"
    )
    return companies.join(names, "enterprise_number", "left")


def with_zone(companies: DataFrame, address: DataFrame) -> DataFrame:
    """Add the first registered office's ``zipcode`` and, if it is well formed, its first digit as ``zone``."""
    zipcodes = get_first_value_per_entity(
        address.filter(is_registered_seat(address)), "zipcode", "zipcode"
    )
    zone = F.when(
        F.col("zipcode").rlike(ZIPCODE), F.substring("zipcode", 1, 1)
    ).otherwise(UNKNOWN)
    return companies.join(zipcodes, "enterprise_number", "left").withColumn(
        "zone", zone
    )


def with_division(companies: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``main_nace``, the first main activity with a five-digit code, and its two-digit ``division``."""
    main_activities = deduplicate_activity_codes(
        activity.filter(F.col("nace_code").rlike(r"^[0-9]{5}\z"))
    ).filter("is_main")
    main_codes = main_activities.groupBy("enterprise_number").agg(
        F.min_by("nace_code", "src_pos").alias("main_nace")
    )
    division = F.coalesce(F.substring("main_nace", 1, 2), F.lit(UNKNOWN))
    return companies.join(main_codes, "enterprise_number", "left").withColumn(
        "division", division
    )


def with_company_attributes(
    df: DataFrame, companies: DataFrame, *attributes: str
) -> DataFrame:
    """Left join register ``attributes`` to rows keyed by the undotted ``enterprise``, preserving the row count."""
    lookup_df = companies.select(
        F.col("enterprise_number").alias("_number"), *attributes
    )
    joined = df.join(
        lookup_df, format_dotted_number("enterprise") == F.col("_number"), "left"
    ).drop("_number")
    defaults = {
        name: _UNREGISTERED_DEFAULTS[name]
        for name in attributes
        if name in _UNREGISTERED_DEFAULTS
    }
    return joined.fillna(defaults) if defaults else joined


def build_panel(facts: DataFrame, register: Register) -> DataFrame:
    """Build the analysis table of main amounts and company attributes per company and year."""
    enterprise = register["enterprise"]
    activity = register["activity"]
    companies = with_division(enterprise, activity)
    companies = with_zone(
        with_name(companies, register["denomination"]), register["address"]
    )
    companies = with_membership(
        companies,
        select_cohort(enterprise, activity),
        ["enterprise_number"],
        "in_cohort",
    )
    return with_company_attributes(facts, companies, *PANEL_ATTRIBUTES).select(
        *YEAR_KEYS, *PANEL_ATTRIBUTES, *PANEL_AMOUNTS
    )
