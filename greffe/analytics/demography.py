"""Company formation trends and geographic distribution, using only register data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greffe.functions.amounts import percentage
from greffe.functions.text import fold
from greffe.operators.cohort import ACTIVE, STOPPED
from greffe.operators.companies import (
    ZIPCODE,
    get_first_value_per_entity,
    with_division,
)
from greffe.operators.keyed import lookup
from greffe.operators.registry import is_registered_seat, with_start_date

ADDRESS_KEYS = ["zipcode", "street", "house_number"]


def compute_formation_trend(enterprise: DataFrame, activity: DataFrame) -> DataFrame:
    """Count company formations per sector and year, with the number still active and a running total."""
    companies = with_division(
        with_start_date(enterprise).filter("start_date IS NOT NULL"), activity
    )
    running_total = F.sum("n_started").over(
        Window.partitionBy("division").orderBy("start_year")
    )
    return (
        companies.groupBy("division", F.year("start_date").alias("start_year"))
        .agg(
            F.count("*").alias("n_started"),
            F.count_if(F.col("status") == ACTIVE).alias("n_active"),
        )
        .withColumns(
            {
                "active_pct": percentage("n_active", "n_started"),
                "n_started_to_date": running_total,
            }
        )
    )


def compute_geographic_footprints(
    enterprise: DataFrame, establishment: DataFrame, address: DataFrame
) -> DataFrame:
    """Count each company's establishment zipcodes and its establishments outside the registered office's zipcode.

    Establishments are pre-aggregated by zipcode before the company join, so large chains contribute few rows.
    """
    valid_addresses = address.filter(F.col("zipcode").rlike(ZIPCODE))
    sites = get_first_value_per_entity(
        valid_addresses, "zipcode", "zipcode", key="establishment_number"
    )
    offices = get_first_value_per_entity(
        valid_addresses.filter(is_registered_seat(valid_addresses)),
        "zipcode",
        "seat_zipcode",
    )
    by_zipcode = (
        with_start_date(establishment)
        .join(sites, "establishment_number", "left")
        .groupBy("enterprise_number", "zipcode")
        .agg(
            F.count("*").alias("n_units"),
            F.min("start_date").alias("first"),
            F.max("start_date").alias("last"),
        )
    )
    companies = enterprise.select("enterprise_number").join(
        offices, "enterprise_number", "left"
    )
    return (
        lookup(by_zipcode, companies, ["enterprise_number"], "inner")
        .groupBy("enterprise_number", "seat_zipcode")
        .agg(
            F.expr("sum(n_units) AS n_establishments"),
            F.expr("count(zipcode) AS n_zipcodes"),
            F.expr(
                "IF(seat_zipcode IS NULL, NULL, sum(IF(zipcode != seat_zipcode, n_units, 0))) AS n_away"
            ),
            F.expr("min(first) AS first_opened"),
            F.expr("max(last) AS last_opened"),
        )
    )


def find_shared_addresses(
    enterprise: DataFrame, address: DataFrame, min_enterprises: int = 5
) -> DataFrame:
    """Find registered office addresses shared by many companies, ignoring case, whitespace and Unicode form."""
    offices = address.filter(is_registered_seat(address)).withColumnRenamed(
        "entity_number", "enterprise_number"
    )
    normalized = offices.dropna(subset=ADDRESS_KEYS).select(
        "enterprise_number", *(fold(column).alias(column) for column in ADDRESS_KEYS)
    )
    address_counts = (
        normalized.distinct()
        .join(enterprise, "enterprise_number")
        .groupBy(*ADDRESS_KEYS)
        .agg(
            # Exclude addresses with blank fields here; a filter would make Spark normalize each string twice.
            F.count_if(F.least(*ADDRESS_KEYS) != "").alias("n_enterprises"),
            F.count_if(F.col("status") == STOPPED).alias("n_stopped"),
            F.min("enterprise_number").alias("first_enterprise"),
        )
    )
    return address_counts.filter(F.col("n_enterprises") >= max(min_enterprises, 1))
