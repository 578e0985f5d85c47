"""Company register jobs: nested records, the silver layer, and analytics that use only register data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from greffe.analytics import demography
from greffe.operators import cohort, registry
from greffe.operators.cohort import EXCLUDED_FORMS, LODGING_CODES
from greffe.operators.keyed import with_membership
from greffe.operators.registry import RECORD_KEYS, Register
from greffe.sources.inputs import Inputs
from greffe.sources.table import Table
from greffe.sources.workspace import materialize, resolve_output_folder


def merge_records(table: Table, updates: DataFrame) -> DataFrame:
    """Upsert whole nested records and report on every stored record. Updates with duplicate keys are rejected."""
    before = table.read()
    table.upsert(updates, check_keys=True)
    return registry.build_merge_report(before, table.last_written(), table.read())


def apply_extract(extract: Register, folder: str) -> DataFrame:
    """Upsert an extract into the folder's ``nested`` table, rebuild ``silver``, and return a change report.

    Only new or changed records are upserted. Silver is rebuilt from all stored records, because an extract may
    also change the labels. On the initial load, all records are inserted.
    """
    updates = registry.nest_register(extract)
    codes = extract["registry_code"]
    nested, silver = (
        Table(updates.sparkSession, f"{folder}/{name}", RECORD_KEYS)
        for name in ("nested", "silver")
    )
    before = nested.read() if nested.exists() else updates.limit(0)
    changes = materialize(registry.detect_record_changes(before, updates))
    nested.upsert(
        changes.filter("action != 'unchanged'").select(*updates.columns),
        check_keys=True,
    )
    after = silver.replace(registry.clean_records(nested.read(), codes)).read()

    actions = changes.select(*RECORD_KEYS, "action", "changed_lists")
    report = registry.with_primary_name(
        after.join(actions, RECORD_KEYS, "left")
    ).selectExpr(
        *RECORD_KEYS,
        "coalesce(action, 'kept') AS action",
        "coalesce(changed_lists, array()) AS changed_lists",
        "name",
        "size(activities) AS n_activities",
    )
    for flag, records in {
        "was_in_cohort": registry.clean_records(before, codes),
        "in_cohort": after,
    }.items():
        report = with_membership(
            report, cohort.filter_cohort_records(records), RECORD_KEYS, flag
        )
    return report


def register_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a newer extract to the stored records, propagate it to silver and the cohort, and report changes."""
    return apply_extract(Inputs(spark, data_dir), resolve_output_folder(spark, out_dir))


def entity_nest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one raw record per enterprise with its names, addresses, activities, contacts and establishments."""
    nested = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/nested", RECORD_KEYS
    )
    return nested.replace(registry.nest_register(Inputs(spark, data_dir))).read()


def entity_nest_paged(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, page_size: int = 200
) -> DataFrame:
    """Write the nested records in pages of bounded size, for enterprises too large for one record."""
    pages = Table(spark, f"{resolve_output_folder(spark, out_dir)}/nested_pages")
    return pages.replace(
        registry.nest_register_paginated(Inputs(spark, data_dir), page_size)
    ).read()


def silver_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the silver table with the cleaned and labelled company records."""
    silver = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/silver", RECORD_KEYS
    )
    return silver.replace(registry.build_silver(Inputs(spark, data_dir))).read()


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver label and usage count for each status, legal form and activity code."""
    inputs = Inputs(spark, data_dir)
    return registry.with_usage_counts(
        registry.build_code_labels(inputs["registry_code"]), inputs
    )


def entity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enterprise's status and legal form with their labels."""
    inputs = Inputs(spark, data_dir)
    codes = inputs["enterprise"].select("enterprise_number", "status", "juridical_form")
    return registry.label_enterprises(
        codes, registry.build_code_labels(inputs["registry_code"])
    )


def activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every activity row with the label of its code."""
    inputs = Inputs(spark, data_dir)
    return registry.label_activities(
        inputs["activity"], registry.build_code_labels(inputs["registry_code"])
    )


def activity_dedup(
    spark: SparkSession, data_dir: str, identity: Sequence[str] = ("nace_code",)
) -> DataFrame:
    """Deduplicate activities as in silver, keeping each entity's first row per code."""
    return registry.deduplicate_activities(
        Inputs(spark, data_dir)["activity"], identity
    )


def official_name_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join enterprises to the official names kept in silver; unmatched enterprises get a row of nulls."""
    inputs = Inputs(spark, data_dir)
    return registry.join_filtered_children(
        inputs["enterprise"], inputs["denomination"], registry.is_official_name
    )


def registered_address_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join enterprises to the registered seats kept in silver; unmatched enterprises get a row of nulls."""
    inputs = Inputs(spark, data_dir)
    return registry.join_filtered_children(
        inputs["enterprise"], inputs["address"], registry.is_registered_seat
    )


def start_date_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed start date of each enterprise and establishment. Invalid dates parse to null."""
    inputs = Inputs(spark, data_dir)
    enterprises, establishments = (
        inputs[kind].selectExpr(
            f"'{kind}' AS kind",
            f"{kind}_number AS number",
            "start_date AS written",
            "start_date",
        )
        for kind in ("enterprise", "establishment")
    )
    return registry.with_start_date(enterprises.unionByName(establishments))


def sector_cohort(
    spark: SparkSession,
    data_dir: str,
    sector_codes: Sequence[str] = LODGING_CODES,
    excluded_forms: Sequence[str] = EXCLUDED_FORMS,
) -> DataFrame:
    """Return the active companies whose main activity is in the given sector (lodging by default)."""
    inputs = Inputs(spark, data_dir)
    members = cohort.select_cohort(
        inputs["enterprise"], inputs["activity"], sector_codes, excluded_forms
    )
    return members.drop("src_pos")


def cohort_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each company with a lodging activity is included in or excluded from the cohort."""
    inputs = Inputs(spark, data_dir)
    return cohort.get_exclusion_reasons(inputs["enterprise"], inputs["activity"])


def statute_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each enterprise should be checked for notarial statutes."""
    enterprise = Inputs(spark, data_dir)["enterprise"]
    return cohort.with_statute_check_flag(
        enterprise.select("enterprise_number", "status", "juridical_form")
    )


def enterprise_number_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw number in the outcome log to both standard formats and flag whether it is registered."""
    inputs = Inputs(spark, data_dir)
    raw_numbers = inputs["fetch_outcome"].selectExpr("enterprise_number AS raw_number")
    return registry.normalize_numbers(raw_numbers, inputs["enterprise"])


def enterprise_key_batch(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return the register's first ``size`` enterprise numbers as a batch for page collection."""
    return registry.get_first_enterprise_numbers(
        Inputs(spark, data_dir)["enterprise"], size
    )


def company_formation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies formed per sector and year, and how many of them are still active."""
    inputs = Inputs(spark, data_dir)
    return demography.compute_formation_trend(inputs["enterprise"], inputs["activity"])


def establishment_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geographic spread of each company's establishments to distinguish chains from single sites."""
    inputs = Inputs(spark, data_dir)
    return demography.compute_geographic_footprints(
        inputs["enterprise"], inputs["establishment"], inputs["address"]
    )


def shared_address_hubs(
    spark: SparkSession, data_dir: str, min_enterprises: int = 5
) -> DataFrame:
    """Find addresses that are the registered seat of at least ``min_enterprises`` companies."""
    inputs = Inputs(spark, data_dir)
    return demography.find_shared_addresses(
        inputs["enterprise"], inputs["address"], min_enterprises
    )
