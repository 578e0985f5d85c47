"""Change tracking across company page captures: profile history, board changes and register reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.functions.identifiers import format_dotted_number
from greffe.functions.text import fold
from greffe.operators.keyed import get_latest_per_key, lookup, with_membership
from greffe.operators.ordered import with_preceding_values
from greffe.operators.pages import CAPTURE_COLUMNS, CAPTURE_ORDER, parse_pages
from greffe.operators.registry import Register, is_official_name

TRACKED_FIELDS = ["status", "name", "address"]


def build_profile_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's tracked fields. Reverting to old values creates a new version."""
    states = profiles.filter("name IS NOT NULL").select(
        *CAPTURE_COLUMNS, F.struct(*TRACKED_FIELDS).alias("state")
    )
    lagged = with_preceding_values(
        states, ["enterprise"], CAPTURE_ORDER, previous={"before": F.col("state")}
    )
    flagged = lagged.selectExpr(
        *CAPTURE_COLUMNS, "state", "int(NOT state <=> before) AS starts"
    )
    versioned = with_preceding_values(
        flagged, ["enterprise"], CAPTURE_ORDER, totals={"earlier": F.col("starts")}
    )
    version_captures = versioned.selectExpr(
        "enterprise", "earlier + starts AS version", "state", "fetched_at"
    )
    # The capture that opens a version also closes the previous one.
    version_ends = versioned.filter("starts = 1 AND earlier > 0").selectExpr(
        "enterprise", "earlier AS version", "fetched_at AS end"
    )
    return (
        version_captures.unionByName(version_ends, allowMissingColumns=True)
        .groupBy("enterprise", F.col("version").cast("int").alias("version"))
        .agg(
            F.max("state").alias("state"),
            F.min("fetched_at").alias("valid_from"),
            F.min("end").alias("valid_to"),
            F.count("fetched_at").alias("n_captures"),
        )
        .select(
            "enterprise", "version", "state.*", "valid_from", "valid_to", "n_captures"
        )
    )


def detect_board_changes(captures: DataFrame) -> DataFrame:
    """Return the mandates added (``joined``) or removed (``left``) between a company's consecutive captures.

    Notice pages, which have no enterprise number, are skipped rather than treated as an empty board.
    """

    def normalize_mandate(entry: Column) -> Column:
        names = [F.lower(entry[field]).alias(field) for field in ("nom", "prenom")]
        return F.struct(*names, entry["fonction"].alias("fonction"))

    mandates = F.array_distinct(F.transform("directors", normalize_mandate))
    boards = (
        parse_pages(captures, "profile", "directors")
        .select(
            *CAPTURE_COLUMNS, "profile.enterprise_number", mandates.alias("mandates")
        )
        .dropDuplicates(["capture_id"])
        .filter("enterprise_number IS NOT NULL")
    )
    changes = F.expr(
        "map('joined', array_except(mandates, before), 'left', array_except(before, mandates))"
    )
    return (
        with_preceding_values(
            boards,
            ["enterprise"],
            CAPTURE_ORDER,
            previous={"before": F.col("mandates")},
        )
        .select(*CAPTURE_COLUMNS, F.explode(changes).alias("change", "moved"))
        .select("enterprise", "capture_id", "fetched_at", F.inline("moved"), "change")
    )


def compare_with_register(profiles: DataFrame, register: Register) -> DataFrame:
    """Check the name and establishment count on each company's latest page against the register."""
    valid_profiles = profiles.filter("name IS NOT NULL").select(
        *CAPTURE_COLUMNS, "name", "establishment_count"
    )
    latest_pages = get_latest_per_key(
        valid_profiles, ["enterprise"], CAPTURE_ORDER
    ).select(
        "enterprise",
        "capture_id",
        F.col("name").alias("page_name"),
        F.regexp_substr("establishment_count", F.lit("^[0-9]+"))
        .try_cast("bigint")
        .alias("page_units"),
        format_dotted_number("enterprise").alias("enterprise_number"),
        fold("name").alias("folded"),
    )
    denomination = register["denomination"]
    official_names = denomination.filter(is_official_name(denomination)).select(
        F.col("entity_number").alias("enterprise_number"),
        fold("denomination").alias("folded"),
        F.lit(True).alias("same_name"),
    )
    establishment_counts = (
        register["establishment"].groupBy("enterprise_number").count()
    )
    return (
        with_membership(
            latest_pages, register["enterprise"], ["enterprise_number"], "in_register"
        )
        .join(establishment_counts, "enterprise_number", "left")
        .transform(lookup, official_names.distinct(), ["enterprise_number", "folded"])
        .selectExpr(
            "enterprise",
            "capture_id",
            "page_name",
            "page_units",
            "in_register",
            "IF(in_register, same_name IS TRUE, NULL) AS name_matches",
            "IF(in_register, coalesce(count, 0), NULL) AS register_units",
        )
        .withColumn("units_match", F.expr("page_units = register_units"))
    )
