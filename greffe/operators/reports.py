"""Dashboard reports, computed in batch for all companies."""

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greffe.functions.amounts import cast_decimals_to_double
from greffe.functions.display import money_text, number_text, format_percentage
from greffe.functions.json_values import nullify_non_finite
from greffe.operators.accounts import MEASURES, YEAR_KEYS, get_latest_year_records
from greffe.operators.companies import with_company_attributes

# Dashboard labels for each measure and for a missing company name.
MEASURE_LABELS = {
    "chiffre_affaires": "Chiffre d'affaires",
    "achats": "Achats",
    "variation_stocks": "Variation des stocks",
    "ebit": "EBIT",
    "resultat_net": "Résultat net",
    "fonds_propres": "Fonds propres",
    "capital_souscrit": "Capital souscrit",
    "tresorerie": "Trésorerie",
    "dettes_financieres": "Dettes financières",
    "marge_brute": "Marge brute",
    "marge_nette": "Marge nette",
    "roe": "ROE",
    "ratio_liquidite": "Ratio de liquidité",
    "taux_endettement": "Taux d'endettement",
}
MISSING_NAME_LABEL = "Nom indisponible"

# Flow chart edges as (source node, target node, weight expression).
FLOW_EDGES = (
    ("Chiffre d'affaires", "Achats", "achats"),
    ("Chiffre d'affaires", "Marge brute", "gross_margin"),
    ("Marge brute", "EBIT", "ebit"),
    ("Marge brute", "Pertes d'exploitation", "-ebit"),
    ("EBIT", "Résultat net", "IF(ebit > 0, resultat_net, 0)"),
    ("Pertes d'exploitation", "Perte nette", "IF(ebit < 0, -resultat_net, 0)"),
)

# Schema of the per-company JSON document consumed by the dashboard.
DOCUMENT_SCHEMA = f"""gold struct<
    enterprise_number: string,
    name: string,
    exercices: map<string, struct<{", ".join(f"{name}: double" for name in MEASURES)}>>,
    Directors: array<struct<Nom: string, Prenom: string, Fonction: string, Depuis: string>>>"""


def with_profile_name(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``name`` from ``companies``, using an empty string for unnamed or unregistered companies."""
    return with_company_attributes(df, companies, "name").fillna({"name": ""})


def build_profiles(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Enrich gold records with the company name."""
    return with_profile_name(records, companies).select(
        "enterprise", "name", "exercices", "directors"
    )


def serialize_profiles(profiles: DataFrame) -> DataFrame:
    """Serialize each profile to a single-line JSON ``document``."""
    schema = StructType.fromDDL(DOCUMENT_SCHEMA)
    content = F.struct(F.struct("enterprise", "name", "exercices", "directors")).cast(
        schema
    )
    document = F.to_json(
        nullify_non_finite(F.col("content"), schema), {"ignoreNullFields": "false"}
    )
    return profiles.select(content.alias("content")).select(document.alias("document"))


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Parse each JSON ``document`` and extract its enterprise number, name, year count and director count."""
    return documents.withColumn(
        "gold", F.from_json("document", DOCUMENT_SCHEMA)["gold"]
    ).selectExpr(
        "gold.enterprise_number AS enterprise",
        "document",
        "gold.name",
        "size(gold.exercices) AS n_years",
        "array_size(gold.Directors) AS n_directors",
    )


def search_companies(profiles: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Search company numbers and names with case-insensitive, unanchored regular expressions.

    All patterns are evaluated in one pass. An invalid pattern raises ``ValueError`` before any data is read.
    """
    if not patterns:
        raise ValueError("give at least one search pattern")
    match_exprs = []
    for pattern in dict.fromkeys(patterns):
        regex = f"(?iu){pattern}"
        try:
            profiles.sparkSession.sql(
                "VALUES ('' RLIKE :pattern)", {"pattern": regex}
            ).first()
        except PySparkException as error:
            raise ValueError(f"invalid search pattern {pattern!r}") from error
        matches_number = F.col("enterprise").rlike(regex)
        matches_name = F.col("name").rlike(regex)
        matched_on = F.when(
            matches_number, F.when(matches_name, "both").otherwise("number")
        ).when(matches_name, "name")
        match_exprs.append(
            F.struct(F.lit(pattern).alias("pattern"), matched_on.alias("matched_on"))
        )
    matches = profiles.select(
        "enterprise", "name", F.inline(F.array(*match_exprs))
    ).filter("matched_on IS NOT NULL")
    return matches.select("pattern", "enterprise", "name", "matched_on")


def build_headline_report(
    facts: DataFrame, companies: DataFrame, year: int | None = None
) -> DataFrame:
    """Return each company's revenue, net income and return on equity with their display strings.

    Uses ``year`` if given, otherwise each company's latest year. Companies with no data for that year show dashes.
    """
    metrics = facts.select(
        *YEAR_KEYS, "chiffre_affaires", "resultat_net", "fonds_propres", "roe"
    )
    if year is None:
        year_metrics = get_latest_year_records(metrics)
    else:
        requested_keys = facts.select(
            "enterprise", F.lit(year).alias("fiscal_year")
        ).distinct()
        year_metrics = requested_keys.join(metrics, YEAR_KEYS, "left")
    return with_profile_name(year_metrics, companies).select(
        "enterprise",
        F.when(F.col("name") == "", MISSING_NAME_LABEL)
        .otherwise(F.col("name"))
        .alias("name"),
        "fiscal_year",
        "chiffre_affaires",
        "resultat_net",
        "roe",
        money_text(F.col("chiffre_affaires")).alias("revenue_text"),
        money_text(F.col("resultat_net")).alias("result_text"),
        format_percentage(F.col("resultat_net"), F.col("fonds_propres")).alias(
            "roe_text"
        ),
    )


def build_latest_year_report(facts: DataFrame) -> DataFrame:
    """Return each company's latest measures and its available ``years`` in ascending order."""
    companies = facts.groupBy("enterprise").agg(
        F.max("fiscal_year").alias("fiscal_year"),
        F.sort_array(F.collect_list("fiscal_year")).alias("years"),
        F.max_by(F.struct(*MEASURES), "fiscal_year").alias("measures"),
    )
    return companies.select(*YEAR_KEYS, "years", "measures.*")


def build_history_matrix(facts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per company and labelled measure, with one column per year. Missing years are null.

    Years are pivoted before the 14 measures are exploded, to avoid shuffling 14 times as many rows.
    """
    by_year = F.map_from_entries(
        F.collect_list(F.struct("fiscal_year", F.array(*MEASURES)))
    )
    labelled_measures = F.arrays_zip(
        F.lit(MEASURES).alias("metric"),
        F.lit([MEASURE_LABELS[name] for name in MEASURES]).alias("label"),
    )
    return (
        cast_decimals_to_double(facts)
        .groupBy("enterprise")
        .agg(by_year.alias("by_year"))
        .select("*", F.posexplode(labelled_measures).alias("index", "line"))
        .selectExpr(
            "enterprise",
            "line.metric",
            "index + 1 AS position",
            "line.label",
            *(f"by_year[{year:d}][index] AS y{year:d}" for year in years),
        )
    )


def build_history_cells(facts: DataFrame) -> DataFrame:
    """Unpivot to one row per company, labelled measure and available year, with the dashboard display ``text``."""
    cells = F.arrays_zip(
        F.lit(MEASURES).alias("metric"),
        F.sequence(F.lit(1), F.lit(len(MEASURES))).alias("position"),
        F.lit([MEASURE_LABELS[name] for name in MEASURES]).alias("label"),
        F.array(*MEASURES).alias("value"),
    )
    unpivoted = cast_decimals_to_double(facts).select(*YEAR_KEYS, F.inline(cells))
    text = number_text(F.col("value")).alias("text")
    return unpivoted.select(
        "enterprise", "metric", "position", "label", "fiscal_year", text
    )


def build_flow_edges(facts: DataFrame) -> DataFrame:
    """Build the positive-weight edges of the revenue-to-net-income flow chart for each company and year.

    A gross margin of exactly 0 is recomputed with negative purchases and inventory changes clamped to 0.
    Flows are not guaranteed to balance.
    """
    fallback_margin = (
        "chiffre_affaires - greatest(achats, 0) + greatest(variation_stocks, 0)"
    )
    gross_margin = f"IF(marge_brute != 0, marge_brute, {fallback_margin})"
    edges = [
        F.struct(
            F.lit(source).alias("source"),
            F.lit(target).alias("target"),
            F.expr(f"double({weight}) AS value"),
        )
        for source, target, weight in FLOW_EDGES
    ]
    candidates = facts.withColumn("gross_margin", F.expr(gross_margin)).select(
        *YEAR_KEYS, F.inline(F.array(*edges))
    )
    return candidates.filter("value > 0")
