"""Jobs that analyse the graph of companies and people linked by current board memberships."""

from pyspark.sql import DataFrame, SparkSession

from greffe.analytics import network
from greffe.analytics.identities import resolve_directors
from greffe.functions.amounts import cast_decimals_to_double
from greffe.operators.pages import get_latest_boards
from greffe.plans.accounts import load_gold_facts
from greffe.sources.inputs import Inputs


def _load_latest_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_boards(Inputs(spark, data_dir)["registry_page"])


def director_mandates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's current directorships, in total and in active companies."""
    return network.count_mandates(
        _load_latest_boards(spark, data_dir), Inputs(spark, data_dir)["enterprise"]
    )


def board_interlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies that share at least two directors."""
    return network.find_board_interlocks(
        network.extract_board_members(_load_latest_boards(spark, data_dir))
    )


def director_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of companies linked by shared directors."""
    return network.find_connected_groups(
        network.extract_board_members(_load_latest_boards(spark, data_dir))
    )


def board_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each director and company in the board membership graph."""
    return network.compute_pagerank(
        network.extract_board_members(_load_latest_boards(spark, data_dir))
    )


def cessation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's shortest distance, through shared directors, to a company that has ceased activity."""
    members = network.extract_board_members(_load_latest_boards(spark, data_dir))
    return network.compute_distance_to_stopped(
        members, Inputs(spark, data_dir)["enterprise"]
    )


def control_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's direct and indirect holders by traversing corporate directorships."""
    return network.find_transitive_holders(_load_latest_boards(spark, data_dir))


def group_financials(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Aggregate the yearly accounts of each top-level holder and all its descendant companies."""
    facts = load_gold_facts(Inputs(spark, data_dir), gold_dir)
    return cast_decimals_to_double(
        network.compute_group_totals(_load_latest_boards(spark, data_dir), facts)
    )


def director_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve director identities, merging spelling variants and separating different people with the same name."""
    return resolve_directors(
        _load_latest_boards(spark, data_dir), Inputs(spark, data_dir)["address"]
    )
