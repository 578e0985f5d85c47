"""Classify lodging companies by name to find cohort candidates that lack an activity code."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.functions.text import fold
from greffe.models.accounts import is_held_out
from greffe.models.fitting import ModelRun, classify
from greffe.operators.companies import UNKNOWN, with_name

LODGING_DIVISION = "55"
_N_WORD_FEATURES = 2**16


def predict_lodging(
    companies: DataFrame, denomination: DataFrame, run: ModelRun
) -> DataFrame:
    """Predict the probability that each named company's ``division`` is lodging, even where the division is unknown.

    Features are the words in all of a company's names, ignoring case and accents. Feature hashing avoids building
    a vocabulary and bounds the size of a company's word list regardless of how many names it has.
    """
    normalised = F.regexp_replace(fold("denomination", "NFKD"), r"\p{M}", "")
    words = denomination.select(
        "entity_number",
        F.explode_outer(F.regexp_extract_all(normalised, F.lit(r"\p{L}+"), 0)),
    )
    word_hashes = (
        words.toDF("enterprise_number", "word")
        .filter("word IS NOT NULL")
        .groupBy("enterprise_number")
        .agg(
            F.collect_set(
                F.pmod(F.xxhash64("word"), F.lit(16 * _N_WORD_FEATURES))
            ).alias("words")
        )
    )
    named_companies = with_name(companies, denomination).filter("name != ''")
    examples = named_companies.join(word_hashes, "enterprise_number", "left").select(
        "enterprise_number",
        F.coalesce("words", F.array()).alias("words"),
        F.when(
            F.col("division") != UNKNOWN, F.col("division") == LODGING_DIVISION
        ).alias("label"),
        (~is_held_out("enterprise_number")).alias("is_training"),
        is_held_out("enterprise_number").alias("is_held_out"),
    )
    hasher = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_N_WORD_FEATURES,
        binary=True,
    )
    # Disable standardisation so that regularisation keeps a word seen once from weighing as much as "hotel".
    estimator = LogisticRegression(regParam=0.001, standardization=False, maxIter=20)
    scored = classify(hasher.transform(examples).drop("words"), estimator, run)
    return scored.selectExpr(
        "enterprise_number",
        "is_held_out AS held_out",
        "label AS is_lodging",
        "probability",
    )
