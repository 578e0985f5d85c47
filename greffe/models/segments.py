"""Segment companies by revenue, profitability and gearing using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.operators.accounts import YEAR_KEYS
from greffe.sources.table import Table
from greffe.sources.workspace import checkpoint

# Clip the ratios so that a few outliers don't form their own clusters.
FEATURES = {
    "log_revenue": "ln(double(chiffre_affaires))",
    "margin": "least(greatest(marge_nette, -50), 50)",
    "return_on_equity": "least(greatest(roe, -100), 100)",
    "gearing": "least(greatest(taux_endettement, 0), 500)",
}


def segment_companies(
    latest_years: DataFrame, centroids: Table, n_segments: int = 6
) -> DataFrame:
    """Assign each company with positive revenue and equity a ``segment`` and its ``distance`` to the centroid.

    ``latest_years`` has one row per company. The ``centroids`` table is overwritten with each segment's size and
    centroid, the mean of its standardised features.
    """
    eligible = latest_years.filter("chiffre_affaires > 0 AND fonds_propres > 0")
    unscaled = checkpoint(
        eligible.selectExpr(
            *YEAR_KEYS, *(f"{expr} AS {name}" for name, expr in FEATURES.items())
        )
    )
    feature_stats = unscaled.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    standardised = [
        (F.col(name) - mean) / (stddev or 1)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    points = unscaled.withColumns(dict(zip(FEATURES, standardised)))
    points = points.withColumn("features", array_to_vector(F.array(*FEATURES)))

    # k-means needs at least two distinct points.
    if any(stddev for _, stddev in feature_stats):
        clustered = (
            KMeans(k=n_segments, predictionCol="segment", seed=0, tol=0.03)
            .fit(points)
            .transform(points)
        )
    else:
        clustered = points.withColumn("segment", F.lit(0))

    centroid = F.struct(*(F.avg(name).alias(name) for name in FEATURES)).alias("centre")
    centroids.replace(
        clustered.groupBy("segment").agg(F.count("*").alias("size"), centroid)
    )
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in FEATURES
    )
    return clustered.join(centroids.read(), "segment").selectExpr(
        *YEAR_KEYS, "segment", f"sqrt({squared_distance}) AS distance"
    )
