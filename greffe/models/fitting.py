"""Model training, persistence and evaluation.

Examples have a ``features`` vector, a ``label`` (null if unknown) and the flags ``is_training`` and
``is_held_out``. Features come from stateless transformations, so the saved model holds all learned state.
"""

import json
import logging
import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greffe.sources.table import Table
from greffe.sources.workspace import HadoopFolder, checkpoint

logger = logging.getLogger(__name__)

# Division codes have two digits, so this many hash buckets avoids most collisions.
_N_DIVISION_FEATURES = 256
_QUALITY_FILE = "quality.json"
_CONSTANT_FILE = "constant_model.json"


class ModelRun:
    """A new numbered folder under ``root`` for one training run's model, metrics and predictions."""

    def __init__(self, spark: SparkSession, root: str):
        self.path = HadoopFolder(spark, root).next_numbered()
        self._folder = HadoopFolder(spark, self.path)

    def store_model(self, model: Model) -> Model:
        model.save(f"{self.path}/model")
        return model

    def store_constant(self, prediction: float) -> float:
        """Store a constant prediction as the fallback when no model can be fitted."""
        self._folder.publish_text(
            _CONSTANT_FILE, json.dumps({"prediction": prediction})
        )
        return prediction

    def store_predictions(self, predictions: DataFrame) -> DataFrame:
        return (
            Table(predictions.sparkSession, f"{self.path}/predictions")
            .replace(predictions)
            .read()
        )

    def report(self, **metrics: float | None) -> None:
        logger.info("model in %s: %s", self.path, metrics)
        self._folder.publish_text(_QUALITY_FILE, json.dumps(metrics))


def with_feature_vector(df: DataFrame, numeric_exprs: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector built from the SQL expressions in ``numeric_exprs`` and the hashed ``division``."""
    names = [f"_feature_{index}" for index in range(len(numeric_exprs))]
    df = df.selectExpr(
        "*",
        *(
            f"double(coalesce({expr}, 0)) AS {name}"
            for expr, name in zip(numeric_exprs, names)
        ),
    )
    df = FeatureHasher(
        inputCols=["division"], outputCol="_sector", numFeatures=_N_DIVISION_FEATURES
    ).transform(df)
    return (
        VectorAssembler(inputCols=[*names, "_sector"], outputCol="features")
        .transform(df)
        .drop(*names, "_sector")
    )


def classify(examples: DataFrame, estimator: Estimator, run: ModelRun) -> DataFrame:
    """Fit and store a binary classifier, add the positive-class ``probability`` and report the held-out AUC.

    If the training set doesn't contain both classes, no model is fitted and every row gets the smoothed base rate.
    """
    examples = checkpoint(examples.withColumn("target", F.col("label").cast("double")))
    counts = examples.selectExpr(
        "count_if(is_training AND label) AS positives",
        "count_if(is_training AND NOT label) AS negatives",
        "count_if(is_held_out AND label) AS held_out_positives",
        "count_if(is_held_out AND NOT label) AS held_out_negatives",
    ).first()

    if counts.positives and counts.negatives:
        model = run.store_model(
            estimator.setLabelCol("target").fit(
                examples.filter("is_training AND label IS NOT NULL")
            )
        )
        probability = (
            vector_to_array("probability")[1]
            if model.hasParam("probabilityCol")
            else F.col("prediction")
        )
        scored = model.transform(examples).select(
            *examples.columns, probability.alias("probability")
        )
    else:
        base_rate = (counts.positives + 1) / (counts.positives + counts.negatives + 2)
        scored = examples.withColumn(
            "probability", F.lit(run.store_constant(base_rate))
        )

    auc = None
    if counts.held_out_positives and counts.held_out_negatives:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="target"
        )
        auc = evaluator.evaluate(scored.filter("is_held_out AND label IS NOT NULL"))
    run.report(**counts.asDict(), held_out_auc=auc)
    return scored.drop("target")


def fit_predict_log_scale(examples: DataFrame, run: ModelRun) -> DataFrame:
    """Fit and store a log-scale regression on positive labels, and add its prediction as ``estimate``.

    Estimates are clipped to the training label range. The report compares the held-out median of
    ``abs(ln(estimate / label))`` with a baseline that always predicts the training median.
    """
    examples = checkpoint(
        examples.withColumn("target", F.log(F.col("label").cast("double")))
    )
    training = examples.filter("is_training AND label IS NOT NULL")
    train_stats = training.selectExpr(
        "count(*) AS n_training",
        "min(target) AS low",
        "max(target) AS high",
        "percentile_approx(target, 0.5) AS median",
    ).first()
    baseline = train_stats.median or 0.0

    if train_stats.low != train_stats.high:
        model = run.store_model(
            LinearRegression(labelCol="target", solver="normal", regParam=0.01).fit(
                training
            )
        )
        clipped_prediction = F.least(
            F.greatest("prediction", F.lit(train_stats.low)), F.lit(train_stats.high)
        )
        scored = model.transform(examples).select(
            *examples.columns, clipped_prediction.alias("guess")
        )
    else:
        run.store_constant(math.exp(baseline))
        scored = examples.withColumn("guess", F.lit(baseline))

    metrics = scored.filter("is_held_out AND label IS NOT NULL").selectExpr(
        "count(*) AS n_held_out",
        "percentile_approx(abs(guess - target), 0.5) AS held_out_median_log_error",
        f"percentile_approx(abs({baseline!r} - target), 0.5) AS baseline_median_log_error",
    )
    run.report(n_training=train_stats.n_training, **metrics.first().asDict())
    return scored.withColumn("estimate", F.exp("guess")).drop("target", "guess")
