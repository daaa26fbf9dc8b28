"""Failure risk prediction for deployment requests."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, isnull, lit, when

from fleetscope.functions.times import HOUR, seconds_between
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.catalog import build_model_profiles
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df

TEST_HOURS = 72

# Features available at request time. Free-text answers are excluded because they contain PII and secrets.
_FEATURES_EXPR = """
    sort_array(array_distinct(concat(
        array(concat_ws('=', 'recipe', recipe), concat_ws('=', 'cloud', cloud), concat_ws('=', 'region', region)),
        transform(array_compact(nvl(addons, array())), addon -> 'addon=' || addon),
        transform(map_keys(nvl(app_options, map())), name -> 'option=' || name),
        transform(filter(input_specs, spec -> spec.input_type = 'choice'),
                  spec -> concat_ws('=', 'choice', spec.input_key, answers[spec.input_key])))))"""
_NUM_HASHED_FEATURES = 2**14
# The L1 (lasso) penalty, in standard errors of a feature's effect. Weaker effects are treated as noise.
_PENALTY_STANDARD_ERRORS = 1.5
# Summation order is nondeterministic on a cluster; rounding keeps floating-point noise out of the scores.
_RISK_DECIMALS = 6


def build_request_features(deployments: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return ``(model, split, label, traits)``, holding out labelled requests from the last ``TEST_HOURS`` as 'test'."""
    age_seconds = seconds_between(
        "created_at", deployments.agg(F.max("created_at")).scalar()
    )
    split = (
        when(isnull("failed"), "unlabelled")
        .when(age_seconds < TEST_HOURS * HOUR, "test")
        .otherwise("train")
    )
    requests = deployments.select(
        "model",
        "recipe",
        "addons",
        "cloud",
        "region",
        "answers",
        "app_options",
        "failed",
        split.alias("split"),
    )
    return build_model_profiles(requests, recipes).selectExpr(
        "model", "split", "double(failed) AS label", f"{_FEATURES_EXPR} AS traits"
    )


def train_risk_model(train_df: DataFrame) -> PipelineModel:
    """Fit a lasso logistic regression of ``label`` on ``traits``, merging identical rows into weighted examples."""
    # A pseudo-count of 0.5 per class keeps the fit defined when the training set is single-class or empty.
    prior = train_df.sparkSession.sql(
        "SELECT array() AS traits, explode(array(0D, 1D)) AS label, 0.5D AS weight"
    )
    examples = checkpoint_df(
        train_df.selectExpr("traits", "label", "1D AS weight")
        .unionByName(prior)
        .groupBy("traits", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    total_weight, failure_rate = examples.selectExpr(
        "sum(weight)", "sum(weight * label) / sum(weight)"
    ).first()
    penalty = _PENALTY_STANDARD_ERRORS * math.sqrt(
        failure_rate * (1 - failure_rate) / total_weight
    )
    stages = [
        HashingTF(
            inputCol="traits",
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            weightCol="weight",
            elasticNetParam=1.0,
            regParam=penalty,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def score_requests(requests: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the failure probability that the saved model predicts from ``traits``."""
    predictions = PipelineModel.load(model_path).transform(requests)
    return predictions.select(
        *requests.columns,
        F.round(vector_to_array("probability")[1], _RISK_DECIMALS).alias("risk"),
    )


def _evaluate_predictions(test_df: DataFrame) -> DataFrame:
    """Return one row with the test split's row count, failure rate, Brier score and ROC AUC."""
    roc_auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", numBins=0
    ).evaluate(test_df)
    return test_df.agg(
        count("*").alias("test_rows"),
        avg("label").alias("failure_rate"),
        expr("avg(pow(risk - label, 2)) AS brier_score"),
        when(F.min("label") < F.max("label"), roc_auc).alias("area_under_roc"),
    )


def deploy_failure_risk(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Train on the older labelled deployments and predict the failure probability of every request.

    Writes the trained ``model``, the ``scores`` from the reloaded model, and ``quality`` metrics for the
    test split, including whether the fit ``converged``.
    """
    writer = OutputWriter(spark, out_dir, "deploy_failure_risk")
    requests = checkpoint_df(
        build_request_features(*read_tables(spark, source, "deployments", "recipes"))
    )
    model = train_risk_model(requests.filter("split = 'train'"))
    model.write().overwrite().save(writer.path("model"))
    converged = lit(
        model.stages[-1].summary.totalIterations < model.stages[-1].getMaxIter()
    )
    predictions = writer.table("scores", score_requests(requests, writer.path("model")))
    writer.json_lines(
        "quality",
        _evaluate_predictions(predictions.filter("split = 'test'")).withColumn(
            "converged", converged
        ),
    )
    return predictions.select("model", "split", "risk")
