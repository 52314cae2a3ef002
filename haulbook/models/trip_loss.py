"""Predicting, before a load is taken, whether it will lose money.

Features are known when a load is offered: its lane (pickup and dropoff,
hashed), the month and weekday of the load date, miles, revenue and revenue
per mile. The label is whether the published load ended with a negative net
profit. Training uses Spark MLlib's logistic regression, which runs
distributed over the rows; lanes are hashed into a fixed-size vector, so the
model size does not grow with the number of lanes.

The split is by time: loads up to a cut date (an approximate quantile of the
load dates) train the model, later loads test it, as the model would be used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANE_FEATURES = 1 << 16
TRAIN_SHARE = 0.8


def loss_features(profit: DataFrame) -> DataFrame:
    """Per load: ``load_id``, ``load_date``, feature columns and ``label`` (1.0 for a loss)."""
    return profit.select(
        "load_id",
        "load_date",
        F.coalesce("pickup_location", F.lit("")).alias("pickup"),
        F.coalesce("dropoff_location", F.lit("")).alias("dropoff"),
        F.month("load_date").cast("string").alias("month"),
        F.dayofweek("load_date").cast("string").alias("weekday"),
        F.col("total_miles").cast("double").alias("miles"),
        F.col("revenue").cast("double").alias("revenue_d"),
        (F.col("revenue").cast("double") / F.col("total_miles")).alias("revenue_per_mile"),
        (F.col("net_profit") < 0).cast("double").alias("label"),
    )


def build_pipeline() -> Pipeline:
    hashed = FeatureHasher(inputCols=["pickup", "dropoff", "month", "weekday"], outputCol="categorical", numFeatures=LANE_FEATURES)
    numeric = VectorAssembler(inputCols=["miles", "revenue_d", "revenue_per_mile"], outputCol="numeric_raw")
    scaled = StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=False, withStd=True)
    features = VectorAssembler(inputCols=["categorical", "numeric"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[hashed, numeric, scaled, features, model])


def time_split(features: DataFrame, train_share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Loads up to the ``train_share`` quantile of load dates, and the later ones."""
    day = F.datediff("load_date", F.lit("1970-01-01").cast("date"))
    cut = features.select(day.alias("d")).approxQuantile("d", [train_share], 0.001)
    if not cut:
        return features, features.limit(0)
    train = features.where(day <= F.lit(int(cut[0])))
    test = features.where(day > F.lit(int(cut[0])))
    return train, test


def train(features: DataFrame) -> PipelineModel:
    return build_pipeline().fit(features)


def held_out_predictions(profit: DataFrame) -> tuple[DataFrame, float | None]:
    """Train on earlier loads, predict later ones; return predictions and held-out AUC."""
    feats = loss_features(profit)
    train_rows, test_rows = time_split(feats)
    model = train(train_rows)
    scored = model.transform(test_rows)
    auc = None
    if scored.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    out = scored.select(
        "load_id",
        "load_date",
        (F.col("label") == 1.0).alias("lost_money"),
        F.element_at(vector_to_array("probability"), 2).alias("loss_probability"),
        (F.col("prediction") == 1.0).alias("predicted_loss"),
    )
    return out, auc
