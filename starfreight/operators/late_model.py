"""A model of the chance that a line ships late, from what is known at order time.

Features are only those fixed when the order is placed: shipping mode,
region, state, country, segment, category, department, price, quantity,
discount, scheduled days and the order's calendar position.  Never the
actual shipping days, ship or arrival time, or the lateness itself.  The
pipeline (indexing, one-hot encoding, L2-regularised logistic regression
fitted by distributed L-BFGS, one pass over the data per iteration) is fitted
on lines ordered before a cutoff, saved once, and reloaded to score later lines.
"""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfreight.functions.calendar import ntz_literal
from starfreight.sources.storage import VersionedStore, new_version

CUTOFF = datetime.datetime(2017, 7, 1)

CATEGORICAL = ["shipping_mode", "region", "state", "country", "segment",
               "category_name", "department"]
NUMERIC = ["price", "quantity", "discount_rate", "days_scheduled_value",
           "days_scheduled_missing", "order_month_of_year", "order_day_of_week",
           "order_hour"]


def order_time_features(lines: DataFrame) -> DataFrame:
    """The model's inputs; nulls become an explicit 'missing' level or flag."""
    return lines.select(
        "line_no",
        F.col("is_late").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit("<missing>")).alias(c) for c in CATEGORICAL],
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.coalesce("discount_rate", F.lit(0.0)).alias("discount_rate"),
        F.coalesce("days_scheduled", F.lit(-1.0)).alias("days_scheduled_value"),
        F.col("days_scheduled").isNull().cast("double").alias("days_scheduled_missing"),
        F.month("order_ts").cast("double").alias("order_month_of_year"),
        F.dayofweek("order_ts").cast("double").alias("order_day_of_week"),
        F.hour("order_ts").cast("double").alias("order_hour"),
        "order_ts",
    )


def late_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.001),
    ])


def train(lines: DataFrame, cutoff: datetime.datetime = CUTOFF) -> PipelineModel:
    cut = ntz_literal(cutoff)
    training = order_time_features(lines).where(F.col("order_ts") < cut)
    return late_pipeline().fit(training)


def score(model: PipelineModel, lines: DataFrame,
          cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    cut = ntz_literal(cutoff)
    scored = model.transform(order_time_features(lines).where(F.col("order_ts") >= cut))
    return scored.select(
        "line_no", vector_to_array("probability")[1].alias("late_probability"))


def train_and_score(lines: DataFrame, model_root: str,
                    cutoff: datetime.datetime = CUTOFF) -> DataFrame:
    """Score the lines from ``cutoff`` on with the newest model saved under ``model_root``.

    A model is fitted on the earlier lines and saved (then committed) only
    when none is saved yet, so later scoring reuses it.
    """
    spark = lines.sparkSession
    store = VersionedStore(spark, model_root)
    version = store.latest()
    if version is None:
        version = new_version()
        train(lines, cutoff).write().save(store.path(version, "model"))
        store.commit(version, {"cutoff": cutoff.isoformat()})
    return score(PipelineModel.load(store.path(version, "model")), lines, cutoff)
