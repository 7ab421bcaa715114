"""Click-probability model on Spark ML.

Features per clean event: the price, the UTC hour of day and one-hot
indicators of content type, device type and region. Category indices are
assigned in ascending order of the values; a value never seen in training
maps to no indicator (all zeros for that group), so any request can be
scored. The model is a gradient-boosted tree classifier inside one
``PipelineModel``, saved with its version and feature layout so that a
reloaded model scores identically.

The trees see the price as one of 32 ranges with about equally many events. Events that
are then equal train as one row with their number as its weight, so the time to grow the
trees does not depend on how many events there are.

Training, scoring and evaluation are distributed Spark ML jobs; only the
category vocabularies (distinct values), the price ranges and the importance vector reach
the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATEGORICAL = ["content_type", "device_type", "geo_region"]
NUMERIC = ["bid_price", "hour_of_day"]
INPUT_COLUMNS = CATEGORICAL + NUMERIC

# Share of events held out for evaluation, chosen by a hash of the event id so
# the split does not depend on partitioning or row order.
HOLDOUT_BUCKETS = 5
HOLDOUT_SEED = 17

# Twenty trees with a step of 0.5 keep the probabilities calibrated (mean
# predicted rate within a few percent of the observed click share per segment);
# small steps over few trees leave them biased toward the first tree's fit.
GBT_PARAMS = {"maxIter": 20, "maxDepth": 4, "stepSize": 0.5, "maxBins": 32, "seed": 7}


def feature_rows(clean: DataFrame) -> DataFrame:
    """One row per clean event: label (1 for a click), price, hour, categories."""
    return clean.select(
        "event_id",
        (F.col("event_type") == "click").cast("int").alias("label"),
        F.col("bid_price").cast("double").alias("bid_price"),
        F.hour("timestamp").alias("hour_of_day"),
        *CATEGORICAL,
    )


def is_held_out(event_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(HOLDOUT_SEED), event_id), F.lit(HOLDOUT_BUCKETS)) == 0


def feature_stages(numeric: list[str] = NUMERIC) -> list:
    indexed = [f"{c}_index" for c in CATEGORICAL]
    onehot = [f"{c}_onehot" for c in CATEGORICAL]
    return [
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True),
        VectorAssembler(inputCols=numeric + onehot, outputCol="features"),
    ]


def fit_features(rows: DataFrame) -> PipelineModel:
    return Pipeline(stages=feature_stages()).fit(rows)


def with_feature_array(rows: DataFrame, features: PipelineModel) -> DataFrame:
    """``features`` as array<double>: price, hour, then the indicator groups."""
    out = features.transform(rows)
    return out.select(
        "event_id", "label", "bid_price", "hour_of_day", *CATEGORICAL, vector_to_array("features").alias("features")
    )


def vocabularies(model: PipelineModel) -> list[list[str]]:
    """Category values per categorical column, in indicator order."""
    return [list(labels) for labels in model.stages[0].labelsArray]


@dataclass
class TrainedModel:
    version: str
    model: PipelineModel
    train_rows: int
    positive_rate: float


def new_version(as_of: dt.datetime) -> str:
    return f"ctr-{as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


def price_ranges(rows: DataFrame) -> Bucketizer:
    """Numbers up to ``maxBins`` price ranges that hold about equally many rows each."""
    bins = GBT_PARAMS["maxBins"]
    edges = sorted(set(rows.approxQuantile("bid_price", [i / bins for i in range(1, bins)], 0.001))) or [0.0]
    return Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="bid_price", outputCol="price_range")


def weighted_rows(rows: DataFrame, ranges: Bucketizer) -> DataFrame:
    """One row for all rows that are equal to the trees, with their number as ``weight``."""
    alike = ranges.transform(rows).groupBy("label", "price_range", "hour_of_day", *CATEGORICAL)
    return alike.agg(F.min("bid_price").alias("bid_price"), F.count(F.lit(1)).alias("weight")).drop("price_range")


def train(rows: DataFrame, as_of: dt.datetime) -> TrainedModel:
    """Fit the feature stages and a gradient-boosted tree classifier on ``rows``."""
    rows = rows.select("label", *INPUT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranges = price_ranges(rows)
        weighted = weighted_rows(rows, ranges).coalesce(rows.sparkSession.sparkContext.defaultParallelism)
        weighted = weighted.persist(StorageLevel.MEMORY_AND_DISK)
        stats = weighted.agg(F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("clicks")).first()
    finally:
        rows.unpersist()
    try:
        gbt = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", **GBT_PARAMS)
        # A bucket counts as a category; as a plain number, ranges stay in their order.
        ordered = SQLTransformer(statement="SELECT *, price_range + 0.0D AS price_rank FROM __THIS__")
        stages = feature_stages(["price_rank", "hour_of_day"])
        model = Pipeline(stages=[*stages[:-1], ranges, ordered, stages[-1], gbt]).fit(weighted)
    finally:
        weighted.unpersist()
    n = int(stats["n"] or 0)
    return TrainedModel(new_version(as_of), model, n, stats["clicks"] / n if n else 0.0)


def save(spark: SparkSession, trained: TrainedModel, folder: str) -> str:
    """Save the pipeline and a layout record under ``folder/<version>``."""
    path = f"{folder.rstrip('/')}/{trained.version}"
    trained.model.write().overwrite().save(f"{path}/pipeline")
    layout = {
        "model_version": trained.version,
        "inputs": INPUT_COLUMNS,
        "features": NUMERIC + [f"{c}={v}" for c, vals in zip(CATEGORICAL, vocabularies(trained.model)) for v in vals],
        "train_rows": trained.train_rows,
        "positive_rate": trained.positive_rate,
    }
    spark.createDataFrame([(json.dumps(layout),)], "layout string").coalesce(1).write.mode("overwrite").text(
        f"{path}/layout"
    )
    return path


def load(spark: SparkSession, path: str) -> tuple[str, PipelineModel]:
    """(version, pipeline) of a saved model."""
    layout = json.loads(spark.read.text(f"{path.rstrip('/')}/layout").first()[0])
    return layout["model_version"], PipelineModel.load(f"{path.rstrip('/')}/pipeline")


def click_probability(scored: DataFrame) -> F.Column:
    return vector_to_array(scored["probability"])[1]


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus ``click_probability`` from the model."""
    scored = model.transform(rows)
    keep = [c for c in rows.columns]
    return scored.select(*keep, click_probability(scored).alias("click_probability"))


def scorable(requests: DataFrame) -> F.Column:
    c = F.col
    return (
        c("content_type").isNotNull()
        & c("device_type").isNotNull()
        & c("geo_region").isNotNull()
        & c("bid_price").isNotNull()
        & c("hour_of_day").isNotNull()
        & c("hour_of_day").between(0, 23)
    )


def predict_requests(model: PipelineModel, version: str, requests: DataFrame) -> DataFrame:
    """click_probability per request (null when not scorable), the mean of the
    scorable requests of its segment, and the model version."""
    prepared = requests.select(
        "request_id",
        *CATEGORICAL,
        F.col("bid_price").cast("double").alias("bid_price"),
        F.col("hour_of_day").cast("int").alias("hour_of_day"),
    )
    ok = prepared.where(scorable(prepared))
    scored = score(model, ok).select("request_id", *CATEGORICAL, "click_probability")
    segments = scored.groupBy(*CATEGORICAL).agg(F.avg("click_probability").alias("predicted_ctr"))
    return (
        prepared.select("request_id", *CATEGORICAL)
        .join(scored.select("request_id", "click_probability"), "request_id", "left")
        .join(segments, CATEGORICAL, "left")
        .select(
            "request_id",
            "click_probability",
            "predicted_ctr",
            F.lit(version).alias("model_version"),
        )
    )


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Importance per input column: the tree model's importances with each
    column's one-hot indicators summed back to the column."""
    vec = model.stages[-1].featureImportances.toArray()
    sizes = [len(v) for v in vocabularies(model)]
    out = {"bid_price": float(vec[0]), "hour_of_day": float(vec[1])}
    start = len(NUMERIC)
    for col, size in zip(CATEGORICAL, sizes):
        out[col] = float(vec[start : start + size].sum())
        start += size
    total = sum(out.values()) or 1.0
    return [(c, out[c] / total) for c in INPUT_COLUMNS]


def auc(scored: DataFrame) -> float:
    """Exact area under the ROC curve of click_probability against label
    (no down-sampling; tied scores count half)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="click_probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored.withColumn("label", F.col("label").cast("double"))))
