"""Click-model jobs: features, training, scoring, importances, evaluation, calibration.

Each job derives the clean events of a data folder, trains the model on the
events outside the hold-out share (a hash of the event id picks the held-out
fifth), saves it under a fresh warehouse, and reloads it for scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import click_model as cm
from adpulse.operators import ingest
from adpulse.plans.warehouse_jobs import open_warehouse
from adpulse.session import now_utc, use_utc
from adpulse.sources import tables


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """Features of every clean event. Ids that ingest supplies follow from the row's
    place in the feed, so each event is on the same side of the split every time."""
    use_utc(spark)
    return cm.feature_rows(ingest.clean_events(tables.landing_events(spark, root, with_position=True), now_utc()))


def click_features(spark: SparkSession, root: str) -> DataFrame:
    """Click-model features of every clean event, indicators over all clean events."""
    rows = feature_frame(spark, root)
    return cm.with_feature_array(rows, cm.fit_features(rows))


def train_and_save(spark: SparkSession, root: str) -> tuple[str, str, cm.TrainedModel]:
    """Train on the non-held-out events and save; returns (path, version, trained)."""
    wh = open_warehouse(spark, "click-model")
    rows = feature_frame(spark, root)
    trained = cm.train(rows.where(~cm.is_held_out(F.col("event_id"))), now_utc())
    path = cm.save(spark, trained, wh.path("models", "ctr"))
    return path, trained.version, trained


def ctr_train(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the click model; one row with its version and training data."""
    _, version, trained = train_and_save(spark, root)
    return spark.createDataFrame(
        [(version, trained.train_rows, trained.positive_rate)],
        "model_version string, train_rows bigint, positive_rate double",
    )


def ctr_predict(spark: SparkSession, root: str) -> DataFrame:
    """Score every prediction request with the saved (reloaded) model."""
    path, _, _ = train_and_save(spark, root)
    version, model = cm.load(spark, path)
    return cm.predict_requests(model, version, tables.ctr_requests(spark, root))


def ctr_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance of each input column in the saved model, ranked."""
    path, _, _ = train_and_save(spark, root)
    _, model = cm.load(spark, path)
    ranked = sorted(cm.importances(model), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame(
        [(name, value, i + 1) for i, (name, value) in enumerate(ranked)], "feature string, importance double, rank int"
    )


def ctr_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Rows, click rate and exact ROC AUC of the model on the held-out events."""
    path, _, trained = train_and_save(spark, root)
    _, model = cm.load(spark, path)
    held = feature_frame(spark, root).where(cm.is_held_out(F.col("event_id")))
    scored = cm.score(model, held).cache()
    try:
        stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first()
        area = cm.auc(scored) if stats["n"] else None
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        [(trained.train_rows, int(stats["n"]), float(stats["rate"] or 0.0), area)],
        "train_rows bigint, test_rows bigint, test_positive_rate double, auc double",
    )


def ctr_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Observed click share beside the model's mean probability per content
    and device type, over all clean events."""
    path, _, _ = train_and_save(spark, root)
    _, model = cm.load(spark, path)
    scored = cm.score(model, feature_frame(spark, root))
    return scored.groupBy("content_type", "device_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.col("label").cast("double")).alias("observed_rate"),
        F.avg("click_probability").alias("predicted_rate"),
    )
