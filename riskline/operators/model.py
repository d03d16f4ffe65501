"""A fraud classifier over the rule features, with Spark ML.

Features per transaction: impossible travel, trailing velocity, burst size,
log amount, high amount, new device, off-hours and the UTC hour.  Labels are
the ground-truth fraud flags carried by labelled transactions.  Rows are
split for training and evaluation by a hash of the transaction id, so the
split is the same on every run and every cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.config import DEFAULT_RULES, RuleConfig
from riskline.operators import features, scoring
from riskline.session import stage

FEATURES = (
    "f_travel",
    "f_velocity",
    "f_burst",
    "f_log_amount",
    "f_high_amount",
    "f_new_device",
    "f_off_hours",
    "f_hour",
)


def feature_rows(tx: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Model features for valid transactions (one row per transaction)."""
    seq = features.account_sequence(tx, cfg)
    seq = scoring.with_legs(seq).withColumn("is_impossible_travel", scoring.travel_flag(cfg))
    seq = features.off_hours(features.unknown_device(features.burst_size(seq, cfg)))
    return seq.select(
        "transaction_id",
        "account_id",
        "event_time",
        "amount",
        "is_simulated_fraud",
        "anomaly_type",
        F.col("is_impossible_travel").cast("double").alias("f_travel"),
        F.col("velocity_count").cast("double").alias("f_velocity"),
        F.col("burst_size").cast("double").alias("f_burst"),
        F.log1p(F.greatest(F.col("amount"), F.lit(0.0))).alias("f_log_amount"),
        (F.col("amount") >= cfg.high_amount).cast("double").alias("f_high_amount"),
        F.col("is_unknown_device").cast("double").alias("f_new_device"),
        F.col("is_off_hours").cast("double").alias("f_off_hours"),
        F.hour("event_time").cast("double").alias("f_hour"),
    )


def labelled(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("is_simulated_fraud").isNotNull()).withColumn(
        "label", F.col("is_simulated_fraud").cast("double")
    )


def is_holdout(share_pct: int = 20) -> F.Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(100)) < share_pct


def pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assemble, lr])


def train(rows: DataFrame) -> PipelineModel:
    lab = labelled(rows)
    return pipeline().fit(lab.where(~is_holdout()))


def probabilities(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("fraud_probability", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability")


def evaluation(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model summary: one row per coefficient plus held-out metrics."""
    spark = rows.sparkSession
    lab = labelled(rows)
    test = model.transform(lab.where(is_holdout()))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(test)
    pr = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR").evaluate(test)
    stats = test.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    ).first()
    lr = model.stages[-1]
    rows_out = [("coefficient", name, float(w)) for name, w in zip(FEATURES, lr.coefficients.toArray())]
    rows_out += [
        ("intercept", "intercept", float(lr.intercept)),
        ("holdout", "area_under_roc", float(auc)),
        ("holdout", "area_under_pr", float(pr)),
        ("holdout", "accuracy", float(stats["accuracy"] or 0.0)),
        ("holdout", "rows", float(stats["n"])),
    ]
    return spark.createDataFrame(rows_out, "kind string, name string, value double")


def ranked(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1 = most likely fraud; ties by transaction id) without
    a single-task window: rows are range-partitioned by probability, each
    range is numbered locally and offset by the sizes of the ranges before
    it, a table of one row per range."""
    spark = scored.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("fraud_probability"), F.asc("transaction_id")]
    # Written once: both uses below need the same partition numbers.
    s = stage(scored.repartitionByRange(n, *order).withColumn("_p", F.spark_partition_id()), "ranks")
    sizes = s.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p", F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    local = s.withColumn("_r", F.row_number().over(Window.partitionBy("_p").orderBy(*order)))
    out = local.join(F.broadcast(offsets), "_p")
    return out.withColumn("rank", (F.col("_r") + F.col("_off")).cast("bigint")).drop("_p", "_r", "_off")
