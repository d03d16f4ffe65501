"""Jobs that train and apply the fraud classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.operators import model as m
from riskline.operators.dedup import first_delivery
from riskline.plans.inputs import transactions
from riskline.session import run_dir, utc
from riskline.sources import archive as arch
from riskline.sources import contract, tables


def archive_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = arch.checked_lines(tables.archive(spark, tables_dir))
    return arch.replay_transactions(lines)


def training_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions of the archive and the topic, each id once (the
    topic's copy wins where both hold it)."""
    cols = ("transaction_id",) + tuple(c for c in contract.VALID_COLUMNS if c != "transaction_id")
    topic = transactions(spark, tables_dir).select(*cols).withColumn("_src", F.lit(0))
    archived = archive_transactions(spark, tables_dir).select(*cols).withColumn("_src", F.lit(1))
    both = first_delivery(topic.unionByName(archived), order=("_src",))
    return both.drop("_src", "copies")


def fraud_model_train(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the classifier on archive and topic transactions, save it, and
    return its coefficients and held-out metrics."""
    utc(spark)
    rows = m.feature_rows(training_transactions(spark, tables_dir)).checkpoint()
    model = m.train(rows)
    out = out_dir or run_dir(spark, "fraud_model")
    model.write().overwrite().save(f"{out}/model")
    return m.evaluation(model, rows)


def fraud_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the archive, apply to the topic's valid transactions, and
    rank them by predicted fraud probability."""
    utc(spark)
    train_rows = m.feature_rows(archive_transactions(spark, tables_dir)).checkpoint()
    model = m.train(train_rows)
    live = m.feature_rows(transactions(spark, tables_dir))
    scored = m.probabilities(model, live).select("transaction_id", "account_id", "event_time", "amount", "fraud_probability")
    return m.ranked(scored)
