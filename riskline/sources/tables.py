"""Reading the stored tables and the raw inputs by name.

A *tables folder* holds one Parquet dataset per table, named
``<table>.parquet``: the topic (``txn_messages``), the raw archive lines
(``archive_lines``), stored history (``txn_history``) and stored alerts
(``fraud_alerts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC = "txn_messages"
ARCHIVE = "archive_lines"
HISTORY = "txn_history"
ALERTS = "fraud_alerts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HISTORY)


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALERTS)


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TOPIC)


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE)


#: Session setting: partitions to spread a table over before its JSON is parsed.
PARSE_PARTITIONS = "spark.riskline.parsePartitions"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input over the cluster before CPU-heavy parsing.

    Rows are dealt to as many partitions as ``spark.riskline.parsePartitions``
    says.  Unset, the scan's own partitions stay; set it where a few large
    row groups hold the whole table.
    """
    wanted = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df
