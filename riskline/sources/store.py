"""Stored history and alert tables: Parquet, partitioned by month.

Rows are range-partitioned and sorted by the table's key, so each file
covers a narrow key range and Parquet min/max statistics skip row groups for
account or time filters, as a sort key would.  Range partitioning also
splits one busy account over several writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONTH = "yyyymm"


def with_month(df: DataFrame, time_col: str = "timestamp") -> DataFrame:
    return df.withColumn(MONTH, (F.year(time_col) * 100 + F.month(time_col)).cast("int"))


def stamped(df: DataFrame, column: str) -> DataFrame:
    """Add the time of writing, in whole seconds, unless the rows carry it."""
    return df if column in df.columns else df.withColumn(column, F.date_trunc("second", F.current_timestamp()))


def write_history(
    df: DataFrame, path: str, mode: str = "append", extra_partitions: tuple[str, ...] = (), only_written_months: bool = False
) -> DataFrame:
    """Write history rows partitioned by month, sorted by account, time and
    id.  With ``only_written_months`` an overwrite replaces just the months
    present in ``df`` (dynamic partition overwrite).  ``processed_at`` is set
    where it is missing.  Returns the table as written, also if it is empty."""
    df = stamped(df, "processed_at")
    out = df if MONTH in df.columns else with_month(df)
    (
        out.repartitionByRange(MONTH, *extra_partitions, "account_id", "timestamp")
        .sortWithinPartitions(MONTH, *extra_partitions, "account_id", "timestamp", "transaction_id")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if only_written_months else "static")
        .partitionBy(MONTH, *extra_partitions)
        .parquet(path)
    )
    return df.sparkSession.read.schema(out.schema).parquet(path)


def write_alerts(df: DataFrame, path: str, mode: str = "append", extra_partitions: tuple[str, ...] = ()) -> DataFrame:
    """Write alerts partitioned by month, sorted by score, time and account.
    ``created_at`` is set where it is missing.  Returns the table as written,
    also if it is empty."""
    df = stamped(df, "created_at")
    out = df if MONTH in df.columns else with_month(df)
    (
        out.repartitionByRange(MONTH, *extra_partitions, "risk_score", "timestamp")
        .sortWithinPartitions(MONTH, *extra_partitions, "risk_score", "timestamp", "account_id")
        .write.mode(mode)
        .partitionBy(MONTH, *extra_partitions)
        .parquet(path)
    )
    return df.sparkSession.read.schema(out.schema).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
