"""The transaction topic: batch and streaming readers and JSON decoding.

Messages carry ``msg_offset``, ``topic``, ``topic_partition``, ``msg_key``
(bytes), ``msg_value`` (bytes) and ``broker_ts``.  A Kafka source is mapped
onto the same names, so every job runs unchanged on a live topic or on a
stored copy of one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.text import is_utf8, utf8_text

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored topic as a stream: Parquet files under the folder
    ``path``, or the single Parquet file ``path`` (read from its folder with
    a file-name filter, as file streams watch folders)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic and name its columns as the stored topic's.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("broker_ts"),
    )


def with_text(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add ``raw_text`` (UTF-8, bad bytes as U+FFFD) and ``utf8_ok``."""
    return df.withColumn("raw_text", utf8_text(F.col(value))).withColumn(
        "utf8_ok", F.coalesce(is_utf8(F.col(value)), F.lit(False))
    )


def json_type(j: Column, path: str) -> Column:
    """JSON type name of the value at ``path``: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for JSON null, and SQL
    null when the path is absent."""
    return F.schema_of_variant(F.variant_get(j, path, "variant"))


def is_present(t: Column) -> Column:
    return t.isNotNull() & (t != F.lit("VOID"))


def is_string(t: Column) -> Column:
    return F.coalesce(t == F.lit("STRING"), F.lit(False))


def is_number(t: Column) -> Column:
    return F.coalesce(t.rlike(NUMERIC_TYPE), F.lit(False))


def is_object(t: Column) -> Column:
    return F.coalesce(t.startswith("OBJECT"), F.lit(False))


def is_boolean(t: Column) -> Column:
    return F.coalesce(t == F.lit("BOOLEAN"), F.lit(False))
