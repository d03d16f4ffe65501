"""Archiving every topic message as raw text lines.

Lines go to gzip text files under ``transactions/year=YYYY/month=MM/
day=DD/hour=HH/`` of the ingest (broker) time, at most ``max_lines`` per
file.  Each micro-batch writes below its own ``batch=N`` folder with dynamic
partition overwrite, so a retried batch replaces its files instead of adding
copies, and the checkpoint resumes after a stop without losing messages.  A
small ledger (offset, folder and line) is kept per batch for audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskline.functions.text import single_line, utf8_text
from riskline.sources import messages


def archive_lines(msgs: DataFrame) -> DataFrame:
    """Messages with a value, as single text lines with their ingest folder."""
    t = F.col("broker_ts")
    return msgs.where(F.col("msg_value").isNotNull()).select(
        "msg_offset",
        single_line(utf8_text(F.col("msg_value"))).alias("line"),
        F.year(t).cast("int").alias("year"),
        F.month(t).cast("int").alias("month"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.hour(t).cast("int").alias("hour"),
    )


def _folders(df: DataFrame) -> DataFrame:
    return df.select(
        "line",
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year"),
        F.lpad(F.col("month").cast("string"), 2, "0").alias("month"),
        F.lpad(F.col("day").cast("string"), 2, "0").alias("day"),
        F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour"),
        "batch",
    )


def archive_writer(out_dir: str, max_lines: int = 500):
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        lines = archive_lines(batch).withColumn("batch", F.lit(batch_id)).persist()
        try:
            (
                _folders(lines)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .option("compression", "gzip")
                .option("maxRecordsPerFile", max_lines)
                .partitionBy("year", "month", "day", "hour", "batch")
                .text(f"{out_dir}/transactions")
            )
            (
                lines.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .parquet(f"{out_dir}/_ledger")
            )
        finally:
            lines.unpersist()

    return write


def start_archive(source: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False, processing_time: str = "30 seconds", max_lines: int = 500) -> StreamingQuery:
    w = source.writeStream.foreachBatch(archive_writer(out_dir, max_lines)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def run_archive_job(spark: SparkSession, topic_path: str, out_dir: str) -> str:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    q = start_archive(messages.topic_stream(spark, topic_path), out_dir, f"{out_dir}/_checkpoint", available_now=True)
    q.awaitTermination()
    return out_dir


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/_ledger").select("msg_offset", "line", "year", "month", "day", "hour")
