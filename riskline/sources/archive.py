"""The raw archive: JSON-lines files in hourly folders of ingest time.

Archive lines carry ``archive_file``, ``line_no``, ``line`` and the folder's
``year``, ``month``, ``day`` and ``hour``.  :func:`read_folders` reads an
archive written by :mod:`riskline.streaming.archive` into the same shape.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.session import stage
from riskline.sources import contract, tables


def folder_time() -> Column:
    """The folder's year, month, day and hour as a UTC timestamp."""
    return F.make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0))


def read_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read archive text files (gzip or plain) into archive lines.

    ``line_no`` is the line's position within its file."""
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        "year",
        "month",
        "day",
        "hour",
    )
    w = Window.partitionBy("_path").orderBy(F.monotonically_increasing_id())
    return raw.select(
        F.regexp_extract("_path", r"(transactions/.*)$", 1).alias("archive_file"),
        (F.row_number().over(w) - 1).cast("int").alias("line_no"),
        "line",
        *[F.col(c).cast("int") for c in ("year", "month", "day", "hour")],
    )


def _from(time: datetime, newest: bool = False) -> Column:
    """Folders from the hour of ``time`` on, or up to it with ``newest``, as a
    test of the plain folder columns that the scan can use to skip data."""
    bound = F.lit(True)
    for name in ("hour", "day", "month", "year"):
        column, value = F.col(name), getattr(time, name)
        bound = (column < value if newest else column > value) | ((column == value) & bound)
    return bound


def folders_in_range(lines: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep the folders whose hour lies in [start, end).  Year, month, day and
    hour are bounded at the scan as well, so other folders are skipped."""
    out = lines
    if start is not None:
        out = out.where(_from(datetime.fromisoformat(start)) & (folder_time() >= F.lit(start).cast("timestamp")))
    if end is not None:
        out = out.where(_from(datetime.fromisoformat(end), newest=True) & (folder_time() < F.lit(end).cast("timestamp")))
    return out


def checked_lines(lines: DataFrame) -> DataFrame:
    """Archive lines with the contract's fields and violations."""
    text = tables.spread(lines).withColumn("raw_text", F.col("line")).withColumn("utf8_ok", F.lit(True))
    return contract.check(text)


def valid_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("violations") == 0)


def split_lines(checked: DataFrame, path: str) -> DataFrame:
    """Write checked lines once, under ``outcome=valid`` or
    ``outcome=quarantine``, and return the valid ones from the written table,
    with ``folder_time``.  Only quarantined lines keep their text."""
    ok = F.size("violations") == 0
    out = checked.select(
        "archive_file",
        "line_no",
        folder_time().alias("folder_time"),
        F.when(~ok, F.col("line")).alias("line"),
        *contract.VALID_COLUMNS,
        "violations",
        F.when(ok, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return checked.sparkSession.read.schema(out.schema).parquet(path).where(F.col("outcome") == "valid")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines that :func:`split_lines` wrote, with their file,
    line number, text and violations."""
    lines = spark.read.parquet(path).where(F.col("outcome") == "quarantine")
    return lines.select("archive_file", "line_no", "line", "violations")


def replay(valid: DataFrame) -> DataFrame:
    """One row per transaction of the valid lines, which carry ``folder_time``:
    from the line with the earliest folder time, then smallest file, then line
    number.  ``copies`` counts its valid lines."""
    payload = ("account_id", "event_time", "amount", "currency", "category", "latitude", "longitude", "city", "country", "device_id", "archive_file")
    agg = valid.groupBy("transaction_id").agg(
        F.min_by(F.struct(*payload), F.struct("folder_time", "archive_file", "line_no")).alias("_f"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )
    return agg.select("transaction_id", *[F.col("_f")[c].alias(c) for c in payload], "copies")


def replay_transactions(checked: DataFrame) -> DataFrame:
    """Like :func:`replay`, with every contract column, ready for scoring."""
    v = valid_lines(checked).withColumn("folder_time", folder_time())
    payload = [c for c in contract.VALID_COLUMNS if c != "transaction_id"]
    agg = v.groupBy("transaction_id").agg(
        F.min_by(F.struct(*payload), F.struct("folder_time", "archive_file", "line_no")).alias("_f")
    )
    return agg.select("transaction_id", *[F.col("_f")[c].alias(c) for c in payload])


def file_audit(checked: DataFrame) -> DataFrame:
    """Per file: lines, folder time, a duplicate file, bad lines and the
    largest folder-minus-event lag in hours.

    Two files hold the same multiset of lines when their line count, total
    length and two independent sums of 64-bit line hashes agree; files are
    compared through that fingerprint, never pairwise.  The table of one row
    per file is written once, because it is read three times."""
    lag_h = (F.unix_micros(folder_time()) - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    ok = F.size("violations") == 0
    per = checked.groupBy("archive_file").agg(
        F.first(folder_time()).alias("folder_time"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(~ok).cast("bigint").alias("bad_lines"),
        F.max(F.when(ok, lag_h)).alias("max_event_lag_h"),
        F.sum(F.xxhash64("line").cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash("line").cast("decimal(38,0)")).alias("_h2"),
        F.sum(F.length("line")).alias("_len"),
    )
    per = stage(per, "archive_files")
    sig = ["lines", "_h1", "_h2", "_len"]
    firsts = per.groupBy(*sig).agg(F.min("archive_file").alias("_m1"), F.count(F.lit(1)).alias("_k"))
    seconds = per.join(firsts, sig).where(F.col("archive_file") != F.col("_m1")).groupBy(*sig).agg(
        F.min("archive_file").alias("_m2")
    )
    out = per.join(firsts, sig).join(seconds, sig, "left")
    dup = F.when(F.col("_k") < 2, F.lit(None).cast("string")).when(F.col("archive_file") == F.col("_m1"), F.col("_m2")).otherwise(
        F.col("_m1")
    )
    return out.select("archive_file", "folder_time", "lines", dup.alias("duplicate_of"), "bad_lines", "max_event_lag_h")
