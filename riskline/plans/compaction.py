"""Compacting the raw archive: few large files per day, and no file twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.session import run_dir, stage, utc
from riskline.sources import archive, tables

DAY = ("year", "month", "day")
#: A line's SHA-256 in four parts.  Their sums, over all lines of a file, tell
#: which lines it holds and how often, whatever their order.
PARTS = tuple(f"part_{i}" for i in range(4))


def line_sums() -> list[F.Column]:
    """Aggregates that agree exactly for equal collections of lines."""
    digest = F.sha2(F.col("line").cast("binary"), 256)
    part = lambda i: F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)")  # 60 bits
    return [F.count("*").alias("lines"), *[F.sum(part(i)).alias(name) for i, name in enumerate(PARTS)]]


def copied_files(lines: DataFrame) -> DataFrame:
    """The files to leave out: they hold the lines of a file with a smaller
    name, and at least one valid line.  Only the lines of files that have an
    equal are parsed."""
    files = stage(lines.groupBy("archive_file").agg(*line_sums()), "archive-files")
    same = files.groupBy("lines", *PARTS).agg(F.min("archive_file").alias("kept"), F.count("*").alias("files")).where("files > 1")
    equal = files.join(same, ["lines", *PARTS]).select("archive_file", "kept")
    # The kept file's lines are those of all its copies.
    sample = lines.join(equal.select(F.col("kept").alias("archive_file")).distinct(), "archive_file", "left_semi")
    valid = archive.valid_lines(archive.checked_lines(sample)).select(F.col("archive_file").alias("kept")).distinct()
    return equal.where("archive_file <> kept").join(valid, "kept", "left_semi").select("archive_file")


def write_compacted(lines: DataFrame, path: str, lines_per_file: int = 5_000_000) -> None:
    """Write lines as gzip text into ``year=/month=/day=`` folders, in the
    order of their files.  Ranges of files go to the writers, so a busy day has
    several files and quiet days share a writer."""
    order = (*DAY, "archive_file", "line_no")
    folders = [F.lpad(F.col(c).cast("string"), 4 if c == "year" else 2, "0").alias(c) for c in DAY]
    placed = lines.repartitionByRange(*order).sortWithinPartitions(*order).select("line", *folders)
    writer = placed.write.mode("overwrite").option("compression", "gzip").option("lineSep", "\n")
    writer.option("maxRecordsPerFile", lines_per_file).partitionBy(*DAY).text(path)


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """The compacted archive as ``line``, ``year``, ``month`` and ``day``."""
    schema = "value string, " + ", ".join(f"{c} int" for c in DAY)
    return spark.read.schema(schema).option("lineSep", "\n").text(path).select(F.col("value").alias("line"), *DAY)


def compact(lines: DataFrame, path: str) -> DataFrame:
    """Write the archive ``lines`` compacted to ``path``, compare what was
    written with what was kept, and return one row per day of source files."""
    spark = lines.sparkSession
    copies = stage(copied_files(lines), "archive-copies")
    kept = lines.join(copies, "archive_file", "left_anti")
    write_compacted(kept, path)

    sums = lambda df: df.groupBy(*DAY).agg(*line_sums())
    written = stage(sums(read_compacted(spark, path)), "archive-written")
    lost = sums(kept).exceptAll(written).unionAll(written.exceptAll(sums(kept)))
    if not lost.isEmpty():
        raise ValueError(f"the compacted archive differs from its source, for instance on {lost.first()}")

    files = lines.groupBy(*DAY, "archive_file").agg(F.count("*").alias("lines")).join(
        copies.withColumn("copied", F.lit(1)), "archive_file", "left"
    )
    days = files.groupBy(*DAY).agg(F.count("*").alias("source_files"), F.count("copied").alias("copied_files"), F.sum("lines").alias("lines_read"))
    return days.join(written.select(*DAY, F.col("lines").alias("lines_written")), [*DAY], "left").select(
        F.make_date(*DAY).alias("ingest_date"), "source_files", "copied_files", "lines_read", F.coalesce("lines_written", F.lit(0)).cast("bigint").alias("lines_written")
    )


def archive_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the raw archive's small files into daily ones without the files
    that were written twice."""
    utc(spark)
    return compact(tables.archive(spark, tables_dir), f"{out_dir or run_dir(spark, 'compaction')}/transactions")
