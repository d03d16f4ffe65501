"""Exact percentiles by rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.session import stage


def exact_percentiles(
    df: DataFrame, group: str, value: str, wanted: dict[str, float], partitions: int | None = None
) -> DataFrame:
    """Per ``group``, the smallest ``value`` whose cumulative share of the
    group's rows reaches each wanted fraction (nearest rank, ``ceil(p·n)``).
    Nulls sort last and count towards ``n``, so a rank that lands on them
    gives null.

    No group is ranked inside one task.  Rows are first merged map-side into
    one count per (group, value).  Those counts are range-partitioned on
    (group, value), so a busy group spreads over many partitions.  Each
    partition keeps a running count per group, and a table of one row per
    (partition, group) gives every slice the count of the slices before it.
    That table has at most partitions + groups rows.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(parts, F.col(group).asc_nulls_last(), F.col(value).asc_nulls_last())
    # Written once: both uses below need the same partition numbers.
    ranged = stage(ranged.withColumn("_p", F.spark_partition_id()), "percentiles")
    running = (
        Window.partitionBy("_p", group)
        .orderBy(F.col(value).asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumn("_cum", F.sum("_c").over(running))
    slices = local.groupBy("_p", group).agg(F.max("_cum").alias("_pc"))
    earlier = Window.partitionBy(group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("_p").alias("_op"),
        F.col(group).alias("_og"),
        F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(group)).alias("_n"),
    )
    joined = local.join(offsets, (F.col("_p") == F.col("_op")) & F.col(group).eqNullSafe(F.col("_og")))
    cum = F.col("_cum") + F.col("_off")
    picks = []
    for name, p in wanted.items():
        rank = F.ceil(F.lit(p).cast("decimal(10,6)") * F.col("_n").cast("decimal(20,0)"))
        picks.append(F.min(F.when(cum >= rank, F.col(value))).alias(name))
    return joined.groupBy(group).agg(*picks)
