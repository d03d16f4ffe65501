"""Contiguous shards of nearly equal byte size.

Sizes are summed per range partition first.  The running total before each
partition comes from those few sums, so no task and no driver list ever sees
all rows in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.common import stage

ROW_OVERHEAD = 16


def balanced_shards(docs: DataFrame, n_shards: int, order_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign each row to one of ``n_shards`` contiguous shards.

    Rows are ordered by ``order_col`` (nulls first; ties by content, then by
    place in the input).  A row's size is the UTF-8 length of its text plus 16
    bytes.  The row goes to the shard in which the middle of its bytes falls
    when the total is cut at equal targets, so a shard misses its target by
    at most one row.  Returns ``order_col``, ``size``, ``text_crc32``,
    ``shard`` and ``slot``, the row's gapless position in its shard.  A null
    text has size 16; an empty table gives no rows.
    """
    raw = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(order_col).alias("_order"),
        (F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + F.lit(ROW_OVERHEAD)).cast("bigint").alias("size"),
        F.crc32(raw).cast("bigint").alias("text_crc32"),
        F.monotonically_increasing_id().alias("_seen"),
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ("_order", "text_crc32", "_seen")
    # Written once, so that partition numbers cannot change between uses.
    placed = stage(rows.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id()), "shards")

    # One row per partition: the window below sorts that many rows, not the data.
    totals = placed.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(whole).alias("_total"),
    )
    running = Window.partitionBy("_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = placed.select("*", F.sum("size").over(running).alias("_end"), F.count("*").over(running).alias("_n"))
    middle = F.col("_bytes_before") + F.col("_end") - F.col("size") / 2
    ranked = ends.join(F.broadcast(offsets), "_part").select(
        "_order",
        "size",
        "text_crc32",
        F.least(F.floor(middle * n_shards / F.col("_total")), F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.col("_n") - 1).alias("_rank"),
    )
    first = ranked.groupBy("shard").agg(F.min("_rank").alias("_first"))  # at most n_shards rows
    return ranked.join(F.broadcast(first), "shard").select(
        F.col("_order").alias(order_col),
        "size",
        "text_crc32",
        "shard",
        (F.col("_rank") - F.col("_first")).cast("bigint").alias("slot"),
    )
