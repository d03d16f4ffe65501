"""Removing redelivered copies of transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(valid: DataFrame, key: str = "transaction_id", order: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """One row per ``key``: the copy that sorts first by ``order``, plus
    ``copies``, the number of rows sharing the key.

    A single grouped aggregation with map-side combining, so repeated keys
    are merged before the shuffle.
    """
    payload = [c for c in valid.columns if c != key]
    first = F.min_by(F.struct(*payload), F.struct(*order))
    agg = valid.groupBy(key).agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    return agg.select(key, *[F.col("_first")[c].alias(c) for c in payload], "copies")
