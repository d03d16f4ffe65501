"""Arrival-minute micro-batches, evaluated over a stored topic.

A live query with a one-minute trigger sees each arrival minute as one
micro-batch, and its event-time watermark for a batch is the latest event
time of all earlier batches minus the allowed delay.  These helpers compute
that watermark for every message of a stored topic, so lateness can be
audited, and streaming results reproduced, over any span of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_minute_watermark(valid: DataFrame, delay_s: int = 300) -> DataFrame:
    """Add ``batch_minute`` (UTC minute of ``broker_ts``) and ``watermark``
    (null for the first batch): the latest event time of all earlier arrival
    minutes, minus ``delay_s``.

    The running maximum runs over one row per arrival minute, a table whose
    size is set by the time span, not by the number of messages.
    """
    v = valid.withColumn("batch_minute", F.date_trunc("minute", "broker_ts"))
    per = v.groupBy("batch_minute").agg(F.max("event_time").alias("_max_event"))
    earlier = Window.orderBy("batch_minute").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select(
        "batch_minute",
        (F.max("_max_event").over(earlier) - F.make_interval(secs=F.lit(delay_s))).alias("watermark"),
    )
    return v.join(per, "batch_minute")
