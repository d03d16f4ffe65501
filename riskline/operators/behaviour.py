"""What was known of an account when it sent a transaction.

Trailing sums over a day or a month reach too far for copied edges, and an
account's whole history may be too long for one task.  They are therefore
differences of two running totals: what the account had sent before the
transaction, less what it had sent before the window began.  Each total is the
sum of all earlier time slices, one row per account and slice, and of the rows
before that moment within its own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.config import DEFAULT_RULES, RuleConfig
from riskline.operators.features import US, account_sequence
from riskline.operators.scoring import with_legs

DAY_S = 24 * 3600
MONTH_S = 30 * DAY_S
EXACT = "decimal(20,8)"
#: What :func:`behaviour_features` reads of a transaction.
BEHAVIOUR_COLUMNS = (
    "transaction_id",
    "account_id",
    "event_time",
    "amount",
    "merchant_id",
    "latitude",
    "longitude",
    "city",
    "country",
    "device_id",
    "is_simulated_fraud",
)


def running_totals(tx: DataFrame, back_s: tuple[int, ...], slice_s: int) -> DataFrame:
    """Per transaction the account's rows and amount before it (``n_0``,
    ``sum_0``) and before each moment ``back_s`` earlier (``n_1``, ...)."""
    at = F.unix_micros("event_time")
    moment = lambda i, us, is_row: F.struct(
        F.lit(i).alias("i"), us.alias("us"), F.lit(is_row).alias("is_row"),
        (F.col("amount").cast(EXACT) if is_row else F.lit(0).cast(EXACT)).alias("amount"),
    )
    # A window's first moment counts what lies before it, so it sorts ahead of
    # the transactions of the same microsecond.
    moments = F.array(moment(0, at, 1), *[moment(i, at - s * US, 0) for i, s in enumerate(back_s, 1)])
    rows = tx.select("transaction_id", "account_id", F.inline(moments))
    rows = rows.withColumn("slice", F.floor(F.col("us") / F.lit(slice_s * US)))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    within = earlier(Window.partitionBy("account_id", "slice").orderBy("us", "is_row", "transaction_id"))
    rows = rows.withColumn("n", F.sum("is_row").over(within)).withColumn("sum", F.sum("amount").over(within))

    slices = rows.groupBy("account_id", "slice").agg(F.sum("is_row").alias("n"), F.sum("amount").alias("sum"))
    before = earlier(Window.partitionBy("account_id").orderBy("slice"))
    carried = slices.select(
        "account_id", "slice", F.sum("n").over(before).alias("carried_n"), F.sum("sum").over(before).alias("carried_sum")
    )
    both = lambda c: F.coalesce(c, F.lit(0)) + F.coalesce(f"carried_{c}", F.lit(0))
    rows = rows.join(carried, ["account_id", "slice"]).select("transaction_id", "i", both("n").alias("n"), both("sum").alias("sum"))
    pick = lambda c, i: F.max(F.when(F.col("i") == i, F.col(c))).alias(f"{c}_{i}")
    return rows.groupBy("transaction_id").agg(*[pick(c, i) for i in range(len(back_s) + 1) for c in ("n", "sum")])


def first_uses(tx: DataFrame, values: dict[str, Column]) -> DataFrame:
    """The transactions with which an account first used a value, with one
    true column per name of ``values``.  Grouped per account and value, merged
    map-side, and keyed by the one transaction found."""
    named = F.array(*[F.struct(F.lit(name).alias("name"), F.to_json(F.struct(v.alias("v"))).alias("value")) for name, v in values.items()])
    used = tx.select("account_id", F.struct("event_time", "transaction_id").alias("at"), F.inline(named))
    first = used.groupBy("account_id", "name", "value").agg(F.min("at").alias("at"))
    return first.groupBy("at.transaction_id").agg(*[F.max(F.col("name") == name).alias(name) for name in values])


def behaviour_features(tx: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Features of each transaction from the account's earlier ones only.

    Needs ``BEHAVIOUR_COLUMNS`` with unique ``transaction_id``; a later
    transaction changes no row.  Reads ``tx`` several times, so stage it first.
    """
    totals = running_totals(tx, (DAY_S, MONTH_S), cfg.slice_s)
    places = {"new_device": F.col("device_id"), "new_place": F.struct("country", "city"), "new_merchant": F.col("merchant_id")}
    narrow = ("transaction_id", "account_id", "event_time", "amount", "latitude", "longitude", "city", "country", "is_simulated_fraud")
    rows = with_legs(account_sequence(tx.select(*narrow), cfg))
    rows = rows.join(totals, "transaction_id").join(first_uses(tx, places), "transaction_id", "left")
    n_month = F.col("n_0") - F.col("n_2")
    mean = (F.col("sum_0") - F.col("sum_2")).cast("double") / F.nullif(n_month, F.lit(0))
    return rows.select(
        "transaction_id",
        "account_id",
        "event_time",
        "amount",
        F.col("n_0").cast("bigint").alias("prior_transactions"),
        (F.col("n_0") - F.col("n_1")).cast("bigint").alias("count_24h"),
        (F.col("sum_0") - F.col("sum_1")).cast("double").alias("amount_24h"),
        (F.col("amount") / mean).alias("amount_ratio_30d"),
        "distance_km",
        "speed_kmh",
        *[(F.coalesce(name, F.lit(False)) & (F.col("n_0") > 0)).alias(name) for name in places],
        F.col("is_simulated_fraud").alias("label"),
    )
