"""The dashboard's tables: a star schema over stored history, and a cube that
answers every combination of its filters."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.functions.measures import fraud
from riskline.functions.text import families
from riskline.plans.insights import history_calendar
from riskline.session import run_dir, stage, utc
from riskline.sources import tables
from riskline.sources.store import with_month

#: What each filter of the dashboard sets.
FILTERS = {"month": ("month",), "place": ("country", "city"), "category": ("merchant_category",)}
CUBE_KEYS = ("month", "country", "city", "merchant_category", "rule_family")
MONEY = "decimal(38,2)"


def rule_families() -> Column:
    """The distinct rule families among a row's reasons."""
    return F.array_compact(F.array_distinct(families(F.col("reasons"))))


def with_every_filter(df: DataFrame) -> DataFrame:
    """Repeat each row for every way to set month, place and category.  A
    filter that is off is null; ``set`` tells it from a null value."""
    ways = []
    for on in product((True, False), repeat=len(FILTERS)):
        kept = {c for use, columns in zip(on, FILTERS.values()) if use for c in columns}
        values = [(F.col(c) if c in kept else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in CUBE_KEYS[:4]]
        ways.append(F.struct(F.lit("".join(str(int(use)) for use in on)).alias("set"), *values))
    return df.select(*[c for c in df.columns if c not in CUBE_KEYS[:4]], F.inline(F.array(*ways)))


def filter_cube(h: DataFrame, a: DataFrame) -> DataFrame:
    """The dashboard's figures for every combination of its four filters.

    History is first reduced to one row per month, place, category and rule
    family; accounts and alerts, which do not add up over those, to their
    distinct members.  Only the reduced rows are repeated per combination.
    """
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    # A row counts once with the rule filter off (null) and once per family.
    family = F.explode(F.concat(F.array(F.lit(None).cast("string")), rule_families())).alias("rule_family")
    rows = h.select(month, "country", "city", "merchant_category", family, "transaction_id", "account_id", "amount", "is_fraud")

    exposed = F.when(fraud(), F.col("amount"))
    sums = rows.groupBy(*CUBE_KEYS).agg(
        F.count("*").alias("transactions"), F.count_if(fraud()).alias("fraud_count"),
        F.sum("amount").cast(MONEY).alias("total_amount"), F.sum(exposed).cast(MONEY).alias("exposure"),
    )
    accounts = with_every_filter(rows.where(fraud()).select(*CUBE_KEYS, "account_id").distinct()).distinct()
    per_id = a.groupBy("transaction_id").agg(F.count("*").alias("alerts"))
    alerted = rows.select(*CUBE_KEYS, "transaction_id").join(per_id, "transaction_id").distinct()
    alerts = with_every_filter(alerted).distinct()

    parts = (
        with_every_filter(sums),
        accounts.drop("account_id").withColumn("compromised_accounts", F.lit(1)),
        alerts.drop("transaction_id"),
    )
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part, allowMissingColumns=True)
    total = lambda c, t: F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c)
    types = {"transactions": "bigint", "fraud_count": "bigint", "total_amount": "double", "exposure": "double", "compromised_accounts": "bigint", "alerts": "bigint"}
    return merged.groupBy("set", *CUBE_KEYS).agg(*[total(c, t) for c, t in types.items()]).drop("set")


def dashboard_filter_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, fraud, exposure, accounts and alerts for every setting of
    the month, city, category and rule filters."""
    utc(spark)
    return filter_cube(tables.history(spark, tables_dir), tables.alerts(spark, tables_dir))


#: Dimension tables with their key and the history columns that they hold.
DIMENSIONS = {
    "account": ("account_key", ("account_id",)),
    "merchant": ("merchant_key", ("merchant_id", "merchant_category")),
    "place": ("place_key", ("country", "city")),
    "device": ("device_key", ("device_id",)),
    "rule": ("rule_key", ("rule_family",)),
}


def _keyed(values: DataFrame, key: str, path: str) -> DataFrame:
    """Write one row per distinct value with a key.  Keys are unique because
    each task numbers its own range; they are fixed once written."""
    values.distinct().select(F.monotonically_increasing_id().alias(key), "*").write.mode("overwrite").parquet(path)
    return values.sparkSession.read.parquet(path)


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> Column:
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(right[c])
    return condition


def write_star_schema(h: DataFrame, out: str) -> None:
    """Write the calendar, account, merchant, place, device and rule
    dimensions, the fact table (one row per history row, by month) and the
    bridge from facts to rules under ``out``.  A null counts as a value."""
    rows = stage(h.withColumn("fact_key", F.monotonically_increasing_id()), "star-facts")
    history_calendar(h).write.mode("overwrite").parquet(f"{out}/calendar")
    used = rows.select("fact_key", F.explode(rule_families()).alias("rule_family"))
    facts = rows.withColumn("date", F.to_date("timestamp")).drop("reasons", "processed_at")
    for name, (key, columns) in DIMENSIONS.items():
        if name == "rule":
            rules = _keyed(used.select("rule_family"), key, f"{out}/rule")
            used.join(rules, "rule_family").select("fact_key", key).write.mode("overwrite").parquet(f"{out}/fact_rule")
        else:
            dimension = _keyed(rows.select(*columns), key, f"{out}/{name}")
            facts = facts.join(dimension, _same(facts, dimension, columns)).drop(*[facts[c] for c in columns], *[dimension[c] for c in columns])
    with_month(facts).write.mode("overwrite").partitionBy("yyyymm").parquet(f"{out}/fact")


def missing_keys(spark: SparkSession, out: str) -> dict[str, int]:
    """How many rows of the fact and bridge tables point to no dimension row,
    per key."""
    fact, bridge = spark.read.parquet(f"{out}/fact"), spark.read.parquet(f"{out}/fact_rule")
    links = {"date": (fact, "calendar"), "fact_key": (bridge, "fact")}
    links |= {key: (bridge if name == "rule" else fact, name) for name, (key, _) in DIMENSIONS.items()}
    return {
        key: rows.select(key).join(spark.read.parquet(f"{out}/{name}").select(key), key, "left_anti").count()
        for key, (rows, name) in links.items()
    }


def star_facts(spark: SparkSession, out: str) -> DataFrame:
    """The fact rows with their values looked up through the keys."""
    rows = spark.read.parquet(f"{out}/fact")
    for name, (key, _) in DIMENSIONS.items():
        if name != "rule":
            rows = rows.join(spark.read.parquet(f"{out}/{name}"), key)
    rules = spark.read.parquet(f"{out}/fact_rule").join(spark.read.parquet(f"{out}/rule"), "rule_key")
    linked = rules.groupBy("fact_key").agg(F.array_sort(F.collect_set("rule_family")).alias("rule_families"))
    none = F.array().cast("array<string>")
    return rows.join(linked, "fact_key", "left").withColumn("rule_families", F.coalesce("rule_families", none))


def star_schema_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the star schema, check that all keys exist and return the facts
    with their dimension values."""
    utc(spark)
    out = out_dir or run_dir(spark, "star")
    write_star_schema(tables.history(spark, tables_dir), out)
    missing = {key: n for key, n in missing_keys(spark, out).items() if n}
    if missing:
        raise ValueError(f"keys without a dimension row: {missing}")
    return star_facts(spark, out).select(
        "transaction_id", "timestamp", "date", "account_id", "merchant_id", "merchant_category", "country", "city", "device_id",
        "rule_families", "amount", "currency", "latitude", "longitude", "risk_score", "is_fraud",
        "account_key", "merchant_key", "place_key", "device_key",
    )
