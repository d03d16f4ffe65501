"""Shared first steps of the jobs that read the transaction topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskline.config import DEFAULT_RULES, RuleConfig
from riskline.operators.dedup import first_delivery
from riskline.operators.features import account_sequence
from riskline.operators.scoring import with_legs, with_rule_score
from riskline.session import stage, utc
from riskline.sources import contract, messages, tables


def checked_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message with its decoded text, fields and violations."""
    utc(spark)
    return contract.check(messages.with_text(tables.spread(tables.topic(spark, tables_dir))))


def valid_topic(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("msg_offset", "broker_ts")) -> DataFrame:
    """The topic's valid messages, repeats included."""
    return contract.valid(checked_topic(spark, tables_dir), keep)


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions, one per id, from the lowest offset."""
    return first_delivery(valid_topic(spark, tables_dir, ("msg_offset",)))


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new run folder under the shared
    checkpoint root and read it back.

    Cuts the lineage where a plan reads its input in two branches, so the
    input (for the topic, the JSON parse and validation) is computed once
    and later reads are columnar and pruned.  A lost executor recomputes
    from the written files, not from the raw messages.
    """
    return stage(df, name)


def sequenced(spark: SparkSession, tables_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Valid transactions with the per-account sequence features."""
    return account_sequence(staged(spark, transactions(spark, tables_dir), "transactions"), cfg)


def scored(spark: SparkSession, tables_dir: str, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Transactions with legs, velocity and the live rule score."""
    return with_rule_score(with_legs(sequenced(spark, tables_dir, cfg)), cfg)
