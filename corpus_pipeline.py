"""The corpus pipeline: raw documents to token ids.

Each stage reads the table that the previous one wrote, so a failure repeats
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import decontamination, lines, near_duplicates, pieces, quality
from riskline.llm.common import stage
from riskline.llm.queries import piece_model_file
from riskline.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.quality_rules(docs).where(F.col("quality.kept")).drop("quality")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds and set ``n_chars`` anew;
    documents of which nothing is left go."""
    cut = lines.dedup_lines(docs).drop("n_lines_removed")
    if "n_chars" in cut.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", n_chars)
    return cut.where(F.btrim("text") != "")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of the remaining documents."""
    return pieces.encode_pieces(docs, piece_model_file())


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), f"corpus-{name}")
    return docs
