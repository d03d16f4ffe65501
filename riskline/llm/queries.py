"""Corpus jobs over a tables folder.

Each function takes ``(spark, tables_dir)``, applies one operator with its
production settings to a whole table and returns the full result.  Tokenizer
files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import (
    alignment,
    byte_repeats,
    decontamination,
    html_text,
    importance,
    licenses,
    lines,
    near_duplicates,
    personal_data,
    pieces,
    quality,
    shards,
    token_counts,
)
from riskline.sources.tables import read_table

N_SHARDS = 40
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def piece_model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def personal_data_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data per document, with counts and a digest of the
    e-mail, IP, card and phone spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the
    quality rules keep it."""
    judged = quality.quality_rules(read_table(spark, tables_dir, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
    return judged.select("doc_id", *[F.col(f"quality.{n}").alias(n) for n in names])


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the three-line passages that an earlier one holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.dedup_lines(docs).select("doc_id", "n_lines_removed", "text")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_pieces(read_table(spark, tables_dir, "documents"), piece_model_file())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), piece_model_file())


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of nearly equal bytes."""
    placed = shards.balanced_shards(read_table(spark, tables_dir, "documents"), N_SHARDS)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document of its near-duplicate group."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, exact or edited."""
    return decontamination.find_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its repeated 200-byte strings."""
    cut = byte_repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names, with the places of the plain phrases
    and the certainty of its surest find (0 without any)."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    starts = F.col("phrases.start")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(F.col("phrases.label")).alias("base_labels"),
        listed(F.concat("phrases.label", "licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.certainty"), F.lit(0.0)).alias("score"),
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by their likeness to the benchmark."""
    return importance.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokenizer cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokenizers(
        read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), piece_model_file(), groups_as_digest=True
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")
