"""The corpus jobs on stored tables that hold nulls and repeated rows."""

import os

import pytest

from riskline.llm import queries

JOBS = [
    queries.benchmark_leaks, queries.document_token_counts, queries.near_duplicate_documents, queries.page_texts,
    queries.personal_data_digest, queries.piece_encoding, queries.quality_verdicts, queries.repeated_byte_removal,
    queries.repeated_line_removal, queries.training_shards, queries.license_mentions, queries.benchmark_like_documents,
    queries.tokenizer_alignment,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_covers_its_table(spark, data_root, job):
    tables = os.path.join(data_root, "odd")
    rows = job(spark, tables).count()
    if job is queries.benchmark_leaks:
        assert rows > 0
    else:
        table = "pages" if job is queries.page_texts else "documents"
        assert rows == spark.read.parquet(f"{tables}/{table}.parquet").count()
