"""Operators that return their input's rows keep every extra column."""

import pytest
from pyspark.sql import functions as F

from riskline.llm.decontamination import drop_leaks
from riskline.llm.lines import dedup_lines
from riskline.llm.near_duplicates import drop_near_duplicates
from riskline.llm.quality import quality_rules

NAMES = ["_m", "counts", "Counts_", "_runs", "_r", "_key", "_row", "_text", "_w", "_copy", "copy", "row_key", "_leaked", "leaked", "a.b", "k", "line"]


@pytest.mark.parametrize(
    "step",
    [quality_rules, dedup_lines, drop_near_duplicates, lambda d: drop_leaks(d, d.sparkSession.createDataFrame([(1, "no such text in here")], "item_id bigint, text string"))],
    ids=["quality", "lines", "near_duplicates", "leaks"],
)
def test_extra_columns_come_back_unchanged(spark, step):
    texts = ["one line\ntwo\nthree lines", "one line\ntwo\nthree lines\nand one more that is new and long enough to differ", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for name in NAMES:
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    got = step(docs)
    assert got.columns[: len(docs.columns)] == docs.columns
    rows = got.collect()
    assert len(rows) == 3
    for r in rows:
        assert [r[n] for n in NAMES] == [f"{n}{r.doc_id}" for n in NAMES]
