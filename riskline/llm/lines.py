"""Removal of repeated passages, found as windows of three lines.

Every window of consecutive lines is hashed; windows that occur more than
once anywhere are found by grouping on the hash, and all occurrences but the
first are cut out.  A shorter text is one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import SPACES, WORD, let

WINDOW = 3


def _line_numbers(lines: Column) -> Column:
    """Places and hashes of the lines that hold a word."""
    marked = F.transform(lines, lambda x, i: F.struct(i.alias("i"), x.alias("line")))
    worded = F.filter(marked, lambda x: x["line"].rlike(WORD))
    return F.transform(
        worded, lambda x: F.struct(x["i"].alias("i"), F.xxhash64(F.btrim(x["line"], F.lit(SPACES))).alias("h"))
    )


def _windows(lines: Column, size: int) -> Column:
    """Place, last line and hashes of every window; a text with fewer worded
    lines than ``size`` is one window, a text without any has none."""

    def at(s: Column) -> Column:
        last = F.greatest(F.size(s) - size, F.lit(0))

        def one(k: Column) -> Column:
            hashes = [F.get(s, k + j)["h"] for j in range(size)]
            return F.struct(
                k.alias("k"),
                (F.least(k + size, F.size(s)) - 1).alias("end"),
                F.xxhash64(F.lit(1), *hashes).alias("w1"),
                F.xxhash64(F.lit(2), *hashes).alias("w2"),
            )

        return F.when(F.size(s) > 0, F.transform(F.sequence(F.lit(0), last), one))

    return let(_line_numbers(lines), at)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Remove every later occurrence of a run of ``window`` lines.

    Lines are compared without surrounding white space, and lines without a
    word are skipped (and kept).  The first occurrence, by id and then by
    place in the text, stays; each later one loses the lines it covers, where
    overlapping occurrences merge.  An occurrence that overlaps the first one
    loses only the lines beyond it.  So each removed line has an equal line
    that stays.

    Returns all columns of ``docs`` with the shortened text, plus
    ``n_lines_removed`` (a column of that name is replaced).  A text with fewer
    worded lines than the window goes as a whole if an earlier text has just
    the same lines.  Null texts and texts without words stay as they are.  Rows
    equal in id and text count as one row and get the same result; rows
    without an id come first.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    found = (
        docs.select(F.col(id_col).alias("_id"), key.alias("_key"), F.explode(_windows(lines, window)).alias("_w"))
        .select("_id", "_key", "_w.*")
    )
    place = F.struct("_id", "_key", "k")
    first = (
        found.groupBy("w1", "w2").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
        .where(F.col("_first") != F.col("_last")).drop("_last")
    )
    same_row = F.col("_id").eqNullSafe(F.col("_first._id")) & (F.col("_key") == F.col("_first._key"))
    start = F.when(same_row, F.greatest(F.col("k"), F.col("_first.k") + window)).otherwise(F.col("k"))
    later = (
        found.join(first, ["w1", "w2"])
        .where(~(same_row & (F.col("k") == F.col("_first.k"))))
        .select("_id", "_key", start.alias("_from"), F.col("end").alias("_to"))
        .where("_from <= _to")
    )
    covered = later.groupBy("_key").agg(F.collect_set(F.struct("_from", "_to")).alias("_runs"))

    def cut(s: Column) -> Column:
        """The text without the covered lines; work grows with the lines, not
        with lines times runs."""
        numbers = F.array_distinct(F.flatten(F.transform(F.col("_runs"), lambda r: F.sequence(r["_from"], r["_to"]))))
        gone = F.sort_array(
            F.transform(let(_line_numbers(s), lambda n: F.transform(numbers, lambda j: F.get(n, j)["i"])), lambda x: x)
        )
        edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(s)))

        def gaps(e: Column) -> Column:
            kept = F.transform(
                F.sequence(F.lit(0), F.size(e) - 2),
                lambda k: F.slice(s, F.get(e, k) + 2, F.get(e, k + 1) - F.get(e, k) - 1),
            )
            return F.struct(F.array_join(F.flatten(kept), "\n").alias("text"), (F.size(e) - 2).cast("bigint").alias("n"))

        return let(edges, gaps)

    source = docs.drop("n_lines_removed")
    # The rows travel as one column, so that their names meet no others.
    joined = source.select(key.alias("_key"), F.col(text_col).alias("_text"), F.struct("*").alias("_row")).join(covered, "_key", "left")
    result = F.when(F.col("_runs").isNotNull(), let(F.split(F.coalesce("_text", F.lit("")), "\n"), cut))
    fixed = joined.select("_text", "_row", F.explode(F.array(result)).alias("_r"))
    columns = [
        F.coalesce(F.col("_r.text"), F.col("_text")).alias(c) if c == text_col else F.col("_row")[c].alias(c)
        for c in source.columns
    ]
    return fixed.select(*columns, F.coalesce(F.col("_r.n"), F.lit(0).cast("bigint")).alias("n_lines_removed"))
