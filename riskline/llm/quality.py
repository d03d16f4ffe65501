"""Rule-based quality filter compiled into one Spark projection.

Each row of a threshold table names a ratio and the range it must lie in.
``quality_rules`` computes all ratios of a text once, as built-in column
expressions, and lists the rules that the text breaks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import WORD, let, unused_name, words

SYMBOLS = "#*$%&|<>"

#: Function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for as was with be on not he by are this at from or an but "
    "der die das und ist in zu den von mit sich nicht ein eine auf für im dem des "
    "le la les de des et un une est que qui dans en du pour pas sur au "
    "el los las y del se por con una su para es lo como al no"
).split()

#: name, ratio, lowest and highest value allowed (None: no bound).
RULES = (
    ("word_length", "mean_word_chars", 2.0, 12.0),
    ("symbols", "symbols_per_word", None, 0.1),
    ("stop_words", "stop_word_share", 0.05, None),
    ("repeated_lines", "dup_line_share", None, 0.5),
    ("shouting", "exclamations_per_word", None, 0.5),
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words lying in a ``window``-word run that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        starts = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            return F.sort_array(
                F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
            )

        def union(p: Column) -> Column:
            steps = F.transform(p, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(p, k + 1) - x, F.lit(window))))
            return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

        return let(let(starts, repeats), union)

    def windows(hashed: Column) -> Column:
        last = F.size(hashed) - window
        runs = F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(window)])
        )
        return F.when(last >= 0, runs)

    def count(runs: Column) -> Column:
        # Most texts repeat nothing; only the others pay for the sort.
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(F.lit(0).cast("bigint"))

    return F.coalesce(let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), count), F.lit(0).cast("bigint"))


def text_measures(text: Column, stop_words=STOP_WORDS) -> Column:
    """All counts that the rules use, as one struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    cuts = lambda pattern: (F.size(F.split(text, pattern)) - 1).cast("bigint")
    stop_set = list(dict.fromkeys(stop_words))

    def counts(tokens: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
        bare = F.split(F.lower(text), "[ \t\n\\x0B\f\r.,;:!?]+")
        return F.struct(
            F.size(tokens).cast("bigint").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
            cuts(f"[{SYMBOLS}]").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
            repeated_words(tokens).alias("n_repeat_words"),
            F.size(F.filter(bare, lambda w: w.isin(stop_set))).cast("bigint").alias("n_stop_words"),
            cuts("!").alias("n_exclamations"),
        )

    return let(words(text), counts)


def quality_rules(docs: DataFrame, rules=RULES, text_col: str = "text", stop_words=STOP_WORDS) -> DataFrame:
    """Judge every text by the threshold table.

    Adds one struct column ``quality`` with the counts, ``base_failed`` (fewer
    than 20 words, or over 30 % of the words inside repeated 8-word runs),
    ``broken`` (names of the broken rules) and ``kept``.  All columns of
    ``docs`` stay, except one already called ``quality``.  A null or empty
    text has no words and is rejected; equal rows get equal verdicts.
    """
    source = docs.drop("quality")
    counts = unused_name(source, "counts")
    m = F.col(counts)
    n = F.greatest(m["n_words"], F.lit(1))
    ratios = {
        "mean_word_chars": m["word_chars"] / n,
        "symbols_per_word": m["n_symbols"] / n,
        "stop_word_share": m["n_stop_words"] / n,
        "dup_line_share": (m["lines"]["n"] - m["lines"]["distinct"]) / F.greatest(m["lines"]["n"], F.lit(1)),
        "exclamations_per_word": m["n_exclamations"] / n,
    }

    def broken(name: str, ratio: str, low: float | None, high: float | None) -> Column:
        tests = [ratios[ratio] < low] if low is not None else []
        tests += [ratios[ratio] > high] if high is not None else []
        return F.when(reduce(or_, tests), F.lit(name))

    base_failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    found = F.array_compact(F.array(*[broken(*r) for r in rules]))
    quality = F.struct(
        m["n_words"].alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        (m["lines"]["n"] - m["lines"]["distinct"]).cast("bigint").alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        found.alias("broken"),
        (~base_failed & (F.size(found) == 0)).alias("kept"),
    )
    # A generator keeps the optimizer from computing the counts once per use.
    measured = source.select("*", F.explode(F.array(text_measures(F.col(text_col), stop_words))).alias(counts))
    return measured.select(*[F.col(f"`{c}`") for c in source.columns], quality.alias("quality"))
