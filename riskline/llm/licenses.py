"""License notices in texts, by ordered signatures.

Every text is reduced to its words.  A signature's pattern runs only where all
words that it needs occur.  Of overlapping finds, one that lies within a find
of the same or a higher precedence is dropped, so "Apache License" does not
count beside the "licensed under the Apache License, Version 2.0" around it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import map_batches
from riskline.llm.license_rules import Signature, signatures
from riskline.llm.plain_words import plain_words

#: Phrases that always count, with their labels.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
Find = tuple[int, int, int, int]  # start, end, precedence, place of the signature in the table


class Scanner:
    """The signature table with its keyword filter."""

    def __init__(self):
        self.signatures = signatures()
        self.keywords = frozenset().union(*[s.needs for s in self.signatures])
        self.open_to = lru_cache(maxsize=10_000)(self._open_to)

    def _open_to(self, found: frozenset[bytes]) -> list[tuple[int, Signature]]:
        return [(i, s) for i, s in enumerate(self.signatures) if s.needs <= found]

    def scan(self, words: list[bytes]) -> list[dict]:
        """The licenses of a text, in order, with word positions."""
        possible = self.open_to(self.keywords.intersection(words))
        if not possible:
            return []
        line = b" " + b" ".join(words) + b" "
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        at = lambda places: np.searchsorted(spaces, places).tolist()
        finds: list[Find] = []
        for i, s in possible:
            spans = [m.span() for m in s.pattern.finditer(line)]
            starts, ends = at([a - 1 for a, _ in spans]), at([b for _, b in spans])
            finds += [(a, b, s.rank, i) for a, b in zip(starts, ends)]
        return [
            {"label": s.label, "form": s.form, "start": a, "end": b, "certainty": s.certainty}
            for a, b, _, i in outermost(finds)
            for s in [self.signatures[i]]
        ]


def outermost(finds: list[Find]) -> list[Find]:
    """Drop every find that lies within another of the same or a higher
    precedence; of two equal ones the signature listed first stays."""
    reach: dict[int, int] = {}  # per precedence, the furthest end so far
    kept = []
    for find in sorted(finds, key=lambda f: (f[0], -f[1], f[2], f[3])):
        _, end, rank, _ = find
        if all(far < end for r, far in reach.items() if r <= rank):
            kept.append(find)
        reach[rank] = max(end, reach.get(rank, 0))
    return kept


def phrase_places(words: list[bytes], phrases: list[tuple[list[bytes], str]]) -> list[dict]:
    """Where the words of a phrase stand consecutively."""
    present = set(words)
    out = []
    for phrase, label in phrases:
        if present.issuperset(phrase):
            at = -1
            for _ in range(words.count(phrase[0])):
                at = words.index(phrase[0], at + 1)
                if words[at : at + len(phrase)] == phrase:
                    out.append({"label": label, "start": at, "end": at + len(phrase)})
    return sorted(out, key=lambda p: p["start"])


@lru_cache(maxsize=1)
def _scanner() -> Scanner:
    return Scanner()


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: tuple[tuple[str, str], ...] = PHRASES
) -> DataFrame:
    """Find license notices in whole texts.

    Returns ``id_col``, ``n_words``, ``phrases`` (every place of the given
    phrases: label, start and end, counted in words) and ``licenses`` (the
    signatures' finds: label, form, start, end and certainty).  A null or
    empty text has no words and empty lists.  Repeated rows are treated one by
    one; other columns do not matter; an empty table gives no rows.
    """
    split = [(p.encode().split(), label) for p, label in phrases]

    def scan(batch: pa.RecordBatch) -> dict:
        words = [plain_words(t) for t in batch["text"].to_pylist()]
        return {
            "id": batch["id"],
            "n_words": [len(w) for w in words],
            "phrases": [phrase_places(w, split) for w in words],
            "licenses": [_scanner().scan(w) for w in words],
        }

    place = "label: string, start: bigint, end: bigint"
    schema = (
        f"id bigint, n_words bigint, phrases array<struct<{place}>>, "
        "licenses array<struct<label: string, form: string, start: bigint, end: bigint, certainty: double>>"
    )
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_batches(rows, schema, scan).withColumnRenamed("id", id_col)
