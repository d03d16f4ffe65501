"""Finding benchmark items inside training documents.

All word pairs of the benchmark act as seeds: a document that holds several of
one item is lined up with it, and a Smith-Waterman alignment of the words
around the seeds scores how much of the item is there, edits included.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import map_batches, unused_name
from riskline.llm.shingles import sequence_hashes, word_hashes

SEED_WORDS = 2
#: Items of this many words keep two seeds at least in any copy that reaches
#: MIN_SCORE by replaced and missing words; shorter ones may keep a single one.
TWO_SEEDS_FROM = 9
#: Least alignment score, as a share of the item's score against itself.
MIN_SCORE = 0.5
#: Least alignment score in matched words; a shorter item must be there whole.
MIN_WORDS = 8
#: Items under this many words, such as "Yes", occur everywhere and identify no copy.
MIN_ITEM_WORDS = 5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Benchmark text that is sent to the workers at once; larger benchmarks go in several passes.
BLOCK_BYTES = 8 << 20

#: Upper case to lower case, punctuation to spaces.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def folded_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words without case and ASCII punctuation."""
    return word_hashes((text or "").encode().translate(FOLD).split())


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the place of its last passage word."""
    row = np.zeros(len(passage) + 1, np.int64)
    ramp = np.arange(len(row)) * -GAP
    best, end = 0, 0
    for word in item:
        step = row.copy()
        step[1:] = np.maximum(row[1:] + GAP, row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        np.maximum(step, 0, out=step)
        # A gap in the item may have any length: carry each score rightwards.
        row = np.maximum.accumulate(step + ramp) - ramp
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


class SeedIndex:
    """Sorted seeds behind a table of their first 20 bits, which spares most
    sequences of a text the binary search."""

    SHIFT = np.uint64(44)

    def __init__(self, seeds: np.ndarray):
        self.seeds, self.first, self.count = np.unique(seeds, return_index=True, return_counts=True)
        self.marked = np.zeros(1 << 20, bool)
        self.marked[seeds >> self.SHIFT] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the sequences that are seeds, each with the place of an
        equal seed; one pair for every equal seed."""
        at = np.flatnonzero(self.marked[grams >> self.SHIFT])
        low = np.minimum(np.searchsorted(self.seeds, grams[at]), len(self.seeds) - 1)
        same = self.seeds[low] == grams[at]
        at, low = at[same], low[same]
        count = self.count[low]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), np.repeat(self.first[low], count) + step


@dataclass
class Items:
    """Benchmark items with their seeds in hash order."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    min_words: int

    @cached_property
    def index(self) -> SeedIndex:
        return SeedIndex(self.seeds)

    @staticmethod
    def build(rows: list[tuple[int, str]], min_words: int = MIN_WORDS) -> Items:
        rows = [r for r in rows if len(folded_words(r[1])) >= MIN_ITEM_WORDS]
        words = [folded_words(text) for _, text in rows]
        seeds = [sequence_hashes(w, min(SEED_WORDS, len(w))) if len(w) else w for w in words]
        owner = np.repeat(np.arange(len(rows)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else owner
        hashes = np.concatenate(seeds) if seeds else np.empty(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        return Items([i for i, _ in rows], words, hashes[order], owner[order], place[order], min_words)

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(w) for w in self.words], np.int64)

    @cached_property
    def plain(self) -> list[list[int]]:
        """The items' words as Python numbers, which suit small sets better."""
        return [w.tolist() for w in self.words]

    def passages(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first word, end word) of the stretches that may hold a copy.

        A copy that scores half has at most as many added words as the item
        has words, so it lies within one item length of where any of its
        seeds would have the item.  Stretches that meet are joined.
        """
        if not len(words) or not len(self.seeds):
            return []
        found = [self.index.find(sequence_hashes(words, k)) for k in {min(SEED_WORDS, n) for n in self.sizes.tolist() if n}]
        at, seed = (np.concatenate(x) for x in zip(*found))
        if not len(at):
            return []
        owner, place = self.owner[seed], self.place[seed]
        begin = at - place
        order = np.lexsort((begin, owner))
        owner, place, begin = owner[order], place[order], begin[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (begin[1:] - begin[:-1] > self.sizes[owner[1:]])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(owner)) - 1
        several = np.minimum.reduceat(place, first) < np.maximum.reduceat(place, first)
        size = self.sizes[owner[first]]
        good = several | (size < TWO_SEEDS_FROM)
        low = np.maximum(begin[first] - size, 0)[good]
        high = (begin[last] + 2 * size)[good]
        return list(zip(owner[first][good].tolist(), low.tolist(), high.tolist()))

    def leaks(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """(item id, score, first word, end word) of the best copy of each item."""
        words = folded_words(text)
        plain = words.tolist()
        best: dict[int, tuple[int, float, int, int]] = {}
        for item, low, high in self.passages(words):
            # Half of the score takes half of the words, in whatever order.
            held = set(plain[low:high])
            if 2 * sum(map(held.__contains__, self.plain[item])) < self.sizes[item]:
                continue
            target = self.words[item]
            score, end = align(target, words[low:high])
            share = score / (MATCH * len(target))
            enough = score >= MATCH * min(self.min_words, len(target))
            if enough and share >= MIN_SCORE and (item not in best or share > best[item][1]):
                best[item] = (self.ids[item], share, max(low, low + end - len(target)), low + end)
        return list(best.values())


def short_items(benchmark: DataFrame) -> DataFrame:
    """The benchmark's items that are too short to identify a copy (under
    ``MIN_ITEM_WORDS`` words) and that :func:`find_leaks` leaves out."""
    folded = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    return benchmark.where(F.size(F.filter(F.split(folded, " "), lambda w: w != "")) < MIN_ITEM_WORDS)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Find copies of benchmark items (``item_id``, ``text``) in documents.

    Words count without case and punctuation.  A passage is reported when its
    alignment reaches half of the item's own score, so copies with replaced,
    added or missing words are found.  It must also be worth ``min_words``
    matched words, or the whole item where that is shorter, so that common
    phrases don't count; :func:`short_items` lists what is not searched for.  Every pair of neighbouring words of an
    item is a seed, and a passage needs two of them (one for items under nine
    words).  Replaced and missing words cannot bring a copy of four words or
    more below that while it scores half; words added after nearly every word can.

    Returns one row per document and item: ``id_col``, ``item_id``, ``score``
    (1 for an exact copy), ``first_word`` and ``end_word``.  Null and empty texts
    and items match nothing.  Repeated rows are reported each.  The benchmark
    is sent to the workers in blocks of bounded size, with one pass over the
    documents for each block.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item"), "text").where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    spark = docs.sparkSession
    schema = "id bigint, item_id bigint, score double, first_word bigint, end_word bigint"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).distinct().collect()
        every = Items.build([(r.item, r.text) for r in rows], min_words)
        if len(every.seeds):
            shared = spark.sparkContext.broadcast(every)
            found = found.union(map_batches(docs, schema, lambda batch, s=shared: _leak_rows(batch, s.value)))
    return found.withColumnRenamed("id", id_col)


def _leak_rows(batch: pa.RecordBatch, items: Items) -> dict:
    rows = [
        (i, *leak)
        for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist())
        for leak in items.leaks(text)
    ]
    names = ("id", "item_id", "score", "first_word", "end_word")
    return {n: [r[k] for r in rows] for k, n in enumerate(names)}


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Leave out the documents that hold a copy of a benchmark item.  Rows
    without an id are judged as one document."""
    mark = unused_name(docs, "leaked")
    leaked = find_leaks(docs, benchmark, id_col, text_col).select(F.col(id_col).alias(mark)).distinct()
    return docs.join(leaked, docs[id_col].eqNullSafe(F.col(mark)), "left_anti")
