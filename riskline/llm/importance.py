"""Importance resampling: draw the documents that look most like a target.

Every feature (a word, or a run of words) falls into one of a fixed number of
hash buckets.  A bucket's gain says how much more often the target texts use
it than the documents do; a document's weight is the sum of its gains.  Random
noise that depends only on the document's id turns the weights into a draw
without replacement: the best scores win.

The winners are found by quickselect over the whole cluster.  Each pass draws
a few random pivot keys, counts exactly how many rows lie below, on and
between them, and goes on with the one range that holds the last winner.  Only
the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.common import map_batches, split_batch, stage
from riskline.llm.plain_words import plain_words

N_BUCKETS = 10_000
PERCENT = 10
MIN_FEATURES = 20
SEED = 2024
PIVOTS = 15


class Buckets(dict):
    """Hash buckets of features, remembered up to a fixed number of features."""

    max_features = 500_000

    def __init__(self, n_buckets: int):
        self.n_buckets = n_buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= self.max_features:
            self.clear()
        value = self[feature] = zlib.crc32(feature) % self.n_buckets
        return value

    def of(self, text: bytes | None, max_words: int) -> np.ndarray:
        """The bucket of every run of 1 to ``max_words`` words of a text."""
        found = features = plain_words(text)
        for n in range(2, max_words + 1):
            features = features + [b" ".join(found[i : i + n]) for i in range(len(found) - n + 1)]
        return np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def bucket_counts(texts: DataFrame, text_col: str, n_buckets: int, max_words: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets, total = Buckets(n_buckets), np.zeros(n_buckets, np.int64)
        for batch in batches:
            for part in split_batch(batch):
                for text in part["text"].to_pylist():
                    total += np.bincount(buckets.of(text, max_words), minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    found = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket int, n bigint")
    summed = found.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()  # at most n_buckets rows
    counts = np.zeros(n_buckets, np.int64)
    counts[summed["bucket"]] = summed["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed target and source shares,
    rounded down."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    ratio = lambda s, t: ((t + 1) * (all_source + n)) / ((s + 1) * (all_target + n))
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Thousandths of a Gumbel variable that depends on seed and id only."""
    name = "" if doc_id is None else doc_id
    h = int(sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def scored_documents(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, max_words: int, seed: int) -> DataFrame:
    """``id``, ``n_features``, ``weight`` and ``score`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def score(batch: pa.RecordBatch) -> dict:
        table = shared.value
        buckets = [_buckets(len(table)).of(t, max_words) for t in batch["text"].to_pylist()]
        weights = [int(table[b].sum()) for b in buckets]
        return {
            "id": batch["id"],
            "n_features": [len(b) for b in buckets],
            "weight": weights,
            "score": [w + noise(seed, i) for w, i in zip(weights, batch["id"].to_pylist())],
        }

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return map_batches(rows, "id bigint, n_features bigint, weight bigint, score bigint", score)


_WORKER_BUCKETS: dict[int, Buckets] = {}


def _buckets(n: int) -> Buckets:
    if n not in _WORKER_BUCKETS:
        _WORKER_BUCKETS[n] = Buckets(n)
    return _WORKER_BUCKETS[n]


def place_among(key: Column, pivots: list[Column]) -> Column:
    """Where a key lies among sorted pivots: 2 i below pivot i and above the
    one before, 2 i + 1 on pivot i."""
    return sum(((key > p).cast("int") + (key >= p).cast("int") for p in pivots), F.lit(0))


def kth_key(rows: DataFrame, k: int, n_pivots: int = PIVOTS) -> Column:
    """The ``k``-th smallest value (from 1) of the struct column ``key``.

    Every pass reads the rows once and brings at most 2 ``n_pivots`` + 1
    counts to the driver.  A pass settles its pivots at least, so the search
    ends; it keeps about 1 in ``n_pivots`` rows.
    """
    field_types = rows.schema["key"].dataType.fields
    literal = lambda row: F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in field_types])
    left = rows.select("key")
    while True:
        drawn = sorted({tuple(r.key) for r in left.orderBy(F.rand()).limit(n_pivots).collect()})
        pivots = [literal(dict(zip([f.name for f in field_types], values))) for values in drawn]
        counts = dict(left.groupBy(place_among(F.col("key"), pivots).alias("place")).count().collect())
        for place in sorted(counts):
            if k <= counts[place]:
                break
            k -= counts[place]
        if place % 2:
            return pivots[place // 2]
        if place:
            left = left.where(F.col("key") > pivots[place // 2 - 1])
        if place < 2 * len(pivots):
            left = left.where(F.col("key") < pivots[place // 2])


def ranked(winners: DataFrame, job: str) -> DataFrame:
    """Number the rows by ``key`` from 1: each range partition is sorted on
    its own and starts after the rows of those before it."""
    parts = int(winners.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = winners.withColumn("seen", F.monotonically_increasing_id())
    # Written once, so that partition numbers cannot change between uses.
    placed = stage(rows.repartitionByRange(parts, "key", "seen").withColumn("part", F.spark_partition_id()), job)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))  # one row per partition
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("part").orderBy("key", "seen"))
    return placed.withColumn("own", own).join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + F.col("own"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    percent: int = PERCENT,
    min_features: int = MIN_FEATURES,
    n_buckets: int = N_BUCKETS,
    max_words: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` % of the documents, preferring those like ``target``.

    Returns for every document ``id_col``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (from 1 for the best score; null when not drawn).
    Only documents with at least ``min_features`` features take part.  Ties go
    to the smaller id.  A null or empty text has no features and weight 0.  A
    row without an id takes part and comes last among equal scores.  Repeated
    rows take part one by one.  Other columns do not matter.  An empty target
    gives every feature its source rarity as gain; without documents the
    result is empty.
    """
    source = bucket_counts(docs, text_col, n_buckets, max_words)
    gains = bucket_gains(source, bucket_counts(target, target_text_col, n_buckets, max_words))
    key = F.struct(
        (-F.col("score")).alias("below"),
        F.col("id").isNull().alias("unnamed"),
        F.coalesce("id", F.lit(0)).alias("id"),
        F.col("n_features").alias("n"),  # tells repeated ids apart
    )
    rows = scored_documents(docs, gains, id_col, text_col, max_words, seed)
    rows = stage(rows.withColumn("key", F.when(F.col("n_features") >= min_features, key)), "importance")
    taking_part = rows.where(F.col("key").isNotNull())
    wanted = taking_part.count() * percent // 100
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    if not wanted:
        return rows.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    last = kth_key(taking_part, wanted)
    best = ranked(taking_part.where(F.col("key") <= last), "importance")
    # Rows equal to the last winner may go beyond the wanted number.
    best = best.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    others = rows.where(F.col("key").isNull() | (F.col("key") > last))
    return best.union(others.select(*columns, F.lit(None).cast("bigint").alias("rank")))
