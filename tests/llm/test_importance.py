"""Importance resampling against a plain Python version."""

import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from riskline.llm.importance import kth_key, resample

SCHEMA = "doc_id bigint, text string"


def plain_features(text, max_words=1):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i : i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, least, buckets, seed, max_words=1):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    source, wanted = [0] * buckets, [0] * buckets
    for counts, texts in ((source, [t for _, t in docs]), (wanted, target)):
        for text in texts:
            for f in plain_features(text, max_words):
                counts[bucket(f)] += 1
    S, T = sum(source), sum(wanted)
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + buckets) / ((source[b] + 1) * (T + buckets))))
    rows = []
    for i, text in docs:
        features = plain_features(text, max_words)
        weight = sum(gain(bucket(f)) for f in features)
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-r[3], r[0] is None, r[0] or 0, r[1]) for r in rows if r[1] >= least)
    drawn = able[: len(able) * percent // 100]
    out = []
    for r in rows:
        key = (-r[3], r[0] is None, r[0] or 0, r[1])
        at = drawn.index(key) if r[1] >= least and key in drawn else None
        if at is not None:
            drawn[at] = None  # repeated rows take one rank each
        out.append((*r, None if at is None else at + 1))
    return out


def some_docs(n=400):
    rng = random.Random(8)
    words = ["Cat", "dog", "sun-set", "été", "x1", "the", "of", "漢字", "a_b"]
    text = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))
    docs = [(i, text()) for i in range(n)]
    return docs + [(n, None), (n + 1, ""), (n + 2, "cat " * 50_000), (None, "dog " * 30), (None, "dog " * 30), docs[5], docs[5], (7, "other " * 40)]


def test_equals_plain_version(spark):
    docs, target = some_docs(), ["the cat of the cat", None, "", "été dog"]
    given = spark.createDataFrame(docs, SCHEMA).withColumn("key", F.lit("own")).repartition(3)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    order = lambda rows: sorted(rows, key=lambda r: tuple((x is None, x or 0) for x in r))
    for percent, max_words in ((10, 1), (100, 1), (37, 2)):
        got = resample(given, items, percent=percent, n_buckets=50, max_words=max_words)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert order(tuple(r) for r in got.collect()) == order(plain_resample(docs, target, percent, 20, 50, 2024, max_words))


def test_search_finds_every_rank(spark):
    values = [3, 3, 3, 1, 9, 4, 4, 7, 0, 12]
    rows = spark.createDataFrame([((v, v % 2),) for v in values], "key struct<a: bigint, b: bigint>")
    for k, value in enumerate(sorted(values), 1):
        assert rows.where(F.col("key") == kth_key(rows, k, n_pivots=2)).first().key.a == value


def test_few_or_no_documents(spark):
    items = spark.createDataFrame([("a b",)], "text string")
    assert resample(spark.createDataFrame([], SCHEMA), items).collect() == []
    short = resample(spark.createDataFrame([(1, "a b c"), (2, None)], SCHEMA), items.limit(0)).collect()
    assert {(r.doc_id, r.n_features, r["rank"]) for r in short} == {(1, 3, None), (2, 0, None)}
