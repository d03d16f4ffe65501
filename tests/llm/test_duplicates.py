"""Near duplicates, repeated bytes and benchmark copies against brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from riskline.llm import byte_repeats, near_duplicates
from riskline.llm.byte_repeats import remove_repeats
from riskline.llm.decontamination import MATCH, align, drop_leaks, find_leaks, folded_words, short_items
from riskline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id bigint, text string"


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def corpus():
    """Made-up texts: groups of near copies of many strengths, and odd ones."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(4000)}"
    out = [None, "", "  ", "one", "ONE", "one two", "a b c d e", "A  b\tc d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(6, 120))]
        out += [edited(rng, base, rng.randint(0, 5)) for _ in range(12)]
    shared = " ".join(word() for _ in range(60))
    out += [f"{word()} {shared} {' '.join(word() for _ in range(rng.randint(1, 90)))}" for _ in range(30)]
    return list(enumerate(out))


def brute_groups(rows):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("leaders, block", [(12, 1 << 16), (1, 300)])
def test_groups_equal_brute_force(spark, monkeypatch, leaders, block):
    monkeypatch.setattr(near_duplicates, "LEADER_PATTERNS", near_duplicates.LEADER_PATTERNS[:leaders])
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 4)
    rows = corpus()
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(rows)


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g"
    rows = [(5, text, 1), (3, text, 2), (3, text, 3), (9, "x y", 4), (None, text, 5), (8, None, 6)]
    df = spark.createDataFrame(rows, SCHEMA + ", n int")
    got = drop_near_duplicates(df).collect()
    assert sorted((r.doc_id or 0) for r in got) == [0, 3, 8, 9]


def test_row_without_id_links_two_documents(spark):
    words = [f"w{i}" for i in range(130)]
    rows = [(1, " ".join(words[:110])), (None, " ".join(words[10:120])), (2, " ".join(words[20:]))]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    apart = near_duplicate_groups(spark.createDataFrame([rows[0], rows[2]], SCHEMA)).collect()
    assert [r.component_id for r in got] == [1, 1, 1]
    assert sorted(r.component_id for r in apart) == [1, 2]


def test_unrelated_texts_under_one_id_stay(spark):
    rows = [(1, "a b c d e f g"), (1, "h i j k l m n"), (1, "h i j k l m n"), (2, "A b c d e f g"), (1, "")]
    got = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, ""), (1, "a b c d e f g"), (1, "h i j k l m n")]


@pytest.mark.parametrize("block", [256, 2])
def test_repeated_bytes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(byte_repeats, "BLOCK", block)
    rng = random.Random(2)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passages = [noise(n) for n in (150, 199, 200, 230, 600)]
    texts = [None, "", "a" * 199, "b" * 450, "c" * 200, "long " * 3000]
    texts += ["".join(noise(rng.randint(0, 90)) + rng.choice(passages) for _ in range(rng.randint(0, 4))) for _ in range(40)]
    texts += texts[-3:]
    raw = [(t or "").encode() for t in texts]
    starts = {}
    for b in raw:
        for k in range(len(b) - 199):
            starts[b[k : k + 200]] = starts.get(b[k : k + 200], 0) + 1
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    for i, b in enumerate(raw):
        gone = {j for k in range(len(b) - 199) if starts[b[k : k + 200]] > 1 for j in range(k, k + 200)}
        assert bytes(got[i].kept) == bytes(c for j, c in enumerate(b) if j not in gone)
        assert {j for s in got[i].spans for j in range(s.start, s.end)} == gone


def test_exact_and_edited_benchmark_copies(spark):
    rng = random.Random(4)
    words = lambda n: [f"t{rng.randrange(900)}" for _ in range(n)]
    items = [words(40) for _ in range(6)]
    benchmark = [(i, " ".join(w)) for i, w in enumerate(items)] + [(None, "x"), (6, None), (7, "")]
    around = lambda middle: " ".join(words(50)) + " " + middle + " " + " ".join(words(50))
    docs = [(1, around(" ".join(items[0]))), (2, around(edited(rng, items[1], 6).upper())), (3, None), (4, "")]
    docs += [(i, " ".join(words(200))) for i in range(10, 40)]
    docs, tests = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(benchmark, "item_id bigint, text string")
    found = find_leaks(docs, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}
    assert {r.doc_id: r.score for r in found}[1] == 1.0
    assert drop_leaks(docs, tests).count() == docs.count() - 2
    assert find_leaks(docs, tests.limit(0)).count() == 0


def test_common_phrases_are_no_copies(spark):
    items = ["What is the capital of France?", "Yes", "How many people live in the city of Rome today?"]
    clean = ["She asked what is the difference between a boat and a ship.", "Oh yes, we went home.", "Nobody knows how many people live in the woods."]
    copies = ["He read: what is the capital of France", "They ask how many people live in the old city of Rome today"]
    docs = spark.createDataFrame(list(enumerate(clean + copies)), SCHEMA)
    tests = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, tests).collect()} == {(3, 0), (4, 2)}
    assert [r.item_id for r in short_items(tests).collect()] == [1]


@pytest.mark.parametrize("share", [0.2, 0.25, 0.3])
def test_heavily_edited_benchmark_copies(spark, share):
    """Made-up items with words replaced at random, and one with every fifth word replaced."""
    rng = random.Random(6)
    words = lambda n: [f"t{rng.randrange(900)}" for _ in range(n)]
    items = [words(40) for _ in range(60)]
    copies = [[f"x{k}" if rng.random() < share else w for k, w in enumerate(item)] for item in items]
    copies[0] = [f"x{k}" if k % 5 == 4 else w for k, w in enumerate(items[0])]
    docs = [(i, " ".join(words(50) + copy + words(50))) for i, copy in enumerate(copies)]
    docs += [(100 + i, " ".join(item)) for i, item in enumerate(items)]
    want = {}
    for i, text in docs:
        score = align(folded_words(" ".join(items[i % 100])), folded_words(text))[0] / (MATCH * 40)
        if score >= 0.5:
            want[i] = score
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string")
    found = find_leaks(spark.createDataFrame(docs, SCHEMA), benchmark).collect()
    assert 0 in want and {r.doc_id: r.score for r in found} == want
    assert all(r.item_id == r.doc_id % 100 for r in found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).collect() == []
    assert remove_repeats(empty).collect() == []


def test_bitmap_keeps_every_wanted_row(spark):
    rows = spark.range(20000).selectExpr("id - 10000 AS row", "string(id) AS text")
    wanted = rows.where("row % 10 = 0").select("row")
    kept = {r["row"] for r in near_duplicates._likely(rows, wanted, "row").collect()}
    assert {r["row"] for r in wanted.collect()} <= kept
    assert len(kept) < 2100
    assert near_duplicates._likely(rows, wanted.limit(0), "row").count() == 0


def test_texts_that_no_pair_needs_do_not_travel(spark, tmp_path):
    docs = spark.range(2000).select("id", F.repeat(F.lit("word "), 50).alias("text"), F.xxhash64("id").alias("row"))
    docs.write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    docs.where("id < 5").select("row").write.parquet(str(tmp_path / "wanted"))
    texts = near_duplicates._wanted_texts(docs, spark.read.parquet(str(tmp_path / "wanted")))
    assert sorted(r.id for r in texts.collect()) == [0, 1, 2, 3, 4]
    joins = [line for line in texts._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert len(joins) == 2 and "bucket" in joins[1]  # the bitmap is nearest to the texts
