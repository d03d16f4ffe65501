"""Quality rules, line dedup and shards against plain Python versions."""

import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from riskline.llm.lines import dedup_lines
from riskline.llm.quality import quality_rules
from riskline.llm.shards import balanced_shards

SCHEMA = "doc_id bigint, text string"
#: Made-up texts: null, empty, blank, short, repeating and long ones.
ODD = [None, "", " \n\t ", "a", "the cat\nthe cat\nthe cat\nthe cat", "x y\x0bz\x0c\r\n" * 9, "é😀 ü " * 30, "no end " * 20000]


def texts(seed=3, n=60):
    rng = random.Random(seed)
    words = ["the", "of", "and", "cat", "dog", "ran", "#x", "été", "und"]
    line = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(0, 12)))
    return ODD + ["\n".join(line() for _ in range(rng.randint(1, 9))) for _ in range(n)]


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    rows = list(enumerate(texts()))
    got = quality_rules(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "quality.*").collect()
    assert len(got) == len(rows)
    for r in got:
        want = plain_measures(dict(rows)[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.kept and r.base_failed)


def test_rules_keep_prose_and_drop_tables(spark):
    prose = "The wind rose over the hill and the children ran home before it began to rain on them. " * 1
    prose += "Nobody had seen a storm like that in years, so they stayed in the house by the fire."
    table = " | ".join(f"cell{i} value{i}" for i in range(40))
    df = spark.createDataFrame([(1, prose, 7), (2, table, 7)], SCHEMA + ", quality int")
    assert {r.doc_id: r.quality.kept for r in quality_rules(df).collect()} == {1: True, 2: False}


def test_stop_words_decide_which_languages_pass(spark):
    text = "Он шёл по дороге и думал о том, что его ждёт дома, а дождь не кончался и ветер гнул деревья у реки."
    docs = spark.createDataFrame([(1, text)], SCHEMA)
    assert not quality_rules(docs).first().quality.kept
    assert quality_rules(docs, stop_words=("и", "по", "не", "о", "что", "а", "у")).first().quality.kept


def plain_dedup(rows, window=3):
    first, out = {}, {}
    for i, text in rows:
        lines = (text or "").split("\n")
        held = [k for k, x in enumerate(lines) if x.strip(" \t\n\x0b\x0c\r")]
        gone = set()
        for k in range(max(len(held) - window, 0) + 1 if held else 0):
            run = tuple(lines[j].strip(" \t\n\x0b\x0c\r") for j in held[k : k + window])
            start = first.setdefault(run, (i, k))
            if start != (i, k):
                low = max(k, start[1] + window) if start[0] == i else k
                gone |= set(held[low : k + window])
        out[i] = (text if not gone else "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    return out


def test_line_dedup_matches_plain_python(spark):
    rng = random.Random(5)
    pool = ["alpha", " beta ", "gamma", "", "delta"]
    rows = list(enumerate(ODD + ["\n".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(80)]))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("n_lines_removed", F.lit("other"))
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in dedup_lines(df).collect()}
    assert got == plain_dedup(rows)


def test_repeated_short_texts_go(spark):
    rows = [(1, "one line"), (2, " one line"), (3, "one line\n\ntwo"), (4, "one line\ntwo"), (5, "two"), (6, "one line\ntwo\nthree")]
    got = {r.doc_id: r.n_lines_removed for r in dedup_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 2, 5: 0, 6: 0}


def test_shards_are_contiguous_balanced_and_gapless(spark):
    rows = [(i, t) for i, t in enumerate(texts(n=300))] + [(None, "x"), (None, "x"), (7, "again")]
    got = balanced_shards(spark.createDataFrame(rows, SCHEMA), 5).collect()
    assert len(got) == len(rows)
    raw = sorted((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t in rows)
    assert sorted((r["size"], r.text_crc32) for r in got) == raw
    total, largest = sum(r["size"] for r in got), max(r["size"] for r in got)
    last = -1
    for shard in range(5):
        mine = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r["size"] for r in mine) - total / 5) <= largest
        ids = [r.doc_id if r.doc_id is not None else -1 for r in mine]
        if ids:
            assert min(ids) >= last
            last = max(ids)


@pytest.mark.parametrize("job", [quality_rules, dedup_lines, lambda d: balanced_shards(d, 4)])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []
