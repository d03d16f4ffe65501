"""License signatures; all texts are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from riskline.llm.license_rules import signatures
from riskline.llm.licenses import PHRASES, find_licenses, outermost

SCHEMA = "doc_id bigint, text string"


def labels(spark, texts):
    rows = find_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    return [[x.label for x in r.licenses] for r in sorted(rows)]


def test_notices_titles_tags_and_passages(spark):
    expected = {
        "This work is licensed under the GNU General Public License, version 3.": ["gpl-3.0"],
        "Licensed under the Apache License, Version 2.0 (the \"License\")": ["apache-2.0"],
        "// SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
        "Released under the MIT License. Docs are CC BY-SA 4.0.": ["mit", "cc-by-sa-4.0"],
        "GNU Lesser General Public License v2.1 or GPLv2": ["lgpl-2.1", "gpl-2.0"],
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted": ["bsd"],
        "see https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc-4.0"],
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0": ["cc-by-nc-nd-3.0"],
        "Er kam mit der Lizenz und ging, a driving license and an apache helicopter": [],
        "He was permitted to copy the general public": [],
    }
    assert labels(spark, list(expected)) == list(expected.values())


def test_phrases_match_plain_search(spark):
    rng = random.Random(4)
    pool = ["MIT", "license", "License,", "gnu", "General", "public", "cc", "BY", "apache", "x", "été"]
    texts = [None, "", "...", "cc by " * 20_000] + [" ".join(rng.choice(pool) for _ in range(200)) for _ in range(60)]
    texts += ["the GNU general-public LICENSE and gnu General Public license"]
    rows = list(enumerate(texts)) + [(4, texts[4])]
    given = spark.createDataFrame(rows, SCHEMA).withColumn("licenses", F.lit(1))
    got = find_licenses(given).collect()
    assert len(got) == len(rows)
    for r in got:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        assert r.n_words == len(words)
        places = []
        for phrase, label in PHRASES:
            p = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
        assert sorted((p.start, p.label) for p in r.phrases) == sorted(places)


def test_keyword_filter_never_hides_a_match(spark):
    """Every signature whose pattern matches has all the words it needs."""
    texts = ["spdx license identifier apache 2 0", "provided under the terms of the gnu gpl v 3", "cc0 1 0", "isc license", "mpl 2 0"]
    texts += ["creative commons attribution noncommercial noderivs v 4 0", "creative commons attribution share alike version 3 0"]
    texts += ["gnu lesser general public license v3", "neither the name of the firm nor the names of its contributors may be used to endorse"]
    for s in signatures():
        for text in texts:
            if s.pattern.search(f" {text} ".encode()):
                assert s.needs <= set(text.encode().split())


def test_contained_finds_go():
    rng = random.Random(2)
    for _ in range(300):
        finds = []
        for i in range(rng.randint(0, 12)):
            start = rng.randint(0, 8)
            finds.append((start, start + rng.randint(1, 6), rng.randint(0, 3), i))

        def hidden(f):
            for g in finds:
                inside = g[0] <= f[0] and f[1] <= g[1] and g is not f
                same = g[:2] == f[:2]
                if inside and (g[2] < f[2] or g[2] == f[2] and (not same or g[3] < f[3])):
                    return True
            return False

        assert sorted(outermost(finds)) == sorted(f for f in finds if not hidden(f))


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
