"""Tokenizer alignment against a plain version built on the public libraries."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskline.llm.alignment import align_tokenizers

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id bigint, text string"
#: Made-up texts: copies, odd white space, special tokens as text, marks that the model rewrites, rare characters.
TEXTS = [
    None, "", " ", "Hello world, hello again", "Hello world, hello again", "Übergrößen für 漢字 😀 café", "a\n\n\tb  c \r\n",
    "<|endoftext|> and </s> are text", "a▁b", "x\x00y", "1234567 ### --- ", " lead", "tail ", " " * 15_000 + "x", "word " * 5_000,
]


@pytest.fixture(scope="module")
def plain():
    """Per text: ids of both tokenizers with their end bytes, or None."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(x): x for x in shown} | {chr(256 + i): x for i, x in enumerate(sorted(set(range(256)) - set(shown)))}

    def piece(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def cut(text):
        sides = []
        for ids, raw in (
            (a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(chars[c] for c in a.id_to_token(i))),
            (b.encode(text), piece),
        ):
            ends, joined = [], b""
            for i in ids:
                joined += raw(i)
                ends.append(len(joined))
            if joined != b" " + text.encode():
                return None
            sides.append(list(zip(ids, ends)))
        return sides

    return {t: cut(t) if t else None for t in set(TEXTS)}


def test_equals_plain_version(spark, plain):
    links = {}
    for text, sides in plain.items():
        if sides:
            b_at = {end: j for j, end in sides[1]}
            links[text] = [(i, b_at[end]) for i, end in sides[0] if end in b_at]
    counts = Counter(p for t in TEXTS if plain.get(t) for p in links[t])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))

    given = spark.createDataFrame(list(enumerate(TEXTS)), SCHEMA).withColumn("copies", F.lit("own")).withColumn("text_key", F.lit(1))
    got = {r.doc_id: r for r in align_tokenizers(given, *FILES).collect()}
    digests = {r.doc_id: r.groups for r in align_tokenizers(given, *FILES, groups_as_digest=True).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r, sides = got[i], plain.get(text)
        if not sides:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "") and digests[i] == ""
            continue
        common = {e for _, e in sides[0]} & {e for _, e in sides[1]}
        groups, done = [], 0
        for end in sorted(common):
            groups.append("|".join(",".join(str(k) for k, e in side if done < e <= end) for side in sides) if len(common) < 2000 else "")
            done = end
        mine = links[text]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(sides[0]), len(sides[1]), len(common), len(mine))
        assert r.n_best == sum(counts[p] == best[p[1]] for p in mine)
        assert r.count_sum == sum(counts[p] for p in mine)
        if len(common) < 2000:
            assert r.groups == ";".join(groups)
        assert digests[i] == sha256(r.groups.encode()).hexdigest()


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA), *FILES).collect() == []
