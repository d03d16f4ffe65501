"""SentencePiece encoding and token counts against the public libraries."""

import os
import subprocess
import sys

import pytest
import sentencepiece

from riskline.llm.piece_model import UNIGRAM, build_tokenizer, parse_model
from riskline.llm.pieces import Codec, decode_pieces, encode_pieces
from riskline.llm.token_counts import count_tokens

TEXTS = [
    None, "", " ", "   ", "Hello world", "  two  spaces ", "line\nbreak\ttab", "été 漢字 😀 ßÄ", "<s> not special </s>",
    "a" * 3000, "word " * 4000, "holds ▁ the mark", "Hello world",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, ids string")


def test_ids_equal_the_reference_library_and_decode(spark, docs, model_file):
    encoded = encode_pieces(docs, model_file)
    rows = {r.doc_id: r for r in encoded.collect()}
    reference = sentencepiece.SentencePieceProcessor(model_file=model_file)
    back = {r.doc_id: r.text for r in decode_pieces(encoded, model_file).collect()}
    for i, text in enumerate(TEXTS):
        assert list(rows[i].ids) == reference.encode(text or "")
        assert rows[i].n_tokens == len(rows[i].ids) and rows[i].parity
        assert rows[i].round_trip == ("▁" not in (text or ""))
        assert back[i] == (text or "").replace("▁", " ")


def test_a_worker_encodes_on_one_thread(model_file):
    run = """
import os, sys
from riskline.llm.pieces import Codec
codec = Codec(open(sys.argv[1], "rb").read())
before = len(os.listdir("/proc/self/task"))
ids, parity = codec.encode(["some words to encode"] * 200)
assert all(parity) and codec.decode(ids) == ["some words to encode"] * 200
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k != "RAYON_NUM_THREADS"} | {"PYTHONPATH": os.pathsep.join(sys.path)}
    out = subprocess.run([sys.executable, "-c", run, model_file], env=env, capture_output=True, text=True, check=True)
    assert int(out.stdout) <= 1


def test_marks_spelled_out_in_bytes_stay(model_file):
    with open(model_file, "rb") as f:
        data = f.read()
    tokenizer = build_tokenizer(parse_model(data))
    ids = [[tokenizer.token_to_id(p) for p in pieces] for pieces in (["▁a", "<0xE2>", "<0x96>", "<0x81>", "▁a"], ["▁", "▁a"], [])]
    assert Codec(data).decode(ids) == tokenizer.decode_batch(ids) == ["a▁ a", " a", ""]


def test_wrong_ids_show(model_file):
    with open(model_file, "rb") as f:
        codec = Codec(f.read())
    right, parity = codec.encode(["Hello world", ""])
    assert parity == [True, True]
    codec.normalise = lambda text: text[::-1]
    wrong, parity = codec.encode(["Hello world", ""])
    assert wrong[0] != right[0] and parity == [False, True]
    assert codec.decode(wrong)[0] != "Hello world"


def test_counts_equal_the_unigram_tokenizer(docs, model_file):
    with open(model_file, "rb") as f:
        tokenizer = build_tokenizer(parse_model(f.read()), UNIGRAM)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, model_file).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_empty_tables(spark, model_file):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert encode_pieces(empty, model_file).collect() == []
    assert count_tokens(empty, model_file).collect() == []
