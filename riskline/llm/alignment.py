"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, the two are linked, and the tokens since the last such place form a
group.  Texts are shuffled whole, so that each distinct text is tokenized and
aligned once and counts as often as it occurs.

Of two linked tokens one is a suffix of the other.  There are therefore no
more different pairs than the tokens of both vocabularies have bytes, whatever
the size of the corpus: about half a million for the usual vocabularies.  That
bound is what lets the table of pair counts go to every worker.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import map_batches, stage

#: How byte-level tokenizers of this family cut a text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The fast encoder's pattern engine gives up on longer runs of white space.
LONG_BLANK = 10_000
MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _byte_of() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable
    ones for themselves, the others for 256 and up in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokens:
    """A byte-level BPE tokenizer from its JSON file."""

    def __init__(self, data: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        model, byte_of = json.loads(data)["model"], _byte_of()
        ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}
        merged = [model["vocab"]["".join(m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids do not follow the order of its merges")
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self.fast = tiktoken.Encoding("pairs", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.any_text = Tokenizer.from_str(data.decode())
        self.any_text.encode_special_tokens = True
        self.blank = re.compile(r"\s{%d}" % LONG_BLANK)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + t) for t in texts]

    def _encode(self, text: str) -> list[int]:
        if len(text) >= LONG_BLANK and self.blank.search(text):
            return self.any_text.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokens:
    """A SentencePiece tokenizer from its model file; it adds the first space."""

    def __init__(self, data: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.bytes = [self._bytes(i) for i in range(self.model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """One worker's two tokenizers and the tables for both."""

    def __init__(self, a_data: bytes, b_data: bytes):
        self.a, self.b = ByteTokens(a_data), PieceTokens(b_data)
        self.a_size, self.b_size = [np.array([len(t) for t in v.bytes]) for v in (self.a, self.b)]
        # An id with each mark that can follow it in the text form of groups.
        self.cells = [f"{i}{mark}" for i in range(max(len(self.a_size), len(self.b_size))) for mark in ",|;"]

    def align(self, texts: list[str], as_digest: bool) -> dict:
        """Both token sequences of every text, cut where they end together."""
        a_ids, b_ids = self.a.encode(texts), self.b.encode(texts)
        for i, text in enumerate(texts):
            raw = b" " + text.encode()
            if any(b"".join(map(v.bytes.__getitem__, ids)) != raw for v, ids in ((self.a, a_ids[i]), (self.b, b_ids[i]))):
                a_ids[i] = b_ids[i] = []
        n_a, n_b = [np.array([len(i) for i in ids]) for ids in (a_ids, b_ids)]
        a, b = [np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in ((a_ids, n_a), (b_ids, n_b))]

        # All texts lie behind each other, so one pass finds every common end.
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        at = np.searchsorted(b_end, a_end)
        both = b_end[at] == a_end if len(b) else np.zeros(0, bool)
        a_last, b_last = np.flatnonzero(both), at[both]
        links_upto = np.concatenate([[0], np.cumsum(both)])[np.concatenate([[0], np.cumsum(n_a)])]
        return {
            "n_a": n_a,
            "n_b": n_b,
            "links": pa.ListArray.from_arrays(links_upto.astype(np.int32), a[a_last] * len(self.b_size) + b[b_last]),
            "groups": self._groups(a, b, a_last, b_last, n_a + n_b, as_digest),
        }

    def _groups(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, sizes: np.ndarray, as_digest: bool) -> list[str]:
        """``a1,a2|b1;a3|b2,b3`` for every text, or its SHA-256."""
        a_mark, b_mark = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_mark[a_last], b_mark[b_last] = 1, 2
        a_group, b_group = np.cumsum(a_mark > 0) - (a_mark > 0), np.cumsum(b_mark > 0) - (b_mark > 0)
        cells = np.empty(len(a) + len(b), np.int64)
        cells[np.arange(len(a)) + np.concatenate([[0], b_last + 1])[a_group]] = a * 3 + a_mark
        cells[np.arange(len(b)) + (a_last + 1)[b_group]] = b * 3 + b_mark
        out, end = [], np.cumsum(sizes)
        for lo, hi in zip((end - sizes).tolist(), end.tolist()):
            text = "".join(map(self.cells.__getitem__, cells[lo:hi].tolist()))[:-1]
            out.append(sha256(text.encode()).hexdigest() if as_digest and text else text)
        return out


@lru_cache(maxsize=1)
def _aligner(a_data: bytes, b_data: bytes) -> Aligner:
    return Aligner(a_data, b_data)


def _pair_table(aligned: DataFrame, n_b_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every linked pair in order, how often it is linked in the corpus, and
    whether no other pair of its second id is linked more often."""
    counted = aligned.select("copies", F.explode("links").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n"))
    found = counted.toPandas().sort_values("pair")  # bounded by the vocabularies, see above
    pair, n = found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    most = np.zeros(n_b_ids, np.int64)
    np.maximum.at(most, pair % n_b_ids, n)
    return pair, n, n == most[pair % n_b_ids]


def align_tokenizers(
    docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", groups_as_digest: bool = False
) -> DataFrame:
    """Align a byte-level tokenizer (A) with a SentencePiece one (B).

    Returns per document ``id_col``, the number of tokens (``n_a``, ``n_b``),
    of groups and of links, ``n_best`` (links to the partner that the B id has
    most often in the corpus, ties included), ``count_sum`` (how often the
    pairs of all its links are linked in the corpus) and ``groups``, written as
    ``a1,a2|b1;a3|b2,b3``, or with ``groups_as_digest`` the SHA-256 of that.

    A null or empty text has no tokens, nor has one that either tokenizer does
    not give back byte by byte: its numbers are 0 and its groups ''.  Repeated
    rows stay and count each; other columns do not matter.
    """
    with open(byte_file, "rb") as a_file, open(piece_file, "rb") as b_file:
        files = a_file.read(), b_file.read()
    n_b_ids = len(PieceTokens(files[1]).bytes)

    def align(batch: pa.RecordBatch) -> dict:
        return {"text_key": batch["text_key"], "copies": batch["copies"]} | _aligner(*files).align(
            batch["text"].to_pylist(), groups_as_digest
        )

    text = F.col(text_col).cast("string")
    key = F.when(text != "", F.unhex(F.sha2(text.cast("binary"), 256)))
    distinct = docs.where(text != "").groupBy(text.alias("text")).agg(F.count("*").alias("copies"))
    distinct = distinct.select(F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_key"), "copies", "text")
    schema = "text_key binary, copies bigint, n_a bigint, n_b bigint, links array<bigint>, groups string"
    aligned = stage(map_batches(distinct, schema, align), "alignment")
    pairs = docs.sparkSession.sparkContext.broadcast(_pair_table(aligned, n_b_ids))

    def measure(batch: pa.RecordBatch) -> dict:
        pair, n, best = pairs.value
        links = batch["links"]
        end = links.offsets.to_numpy() - links.offsets[0].as_py()
        at = np.searchsorted(pair, links.flatten().to_numpy())
        per_text = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[end])
        return {
            "text_key": batch["text_key"], "n_a": batch["n_a"], "n_b": batch["n_b"], "groups": batch["groups"],
            "n_links": np.diff(end).astype(np.int64),
            "n_best": per_text(best[at].astype(np.int64)),
            "count_sum": per_text(n[at]),
        }

    schema = "text_key binary, n_a bigint, n_b bigint, n_links bigint, n_best bigint, count_sum bigint, groups string"
    # Written out first: Spark can split a frequent text only between two plain shuffles.
    measured = stage(map_batches(aligned.drop("copies"), schema, measure), "alignment")
    rows = docs.select(F.col(id_col).alias("id"), key.alias("text_key")).join(measured, "text_key", "left")
    rows = rows.withColumn("n_groups", F.col("n_links"))  # every group ends in one link
    return rows.select(
        F.col("id").alias(id_col),
        *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in MEASURES],
        F.coalesce("groups", F.lit("")).alias("groups"),
    )
