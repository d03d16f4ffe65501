"""Byte strings that occur more than once in a corpus, found exactly.

Every string of 200 bytes holds one *anchor*: the start of its suffix with
the smallest hash among those that lie inside.  Equal strings have the same
anchor, so only anchored suffixes (about one byte in 70) need an index.
Suffixes whose surroundings agree everywhere are settled by counting; the
others are lined up, and each of their 200-byte strings is compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import map_batches, stage

LENGTH = 200  # of the strings compared
GRAM = 64  # bytes that an anchor's hash covers
REACH = LENGTH - GRAM + 1  # suffixes inside one string that can be its anchor
PLACE_BITS = 20
PLACES = np.uint64((1 << PLACE_BITS) - 1)
CHUNK = (1 << PLACE_BITS) - LENGTH
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Surroundings of one anchor that a single row compares, about 5 MB; larger groups are split.
BLOCK = 1 << 14


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    size = 1 << PLACE_BITS
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(size, np.uint64(base))
        table[0] = 1
        tables.append(np.cumprod(table))
    return tables[0], tables[1]


class Hashes:
    """Hashes of any stretch of a byte string of up to 2^20 bytes."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.inverse[start]
        value ^= value >> np.uint64(32)
        value *= MIX
        return value ^ (value >> np.uint64(29))

    def every(self, size: int) -> np.ndarray:
        starts = np.arange(len(self.sums) - size)
        return self.of(starts, starts + size)


def anchored_runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 200-byte strings that share an anchor.

    Returns the anchor's hash, a hash of all bytes that the run's strings
    cover, the start of the first string and the number of strings.
    """
    parts = []
    for base in range(0, len(data) - LENGTH + 1, CHUNK):
        piece = Hashes(data[base : base + CHUNK + LENGTH - 1])
        grams = piece.every(GRAM)
        low = (grams & ~PLACES) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= REACH:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < REACH:
            low = np.minimum(low[: width - REACH], low[REACH - width :])
        anchor = (low & PLACES).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        count = np.diff(np.concatenate([first, [len(anchor)]]))
        around = piece.of(first, first + count + LENGTH - 1) ^ ((anchor[first] - first).astype(np.uint64) * MIX)
        parts.append((grams[anchor[first]], around, first + base, count))
    if not parts:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _runs(docs: DataFrame) -> DataFrame:
    def find(batch: pa.RecordBatch) -> dict:
        found = [anchored_runs(_bytes(t)) for t in batch["text"].to_pylist()]
        anchor, around, start, count = (np.concatenate(c) for c in zip(*found))
        rows = np.repeat(batch["row"].to_numpy(), [len(f[0]) for f in found])
        return {"row": rows, "anchor": anchor.view(np.int64), "around": around.view(np.int64), "start": start, "n": count}

    return map_batches(docs, "row bigint, anchor bigint, around bigint, start bigint, n bigint", find)


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes around the wanted runs, one row for each distinct surrounding."""
    lists = wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "around", "start", "n", "copies")).alias("runs"))

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"anchor": [], "around": [], "copies": [], "bytes": []}
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
            data = text.encode()
            for r in runs:
                out["anchor"].append(r["anchor"])
                out["around"].append(r["around"])
                out["copies"].append(r["copies"])
                out["bytes"].append(data[r["start"] : r["start"] + r["n"] + LENGTH - 1])
        return out

    joined = docs.join(lists, "row").dropDuplicates(["row"]).select("text", "runs")
    return map_batches(joined, "anchor bigint, around bigint, copies bigint, bytes binary", cut)


def _strings(surroundings: DataFrame) -> DataFrame:
    """Which strings of each surrounding occur more than once.

    Surroundings of one anchor are compared in rows of about BLOCK.  If an
    anchor has several rows, strings that are single in their row look for
    their hash among the distinct strings of all rows.
    """
    sizes = surroundings.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    packed = (
        surroundings.join(sizes, "anchor")
        .groupBy("anchor", "blocks", F.pmod("around", "blocks").alias("block"))
        .agg(F.collect_list(F.struct("around", "copies", "bytes")).alias("members"))
    )

    def compare(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"anchor": [], "around": [], "first": [], "n": [], "hash": []}
        # A hash without a surrounding stands for a string that its row has settled.

        def add(anchor: int, around: int | None, places: np.ndarray, hashes: np.ndarray | None = None) -> None:
            """Consecutive places as runs, or single places with their hashes."""
            if hashes is None and len(places):
                cuts = np.flatnonzero(np.diff(places) > 1) + 1
                first = places[np.concatenate([[0], cuts])]
                sizes = np.diff(np.concatenate([[0], cuts, [len(places)]]))
            else:
                first, sizes = places, np.ones(len(places), np.int64)
            out["anchor"] += [anchor] * len(first)
            out["around"] += [around] * len(first)
            out["first"] += first.tolist()
            out["n"] += sizes.tolist()
            out["hash"] += [None] * len(first) if hashes is None else hashes.view(np.int64).tolist()

        for anchor, blocks, members in zip(*(batch[c].to_pylist() for c in ("anchor", "blocks", "members"))):
            hashes = [Hashes(np.frombuffer(m["bytes"], np.uint8)).every(LENGTH) for m in members]
            weights = np.repeat([min(m["copies"], 2) for m in members], [len(h) for h in hashes])
            distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
            often = np.bincount(which, weights) > 1
            repeated = often[which]
            if blocks > 1:
                add(anchor, None, np.zeros(int(often.sum()), np.int64), distinct[often])
            at = 0
            for m, h in zip(members, hashes):
                mine = repeated[at : at + len(h)]
                at += len(h)
                add(anchor, m["around"], np.flatnonzero(mine))
                if blocks > 1:
                    add(anchor, m["around"], np.flatnonzero(~mine), h[~mine])
        return out

    found = stage(
        map_batches(packed, "anchor bigint, around bigint, first bigint, n bigint, hash bigint", compare), "byte-repeats"
    )
    across = found.where("hash is not null")
    again = across.groupBy("hash").agg(F.count("*").alias("c")).where("c > 1").select("hash")
    late = across.where("around is not null").join(again, "hash").drop("hash")
    return found.where("hash is null").drop("hash").unionByName(late)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 200-byte string that starts twice or more.

    Texts count as UTF-8 bytes, strings never cross texts, and all
    occurrences go, the first one included.  What repeats is judged on the
    input, not on what is left.  Returns ``id_col``, ``n_bytes``, ``spans``
    (the removed stretches in order, ends exclusive) and ``kept``, the
    remaining bytes.  Null and empty texts give none.  Repeated rows are
    copies of each other.
    """
    docs = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row")
    )
    runs = _runs(docs)
    seen = runs.groupBy("anchor").agg(
        F.count("*").alias("c"), (F.min("around") == F.max("around")).alias("alike")
    )
    # Written out first: Spark can split a frequent anchor only between two plain shuffles.
    seen = stage(seen.where("c > 1").drop("c"), "byte-repeats")
    shared = stage(runs.join(seen, "anchor"), "byte-repeats")

    open_runs = shared.where("not alike")
    distinct = open_runs.groupBy("anchor", "around").agg(
        F.min(F.struct("row", "start", "n")).alias("r"), F.count("*").alias("copies")
    )
    strings = _strings(_surroundings(docs, distinct.select("anchor", "around", "copies", "r.*")))
    settled = open_runs.select("row", "anchor", "around", "start").join(strings, ["anchor", "around"])
    spans = shared.where("alike").select("row", "start", "n").union(
        settled.select("row", F.col("start") + F.col("first"), "n")
    )
    spans = spans.select("row", F.struct("start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end")).alias("s"))
    covered = spans.groupBy("row").agg(F.collect_set("s").alias("found"))

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"id": batch["id"], "n_bytes": [], "spans": [], "kept": []}
        for text, found in zip(batch["text"].to_pylist(), batch["found"].to_pylist()):
            data, merged = (text or "").encode(), []
            for s in sorted(found or [], key=lambda s: s["start"]):
                if merged and s["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                else:
                    merged.append(s)
            edges = [0, *[e for s in merged for e in (s["start"], s["end"])], len(data)]
            out["n_bytes"].append(len(data))
            out["spans"].append(merged)
            out["kept"].append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return out

    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return map_batches(docs.join(covered, "row", "left").drop("row"), schema, cut).withColumnRenamed("id", id_col)
