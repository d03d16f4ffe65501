"""Token counts of a unigram tokenizer without building its tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character.  A Viterbi pass carries only the best score and its number of
pieces.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from riskline.llm.common import map_batches
from riskline.llm.piece_model import NORMAL, USER_DEFINED, PieceModel, Units, parse_model

MAX_CACHED = 300_000
UNKNOWN_PENALTY = 10.0


class Counter:
    """Counts the pieces of the best segmentation.

    Ties follow the tokenizer: of two equal scores at one place, the path
    whose last piece is longer wins.  A character that no piece covers costs
    the lowest score less 10 and counts as its UTF-8 bytes with byte fallback,
    else as one piece per run of such characters.
    """

    def __init__(self, model: PieceModel):
        pieces = {t: s for t, s, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        self.automaton = ahocorasick.Automaton()
        for text, score in pieces.items():
            self.automaton.add_word(text, (len(text), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        self.byte_fallback = model.byte_fallback
        self.units = Units(model)
        self.known: dict[str, int] = {}

    def count_unit(self, unit: str) -> int:
        size = len(unit)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for end, piece in self.automaton.iter(unit):
            ends[end + 1].append(piece)  # longest first
        score = [0.0] * (size + 1)
        count = [0] * (size + 1)
        unknown = [False] * (size + 1)  # whether the best path ends in an unknown character
        for end in range(1, size + 1):
            best = None
            for length, value in ends[end]:
                total = score[end - length] + value
                if best is None or total > best:
                    best, start = total, end - length
            # As in the tokenizer, an unknown character is an option only where no one-character piece is.
            single = bool(ends[end]) and ends[end][-1][0] == 1
            if not single and (best is None or score[end - 1] + self.unknown > best):
                score[end], unknown[end] = score[end - 1] + self.unknown, True
                step = len(unit[end - 1].encode()) if self.byte_fallback else int(not unknown[end - 1])
                count[end] = count[end - 1] + step
            else:
                score[end], count[end] = best, count[start] + 1
        return count[size]

    def count(self, text: str | None) -> int:
        known, total = self.known, 0
        for unit in self.units(text or ""):
            n = known.get(unit)
            if n is None:
                if len(known) >= MAX_CACHED:
                    known.clear()
                n = known[unit] = self.count_unit(unit)
            total += n
        return total


@lru_cache(maxsize=1)
def _counter(data: bytes) -> Counter:
    return Counter(parse_model(data))


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every text under the unigram rules.

    ``model_file`` is a SentencePiece model; its pieces and scores form the
    vocabulary, also where the file was made for pair merges.  Returns
    ``id_col`` and ``n_tokens``.  Null and empty texts count 0; rows are
    treated one by one, so repeated rows stay.
    """
    with open(model_file, "rb") as f:
        data = f.read()

    def count(batch: pa.RecordBatch) -> dict:
        counter = _counter(data)
        return {"id": batch["id"], "n_tokens": [counter.count(t) for t in batch["text"].to_pylist()]}

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    return map_batches(rows, "id bigint, n_tokens bigint", count).withColumnRenamed("id", id_col)
