"""SentencePiece encoding and decoding of whole corpora.

The model file is rebuilt as a ``tokenizers`` tokenizer, which encodes
batches of whole texts and decodes them again.  Every
result is compared with that of the ``sentencepiece`` library.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import decoders

from riskline.llm.common import map_batches
from riskline.llm.piece_model import BYTE, MARK, Units, build_tokenizer, parse_model


#: A text takes some 30 times its size while it is encoded.
BATCH_BYTES = 1 << 19


class Codec:
    """One worker's tokenizer and the library it is compared with."""

    def __init__(self, data: bytes):
        import sentencepiece

        # A task has one core; more threads only wait for each other.
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        model = parse_model(data)
        self.normalise = Units(model).normalise
        self.tokenizer = build_tokenizer(model)
        self.tokenizer.normalizer = None  # texts come normalised
        self.dummy_prefix = model.dummy_prefix
        # Marks turn into spaces in the joined text, which is far cheaper than
        # piece by piece.  Only a mark spelled out in bytes has to stay.
        self.exact_decoder = self.tokenizer.decoder
        self.tokenizer.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse()])
        last = f"<0x{MARK.encode()[-1]:02X}>"
        self.mark_byte = next((i for i, (t, _, kind) in enumerate(model.pieces) if kind == BYTE and t == last), None)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=data)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """The ids of each text, and whether the other library gives the same."""
        marked = [self.normalise(t) for t in texts]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        return ids, [i == other for i, other in zip(ids, self.reference.encode(texts, num_threads=1))]

    def decode(self, ids: list[list[int]]) -> list[str]:
        texts = [t.replace(MARK, " ") for t in self.tokenizer.decode_batch(ids, skip_special_tokens=False)]
        if self.dummy_prefix:
            texts = [t.removeprefix(" ") for t in texts]
        for at, own in enumerate(ids):
            if self.mark_byte in own:
                pieces = map(self.tokenizer.id_to_token, own)
                texts[at] = self.exact_decoder.decode([p for p in pieces if p is not None])
        return texts


@lru_cache(maxsize=1)
def _codec(data: bytes) -> Codec:
    return Codec(data)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with the SentencePiece model in ``model_file``.

    The file is read once by the driver and sent to the workers.  Returns
    ``id_col``, ``ids`` (array of int), ``n_tokens``, ``parity``, which says
    whether the ``sentencepiece`` library gives the same ids, and ``round_trip``,
    which says whether the ids decode to exactly the text; that is false only where
    the model's normaliser changes the text or the text holds the model's own
    space mark.  Null and empty texts give no ids.  Rows are
    treated one by one, so repeated rows stay and other columns do not matter.
    """
    with open(model_file, "rb") as f:
        data = f.read()

    def encode(batch: pa.RecordBatch) -> dict:
        codec = _codec(data)
        texts = [t or "" for t in batch["text"].to_pylist()]
        ids, parity = codec.encode(texts)
        sizes = np.array([len(i) for i in ids], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return {
            "id": batch["id"],
            "ids": pa.ListArray.from_arrays(offsets, np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())),
            "n_tokens": sizes,
            "parity": parity,
            "round_trip": [t == back for t, back in zip(texts, codec.decode(ids))],
        }

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    out = map_batches(rows, "id bigint, ids array<int>, n_tokens bigint, parity boolean, round_trip boolean", encode, BATCH_BYTES)
    return out.withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn arrays of ids back into texts; null or empty arrays give ''."""
    with open(model_file, "rb") as f:
        data = f.read()

    def decode(batch: pa.RecordBatch) -> dict:
        ids = [i or [] for i in batch["ids"].to_pylist()]
        return {"id": batch["id"], "text": _codec(data).decode(ids)}

    rows = encoded.select(encoded[id_col].cast("bigint").alias("id"), encoded[ids_col].alias("ids"))
    return map_batches(rows, "id bigint, text string", decode).withColumnRenamed("id", id_col)
