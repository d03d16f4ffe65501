"""Reading SentencePiece model files and rebuilding them for the
``tokenizers`` library.

A model file is a protobuf message.  Only five of its parts are needed: the
pieces with their scores and types, the model type, byte fallback and the
normaliser's settings.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

MARK = "▁"  # stands for a space inside pieces
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[tuple[str, float, int], ...]  # text, score, type
    model_type: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @property
    def unk_id(self) -> int:
        return next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        b = data[at]
        value |= (b & 127) << shift
        at, shift = at + 1, shift + 7
        if b < 128:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        kind = tag & 7
        if kind == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield tag >> 3, value


def parse_model(data: bytes) -> PieceModel:
    pieces, trainer, normalizer = [], {}, {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normalizer = dict(_fields(value))
    return PieceModel(
        tuple(pieces),
        trainer.get(3, UNIGRAM),
        bool(trainer.get(35, 0)),
        normalizer.get(2, b""),
        bool(normalizer.get(3, 1)),
        bool(normalizer.get(4, 1)),
    )


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """The pair merges that a scored vocabulary implies: every split of a
    piece into two pieces, best piece score first."""
    score = {text: s for text, s, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
    found = []
    for order, (text, s) in enumerate(score.items()):
        for cut in range(1, len(text)):
            if text[:cut] in score and text[cut:] in score:
                found.append((-s, order, cut, text))
    return [(text[:cut], text[cut:]) for _, _, cut, text in sorted(found)]


def normalizer(model: PieceModel) -> normalizers.Normalizer:
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    return normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])


def build_tokenizer(model: PieceModel, model_type: int | None = None) -> Tokenizer:
    """A ``tokenizers`` tokenizer with the pieces, ids and rules of the model."""
    if (model_type or model.model_type) == UNIGRAM:
        core = models.Unigram([(t, s) for t, s, _ in model.pieces], model.unk_id, model.byte_fallback)
    else:
        core = models.BPE(
            {t: i for i, (t, _, _) in enumerate(model.pieces)},
            _merges(model),
            unk_token=model.pieces[model.unk_id][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    tok = Tokenizer(core)
    tok.normalizer = normalizer(model)
    users = [AddedToken(t, normalized=False, special=False) for t, _, kind in model.pieces if kind == USER_DEFINED]
    if users:
        tok.add_tokens(users)
    steps = [decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()]
    tok.decoder = decoders.Sequence(steps + ([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []))
    return tok


class Units:
    """Splits a normalised text where no piece can cross.

    Pieces hold the space mark only in front, so a text falls apart before
    each run of marks, and every part is encoded on its own with the same
    result.  A vocabulary that breaks this rule gets the text in one part.
    """

    def __init__(self, model: PieceModel):
        crossing = any(MARK in t.lstrip(MARK) for t, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))
        self._parts = None if crossing else re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
        self._model = model
        self._charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None

    def normalise(self, text: str) -> str:
        """What :func:`normalizer` makes of the text, without the places of
        its characters and so at a fraction of the cost."""
        if self._charsmap:
            text = self._charsmap.normalize_str(text)
        if self._model.squeeze_spaces:
            text = re.sub(" {2,}", " ", text).strip(" ")
        if text and self._model.dummy_prefix:
            text = MARK + text
        return text.replace(" ", MARK)

    def __call__(self, text: str) -> list[str]:
        text = self.normalise(text)
        return self._parts.findall(text) if self._parts else [text] if text else []
