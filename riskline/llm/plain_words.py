"""Words of whole texts as bytes: runs of letters, digits and characters
beyond ASCII, with A to Z in lower case."""

from __future__ import annotations

_FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; a null text has none."""
    return (text or b"").translate(_FOLDED).split()
