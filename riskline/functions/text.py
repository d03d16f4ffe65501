"""Text helpers: UTF-8 decoding, stable ids and reason families."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(b: Column) -> Column:
    """Decode bytes as UTF-8, turning invalid sequences into U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def is_utf8(b: Column) -> Column:
    """True when the bytes are valid UTF-8; null for null bytes."""
    return F.is_valid_utf8(b.cast("string"))


def uuid_from_md5(text: Column) -> Column:
    """Lowercase hex MD5 of the UTF-8 text, laid out 8-4-4-4-12."""
    h = F.md5(text.cast("binary"))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def reason_family(reason: Column) -> Column:
    """A reason's text before the first '(' (the whole text when none)."""
    return F.substring_index(reason, "(", 1)


def families(reasons: Column) -> Column:
    """The family of each reason of an array, in order."""
    return F.transform(F.coalesce(reasons, F.array().cast("array<string>")), reason_family)


def single_line(text: Column) -> Column:
    """Replace every carriage return and line feed by one space."""
    return F.regexp_replace(text, "[\\r\\n]", " ")
