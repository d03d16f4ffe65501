"""Personal data in texts, found from anchors.

One Aho-Corasick pass finds the places where personal data can begin or lie:
at-signs, plus signs, digits, address schemes and identifier cues.  A small
parser for each kind then expands the anchor to its exact boundaries and
validates what it found.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.common import map_batches

#: Kinds in reporting order; the first four are the base kinds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account", "secret")

DIGITS = "0123456789"
#: Schemes whose address names a person; web addresses count when they carry a user name.
PERSONAL_SCHEMES = ("mailto:", "tel:", "sip:")
ACCOUNT_CUES = ("iban", "account", "acct", "ssn", "passport")
SECRET_CUES = ("token", "secret", "password", "passwd", "api_key", "apikey", "api-key")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT_RUN = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PERSON_ADDRESS = re.compile(r"[A-Za-z0-9.+_%@-]{3,}")
USER_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
#: After a cue: an optional word such as "no", a separator, then the value.
ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|id))? ?[:=#] ?([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})", re.IGNORECASE)
SECRET = re.compile(r"""["']? ?[:=] ?["']?([A-Za-z0-9_+/.=-]{12,})""")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


def luhn(digits: str) -> bool:
    """The check sum of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def valid_account(value: str, cue: str) -> bool:
    """An IBAN must pass its check sum; other numbers need six digits."""
    plain = re.sub("[ -]", "", value).upper()
    if cue == "iban":
        moved = plain[4:] + plain[:4]
        return bool(IBAN.fullmatch(plain)) and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1
    return sum(c.isdigit() for c in plain) >= 6


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for mark in "@+" + DIGITS:
        automaton.add_word(mark, (mark if mark in "@+" else "digit", mark))
    automaton.add_word("://", ("web", "://"))
    for kind, cues in (("scheme", PERSONAL_SCHEMES), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(form, (kind, cue))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in code points, by kind and place.

    For each base kind the candidates are the leftmost ones that do not
    overlap; one that fails its validation is dropped and not tried again.
    """
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the last candidate of each kind ended

    def keep(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (anchor, cue) in _anchors().iter(text):
        at = last + 1 - len(cue)
        if anchor == "digit":
            if at >= done["ip"]:
                m = IP.match(text, at)
                if m:
                    keep("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
                else:
                    done["ip"] = DIGIT_RUN.match(text, at).end()
            if at >= done["card"]:
                m = CARD.match(text, at)
                if m:
                    number = m[0].replace(" ", "").replace("-", "")
                    keep("card", at, m.end(), 13 <= len(number) <= 19 and luhn(number))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in LOCAL:
                start -= 1
            m = DOMAIN.match(text, at + 1) if start < at else None
            if m:
                keep("email", start, m.end())
        elif anchor == "+":
            m = PHONE.match(text, at) if at >= done["phone"] else None
            if m:
                keep("phone", at, m.end(), 9 <= sum(c in DIGITS for c in m[0]) <= 15)
        elif anchor in ("web", "scheme"):
            m = (USER_ADDRESS if anchor == "web" else PERSON_ADDRESS).match(text, last + 1)
            if m and last + 1 >= done["address"]:
                keep("address", last + 1, m.end())
        elif at >= done[anchor]:
            m = (ACCOUNT if anchor == "account" else SECRET).match(text, last + 1)
            if m:
                mixed = any(c in DIGITS for c in m[1])
                keep(anchor, m.start(1), m.end(1), valid_account(m[1], cue) if anchor == "account" else mixed)
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the personal data of every whole text.

    Returns ``id_col`` and ``spans``, an array of (kind, start, end) ordered
    by kind and start; ends are exclusive.  Null and empty texts have no
    spans.  Rows are treated one by one, so repeated rows stay.
    """

    def find(batch: pa.RecordBatch) -> dict:
        spans = [find_spans(t or "") for t in batch["text"].to_pylist()]
        return {
            "id": batch["id"],
            "spans": [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans],
        }

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    schema = "id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    return map_batches(rows, schema, find).withColumnRenamed("id", id_col)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
