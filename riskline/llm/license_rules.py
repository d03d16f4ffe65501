"""The license signatures, in order of precedence.

Titles and passages are patterns over lower-case words joined by one space, so
punctuation does not matter: "GPL-3.0" reads ``gpl 3 0``.  ``~`` stands for an
optional word "version" or letter v before a number.  Each title gives three
signatures: its tag in a source file, a notice that something is licensed
under it, and the bare title.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: Sentences that occur in the text of a license or in its standard notice.
PASSAGES = """
mit: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
isc: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause: neither the name of( the)?( \\S+){1,8} nor the names of its contributors may be used to endorse
gpl: this program is free software( you| it)? can( you)? redistribute it and or modify it under the terms of the gnu general public license
gpl: everyone is permitted to copy and distribute verbatim copies of this license document
lgpl: this library is free software you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
agpl: you can redistribute it and or modify it under the terms of the gnu affero general public license
apache-2.0: you may not use this file except in compliance with the license you may obtain a copy of the license at http(s)? www apache org
apache-2.0: www apache org licenses license 2 0
mpl-2.0: this source code form is subject to the terms of the mozilla public license v 2 0
epl: this program and the accompanying materials are made available under the terms of the eclipse public license
zlib: this software is provided as is without any express or implied warranty in no event will the authors be held liable
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
unlicense: this is free and unencumbered software released into the public domain
wtfpl: everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed
cc0-1.0: the person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0: creativecommons org publicdomain zero 1 0
cc-by-4.0: creativecommons org licenses by 4 0
cc-by-3.0: creativecommons org licenses by 3 0
cc-by-sa-4.0: creativecommons org licenses by sa 4 0
cc-by-sa-3.0: creativecommons org licenses by sa 3 0
cc-by-nc-4.0: creativecommons org licenses by nc 4 0
cc-by-nd-4.0: creativecommons org licenses by nd 4 0
cc-by-nc-sa-4.0: creativecommons org licenses by nc sa 4 0
cc-by-nc-nd-4.0: creativecommons org licenses by nc nd 4 0
proprietary: all rights reserved unauthori[sz]ed copying of this file via any medium is strictly prohibited
"""

#: Names of licenses; of two that fit the same words, the first counts.
TITLES = """
agpl-3.0: gnu affero general public license ~3( 0)?
agpl-3.0: agpl ~3( 0)?
agpl-3.0: agplv3
agpl: gnu affero general public license
lgpl-2.1: gnu lesser general public license ~2 1
lgpl-2.1: lgpl ~2 1
lgpl-3.0: gnu lesser general public license ~3( 0)?
lgpl-3.0: lgpl ~3( 0)?
lgpl-3.0: lgplv3
lgpl-2.0: gnu library general public license ~2( 0)?
lgpl: gnu lesser general public license
lgpl: gnu library general public license
gfdl-1.3: gnu free documentation license ~1 3
gfdl: gnu free documentation license
gpl-3.0: gnu general public license ~3( 0)?
gpl-3.0: gnu gpl ~3( 0)?
gpl-3.0: gpl ~3( 0)?
gpl-3.0: gplv3
gpl-2.0: gnu general public license ~2( 0)?
gpl-2.0: gnu gpl ~2( 0)?
gpl-2.0: gpl ~2( 0)?
gpl-2.0: gplv2
gpl: gnu general public license
gpl: gnu gpl
apache-2.0: apache( software)? license ~2( 0)?
apache-2.0: apache 2 0
apache-1.1: apache( software)? license ~1 1
apache: apache( software)? license
mit-0: mit no attribution
mit: mit licen[sc]e
mit: expat license
x11: x11 license
isc: isc license
bsd-2-clause: bsd 2 clause( license)?
bsd-2-clause: simplified bsd license
bsd-2-clause: freebsd license
bsd-3-clause: bsd 3 clause( license)?
bsd-3-clause: (new|revised|modified) bsd license
bsd-4-clause: bsd 4 clause( license)?
0bsd: zero clause bsd( license)?
bsd: bsd license
mpl-2.0: mozilla public license ~2( 0)?
mpl-2.0: mpl ~2 0
mpl-1.1: mozilla public license ~1 1
mpl: mozilla public license
epl-2.0: eclipse public license ~2( 0)?
epl-1.0: eclipse public license ~1( 0)?
epl: eclipse public license
cddl-1.0: common development and distribution license ~1 0
cddl: common development and distribution license
cpl-1.0: common public license ~1 0
eupl-1.2: european union public licen[sc]e ~1 2
eupl: european union public licen[sc]e
bsl-1.0: boost software license( ~1 0)?
busl-1.1: business source license( ~1 1)?
sspl-1.0: server side public license( ~1)?
elastic-2.0: elastic license ~2( 0)?
artistic-2.0: artistic license ~2( 0)?
artistic: artistic license
zlib: zlib license
unlicense: the unlicense
wtfpl: do what the fuck you want to public license
postgresql: postgresql license
python-2.0: python software foundation license( ~2)?
php-3.01: php license ~3 01
ruby: ruby license
openssl: openssl license
ofl-1.1: sil open font license( ~1 1)?
ofl-1.1: open font license ~1 1
odbl-1.0: open database license( ~1 0)?
odc-by-1.0: open data commons attribution license
pddl-1.0: public domain dedication and license
ogl-3.0: open government licen[sc]e ~3( 0)?
ogl: open government licen[sc]e
openrail: openrail( m)? license
llama: llama( \\d+){0,2} community license
ms-pl: microsoft public license
ms-rl: microsoft reciprocal license
afl-3.0: academic free license ~3 0
osl-3.0: open software license ~3 0
ecl-2.0: educational community license ~2 0
lppl: latex project public license
ncsa: university of illinois ncsa open source license
upl-1.0: universal permissive license
vim: vim license
w3c: w3c software( notice and)? license
cecill-2.1: cecill( free software license agreement)? ~2 1
cc0-1.0: cc0( 1 0)?
cc0-1.0: creative commons zero( ~1 0)?
"""

#: Rights that a Creative Commons license can ask for, short and in full.
CREATIVE_COMMONS = {
    "by-nc-sa": "attribution (non commercial|noncommercial) (share alike|sharealike)",
    "by-nc-nd": "attribution (non commercial|noncommercial) (no derivatives|noderivatives|noderivs)",
    "by-nc": "attribution (non commercial|noncommercial)",
    "by-sa": "attribution (share alike|sharealike)",
    "by-nd": "attribution (no derivatives|noderivatives|noderivs)",
    "by": "attribution",
}
CREATIVE_COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0", None)

#: The three forms of a title, surest first.
FORMS = (
    ("tag", 1.0, "spdx license identifier {}"),
    (
        "notice",
        0.9,
        "(licen[sc]ed|released|distributed|available|published|provided|covered)( \\S+){{0,3}} (under|by)"
        "( the| a| an)?( terms( and conditions)? of)?( the)? {}( licen[sc]e)?",
    ),
    ("title", 0.6, "{}"),
)


@dataclass(frozen=True)
class Signature:
    """One pattern.  ``rank`` is its precedence, from 0 for the highest;
    ``needs`` are the words without which it cannot match."""

    label: str
    form: str
    rank: int
    certainty: float
    pattern: re.Pattern[bytes]
    needs: frozenset[bytes]


def _rows(table: str) -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in table.strip().splitlines()]


def _creative_commons() -> list[tuple[str, str]]:
    rows = []
    for rights, title in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            label = f"cc-{rights}" + (f"-{version}" if version else "")
            number = " ~" + version.replace(".", " ") if version else ""
            rows.append((label, f"cc {rights.replace('-', ' ')}{number}"))
            rows.append((label, f"creative commons {title}{number}"))
    return rows


def _signature(label: str, form: str, rank: int, certainty: float, words: str) -> Signature:
    # Words outside groups and without special characters must be there.
    fixed = re.sub(r"\([^()]*\)", " . ", re.sub(r"\([^()]*\([^()]*\)[^()]*\)", " . ", words)).split(" ")
    needs = frozenset(w.encode() for w in fixed if w.isalnum())
    pattern = re.sub(r"~(\d+)", r"(version )?(v ?)?\1", words)
    return Signature(label, form, rank, certainty, re.compile(f"(?<= ){pattern}(?= )".encode()), needs)


def signatures() -> list[Signature]:
    """All signatures: passages first, then every title as tag, notice and
    bare title."""
    out = [_signature(label, "passage", 0, 1.0, words) for label, words in _rows(PASSAGES)]
    for rank, (form, certainty, frame) in enumerate(FORMS, 1):
        for label, title in _rows(TITLES) + _creative_commons():
            out.append(_signature(label, form, rank, certainty, frame.format(title)))
    return out
