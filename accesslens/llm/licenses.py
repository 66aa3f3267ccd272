"""Licence detection by ordered signature rules.

Each licence has a few signatures: its full name, its short name near the
word licence, its SPDX tag, the address of its text, and sentences of its own
wording, as many notices never name their licence. The rules are tried only
where a keyword of theirs occurs. A detection that lies inside a longer
or higher-ranked one is dropped, so "GNU Lesser General Public License" is
not also reported as something shorter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from accesslens.llm.arrays import text_slices

# Phrases that are always reported with all their places.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label | full name | short name. Versions follow a name as "version 2", "v2.0" or "2 0".
LICENCES = """
agpl | gnu affero general public licen[sc]e | agpl
lgpl | gnu (?:lesser|library) general public licen[sc]e | lgpl
gfdl | gnu free documentation licen[sc]e | gfdl
gpl | gnu general public licen[sc]e | gpl
mpl | mozilla public licen[sc]e | mpl
epl | eclipse public licen[sc]e | epl
cpl | common public licen[sc]e | cpl
cddl | common development and distribution licen[sc]e | cddl
apsl | apple public source licen[sc]e | apsl
apache | apache (?:software )?licen[sc]e | apache
bsd-3-clause | (?:new|modified|revised|3 clause) bsd licen[sc]e | bsd 3 clause
bsd-2-clause | (?:simplified|freebsd|2 clause) (?:bsd )?licen[sc]e | bsd 2 clause
bsd-4-clause | (?:original|4 clause) bsd licen[sc]e | bsd 4 clause
bsd | bsd (?:style )?licen[sc]e | bsd
mit-0 | mit no attribution(?: licen[sc]e)? | mit 0
mit | (?:mit|expat|x11) licen[sc]e | mit
isc | (?:isc|internet systems consortium) licen[sc]e | isc
zlib | zlib(?: libpng)? licen[sc]e | zlib
libpng | libpng licen[sc]e | libpng
unlicense | this is free and unencumbered software released into the public domain | unlicense
wtfpl | do what the f\\w* you want to public licen[sc]e | wtfpl
artistic | (?:perl )?artistic licen[sc]e | artistic
boost | boost software licen[sc]e | bsl 1 0
python | python software foundation licen[sc]e | psf
php | php licen[sc]e | php
ruby | ruby licen[sc]e | ruby
postgresql | postgresql licen[sc]e | postgresql
openssl | openssl licen[sc]e | openssl
ofl | sil open font licen[sc]e | ofl
eupl | european union public licen[sc]e | eupl
upl | universal permissive licen[sc]e | upl
ms-pl | microsoft public licen[sc]e | ms pl
ms-rl | microsoft reciprocal licen[sc]e | ms rl
ncsa | (?:university of illinois )?ncsa(?: open source)? licen[sc]e | ncsa
osl | open software licen[sc]e | osl
afl | academic free licen[sc]e | afl
ecl | educational community licen[sc]e | ecl
sspl | server side public licen[sc]e | sspl
busl | business source licen[sc]e | busl
elastic | elastic licen[sc]e | elastic
odbl | open (?:data commons open )?database licen[sc]e | odbl
odc-by | open data commons attribution licen[sc]e | odc by
pddl | public domain dedication and licen[sc]e | pddl
vim | vim licen[sc]e | vim
tcl | tcl tk licen[sc]e | tcl
w3c | w3c (?:software notice and )?licen[sc]e | w3c
lppl | latex project public licen[sc]e | lppl
cecill | cecill(?: free software)? licen[sc]e | cecill
cc-by-nc-sa | creative commons attribution non ?commercial share ?alike | cc by nc sa
cc-by-nc-nd | creative commons attribution non ?commercial no ?deriv\\w* | cc by nc nd
cc-by-nc | creative commons attribution non ?commercial | cc by nc
cc-by-sa | creative commons attribution share ?alike | cc by sa
cc-by-nd | creative commons attribution no ?deriv\\w* | cc by nd
cc-by | creative commons attribution | cc by
cc0 | (?:creative commons zero|cc0 1 0 universal) | cc0
openrail | open(?: and)? responsible ai licen[sc]e | openrail
copyright | copyright (?:c |holder )?(?:19|20)\\d\\d | copyright c
"""

# label | sentence of the licence's grant, conditions or disclaimer, or an address of its text.
WORDINGS = """
mit | deal in the software without restriction
mit | above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0 | deal in the software without restriction (?:\\S+ ){1,40}furnished to do so the software is provided as is
ncsa | deal with the software without restriction
bsd | redistributions of source code must retain the above copyright notice
bsd | redistributions in binary form must reproduce the above copyright notice
bsd | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | neither the names? of (?:\\S+ ){1,25}may be used to endorse or promote products derived from this software
bsd-4-clause | advertising materials mentioning features or use of this software must display the following acknowledge?ment
isc | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
0bsd | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software
hpnd | permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted
postgresql | for any purpose without fee and without a written agreement is hereby granted
zlib | origin of this software must not be misrepresented
zlib | altered source versions must be plainly marked as such
boost | free of charge to any person or organization obtaining a copy of the software and accompanying documentation
apache | you may not use this file except in compliance with the license
apache | perpetual worldwide non exclusive no charge royalty free irrevocable (?:copyright|patent|except as stated)
gpl | our general public licenses are designed to make sure that you have the freedom
gpl | you may convey verbatim copies of the program s source code as you receive it
gpl | you may copy and distribute verbatim copies of the program s source code as you receive it
agpl | must prominently offer all users interacting with it remotely through a computer network
lgpl | you may copy and distribute verbatim copies of the library s complete source code as you receive it
lgpl | convey a combined work under terms of your choice
gfdl | with no invariant sections
mpl | if a copy of the mpl was not distributed with this file
unlicense | anyone is free to copy modify publish use compile sell or distribute this software
wtfpl | you just do what the f\\w* you want to
artistic | state the conditions under which a package may be copied
ofl | free of charge to any person obtaining a copy of the font software
ofl | must not be distributed under any other license the requirement for fonts to remain under this license
openssl | includes software developed by the openssl project for use in the openssl toolkit
php | includes php software freely available from
busl | make non production use of the licensed work
sspl | make the functionality of the program or a modified version available to third parties as a service
elastic | may not provide the software to third parties as a hosted or managed service
json | the software shall be used for good not evil
beerware | if we meet some day and you think this stuff is worth it you can buy me a beer
cc0 | waived all copyright and related or neighbou?ring rights
cc-by | you must give appropriate credit provide a link to the license and indicate if changes were made
cc-by-sa | you must distribute your contributions under the same license as the original
cc-by-nc | you may not use the material for commercial purposes
cc-by-nd | build upon the material you may not distribute the modified material
gutenberg | at no cost and with almost no restrictions whatsoever
ogl | open government licen[sc]e
public-domain | (?:placed|released|dedicated|is) (?:in|into|to) the public domain
proprietary | proprietary and confidential
proprietary | confidential and proprietary
proprietary | unauthori[sz]ed copying of this (?:file|software|document)
proprietary | no part of this (?:book|publication|work|document|software) may be reproduced
gpl | gnu org (?:licenses|copyleft) gpl
lgpl | gnu org (?:licenses|copyleft) (?:lgpl|lesser)
agpl | gnu org licenses agpl
gfdl | gnu org (?:licenses|copyleft) fdl
apache | apache org licenses license
mpl | mozilla org(?: en us)? mpl
epl | eclipse org (?:legal|org documents) epl
boost | boost org license 1 0
ofl | scripts sil org ofl
unlicense | unlicense org
cc-by | creativecommons org licenses by
cc-by-sa | creativecommons org licenses by sa
cc-by-nd | creativecommons org licenses by nd
cc-by-nc | creativecommons org licenses by nc
cc-by-nc-sa | creativecommons org licenses by nc sa
cc-by-nc-nd | creativecommons org licenses by nc nd
cc0 | creativecommons org publicdomain zero
public-domain | creativecommons org publicdomain mark
"""

# Reserved rights mean a proprietary text only where no licence grants any; many licences begin with these words.
RESERVED = "all rights reserved"
NO_LICENCE = {"proprietary", "copyright"}

# How a licence may be named, from the surest signature to the loosest, and the keyword to look for first.
SIGNATURES = (
    (1.0, "spdx", "spdx license identifier {short}"),
    (1.0, "org licen", "(?:opensource|spdx) org licen[sc]es? {short}"),
    (1.0, "", "{name}"),
    (0.9, "{short}", "licensed under (?:the )?(?:terms of )?(?:the )?{short}"),
    (0.9, "{short}", "(?:released|distributed|published|available) under (?:the )?{short}"),
    (0.8, "{short}", "{short} (?:v|version )?\\d(?: \\d)?"),
    (0.8, "{short}", "{short} licen[sc]ed?"),
)
VERSION = r"(?: (?:v|version )?\d(?: \d)?)?"
ALWAYS_WORDS = re.compile(r"[a-z0-9]{2,}")


class Rule(NamedTuple):
    """A signature: its rank (lower wins), label, certainty and pattern."""

    rank: int
    label: str
    certainty: float
    pattern: re.Pattern[bytes]


def _rows(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in table.strip().splitlines()]


def _longest_word(pattern: str) -> str:
    """The longest word that every match has: one that stands outside any group or optional part."""
    fixed = re.sub(r"\([^()]*\)\??|\[[^]]*\]|\w*\\\w\S*|\S\?", " ", pattern.replace("licen[sc]e", " "))
    return max(ALWAYS_WORDS.findall(fixed), key=len, default="licen")


def licence_rules() -> list[tuple[str, Rule]]:
    """All rules in order, each with the keyword that must occur for it to match."""
    forms = [(label, certainty, keyword.format(short=short), form.format(name=name, short=short))
             for certainty, keyword, form in SIGNATURES for label, name, short in _rows(LICENCES)]
    forms += [(label, 1.0, "", wording) for label, wording in _rows(WORDINGS)]
    forms.append(("proprietary", 0.5, "", RESERVED))
    return [(keyword or _longest_word(form), Rule(rank, label, certainty, re.compile(
        rf"(?<![^ ]){form}{VERSION}(?![^ ])".encode()))) for rank, (label, certainty, keyword, form) in enumerate(forms)]


def _word_bytes() -> bytes:
    """Translates A-Z to a-z, keeps digits, letters and non-ASCII bytes, and blanks the rest."""
    return bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256))


class LicenceScanner:
    """Finds licence signatures in texts reduced to lower-case words with single blanks."""

    def __init__(self) -> None:
        self.rules: dict[str, list[Rule]] = {}
        for keyword, rule in licence_rules():
            self.rules.setdefault(keyword, []).append(rule)
        self.keywords = ahocorasick.Automaton()
        for keyword in self.rules:
            self.keywords.add_word(keyword, keyword)
        self.keywords.make_automaton()

    def detect(self, words: bytes) -> list[tuple[int, int, Rule]]:
        """The detections (start, end, rule) that no longer or higher-ranked one contains."""
        present = {keyword for _, keyword in self.keywords.iter(words.decode("latin-1"))}
        found = [(m.start(), m.end(), rule) for keyword in present for rule in self.rules[keyword]
                 for m in rule.pattern.finditer(words)]
        found.sort(key=lambda x: (x[0], -x[1], x[2].rank))
        kept, reach = [], -1
        for start, end, rule in found:
            if end > reach:
                kept.append((start, end, rule))
                reach = end
        if any(rule.label not in NO_LICENCE for _, _, rule in kept):
            kept = [x for x in kept if not words.startswith(RESERVED.encode(), x[0])]
        return kept


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and labels of every row of ``docs`` (doc_id, text).

    ``n_base``, ``first_word`` and ``last_word`` count and place the base
    phrases in words from 0 (null without any), ``labels`` has the labels of
    all detections, and ``score`` is the certainty of the surest one. Null
    texts count as empty and have no labels.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, table = LicenceScanner(), _word_bytes()
        phrases = {f" {phrase} ".encode(): label for phrase, label in BASE_PHRASES.items()}
        for rows, data, offsets in text_slices(batches):
            lowered = data.tobytes().translate(table)
            out = []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                words = lowered[a:b].split()
                line = b" " + b" ".join(words) + b" "
                places, base = [], set()
                for phrase, label in phrases.items():
                    at = line.find(phrase)
                    while at >= 0:
                        places.append(at)
                        base.add(label)
                        at = line.find(phrase, at + 1)
                found = scanner.detect(line)
                labels = base | {rule.label for _, _, rule in found}
                score = max([rule.certainty for _, _, rule in found] + [1.0] * bool(base), default=0.0)
                spots = [line.count(b" ", 0, at) for at in (min(places), max(places))] if places else [None, None]
                out.append((len(words), len(places), *spots, ",".join(sorted(base)), ",".join(sorted(labels)), score))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], *(pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence detections of every document."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
