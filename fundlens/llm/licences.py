"""Find licence texts and notices by the sentences they are made of.

Sentences are normalised and looked up among known licence sentences, or
matched with patterns that leave room for holders, works and versions; the
identifiers found in a text are then matched against licence rules, each an
ordered sequence of identifiers. Sentences that are not known may stand
between two parts of a rule, up to ``MAX_GAP`` of them. A long licence is known
by its dated title and reaches to the end of its terms where that is marked.
SPDX lines are read as expressions and may name any licence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.common import corpus_table

MAX_GAP = 3

#: Licence sentences by identifier, as the licences and their usual notices state them.
SENTENCES = {
    "mit-name": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License",
                 "MIT License", "This project is licensed under the MIT License",
                 "Distributed under the MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or "
                   "substantial portions of the Software"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution"],
    "bsd-names": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission"],
    "apache-name": ["Licensed under the Apache License, Version 2.0", "Licensed under the Apache License 2.0",
                    "Released under the Apache License, Version 2.0",
                    "Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "apache-use": ["you may not use this file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at"],
    "gpl3-name": ["This work is licensed under the GNU General Public License, version 3",
                  "Licensed under the GNU General Public License, version 3",
                  "Licensed under the GNU General Public License v3.0",
                  "Released under the GNU General Public License, version 3"],
    "gpl-redistribute": ["This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either version "
                         "3 of the License, or (at your option) any later version"],
    "gpl-copy": ["You should have received a copy of the GNU General Public License along with this program"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
              "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}

#: Ordered rules: licence, form, identifiers. Where several match at a place, the longest wins.
RULES = [
    ("MIT", "notice", ["mit-name"]), ("MIT", "text", ["mit-grant", "mit-notice"]),
    ("MIT", "text", ["mit-name", "mit-grant", "mit-notice"]), ("ISC", "text", ["isc-grant"]),
    ("BSD-2-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", "text", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("Apache-2.0", "notice", ["apache-name"]), ("Apache-2.0", "header", ["apache-name", "apache-use", "apache-copy"]),
    ("GPL-3.0-only", "notice", ["gpl3-name"]), ("GPL-3.0-or-later", "header", ["gpl-redistribute"]),
    ("GPL-3.0-or-later", "header", ["gpl-redistribute", "gpl-copy"]),
    ("CC-BY-4.0", "notice", ["cc-by"]), ("CC-BY-SA-4.0", "notice", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", "notice", ["cc-by-nc"]),
]

_VERSION = r"(?: version| v)? ?(?P<major>\d)(?: (?P<minor>\d))?"
_LATER = r"(?P<later> or (?:at your option )?(?:any )?(?:later|newer|greater)(?: versions?)?)?"
_GNU = r"(?:gnu )?(?P<gnu>affero |lesser |library )?general public licen[sc]e"
#: Names of licences in normalised words, and their identifiers; {v} stands for the version.
NAMES = [
    (rf"{_GNU}(?: (?:gpl|lgpl|agpl))?{_VERSION}(?: of the licen[sc]e)?(?: only)?{_LATER}", "GNU"),
    (rf"(?:gnu )?(?P<short>[al]?gpl){_VERSION}(?: only)?{_LATER}(?: licen[sc]e)?", "GNU"),
    (r"(?:creative commons attribution|(?:creative commons )?cc by)(?P<parts>(?: (?:share ?alike|sa|non ?commercial|nc|"
     r"no ?deriv(?:ative)?s|nd))*)(?: licen[sc]e)?(?: version| v)? ?(?P<major>\d) (?P<minor>\d)"
     r"(?: (?:international|unported|generic))?(?: public)?(?: licen[sc]e)?", "CC"),
    (r"(?:creative commons )?(?:cc0|zero)(?: v?1 0)?(?: universal)?(?: public domain dedication)?(?: licen[sc]e)?", "CC0-1.0"),
    (rf"(?:mozilla public licen[sc]e|mpl)(?: mpl)?{_VERSION}", "MPL-{v}"),
    (rf"(?:eclipse public licen[sc]e|epl)(?: epl)?{_VERSION}", "EPL-{v}"),
    (rf"apache(?: software)?(?: licen[sc]e)?{_VERSION}(?: licen[sc]e)?", "Apache-{v}"),
    (rf"boost software licen[sc]e{_VERSION}", "BSL-{v}"), (rf"artistic licen[sc]e{_VERSION}", "Artistic-{v}"),
    (rf"(?:common development and distribution licen[sc]e|cddl)(?: cddl)?{_VERSION}", "CDDL-{v}"),
    (rf"(?:european union public licen[sc]e|eupl)(?: eupl)?{_VERSION}", "EUPL-{v}"),
    (r"(?:(?:2|two) clause bsd|(?:simplified|freebsd) bsd|bsd (?:2|two) clause)(?: licen[sc]e)?", "BSD-2-Clause"),
    (r"(?:(?:3|three) clause bsd|(?:new|modified|revised) bsd|bsd (?:3|three) clause)(?: licen[sc]e)?", "BSD-3-Clause"),
    (r"(?:mit|expat) licen[sc]e(?: mit)?", "MIT"), (r"isc licen[sc]e(?: isc)?", "ISC"), (r"zlib licen[sc]e", "Zlib"),
    (r"unlicen[sc]e", "Unlicense"),
]
_LEAD = (r"(?:(?:this|these|the|all|our|it)(?: \w+){0,7}? (?:is|are) |you may (?:use|copy|redistribute)(?: \w+){0,5}? )?"
         r"(?:also |dual |hereby |made )*(?:licen[sc]ed|released|distributed|available|published|provided|covered)"
         r"(?: \w+ly)? (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?")
_DATE = r"(?: \d{1,2})? (?:january|february|march|april|may|june|july|august|september|october|november|december) \d{4}"
_GNU_HEADER = (r"(?:\w+ ){1,8}free software you can redistribute it and or modify it under the terms of (?:version "
               r"(?P<major>\d)(?: (?P<minor>\d))? of )?the ")
#: Whole sentences by pattern: form, pattern, identifier as in ``NAMES``.
_FORMS = [
    *[("notice", f"(?:{_LEAD}|the )?{name}(?: the licen[sc]e)?", licence) for name, licence in NAMES],
    *[("text", f"{name}{_DATE}", licence) for name, licence in NAMES if "<major>" in name],
    ("header", rf"{_GNU_HEADER}{_GNU} as published by the free software foundation", "GNU"),
    ("header", _GNU_HEADER.replace("<major>", "<early>").replace("<minor>", "<early_minor>")
     + rf"{_GNU}(?: as published by the free software foundation)?(?: either)?{_VERSION}(?: of the licen[sc]e)?{_LATER}"
     r"(?: as published by the free software foundation)?", "GNU"),
    ("header", rf"this source code form is subject to the terms of the mozilla public licen[sc]e{_VERSION}", "MPL-{v}"),
    ("header", rf"this program and the accompanying materials are made available under the terms of the eclipse public "
     rf"licen[sc]e{_VERSION}(?: which (?:accompanies this distribution|is available at(?: \w+){{1,9}}))?", "EPL-{v}"),
    ("text", r"this is free and unencumbered software released into the public domain", "Unlicense"),
    ("notice", r"to the extent possible under law (?:\w+ ){1,20}waived all copyright and related or neighbou?ring rights to"
     r"(?: \w+){1,20}", "CC0-1.0"),
]
PATTERNS = [(form, re.compile(pattern), licence) for form, pattern, licence in _FORMS]
#: Sentences with a slot that are parts of rules.
SLOTS = [
    ("bsd-names", re.compile(r"(?:neither the names? of (?:\w+ ){1,20}nor the names of (?:\w+ ){1,4}may|"
                             r"the names? of (?:\w+ ){1,20}may not) be used to endorse or promote products derived from "
                             r"this software without (?:specific )?prior (?:written )?permission(?: \w+){0,6}")),
    ("isc-grant", re.compile(r"permission to use copy modify and (?:or )?distribute this software for any purpose with or "
                             r"without fee is hereby granted provided that the above copyright notice and this permission "
                             r"notice appear in all copies")),
    ("gpl-copy", re.compile(r"you should have received a copy of the gnu (?:\w+ )?general public licen[sc]e along with "
                            r"(?:\w+ ?){1,4}")),
    ("end", re.compile(r"end of terms and conditions")),
]

#: Every known sentence holds one of these; finding plain words is much faster than a pattern of them all.
CLUES = ["license", "licence", "permission", "redistribut", "copyright notice", "cc by", "cc-by", "cc0", "gpl", "public domain",
         "bsd", "apache", "all copyright and related", "terms and conditions"]
_SHORT_CLUE = re.compile(r"\b[me]pl\b")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(?P<terms>[^\r\n]*)", re.I)
_TERM = re.compile(r"[\s(]*(?P<name>[A-Za-z0-9](?:[\w.:-]*\w)?\+?)(?:\s+WITH\s+[\w.-]*\w)?"
                   r"(?P<more>[\s)]*\s(?:AND|OR)\s)?", re.I)
_NOISE = re.compile(r"[\W_]+")


_FULL_STOP = re.compile(r"\w{2}[.!?]\s*\Z")
_BULLET = re.compile(r"^(?:\d|[a-z])\s(?=\w{3})")


def plain_words(line: str) -> str:
    """Lower-case words and numbers only."""
    return _NOISE.sub(" ", line.lower()).strip()


def normalise(sentence: str) -> str:
    """The plain words of a sentence, without the bullet that may open a clause."""
    return _BULLET.sub("", plain_words(sentence))


def has_clue(text: str) -> bool:
    lower = text.lower()
    return any(clue in lower for clue in CLUES) or _SHORT_CLUE.search(lower) is not None


KNOWN = {normalise(sentence): name for name, forms in SENTENCES.items() for sentence in forms}


def licence_name(licence: str, parts: dict[str, str | None]) -> str:
    """Identifier of a licence from the version and variant that its name states."""
    version = f"{parts.get('major')}.{parts.get('minor') or 0}"
    if licence == "GNU":
        kind = parts.get("short") or {"affero ": "agpl", "lesser ": "lgpl", "library ": "lgpl"}.get(parts.get("gnu"), "gpl")
        return f"{kind.upper()}-{version}-{'or-later' if parts.get('later') else 'only'}"
    if licence == "CC":
        own = parts["parts"].replace(" ", "")
        own = re.sub("noncommercial", "nc", re.sub("sharealike", "sa", re.sub("noderiv(ative)?s", "nd", own)))
        return "-".join(["CC-BY", *(part.upper() for part in ("nc", "nd", "sa") if part in own), version])
    return licence.replace("{v}", version)


def identify(words: str) -> str | tuple[str, str] | None:
    """Part of a rule that a normalised sentence is, or the licence and form that it states by itself."""
    if words in KNOWN:
        return KNOWN[words]
    for name, pattern in SLOTS:
        if pattern.fullmatch(words):
            return name
    for form, pattern, licence in PATTERNS:
        if match := pattern.fullmatch(words):
            return licence_name(licence, match.groupdict()), form
    return None


_SORTED = sorted(KNOWN)
_OPEN = regex.compile("|".join(f"(?:{pattern.pattern})" for pattern in [*(p for _, p in SLOTS), *(p for _, p, _ in PATTERNS)]))


def may_go_on(words: str) -> bool:
    """Whether a known sentence begins with these normalised words."""
    at = bisect_left(_SORTED, words)
    return (at < len(_SORTED) and _SORTED[at].startswith(words)) or _OPEN.fullmatch(words, partial=True) is not None


#: The same for the first letters of a sentence; most sentences end here.
may_begin = lru_cache(1 << 16)(may_go_on)


@dataclass
class Match:
    licence: str
    form: str
    start: int
    end: int


def sentences(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each sentence and of each line, so that wrapped texts and lone notices both count."""
    at = 0
    for part in re.split(r"(?<=[.!?;:])(?=\s)|(\n)", text):
        if part:
            yield at, at + len(part)
            at += len(part)


def spdx_matches(text: str) -> Iterator[Match]:
    """Every licence that an SPDX line names; exceptions belong to their licence."""
    for line in _SPDX.finditer(text):
        at, found = line.start("terms"), []
        while term := _TERM.match(text, at, line.end()):
            found.append(term["name"])
            at = term.end() if term["more"] else term.end("name")
            if not term["more"]:
                break
        yield from (Match(name, "spdx", line.start(), at) for name in dict.fromkeys(found))


def licence_matches(text: str) -> list[Match]:
    """Licences stated in a whole text, in order, each with the characters it covers."""
    if not has_clue(text):
        return []
    spans = [(a, b, words) for a, b in sentences(text) if (words := plain_words(text[a:b]))]
    clues = [has_clue(words) for _, _, words in spans]
    found: list[tuple[int, int, str | tuple[str, str]]] = []  # first and last span, identifier
    i = 0
    while i < len(spans):
        joined, hit, name, clue = "", None, None, False
        hopeful = may_begin(_BULLET.sub("", spans[i][2][:12]))
        for j in range(i, len(spans) if hopeful else i):  # a wrapped sentence covers several lines
            joined = f"{joined} {spans[j][2]}" if joined else _BULLET.sub("", spans[j][2])
            clue = clue or clues[j]
            if clue and (known := identify(joined)):
                hit, name = j, known
            if not may_go_on(joined) or (hit == j and _FULL_STOP.search(text, *spans[j][:2])):
                break
        if hit is not None:
            found.append((i, hit, name))
            i = hit
        i += 1
    result, k = [], 0
    while k < len(found):
        best = None
        if isinstance(found[k][2], tuple):
            licence, form = found[k][2]
            best = (licence, form, 1)
            if form == "text":  # a long licence quotes notices of its own before its end
                later = (n for n in range(k + 1, len(found)) if found[n][2] == "end" or found[n][2][1:] == ("text",))
                end = next(later, k)
                best = (licence, form, end - k + 1 if found[end][2] == "end" else 1)
            elif form == "header" and k + 1 < len(found) and found[k + 1][2] == "gpl-copy" \
                    and found[k + 1][0] - found[k][1] <= MAX_GAP + 1:
                best = (licence, form, 2)
        for licence, form, rule in RULES:
            own = found[k: k + len(rule)]
            near = all(b[0] - a[1] <= MAX_GAP + 1 for a, b in zip(own, own[1:]))
            if [f[2] for f in own] == rule and near and (best is None or len(rule) > best[2]):
                best = (licence, form, len(rule))
        if best:
            first, last = spans[found[k][0]], spans[found[k + best[2] - 1][1]]
            lead = len(text[first[0]:first[1]]) - len(text[first[0]:first[1]].lstrip())
            result.append(Match(best[0], best[1], first[0] + lead, last[1]))
        k += best[2] if best else 1
    return sorted([*result, *spdx_matches(text)], key=lambda m: m.start)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence statement: (id, licence, form, start, end), in code points of the text.

    Whole texts are read. Null, blank and licence-free texts give no row.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(key, m.licence, m.form, m.start, m.end) for key, text in zip(frame["id"], frame["text"])
                    for m in licence_matches(text)]
            yield pd.DataFrame(rows, columns=["id", "licence", "form", "start", "end"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInPandas(run, f"id {kind}, licence string, form string, start long, end long")
            .withColumnRenamed("id", id_col))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence statement in every document."""
    return scan_licences(corpus_table(spark, tables_dir, "documents"))
