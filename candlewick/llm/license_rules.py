"""Licences named or quoted in documents, recognised sentence by sentence."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices, by identifier; {name} stands for up to SLOT_WORDS words.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software",
    "mit-name": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
    "and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of {name} nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "bsd-other-names": "Neither the name of {name} nor the names of other contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "bsd-author": "The name of {name} may not be used to endorse or promote products derived from this software "
    "without specific prior written permission",
    "apache-2": "Licensed under the Apache License, Version 2.0",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0 (the License)",
    "apache-comply": "you may not use this file except in compliance with the License",
    "gpl-3-name": "This work is licensed under the GNU General Public License, version 3",
    "gpl-2-notice": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version",
    "gpl-3-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-waiver": "To the extent possible under law, {name} has waived all copyright and related or neighboring rights "
    "to {name}",
    "cc0-deed": "The person who associated a work with this deed has dedicated the work to the public domain by waiving "
    "all of his or her rights to the work worldwide under copyright law, including all related and neighboring rights, "
    "to the extent allowed by law",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Licences as sequences of sentences; where several fit, the first one counts.
RULES = [
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-name",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-other-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-2-notice", "apache-comply")),
    ("Apache-2.0", ("apache-2-notice",)),
    ("Apache-2.0", ("apache-2",)),
    ("GPL-3.0-only", ("gpl-3-name",)),
    ("GPL-2.0-or-later", ("gpl-2-notice",)),
    ("GPL-3.0-or-later", ("gpl-3-notice",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-deed",)),
    ("MPL-2.0", ("mpl-2",)),
]


def normalised(sentence: str) -> str:
    """Lower-case letters and digits, with one space between words."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower())).replace("licence", "license")


def _add(name: str, texts: list[str]) -> None:
    """Sentences that each name a licence by themselves; known ones keep their identifier."""
    known = set(map(normalised, SENTENCES.values()))
    for text in texts:
        if normalised(text) not in known:
            known.add(normalised(text))
            SENTENCES[text] = text
            RULES.append((name, (text,)))


# Creative Commons notices follow one pattern.
for _terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("3.0", "4.0"):
        _name = f"CC {_terms} {_version}"
        SENTENCES[_name] = f"Licensed under {_name}"
        SENTENCES[f"{_name} work"] = f"This work is licensed under {_name}"
        RULES += [(f"CC-{_terms}-{_version}", (key,)) for key in (_name, f"{_name} work")]
_SUBJECTS = ["Licensed", *(f"This {_w} is licensed" for _w in ("work", "article", "book", "content", "document", "dataset"))]
_WORDS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial"}
_PLACES = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
for _terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version, _place in _PLACES.items():
        _words = _WORDS | {"ND": "NoDerivatives" if _version == "4.0" else "NoDerivs"}
        _long = "Creative Commons " + "-".join(_words[_t] for _t in _terms.split("-"))
        _short = f"CC {_terms} {_version}"
        _names = [f"{_a} {_long} {_version}{_p} License" for _a in ("a", "the") for _p in ("", f" {_place}")]
        _names += [f"{_n} ({_short})" for _n in _names] + [_short, f"{_long} {_version} {_place}"]
        _add(f"CC-{_terms}-{_version}", [f"{_s} under {_n}" for _s in _SUBJECTS for _n in _names])
_add("CC0-1.0", [f"{_s} under {_n}" for _s in _SUBJECTS for _n in ("CC0 1.0", "CC0 1.0 Universal", "a CC0 1.0 Universal License")])
# The notices of the GNU licences differ in the subject, the name and the version.
for _id, _gnu, _versions in (("GPL", "", "23"), ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3")):
    for _version in _versions:
        _spdx = f"{_id}-{_version if '.' in _version else _version + '.0'}"
        _notices = [
            f"This {_w} is free software; you can redistribute it and/or modify it under the terms of the GNU {_gnu}General "
            "Public License as published by the Free Software Foundation"
            for _w in ("program", "library", "software", "file")
        ]
        _later = f"version {_version} of the License, or (at your option) any later version"
        _add(f"{_spdx}-or-later", [f"{_n}; {_e}{_later}" for _n in _notices for _e in ("", "either ")])
        _only = [f"{_n}; version {_version} of the License" for _n in _notices]
        _only += [_n.replace("License as", f"License version {_version} as") for _n in _notices]
        _only += [f"{_s} under the GNU {_gnu}General Public License, version {_version}" for _s in _SUBJECTS]
        _add(f"{_spdx}-only", _only)

# The headings of full licence texts.
_add("MIT", ["MIT License", "The MIT License", "The MIT License (MIT)"])
_add("ISC", ["ISC License"])
_add("BSD-2-Clause", ["BSD 2-Clause License"])
_add("BSD-3-Clause", ["BSD 3-Clause License"])
_add("Apache-2.0", ["Apache License Version 2.0, January 2004"])
_add("BSL-1.0", ["Boost Software License - Version 1.0 - August 17th, 2003"])
_add("MPL-2.0", ["Mozilla Public License Version 2.0"])
_add("GPL-2.0-only", ["GNU General Public License Version 2, June 1991"])
_add("GPL-3.0-only", ["GNU General Public License Version 3, 29 June 2007"])
_add("LGPL-2.1-only", ["GNU Lesser General Public License Version 2.1, February 1999"])
_add("LGPL-3.0-only", ["GNU Lesser General Public License Version 3, 29 June 2007"])
_add("AGPL-3.0-only", ["GNU Affero General Public License Version 3, 19 November 2007"])

#: Names of licences as notices write them, in normalised words.
NAMES = {
    "MIT": "mit|expat",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|new bsd|modified bsd",
    "Apache-2.0": "apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?",
    "BSL-1.0": "boost(?: software license)?(?: version)?(?: v?1 0)?",
    "MPL-2.0": "(?:mozilla public license|mpl)(?: version)? ?v?2(?: 0)?",
    "EPL-2.0": "(?:eclipse public license|epl)(?: version)? ?v?2(?: 0)?",
    "CC0-1.0": "(?:creative commons )?cc0(?: 1 0)?(?: universal)?",
}
GNU_NAMES = {"AGPL": "affero ", "LGPL": "(?:lesser|library) ", "GPL": ""}
COMMONS_TERMS = {"BY": "by|attribution", "NC": "nc|non ?commercial", "ND": "nd|no ?deriv(?:ative)?s", "SA": "sa|share ?alike"}

# Short names are also common words, so what follows must show that a licence is meant.
_NEXT = r"(?:(?<=\d)\b|(?=(?: public| open source| software)? license\b| or | and | see |$))"
_NAMED = [(name, re.compile(f"(?:{words}){_NEXT}")) for name, words in NAMES.items()]
_GNU = [
    (short, re.compile(
        rf"(?:gnu )?(?:{short.lower()}|{word}general public license)(?: {short.lower()})?"
        r"(?:(?: license)?(?: version)? ?v?(?P<major>\d)(?: (?P<minor>\d))?)?(?P<later>(?: of the license)? or(?: at your option)?(?: any)? later)?\b"
    ))
    for short, word in GNU_NAMES.items()
]
_TERM = "|".join(COMMONS_TERMS.values())
_COMMONS = re.compile(rf"(?:cc|creative commons)(?P<terms>(?: (?:{_TERM}))+)(?: license)?(?: version)? v?(?P<version>\d \d)\b")
#: What stands before a licence's name in a notice, and between two names.
_UNDER = re.compile(
    r"(?:\b(?:licensed|released|distributed|available|published|provided|shared) (?:to you |as open source )?under|^license(?: is)?) "
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:either )?(?:of )?(?:the |an? )?"
)
_ALSO = re.compile(r"(?:(?: public| open source| software)? license)? (?:and or|or|and) (?:under )?(?:the )?(?:terms of )?(?:the )?")

#: One of these stands in every known sentence and notice; texts without them need no closer look.
CUES = ("license", "licence", "permission", "permitted", "redistribut", "contributors", "copyright", "public domain", "under")
_END = re.compile(r"[.;:!?]+(?=\s|$)|\n|\"[,}]")
_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?\)*"
#: The machine-readable line of source files, with its licence expression.
SPDX_LINE = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)")
SPDX = "spdx:"
NOTICE = "notice:"
SLOT_WORDS = 15

KNOWN = {normalised(text): key for key, text in SENTENCES.items() if "{name}" not in text}
#: Every way in which a known sentence can begin, to tell when a longer stretch may still become one.
BEGINNINGS = {" ".join(words[:n]) for words in map(str.split, KNOWN) for n in range(1, len(words))}
#: Sentences with names in them, as patterns; their first words; and the most words that one can have.
OPEN = {key: [normalised(part) for part in text.split("{name}")] for key, text in SENTENCES.items() if "{name}" in text}
HEADS = tuple(parts[0] for parts in OPEN.values())
BEGINNINGS |= {" ".join(head.split()[:n]) for head in HEADS for n in range(1, len(head.split()) + 1)}
MOST_WORDS = max(len(" ".join(parts).split()) + SLOT_WORDS * (len(parts) - 1) for parts in OPEN.values())
_SLOT = rf" \w+(?: \w+){{0,{SLOT_WORDS - 1}}} "
PATTERNS = {key: re.compile(_SLOT.join(parts).strip()) for key, parts in OPEN.items()}
BY_FIRST = {}
for _rule in RULES:
    BY_FIRST.setdefault(_rule[1][0], []).append(_rule)


def known_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences in a text, in order.

    A sentence may run over several lines and hold marks that often end one, so
    pieces between line ends and such marks are joined as long as a known
    sentence begins with them; the longest match counts.  Other sentences count
    if they say that something is licensed under a licence named there.
    """
    lower = text.lower()
    if not any(cue in lower for cue in CUES):
        return []
    found = []
    for n, part in enumerate(SPDX_LINE.split(text)):
        found += _spdx_names(part) if n % 2 else _sentences(part)
    return found


def _spdx_names(expression: str) -> list[str]:
    """The licences of an expression, without exceptions to them."""
    names = re.split(r"[ \t]+(?:AND|OR)[ \t]+", expression)
    names = [name.split()[0].strip("()") for name in names]
    return [SPDX + name for name in names if name not in ("NONE", "NOASSERTION")]


def _name_at(sentence: str, at: int) -> tuple[str, int] | None:
    """The licence whose name stands at a position of a normalised sentence, and where the name ends."""
    for name, pattern in _NAMED:
        if m := pattern.match(sentence, at):
            return name, m.end()
    if m := _COMMONS.match(sentence, at):
        terms = [t for t, words in COMMONS_TERMS.items() if re.search(rf"\b(?:{words})\b", m["terms"])]
        if terms[0] == "BY":
            return f"CC-{'-'.join(terms)}-{m['version'].replace(' ', '.')}", m.end()
    for short, pattern in _GNU:
        if m := pattern.match(sentence, at):
            # Without a version, any one may be chosen.
            version = f"{m['major']}.{m['minor'] or 0}" if m["major"] else {"LGPL": "2.0"}.get(short, "1.0")
            return f"{short}-{version}-{'or-later' if m['later'] or not m['major'] else 'only'}", m.end()
    return None


def named_licenses(sentence: str, begin: int) -> list[str]:
    """Licences that a normalised sentence names as its subject's, if it starts to say so before ``begin``."""
    found = []
    lead = _UNDER.search(sentence)
    while lead and (found or lead.start() < begin) and (named := _name_at(sentence, lead.end())):
        found.append(named[0])
        lead = _ALSO.match(sentence, named[1])
    return found


def _sentences(text: str) -> list[str]:
    pieces = [p for p in map(normalised, _END.split(text)) if p]
    found, i = [], 0
    while i < len(pieces):
        key, after, joined = None, i + 1, ""
        for k in range(i, len(pieces)):
            joined = f"{joined} {pieces[k]}".strip()
            if joined in KNOWN:
                key, after = KNOWN[joined], k + 1
            named = joined.startswith(HEADS) and joined.count(" ") < MOST_WORDS
            if named and (open_key := next((o for o, p in PATTERNS.items() if p.fullmatch(joined)), None)):
                key, after = open_key, k + 1
                break
            if not named and joined not in BEGINNINGS:
                break
        if key:
            found.append(key)
        elif "under" in pieces[i] or pieces[i].startswith("license"):
            # Names may stand on the next line.
            ways = (named_licenses(" ".join(pieces[i:k]), len(pieces[i])) for k in (i + 1, i + 2))
            found += [NOTICE + name for name in max(ways, key=len)]
        i = after
    return found


def match_rules(sentences: list[str]) -> list[str]:
    """The licences whose rules fit the sequence of identifiers, from left to right."""
    found, i = [], 0
    while i < len(sentences):
        rules = BY_FIRST.get(sentences[i], [])
        name, rule = next((r for r in rules if tuple(sentences[i : i + len(r[1])]) == r[1]), (None, (None,)))
        if sentences[i].startswith((SPDX, NOTICE)):
            name = sentences[i].partition(":")[2]
        if name and name not in found:
            found.append(name)
        i += len(rule)
    return found


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, sentences (identifiers of licence sentences, in order) and licenses of every text.

    Both lists are empty for a null text and for a text without known sentences.
    Rows are scanned one by one, so repeated rows and null ids stay.
    """

    @F.pandas_udf("array<string>")
    def sentences(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(known_sentences)

    @F.pandas_udf("array<string>")
    def licenses(lists: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in lists:
            yield batch.map(lambda found: match_rules(list(found)))

    found = docs.select("doc_id", sentences(F.coalesce("text", F.lit(""))).alias("sentences"))
    return found.withColumn("licenses", licenses("sentences"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return scan(spark.read.parquet(f"{tables}/documents.parquet"))
