"""Recognize licences by their sentences.

A text is cut into sentences, whose normal form is looked up among known licence sentences.
Other sentences may still state a licence by its name, as in "licensed under ...". The
identifiers found are then matched, in order, against the licence rules. What no rule uses is
reported as a fragment, so that an incomplete, changed or unknown licence is not missed.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import texts

#: Identifiers of known sentences, by their normal form: lower-case letters and digits.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the software": "mit-condition",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd-names",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache-2-text",
    "apache license version 2 0 january 2004": "apache-2-text",
    "gnu general public license version 2 june 1991": "gpl-2-text",
    "gnu general public license version 3 29 june 2007": "gpl-3-text",
    "gnu lesser general public license version 2 1 february 1999": "lgpl-2.1-text",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3-text",
    "gnu affero general public license version 3 19 november 2007": "agpl-3-text",
    "mozilla public license version 2 0": "mpl-2-text",
    "licensed under the apache license version 2 0": "apache-2-notice",
    "licensed under the apache license version 2 0 the license": "apache-2-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "this work is licensed under the gnu general public license version 3": "gpl-3-notice",
    "licensed under the gnu general public license version 3": "gpl-3-notice",
    "this program is free software": "free-software",
    "this library is free software": "free-software",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "all rights reserved": "reserved",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "0bsd-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu "
    "general public license supplemented by the additional permissions listed below": "lgpl-3-text",
    "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or "
    "her rights to the work worldwide under copyright law including all related and neighboring rights to the extent "
    "allowed by law": "cc0-deed",
}
#: Known sentences in which a name stands. A full stop in the name, as in "Inc.", cuts its first part off.
_ENDORSING = "be used to endorse or promote products derived from this software without specific prior written permission"
NAMED_SENTENCES = {
    re.compile(rf"(?:neither the names? of .+ )?nor the names of (?:its|their|the|any) contributors may {_ENDORSING}"): "bsd-names",
    re.compile(rf"the names? of .+ may not {_ENDORSING}"): "bsd-names",
}
#: Licences by the sentences that make them up, in the order in which they are tried.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-2-notice", "apache-compliance", "apache-copy"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-text"]),
    ("GPL-2.0-only", ["gpl-2-text"]),
    ("GPL-3.0-only", ["gpl-3-text"]),
    ("LGPL-2.1-only", ["lgpl-2.1-text"]),
    ("AGPL-3.0-only", ["agpl-3-text"]),
    ("MPL-2.0", ["mpl-2-text"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("All-Rights-Reserved", ["reserved"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("LGPL-3.0-only", ["lgpl-3-text"]),
    ("CC0-1.0", ["cc0-deed"]),
]
#: Licences of the GNU notice "This program is free software: you can redistribute it ...".
GNU_NOTICES = [
    ("GPL-2.0-or-later", "gpl", "general public license", "2"),
    ("GPL-3.0-or-later", "gpl", "general public license", "3"),
    ("LGPL-2.0-or-later", "lgpl", "library general public license", "2"),
    ("LGPL-2.1-or-later", "lgpl", "lesser general public license", "2 1"),
    ("LGPL-3.0-or-later", "lgpl", "lesser general public license", "3"),
    ("AGPL-3.0-or-later", "agpl", "affero general public license", "3"),
]
for _name, _family, _title, _version in GNU_NOTICES:
    # By version, a comma, colon or semicolon stands between the parts; the last two end a piece.
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_title} as published by the free software foundation"
    _later = f"either version {_version} of the license or at your option any later version"
    _id = f"{_family}-{_version.replace(' ', '.')}-later"
    SENTENCES |= {_terms: f"{_family}-terms", _later: f"version-{_version.replace(' ', '.')}-later"}
    SENTENCES |= {f"{_terms} {_later}": _id, f"this program is free software {_terms} {_later}": _id}
    for _parts in ([_id], [SENTENCES[_terms], SENTENCES[_later]]):
        # A program's own name may stand in the first part, which is unknown then.
        RULES += [(_name, ["free-software", *_parts]), (_name, _parts)]
#: Names of licences, without the words "license" and "version".
NAMES = {
    "mit": "MIT", "expat": "MIT", "isc": "ISC", "0bsd": "0BSD", "zlib": "Zlib", "unlicense": "Unlicense",
    "bsd 2 clause": "BSD-2-Clause", "2 clause bsd": "BSD-2-Clause", "simplified bsd": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause", "3 clause bsd": "BSD-3-Clause", "new bsd": "BSD-3-Clause", "modified bsd": "BSD-3-Clause",
    "apache 2": "Apache-2.0", "apache 2 0": "Apache-2.0", "boost software": "BSL-1.0", "boost software 1 0": "BSL-1.0", "bsl 1 0": "BSL-1.0",
    "cc0": "CC0-1.0", "cc0 1 0": "CC0-1.0", "creative commons zero": "CC0-1.0", "creative commons cc0": "CC0-1.0",
}
for _title, _short, _versions in [("mozilla public", "mpl", ["1.1", "2.0"]), ("eclipse public", "epl", ["1.0", "2.0"])]:
    for _version in _versions:
        for _form in {_version.replace(".", " "), _version.removesuffix(".0").replace(".", " ")}:
            NAMES |= {f"{title} {_form}": f"{_short.upper()}-{_version}" for title in (_title, _short)}
for _titles, _short, _versions in [
    (["general public"], "gpl", ["2.0", "3.0"]),
    (["lesser general public", "library general public"], "lgpl", ["2.0", "2.1", "3.0"]),
    (["affero general public"], "agpl", ["3.0"]),
]:
    for _version in _versions:
        for _form in {_version.replace(".", " "), _version.removesuffix(".0").replace(".", " ")}:
            for _title in [*_titles, _short]:
                for _tail, _kind in [("", "only"), *((t, "or-later") for t in (" or later", " or any later", " or at your option any later"))]:
                    NAMES |= {f"{gnu}{_title} {_form}{_tail}": f"{_short.upper()}-{_version}-{_kind}" for gnu in ("", "gnu ")}
for _parts in ["by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"]:
    _long = _parts.replace("by", "attribution").replace("sa", "sharealike").replace("nc", "noncommercial")
    _forms = [f"cc {_parts}", f"creative commons {_parts}"]
    _forms += [f"creative commons {_long.replace('nd', word)}" for word in ("noderivatives", "noderivs")]
    for _version in ["1.0", "2.0", "2.5", "3.0", "4.0"]:
        NAMES |= {f"{form} {_version.replace('.', ' ')}": f"CC-{_parts.upper().replace(' ', '-')}-{_version}" for form in _forms}
RULES += [(name, [name]) for name in dict.fromkeys(NAMES.values())]
NAME_WORDS = max(name.count(" ") + 1 for name in NAMES)
# What stands before the name of a licence that a sentence states.
STATED = re.compile(
    r"\b(?:(released|distributed|redistributed|published|available|provided) under|terms(?: and conditions)? (of)|licensed under|spdx license identifier)\b"
)
# "Licensed under" and an identifier are about licences; the rest only if the word follows.
_BACK = r"(?: (?:the|an?|terms|of))* (?!(?:the|an?|terms|of|this|these|your|such|same|license)\b)"
NAMED = re.compile(_BACK + r"(?:(?!(?:the|an?|this|with|without|is)\b)\w+ ){1,8}?license\b")
NAMED_ALONE = re.compile(_BACK + r"\w")
# What denies the statement that follows it.
DENIED = re.compile(r"\b(?:not|never|cannot|no longer|(?:is|are|was|were|can|may)n t)(?! only\b)(?: \w+){0,2} $")
JOINING = {"a", "an", "and", "both", "either", "of", "or", "terms", "the", "this"}
# Every known sentence has one of these; a text without them is not cut into sentences.
HINT = re.compile(
    "licen[sc]e|redistribut|permission|copyright|reserved|free software|public domain|gpl|cc0|cc[ -]by|creative commons", re.IGNORECASE
)
# Sentences end at a mark before white space or at a line without a letter or digit.
SENTENCE_END = re.compile(r"(?<!\bv)(?<!License-Identifier)[.!?:;]+(?=\s|$)|\n[^\w\n]*\n")


def normal_form(sentence: str) -> str:
    words = re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()
    return re.sub(r"\blicence", "license", words)


def known_sentence(form: str) -> str | None:
    """The identifier of a known sentence, given its normal form."""
    if form in SENTENCES or "endorse" not in form:
        return SENTENCES.get(form)
    return next((name for pattern, name in NAMED_SENTENCES.items() if pattern.fullmatch(form)), None)


def stated_licences(sentence: str) -> list[str]:
    """The licences that a sentence states by name; its normal form if it states an unknown one."""
    form = normal_form(re.sub(r"(?<=\d)\+", " or later", sentence))
    found, unknown = [], False
    for stated in STATED.finditer(form):
        if DENIED.search(form[: stated.start()]):
            continue
        rest = form[stated.end() :]
        words = re.sub(r"\b(?:license|version|v)\b|\bv(?=\d)|(?<=pl)v(?=\d)", " ", rest).split()
        at, before = 0, len(found)
        while at < len(words):
            size = next((n for n in range(NAME_WORDS, 0, -1) if " ".join(words[at : at + n]) in NAMES), 0)
            if size:
                found.append(NAMES[" ".join(words[at : at + size])])
            elif words[at] not in JOINING:
                break
            at += size or 1
        # "The license" or "this license" refers to one that is named elsewhere.
        unknown |= len(found) == before and bool((NAMED if stated[1] or stated[2] else NAMED_ALONE).match(rest))
    return found + [form] * unknown


def sentence_ids(text: str) -> list[str]:
    """The identifiers of a text's licence sentences, in order.

    A sentence may run over several lines. Where it isn't known as a whole, its lines are
    looked up one by one, which finds notices below a line without a full stop. What is not
    known either way may state a licence by name.
    """
    found = []
    if HINT.search(text):
        for sentence in SENTENCE_END.split(text):
            if name := known_sentence(normal_form(sentence)):
                found.append(name)
            elif HINT.search(sentence):
                lines = [(line, known_sentence(normal_form(line))) for line in sentence.split("\n")]
                if any(known for _, known in lines):
                    for line, known in lines:
                        found += [known] if known else stated_licences(line)
                else:
                    found += stated_licences(sentence)
    return found


def match_rules(ids: list[str]) -> tuple[list[str], list[str]]:
    """The licences in a sequence of sentence identifiers, and the identifiers left over."""
    licences, left, at = [], [], 0
    while at < len(ids):
        name, used = next(((n, len(r)) for n, r in RULES if ids[at : at + len(r)] == r), (None, 1))
        if name is None:
            left.append(ids[at])
        elif name not in licences:
            licences.append(name)
        at += used
    return licences, left


def find_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licences``, ``fragments`` and ``sentences``, arrays of strings.

    They are empty for null texts. Existing columns of these names are replaced.
    """

    def scan(text: bytes | None) -> tuple[list[str], list[str], list[str]]:
        ids = sentence_ids(text.decode()) if text else []
        return *match_rules(ids), ids

    names = ["licences", "fragments", "sentences"]
    run = texts.per_text(
        lambda: scan, ", ".join(f"{n} array<string>" for n in names), pa.struct([(n, pa.list_(pa.string())) for n in names])
    )
    return texts.append(docs, run(F.col(text_col)), names)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return find_licences(texts.read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
