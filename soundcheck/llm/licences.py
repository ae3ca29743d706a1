"""Recognising licence statements in texts, sentence by sentence.

Texts are read by paragraph, normalised to letters and digits in lower case, which also drops
comment marks.  Known licence sentences are looked for from each start of a line or sentence to
any later end of one, so it does not matter where lines are wrapped.  What is found becomes a sequence of identifiers, in which
ordered rules are matched: the first rule that fits from a sentence on names the licence, so
rules for whole licence texts stand before those for single sentences.

Other sentences between those of a statement are passed over, up to ``GAP`` of them.  Null and
empty texts hold no statement.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.llm.shared import keyed_texts, real_id

#: Sentences that may stand between two sentences of one statement.
GAP = 3

#: Identifier and pattern of normalised licence sentences.  A group in the pattern is a version.
#: A space also stands for a line's end.  After ``...`` comes the known ending of a long sentence;
#: without it the sentence goes on to the end of its line.
SENTENCES = [
    ("apache", r"(?:this (?:work|file|software|project|code) is )?licen[sc]ed under the apache (?:software )?licen[sc]e(?: version)? ([\d ]+)(?: the license)?"),
    ("apache-comply", r"you may not use this file except in compliance with the license"),
    ("apache-copy", r"you may obtain a copy of the license at[^\n]*"),
    ("apache-basis", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("mit", r"(?:(?:this (?:work|file|software|project|code) is )?(?:released|licen[sc]ed|distributed|available) under the (?:terms of the )?)?(?:the )?mit licen[sc]e"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction ... following conditions"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("as-is", r"the software is provided as is without warranty of any kind express or implied ... noninfringement"),
    ("isc-grant", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that ... in all copies"),
    ("bsd", r"(?:this (?:work|file|software|project|code) is )?(?:released|licen[sc]ed|distributed) under the (?:terms of the )?(?:([23]) clause )?bsd licen[sc]e"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-source", r"(?:1 )?redistributions of source code must retain the above copyright notice ... following disclaimer"),
    ("bsd-binary", r"(?:2 )?redistributions in binary form must reproduce the above copyright notice ... with the distribution"),
    ("bsd-names", r"(?:3 )?neither the name of .*? may be used to endorse or promote products derived from this software ... written permission"),
    ("gpl-later", r"(?:this (?:work|file|software|project|program|library|code) is )?(?:released|licen[sc]ed|distributed|available) under (?:the )?(?:terms of the )?(?:gnu general public licen[sc]e|(?:gnu )?gpl)(?: version| v)? ?([\d ]+)or (?:any )?later(?: version)?"),
    ("lgpl-later", r"(?:this (?:work|file|software|project|program|library|code) is )?(?:released|licen[sc]ed|distributed|available) under (?:the )?(?:terms of the )?(?:gnu (?:lesser|library) general public licen[sc]e|(?:gnu )?lgpl)(?: version| v)? ?([\d ]+)or (?:any )?later(?: version)?"),
    ("agpl-later", r"(?:this (?:work|file|software|project|program|library|code) is )?(?:released|licen[sc]ed|distributed|available) under (?:the )?(?:terms of the )?(?:gnu affero general public licen[sc]e|(?:gnu )?agpl)(?: version| v)? ?([\d ]+)or (?:any )?later(?: version)?"),
    ("gpl", r"(?:this (?:work|file|software|project|program|library|code) is )?(?:released|licen[sc]ed|distributed|available) under (?:the )?(?:terms of the )?(?:gnu general public licen[sc]e|(?:gnu )?gpl)(?: version| v)? ?([\d ]*)"),
    ("lgpl", r"(?:this (?:work|file|software|project|program|library|code) is )?(?:released|licen[sc]ed|distributed|available) under (?:the )?(?:terms of the )?(?:gnu (?:lesser|library) general public licen[sc]e|(?:gnu )?lgpl)(?: version| v)? ?([\d ]*)"),
    ("agpl", r"(?:this (?:work|file|software|project|program|library|code) is )?(?:released|licen[sc]ed|distributed|available) under (?:the )?(?:terms of the )?(?:gnu affero general public licen[sc]e|(?:gnu )?agpl)(?: version| v)? ?([\d ]*)"),
    ("gpl-free", r"this (?:program|library|file|software) is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version ([\d ]+) of the license or at your option any later version"),
    ("lgpl-free", r"this (?:program|library|file|software) is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license as published by the free software foundation either version ([\d ]+) of the license or at your option any later version"),
    ("agpl-free", r"this (?:program|library|file|software) is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version ([\d ]+) of the license or at your option any later version"),
    ("mpl", r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?([\d ]+)"),
    ("cc", r"(?:this (?:work|file|text|article|content) is )?(?:released|licen[sc]ed|available) under (?:a |the )?(?:cc|creative commons) ((?:by|nc|nd|sa|zero|0)(?: (?:nc|nd|sa))* ?[\d ]*)(?:licen[sc]e)?"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("boost", r"(?:use modification and distribution (?:are|is) subject to|(?:released|licen[sc]ed|distributed) under) the boost software licen[sc]e(?: version)? ([\d ]+)"),
    ("boost-grant", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license ... all subject to the following"),
    ("eclipse", r"(?:this program and the accompanying materials are made )?(?:available|licen[sc]ed|distributed) under (?:the )?(?:terms of the )?eclipse public licen[sc]e(?: version| v)? ?([\d ]+)(?: ?which accompanies this distribution)?"),
    ("zlib-as-is", r"this software is provided as is without any express or implied warranty"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely ... restrictions"),
    ("public-domain", r"this (?:work|file|software|text) is (?:released into|in) the public domain"),
    ("spdx", r"spdx license identifier ([^\n]+)"),
    ("reserved", r"all rights reserved"),
]

#: Licence and the sentences that state it, in order; the first rule that fits counts.
#: ``{}`` is the version that the sentences gave.
RULES = [
    ("Apache-{}", ["apache", "apache-comply", "apache-copy", "apache-basis"]),
    ("MIT", ["mit", "mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-{}", ["apache"]),
    ("MIT", ["mit"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant"]),
    ("BSD-{}-Clause", ["bsd"]),
    ("GPL-{}-or-later", ["gpl-free"]),
    ("LGPL-{}-or-later", ["lgpl-free"]),
    ("AGPL-{}-or-later", ["agpl-free"]),
    ("GPL-{}-or-later", ["gpl-later"]),
    ("LGPL-{}-or-later", ["lgpl-later"]),
    ("AGPL-{}-or-later", ["agpl-later"]),
    ("GPL-{}", ["gpl"]),
    ("LGPL-{}", ["lgpl"]),
    ("AGPL-{}", ["agpl"]),
    ("MPL-{}", ["mpl"]),
    ("CC-{}", ["cc"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-{}", ["boost"]),
    ("BSL-1.0", ["boost-grant"]),
    ("EPL-{}", ["eclipse"]),
    ("Zlib", ["zlib-as-is", "zlib-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("Public-Domain", ["public-domain"]),
    ("{}", ["spdx"]),
    ("All-Rights-Reserved", ["reserved"]),
]


def _compiled(pattern: str) -> re.Pattern:
    pattern = re.sub(r" \.\.\. (.+)", r" (?:.*?\1|[^\\n]*)", pattern)
    return re.compile(re.sub(r"\[[^]]*\]| ", lambda m: r"\s" if m[0] == " " else m[0], pattern) + "$", re.M | re.S)


_KNOWN = [(name, _compiled(pattern)) for name, pattern in SENTENCES]
#: Lines without letters and digits part paragraphs.
_PARAGRAPH = re.compile(r"\n(?:[^\w\n]*\n)+")
#: Where a sentence may end: at a line's end or after a stop that white space follows.
_BREAK = re.compile(r"(?<=[.;!?])\s+|\n")
_STOP = re.compile(r"[.;!?]\s+(?=\S)")
_OTHER = re.compile(r"[\W_]+")
_HINT = re.compile(r"licen[sc]|permi|redistrib|copyright|public\W+domain|rights\W+reserved|provided\W+as\W+is|warrant|neither\W+the\W+name|free\W+software|\bcc\W+(?:by|0|zero)|creative\W+commons|\bl?a?gpl", re.I)


def normalised(sentence: str) -> str:
    """Letters and digits in lower case, with single spaces."""
    return _OTHER.sub(" ", sentence).strip().lower()


def _sentences(text: str, begin: int, stop: int, number: int) -> tuple[list[tuple[str, str, int, int, int, int]], int]:
    """Known sentences of the paragraph from ``begin`` to ``stop``, whose first sentence has the given number.

    Each is its identifier, version, first and last sentence number, and place; the next number comes last.
    """
    parts, plain, starts, length = [], [], [], 0
    for end, following in [*(m.span() for m in _BREAK.finditer(text, begin, stop)), (stop, stop)]:
        parts.append((begin, end, number))
        plain.append(normalised(text[begin:end]))
        starts.append(length)
        length += len(plain[-1]) + 1
        number += end == stop or text[end - 1] in ".;!?"
        begin = following
    joined, found, at = "\n".join(plain), [], 0
    while at < len(parts):
        last = at
        for name, pattern in _KNOWN:
            if plain[at] and (match := pattern.match(joined, starts[at])):
                last = bisect_right(starts, match.start() + len(match[0].rstrip()) - 1) - 1
                version = next((g.strip() for g in match.groups() if g), "")
                found.append((name, version, parts[at][2], parts[last][2], parts[at][0], parts[last][1]))
                break
        at = last + 1
    return found, number


def statements(text: str) -> list[tuple[str, int, int]]:
    """(licence, first character, character after the last) of each statement in ``text``."""
    found, begin, number = [], 0, 0
    if not _HINT.search(text):
        return []
    for end, following in [*(m.span() for m in _PARAGRAPH.finditer(text)), (len(text), len(text))]:
        if _HINT.search(text, begin, end):
            known, number = _sentences(text, begin, end, number)
            found += known
        else:
            number += 1 + sum(1 for _ in _STOP.finditer(text, begin, end))
        begin = following
    result, at = [], 0
    while at < len(found):
        for licence, rule in RULES:
            part = found[at: at + len(rule)]
            if [x[0] for x in part] == rule and all(b[2] - a[3] <= GAP + 1 for a, b in zip(part, part[1:])):
                version = next((x[1] for x in part if x[1]), "")
                version = re.sub(r"(?<=\d) (?=\d)", ".", version).replace(" ", "-").upper()
                result.append((re.sub(r"-(?=-|$)", "", licence.format(version)), part[0][4], part[-1][5]))
                at += len(rule)
                break
        else:
            at += 1
    return result


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(key, *found) for key, text in zip(batch["key"].to_pylist(), batch["text"]) for found in statements(text.as_py())]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["key", "licence", "start", "stop"])


def licence_statements(docs: DataFrame) -> DataFrame:
    """One row per licence statement: ``doc_id``, ``licence``, and its characters from ``start`` to before ``stop``."""
    found = keyed_texts(docs).mapInArrow(_scan, "key long, licence string, start long, stop long")
    return found.select(real_id(F.col("key")).alias("doc_id"), "licence", "start", "stop")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence statement in ``documents``."""
    return licence_statements(spark.read.parquet(f"{root}/documents.parquet"))
