"""Finds license notices by how much a known one helps to compress a text.

A text that repeats a notice compresses to almost nothing with that notice as a
dictionary, whatever its line breaks.  The templates are ranked by the bytes
that they save and compared with the text word by word in that order; the first
one whose wording the text has is the notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Wordings of public licenses: the notices that stand in texts and files.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                "the License, or (at your option) any later version."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
for _id, _name, _version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    TEMPLATES.append((_id, f"Licensed under the GNU {_name} Public License, version {_version}."))
    for _work in ["program", "library"]:
        _terms = (f"This {_work} is free software; you can redistribute it and/or modify it under the terms of the "
                  f"GNU {_name} Public License")
        TEMPLATES += [
            (_id, f"{_terms} as published by the Free Software Foundation; either version {_version} of the "
                  "License, or (at your option) any later version."),
            (_id, f"{_terms} version {_version} as published by the Free Software Foundation."),
        ]
for _id, _name in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    TEMPLATES += [
        (f"CC-{_id}-4.0", f"Licensed under CC {_id} 4.0."),
        (f"CC-{_id}-4.0", f"Licensed under a Creative Commons {_name} 4.0 International License."),
    ]
#: Each template has one; words may stand on two lines, with comment marks between them.
CUE = "(?i)licen[sc]e|" + "|".join(
    words.replace(" ", "[^0-9A-Za-z]+") for words in (
        "permission is hereby granted", "permission to use", "permission is granted", "redistribution and use",
        "free software", "unencumbered software",
    )
)
#: A tag that names its license, or several, by itself.
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)", re.I)
#: Words that tell one license from another; a notice must have its template's.
TELLING = re.compile(r"\d|^(apache|mit|gnu|general|lesser|library|affero|bsd|isc|mozilla|eclipse|boost"
                     r"|creative|sharealike|noncommercial|noderivatives|cc|by|nc|sa|nd)$")
WORDS = re.compile(r"[^\W_]+(?:\.\d+)*")
LEAST_SHARED = 0.85


def license_notices(docs: DataFrame) -> DataFrame:
    """One row for each notice found in the whole texts of `docs`.

    Returns ``doc_id, license, first, last`` (characters, from 0, `last` not
    included), ``saved``, the compressed bytes that the template saves (null for a
    tag, which names its license itself), and ``differences``: the words that the
    text lacks (``-word``) or adds (``+word``).  Null texts, texts without a
    notice and empty tables give no row; repeated rows repeat their notices.
    """
    notice = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("license", T.StringType()),
        T.StructField("first", T.LongType()), T.StructField("last", T.LongType()),
        T.StructField("saved", T.LongType()), T.StructField("differences", T.ArrayType(T.StringType())),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, *x) for n, text in enumerate(batch["text"]) for x in notices(text.as_py())]
            rows = list(zip(*found)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.string()),
                 pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.int64()),
                 pa.array(rows[4], pa.int64()), pa.array(rows[5], pa.list_(pa.string()))],
                notice.names,
            )

    return docs.where(F.col("text").rlike(CUE)).select("doc_id", "text").mapInArrow(scan, notice)


def notices(text: str) -> list[tuple[str, int, int, int | None, list[str]]]:
    """License, first and last character, saving and differences of each notice."""
    found, done = [], 0
    for cue in re.finditer(CUE, text):
        if cue.start() < done:
            continue
        tag = SPDX.match(text, max(0, cue.start() - len("SPDX-")))
        if tag:
            match = (tag[1], tag.start(), tag.end(), None, [])
        else:
            match = best_template(text, done, cue.start())
        if match:
            found.append(match)
            done = match[2]
    return found


def best_template(text: str, done: int, cue: int) -> tuple[str, int, int, int, list[str]] | None:
    """The template that saves most of those whose wording the text has around the cue at `cue`.

    A template is compared from as many words before the cue as it has before
    its own, whatever line they stand on, but not from before `done`.
    """
    earlier = words_before(text, done, cue)
    ranked = []
    for name, wanted, lead, plain, primed in compressors():
        start = [*earlier, cue][-1 - min(lead, len(earlier))]
        there = list(islice(WORDS.finditer(text, start), len(wanted) + len(wanted) // 8 + 2))
        ranked.append((saving(text[start : there[-1].end()], plain, primed), name, wanted, there))
    ranked.sort(key=lambda r: -r[0])
    for saved, name, wanted, there in ranked:
        if saved <= 0:
            break
        given = [w[0].lower() for w in there]
        same = [b for b in SequenceMatcher(None, wanted, given, autojunk=False).get_matching_blocks() if b.size]
        if not same or there[same[0].b].start() > cue:  # another notice, which has a cue of its own
            continue
        first, last = same[0].b, same[-1].b + same[-1].size
        kept = {i for b in same for i in range(b.a, b.a + b.size)}
        used = {i for b in same for i in range(b.b, b.b + b.size)}
        lacks = [w for i, w in enumerate(wanted) if i not in kept]
        adds = [given[i] for i in range(first, last) if i not in used]
        if len(kept) >= LEAST_SHARED * (len(wanted) + len(adds)) and not any(map(TELLING.search, lacks + adds)):
            return (name, there[first].start(), there[last - 1].end(), saved,
                    [f"-{w}" for w in lacks] + [f"+{w}" for w in adds])
    return None


def words_before(text: str, done: int, cue: int) -> list[int]:
    """Where the last words before a cue begin: at least as many as any template has there."""
    most = max(lead for _, _, lead, _, _ in compressors())
    reach = 200
    while True:
        start = max(done, cue - reach)
        found = [w.start() for w in WORDS.finditer(text, start, cue)]
        if start == done:
            return found
        if len(found) > most:
            return found[1:]  # the first one may be cut
        reach *= 2


def saving(block: str, plain: zstandard.ZstdCompressor, primed: zstandard.ZstdCompressor) -> int:
    """By how many bytes a known wording shortens a compressed block."""
    data = block.encode("utf-8", "replace")
    return len(plain.compress(data)) - len(primed.compress(data))


def compressors_of(wording: str) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
    """A plain compressor and one that knows the wording."""
    known = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(), zstandard.ZstdCompressor(dict_data=known)


@lru_cache(maxsize=1)
def compressors() -> list[tuple[str, list[str], int, zstandard.ZstdCompressor, zstandard.ZstdCompressor]]:
    """Each template's license, words, number of words before its cue, and compressors."""
    return [
        (name, [w.lower() for w in WORDS.findall(template)],
         len(WORDS.findall(template[: re.search(CUE, template).start()])), *compressors_of(template))
        for name, template in TEMPLATES
    ]
