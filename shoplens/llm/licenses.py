"""Which licence each source file is under: from its own notice or the nearest licence file above.

Every line and paragraph of a file, and the file as a whole, are compared with licence names, header
notices and full licence texts: both become sparse TF-IDF vectors, and a block whose cosine with a notice
reaches ``LEAST_COSINE`` states that licence, if it also names its family and version. A file without a
notice inherits from the nearest directory above it that holds a licence file.

Directories are looked up, not files: each distinct directory is joined to its ancestors once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.common import map_batches, utf8_texts
from shoplens.operators.relational import join_lookup
from shoplens.sources.sinks import saved

LEAST_COSINE = 0.8
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"

_GNU = (("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "3"))
_OTHERS = (("Apache-2.0", "Apache License, Version 2.0"), ("Apache-2.0", "Apache License"), ("MIT", "MIT License"), ("ISC", "ISC License"),
           ("MPL-2.0", "Mozilla Public License, v. 2.0"), ("MPL-2.0", "Mozilla Public License Version 2.0"),
           ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
           ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"), ("CC-BY-4.0", "CC BY 4.0"),
           ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"), ("CC-BY-NC-4.0", "CC BY-NC 4.0"))
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:")
_BSD_CLAUSES = (" 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                "the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_THIRD = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")


def _notices() -> tuple[tuple[str, str], ...]:
    names = [*_OTHERS, *((name, f"{title}{mark} {v}") for name, title, v in _GNU for mark in (", version", " v"))]
    out = [(name, before + title) for name, title in names
           for before in ("", "Licensed under the ", "Released under the ", "This work is licensed under the ", "This work is licensed under a ")]
    out += [(name, f"SPDX-License-Identifier: {name}{end}") for name in sorted({n for n, _ in names})
            for end in (("", "-only", "-or-later") if "GPL" in name else ("",))]
    for name, title, v in _GNU:
        out.append((name, f"{title} Version {v}, {'June 1991' if v == '2' else 'February 1999' if v == '2.1' else '29 June 2007'}"))
        out += [(name, f"This {kind} is free software{mark} you can redistribute it and/or modify it under the terms of the {title} as "
                       f"published by the Free Software Foundation, {which}version {v} of the License{end}.")
                for kind in ("program", "library") for mark in (":",)
                for which, end in (("either ", ", or (at your option) any later version"), ("", ""))]
    out += [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
                       "with the License. You may obtain a copy of the License at"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
                "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
                "persons to whom the Software is furnished to do so, subject to the following conditions:"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies."),
        *((name, text) for name in ("BSD-2-Clause", "BSD-3-Clause") for text in (_BSD, _BSD + _BSD_CLAUSES)),
        ("BSD-3-Clause", _BSD + _BSD_CLAUSES + _BSD_THIRD)]
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in (resources.files(__package__) / "license_texts").iterdir()}
    # The Affero licence is the GPL's text with another name and one more section.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    return (*out, *sorted(texts.items()))


#: How files and licence files state each licence, by SPDX identifier: names, headers and full texts.
NOTICES = _notices()
_WORD = re.compile(rb"[a-z0-9]+(?:[.-][a-z0-9]+)*|[\x80-\xff]+")
#: What every statement that :func:`named` knows holds, for a quick look at long texts.
_HINT = re.compile(rb"licen[cs]e|gpl|cc[ -]by|permission|redistribution")
_PARAGRAPH_END = re.compile(rb"\n(?:[^a-z0-9\x80-\xff\n]*\n)+")
_FAMILY = re.compile(
    rb"(?P<AGPL>affero general public licen[cs]e|\bagpl)|(?P<LGPL>(?:lesser|library) general public licen[cs]e|\blgpl)"
    rb"|(?P<GPL>general public licen[cs]e|\bgpl)|(?P<Apache>apache(?: software)? licen[cs]e|identifier apache)"
    rb"|(?P<MPL>mozilla public licen[cs]e|identifier mpl)|(?P<CC>creative commons attribution|\bcc[ -]by)(?P<terms>[a-z -]*)"
    rb"|(?P<MIT>\bmit licen[cs]e|identifier mit\b|permission is hereby granted free of charge)"
    rb"|(?P<ISC>\bisc licen[cs]e|identifier isc\b|permission to use copy modify and or distribute)"
    rb"|(?P<BSD>\bbsd[ -](?P<clauses>[23])-clause|redistribution and use in source and binary forms)")
_VERSION = re.compile(rb"[^0-9]{0,90}?([0-9]+(?:\.[0-9]+)?)")


def named(block: bytes, text: bytes) -> str | None:
    """The licence that the first family and version words of a lower-case ``block`` name. Which BSD
    licence is meant can depend on clauses elsewhere in ``text``."""
    words = b" ".join(_WORD.findall(block))
    found = _FAMILY.search(words)
    if not found:
        return None
    family = next(k for k, v in found.groupdict().items() if v is not None)
    if family in ("MIT", "ISC"):
        return family
    if family == "BSD":
        clauses = found["clauses"] or (b"3" if b"endorse or" in text else b"2" if b"disclaimer" in text else None)
        return clauses and f"BSD-{clauses.decode()}-Clause"
    version = _VERSION.match(words, found.end())
    if not version:
        return "Apache-2.0" if family == "Apache" else None
    number = version[1].decode() if b"." in version[1] else version[1].decode() + ".0"
    if family == "CC":
        terms = found["terms"]
        family = "CC-BY" + "".join(f"-{short}" for short, long in (("NC", b"noncommercial"), ("SA", b"sharealike"), ("ND", b"noderiv"))
                                   if long in terms or short.lower().encode() in re.split(b"[ -]", terms))
    return f"{family}-{number}"


class NoticeIndex:
    """TF-IDF vectors of the notices. A word's weight falls with the number of notices holding it;
    words of no notice weigh most, so that a long line is not taken for a short notice inside it."""

    def __init__(self, notices: Sequence[tuple[str, str]] = NOTICES):
        counts = [Counter(_WORD.findall(text.lower().encode())) for _, text in notices]
        holders = Counter(word for c in counts for word in c)
        self.unseen = 1 + math.log(1 + len(notices))
        self.weight = {w: 1 + math.log((1 + len(notices)) / (1 + n)) for w, n in holders.items()}
        self.names = [name for name, _ in notices]
        self.by_word: dict[bytes, list[tuple[int, float]]] = {}
        for i, count in enumerate(counts):
            norm = math.sqrt(sum((n * self.weight[w]) ** 2 for w, n in count.items()))
            for word, n in count.items():
                self.by_word.setdefault(word, []).append((i, n * self.weight[word] / norm))

    def best(self, line: bytes, least: float, name: str) -> tuple[float, str] | None:
        """The notice of the licence ``name`` closest to a lower-case line or block, if its cosine is
        ``least`` or more."""
        words = _WORD.findall(line)
        # A line at this cosine has at least least² of its squared length in words of the notices.
        strange = sum(w not in self.weight for w in words)
        if not words or strange * self.unseen**2 > (1 / least**2 - 1) * sum(
                (n * self.weight[w]) ** 2 for w, n in Counter(w for w in words if w in self.weight).items()):
            return None
        count = Counter(words)
        norm = math.sqrt(sum((n * self.weight.get(w, self.unseen)) ** 2 for w, n in count.items()))
        scores: Counter[int] = Counter()
        for word, n in count.items():
            for i, share in self.by_word.get(word, ()):
                scores[i] += share * n * self.weight[word] / norm
        found = min(((-round(s, 9), name) for i, s in scores.items() if self.names[i] == name), default=(0.0, ""))
        return (-found[0], found[1]) if -found[0] >= least else None

    def stated(self, text: bytes, least: float) -> tuple[float | None, str | None]:
        """The closest notice to any line, any paragraph or the whole of a text; ties go to the first name."""
        text = text.lower()
        if not _HINT.search(text):
            return None, None
        blocks = {text, *text.split(b"\n"), *_PARAGRAPH_END.split(text)}
        hits = [hit for block in blocks if _HINT.search(block) and (name := named(block, text))
                and (hit := self.best(block, least, name))]
        return min(hits, key=lambda hit: (-hit[0], hit[1]), default=(None, None))


def stated_licenses(files: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                    least: float = LEAST_COSINE) -> DataFrame:
    """``doc_id``, ``path``, ``stated`` (the licence of the closest block, null if none is close
    enough) and ``cosine`` of every row of ``files``. All lines and paragraphs of a text are compared."""
    index = NoticeIndex(notices)

    def each(batch: pa.RecordBatch) -> dict:
        found = [index.stated(text, least) for text in utf8_texts(batch["text"])]
        return {"doc_id": batch["doc_id"], "path": batch["path"], "stated": [f[1] for f in found],
                "cosine": [f[0] for f in found]}

    rows = files.selectExpr("cast(doc_id AS long) AS doc_id", "cast(path AS string) AS path", "cast(text AS string) AS text")
    return map_batches(rows, "doc_id long, path string, stated string, cosine double", each)


def _folder(path: Column) -> Column:
    """The directory part of a path, ``''`` for the top."""
    return F.regexp_replace(path, "(^|/)[^/]*$", "")


def scan_licenses(files: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES,
                  least: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``files`` (``doc_id``, ``path``, ``text``) with its ``license``.

    ``origin`` is ``file`` for a notice of its own, ``folder`` for an inherited licence, found in
    ``from_folder``, and ``none``. Of several licence files in one directory the closest match
    counts, then the first name. A file without a path inherits nothing; null text states nothing.
    """
    stated = saved(stated_licenses(files, notices, least).withColumn("folder", _folder(F.col("path"))), "licenses")
    name = F.element_at(F.split("path", "/"), -1)
    holders = (stated.filter(name.rlike(LICENSE_FILE) & F.col("stated").isNotNull()).groupBy("folder")
               .agg(F.min(F.struct(-F.col("cosine"), "stated")).alias("best"))
               .select(F.col("folder").alias("above"), F.col("best.stated").alias("inherited")))
    parts = F.split("folder", "/")
    folders = stated.filter("folder IS NOT NULL").select("folder").distinct()
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")).distinct()
    nearest = (above.join(holders, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("x"))
               .select("folder", F.col("x.above").alias("from_folder"), F.col("x.inherited").alias("inherited")))
    own = F.col("stated").isNotNull()
    nearest = nearest.withColumnRenamed("folder", "of_folder")
    return join_lookup(stated, nearest, "folder", "of_folder").select(
        "doc_id", "path", F.coalesce("stated", "inherited").alias("license"),
        F.when(own, "file").when(F.col("inherited").isNotNull(), "folder").otherwise("none").alias("origin"),
        F.when(~own, F.col("from_folder")).alias("from_folder"), "cosine")
