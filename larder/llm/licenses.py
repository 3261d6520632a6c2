"""Licences found by comparing normalised text with notices, file headers and full licence texts.

Any span of a text's words is compared with each template by the Dice
coefficient of their word pairs. For a coefficient of t, the sizes may differ by
a factor of (2 - t) / t at most, both ends of the best span share a pair with
the template, and the span shares t / (2 - t) of the template's pairs or more;
all other spans are passed over. Titles, and templates of one word, which have
no pairs, must fill a line.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from importlib.resources import files
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import read_docs, text_of

SIMILARITY = 0.8
GNU = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
       "either version {} of the License, or (at your option) any later version.")
WORK = "This work is licensed under "
#: Usual notices and file headers of common licences, by SPDX identifier.
NOTICES = {
    "0BSD": ["Licensed under the BSD Zero Clause License."],
    "AGPL-3.0": [WORK + "the GNU Affero General Public License, version 3.",
                 "This program is free software: " + GNU.format("Affero General Public License", "3")],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", WORK + "a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", WORK + "a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", WORK + "a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", WORK + "a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.",
                        WORK + "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.",
                        WORK + "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
    "EPL-1.0": ["made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "Licensed under the Eclipse Public License 2.0."],
    "GPL-2.0": [WORK + "the GNU General Public License, version 2.",
                "This program is free software; " + GNU.format("General Public License", "2")],
    "GPL-3.0": [WORK + "the GNU General Public License, version 3.",
                "This program is free software: " + GNU.format("General Public License", "3")],
    "ISC": ["Released under the ISC License.", "Licensed under the ISC License."],
    "LGPL-2.1": [WORK + "the GNU Lesser General Public License, version 2.1.",
                 "This library is free software; " + GNU.format("Lesser General Public License", "2.1")],
    "LGPL-3.0": [WORK + "the GNU Lesser General Public License, version 3.",
                 "This program is free software: " + GNU.format("Lesser General Public License", "3")],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Full texts, without the copyright lines that differ from work to work, by SPDX identifier.
TEXTS = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("larder.llm").joinpath("license_texts").iterdir()
         if f.name.endswith(".txt")}
TEMPLATES = {name: NOTICES.get(name, []) + [text for n, text in TEXTS.items() if n == name] for name in sorted({*NOTICES, *TEXTS})}
#: Headings of licences. They name a licence where they fill a line, as does an SPDX tag.
TITLES = {
    "AGPL-3.0": ["GNU Affero General Public License", "GNU Affero General Public License v3.0"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License - Version 1.0"],
    "CC-BY-4.0": ["Attribution 4.0 International", "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-SA-4.0": ["Attribution-ShareAlike 4.0 International", "Creative Commons Attribution-ShareAlike 4.0 International Public License"],
    "CC-BY-NC-4.0": ["Attribution-NonCommercial 4.0 International",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "Eclipse Public License 2.0"],
    "GPL-2.0": ["GNU General Public License v2.0", "GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License v3.0", "GNU General Public License, version 3"],
    "ISC": ["ISC License", "The ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License v3.0"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}
for _name in TEMPLATES:
    _suffixes = ["", "-only", "-or-later"] if "GPL" in _name else [""]
    TITLES[_name] = TITLES.get(_name, []) + [f"SPDX-License-Identifier: {_name}{s}" for s in _suffixes]
WORD = re.compile(r"[a-z0-9]+")


def word_pairs(text: str) -> Counter:
    """Pairs of neighbouring words, lower-cased, without punctuation; a single word pairs with nothing."""
    words = WORD.findall(text.lower())
    return Counter(zip(words, words[1:] or [""]))


def dice(left: Counter, right: Counter) -> float:
    return 2 * (left & right).total() / max(1, left.total() + right.total())


class Matcher:
    """Finds the templates' licences in a text."""

    def __init__(self, templates: dict[str, list[str]], similarity: float, titles: dict[str, list[str]] | None = None):
        self.similarity = similarity
        known = [(name, tuple(WORD.findall(text.lower()))) for name, texts in templates.items() for text in texts]
        self.lines = {words: name for name, words in known if len(words) == 1}
        self.lines |= {tuple(WORD.findall(title.lower())): name for name, texts in (titles or {}).items() for title in texts}
        self.longest_line = max(map(len, self.lines), default=0)
        self.names = [name for name, words in known if len(words) > 1]
        pairs = [Counter(zip(words, words[1:])) for _, words in known if len(words) > 1]
        self.ids = {pair: i for i, pair in enumerate(dict.fromkeys(p for counts in pairs for p in counts))}
        #: How often each template, by column, has each pair.
        self.counts = np.zeros((len(self.ids), len(pairs)), np.int32)
        for k, counts in enumerate(pairs):
            self.counts[[self.ids[p] for p in counts], k] = list(counts.values())
        self.sizes = self.counts.sum(0)
        self.least = np.ceil(self.sizes * similarity / (2 - similarity) - 1e-9).astype(int)
        self.most = np.floor(self.sizes * (2 - similarity) / similarity + 1e-9).astype(int)

    def find(self, text: str) -> list[dict]:
        """Each licence found, with its best similarity and the line where that span starts (from 0)."""
        words: list[str] = []
        starts = []
        best: dict[str, tuple[float, int]] = {}
        for i, line in enumerate(text.lower().split("\n")):
            starts.append(len(words))
            found = WORD.findall(line)
            words += found
            if 0 < len(found) <= self.longest_line and tuple(found) in self.lines:
                best.setdefault(self.lines[tuple(found)], (1.0, -i))
        hits = [(at, pair) for at, pair in enumerate(map(self.ids.get, zip(words, words[1:]))) if pair is not None]
        if hits:
            at, pairs = np.array(hits).T
            distinct, often = np.unique(pairs, return_counts=True)
            shared = np.minimum(self.counts[distinct], often[:, None]).sum(0)
            for k in np.flatnonzero(shared >= self.least):
                own = self.counts[pairs, k] > 0
                similarity, first = self._best_span(at[own], pairs[own], k)
                if similarity >= self.similarity:
                    name, line = self.names[k], bisect_right(starts, first) - 1
                    best[name] = max(best.get(name, (0.0, 0)), (similarity, -line))
        return [{"license": name, "similarity": s, "line": -line} for name, (s, line) in sorted(best.items())]

    def _best_span(self, at: np.ndarray, pairs: np.ndarray, k: int) -> tuple[float, int]:
        """The highest similarity of a span to template ``k``, and the first word of the earliest such span.

        ``pairs`` are the text's pairs that the template has, and ``at`` their places.
        """
        order = np.argsort(pairs, kind="stable")
        grouped, place = pairs[order], np.arange(len(pairs))
        back = place - self.counts[grouped, k]
        # A pair adds to what is shared unless the span already has as many of its kind as the template.
        full = np.full(len(pairs), -1)
        full[order] = np.where((back >= 0) & (grouped[back] == grouped), order[back], -1)
        ends = np.searchsorted(at, at + self.most[k])
        best = (0.0, 0)
        for i in np.flatnonzero(ends - place >= self.least[k]):
            shared = np.cumsum(full[i:ends[i]] < i)
            similarity = 2 * shared / (at[i:ends[i]] - at[i] + 1 + self.sizes[k])
            highest = float(similarity.max())
            if highest > best[0]:
                best = highest, int(at[i])
        return best


def scan_licenses(docs: DataFrame, text: str = "text", column: str = "licenses",
                  templates: dict[str, list[str]] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """Adds the licences found in a text as an array of structs, replacing a column of that name.

    NULL and empty texts, and texts without a notice, get an empty array.
    Several licences may match one notice that is close to each of them.
    ``templates`` replace the usual notices, texts and titles.
    """
    titles = None if templates else TITLES
    templates = templates or TEMPLATES

    @F.arrow_udf("array<struct<license: string, similarity: double, line: int>>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(templates, similarity, titles)
        kind = pa.list_(pa.struct([("license", pa.string()), ("similarity", pa.float64()), ("line", pa.int32())]))
        for texts in batches:
            yield pa.array([matcher.find(t) for t in texts.to_pylist()], kind)
    return docs.withColumn(column, found(text_of(text)))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the licences that their texts name and the one that matches best."""
    found = scan_licenses(read_docs(spark, data_dir, "doc_id", "text")).drop("text")
    best = F.array_max(F.transform("licenses", lambda x: F.struct(x["similarity"], x["license"])))
    return found.select("doc_id", best["license"].alias("license"), best["similarity"].alias("similarity"), "licenses")
