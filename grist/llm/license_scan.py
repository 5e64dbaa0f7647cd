"""Licence texts and notices in documents, whole, in part or slightly changed.

Templates are known licence texts. Their winnowed fingerprints, the least hash of every few neighbouring word triples,
form an inverted index. A document is winnowed alike, so any run of MATCH_WORDS words that it has in common with a
template leaves a common fingerprint. Each hit names a template and where it would begin; there the two are aligned
within a narrow band, all words of the template at once as the bits of one number. Of the templates that fit one place, the one with the most aligned words is reported
with its coverage. Notices and headers of different licences often differ in one word, so their version and variant
words must agree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.llm.textblocks import ALPHANUMERIC, text_blocks, window_hashes, word_bounds, word_hashes
from grist.sources.tables import table_path

SHINGLE = 3
WINDOW = 3
MATCH_WORDS = SHINGLE + WINDOW - 1
#: words that a text may have more or fewer than the template up to any place: so many, and one in BAND_SHARE of its length
BAND, BAND_SHARE = 8, 100
#: templates of n words are aligned where at least n // PRINT_SHARE fingerprints, and one at least, agree on the place
PRINT_SHARE = 200
MIN_COVERAGE = 0.7
#: notices of at most so many words must show version and variant; in longer texts a damaged word may hide them
NOTICE_WORDS = 30
VARIANTS = "lesser affero later nc nd sa noncommercial noderivatives noderivs sharealike"
#: a number behind one of these is a version
BEFORE_VERSION = "version v by nc nd sa attribution noncommercial noderivatives noderivs sharealike"

GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} Public License for more details."""
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: short licence texts, headers and common notices, without the lines that each user fills in
TEMPLATES = {
    **{f"{name}-{version}-notice": f"This work is licensed under the GNU {GNU[name]} Public License, version {version[:-2] if version.endswith('.0') else version}."
       for name, version in (("GPL", "1.0"), ("GPL", "2.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))},
    **{f"{name}-{version}-or-later": GNU_HEADER.format(GNU[name], version.removesuffix(".0"), GNU[name])
       for name, version in (("GPL", "2.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))},
    **{f"CC-{name}-{version}-notice": f"Licensed under CC {name} {version}."
       for name in CREATIVE_COMMONS for version in ("2.0", "2.5", "3.0", "4.0") if (name, version) != ("BY-NC", "4.0")},
    **{f"CC-{name}-{version}": f"This work is licensed under a Creative Commons {title} {version} {'International' if version == '4.0' else 'Unported'} License."
       for name, title in CREATIVE_COMMONS.items() for version in ("3.0", "4.0")},
    "MPL-2.0-notice": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.""",
    "MIT-notice": "Released under the MIT License.",
    "Apache-2.0-notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0-notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0-notice": "Licensed under CC BY-NC 4.0.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
}

#: what the Affero licence has in place of section 13 of the general one
AFFERO_SECTION = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently offer all
users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to receive
the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through
some standard or customary means of facilitating copying of software. This Corresponding Source shall include the Corresponding
Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work licensed
under version 3 of the GNU General Public License into a single combined work, and to convey the resulting work. The terms of this
License will continue to apply to the part which is the covered work, but the work with which it is combined will remain governed by
version 3 of the GNU General Public License.
"""


def full_texts() -> dict[str, str]:
    """The long licences by name, from the files beside this module; of the GNU licences of version 3, the terms alone."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    terms = texts["GPL-3.0-text"]
    terms = terms[terms.index("TERMS AND CONDITIONS"):terms.index("END OF TERMS AND CONDITIONS")]
    before, after = terms[:terms.index("  13. Use with")], terms[terms.index("  14. Revised"):]
    affero = before + AFFERO_SECTION + after.replace("GNU General Public", "GNU Affero General Public")
    return {**texts, "GPL-3.0-text": terms, "AGPL-3.0-text": affero}


FOUND = "doc_id long, license string, start long, end long, matched_words int, coverage double"


def winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first words, hashes) of the shingles that are the least, the last of equal ones, in some window of neighbours."""
    shingles = window_hashes(words, SHINGLE)
    n = len(shingles) - WINDOW + 1
    if n < 1:
        return np.arange(len(shingles)), shingles
    rows = np.stack([shingles[i:i + n] for i in range(WINDOW - 1, -1, -1)])
    at = np.unique(np.arange(n) + WINDOW - 1 - np.argmin(rows, axis=0))
    return at, shingles[at]


def places_of(words: list[int]) -> dict[int, int]:
    """For each word, a number whose bit i is set where the word is the i-th."""
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_words(places: dict[int, int], size: int, text: list[int], shift: int, band: int) -> tuple[int, int]:
    """(words in common, in order, end of the shortest opening of ``text`` that has as many).

    Word i of the template, given as ``places_of`` its ``size`` words, may only meet those of the text from
    ``i + shift - band`` to ``i + shift + band``. A bit of ``row`` is 0 where the longest common sequence with the first
    words of the template grows by one; each word of the text updates all of them in a few whole-number operations.
    """
    full, near, most, end = (1 << size) - 1, (1 << 2 * band + 1) - 1, 0, 0
    row = full
    for j, word in enumerate(text):
        at = places.get(word)
        if at:
            low = j - shift - band
            met = row & at & (near << low if low >= 0 else near >> -low)
            if met:
                row = ((row + met) | (row - met)) & full
                count = size - row.bit_count()
                if count > most:
                    most, end = count, j + 1
    return most, end


def align(forward: dict[int, int], backward: dict[int, int], size: int, text: list[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """(matched words, start, end) of a template within ``band`` of ``text[shift]``; ``backward`` are the places from its end."""
    matched, end = common_words(forward, size, text, shift, band)
    return matched, end - common_words(backward, size, text[:end][::-1], end - size - shift, band)[1], end


def hashed(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, *word_bounds(data, np.array([0, len(data)]), ALPHANUMERIC), lower=True)


class Index:
    """Fingerprints of all templates with their places."""

    def __init__(self, templates: Mapping[str, str]):
        self.digits = {word: i for i, word in enumerate(hashed("0 1 2 3 4 5 6 7 8 9").tolist())}
        self.kinds, self.before = set(hashed(VARIANTS).tolist()), set(hashed(BEFORE_VERSION).tolist())
        self.names, self.arrays, prints = list(templates), [hashed(text) for text in templates.values()], []
        self.words = [words.tolist() for words in self.arrays]
        self.forward, self.backward = [places_of(w) for w in self.words], [places_of(w[::-1]) for w in self.words]
        self.variants = [self.variant(words) for words in self.words]
        for number, words in enumerate(self.arrays):
            prints += [(key, number, at) for at, key in zip(*(x.tolist() for x in winnowed(words)))]
        prints.sort()
        self.keys = np.array([p[0] for p in prints], np.uint64)
        self.places = [p[1:] for p in prints]

    def variant(self, words: list[int]) -> set:
        """The variant words and the versions, as tuples without a last 0, among ``words``."""
        found, version, after = set(), (), False
        for word in [*words, None]:
            if word in self.digits and (after or version):
                version += (self.digits[word],)
            elif version:
                found.add(version[:-1] if len(version) > 1 and not version[-1] else version)
                version = ()
            if word in self.kinds:
                found.add(word)
            after = word in self.before
        return found

    def agrees(self, number: int, words: list[int]) -> bool:
        """Whether ``words`` name no other version or variant than the template."""
        own, found = self.variants[number], self.variant(words)
        return found == own if len(self.words[number]) <= NOTICE_WORDS else found <= own

    def matches(self, words: np.ndarray, min_coverage: float) -> list[tuple[int, int, int, int]]:
        """(template, first word, end, matched words) in one text, in order and disjoint; the most matched words win a place."""
        kept: list[tuple[int, int, int, int]] = []
        for match in sorted(self.candidates(words, min_coverage), key=lambda m: (-m[3], len(self.words[m[0]]), m[1])):
            if all(match[2] <= start or end <= match[1] for _, start, end, _ in kept):
                kept.append(match)
        return sorted(kept, key=lambda m: m[1])

    def candidates(self, words: np.ndarray, min_coverage: float) -> Iterator[tuple[int, int, int, int]]:
        """Like ``matches``, but only the places of one template are disjoint."""
        at, keys = winnowed(words)
        near = np.searchsorted(self.keys, keys)
        hits = []
        for k in np.flatnonzero(self.keys[np.minimum(near, len(self.keys) - 1)] == keys).tolist():
            for number, place in self.places[int(near[k]):int(np.searchsorted(self.keys, keys[k], "right"))]:
                begin = int(at[k]) - place
                hits.append((int(at[k]), number, begin, begin // self.step(number)))
        agreeing = Counter((number, about) for _, number, _, about in hits)
        done, tried = {}, set()
        for first, number, begin, about in hits:
            size, after = len(self.words[number]), done.get(number, 0)
            if first < after or agreeing[number, about] < size // PRINT_SHARE or (number, about, after) in tried:
                continue
            tried.add((number, about, after))
            # places that lie less than a step apart are aligned once, in a band that is wider by a step
            band = BAND + size // BAND_SHARE + self.step(number)
            low, least = max(after, begin - band), min_coverage * size
            part = words[low:max(0, begin + size + band)]
            # no alignment matches more words than the two have in common
            if len(part) < least or np.isin(self.arrays[number], part).sum() < least:
                continue
            matched, start, end = align(self.forward[number], self.backward[number], size, part.tolist(), begin - low, band)
            if matched >= least and self.agrees(number, part[start:end].tolist()):
                yield number, low + start, low + end, matched
                done[number] = low + end

    def step(self, number: int) -> int:
        return 1 + len(self.words[number]) // BAND_SHARE


def find_licenses(documents: DataFrame, templates: Mapping[str, str] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Where documents hold a licence text.

    ``documents`` has doc_id and text; other columns are ignored. Returns (doc_id, license, start, end, matched_words,
    coverage), one row per place: its code points, end exclusive, and the share of the template's words that were
    aligned, at least ``min_coverage``. Case and punctuation don't matter. NULL, empty and other texts without a licence
    have no row; repeated rows give repeated results. Templates of fewer than 3 words match nothing. By default the
    templates are TEMPLATES and the ``full_texts``.
    """
    known = {**TEMPLATES, **full_texts()} if templates is None else templates
    shared = documents.sparkSession.sparkContext.broadcast(Index(known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            rows = []
            for first, data, offsets in text_blocks(batch):
                starts, ends = word_bounds(data, offsets, ALPHANUMERIC)
                words = word_hashes(data, starts, ends, lower=True)
                held = np.isin(window_hashes(words, SHINGLE), index.keys)
                cuts = np.searchsorted(starts, offsets)
                for t in np.unique(np.searchsorted(cuts, np.flatnonzero(held), "right") - 1):
                    chars = np.r_[0, np.cumsum(data[offsets[t]:offsets[t + 1]] & 0xC0 != 0x80)]
                    for number, begin, end, matched in index.matches(words[cuts[t]:cuts[t + 1]], min_coverage):
                        rows.append((batch.column(0)[first + int(t)].as_py(), index.names[number], int(chars[starts[cuts[t] + begin] - offsets[t]]),
                                     int(chars[ends[cuts[t] + end - 1] - offsets[t]]), matched, matched / len(index.words[number])))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "license", "start", "end", "matched_words", "coverage"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FOUND)


def find_licenses_from(spark: SparkSession, tables: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return find_licenses(spark.read.parquet(table_path(tables, "documents")))
