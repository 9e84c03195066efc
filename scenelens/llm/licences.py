"""Find documents and lines that are known licence texts.

Texts are brought into one canonical form, in which case, punctuation, list
marks, copyright lines and equivalent spellings make no difference. Digests
of the canonical forms are then joined to those of the known licences.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelens.llm.tables import read_documents

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""
APACHE_ADDRESS = "http://www.apache.org/licenses/LICENSE-2.0"
_APACHE_END = """Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
GNU_ONLY_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
version {version} as published by the Free Software Foundation."""
_GPL, _LESSER, _LIBRARY = "General Public License", "Lesser General Public License", "Library General Public License"
GNU_VERSIONS = [
    ("GPL-1.0", _GPL, "1"),
    ("GPL-2.0", _GPL, "2"),
    ("GPL-3.0", _GPL, "3"),
    ("LGPL-2.0", _LIBRARY, "2"),
    ("LGPL-2.1", _LESSER, "2.1"),
    ("LGPL-3.0", _LESSER, "3"),
]

GFDL_HEADER = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version {version} or any later version published by the Free Software Foundation; with no
Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."""
MPL_1_HEADER = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may
not use this file except in compliance with the License. You may obtain a copy of the License at"""
MPL_2_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

BSD_2, BSD_3 = _BSD_START + _BSD_END, _BSD_START + _BSD_NAMES + _BSD_END
BSD_TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "BSD License"],
}

# Known texts by SPDX identifier: whole licences, file headers, and the sentences that stand for a licence.
KNOWN_LICENCES = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("BSD-2-Clause", BSD_2),
    ("BSD-3-Clause", BSD_3),
    *[(name, f"{title}\n{BSD_2 if name == 'BSD-2-Clause' else BSD_3}") for name, titles in BSD_TITLES.items() for title in titles],
    ("Apache-2.0", APACHE_HEADER.split("\n")[0]),
    ("Apache-2.0", APACHE_HEADER),
    ("Apache-2.0", f"{APACHE_HEADER} {APACHE_ADDRESS}"),
    ("Apache-2.0", f"{APACHE_HEADER} {APACHE_ADDRESS} {_APACHE_END}"),
    *[(f"{spdx}-or-later", GNU_HEADER.format(name=name, version=version)) for spdx, name, version in GNU_VERSIONS],
    *[(f"{spdx}-only", GNU_ONLY_HEADER.format(name=name, version=version)) for spdx, name, version in GNU_VERSIONS],
    *[(f"GFDL-{version}-or-later", GFDL_HEADER.format(version=version)) for version in ("1.2", "1.3")],
    ("MPL-1.1", MPL_1_HEADER),
    ("MPL-1.1", MPL_1_HEADER + " http://www.mozilla.org/MPL/"),
    ("MPL-2.0", MPL_2_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

# Spellings that mean the same in a licence, after lower-casing and without punctuation.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "sub licence": "sublicense",
    "non infringement": "noninfringement",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "and or": "or",
}

# Names, addresses and links that differ between copies of one licence, in the same form.
_ANY = r"[\p{L}\p{N}\s]"
VARYING_PARTS = {
    r"\bhttps\b": "http",
    rf"\b(?:51 franklin|59 temple|675 mass)\b{_ANY}{{1,80}}?\busa\b": "",
    r"\bhttp fsf org\b": "",
    rf"\bneither the names? of{_ANY}{{1,120}}?nor the names of (?:its|their|any) contributors\b": "neither the name of the copyright holder nor the names of its contributors",
    rf"\bsoftware is provided by{_ANY}{{1,120}}?as is\b": "software is provided by the copyright holders as is",
    rf"\bin no event shall{_ANY}{{1,120}}?be liable\b": "in no event shall the copyright holders be liable",
}
# Headers name the program that they license, at the start of a line.
FREE_SOFTWARE = r"\bis\s+free\s+software\s+you\s+can\b"
PROGRAM_NAMES = {
    rf"\bthis\s+library\s+{FREE_SOFTWARE}": "this program is free software you can",
    rf"(?m)^\s?[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}\x20]{{0,80}}?(?<!this\s{{1,9}}program)\s+{FREE_SOFTWARE}": "this program is free software you can",
}
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Words that licence terms open with, so a copyright notice ends before them even within a line.
OPENINGS = [
    "all rights reserved",
    "everyone is permitted",
    "gnomovision comes with",
    "licensed under",
    "permission is",
    "permission to use",
    "redistribution and use",
    "released under",
    "the contents of this file",
    "this library is",
    "this program",
    "this software is",
    "this source code form",
    "this work is",
]
_MARK = r"(?:copyright\s*(?:\(c\)|©|[0-9]{4}|[<\[{])|\(c\)\s+[0-9]{4}|©)"
# A notice and its holder, over several lines of a paragraph if need be.
COPYRIGHT_NOTICE = rf"{_MARK}(?:(?!\n[^\p{{L}}\p{{N}}]{{0,80}}\n)[\s\S]){{0,300}}?(?:\n[^\p{{L}}\p{{N}}]{{0,80}})?(?=\b(?:{'|'.join(OPENINGS).replace(' ', '[^a-z0-9]+')})\b)"
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\p{{N}}\n]*{_MARK}[^\n]*$"
RIGHTS_RESERVED = r"\ball[^a-z0-9]+rights[^a-z0-9]+reserved\b"
# "2." or "(a)" before a word, wherever it stands in a line; in "version 2." it is no list mark.
LIST_MARK = r"(?=[0-9(])(?<![\p{L}\p{N}.,(-])(?:[0-9]{1,2}[.)]|\([a-z0-9]\))(?=\s)(?<!version[^\p{L}\p{N}]{1,40}[0-9]{1,2}[.)])"


def _replaced(text: Column, parts: dict[str, str]) -> Column:
    for pattern, part in parts.items():
        text = F.regexp_replace(text, pattern, part)
    return text


def _where(text: Column, condition: Callable[[Column], Column], change: Callable[[Column], Column]) -> Column:
    """`text`, changed where the condition holds; `text` is computed once, however often it is used."""
    return F.transform(F.array(text), lambda x: F.when(condition(x), change(x)).otherwise(x))[0]


def canonical(text: Column) -> Column:
    """Lower-case words of a text separated by single spaces, its line breaks kept."""
    # Terms that follow a notice are a paragraph of their own.
    notices = {COPYRIGHT_NOTICE: "\n\n", COPYRIGHT_LINE: "", RIGHTS_RESERVED: ""}
    text = _where(F.lower(text), lambda x: F.greatest(*[x.contains(sign) for sign in ("copyright", "(c)", "©", "reserved")]), lambda x: _replaced(x, notices))
    text = F.regexp_replace(text, LIST_MARK, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    by_length = sorted(EQUIVALENT_SPELLINGS, key=len, reverse=True)
    spellings = {rf"\b{spelling.replace(' ', '[ \n]+')}\b": EQUIVALENT_SPELLINGS[spelling] for spelling in by_length}
    # Few texts hold any of these words, so most skip the replacements.
    text = _where(text, lambda x: x.rlike("|".join(spellings)), lambda x: _replaced(x, spellings))
    text = _where(text, lambda x: x.rlike(FREE_SOFTWARE), lambda x: _replaced(x, PROGRAM_NAMES))
    parts = {pattern.replace(" ", r"\s+"): part for pattern, part in VARYING_PARTS.items()}
    return _where(text, lambda x: x.contains("licen") | x.contains("as is"), lambda x: _replaced(x, parts))


@cache
def known_licences() -> list[tuple[str, str]]:
    """Known texts by SPDX identifier, with the long licences in the folder `licence_texts`.

    Many copies of these end with the terms, so they are also known without
    what follows them.
    """
    known = list(KNOWN_LICENCES)
    for file in sorted(files("scenelens.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        known += [(name, text), (name, terms + end)]
    return known


def digest(words: Column) -> Column:
    """Digest of a canonical text; line breaks count as spaces. Null if there are no words."""
    return F.md5(F.nullif(F.trim(F.regexp_replace(words, r"[ \n]+", " ")), F.lit("")))


def scan_licences(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licences that each document is or names.

    `known` has pairs of a name and a text, `known_licences()` if not given.
    Returns one row per doc_id: `licence` if the whole text is a known
    licence text (the first by name if several are), and `notices`, the
    sorted licences whose known text is a whole line or paragraph. Rows that
    share a doc_id are reported together. Null and empty texts have neither.
    """
    names, texts = zip(*(known_licences() if known is None else known))
    table = (
        docs.sparkSession.createDataFrame(pa.table({"name": names, "text": texts}))
        .select("name", digest(canonical(F.col("text"))).alias("digest"))
        .where("digest is not null")
        .distinct()
    )
    whole = docs.select("doc_id", canonical(F.col("text")).alias("_words"))
    words = F.coalesce("_words", F.lit(""))
    lines = F.transform(F.split(words, "\n", -1), digest)
    # File headers run over several lines; a paragraph of one line is among the lines.
    several = F.filter(F.split(words, r"\n\s*\n", -1), lambda x: F.trim(x, F.lit(" \n")).contains("\n"))
    paragraphs = F.when(words.rlike(r"\n\s*\n"), F.transform(several, digest)).otherwise(F.array().cast("array<string>"))
    units = whole.select("doc_id", F.posexplode(F.concat(F.array(digest(F.col("_words"))), lines, paragraphs)).alias("unit", "digest"))
    # The list of known texts comes from the caller's program, so it is small.
    found = units.where("unit = 0 or digest is not null").join(F.broadcast(table), "digest", "left")
    return (
        found.where("unit = 0 or name is not null")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("unit") == 0, F.col("name"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(F.col("unit") > 0, F.col("name")))).alias("notices"),
        )
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return scan_licences(read_documents(spark, data_dir))
