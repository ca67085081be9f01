"""Licences that documents consist of or name, by digests of canonical text.

Texts are brought to a canonical form: lines with copyright notices go, letters
are lower-cased, equivalent spellings become one, and everything but letters and
digits becomes single spaces. Digests of whole texts, and of single lines that
speak of a licence, are joined with the digests of known licences.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# names of licences as notices write them, with their SPDX identifiers
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL version 3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
# how notices begin before the name
OPENINGS = ["", "Licensed under", "Released under", "Distributed under", "Available under", "Published under", "This work is licensed under", "This file is licensed under", "This program is licensed under"]
# spellings that mean the same
EQUIVALENT = {"licence": "license", "licenced": "licensed", "non commercial": "noncommercial", "share alike": "sharealike", "copyright holders": "copyright owners", "copyright holder": "copyright owner", "https": "http"}

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

# standard texts of the longer licences, one file each, named by SPDX identifier
TEXTS = Path(__file__).with_name("licence_texts")
# headings that files put above texts that have none of their own
HEADINGS = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License", "ISC License (ISC)", "ISC License (ISCL)"],
    "BSD-2-Clause": ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "Modified BSD License", "BSD License"],
}
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
# lines that name the owner, with or without a year; "Copyright" may also begin a line of a licence's own sentences
NOTICES = "|".join([
    r"^\W*(?i:copyright|\(c\)|©)\W.*\d{4}",
    r"^\W*(?i:copyright)\W*(?i:\(c\)|©)",
    r"^\W*©",
    r"^\W*Copyright[ \t:]+(?!(?:Licen[cs]e|Holder|Owner|Notice|Law|Act|Treaty|Interest|Statement|Right|Office|And)s?\b)(?:by\b|[\p{Lu}<\[{])",
    r"^\W*(?i:all rights reserved)\W*$",
])


def standard_texts() -> list[tuple[str, str]]:
    """Licences and their whole texts, in every form that files usually have."""
    texts = {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXTS.glob("*.txt"))} | {"MIT": MIT_TEXT, "ISC": ISC_TEXT}
    texts["BSD-3-Clause"] = texts["BSD-2-Clause"].replace("THIS SOFTWARE IS", BSD_THIRD_CLAUSE + "THIS SOFTWARE IS", 1)
    forms = []
    for spdx, text in texts.items():
        bodies = [text]
        if spdx.startswith("BSD"):
            bodies.append(re.sub(r"(?m)^\d\. ", "* ", text))
        terms, end, appendix = text.partition("END OF TERMS AND CONDITIONS")
        if appendix:  # on how to apply the licence; often left out
            bodies += [terms, terms + end]
        headings = ["", *(article + heading for heading in HEADINGS.get(spdx, []) for article in ("", "The "))]
        forms += [(spdx, heading + "\n" + body) for body in bodies for heading in headings]
    return forms


def canonical(text: Column) -> Column:
    """The canonical form of a text; null for null."""
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line.rlike(NOTICES)), " ")
    # spaces around the words let whole words be replaced
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(" {} ".format(spelling)), F.lit(" {} ".format(usual)))
    return F.trim(F.regexp_replace(plain, "  +", " "))


def known_licences(like: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """``digest, licence`` of the notices and texts above and of ``texts(licence, text)``.

    ``like`` is any DataFrame of the session.
    """
    rows = [(spdx, " ".join([opening, article + name]).strip()) for spdx, names in NAMES.items() for name in names for opening in OPENINGS for article in ("", "the ")]
    rows += [(spdx, "SPDX-License-Identifier: " + spdx) for spdx in NAMES]
    rows += standard_texts()
    known = like.sparkSession.createDataFrame(rows, "licence string, text string")
    known = known if texts is None else known.unionByName(texts.select("licence", "text"))
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """``doc_id, whole_text, notices`` for every row of ``docs(doc_id, text)``.

    ``whole_text`` is the licence whose text the document is, if any; ``notices``
    lists the licences that single lines name, ascending, each once. More known
    licences may be given as ``texts(licence, text)``. Null and empty texts have
    none; repeated rows have equal results; other columns are ignored.
    """
    known = known_licences(docs, texts)
    rows = docs.select("doc_id", F.xxhash64("text").alias("name"), F.sha2(canonical(F.col("text")), 256).alias("digest"))
    speaking = F.filter(F.split("text", "\n"), lambda line: line.rlike("(?i)licen[cs]|spdx|gpl|cc.by|cc0|creative commons|mpl"))
    lines = docs.select(F.xxhash64("text").alias("name"), F.explode(speaking).alias("line")).select("name", F.sha2(canonical(F.col("line")), 256).alias("digest"))
    notices = lines.join(known, "digest").groupBy("name").agg(F.array_sort(F.collect_set("licence")).alias("notices"))
    named = rows.join(known.withColumnRenamed("licence", "whole_text"), "digest", "left").join(notices, "name", "left")
    return named.select("doc_id", "whole_text", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
