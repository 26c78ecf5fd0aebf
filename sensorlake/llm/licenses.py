"""Recognising licence texts by a digest of their canonical form.

Texts that differ in case, punctuation, line breaks, copyright lines or equivalent spellings
have the same digest. Digests of whole documents, and of each of their lines for notices of
one line, are joined with those of known licences.

The folder ``license_texts`` has the long licences, each file named by its SPDX identifier, with
``_`` before the name of a variant. The first paragraph of a file is the licence's title.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import row_key

# Known texts by their SPDX identifier: short licences, and notices that refer to one.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
the specific language governing permissions and limitations under the License.""",
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ),
]

# Usual titles of licences, besides those in their files.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "New BSD License", "BSD License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# What comes after these words in a licence tells how to apply it, and is often left out.
END = "END OF TERMS AND CONDITIONS"

# Spellings that mean the same in a licence, after lower-casing and removal of punctuation.
SPELLINGS = [
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("copyright holder", "copyright owner"),
    ("copyright holders", "copyright owners"),
    ("version", "v"),
    ("https", "http"),
]

# (?md): lines end at \n alone.
_COPYRIGHT = r"(?md)^[^\w\n]*(copyright|©|\(c\)|all rights reserved)(?!\w).*$"


def canonical(text: Column) -> Column:
    """A text in canonical form, its lines empty where they state a copyright or have no words."""
    words = F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT, ""), r"[^\p{L}\p{N}\n]+", " ")
    return F.trim(F.replace(F.replace(words, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n")))


def _joined(text: Column) -> Column:
    """The lines of a canonical text as one."""
    return F.trim(F.regexp_replace(text, r"\n+", " "))


def _digest(words: Column) -> Column:
    """The digest of canonical text, equivalent spellings made one."""
    words = F.concat(F.lit(" "), words, F.lit(" "))
    for spelling, usual in SPELLINGS:
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.sha2(words, 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """The texts of common licences and notices as ``(license, text)``, with and without a title."""
    rows = [(name, f"{title}{text}") for name, text in KNOWN for title in ["", *(f"{t}\n" for t in TITLES.get(name, []))]]
    for file in sorted(files("sensorlake.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name = file.name.removesuffix(".txt").split("_")[0]
        title, text = re.split(r"\n\s*\n", file.read_text("utf-8").strip(), maxsplit=1)
        terms, end, _ = text.partition(END)
        rows += [(name, f"{t}\n{x}") for t in ["", title, *TITLES.get(name, [])] for x in {text, terms + end}]
    return spark.createDataFrame(rows, "license string, text string")


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", known: DataFrame | None = None) -> DataFrame:
    """The licences in each document: ``(id, whole, notices)``.

    ``whole`` is the licence whose text the document is, or NULL; ``notices`` lists the
    lines, counted from 0, that are a known notice: ``[(line, license), ...]``, empty if there
    are none. NULL and empty texts hold none. There is a result for each row; those that
    repeat id and text are alike. ``known`` has the texts to look for, as ``(license, text)``;
    by default, those of ``known_licenses``. Of licences with the same text, the first by name counts.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    known = known.select("license", _digest(_joined(canonical(F.col("text")))).alias("digest")).groupBy("digest").agg(F.min("license").alias("license"))

    texts = docs.select(row_key(id_column, text_column).alias("doc"), canonical(F.col(text_column)).alias("text"))
    # The whole text comes first, as line -1.
    texts = texts.select("doc", F.posexplode(F.concat(F.array(_joined(F.col("text"))), F.split("text", "\n", -1))).alias("line", "words"))
    texts = texts.withColumn("line", F.col("line") - 1).where(F.col("words") != "")
    texts = texts.withColumn("digest", _digest(F.col("words")))
    found = texts.join(F.broadcast(known), "digest").groupBy("doc").agg(
        F.max(F.when(F.col("line") < 0, F.col("license"))).alias("whole"),
        F.array_sort(F.collect_set(F.when(F.col("line") >= 0, F.struct("line", "license")))).alias("notices"),
    )
    out = docs.select(F.col(id_column).alias("id"), row_key(id_column, text_column).alias("doc")).join(found, "doc", "left")
    none = F.array().cast("array<struct<line:int,license:string>>")
    return out.select("id", "whole", F.coalesce("notices", none).alias("notices"))
