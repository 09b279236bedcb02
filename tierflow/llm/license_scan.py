"""Licences of files, from notices in their text or from the folder they lie in.

Lines and paragraphs that speak of a licence, whole comments at the top of a file and whole licence
files are compared with templates by the cosine of their TF-IDF vectors; the best template above
a threshold names the licence. The templates are usual notices, the full short licences, and the
customary headers and titles of the long ones. A
licence file (LICENSE, COPYING and the like) speaks for its folder: a file without a
notice of its own takes the licence of the nearest folder above it that has one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.session import written

_BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
_BSD_CLAUSES = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, "
    "THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS "
    "BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal "
    "in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
)
_MIT_END = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS "
    "FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER "
    "IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)


def _gnu_header(name: str, version: int) -> str:
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


# SPDX identifiers with customary notices, headers, titles and full texts.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license, the 3-Clause BSD License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0, Creative Commons Attribution 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain, the Unlicense"),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_END),
    ("BSD-2-Clause", _BSD_START + _BSD_CLAUSES + _BSD_END),
    ("BSD-3-Clause", _BSD_START + _BSD_CLAUSES + _BSD_NAMES + _BSD_END),
    ("GPL-2.0", _gnu_header("General Public License", 2)),
    ("GPL-3.0", _gnu_header("General Public License", 3)),
    ("LGPL-3.0", _gnu_header("Lesser General Public License", 3)),
    ("AGPL-3.0", _gnu_header("Affero General Public License", 3)),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
]
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|public domain|\bcc[ 0-]"
GRANTS = r"(?i)licen[cs]e|public domain|permission\W+is\W+hereby\W+granted|redistribution\W+and\W+use"
COMMENT_LINE = r"^\s*([#*;%]|//|/\*|--|<!--|$)"
BETWEEN_PARAGRAPHS = r"\R[\s#*;%/-]*\R"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice|unlicense)([.-].*)?$"
NOT_IN_WORDS = r"[^a-z0-9]+"


def _words(text: Column) -> Column:
    """Lower-case words; a version such as 2.0 gives its numbers, with a closing .0 left out."""
    plain = F.regexp_replace(F.lower(text), r"(\d)\.0\b", "$1")
    return F.filter(F.split(plain, NOT_IN_WORDS), lambda w: w != "")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", min_cosine: float = 0.75) -> DataFrame:
    """The licence of every file.

    Returns one row per input row: the path, ``license`` (an SPDX identifier, or NULL),
    ``similarity`` of the file's best notice to its template, ``origin`` (``notice``,
    ``folder`` or ``none``) and ``licensed_in`` (the folder whose licence file decided).

    All lines and paragraphs of all texts are read. Of equally similar templates the alphabetically
    first licence counts; of several licence files in one folder the most similar. A file with a
    NULL path can have a notice but inherits nothing; NULL and empty texts have none.
    Repeated rows stay repeated; other columns are ignored.
    """
    spark = files.sparkSession
    rows = files.select(F.col(path_col).alias("path"), F.coalesce(text_col, F.lit("")).alias("text"))
    templates = spark.createDataFrame([(i, *t) for i, t in enumerate(TEMPLATES)], "template int, license string, notice string")
    template_terms = templates.select("template", "license", F.explode(_words(F.col("notice"))).alias("term"))
    vocabulary = sorted(r["term"] for r in template_terms.select("term").distinct().collect())

    # In how many texts the templates' terms occur; other terms weigh as much as the rarest possible.
    in_templates = F.array(*map(F.lit, vocabulary))
    total = rows.count()
    frequency = rows.select(F.explode(F.array_intersect(_words(F.col("text")), in_templates)).alias("term")).groupBy("term").count()
    found = {r["term"]: r["count"] for r in frequency.collect()}
    rarest = math.log(total + 1) + 1
    weights = {term: math.log((total + 1) / (found.get(term, 0) + 1)) + 1 for term in vocabulary}
    idf = spark.createDataFrame(list(weights.items()), "term string, idf double")
    vectors = template_terms.groupBy("template", "license", "term").agg(F.count("*").alias("tf")).join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    lengths = vectors.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    vectors = written(vectors.join(lengths, "template").select("template", "license", "term", "idf", (F.col("weight") / F.col("length")).alias("unit")), "licence-templates")

    # Each different notice is compared once, however many files carry it.
    every_line = F.split("text", r"\R")
    lines = F.filter(every_line, lambda line: line.rlike(SPEAKS_OF_LICENCE))
    # The lines before the first that is no comment; all if there is none.
    code_at = F.array_position(F.transform(every_line, lambda line: ~line.rlike(COMMENT_LINE)), True)
    top = F.array_join(F.when(code_at > 0, F.slice(every_line, F.lit(1), (code_at - 1).cast("int"))).otherwise(every_line), "\n")
    comment = F.regexp_extract("text", r"\A\s*/\*([\s\S]*?)\*/", 1)
    whole = F.when(F.substring_index("path", "/", -1).rlike(LICENCE_FILE), F.col("text")).otherwise("")
    blocks = F.filter(F.concat(F.split("text", BETWEEN_PARAGRAPHS), F.array(top, comment, whole)), lambda block: block.rlike(GRANTS))
    spoken = F.when(F.col("text").rlike(GRANTS), F.concat(lines, blocks)).otherwise(lines)
    notices = written(rows.select("path", F.xxhash64("path", "text").alias("file"), F.array_distinct(F.transform(spoken, lambda line: F.array_join(_words(line), " "))).alias("notices")), "licence-notices")
    # Rows of words carry a notice's number, not its text.
    each = written(notices.select(F.explode("notices").alias("notice")).distinct().withColumn("number", F.monotonically_increasing_id()), "numbered-notices")
    terms = each.select("number", F.explode(F.split("notice", " ")).alias("term")).groupBy("number", "term").agg(F.count("*").alias("tf"))
    # The templates are a short, fixed list.
    weighed = terms.join(F.broadcast(idf), "term", "left").withColumn("weight", F.col("tf") * F.coalesce("idf", F.lit(rarest)))
    norms = weighed.groupBy("number").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = weighed.join(F.broadcast(vectors.select("template", "license", "term", "unit")), "term").groupBy("number", "template", "license").agg(F.sum(F.col("weight") * F.col("unit")).alias("product"))
    cosine = F.round(F.col("product") / F.col("length"), 9)
    best = F.max_by(F.struct("similarity", "license"), F.struct("similarity", F.col("template") * -1))
    similar = products.join(norms, "number").withColumn("similarity", cosine).where(F.col("similarity") >= min_cosine)
    known = written(similar.groupBy("number").agg(best.alias("best")).join(each, "number").select("notice", "best"), "known-notices")
    own = notices.select("file", F.explode("notices").alias("notice")).join(known, "notice").groupBy("file").agg(F.max("best").alias("best"))
    judged = written(notices.select("path", "file").join(written(own, "own-licences"), "file", "left").select("path", "best"), "judged-files")

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    name = F.substring_index("path", "/", -1)
    speaking = written(judged.where(name.rlike(LICENCE_FILE) & F.col("best").isNotNull()).groupBy(folder.alias("above")).agg(F.max("best")["license"].alias("license")), "folder-licences")
    folders = judged.where("best is null and path is not null").select(folder.alias("folder")).distinct()
    # Every folder with all those above it, the root (an empty path) included.
    parts = F.split("folder", "/")
    above = F.explode(F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))))
    nearest = folders.select("folder", above.alias("above")).distinct().join(speaking, "above").groupBy("folder").agg(F.max_by(F.struct("above", "license"), F.length("above")).alias("from"))
    placed = judged.withColumn("folder", F.when(F.col("best").isNull(), folder)).join(written(nearest, "inherited-licences"), "folder", "left")
    return placed.select(
        F.col("path").alias(path_col), F.coalesce("best.license", "from.license").alias("license"), F.col("best.similarity").alias("similarity"),
        F.when(F.col("best").isNotNull(), "notice").when(F.col("from").isNotNull(), "folder").otherwise("none").alias("origin"), F.col("from.above").alias("licensed_in"),
    )
