"""Find the licence of every file, from its own text or from its directory.

The paragraphs of a file, without comment marks, are compared with the standard
licence headers, the titles of the long licences and the wording of the short
ones, by cosine of their TF-IDF vectors, document frequencies being taken over
all files.  Only paragraphs that hold one of a notice's anchors are compared: its
heaviest tokens, chosen so that the others alone can't reach the least
similarity.  A file without a notice takes the licence of the nearest directory
above it that has a licence file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.llm.stored import stored

AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_1_2 = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
BSD_3 = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
BSD_AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.'
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
APACHE = 'under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'
APACHE_REST = ' http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'
ASF = "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to you "
MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
GNU = [  # licence, its name, version and date
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]


def gnu_notices(license: str, name: str, version: str, date: str) -> list[tuple[str, str]]:
    """The title of a GNU licence, and its headers with and without later versions."""
    free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
    later = f"{free} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    warranty = f" This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
    received = f" You should have received a copy of the {name} along with this program. If not, see"
    only = f"{free} version {version} as published by the Free Software Foundation."
    licensed = f"This work is licensed under the {name}, version {version}."
    return [(license, w) for w in (f"{name} Version {version}, {date}", later, later + warranty + received, only, only + warranty + received, licensed)]


# Notices as they stand in file headers and licence files, in one paragraph or in several.
NOTICES = [
    ("MIT", "Licensed under the MIT License."),
    ("MIT", MIT),
    ("MIT", f"{MIT} {MIT_CONDITION} {AS_IS}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", f"Licensed {APACHE}"),
    ("Apache-2.0", f"Licensed {APACHE}{APACHE_REST}"),
    ("Apache-2.0", f"{ASF}{APACHE}"),
    ("Apache-2.0", f"{ASF}{APACHE}{APACHE_REST}"),
    *(notice for gnu in GNU for notice in gnu_notices(*gnu)),
    ("BSD-2-Clause", BSD),
    ("BSD-2-Clause", f"{BSD} {BSD_1_2}"),
    ("BSD-2-Clause", f"{BSD} {BSD_1_2} {BSD_AS_IS}"),
    ("BSD-3-Clause", BSD_3),
    ("BSD-3-Clause", f"{BSD} {BSD_1_2} {BSD_3}"),
    ("BSD-3-Clause", f"{BSD} {BSD_1_2} {BSD_3} {BSD_AS_IS}"),
    ("ISC", f"{ISC}{ISC_CONDITION}"),
    ("0BSD", f"{ISC}."),
    ("MPL-2.0", MPL),
    ("MPL-2.0", f"{MPL} If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
]
COMMENT_MARK = r"(?m)^[ \t]*(?:/\*+|\*+/|\*+(?!\S)|//+!?|#+|;+|--+|%+|dnl\b|rem\b)|\*+/[ \t]*$"
LICENCE_FILE = r"(?i)/((licen[cs]e|copying|notice|index)([-.][^/]*)?)?$"


def tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def paragraphs(text: Column) -> Column:
    """Distinct parts of a text or web page between tags and empty lines, without comment marks."""
    visible = F.regexp_replace(text, r"(?is)<(script|style)\b.*?</\1>", "\n\n")
    bare = F.regexp_replace(F.regexp_replace(visible, "<!--|-->", "\n\n"), COMMENT_MARK, "")
    return F.array_distinct(F.transform(F.split(bare, r"<[^<>]*>|\n\s*\n"), F.trim))


def weighted(words: DataFrame, frequencies: DataFrame, files: int, *key: str) -> DataFrame:
    """TF-IDF weights, of length one for each key, of a frame with the key and its tokens."""
    counts = words.groupBy(*key, "token").agg(F.count("*").alias("tf")).join(frequencies, "token", "left")
    weight = (1 + F.log("tf")) * (1 + F.log((1 + F.lit(files)) / (1 + F.coalesce("df", F.lit(0)))))
    raw = counts.select(*key, "token", weight.alias("w"))
    norms = raw.groupBy(*key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norms, list(key)).select(*key, "token", (F.col("w") / F.col("norm")).alias("w"))


def scan_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.7) -> DataFrame:
    """Each row of ``files`` (path, text and others) with license, score and licensed_by instead of its text.

    licensed_by is the file itself or the directory whose licence it inherits.
    Each row is judged by its own text; the path only tells its directories.  Of
    several notices in one text the most similar counts, then the first by name.
    The two clauses of BSD-2-Clause are also in BSD-3-Clause, and any licence may
    follow "All rights reserved", so those count only without the other.  Rows
    without any licence have nulls, as do null paths.
    """
    spark = files.sparkSession
    files = files.withColumn("text_key", F.when(F.col("path").isNotNull(), F.md5("text")))
    count = files.count()
    frequencies = files.select(F.explode(F.array_distinct(tokens(F.col("text")))).alias("token")).groupBy("token").agg(F.count("*").alias("df"))
    templates = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, wording string")
    vocabulary = templates.select(F.explode(tokens(F.col("wording"))).alias("token")).distinct()
    known = frequencies.join(F.broadcast(vocabulary), "token", "left_semi")  # as long as the notices
    words = templates.select("notice", "license", F.explode(tokens(F.col("wording"))).alias("token"))
    template_weights = weighted(words, known, count, "notice", "license")
    lighter = F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("notice").orderBy("w", "token"))
    vectors = [tuple(r) for r in template_weights.withColumn("lighter", lighter).collect()]  # of the notices only
    anchors = sorted({r[2] for r in vectors if r[4] >= least * least - 1e-9})
    template_weights = spark.createDataFrame([(i, name, token, w) for i, name, token, w, _ in vectors], "notice int, license string, token string, template_w double")

    holds_anchor = F.arrays_overlap(tokens(F.col("paragraph")), F.array(*map(F.lit, anchors)))
    found = files.select("text_key", F.explode(paragraphs(F.col("text"))).alias("paragraph")).where(holds_anchor)
    distinct = found.select("paragraph").distinct()
    weights = weighted(distinct.select("paragraph", F.explode(tokens(F.col("paragraph"))).alias("token")), frequencies, count, "paragraph")
    cosine = F.sum(F.col("w") * F.col("template_w"))
    similar = weights.join(F.broadcast(template_weights), "token").groupBy("paragraph", "notice", "license").agg(cosine.alias("score")).where(F.col("score") >= least)
    best = F.max_by(F.struct("license", "score"), F.struct(F.round("score", 9), -F.col("notice"))).alias("best")
    noticed = found.join(similar.groupBy("paragraph").agg(best), "paragraph").select("text_key", "best.*")
    names = noticed.groupBy("text_key").agg(F.collect_set("license").alias("names"), F.collect_set(ranked("license", "score")).alias("notices"))
    others = F.size(F.array_remove("names", "all-rights-reserved")) > 0
    counts = F.filter("notices", lambda n: ~((n["license"] == "all-rights-reserved") & others | (n["license"] == "BSD-2-Clause") & F.array_contains("names", "BSD-3-Clause")))
    own = stored(names.select("text_key", F.array_min(counts).alias("own")).select("text_key", "own.license", "own.score"), "licence-notices")

    judged = files.drop("text").join(own, "text_key", "left").drop("text_key")
    directory = F.regexp_extract("path", r"(?s)^(.*/)", 1)
    of_directory = judged.where(F.col("license").isNotNull() & F.regexp_like("path", F.lit(LICENCE_FILE))).select(directory.alias("directory"), "license", "score")
    of_directory = of_directory.groupBy("directory").agg(F.min(ranked("license", "score")).alias("d"))
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/")))
    bare = judged.where("license IS NULL AND path LIKE '%/%'").select("path").distinct()
    inherited = bare.select("path", F.explode(above).alias("directory")).join(of_directory, "directory")
    nearest = inherited.groupBy("path").agg(F.max_by(F.struct("d.license", "d.score", "directory"), F.length("directory")).alias("n"))
    has_own = F.col("license").isNotNull()
    return judged.join(nearest, "path", "left").withColumns(
        {
            "licensed_by": F.when(has_own, F.col("path")).otherwise(F.col("n.directory")),
            "score": F.when(has_own, F.col("score")).otherwise(F.col("n.score")),
            "license": F.coalesce("license", "n.license"),
        }
    ).drop("n")


def ranked(license: str, score: str) -> Column:
    """Licence and score in a struct that is smallest for the highest score, then the first name."""
    return F.struct((-F.round(score, 9)).alias("order"), license, score)
