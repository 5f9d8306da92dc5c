"""Find license notices in documents with MinHash bands over text windows.

Texts are cut to overlapping windows of several lengths, so that every notice
lies whole in a window at most four times as long. A window and a notice meet if
the smallest of their shingle hashes agree in any of ``BANDS`` orderings. For a
window with one shingle in eight from a notice that happens with a chance of
1 - (7/8)^64, over 99.9 %, and more surely for longer notices. Windows that meet
a notice are then verified by exact containment of its shingles.

All steps are column expressions and joins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.pinning import pinned

SHINGLE = 5
BANDS = 64
CONTAINED = 0.8
SHORTEST = 6  # words of the shortest notices that windows are cut for; lengths double from there

# Notices by which works state their license, and texts of short licenses.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL header": "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL header": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to this work",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the 'Software'), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software. THE SOFTWARE IS PROVIDED 'AS IS', WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
        "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
        "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
        "OTHER DEALINGS IN THE SOFTWARE."
    ),
    "BSD-3-Clause text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
        "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS 'AS IS' AND ANY "
        "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
        "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE "
        "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
        "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
        "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT "
        "(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
        "POSSIBILITY OF SUCH DAMAGE."
    ),
}


def _words(text: Column) -> Column:
    """Runs of a-z and 0-9 in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")


def _shingles(words: str) -> Column:
    """A hash of every run of SHINGLE words in a column of words."""
    return F.when(F.size(words) >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.size(words) - SHINGLE), lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(SHINGLE)))))


def _bands(shingles: Column) -> Column:
    """The smallest hash in each of BANDS orderings, for which every shingle is hashed anew."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.struct(
        band.alias("band"), F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, band))).alias("least")))


def _windows(shingles: str, length: int, wanted: Column) -> Column:
    """Windows of twice ``length`` words that step by ``length`` and hold a wanted shingle."""
    cut = F.transform(F.sequence(F.lit(0), F.size(shingles) - 1, F.lit(length)), lambda at: F.struct(
        F.lit(length).alias("length"), at.alias("word"), F.slice(F.col(shingles), at + 1, 2 * length - SHINGLE + 1).alias("held")))
    return F.filter(cut, lambda window: F.arrays_overlap(window["held"], wanted))


def find_notices(docs: DataFrame, notices: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where documents hold a license notice.

    Returns ``id``, ``license``, ``word`` (first word of the best window) and
    ``contained`` (share of the notice's shingles in it, 0.8 or more), one row
    per document and license. Null, empty and shorter texts hold none, and rows
    that share an identifier are reported together. A notice needs five words and
    may be as long as a whole license.
    """
    spark = docs.sparkSession
    table = json.dumps([{"license": k, "notice": v} for k, v in (notices or NOTICES).items()])
    known = spark.range(1).select(F.inline(F.from_json(F.lit(table), "array<struct<license:string,notice:string>>")))
    known = known.select("license", _words(F.col("notice")).alias("words")).select(
        "license", F.size("words").alias("n"), F.array_distinct(_shingles("words")).alias("wanted")).where("wanted is not null")
    # The notices are a fixed short list: their hashes are constants of the plan.
    listed = known.select("n", "wanted").collect()
    every = F.array(*map(F.lit, sorted({h for r in listed for h in r["wanted"]}))).cast("array<bigint>")
    lengths = [SHORTEST]
    while lengths[-1] < max((r["n"] for r in listed), default=0):
        lengths.append(2 * lengths[-1])
    fits = F.array_min(F.filter(F.array(*map(F.lit, lengths)), lambda n: n >= F.col("n")))
    known = known.select("license", "wanted", fits.alias("length"))

    # Pinned: each step is computed once per row, not again inside every use of it.
    words = docs.select(F.col(id_col).alias("id"), pinned(_words(F.col(text_col).cast("string"))).alias("words"))
    hashed = words.select("id", pinned(_shingles("words")).alias("shingles"))
    # Only a window with a shingle of some notice can meet one in a band, and few documents have any.
    near = hashed.where(F.arrays_overlap("shingles", every))
    windows = near.select("id", F.inline(F.flatten(F.array(*(_windows("shingles", n, every) for n in lengths)))))
    met = windows.select("id", "word", "length", "held", F.inline(_bands(F.col("held"))))
    bands = known.select("license", "wanted", "length", F.inline(_bands(F.col("wanted"))))
    contained = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    found = met.join(F.broadcast(bands), ["length", "band", "least"]).select("id", "license", "word", contained.alias("contained"))
    best = F.min_by(F.struct("word", "contained"), F.struct(-F.col("contained"), F.col("word")))
    return found.where(F.col("contained") >= CONTAINED).groupBy("id", "license").agg(best.alias("best")).select(
        "id", "license", "best.word", "best.contained")
