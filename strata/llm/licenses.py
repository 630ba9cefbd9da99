"""Finds licence notices and licence texts in documents.

A text is compared with licence templates as a whole, by paragraph, by line and by sentence, so
a short notice inside a long document is found as well as a full licence text. A licence text may
spread over neighbouring paragraphs, which are then compared together. Both sides are
normalised (lower case, punctuation dropped) and compared by the Dice coefficient of their
sets of word bigrams. For a coefficient of at least t, the sizes a and b of two sets must
satisfy a * t / (2 - t) <= b <= a * (2 - t) / t; templates are joined on exactly the sizes
these bounds admit, so most pairs are never compared.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

THRESHOLD = 0.85
# Share of a paragraph's bigrams that must be in some template for it to start or end a licence text.
EDGE_SHARE = 0.3

SENTENCE = r"(?<=[.!?])\s+"
# Words too common in any text to pick out a licence by.
EVERYDAY = set("a and any are as by for in is it of on or out that the this to under with work you".split())
# Names under which notices cite a licence, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0 Universal License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL version 3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
}
# How notices introduce the name.
PHRASES = [
    "Released under the {}", "Released under {}", "Licensed under the {}", "Licensed under {}",
    "Distributed under the {}", "This work is licensed under the {}", "This work is licensed under {}",
    "This project is licensed under the {}", "This software is released under the {}",
]
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. """
BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission. """
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
# Full licence texts and standard file headers, without the copyright line.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under
the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT
ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU General Public License for more details. You should have received a copy of the GNU General Public License
along with this program. If not, see <https://www.gnu.org/licenses/>.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details. You should have received a copy of the GNU General Public License along with this program;
if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.""",
    "LGPL-3.0": """This library is free software: you can redistribute it and/or modify it under the terms of the
GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
Lesser General Public License for more details. You should have received a copy of the GNU Lesser General Public
License along with this library. If not, see <https://www.gnu.org/licenses/>.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero
General Public License for more details. You should have received a copy of the GNU Affero General Public License
along with this program. If not, see <https://www.gnu.org/licenses/>.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER,
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}


def default_templates() -> list[tuple[str, str]]:
    """(licence, text) of every built-in template: notices in all phrasings, then full texts."""
    notices = [(spdx, p.format(n)) for spdx, names in NAMES.items() for n, p in product(names, PHRASES)]
    return notices + list(TEXTS.items())


def normalised(text: Column) -> Column:
    """Lower case, with every run of other characters than letters, digits and line ends as one space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def words_of(text: Column) -> Column:
    """The words of a normalised text."""
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")


def bigrams(words: Column) -> Column:
    """Hashes of the distinct word bigrams; none for fewer than two words."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: F.xxhash64(a, b)))


def keywords(templates: list[list[str]], threshold: float) -> list[str]:
    """Words of which every text that matches one of the templates (lists of words) holds at least one.

    A match may lack only some of a template's bigrams, and a missing word breaks at least
    one of them, so one word more than that suffices. Words that other templates gave
    already are taken first, then long ones, and everyday words last.
    """
    out: set[str] = set()
    for words in templates:
        pairs = len(set(zip(words, words[1:])))
        missing = pairs - math.ceil(pairs * threshold / (2 - threshold) - 1e-9)
        out.update(sorted(set(words), key=lambda w: (w in EVERYDAY, w not in out, -len(w), w))[: missing + 1])
    return sorted(out)


def any_word(words: list[str]) -> str:
    """A regular expression for one of the words, grouped by first letter to fail early."""
    by_first: dict[str, list[str]] = {}
    for w in words:
        by_first.setdefault(w[0], []).append(w[1:])
    return r"\b(?:" + ("|".join(f"{c}(?:{'|'.join(rest)})" for c, rest in by_first.items()) or "$^") + r")\b"


def paragraph_runs(body: Column, pairs: list[int], most_words: int) -> Column:
    """Runs of two and more neighbouring paragraphs, of up to ``most_words`` words, that may hold a licence text.

    Gives structs of ``part``, a negative number for the paragraph that starts the run, and ``body``.

    The best match neither starts nor ends with a paragraph that has few of its bigrams in the
    templates: without that paragraph it would match better. So only others start or end a run.
    """
    held = F.transform(F.split(body, r"\n\s*\n"), lambda p: F.struct(p.alias("p"), words_of(p).alias("w")))
    held = F.filter(held, lambda x: F.size(x["w"]) > 0)
    held = F.transform(held, lambda x: F.struct(x["p"].alias("p"), F.size(x["w"]).alias("n"), bigrams(x["w"]).alias("b")))
    held = F.transform(held, lambda x: F.struct(
        x["p"].alias("p"), x["n"].alias("n"),
        ((F.size(x["b"]) > 0) & (F.size(F.filter(x["b"], lambda b: b.isin(pairs))) >= EDGE_SHARE * F.size(x["b"]))).alias("edge"),
    ))

    def runs_from(x: Column, i: Column, all_: Column) -> Column:
        # Every paragraph has a word, so no run has more paragraphs than words.
        none = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"), F.array().cast("array<string>").alias("runs"))
        grown = F.aggregate(F.slice(all_, i + 1, F.lit(most_words)), none, lambda a, y: F.when(
            a["n"] + y["n"] > most_words, F.struct(a["text"].alias("text"), F.lit(most_words).alias("n"), a["runs"].alias("runs"))
        ).otherwise(F.struct(
            F.concat(a["text"], F.lit("\n"), y["p"]).alias("text"), (a["n"] + y["n"]).alias("n"),
            F.when(y["edge"] & (a["n"] > 0), F.array_append(a["runs"], F.concat(a["text"], F.lit("\n"), y["p"]))).otherwise(a["runs"]).alias("runs"),
        )))
        runs = F.when(x["edge"], grown["runs"]).otherwise(F.array().cast("array<string>"))
        return F.transform(runs, lambda r: F.struct((-1 - i).alias("part"), r.alias("body")))

    # The paragraphs are bound to a variable, so that they are split once for each text.
    return F.flatten(F.flatten(F.transform(F.array(held), lambda all_: F.transform(all_, lambda x, i: runs_from(x, i, all_)))))


def scan(
    docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Licences found in each document.

    Returns one row per document and licence: doc_id, license, score (the best coefficient),
    places (how many parts of the text match best with that licence) and matched_text (the
    best part, normalised). A part counts for the licence it is most similar to, the first
    by name on a tie. NULL, empty and one-word texts match nothing; rows that repeat a
    doc_id are reported together.
    """
    spark = docs.sparkSession
    ratio = threshold / (2 - threshold)
    known = spark.createDataFrame(templates if templates is not None else default_templates(), "license string, body string")
    # The templates are a short list from the caller, so they fit the driver and a broadcast.
    known = known.select("license", words_of(normalised(F.col("body"))).alias("words"))
    known = [(r.license, r.words, r.wanted) for r in known.select("*", bigrams(F.col("words")).alias("wanted")).collect() if r.wanted]
    bounds = [
        (name, wanted, math.ceil(len(wanted) * ratio - 1e-9), math.floor(len(wanted) / ratio + 1e-9))
        for name, _, wanted in known
    ]
    admitted = spark.createDataFrame(bounds, "license string, wanted array<bigint>, least int, most int").distinct()
    admitted = admitted.select("license", "wanted", F.explode(F.sequence("least", "most")).alias("n"))
    pairs = sorted({b for _, _, wanted in known for b in wanted})
    longest = max((b[3] for b in bounds), default=0)

    held = any_word(keywords([words for _, words, _ in known], threshold))
    most_words = math.floor(max((len(words) for _, words, _ in known), default=0) / ratio)
    clean = docs.filter(F.lower("text").rlike(held)).select(
        "doc_id", normalised(F.col("text")).alias("body"),
        F.concat(*(F.transform(F.split("text", ends), normalised) for ends in (SENTENCE, SENTENCE + r"|\n"))).alias("sentences"),
    )
    clean = clean.withColumn("runs", paragraph_runs(F.col("body"), pairs, most_words))
    parts = F.array_distinct(F.concat(F.array("body"), F.split("body", r"\n\s*\n"), F.split("body", r"\n"), "sentences"))
    parts = F.concat(F.transform(parts, lambda p, i: F.struct(i.alias("part"), p.alias("body"))), "runs")
    # Built inside the generator, so that later filters do not repeat the work.
    parts = F.transform(parts, lambda p: F.struct(p["part"].alias("part"), p["body"].alias("body"), words_of(p["body"]).alias("words")))
    parts = F.transform(parts, lambda p: F.struct(p["part"].alias("part"), p["body"].alias("body"), bigrams(p["words"]).alias("found")))
    units = clean.select("doc_id", F.xxhash64("body").alias("text_id"), F.explode(parts).alias("unit")).select("doc_id", "text_id", "unit.*")
    units = units.withColumn("n", F.size("found")).filter(F.col("n").between(1, longest))
    # A match shares at least n * ratio bigrams, so one of the first n - n * ratio + 1 is in a template.
    lead = f"slice(found, 1, cast(floor(n * {1 - ratio} + 1e-9) as int) + 1)"
    units = units.filter(f"exists({lead}, b -> b in ({', '.join(f'{p}L' for p in pairs) or 'null'}))")
    score = 2 * F.size(F.array_intersect("found", "wanted")) / (F.size("found") + F.size("wanted"))
    hits = units.join(F.broadcast(admitted), "n").withColumn("score", score).filter(F.col("score") >= threshold)
    # Of the runs that start at one paragraph, the best counts.
    order = F.struct(-F.col("score"), "license", "body")
    best = hits.groupBy("doc_id", "text_id", "part").agg(
        F.max("score").alias("score"), F.min_by("license", order).alias("license"), F.min_by("body", order).alias("body")
    )
    return best.groupBy("doc_id", "license").agg(
        F.max("score").alias("score"),
        F.count("*").alias("places"),
        F.min_by("body", F.struct(-F.col("score"), "part")).alias("matched_text"),
    )


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences found in the documents table."""
    return scan(read_table(spark, source_dir, "documents"))
