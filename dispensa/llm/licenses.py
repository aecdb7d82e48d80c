"""Licence scan of a file tree: statements in the files, and what directories pass on.

Headers, paragraphs and whole licence files are compared with full licence texts and headers,
and single lines with short statements, by the cosine of their TF-IDF vectors, held as rows of
terms.  Only what speaks of a licence is compared.  A file without a statement of its own takes the
licence of the nearest directory above it that has a licence file.  Everything is joins
and aggregations, and equal passages are compared once.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispensa.session import materialize

MIN_COSINE = 0.6
#: Usual short statements of common licences, by SPDX identifier.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
#: Full licence texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
_GNU = (
    "This {what} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    "This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU {name} for more details.",
    "You should have received a copy of the GNU {name} along with this {what}.  If not, see <https://www.gnu.org/licenses/>.",
)
#: Usual file headers, by paragraphs; the first one names the licence and is also compared alone.
HEADERS = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
        "http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    *(
        (license, *(part.format(what=what, colon=colon, name=name, version=version) for part in _GNU))
        for license, what, colon, name, version in (
            ("GPL-2.0", "program", ";", "General Public License", "2"),
            ("GPL-3.0", "program", ":", "General Public License", "3"),
            ("LGPL-2.1", "library", ";", "Lesser General Public License", "2.1"),
            ("LGPL-3.0", "library", ":", "Lesser General Public License", "3"),
            ("AGPL-3.0", "program", ":", "Affero General Public License", "3"),
        )
    ),
)
#: What has none of these words isn't compared.
SPEAKS_OF_LICENCE = r"(?i)licen[cs]|permission|redistribution|copyright|spdx"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)"
#: A line of comment or a blank one.
_COMMENT = r"^\s*([#*;%]|//|--|$)"
#: Between paragraphs stands a line without letters and digits.
_GAP = r"\n[^\p{L}\p{N}]*\n"
#: A passage tells more than a line, such as of licences that share a sentence; it comes later in the alphabet, so it wins.
LINE, PASSAGE = "line", "passage"
#: An SPDX tag names the licences outright, so it comes last in the alphabet.
TAG = "tag"
_TAG = r"SPDX-License-Identifier:[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)"


def _terms(text):
    """The distinct words of a text: letters, digits, and dots and hyphens inside a word."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"), F.lit(1)))


def _passages(text: Column, name: Column) -> Column:
    """The header, each paragraph, and the whole text of a licence file."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(_COMMENT)), True)
    header = F.when(code == 0, text).otherwise(F.array_join(F.slice(lines, 1, F.greatest(code, F.lit(1)).cast("int") - 1), "\n"))
    for start, end in (("/*", "*/"), ("<!--", "-->"), ('"""', '"""')):
        closed = F.locate(end, text, len(start) + 1)
        header = F.when(text.startswith(start) & (closed > 0), F.substring(text, F.lit(1), closed + len(end) - 1)).otherwise(header)
    rest = F.substring(text, F.length(header) + 1, F.length(text))
    whole = F.when(name.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.concat(F.array(header), F.split(header, _GAP), F.split(rest, _GAP), whole)


def _templates() -> list[tuple[str, str, str]]:
    """(kind, license, text) of everything that files are compared with."""
    full = [(PASSAGE, path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    headers = [(PASSAGE, license, text) for license, *parts in HEADERS for text in {parts[0], "\n".join(parts)}]
    return [(LINE, *statement) for statement in STATEMENTS] + full + headers


def statement_scores(said: DataFrame) -> DataFrame:
    """(kind, key, license, cosine): the best matching licence of each (kind, key, terms, n_files) row.

    A term weighs by how few files have it in such a line or passage.  Those without any term
    of a template are left out.
    """
    spark = said.sparkSession
    templates = spark.createDataFrame(_templates(), "kind string, license string, statement string")
    terms = said.select("kind", "key", "n_files", F.explode("terms").alias("term"))
    known = templates.select("kind", "license", F.md5("statement").alias("statement"), F.explode(_terms(F.col("statement"))).alias("term"))
    n_files = spark.createDataFrame([(LINE,), (PASSAGE,)], "kind string").join(said.groupBy("kind").agg(F.sum("n_files").alias("n_all")), "kind", "left").fillna(0)
    counted = terms.groupBy("kind", "term").agg(F.sum("n_files").alias("n"))
    weights = counted.join(known.select("kind", "term").distinct(), ["kind", "term"], "full").join(F.broadcast(n_files), "kind")
    weights = weights.select("kind", "term", (F.log((1 + F.col("n_all")) / (1 + F.coalesce("n", F.lit(0)))) + 1).alias("weight"))

    weighted = terms.join(weights, ["kind", "term"])
    norms = weighted.groupBy("kind", "key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    known = known.join(weights, ["kind", "term"])
    known_norms = known.groupBy("kind", "statement").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("known_norm"))
    dots = weighted.join(known.drop("weight"), ["kind", "term"]).groupBy("kind", "key", "license", "statement").agg(F.sum(F.col("weight") ** 2).alias("dot"))
    cosines = dots.join(norms, ["kind", "key"]).join(known_norms, ["kind", "statement"]).withColumn("cosine", F.col("dot") / F.col("norm") / F.col("known_norm"))
    best = F.max(F.struct("cosine", "license")).alias("best")
    return cosines.groupBy("kind", "key").agg(best).select("kind", "key", "best.license", "best.cosine")


def scan_licenses(files: DataFrame, id_column: str, path_column: str = "path", text_column: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """Each file's licence: adds `license`, `cosine` and `license_from` to its id and path.

    `license_from` is "file" for a statement in the file itself and otherwise the directory
    whose licence file holds it; without either all three are null.  An SPDX tag gives its whole
    expression, such as `MIT OR Apache-2.0`, without `-only` and `-or-later`.  The best match of a
    file or directory counts, SPDX tags before passages before lines, then the last name in the alphabet.  Null and empty texts have
    no statements; a file with a null path inherits nothing; rows that repeat an id are one file.
    """
    own = files.select(F.col(id_column).alias("file_id"), F.col(path_column).alias("path"), F.col(text_column).alias("text"))
    name, directory = F.regexp_extract("path", r"([^/]*)$", 1), F.regexp_replace("path", r"/?[^/]*$", "")
    speaking = own.where(F.col("text").rlike(SPEAKS_OF_LICENCE)).withColumn("text", F.regexp_replace("text", r"^\s+", ""))
    named = F.regexp_replace(F.regexp_extract("text", _TAG, 1), r"-(only|or-later)\b|\+", "")
    tagged = speaking.select("file_id", "path", F.lit(TAG).alias("kind"), F.lit(1.0).alias("cosine"), named.alias("license")).where("license <> ''")
    lines = F.transform(F.split("text", "\n"), lambda text: F.struct(F.lit(LINE).alias("kind"), F.trim(text).alias("text")))
    passages = F.transform(_passages(F.col("text"), F.coalesce(name, F.lit(""))), lambda text: F.struct(F.lit(PASSAGE).alias("kind"), F.trim(text).alias("text")))
    parts = F.concat(lines, passages)
    said = speaking.select("file_id", "path", F.explode(F.array_distinct(F.filter(parts, lambda part: part["text"].rlike(SPEAKS_OF_LICENCE)))).alias("part"))
    said = materialize(said.select("file_id", "path", "part.kind", F.md5("part.text").alias("key"), _terms(F.col("part.text")).alias("terms")))
    scores = statement_scores(materialize(said.groupBy("kind", "key", "terms").agg(F.count("*").alias("n_files")))).where(F.col("cosine") >= min_cosine)
    compared = said.join(scores, ["kind", "key"]).select("file_id", "path", "kind", "cosine", "license")
    stated = materialize(compared.union(tagged).groupBy("file_id", "path").agg(F.max(F.struct("kind", "cosine", "license")).alias("own")))

    granted = stated.where(name.rlike(LICENCE_FILE)).groupBy(directory.alias("above")).agg(F.max("own").alias("passed_on"))
    directories = own.select(directory.alias("directory")).where("directory IS NOT NULL").distinct()
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = directories.select("directory", F.explode(F.array_distinct(above)).alias("above")).join(granted, "above")
    nearest = F.max(F.struct(F.length("above").alias("depth"), "above", "passed_on")).alias("nearest")
    inherited = inherited.groupBy("directory").agg(nearest).select("directory", "nearest.above", "nearest.passed_on")

    placed = own.select("file_id", "path", directory.alias("directory"))
    found = stated.groupBy(F.col("file_id").alias("stated_id")).agg(F.max("own").alias("own"))
    placed = placed.join(found, F.col("file_id") == F.col("stated_id"), "left").join(inherited, "directory", "left")
    best = F.coalesce("own", "passed_on")
    source = F.when(F.col("own").isNotNull(), "file").otherwise(F.col("above"))
    return placed.select(F.col("file_id").alias(id_column), "path", best["license"].alias("license"), best["cosine"].alias("cosine"), source.alias("license_from"))
