"""Find licences in texts by diagonal voting.

Every few words in a row of a text are looked up among those of the licence texts, in one
Spark join. A match at word ``i`` of the text and ``j`` of a licence votes for the diagonal
``i - j``: the place where that licence would begin. A quoted licence gathers its votes on
one diagonal, or on neighbouring ones where words were added or left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import lower_ascii, ship_package, text_of
from tidemark.llm.decontaminate import FOLD, window_hashes, word_hashes, words_of


class Template(NamedTuple):
    label: str
    text: str


#: Short names that are found where their words stand in a row.
NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
    Template("cc", "licensed under CC BY"),
    Template("cc", "Creative Commons Attribution"),
    Template("bsd", "BSD License"),
    Template("mpl", "Mozilla Public License"),
)
#: The notices that are copied into files.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    Template(
        "apache",
        'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under "
        "the License.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
)
#: Words looked up at a time: five, and two for templates that have fewer.
GRAMS = (2, 5)
#: The share of a template's votes that a place needs.
LEAST = 0.8
#: Diagonals are neighbours when they are at most this share of the template's words apart.
APART = 0.1
#: Stands before each text's own hashes, so that a text without a match goes through the join too.
MARK = 0


def gram_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts, and for each word the hashes of the 2 and the 5 words from it on."""
    folded = text.translate(FOLD)
    starts, ends = words_of(folded)
    words = word_hashes(folded, starts, ends)
    grams = np.full((len(words), len(GRAMS)), MARK, np.uint64)
    for column, length in enumerate(GRAMS):
        hashes = window_hashes(words, length)
        grams[: len(hashes), column] = hashes + np.uint64(length)
    return starts, grams.ravel().view(np.int64)


def template_grams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """The hashes of all templates with their places, a few thousand rows, and the mark."""
    rows = [(MARK, -1, None, 0, 0, 0, None)]
    for number, template in enumerate(templates):
        words = template.text.encode().translate(FOLD).decode().split()
        length = max((n for n in GRAMS if n <= len(words)), default=None)
        if length is None:
            raise ValueError(f"a template needs at least {GRAMS[0]} words: {template}")
        hashes = gram_hashes(template.text.encode())[1].reshape(-1, len(GRAMS))[:, GRAMS.index(length)].tolist()
        for place in range(len(words) - length + 1):
            rows.append((hashes[place], number, template.label, len(words), length, place, " ".join(words[place : place + length])))
    return spark.createDataFrame(rows, "_gram long, _template int, label string, _size int, _length int, _place int, _words string")


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = NAMES + NOTICES, id: str = "doc_id", text: str = "text", least: float = LEAST
) -> DataFrame:
    """The licences in every text: ``id``, ``n_words`` and ``licenses``, one row for each input row.

    ``licenses`` is an array of structs, by place: ``start`` and ``end`` (words from 0, end
    excluded), ``label``, ``size`` (words of the template) and ``score``, the share of the
    template that was found there, at least ``least``. Short templates must occur as they
    are. Case and anything between words make no difference. A null text has no words.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<starts: array<int>, grams: array<long>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = [gram_hashes(body.as_py()) for body in texts]
        sizes = np.array([0] + [len(starts) for starts, _ in found])
        mark = np.full(1, MARK, np.int64)
        starts = np.concatenate([mark[:0], *(starts for starts, _ in found)]).astype(np.int32)
        grams = np.concatenate([mark[:0], *(part for _, own in found for part in (mark, own))])
        before = np.cumsum(sizes)
        lists = [
            pa.ListArray.from_arrays(before.astype(np.int32), pa.array(starts)),
            pa.ListArray.from_arrays((before * len(GRAMS) + np.arange(len(sizes))).astype(np.int32), pa.array(grams)),
        ]
        return pa.StructArray.from_arrays(lists, ["starts", "grams"])

    # A row's number stands for it from here on, so repeated rows and ids stay apart.
    rows = docs.select(F.col(id).alias("_id"), text_of(text).cast("binary").alias("_text"), F.monotonically_increasing_id().alias("_row"))
    rows = rows.withColumn("_scan", scan("_text"))
    n_words = F.size("_scan.starts").cast("long").alias("n_words")
    grams = rows.select("_id", "_row", "_text", n_words, F.col("_scan.starts").alias("_starts"), F.posexplode("_scan.grams").alias("_at", "_gram"))
    at = F.floor((F.col("_at") - 1) / len(GRAMS)).cast("int")
    matched = grams.join(F.broadcast(template_grams(docs.sparkSession, templates)), "_gram")
    # The mark also fills up the places of the last words, from which on there are too few.
    matched = matched.where((F.col("_template") >= 0) | (F.col("_at") == 0)).withColumn("_at", at)

    first = F.get("_starts", F.col("_at"))
    behind = F.coalesce(F.get("_starts", F.col("_at") + F.col("_length")), F.octet_length("_text"))
    written = F.substring("_text", first + 1, behind - first).cast("string")
    same = F.trim(F.regexp_replace(lower_ascii(written), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")) == F.col("_words")
    votes = matched.where((F.col("_template") < 0) | same).select(
        "_id", "_row", "n_words", "_template", "label", "_size", "_length", "_at", (F.col("_at") - F.col("_place")).alias("_diagonal")
    )

    # All that follows groups by the row, so the votes are shuffled once.
    own = ["_row", "_id", "n_words"]
    kind = ["_template", "label", "_size", "_length"]
    diagonals = votes.repartition("_row").groupBy(*own, *kind, "_diagonal").agg(
        F.count("*").alias("_votes"), F.min("_at").alias("_first"), F.max("_at").alias("_last")
    )
    along = Window.partitionBy(*own, *kind).orderBy("_diagonal")
    far = F.col("_diagonal") - F.lag("_diagonal").over(along) > F.col("_size") * APART
    places = diagonals.withColumn("_far", far.cast("int")).withColumn("_place", F.coalesce(F.sum("_far").over(along), F.lit(0)))
    spans = places.groupBy(*own, *kind, "_place").agg(
        F.min("_first").alias("start"), (F.max("_last") + F.col("_length")).alias("end"), F.sum("_votes").alias("_votes")
    )
    # Words put in between make a span longer than its template, and count against it.
    wanted = F.greatest("_size", F.col("end") - F.col("start")) - F.col("_length") + 1
    score = F.least(F.lit(1.0), F.col("_votes") / wanted)
    span = F.struct("start", "end", "label", F.col("_size").alias("size"), score.alias("score"))
    licenses = F.sort_array(F.collect_list(F.when((F.col("_template") >= 0) & (score >= least), span)))
    return spans.groupBy(*own).agg(licenses.alias("licenses")).select(F.col("_id").alias(id), "n_words", "licenses")
