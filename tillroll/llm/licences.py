"""Licence notices inside documents.

Lines, paragraphs and sentences of a document are normalised to lower-case words and compared with licence
templates by the Dice coefficient of their distinct word pairs. So are windows of a template's length within
longer passages. A notice holds most pairs of its template, hence at least one of any third of them: only
documents with such a key pair are looked at, and windows are laid where one stands. Two sets can only
reach the threshold if their sizes are close, so every template is looked up by the sizes that it allows. Related
licences differ in a word or a version, which a notice has to share with its template. All steps are built-in
Spark functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import Staging

#: Licence and the wording of one of its notices or of its text.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                     "following disclaimer in the documentation and/or other materials provided with the distribution. THIS "
                     'SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                 "your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
                 "your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
                 "your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc."),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that "
                "creates, contributes to the creation of, or owns Covered Software."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

#: In normalised text: words that only some of several related licences have in their names.
RELATIVES = r"\b(lesser|library(?= general)|affero|noncommercial|sharealike|noderivatives|noderivs|nc|sa|nd)\b"
#: Versions, without a closing ``.0``.
VERSIONS = r"\b(?:version|v|license|by|nc|sa|nd|attribution|noncommercial|sharealike|noderivatives|bsd) (\d+(?:\.[1-9]\d*)?)"
DENIED = r"\b(?:not|never|longer|t) (?:licensed|released|subject|free|distributed|available|granted)\b"
#: Words after a window that may still name its version.
AFTER = 3

NOT_WORD = r"[^\p{L}\p{N}.]+|\.(?!\p{N})"


def _words(text: str) -> list[str]:
    return re.sub(r"[^\w.]+|_|\.(?!\w)", " ", text.lower()).split()


def template_pairs(templates=TEMPLATES) -> list[tuple[str, int, list[str]]]:
    """Licence, template number and distinct word pairs of each template."""
    out = []
    for number, (licence, text) in enumerate(templates):
        words = _words(text)
        out.append((licence, number, sorted({f"{a} {b}" for a, b in zip(words, words[1:])})))
    return out


def key_pairs(templates, bound: float) -> list[tuple[str, int, int, int]]:
    """Pairs of which every notice has one: pair, template number, place in the template and its number of words.

    A notice shares at least the part ``bound`` of its template's pairs. Any pairs too many to be all missing
    will do; the longest are the rarest in other texts.
    """
    out = []
    for _, number, pairs in template_pairs(templates):
        missing = len(pairs) - math.ceil(bound * len(pairs) - 1e-9)
        keys = set(sorted(pairs, key=lambda p: (-len(p), p))[:missing + 1])
        words = _words(templates[number][1])
        out += [(f"{a} {b}", number, i, len(words)) for i, (a, b) in enumerate(zip(words, words[1:])) if f"{a} {b}" in keys]
    return out


def word_pairs(text: Column) -> Column:
    """Distinct pairs of neighbouring words of a normalised text; none for fewer than two words."""
    return F.array_distinct(all_pairs(text))


def spaced_words(text: Column) -> Column:
    """The words of a text as they stand there, each with what follows it up to the next word."""
    marked = F.regexp_replace(text, f"(?:{NOT_WORD})", "$0\x01")
    marked = F.regexp_replace(marked, r"\x01([^\p{L}\p{N}\x01]*)(?=\x01)", "$1")
    return F.filter(F.split(marked, "\x01"), lambda w: w.rlike(r"[\p{L}\p{N}]"))


def all_pairs(text: Column) -> Column:
    words = F.split(F.trim(text), " ")
    return F.zip_with(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def licence_notices(
    docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, templates=TEMPLATES
) -> DataFrame:
    """The licences that each document names: ``key``, ``licence``, ``notice`` and ``dice``.

    A notice is a line, a paragraph (lines up to an empty one), a sentence or a window of a template's length
    whose word pairs reach ``threshold`` with a template. It must not name a related licence or another version, nor
    deny the licence ("is not licensed under"). Of windows that overlap, the closest counts. A notice stands for the
    licence of its best template, ties going to the first. A document has one row per licence, with the closest notice;
    ties go to whole passages, then to the shortest, then to the smallest text. Null and empty texts have none; rows that
    share a key count as one document.
    """
    known = template_pairs(templates)
    bound = threshold / (2 - threshold)
    allowed = [
        (size, licence, number, pairs, sorted(set(re.findall(RELATIVES, words))), sorted(set(re.findall(VERSIONS, words))))
        for licence, number, pairs in known
        for words in [" ".join(_words(templates[number][1]))]
        for size in range(math.ceil(bound * len(pairs) - 1e-9), math.floor(len(pairs) / bound + 1e-9) + 1)
    ]
    # A few hundred rows, fixed by the templates.
    by_size = F.broadcast(docs.sparkSession.createDataFrame(
        allowed, "size int, licence string, number int, pairs array<string>, relatives array<string>, versions array<string>"
    ))
    body = F.regexp_replace(F.col(text), "\r\n?", "\n")
    normal = lambda c: F.regexp_replace(F.lower(c), NOT_WORD, " ")
    keys = key_pairs(templates, bound)
    names, reach = sorted({k[0] for k in keys}), max(k[3] for k in keys) + AFTER
    found = F.filter(F.transform(all_pairs(normal("body")), lambda p, i: F.struct(p.alias("pair"), i.alias("at"))), lambda x: x["pair"].isin(names))
    # Stored, since both passages and windows are taken from them: all other texts are looked through once.
    own = Staging(docs.sparkSession, "licences").put(
        docs.select(F.col(key).alias("key"), body.alias("body")).where(F.exists(all_pairs(normal("body")), lambda p: p.isin(names)))
        .withColumn("found", found), "documents",
    )
    passages = F.array_distinct(F.flatten(F.array(
        F.split("body", "\n"), F.split("body", r"\n[ \t]*\n\s*"), F.split("body", r"(?<=[.!?:;])\s+|\n[ \t]*\n\s*")
    )))
    # Each key pair takes along the words around it, so that the document itself isn't copied.
    near = F.transform("found", lambda x: F.struct(
        x["pair"].alias("pair"), x["at"].alias("at"),
        F.slice("words", F.greatest(x["at"] + 1 - reach, F.lit(1)), F.lit(2 * reach)).alias("words"),
    ))
    places = F.broadcast(docs.sparkSession.createDataFrame(keys, "pair string, number int, place int, length int"))
    first = F.greatest(F.col("near.at") - F.col("place"), F.lit(0))
    skipped = first - F.greatest(F.col("near.at") - reach, F.lit(0))  # words that stand before the window
    before = F.least(skipped, F.lit(1))
    windows = (
        own.select("key", F.xxhash64("body").alias("text"), "found", spaced_words(F.col("body")).alias("words"))
        .select("key", "text", F.explode(near).alias("near")).join(places, F.col("near.pair") == F.col("pair"))
        .select("key", "text", first.alias("start"), (first + F.col("length")).alias("end"), 
                F.concat_ws("", F.slice("near.words", skipped + 1, F.col("length"))).alias("notice"),
                F.concat_ws("", F.slice("near.words", skipped + 1 - before, F.col("length") + before + AFTER)).alias("around"))
        .distinct()
    )
    none = F.lit(None)
    units = (
        own.select("key", none.cast("long").alias("text"), none.cast("int").alias("start"), none.cast("int").alias("end"), F.explode(passages).alias("notice"))
        .withColumn("around", F.col("notice")).union(windows)
        .select("key", "text", "start", "end", "around", F.trim("notice", F.lit(" \t\n")).alias("notice"), word_pairs(normal("notice")).alias("own"))
        .withColumn("size", F.size("own"))
    )
    shared = F.size(F.array_intersect("own", "pairs"))
    scored = units.join(by_size, "size").withColumn("dice", 2 * shared / (F.col("size") + F.size("pairs")))
    named = lambda c, pattern: F.array_distinct(F.regexp_extract_all(normal(c), F.lit(pattern), F.lit(1)))
    versions = named("around", VERSIONS)
    same = (
        (F.array_sort(named("notice", RELATIVES)) == F.col("relatives"))
        & ((F.size(versions) == 0) | (F.size(F.array_except("versions", versions)) == 0)) & ~normal("around").rlike(DENIED)
    )
    best = (
        scored.where(F.col("dice") >= threshold).where(same).groupBy("key", "text", "start", "end", "notice")
        .agg(F.max_by(F.struct("licence", "dice"), F.struct("dice", -F.col("number"))).alias("best"))
        .select("key", "text", "start", "end", "notice", "best.*")
    )
    around = Window.partitionBy("key", "text").orderBy("start").rangeBetween(-2 * reach, 2 * reach)
    closer = lambda o: (o["start"] < F.col("end")) & (o["end"] > F.col("start")) & (o["dice"] > F.col("dice")) & (o["licence"] != F.col("licence"))
    inside = (
        best.where("start is not null").withColumn("others", F.collect_set(F.struct("start", "end", "licence", "dice")).over(around))
        .where(~F.exists("others", closer)).drop("others")
    )
    return (
        best.where("start is null").union(inside).groupBy("key", "licence")
        .agg(F.min(F.struct(-F.col("dice"), F.col("start").isNotNull(), F.length("notice"), "notice")).alias("closest"))
        .select(F.col("key").alias(key), "licence", "closest.notice", (-F.col("closest.col1")).alias("dice"))
    )
