"""Licence notices in texts, by the Dice coefficient of word bigrams with known templates.

Templates are short notices, file headers and the full licence texts in ``licence_texts``.
Texts are normalised to lower-case words of letters and digits, so line breaks don't matter,
and windows of about a template's size slide over all words of a text. A window can reach a
coefficient of d with a template of n bigrams only if it has n d / (2 - d) of them, and is no
longer than n (2 - d) / d. So a text counts only if it holds one of the words that a
template can't do without, and enough of the template's bigrams.

A window's count changes only where a bigram enters or leaves it. The counts of all windows are
running sums over these places, so the work grows with the length of the text.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from jobtide.llm.store import stored
from jobtide.sources.tables import read_table

_GNU = "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} General Public License as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
#: Notices by which works state their licence, and the full texts.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("all-rights-reserved", "Copyright. All rights reserved."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-2.0", _GNU.format("program", "", 2)),
    ("GPL-3.0", _GNU.format("program", "", 3)),
    ("LGPL-2.1", _GNU.format("library", "Lesser", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser", 3)),
    ("AGPL-3.0", _GNU.format("program", "Affero", 3)),
    *((path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))),
)
LEAST_DICE = 0.8
#: Words too frequent to tell that a text may hold a notice, if a template has others.
_FREQUENT = frozenset("a all and any are as at be by for from have in is it may not of on or other that the this to under use was with work you your 0 1 2 3 4".split())


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]++", " ")), " ")


def _bigrams(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    return F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b))


def _telling(grams: list[str], needed: int) -> set[str]:
    """Words of which every passage with ``needed`` of the bigrams has one: those left out cover too few."""
    pairs = {tuple(g.split(" ")) for g in grams}
    spare, chosen = len(pairs) - needed, set()
    for word in sorted({w for pair in pairs for w in pair}, key=lambda w: (w in _FREQUENT, -len(w), w)):
        if sum(not chosen.isdisjoint(pair) for pair in pairs) > spare:
            break
        chosen.add(word)
    return chosen


def licence_notices(documents: DataFrame, templates=TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """Each licence found in a document: doc_id, licence, dice (the best of its windows).

    Windows take every size that can reach ``least`` with a template of up to 33 words, and
    sizes an eighth of the template apart with longer ones. Null and empty texts, and texts of
    one word, match nothing. Repeated rows count once. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = spark.createDataFrame([(k, name, text) for k, (name, text) in enumerate(templates)], "template int, licence string, text string")
    known = rows.select("template", "licence", _bigrams(_words(F.col("text"))).alias("all")).withColumn("grams", F.array_distinct("all"))
    known = known.withColumn("template_size", F.size("grams")).withColumn("needed", F.ceil(F.col("template_size") * (least / (2 - least)) - 1e-9).cast("int"))
    telling = set().union(*(_telling(r["grams"], r["needed"]) for r in known.select("grams", "needed").collect()))
    step = F.when(F.size("all") <= 32, 1).otherwise(F.floor(F.size("all") / 8)).cast("int")
    longest = F.floor(F.size("all") * ((2 - least) / least) + 1e-9).cast("int")
    sizes = known.select("template", "licence", "template_size", F.sequence("needed", longest, step).alias("sizes"))
    known = known.select("template", "needed", F.explode("grams").alias("gram"))

    texts = documents.select("doc_id", _words(F.col("text")).alias("words"))
    texts = texts.where(F.arrays_overlap("words", F.lit(sorted(telling)))).withColumn("row", F.monotonically_increasing_id())
    texts = texts.select("doc_id", "row", (F.size("words") - 1).alias("length"), F.posexplode(_bigrams(F.col("words"))).alias("at", "gram"))
    hits = texts.join(F.broadcast(known), "gram").where(F.col("length") >= F.col("needed"))
    # A bigram met again counts once in a window, so each hit knows the place of the one before it.
    text = ["row", "template"]
    hits = hits.repartition(*text).withColumn("before", F.lag("at").over(Window.partitionBy(*text, "gram").orderBy("at")))
    hits = hits.withColumn("kinds", F.sum(F.col("before").isNull().cast("int")).over(Window.partitionBy(*text))).where("kinds >= needed")
    hits = hits.join(F.broadcast(sizes), "template").withColumn("size", F.explode("sizes"))
    # By the start of the window: the hit enters as a repeat, becomes the only one of its kind, and leaves.
    enters = F.col("at") - F.col("size") + 1
    change = lambda start, kinds, repeats: F.struct(start.alias("start"), F.lit(kinds).alias("kinds"), F.lit(repeats).alias("repeats"))
    changes = F.array(change(enters, 0, 1), change(F.greatest(enters, F.col("before") + 1), 1, -1), change(F.col("at") + 1, -1, 0))
    changes = hits.select("doc_id", *text, "licence", "template_size", "length", "size", F.inline(changes))
    window = Window.partitionBy(*text, "size").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = changes.withColumn("shared", F.sum("kinds").over(window)).withColumn("again", F.sum("repeats").over(window))
    inside = F.least(F.col("start") + F.col("size"), "length") - F.greatest("start", F.lit(0))
    dice = 2 * F.col("shared") / (inside - F.col("again") + F.col("template_size"))
    found = counts.where("shared > 0").select("doc_id", "licence", dice.alias("dice")).where(F.col("dice") >= least)
    return found.groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: the licence that fits best, its coefficient, and all licences found."""
    documents = read_table(spark, base_dir, "documents")
    found = stored(licence_notices(documents), "licences")
    best = found.groupBy("doc_id").agg(F.max(F.struct("dice", "licence")).alias("best"), F.sort_array(F.collect_set("licence")).alias("licences"))
    joined = documents.select("doc_id").join(best, "doc_id", "left")
    return joined.select("doc_id", F.col("best.licence").alias("licence"), F.col("best.dice").alias("dice"), "licences")
