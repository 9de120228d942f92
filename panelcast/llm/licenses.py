"""License notices in documents, by likeness to templates.

Parts of a text are compared with notice templates after both are reduced to
lower-case words: its lines, its paragraphs however they are wrapped, sentences
that speak of a license, and the text as a whole.  The measure is the Dice
coefficient of their word pairs.  Two texts can only be alike if their numbers
of pairs are, so a part meets just the templates whose size is in bounds; most
parts meet none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read

MIN_DICE = 0.8
MAX_BROADCAST_PAIRS = 100_000

# SPDX identifier and customary notice.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
)


BETWEEN_PARAGRAPHS = r"\n(?:[^\p{L}\p{N}\n]*\n)+"
BETWEEN_SENTENCES = r"(?<=[.!?:;])\s+"
LICENSE_TALK = r"(?i)licen[cs]e|permission|redistribut|public domain|CC[ -]BY|CC0"


def parts(text: Column) -> Column:
    """Distinct parts of a text that may be a notice."""
    paragraphs = F.filter(F.split(text, BETWEEN_PARAGRAPHS), lambda part: F.contains(part, F.lit("\n")))
    sentences = F.when(text.rlike(LICENSE_TALK), F.filter(F.split(text, BETWEEN_SENTENCES), lambda part: part.rlike(LICENSE_TALK)))
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(F.split(text, "\n"), F.array(text), paragraphs, F.coalesce(sentences, none)))


def normalised(text: Column) -> Column:
    """Lower-case words with one space between them; marks separate words."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def pairs(text: Column) -> Column:
    """Pairs of neighbouring words of a normalised text; one word pairs with nothing."""
    own = F.split(text, " ")
    return F.zip_with(F.slice(own, 1, F.size(own) - 1), F.slice(own, 2, F.size(own)), lambda a, b: F.concat_ws(" ", a, b))


def scan_licenses(docs: DataFrame, notices: DataFrame, min_dice: float = MIN_DICE, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """License notices of every row: id, ``licenses``, ``best_license``, ``best_dice``, ``notices``.

    ``notices`` holds templates as ``license`` and ``text``.  Each distinct part
    (a line, paragraph, sentence or the whole text) counts for its most alike template, the first license by name among equals,
    if their Dice coefficient is at least ``min_dice``.  ``notices`` lists those
    parts as written, most alike first.  Rows without any, and null or empty
    texts, get empty lists and nulls; repeated rows are reported each time.
    """
    templates = notices.select("license", pairs(normalised(F.col("text"))).alias("template")).where("size(template) > 0")
    # A Dice coefficient of d needs sizes within a factor of d / (2 - d) of each other.
    factor, n = min_dice / (2 - min_dice), F.size("template")
    by_size = templates.withColumn("n_pairs", F.explode(F.sequence(
        F.ceil(n * factor - 1e-9).cast("int"), F.floor(n / factor + 1e-9).cast("int"))))
    by_size = by_size.groupBy("n_pairs").agg(F.collect_set(F.struct("license", "template")).alias("templates"))
    fewest, most, total = templates.agg(F.min(n) * factor, F.max(n) / factor, F.sum(n)).first()
    if (total or 0) <= MAX_BROADCAST_PAIRS:  # larger collections meet the lines in a shuffle
        by_size = F.broadcast(by_size)

    sized = F.transform(parts(F.col(text_col)), lambda line: F.struct(line.alias("line"), (F.size(F.split(normalised(line), " ")) - 1).alias("n_pairs")))
    fitting = F.filter(sized, lambda line: line["n_pairs"].between(F.lit(fewest), F.lit(most)))
    found = docs.withColumns({"_row": F.monotonically_increasing_id()}).select(
        F.col("_row").alias("row"), F.col(id_col).alias("id"), F.explode_outer(fitting).alias("found"))
    found = found.select("row", "id", "found.*").withColumn("pairs", pairs(normalised(F.col("line"))))

    def alike(one: Column) -> Column:
        shared = F.size(F.array_intersect("pairs", one["template"]))
        return F.struct((-2.0 * shared / (F.col("n_pairs") + F.size(one["template"]))).alias("order"), one["license"].alias("license"))

    best = found.join(by_size, "n_pairs", "left").withColumn("best", F.array_min(F.transform("templates", alike)))
    match = F.when(F.col("best.order") <= -min_dice, F.struct("best.order", "best.license", "line"))
    rows = best.groupBy("row", "id").agg(F.array_sort(F.collect_list(match)).alias("found"))
    first = F.get("found", F.lit(0))
    return rows.select(
        F.col("id").alias(id_col), F.array_sort(F.array_distinct("found.license")).alias("licenses"),
        first["license"].alias("best_license"), (-first["order"]).alias("best_dice"), F.col("found.line").alias("notices"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names, so that a corpus can leave out what it may not use."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs, spark.createDataFrame(NOTICES, "license string, text string"))
