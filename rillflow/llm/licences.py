"""Licences of the files in a tree, from headers, licence files and directories above.

Headers and licence texts are compared with templates paragraph by paragraph, as sparse
TF-IDF vectors: each paragraph that speaks of licensing, wherever it stands, from its
first line that does to the one after its last, and each such line alone, as short notices often
stand among other text.  The closest template above ``LEAST_COSINE`` names the file's own
licence.  Licence texts are known by their titles and grants, which no other licence has
word for word.  Term weights come from how many distinct paragraphs and templates hold a
term.  A file without a notice inherits the licence of the nearest directory above it, or
its own, that has a licence file.

Copies of a paragraph are compared once, and inheritance is worked out for each
directory, not for each file, so that common notices and full directories cost no
more than rare ones.  Everything is SQL expressions and joins.

Null contents count as empty.  A file without path inherits nothing.  Of equally close
templates, the alphabetically last licence counts; if a directory has several licence
files, the alphabetically first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators.common import materialize

LEAST_COSINE = 0.5
ABOUT_LICENSING = (r"(?i)licen[sc]e|copyright|permission|permitted|warrant|redistribut|public domain"
                   r"|free software|source code form|creative commons")
# Lines without a licensing word that may stand between two lines of one notice.
GAP = 2
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([._-].*)?$"
# The words by which notices, file headers and licence texts name a licence.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "BSD 2-Clause License"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Licensed under the BSD 3-Clause License.",
        "BSD 3-Clause License"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0"],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International License"],
}


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def with_notices(files: DataFrame) -> DataFrame:
    """``notices`` of each text: its lines about licensing and the paragraphs that they span, each once.

    A paragraph ends at a line without letters and digits, or after ``GAP`` lines about other things.
    """
    about = lambda line: F.regexp_like(line, F.lit(ABOUT_LICENSING))
    lines = F.when(about(F.col("text")), F.transform(F.split("text", "\n"), F.trim))
    at = F.filter(F.transform("lines", lambda x, i: F.when(about(x), i)), lambda i: i.isNotNull())
    before = lambda j: F.get("at", j - 1)
    between = lambda j: F.slice("lines", before(j) + 2, F.get("at", j) - before(j) - 1)
    apart = lambda j: (F.size(between(j)) > GAP) | F.exists(between(j), lambda x: ~F.regexp_like(x, F.lit(r"[\p{L}\p{N}]")))
    first = F.filter(F.transform("at", lambda _, j: F.when(F.when(j == 0, True).otherwise(apart(j)), j)), lambda j: j.isNotNull())
    last = lambda n: F.get("at", F.coalesce(F.get("first", n + 1), F.size("at")) - 1)
    # Versions and dates often follow on a line of their own; a line without words adds none.
    paragraphs = F.transform("first", lambda j, n: F.array_join(
        F.slice("lines", F.get("at", j) + 1, last(n) - F.get("at", j) + 2), " "))
    notices = F.array_distinct(F.concat(F.transform("at", lambda i: F.get("lines", i)), paragraphs))
    return (files.withColumn("lines", lines).withColumn("at", at).withColumn("first", first)
            .withColumn("notices", notices).drop("lines", "at", "first", "text"))


def best_templates(lines: DataFrame) -> DataFrame:
    """line, licence, cosine for each distinct ``line`` that is close enough to a template."""
    templates = lines.sparkSession.createDataFrame(
        [(f"{name} {i}", name, text) for name, texts in TEMPLATES.items() for i, text in enumerate(texts)],
        "template string, licence string, text string")
    tf = (lines.select("line", F.explode(terms(F.col("line"))).alias("term")).groupBy("line", "term")
          .agg(F.count("*").alias("tf")))
    template_tf = (templates.select("template", "licence", F.explode(terms(F.col("text"))).alias("term"))
                   .groupBy("template", "licence", "term").agg(F.count("*").alias("template_tf")))
    n = lines.agg((F.count("*") + templates.count()).alias("n"))
    idf = (tf.select("term").unionByName(template_tf.select("term")).groupBy("term").agg(F.count("*").alias("df"))
           .join(F.broadcast(n)).select("term", (F.log((1 + F.col("n")) / (1 + F.col("df"))) + 1).alias("idf")))
    weighted = tf.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    template_weighted = template_tf.join(idf, "term").withColumn("template_w", F.col("template_tf") * F.col("idf"))
    length = weighted.groupBy("line").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    template_length = template_weighted.groupBy("template").agg(
        F.sqrt(F.sum(F.col("template_w") ** 2)).alias("template_length"))
    products = (weighted.join(template_weighted, "term").groupBy("line", "template", "licence")
                .agg(F.sum(F.col("w") * F.col("template_w")).alias("product")))
    cosine = F.col("product") / F.col("length") / F.col("template_length")
    return (products.join(length, "line").join(template_length, "template").withColumn("cosine", cosine)
            .where(F.col("cosine") >= LEAST_COSINE).groupBy("line")
            .agg(F.max_by(F.struct("licence", "cosine"), F.struct("cosine", "licence")).alias("best"))
            .select("line", "best.*"))


def file_licences(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id, directory, own licence with its cosine, effective licence and the directory it comes from.

    ``files`` holds the id, ``path`` (with / between directories) and ``text``.
    """
    name = F.regexp_extract("path", r"[^/]*$", 0)
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    rows = materialize(with_notices(files.select(
        F.col(id_column).alias("id"), directory.alias("directory"),
        F.coalesce(F.regexp_like(name, F.lit(LICENCE_FILE)), F.lit(False)).alias("is_licence"), "text")))
    speaking = rows.where("notices IS NOT NULL").select("id", "directory", "is_licence", F.explode("notices").alias("line"))
    named = best_templates(speaking.select("line").distinct())
    own = (speaking.join(named, "line").groupBy("id").agg(
        F.max_by(F.struct("licence", "cosine"), F.struct("cosine", "licence")).alias("own"),
        F.min(F.when(F.col("is_licence"), F.col("directory"))).alias("licence_for")))
    above = own.where("licence_for IS NOT NULL").groupBy(F.col("licence_for").alias("above")).agg(
        F.min("own.licence").alias("inherited"))
    depth = F.when(F.col("directory") == "", 0).otherwise(F.size(F.split("directory", "/")))
    ancestors = F.transform(F.sequence(F.lit(0), depth), lambda n: F.call_function(
        "substring_index", F.col("directory"), F.lit("/"), n))
    inherited = (rows.select("directory").where("directory IS NOT NULL").distinct()
                 .select("directory", F.explode(ancestors).alias("above")).join(above, "above").groupBy("directory")
                 .agg(F.max_by(F.struct("inherited", "above"), F.length("above")).alias("nearest")))
    return (rows.select("id", "directory").join(own.select("id", "own"), "id", "left").join(inherited, "directory", "left")
            .select(F.col("id").alias(id_column), "directory", F.col("own.licence").alias("own_licence"), "own.cosine",
                    F.coalesce("own.licence", "nearest.inherited").alias("licence"),
                    F.when(F.col("own").isNull(), F.col("nearest.above")).alias("inherited_from")))
