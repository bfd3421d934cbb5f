"""Licence scans: which licence each file is under, by its own words or by its folder.

Headers and licence files are compared with templates by the cosine of sparse TF-IDF
vectors.  A file without a licence of its own is under that of the nearest folder above it
that has a licence file.  All of it runs as DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopshift.llm.tables import written

LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
TERMS = r"[a-z0-9]+(?:\.[0-9]+)*"
# English words that say nothing about a text's subject; they are no terms.
FUNCTION_WORDS = ("a", "an", "and", "any", "are", "as", "at", "be", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to",
                  "with", "you")
SIMILARITY = 0.7
# Characters that a line of a wrapped notice has on average, at least.
SHORT_LINE = 30

# Notices as the licences' authors word them for file headers, and as people shorten them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
                   " with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            ' documentation files (the "Software"), to deal in the Software without restriction.'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
                " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
                " later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public"
                " License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any"
                " later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General"
                 " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
                 " any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General"
                 " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)"
                 " any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
                     " the following conditions are met."),
    # Both BSD licences have the sentence before; of the next two, the shorter licence has the first only.
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
                     " disclaimer in the documentation and/or other materials provided with the distribution."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
                     " derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 into the public domain."),
]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates (license, text)."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _terms(text: str):
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(TERMS), 0), lambda t: ~t.isin(*FUNCTION_WORDS))


def template_vectors(templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unit TF-IDF vectors of ``templates`` (license, text): (template, license, term, weight); and (term, idf)."""
    numbered = templates.select("license", F.xxhash64("license", "text").alias("template"), F.explode(_terms("text")).alias("term"))
    n = F.lit(templates.count())
    idf = numbered.groupBy("term").agg((F.log((n + 1) / F.count_distinct("template")) + 1).alias("idf"))
    counted = numbered.groupBy("template", "license", "term").agg(F.count("*").alias("n")).join(idf, "term")
    norms = counted.groupBy("template").agg(F.sqrt(F.sum(F.pow(F.col("n") * F.col("idf"), 2))).alias("norm"))
    weighted = counted.join(norms, "template").select("template", "license", "term", (F.col("n") * F.col("idf") / F.col("norm")).alias("weight"))
    return written(weighted, "templates"), written(idf, "terms")


def marker_terms(vectors: DataFrame, similarity: float) -> list[str]:
    """Terms of which every text that comes close to a template has at least one.

    From each template, terms are taken until the rest of its unit vector is shorter than
    ``similarity``.  A text with none of them can only meet that rest, so its cosine stays
    below.  Long terms go first: few other texts have them.
    """
    rest = vectors.withColumn("rest", F.expr("sqrt(greatest(1 - sum(weight * weight) over (partition by template order by length(term) desc, weight desc, term desc), 0))"))
    taken = rest.withColumn("before", F.expr("lag(rest, 1, 1.0) over (partition by template order by length(term) desc, weight desc, term desc)"))
    return sorted(r.term for r in taken.where(F.col("before") >= similarity * 0.999).select("term").distinct().collect())


def _near_lines(files: DataFrame, markers: Column, reach: int) -> DataFrame:
    """The lines from which a notice may start or go on, ``reach`` lines from a marker at most: (file, path, k, line)."""
    lines = files.where("path is not null").where(F.regexp_like("text", markers)).select(
        F.xxhash64("path", "text").alias("file"), "path", F.split("text", "\n").alias("lines"))
    marked = lines.withColumn("at", F.filter(F.transform("lines", lambda x, k: F.when(F.regexp_like(x, markers), k)), lambda k: k.isNotNull()))
    near = F.filter(F.transform("lines", lambda x, k: F.when(F.exists("at", lambda m: F.abs(m - k) < reach), F.struct(k.alias("k"), x.alias("line")))),
                    lambda x: x.isNotNull())
    return marked.select("file", "path", F.explode(near).alias("x")).select("file", "path", "x.k", "x.line").distinct()


def _sizes(terms: DataFrame, idf: DataFrame) -> DataFrame:
    """Adds the size of each counted term (``term``, ``n``) in its text's TF-IDF vector."""
    rarest = idf.agg(F.max("idf").alias("rarest"))  # weight of terms that no template has
    return (terms.join(idf, "term", "left").crossJoin(F.broadcast(rarest))
            .withColumn("size", F.col("n") * F.coalesce("idf", "rarest")).drop("idf", "rarest", "n"))


def _runs(near: DataFrame, vectors: DataFrame, idf: DataFrame, reach: int, similarity: float) -> DataFrame:
    """Runs of consecutive lines that may come close to a template, each as one text: (path, part).

    Each line's terms are extracted once.  The dot products of a run's lines with a template add
    up to the run's own, and the squares of their lengths to no more than the run's.  So sums over
    neighbouring lines tell which runs may reach ``similarity``, and only those are put together.
    """
    terms = near.select("file", "k", F.explode(_terms("line")).alias("term")).groupBy("file", "k", "term").agg(F.count("*").alias("n"))
    sizes = written(_sizes(terms, idf), "line-terms")
    squares = sizes.groupBy("file", "k").agg(F.sum(F.col("size") * F.col("size")).alias("square"))
    squares = squares.withColumn("upto", F.sum("square").over(Window.partitionBy("file").orderBy("k")))
    dots = sizes.join(vectors, "term").groupBy("file", "template", "k").agg(F.sum(F.col("size") * F.col("weight")).alias("dot"))
    ahead = Window.partitionBy("file", "template").orderBy("k").rangeBetween(0, reach - 1)
    starts = dots.join(squares, ["file", "k"]).withColumn("ahead", F.collect_list(F.struct("k", "dot", "upto")).over(ahead))
    dot = lambda n: F.aggregate(F.slice("ahead", 1, n), F.lit(0.0), lambda total, x: total + x["dot"])
    square = lambda n: F.get("ahead", n - 1)["upto"] - F.col("upto") + F.col("square")
    ends = F.filter(F.sequence(F.lit(1), F.size("ahead")), lambda n: F.pow(dot(n), F.lit(2)) >= (similarity * 0.999) ** 2 * square(n))
    runs = (starts.select("file", F.col("k").alias("first"), F.explode(F.transform(ends, lambda n: F.get("ahead", n - 1)["k"])).alias("last")).distinct())
    lines = runs.withColumn("k", F.explode(F.sequence("first", "last"))).join(near, ["file", "k"])
    return (lines.groupBy("file", "path", "first", "last").agg(F.array_sort(F.collect_list(F.struct("k", "line"))).alias("run"))
            .select("path", F.array_join(F.transform("run", lambda x: x["line"]), " ").alias("part")))


def own_licenses(files: DataFrame, templates: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Licence that a file's own text states: (path, license, similarity), for files that state one.

    All files are compared line by line and by runs of consecutive lines, as notices are often wrapped; licence files
    also as a whole.  Close licences differ in few words, and one may hold the other's whole notice.  So a match counts by its
    cosine to the fourth power times the length of its text's vector: the closer, and among those as close the longer.  On a tie, the first licence by name holds.
    """
    vectors, idf = template_vectors(templates)
    markers = F.lit(rf"(?i)\b({'|'.join(m.replace('.', r'\.') for m in marker_terms(vectors, similarity))})\b")
    longest = templates.agg(F.max(F.length("text"))).first()[0] or 0
    reach = -(-longest // SHORT_LINE) + 1
    near = written(_near_lines(files, markers, reach), "near-lines")
    whole = files.where(F.col("path").rlike(LICENCE_FILE) & F.regexp_like("text", markers)).select("path", F.col("text").alias("part"))
    parts = written(_runs(near, vectors, idf, reach, similarity).unionByName(whole).distinct(), "notices")  # read twice below
    # Equal texts are compared once, however many files have them.
    each = _sizes(parts.select("part").distinct().select("part", F.explode(_terms("part")).alias("term")).groupBy("part", "term").agg(F.count("*").alias("n")), idf)
    norms = each.groupBy("part").agg(F.sqrt(F.sum(F.col("size") * F.col("size"))).alias("norm"))
    close = (each.join(vectors, "term").groupBy("part", "template", "license").agg(F.sum(F.col("size") * F.col("weight")).alias("dot"))
             .join(norms, "part").select("part", "license", "dot", (F.col("dot") / F.col("norm")).alias("similarity"))
             .where(F.col("similarity") >= similarity))
    best = F.struct((-F.round(F.col("dot") * F.pow("similarity", F.lit(3)), 6)).alias("order"), "license", "similarity")
    best_of_part = close.groupBy("part").agg(F.min(best).alias("best"))
    return (parts.join(best_of_part, "part").groupBy("path").agg(F.min("best").alias("best"))
            .select("path", "best.license", "best.similarity"))


def scan(files: DataFrame, templates: DataFrame | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """Licence of every file of ``files`` (path, text).

    Returns one row per row of ``files``: path, license (null where none applies), origin
    (own, inherited or none), similarity (of the own match) and inherited_from (the licence
    file's folder; empty for the top).  A null text states nothing.  A null path inherits
    nothing.  Of several licence files in a folder, the first licence by name holds.
    """
    own = written(own_licenses(files, notices(files.sparkSession) if templates is None else templates, similarity), "licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    licensed = (own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(F.min("license").alias("folder_license")))
    # All folders above each folder that has files, nearest first.
    folders = files.where("path is not null").select(folder.alias("of")).distinct()
    above = folders.select("of", F.explode(F.expr(
        "transform(sequence(0, size(split(of, '/'))), n -> concat_ws('/', slice(split(of, '/'), 1, n)))")).alias("folder")).distinct()
    nearest = (above.join(licensed, "folder").groupBy("of")
               .agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "folder_license")).alias("nearest"))
               .select("of", "nearest.folder", "nearest.folder_license"))
    found = (files.select("path", folder.alias("of")).join(own, "path", "left").join(nearest, "of", "left"))
    return found.select(
        "path", F.coalesce("license", "folder_license").alias("license"),
        F.when(F.col("license").isNotNull(), "own").when(F.col("folder_license").isNotNull(), "inherited").otherwise("none").alias("origin"),
        "similarity", F.when(F.col("license").isNull(), F.col("folder")).alias("inherited_from"))
