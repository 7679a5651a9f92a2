"""Licence notices in texts: a paragraph classifier confirmed by comparison with templates.

Logistic regression over hashed words and word pairs names the licence family of a
paragraph, or none. It learns from stretches of known notices, and from ordinary paragraphs
of the corpus itself. A probability threshold, set on examples held back from training,
separates unknown wording; a notice must also share most of its words with a template of
the family. Everything is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import stored

# Usual short notices of each licence family.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without "
        "restriction."],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License. You may "
        "obtain a copy of the License at apache.org/licenses."],
    "bsd": [
        "Licensed under the 3-clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: retain the above copyright "
        "notice."],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software "
        "Foundation."],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International "
        "License."],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial License."],
    "public-domain": [
        "This work has been dedicated to the public domain under CC0 1.0, waiving all "
        "copyright."],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright 2020 by the author. All rights reserved. No part may be reproduced without "
        "permission."],
}
FAMILIES = ["none", *NOTICES]

# Sentences that use the same words but grant and reserve nothing.
OTHER_USES = [
    "You need a driving licence to rent a car.",
    "The shop lost its license to sell fireworks last year.",
    "The court explained copyright law and the rights of workers.",
    "Seats at the front are reserved for members of the public.",
    "She asked for permission to modify the garden and the source of the stream.",
    "The general version of the terms was published by the foundation.",
    "The software was released in spring, free of errors.",
]

# Paragraphs with one of these may be notices, so they are no examples of ordinary text.
ANCHORS = (r"licen[sc]e|copyright|permi(t|ssion)|rights reserved|redistribut|public domain"
           r"|creative commons|\bcc0?\b|\bgnu\b|gpl|apache|mozilla|free software")


def words_by_line(text: Column) -> Column:
    """The lowercase words of every line; dots and hyphens inside a word belong to it."""
    plain = F.regexp_replace(F.lower(text), r"[^a-z0-9.\n-]+|[.-]+(?![a-z0-9])", " ")
    return F.transform(F.split(F.regexp_replace(plain, " {2,}", " "), "\n"),
                       lambda line: F.split(F.trim(line), " "))


def words(text: Column) -> Column:
    """The lowercase words of a text's first line."""
    return F.get(words_by_line(text), F.lit(0))


def _terms(own_words: Column) -> Column:
    """Words and pairs of neighbouring words as numbers."""
    singles = F.transform(own_words, lambda word: F.xxhash64(word))
    pairs = F.zip_with(F.slice(singles, 1, F.size(singles) - 1), F.slice(singles, 2, F.size(singles)),
                       lambda word, following: F.xxhash64(word, following))
    return F.concat(singles, pairs)


def _examples(docs: DataFrame, text_col: str, max_negatives: int) -> DataFrame:
    """Labelled word lists: stretches of notices, other uses, and paragraphs of the corpus."""
    spark = docs.sparkSession
    notices = spark.createDataFrame(
        [(FAMILIES.index(f), n) for f, group in NOTICES.items() for n in group]
        + [(0, sentence) for sentence in OTHER_USES], "label int, text string").select(
        F.col("label").cast("double").alias("label"), words(F.col("text")).alias("whole"))
    size = F.size("whole")
    # All stretches that leave out at most a third of the words, at either end.
    stretches = notices.withColumn("cut", F.explode(F.sequence(F.lit(0), (size / 3).cast("int")))) \
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("cut") + 1))) \
        .select("label", F.slice("whole", F.col("start"), size - F.col("cut")).alias("words"))
    share = min(1.0, max_negatives / max(1, docs.count()))
    paragraphs = docs.select(F.col(text_col).alias("text")).sample(share, seed=7) \
        .filter(~F.lower("text").rlike(ANCHORS)) \
        .select(F.lit(0.0).alias("label"), words(F.substring_index("text", "\n", 1)).alias("words"))
    return stretches.unionByName(paragraphs)


def _classifier() -> Pipeline:
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(family="multinomial", regParam=1e-3, maxIter=50)])


def _scored(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows.withColumn("terms", _terms(F.col("words")))).withColumn(
        "probability", F.array_max(vector_to_array("probability")))


def find_licences(docs: DataFrame, min_similarity: float = 0.7, precision: float = 0.99,
                  max_negatives: int = 2000, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``id_col``, ``paragraph``, ``family`` and two scores.

    Paragraphs are lines, counted from 0. ``probability`` is the classifier's;
    ``similarity`` is the share of the shorter word set, of paragraph or template, that the
    other one holds. The threshold on the probability is the lowest at which held-back
    examples reach ``precision``. The classifier learns from the first paragraphs of about
    ``max_negatives`` sampled texts; every paragraph is searched. Null and empty texts have no
    notices, repeated rows give repeated results, and other columns are ignored.
    """
    examples = stored(_examples(docs, text_col, max_negatives), "licence-examples")
    held_back = F.pmod(F.xxhash64("words"), F.lit(4)) == 0
    model = _classifier().fit(examples.filter(~held_back).withColumn("terms", _terms(F.col("words"))))
    right = (F.col("prediction") == F.col("label")).cast("int")
    cells = _scored(model, examples.filter(held_back)).filter("prediction > 0").groupBy(
        F.floor(F.col("probability") * 100).alias("cell")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(right).alias("hits")).collect()
    threshold, rows, hits = 1.0, 0, 0
    for cell in sorted(cells, key=lambda c: -c["cell"]):
        rows, hits = rows + cell["rows"], hits + cell["hits"]
        if hits >= precision * rows:
            threshold = cell["cell"] / 100

    # Spreading whole word lists keeps later steps from making them again.
    paragraphs = docs.select(
        F.col(id_col).alias("own_id"),
        F.posexplode(words_by_line(F.col(text_col))).alias("paragraph", "words")).filter(
        F.get("words", F.lit(0)) != "")
    known = docs.sparkSession.createDataFrame([(n,) for group in NOTICES.values() for n in group],
                                              "notice string")
    of_notice = dict(known.select("notice", F.array_distinct(words(F.col("notice")))).collect())
    family = F.col("prediction").cast("int")
    templates = F.get(F.lit([[]] + [[of_notice[n] for n in group] for group in NOTICES.values()]), family)
    own = F.array_distinct("words")
    similarity = F.array_max(F.transform(templates, lambda template: F.size(
        F.array_intersect(own, template)) / F.least(F.size(own), F.size(template))))
    return (_scored(model, paragraphs)
            .filter((F.col("probability") >= threshold) & (family > 0))
            .withColumn("similarity", similarity).filter(F.col("similarity") >= min_similarity)
            .select(F.col("own_id").alias(id_col), "paragraph",
                    F.get(F.lit(FAMILIES), family).alias("family"), "probability", "similarity"))
