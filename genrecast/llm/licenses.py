"""Finds license phrases and notices in documents by diagonal voting.

Every pair of neighbouring words is hashed and joined to the places where it occurs in the
templates below. A hit at document word p for template word t votes for the diagonal
p - t: words copied in order all vote for one diagonal. Diagonals a few words apart belong
to the same copy with words added or dropped, so they are merged. A merged span counts if few
of its words differ from the template and the words that tell the license are all there. The
base phrases must be complete, without merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genrecast.llm.text import grams, plain_words

#: Phrases that are always looked for, word for word, and their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Usual opening words of license texts and notices, their labels, and the words in them that tell the license.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": ("mit", "free of charge"),
    "Licensed under the Apache License, Version 2.0": ("apache", "Apache License"),
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU": ("gpl", "the GNU"),
    "licensed under the GNU General Public License": ("gpl", "GNU General Public License"),
    "under the terms of the GNU Lesser General Public License": ("lgpl", "Lesser General Public License"),
    "Redistribution and use in source and binary forms, with or without modification, are permitted": ("bsd", "source and binary forms"),
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee": ("isc", "without fee"),
    "subject to the terms of the Mozilla Public License": ("mpl", "Mozilla Public License"),
    "This is free and unencumbered software released into the public domain": ("unlicense", "unencumbered software"),
    "licensed under a Creative Commons Attribution": ("cc-by", "Creative Commons Attribution"),
    "licensed under CC BY 4.0": ("cc-by", "CC BY 4.0"),
    "licensed under CC BY-SA 4.0": ("cc-by-sa", "CC BY-SA 4.0"),
    "licensed under CC BY-NC 4.0": ("cc-by-nc", "CC BY-NC 4.0"),
    "licensed under CC BY-ND 4.0": ("cc-by-nd", "CC BY-ND 4.0"),
}
#: Pairs made only of these words say nothing about licenses and do not vote.
COMMON_WORDS = ["a", "and", "any", "in", "is", "it", "of", "or", "the", "this", "to", "with", "you"]
MAX_SHIFT = 3
#: This share of a notice's words may differ, and always one word.
MAX_CHANGED = 0.15


def templates(spark: SparkSession) -> DataFrame:
    """One row per voting word pair of each template: a table as small as the lists above."""
    rows = [(t, label, t, True) for t, label in BASE_PHRASES.items()] + [(t, *told, False) for t, told in NOTICES.items()]
    listed = F.array(
        *[
            F.struct(
                F.lit(i).alias("template"),
                F.lit(t).alias("text"),
                F.lit(label).alias("label"),
                F.lit(told).alias("told"),
                F.lit(b).alias("base"),
            )
            for i, (t, label, told, b) in enumerate(rows)
        ]
    )
    words = spark.range(1).select(F.inline(listed))
    words = words.withColumns({"words": plain_words(F.col("text")), "told": plain_words(F.col("told"))})
    pairs = words.select("*", F.posexplode_outer(grams("words", 2)).alias("at", "gram"))
    common = F.array(*map(F.lit, COMMON_WORDS))
    pair = F.slice("words", F.col("at") + 1, 2)
    voting = pairs.where(F.size(F.array_except(pair, common)) > 0)
    whole = Window.partitionBy("template")
    tells = F.array_contains(grams("told", 2), F.col("gram"))
    return voting.select(
        "template",
        "label",
        "base",
        "at",
        "gram",
        tells.alias("tells"),
        F.count("*").over(whole).alias("n_pairs"),
        F.count_if(tells).over(whole).alias("n_telling"),
        _in_pairs(F.collect_list("at").over(whole)).alias("n_covered"),
        F.min("at").over(whole).alias("first_at"),
        F.max("at").over(whole).alias("last_at"),
    )


def _in_pairs(starts: Column) -> Column:
    """How many words the pairs starting at ``starts`` have."""
    return F.size(F.array_distinct(F.concat(starts, F.transform(starts, lambda x: x + 1))))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document row with its license phrases and labels.

    Columns: doc_id, n_words, n_base (places of base phrases), first_word and last_word
    (smallest and largest start of those places, else null), base_labels, labels (both
    arrays, sorted) and score, the best coverage of a template, 0 if none is found.
    ``docs`` needs a unique doc_id and text; other columns are ignored. Null and empty
    texts have no words.
    """
    template = ["template", "label", "base", "n_pairs", "n_telling", "n_covered", "first_at", "last_at"]
    words = docs.select("doc_id", plain_words(F.col("text")).alias("_words"))
    placed = words.select("doc_id", F.posexplode_outer(grams("_words", 2)).alias("pos", "gram"))
    votes = (
        placed.join(F.broadcast(templates(docs.sparkSession)), "gram")
        .withColumn("diagonal", F.col("pos") - F.col("at"))
        .groupBy("doc_id", *template, "diagonal")
        .agg(F.collect_set("at").alias("ats"), F.collect_set(F.when(F.col("tells"), F.col("at"))).alias("telling"))
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(along)
    apart = F.col("base") | shift.isNull() | (shift > MAX_SHIFT)
    merged = (
        votes.withColumn("_apart", apart.cast("int"))
        .withColumn("span", F.sum("_apart").over(along))
        .groupBy("doc_id", *template, "span")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("ats"))).alias("ats"),
            F.size(F.array_distinct(F.flatten(F.collect_list("telling")))).alias("n_told"),
            F.flatten(F.collect_list(F.transform("ats", lambda x: x + F.col("diagonal")))).alias("places"),
        )
        .withColumns({"coverage": F.size("ats") / F.col("n_pairs"), "start": F.array_min("places")})
    )
    # A replaced word is missing from the template's words and one too many in the document.
    # Beside a changed word, the first or last word of a notice is in no pair, so it is not counted.
    alone = (F.array_min("ats") == F.col("first_at") + 2).cast("int") + (F.array_max("ats") == F.col("last_at") - 2).cast("int")
    missing = F.col("n_covered") - _in_pairs(F.col("ats")) - alone
    added = F.array_max("places") + 2 - F.col("start") - _in_pairs(F.col("places"))
    few = F.greatest(missing, added) <= F.greatest(F.lit(1), F.floor(MAX_CHANGED * F.col("n_covered")))
    whole = F.when(F.col("base"), F.col("coverage") == 1).otherwise(few & (F.col("n_told") == F.col("n_telling")))
    base_start = F.when(F.col("base"), F.col("start"))
    found = (
        merged.where(whole)
        .groupBy("doc_id")
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).cast("long").alias("first_word"),
            F.max(base_start).cast("long").alias("last_word"),
            F.sort_array(F.collect_set(F.when(F.col("base"), F.col("label")))).alias("base_labels"),
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    none = F.array().cast("array<string>")
    counts = docs.select("doc_id", F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return counts.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", none).alias("base_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
