"""Licence notices in texts: fixed phrases, and passages that contain most of a notice's words.

The second is an exact set-similarity join between passages and notices.  A
passage that holds enough of a notice's words holds one of its rarest, so only
lines with such a word are compared, and for notices wrapped over lines the
words around it, as many to each side as the notice has.  The word's place in
both lists then bounds how many words they can share.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, functions as F

from staysearch.llm.tables import stored

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices as their licences ask for them, and their labels.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "Licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]
#: Share of a notice's distinct words that a passage must contain.
MIN_CONTAINED = 0.9

_GAP = r"[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates words, newlines apart


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                 min_contained: float = MIN_CONTAINED) -> DataFrame:
    """Find phrases and notices in every text.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, n_words, n_base (places of PHRASES), first_word and
    last_word (smallest and largest start of one, from 0, or null),
    base_labels and labels (sorted, comma-joined; the second with those of
    notices), and score: 1 if a phrase was found, else the largest share of a
    notice that a passage contains, from ``min_contained`` up, or 0.  A null text
    counts as empty.
    """
    vocabulary = sorted({w for _, notice in notices for w in _words(notice)})
    lowered = docs.select("doc_id", F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), _GAP, " ").alias("text"))
    common = {r["word"]: r["count"] for r in  # a row for each word of the notices at most
              lowered.select(F.explode(F.array_intersect(F.split("text", "[ \n]"), _strings(vocabulary))).alias("word"))
              .groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (common.get(w, 0), w))
    prefixes = _prefixes(notices, order, min_contained)
    rare = sorted({order[p["token"]] for p in prefixes})

    blocks = F.filter(F.transform(F.split("text", "\n"), lambda line: F.split(line, " ")),
                      lambda line: F.arrays_overlap(line, _strings(rare)))
    ranks = lambda words: F.array_sort(F.transform(
        F.array_intersect(words, _strings(order)), lambda w: F.array_position(_strings(order), w).cast("int") - 1))
    lines = F.transform(blocks, lambda line: F.struct(F.lit(0).alias("size"), ranks(line).alias("words")))
    windows = F.transform(_windows(F.col("words"), prefixes, order),
                          lambda x: F.struct(x["size"].alias("size"), ranks(x["words"]).alias("words")))
    passages = F.when(F.contains("text", F.lit("\n")), F.array_distinct(F.concat(lines, windows))).otherwise(lines)
    # A column of its own, as every window reads it.
    split = _phrases(lowered).withColumn("words", F.split(F.trim(F.regexp_replace("text", "[ \n]+", " ")), " "))
    found = stored(split.select("*", F.when(F.col("text").rlike("|".join(rf"\b{w}\b" for w in rare)), passages)
                   .alias("blocks")).select(F.monotonically_increasing_id().alias("row"), "*").drop("text", "words"), "notices")
    matches = _containing(found.select("row", F.explode("blocks").alias("block")), prefixes)
    labels = F.array_distinct(F.concat("base", F.coalesce("extra", F.array().cast("array<string>"))))
    return found.join(matches, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _windows(words: Column, prefixes: list[dict], order: list[str]) -> Column:
    """The words around each rare word, for every length of a notice that it may belong to."""
    sizes: dict[str, set[int]] = {}
    for p in prefixes:
        sizes.setdefault(order[p["token"]], set()).add(p["size"])
    sizes_of = F.create_map(*[c for w, some in sizes.items() for c in (F.lit(w), F.array(*map(F.lit, sorted(some))))])
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda x: x["word"].isin(*sizes))
    return F.flatten(F.transform(hits, lambda x: F.transform(sizes_of[x["word"]], lambda n: F.struct(
        n.alias("size"), F.slice(words, F.greatest(x["at"] - n + 2, F.lit(1)),
                                 n + F.least(x["at"], n - 1)).alias("words")))))


def _words(text: str) -> list[str]:
    return re.findall(r"[0-9a-z]+", text.lower())


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _phrases(lowered: DataFrame) -> DataFrame:
    """Count words and places of phrases in texts of lower-case words between spaces and newlines."""
    any_phrase = "|".join(PHRASES)
    spaces = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))
    line = F.concat(F.lit(" "), F.trim(F.regexp_replace("text", "[ \n]*\n[ \n]*", " ")), F.lit(" "))
    # Cut before every phrase: the spaces in a part are then as many as its words.
    parts = F.when(F.col("line").rlike(f" (?:{any_phrase}) "), F.split("line", f" (?=(?:{any_phrase}) )"))
    label = lambda part: F.coalesce(*[F.when(F.concat(part, F.lit(" ")).startswith(p + " "), F.lit(name)) for p, name in PHRASES.items()])
    n_words = F.when(F.col("line") == "  ", 0).otherwise(spaces("line") - 1)
    return (
        lowered.withColumn("line", line).withColumn("parts", parts).withColumn("n_words", n_words.cast("long"))
        .select("doc_id", "text", "n_words",
                F.coalesce(F.size("parts") - 1, F.lit(0)).cast("long").alias("n_base"),
                spaces(F.element_at("parts", 1)).cast("long").alias("first_word"),
                (F.col("n_words") - spaces(F.element_at("parts", -1))).cast("long").alias("last_word"),
                F.coalesce(F.array_distinct(F.transform(F.expr("slice(parts, 2, size(parts))"), label)),
                           F.array().cast("array<string>")).alias("base"))
    )


def _prefixes(notices: list[tuple[str, str]], order: list[str], min_contained: float) -> list[dict]:
    """For each notice the words, rarest first, of which a passage with enough shared words has at least one."""
    place = {w: i for i, w in enumerate(order)}
    rows = []
    for label, notice in notices:
        tokens = sorted(place[w] for w in set(_words(notice)))
        needed = math.ceil(min_contained * len(tokens) - 1e-9)
        rows += [{"label": label, "notice": tokens, "needed": needed, "at": i, "token": t,
                  "size": len(_words(notice))}
                 for i, t in enumerate(tokens[: len(tokens) - needed + 1])]
    return rows


def _containing(blocks: DataFrame, prefixes: list[dict]) -> DataFrame:
    """Labels of the notices that a row's passages contain, and the largest share: row, extra, share."""
    spark = blocks.sparkSession
    notices = spark.createDataFrame(prefixes, "label string, notice array<int>, needed int, at int, token int, size int")
    shared = F.size(F.array_intersect("block", "notice"))
    return (
        blocks.select("row", F.col("block.size").alias("window"), F.col("block.words").alias("block"))
        .select("row", "window", "block", F.posexplode("block").alias("place", "token"))
        .join(F.broadcast(notices), "token")  # a few rows for each notice passed in
        .where("window in (0, size)")
        .where(F.least(F.size("notice") - F.col("at"), F.size("block") - F.col("place")) >= F.col("needed"))
        .withColumn("shared", shared).where("shared >= needed")
        .groupBy("row").agg(F.collect_set("label").alias("extra"), F.max(F.col("shared") / F.size("notice")).alias("share"))
    )
