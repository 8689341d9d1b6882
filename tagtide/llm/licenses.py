"""License statements in documents, found by an exact set-similarity join.

A text is cut into overlapping windows of words; line breaks do not matter, as
license texts are often wrapped.  A window is a block of distinct words.  It
carries a license when it contains at least a given share of the words of one
of the license's templates.  Each template has windows of its own size: any
statement of up to twice the template's length lies whole in one of them, and
words scattered over a long text do not count together.

Words are ranked by how many documents hold them, rarest first.  A window that
contains enough of a template must hold one of the template's first few words,
so only those are joined (prefix filter).  Texts and windows with too few
template words are out (length filter), and so are pairs where the words
behind the shared one cannot reach the threshold (positional filter).  What is
left is verified word by word.  No qualifying window is lost.

Beside that, set phrases are looked up wherever their words stand in a row.

All steps are DataFrame expressions.  Words are runs of ASCII letters, digits
and characters beyond ASCII, in lower case.  Null and empty texts have no words
and no labels.  Repeated rows get equal results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.session import ensure_checkpoint_dir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases and the license each of them names.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Sentences by which well-known licenses are granted, and their labels.
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
)


def _words_in(spaced: Column) -> Column:
    """How many words a string has in which each word stands between spaces of its own."""
    gaps = (F.length(spaced) - F.length(F.replace(spaced, F.lit("  "), F.lit("")))) / 2
    return F.when(F.length(spaced) > 0, gaps + 1).otherwise(0).cast("bigint")


def _phrase_places(words: Column, lower: Column, phrases: dict[str, str]) -> Column:
    """An array with a struct (label, n, first, last) for each phrase that occurs."""
    none = F.array().cast("array<struct<label:string,n:bigint,first:bigint,last:bigint>>")
    found = [none]
    # Each word keeps its own pair of spaces, so neighbouring places do not share one.
    spaced = F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))
    for phrase, label in phrases.items():
        own = phrase.split(" ")
        wanted = " " + "  ".join(own) + " "

        def place(s: Column) -> Column:
            without = F.length(F.replace(s, F.lit(wanted), F.lit("")))
            return F.struct(
                F.lit(label).alias("label"), ((F.length(s) - without) / len(wanted)).cast("bigint").alias("n"),
                _words_in(F.substring_index(s, wanted, 1)).alias("first"),
                (F.size(words) - _words_in(F.substring_index(s, wanted, -1)) - len(own)).cast("bigint").alias("last"))

        possible = F.lit(True)
        for word in own:
            possible &= F.contains(lower, F.lit(word))
        found.append(F.when(possible, F.transform(F.array(spaced), place)).otherwise(none))
    return F.filter(F.concat(*found), lambda p: p.n > 0)


def _blocks(words: Column, vocabulary: Column, sets: list[tuple[str, int, int, list[str]]], known: Column) -> Column:
    """An array with a struct (step, words) for each window that may hold enough of a template.

    Windows begin every ``step`` words and are twice as long, so any ``step`` words in a row share one.
    """
    found = [F.array().cast("array<struct<step:int,words:array<string>>>")]
    for step in sorted({s for _, s, _, _ in sets}):
        own = [(need, template) for _, s, need, template in sets if s == step]
        least = min(need for need, _ in own)
        possible = F.lit(False)
        for need, template in own:
            possible |= F.size(F.array_intersect(vocabulary, F.array(*[F.lit(w) for w in template]))) >= need

        def window(at: Column) -> Column:
            return F.struct(F.lit(step).alias("step"),
                            F.array_intersect(F.slice(words, at + 1, F.lit(2 * step)), known).alias("words"))

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(step))
        found.append(F.when(possible, F.filter(F.transform(starts, window), lambda b: F.size(b.words) >= least))
                     .otherwise(found[0]))
    return F.array_distinct(F.concat(*found))


def license_labels(docs: DataFrame, containment: float = 0.9, phrases: dict[str, str] | None = None,
                   templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """One row per document with its phrases, its licenses and the best template containment.

    Phrases must not begin with the words they end with.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    phrases = PHRASES if phrases is None else phrases
    sets = []
    for label, text in templates:
        words = sorted(set(text.split(" ")))
        sets.append((label, 2 * len(text.split(" ")), math.ceil(containment * len(words)), words))
    vocabulary = sorted({w for *_, words in sets for w in words})
    known = F.array(*[F.lit(w) for w in vocabulary])

    # One pass over the texts; what later steps need of them is small.
    read = (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                        F.lower(F.coalesce("text", F.lit(""))).alias("lower"))
            .withColumn("words", F.regexp_extract_all("lower", F.lit(WORD), F.lit(0)))
            .withColumn("vocabulary", F.array_intersect("words", known))
            .select("doc_id", "row", F.size("words").cast("bigint").alias("n_words"),
                    _phrase_places(F.col("words"), F.col("lower"), phrases).alias("places"),
                    "vocabulary", _blocks(F.col("words"), F.col("vocabulary"), sets, known).alias("blocks"))
            .checkpoint())

    # As many rows as the templates have distinct words.
    held = {r.word: r.n for r in read.select(F.explode("vocabulary").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (held.get(w, 0), w)))}
    prefixes = []
    for label, step, need, words in sets:
        ranks = sorted(rank[w] for w in words)
        prefixes += [(ranks[i], step, i, label, need, ranks) for i in range(len(ranks) - need + 1)]
    wanted = docs.sparkSession.createDataFrame(
        prefixes, "word int, step int, place int, label string, need int, template array<int>")
    first_words = sorted({p[0] for p in prefixes})

    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    blocks = (read.select("row", F.explode("blocks").alias("block"))
              .select("row", "block.step", F.array_sort(F.transform("block.words", lambda w: ranks[w])).alias("block")))
    candidates = (blocks.select("row", "step", "block", F.posexplode("block").alias("at", "word"))
                  .where(F.col("word").isin(first_words))
                  # One row per prefix word of the templates above.
                  .join(F.broadcast(wanted), ["word", "step"])
                  .where((F.size("block") >= F.col("need")) &
                         (F.least(F.size("template") - F.col("place"), F.size("block") - F.col("at")) >= F.col("need")
                          - F.least("place", "at"))))
    overlap = F.size(F.array_intersect("block", "template"))
    matched = (candidates.where(overlap >= F.col("need"))
               .groupBy("row").agg(F.collect_set("label").alias("found"), F.max(overlap / F.size("template")).alias("best")))

    base = F.array_sort(F.array_distinct(F.col("places.label")))
    return read.drop("vocabulary", "blocks").join(matched, "row", "left").select(
        "doc_id", "n_words",
        F.aggregate("places", F.lit(0).cast("bigint"), lambda a, p: a + p.n).alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.last").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.greatest(F.coalesce("best", F.lit(0.0)), F.when(F.size("places") > 0, 1.0).otherwise(0.0)).alias("score"))
