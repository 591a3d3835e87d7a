"""License mentions and notices in texts, found by votes on diagonals.

Every pair of neighbouring words in a text is joined with the places of that pair in a few templates.
A copy of a template puts all its pairs on one diagonal (place in the text minus place in the template);
added or missing words shift the rest to a neighbouring one. Votes are counted per diagonal and
neighbouring diagonals are merged within a fixed width. A span with enough votes is then verified: only
pairs that follow one another in the text as they do in the template count towards its share.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.texts import read_table

#: Phrases that name a license, with the label each one gives; all their words must stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening sentences of license notices; most of their words must be there.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
    " free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Share of a notice's word pairs that must follow one another in a text.
NOTICE_SHARE = 0.7
#: Diagonals in a stripe. Two neighbouring stripes are merged, so up to this many words may be added or missing.
STRIPE = 8
SPANS = "array<struct<first_word: bigint, last_word: bigint, label: string, share: double>>"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def notice_sections(text: str, label: str, size: int = 40) -> dict[str, str]:
    """A whole license text as notices of about ``size`` words, for ``scan_licenses``; parts are then found too."""
    words = [w for w in re.split(BETWEEN_WORDS, text.translate(str.maketrans(UPPER, LOWER))) if w]
    parts = max(1, len(words) // size)
    cuts = [len(words) * i // parts for i in range(parts + 1)]
    return {" ".join(words[a:b]): label for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1}


def _template_pairs(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """Each template's word pairs and their places, and one empty pair that stands for a whole text."""
    rows = [(-1, None, False, 0, 0, "", "")]
    templates = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for text, label in notices.items()]
    for n, (text, label, phrase) in enumerate(templates):
        words = text.split()
        rows += [(n, label, phrase, len(words) - 1, i, a, b) for i, (a, b) in enumerate(zip(words, words[1:], strict=False))]
    pairs = spark.createDataFrame(rows, "template int, label string, phrase boolean, pairs int, place int, one string, two string")
    return pairs.withColumn("pair", F.xxhash64("one", "two"))


def _in_order(places: Column) -> Column:
    """Length of the longest rising subsequence.

    Entry i of the running array is the smallest place that ends a rising subsequence of i + 1 places.
    """

    def extend(ends, place):
        higher = F.filter(ends, lambda end: end >= place)
        return F.concat(F.filter(ends, lambda end: end < place), F.array(place), F.slice(higher, 2, F.size(ends)))

    return F.size(F.aggregate(places, F.array().cast("array<int>"), extend))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per input row: what licenses its text names, and where.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and largest place of the
    ``PHRASES`` (places are null without one); ``base_labels``: their labels; ``labels``: those and the
    labels of ``notices``, sorted and joined by commas; ``score``: the largest share of a template that
    is present, zero if none counts; ``spans``: the first and last word, label and share of every place
    found, in the order of the text. Words are runs of digits, a-z and characters beyond ASCII, after A-Z
    are put in lower case. A null or empty text has no words and no labels; repeated keys stay apart.

    ``notices`` maps texts in that form, words separated by spaces, to labels. Every task holds them all.
    A text's words are exploded into rows, so a very long one needs no more memory than its word list.
    """
    words = F.array_remove(F.split(F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(f"`{key}`").alias("key"), words.alias("words"))
    whole = F.array(F.lit(""))
    neighbours = F.arrays_zip(
        F.concat(whole, "words").alias("one"), F.concat(whole, F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))).alias("two")
    )
    pairs = texts.select("row", "key", F.size("words").cast("long").alias("n_words"), F.posexplode(neighbours).alias("at", "words"))
    pairs = pairs.select("row", "key", "n_words", (F.col("at") - 1).alias("at"), "words.*").withColumn("pair", F.xxhash64("one", "two"))
    templates = F.broadcast(_template_pairs(docs.sparkSession, notices))
    same = (pairs.pair == templates.pair) & (pairs.one == templates.one) & (pairs.two == templates.two)
    template = ["row", "key", "n_words", "template", "label", "phrase", "pairs"]
    # A phrase must lie on one diagonal, a notice on those of two neighbouring stripes.
    stripe = F.floor((F.col("at") - F.col("place")) / F.when(F.col("phrase"), 1).otherwise(STRIPE)).alias("stripe")
    # Of several places for one pair of the text, only one can be in a rising order: the places fall.
    hit = F.struct("at", (-F.col("place")).alias("back"))
    stripes = pairs.join(templates, same).groupBy(*template, stripe).agg(F.collect_list(hit).alias("hits"))

    along = Window.partitionBy("row", "template").orderBy("stripe")
    joins_next = ~F.col("phrase") & (F.lead("stripe").over(along) == F.col("stripe") + 1)
    merged = stripes.withColumn("hits", F.when(joins_next, F.concat("hits", F.lead("hits").over(along))).otherwise(F.col("hits")))
    needed = F.col("pairs") * F.when(F.col("phrase"), 1.0).otherwise(NOTICE_SHARE)
    enough = (F.col("template") >= 0) & (F.size(F.array_distinct("hits.back")) >= needed)
    ordered = F.transform(F.array_sort("hits"), lambda h: -h["back"])
    verified = merged.withColumn("present", F.when(enough, F.when(F.col("phrase"), F.col("pairs")).otherwise(_in_order(ordered))))
    verified = verified.withColumn("present", F.when(F.col("present") >= needed, F.col("present")).otherwise(0))

    # A copy shows in every pair of stripes that holds enough of it; the fullest one, or the first of equals, stands.
    before = F.when(F.lag("stripe").over(along) == F.col("stripe") - 1, F.lag("present").over(along)).otherwise(0)
    after = F.when(joins_next, F.lead("present").over(along)).otherwise(0)
    stands = F.col("phrase") | ((F.col("present") > before) & (F.col("present") >= after))
    spans = verified.select(
        *template,
        ((F.col("present") > 0) & stands).alias("found"),
        (F.col("present") / F.greatest("pairs", F.lit(1))).alias("share"),
        F.array_min("hits.at").cast("long").alias("start"),
        (F.array_max("hits.at") + 1).cast("long").alias("end"),
    )
    base = F.col("found") & F.col("phrase")

    def joined(condition):
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    return (
        spans.groupBy("row", "key", "n_words")
        .agg(
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).alias("first_word"),
            F.max(F.when(base, F.col("start"))).alias("last_word"),
            joined(base).alias("base_labels"),
            joined(F.col("found")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("found"), F.col("share"))), F.lit(0.0)).alias("score"),
            F.array_sort(F.collect_list(F.when(F.col("found"), F.struct("start", "end", "label", "share")))).cast(SPANS).alias("spans"),
        )
        .drop("row")
        .withColumnRenamed("key", key)
    )


def licenses_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """License mentions in all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
