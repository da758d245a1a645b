"""License scans by diagonal voting.

Templates are short phrases that name a license, and the notices that licenses
ask to keep.  Every run of words in a text is looked up among the template
places with the same words.  A hit votes for a diagonal: the place in the text
where the template would begin.  A phrase counts where all its words stand in
order.  For a notice, neighbouring diagonals vote together, so added or missing words
shift it without hiding it.  Each place of the notice has one vote, however often
its words are repeated, and the notice counts if enough of its places are found
within a stretch of about its own length.

All templates together are a few thousand places, so they are broadcast; only
hits and one row for each text are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termtally.llm.native_words import folded_words, phrase_hash

#: Label by phrase.
PHRASES = {
    "mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Well-known wording of license notices, by label.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
           "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
           "and/or sell copies of the Software",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the "
                "License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met: Redistributions of source code must retain the above "
           "copyright notice, this list of conditions and the following disclaimer.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
           "copies.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

PHRASE_RUN, NOTICE_RUN = 2, 4
#: Share of a notice's runs that must be found, how far neighbouring diagonals may
#: lie apart, and how far the first and last that vote together.
NOTICE_SHARE, NEIGHBOURS, DRIFT = 0.6, 5, 10


def _template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = [(i, label, phrase, re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))
            for i, (text, label, phrase) in enumerate(
                [(text, label, True) for text, label in phrases.items()]
                + [(text, label, False) for label, text in notices.items()])]
    words, place = F.col("template_words"), F.col("place")
    size = F.when(F.col("phrase"), PHRASE_RUN).otherwise(NOTICE_RUN)
    runs = F.size(words) - size + 1
    return (spark.createDataFrame(rows, "template int, label string, phrase boolean, template_words array<string>")
            .withColumn("runs", runs)
            .withColumn("place", F.explode(F.sequence(F.lit(0), F.col("runs") - 1)))
            .withColumn("lead", phrase_hash(words, place, range(PHRASE_RUN)))
            .withColumn("run", phrase_hash(words, place, range(NOTICE_RUN))))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text), also where ids repeat or are null:

    doc_id; n_words; found: array of (label, start, phrase, share), where start is the
    word at which the license begins, from 0, and share how much of it is there.
    Null and empty texts have no words and nothing found.
    Phrases need at least two words, notices at least four."""
    spark = docs.sparkSession
    words, at = F.col("words"), F.col("at")
    places = F.broadcast(_template_places(spark, phrases, notices))
    lines = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", folded_words(F.col("text")).alias("words"))
             .select("row", "doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
             .withColumn("lead", phrase_hash(words, at, range(PHRASE_RUN))))
    begins = at - F.col("place")
    same = F.when(F.col("phrase"), (F.col("place") > 0) | (
        F.slice(words, F.greatest(at, F.lit(0)) + 1, F.size("template_words")) == F.col("template_words"))
    ).otherwise(phrase_hash(words, at, range(NOTICE_RUN)) == F.col("run"))
    # The first word stays in any case, to carry each text's number of words.
    hits = (lines.join(places, "lead", "left")
            .withColumn("hit", F.coalesce(same, F.lit(False)))
            .where(F.col("hit") | F.coalesce(at == 0, F.lit(True)))
            .select("row", "doc_id", F.size("words").alias("n_words"), "hit",
                    *[F.when(F.col("hit"), c).alias(n) for n, c in (
                        ("template", F.col("template")), ("label", F.col("label")), ("phrase", F.col("phrase")),
                        ("runs", F.col("runs")), ("place", F.col("place")), ("begins", begins))],
                    F.when(F.col("hit") & (F.col("place") == 0), 1).otherwise(0).alias("opened")))
    keys = ["row", "doc_id", "n_words", "template", "label", "phrase", "runs"]
    votes = hits.groupBy(*keys, "begins").agg(F.collect_set("place").alias("places"),
                                              F.sum("opened").alias("opened"))
    near = Window.partitionBy("row", "template").orderBy("begins")
    apart = F.coalesce(F.col("phrase"), F.lit(True)) | F.coalesce(
        F.col("begins") - F.lag("begins").over(near) > NEIGHBOURS, F.lit(True))
    together = F.array_distinct(F.flatten(F.collect_list("places").over(near.rangeBetween(0, DRIFT))))
    best = F.max(F.struct("votes", (-F.col("begins")).alias("first")))
    merged = (votes.withColumn("apart", apart.cast("int"))
              .withColumn("group", F.sum("apart").over(near))
              .withColumn("votes", F.size(F.when(F.col("phrase"), F.col("places")).otherwise(together)))
              .groupBy(*keys, "group").agg(best.alias("best"), F.sum("opened").alias("opened"))
              .select(*keys, (-F.col("best.first")).alias("start"), F.col("best.votes").alias("votes"), "opened"))
    share = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    verified = F.when(F.col("phrase"), (F.col("votes") == F.col("runs")) & (F.col("opened") > 0)
                      ).otherwise(share >= NOTICE_SHARE)
    place = F.struct("label", F.greatest("start", F.lit(0)).cast("long").alias("start"), "phrase",
                     share.alias("share"))
    found = F.when(F.col("label").isNotNull() & verified, place)
    return (merged.groupBy("row", "doc_id").agg(F.max("n_words").cast("long").alias("n_words"),
                                                F.collect_list(found).alias("found")).drop("row"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document.

    Returns doc_id; n_words; n_base, first_word and last_word: number, first
    and last place of license phrases; base_labels by phrases alone and labels
    with notices; score, the largest share of a license's wording found."""
    found = F.col("found")
    phrases = F.filter(found, lambda x: x["phrase"])
    labels = lambda items: F.array_join(F.array_sort(F.array_distinct(F.transform(items, lambda x: x["label"]))), ",")
    starts = F.transform(phrases, lambda x: x["start"])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan_licenses(docs).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.array_max(F.transform(found, lambda x: x["share"])), F.lit(0.0)).alias("score"))
