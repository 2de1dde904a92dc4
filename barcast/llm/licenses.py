"""Licence statements in documents, found by votes on diagonals.

Every pair of neighbouring words is looked up among the pairs of known licence phrases. A
hit at word p of a text and word t of a phrase votes for the diagonal p - t. A phrase
stands word for word where one diagonal has all votes; a long notice with words missing
or added spreads its votes over neighbouring diagonals, which are merged before the
share of votes decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that each name a licence where they stand word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further names, and the openings of notices that do not name their licence.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
}
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOOSE_WORDS = 8
SHARE = 0.7
DRIFT = 2


def ascii_words(text: Column) -> Column:
    """Words of a text in lower case: runs of digits, letters and non-ASCII signs.

    The first and the last item are empty where the text begins or ends with another sign.
    """
    return F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_IN_WORDS)


def _pairs(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of every phrase: the pair's hash, its place, and the phrase."""
    every = [(p, label, True) for p, label in phrases.items()] + [(p, label, False) for p, label in notices.items()]
    rows = []
    for number, (phrase, label, base) in enumerate(every):
        words = phrase.split()
        for at, pair in enumerate(zip(words, words[1:])):
            rows.append(F.struct(
                F.xxhash64(*map(F.lit, pair)).alias("pair"), *[F.lit(w).alias(f"w{i}") for i, w in enumerate(pair)],
                F.lit(number).alias("phrase"), F.lit(at).alias("place"), F.lit(1 << at).cast("long").alias("bit"), F.lit(len(words) - 1).alias("votes"),
                F.lit(label).alias("label"), F.lit(base).alias("base")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(
    docs: DataFrame, key: str = "doc_id", text: str = "text",
    phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``key``, n_words, n_base (places of ``phrases``), first_word and last_word
    (smallest and largest first word of those places, from 0, else null), base_labels,
    labels (with ``notices``; distinct, sorted, joined by commas) and score, the largest
    share of a phrase that was found. Null and empty texts have no words. Rows with the
    same key and text give one row; the phrases must have two words or more.
    """
    body = F.col(f"`{text}`")
    words = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(body).alias("text"), ascii_words(body).alias("words"))
    lead = F.when(F.get("words", F.lit(0)) == "", 1).otherwise(0)
    places = words.select("key", "text", "words", lead.alias("lead"), F.posexplode("words").alias("at", "word"))
    following = F.get("words", F.col("at") + 1)
    places = places.select(
        "key", "text", "word", following.alias("next"), (F.col("at") - F.col("lead")).alias("at"),
        F.xxhash64("word", following).alias("hash"), following.isNull().alias("end"),
    )
    known = F.broadcast(_pairs(docs.sparkSession, phrases, notices))
    # The last word of every text stays without a match too: it tells the number of words.
    hits = places.join(
        known, (F.col("hash") == F.col("pair")) & (F.col("word") == F.col("w0")) & (F.col("next") == F.col("w1")), "left"
    ).where("end or phrase is not null")
    diagonals = hits.groupBy("key", "text", "phrase", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.bit_or("bit").alias("places"),
        F.first("votes").alias("votes"), F.first("label").alias("label"), F.first("base").alias("base"),
        F.max(F.when(F.col("end"), F.col("at") + F.when(F.col("word") == "", 0).otherwise(1))).alias("n_words"),
    )
    return _decide(diagonals, key)


def _decide(diagonals: DataFrame, key: str) -> DataFrame:
    along = Window.partitionBy("key", "text", "phrase").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT, F.lit(True))
    votes = F.bit_count("places")
    merged = (
        diagonals.withColumn("run", F.sum(apart.cast("int")).over(along))
        .groupBy("key", "text", "phrase", "run")
        .agg(
            F.max("n_words").alias("n_words"), F.first("label").alias("label"), F.first("base").alias("base"),
            F.first("votes").alias("votes"), F.bit_count(F.bit_or("places")).alias("found"), F.max(votes).alias("most"),
            F.count(F.when(votes == F.col("votes"), 1)).alias("whole"),
            F.min(F.when(votes == F.col("votes"), F.col("diagonal"))).alias("first"),
            F.max(F.when(votes == F.col("votes"), F.col("diagonal"))).alias("last"),
        )
    )
    loose = (F.col("votes") >= LOOSE_WORDS) & (F.col("found") >= SHARE * F.col("votes"))
    stands = (F.col("whole") > 0) | (~F.col("base") & loose)

    def joined(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return merged.groupBy("key", "text").agg(
        F.greatest(F.max("n_words"), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.sum(F.when(F.col("base"), F.col("whole"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(F.col("base"), F.col("first"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("last"))).cast("long").alias("last_word"),
        joined(F.col("base") & stands).alias("base_labels"),
        joined(stands).alias("labels"),
        F.coalesce(F.max(F.when(F.col("whole") > 0, 1.0).when(F.col("votes") >= LOOSE_WORDS, F.col("found") / F.col("votes"))
                         .otherwise(F.col("most") / F.col("votes"))), F.lit(0.0)).alias("score"),
    ).drop("text").withColumnRenamed("key", key)
