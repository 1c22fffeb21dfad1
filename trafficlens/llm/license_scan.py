"""License scans by an exact set-similarity join of text blocks with license notices.

A block is a run of words, twice as long as the longest notice; blocks overlap by
half, so a notice lies whole in one of them however its lines are wrapped. A
block matches a notice if it holds at least a given share of its distinct words. Words are ordered by their frequency in
the whole corpus, rarest first: a block that matches must hold one of the first
few words of the notice (prefix filter), enough words at all (length filter)
and enough of them behind the first shared one (positional filter). What
passes is counted exactly. All work is DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"

PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Sentences by which texts are put under a license, as (label, sentence).
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8

KEY = ["doc_id", "text_hash"]


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, a hash that tells texts of the same doc_id apart, and the text in lower case (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _held(text: Column, words: list[str]) -> Column:
    """The distinct ones of ``words`` in a text in lower case."""
    return F.array_intersect(F.split(text, GAP + "+"), F.array(*map(F.lit, words)))


def notice_blocks(texts: DataFrame, words: list[str], prefixes: list[str], length: int) -> DataFrame:
    """Blocks with any of ``prefixes``: their text's key and the distinct ones of ``words`` they hold.

    Any ``length`` consecutive words of a text lie in one of its blocks.
    """
    # One expression for all words: a filter that names a computed text once for each word computes it as often.
    any_prefix = f" (?:{'|'.join(prefixes)}) "
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower("text"), GAP + "++", " "), F.lit(" "))
    spaced = texts.select(*KEY, spaced.alias("spaced")).filter(F.col("spaced").rlike(any_prefix))
    # Cut by one pass of an expression: slices of an array of all words would each copy the whole array.
    run = F.lit(f"[^ ]++(?: [^ ]++){{0,{length - 1}}}+")
    runs = spaced.select(*KEY, F.regexp_extract_all("spaced", run, F.lit(0)).alias("runs"))
    following = F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1)))
    pairs = runs.select(*KEY, F.explode(F.arrays_zip(F.col("runs").alias("run"), following.alias("next"))).alias("pair"))
    blocks = pairs.select(*KEY, F.concat_ws(" ", F.lit(""), "pair.run", "pair.next", F.lit("")).alias("block"))
    return blocks.filter(F.col("block").rlike(any_prefix)).select(*KEY, _held(F.col("block"), words).alias("held"))


def matching_notices(texts: DataFrame, notices=NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """doc_id, text_hash, label and containment of every notice that a block of a text matches."""
    sets = [(label, frozenset(sentence.split())) for label, sentence in notices]
    words = sorted(frozenset().union(*(s for _, s in sets)))
    # One number for each word of the notices: the texts of the whole corpus that hold it.
    held = texts.select(F.explode(_held(F.lower("text"), words)).alias("word"))
    counts = dict(held.groupBy("word").count().collect())
    order = sorted(words, key=lambda w: (counts.get(w, 0), w))
    rank = F.create_map(*(F.lit(x) for i, w in enumerate(order) for x in (w, i)))

    prefixes = []
    for number, (label, notice) in enumerate(sets):
        need = math.ceil(containment * len(notice) - 1e-9)
        ranks = sorted(map(order.index, notice))
        prefixes += [(r, number, label, ranks, place, need) for place, r in enumerate(ranks[: len(ranks) - need + 1])]
    index = texts.sparkSession.createDataFrame(
        prefixes, "word int, notice int, label string, ranks array<int>, place int, need int")

    longest = max(len(sentence.split()) for _, sentence in notices)
    blocks = notice_blocks(texts, words, sorted({order[p[0]] for p in prefixes}), longest)
    ranked = blocks.select(*KEY, F.array_sort(F.transform("held", lambda w: F.element_at(rank, w))).alias("held"))
    shared = ranked.select("*", F.posexplode("held").alias("at", "word")).join(F.broadcast(index), "word")
    length_filter = F.size("held") >= F.col("need")
    behind = F.least(F.size("held") - F.col("at"), F.size("ranks") - F.col("place"))
    candidates = shared.filter(length_filter & (behind + F.least("at", "place") >= F.col("need")))
    share = F.size(F.array_intersect("held", "ranks")) / F.size("ranks")
    return (
        candidates.select(*KEY, "label", share.alias("containment"), (share * F.size("ranks") + 0.5).cast("int").alias("n"), "need")
        .filter(F.col("n") >= F.col("need")).groupBy(*KEY, "label").agg(F.max("containment").alias("containment"))
    )


def _between(phrase: str) -> Column:
    """The parts of ``text`` between the places of a phrase, null without one."""
    words = phrase.split()
    pattern = f"(?i)(?<!{WORD}){f'{GAP}+'.join(words)}(?!{WORD})"
    held = reduce(Column.__and__, (F.col("lowered").contains(word) for word in words))
    return F.when(held, F.when(F.col("text").rlike(pattern), F.split("text", pattern, -1)))


def scan_licenses(docs: DataFrame, notices=NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Places of license phrases and labels of license notices in each row of ``docs`` (doc_id, text).

    Null and empty texts have no words and no labels. Rows are kept one to one,
    repeated rows and null doc_ids included. ``score`` is 1 with a phrase, else
    the largest share of a notice that a block holds, 0 without a match.
    """
    texts = _texts(docs.select("doc_id", "text"))
    # Without ANSI mode, the size of null is -1.
    count = lambda text: F.when(text.isNotNull(), F.size(F.array_remove(F.split(text, GAP + "+"), "")))
    split = texts.withColumn("lowered", F.lower("text")).select(
        *KEY, count(F.col("text")).alias("n_words"), *(_between(phrase).alias(label) for label, phrase in PHRASES.items()))
    after = lambda label: count(F.element_at(F.col(f"`{label}`"), -1)) + len(PHRASES[label].split())
    places = {label: F.coalesce(F.size(F.col(f"`{label}`")) - 1, F.lit(0)) for label in PHRASES}
    places = {label: F.greatest(n, F.lit(0)) for label, n in places.items()}
    based = split.select(
        *KEY, F.col("n_words").cast("long"),
        reduce(Column.__add__, places.values()).cast("long").alias("n_base"),
        F.least(*(count(F.col(f"`{label}`")[0]) for label in PHRASES)).cast("long").alias("first_word"),
        F.greatest(*(F.col("n_words") - after(label) for label in PHRASES)).cast("long").alias("last_word"),
        F.array_sort(F.array_compact(F.array(*(F.when(n > 0, F.lit(k)) for k, n in places.items())))).alias("base"),
    )
    found = (
        matching_notices(texts, notices, containment).groupBy(*KEY)
        .agg(F.collect_set("label").alias("found"), F.max("containment").alias("best"))
        .withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    )
    same = based["doc_id"].eqNullSafe(found["id"]) & (based["text_hash"] == found["hash"])
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return based.join(found, same, "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in the whole ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
