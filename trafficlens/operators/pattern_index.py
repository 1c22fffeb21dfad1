"""Finding the values that patterns match, through an index of trigrams.

Most patterns are plain texts with bars between them. A value that holds a text
holds all its trigrams, so each text meets only the values listed under its
rarest one. Patterns for whole values are looked up as such. Other regular
expressions, and texts too short for a trigram, are tested on every value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 3
#: Characters with a meaning of their own in a regular expression, apart from the bar.
_SPECIAL = r"[\\^$.\[\](){}*+?]"


def plain_texts(pattern: Column) -> Column:
    """The texts a pattern stands for, if it is made of plain ones that have a trigram each; else null."""
    texts = F.split(pattern, r"\|", -1)
    return F.when(~F.rlike(pattern, F.lit(_SPECIAL)) & F.forall(texts, lambda t: F.length(t) >= GRAM), F.array_distinct(texts))


def whole_texts(pattern: Column) -> Column:
    r"""The values a pattern stands for, if it is ``\A(?:\Qone\E|\Qother\E)\z``; else null."""
    start, end, between = r"\A(?:\Q", r"\E)\z", r"\E|\Q"
    inner = F.substring(pattern, F.lit(len(start) + 1), F.length(pattern) - len(start + end))
    texts = F.split(inner, re.escape(between), -1)
    quoted = pattern.startswith(start) & pattern.endswith(end) & (F.length(pattern) >= len(start + end))
    return F.when(quoted & F.forall(texts, lambda t: ~F.contains(t, F.lit(r"\E"))), F.array_distinct(texts))


def trigrams(text: str) -> Column:
    """The distinct trigrams of a column, found in one pass over each text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(" + "." * GRAM + "))"), 1))


def matching_values(values: DataFrame, patterns: DataFrame, groups: int) -> DataFrame:
    """Pairs of ``patterns`` (_lead, _pattern) and ``values`` (_lead, _value) in which the pattern is found.

    Both tables hold distinct rows without nulls, and so does the result.
    Values that every pattern is tested on are spread over ``groups`` groups.
    """
    parsed = patterns.withColumn("_texts", plain_texts(F.col("_pattern"))).withColumn("_whole", whole_texts(F.col("_pattern")))
    plain = parsed.where(F.col("_texts").isNotNull()).select("_lead", "_pattern", F.explode("_texts").alias("_text"))
    sought = plain.select("_lead", "_text").distinct().withColumn("_gram", F.explode(trigrams("_text")))
    # Values can be long and have many trigrams, so the index lists their hashes.
    hashed = values.withColumn("_hash", F.xxhash64("_value"))
    listed = hashed.select("_lead", "_hash", F.explode(trigrams("_value")).alias("_gram")).join(
        sought.select("_lead", "_gram").distinct(), ["_lead", "_gram"], "left_semi")
    lengths = listed.groupBy("_lead", "_gram").agg(F.count("*").alias("_n"))
    rarest = sought.join(lengths, ["_lead", "_gram"], "left").groupBy("_lead", "_text").agg(
        F.min(F.struct(F.coalesce("_n", F.lit(0)), "_gram"))["_gram"].alias("_gram"))
    candidates = listed.join(rarest, ["_lead", "_gram"]).drop("_gram")
    holding = candidates.join(hashed, ["_lead", "_hash"]).where(F.contains("_value", "_text"))
    found = holding.join(plain, ["_lead", "_text"]).select("_lead", "_pattern", "_value").distinct()

    whole = parsed.where(F.col("_whole").isNotNull()).select("_lead", "_pattern", F.explode("_whole").alias("_value"))
    found = found.unionByName(whole.join(values, ["_lead", "_value"]).select("_lead", "_pattern", "_value"))

    spread = values.withColumn("_group", F.pmod(F.xxhash64("_value"), F.lit(groups)).cast("int"))
    others = parsed.where(F.col("_texts").isNull() & F.col("_whole").isNull()).select(
        "_lead", "_pattern", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("_group"))
    tested = spread.join(others, ["_lead", "_group"]).where(F.rlike("_value", F.col("_pattern")))
    return found.unionByName(tested.select("_lead", "_pattern", "_value"))
