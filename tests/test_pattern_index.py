"""Patterns that meet values through the index, against a test of every pair."""

import re

from pyspark.sql import functions as F

from trafficlens.operators.pattern_index import matching_values, whole_texts

VALUES = [
    "Niger", "Nigeria", "niger", "United States", "United Kingdom", "Türkiye", "a|b|c", "", "ab", "abc", "python-tips", "python-tips-2",
    "search?q=" + "tips and tricks " * 300, "line\nbreak", "😀😀 smile", "x😀😀", "(draft)", "Oceania", "Asia", "aaaa",
]
PATTERNS = [
    "Niger", "United", "Niger|United", "tips", "Atlantis", "ab", "abc|", "", "[Nn]iger", "Oceania|Asia", "Asia|As", r"\(draft", "^Uni",
    "e\nb", "😀😀 ", "x😀😀", "aaa", "aaaaa", "Türkiye|Türkiye", "tips and tricks tips", r"\A(?:Niger)\z",
]
#: Patterns for whole values, with those values; null where a value needs more than quotes.
WHOLE = {
    r"\A(?:\QNiger\E|\Qa|b|c\E|\QNiger\E)\z": ["Niger", "a|b|c"], r"\A(?:\Q\E)\z": [""], r"\A(?:\Qab\E\\E\Q\E)\z": None,
    r"\A(?:\Qab\E|(?!)|\Q(draft)\E)\z": None, r"\A(?:\Q)\z": None, "Niger": None,
}


def test_index_finds_what_a_search_finds(spark):
    # The second dimension holds half of the values; a pattern must not find those of another one.
    values = [(0, v) for v in VALUES] + [(1, v) for v in VALUES[::2]]
    patterns = [(0, p) for p in PATTERNS] + [(1, p) for p in PATTERNS[1::2]]
    found = matching_values(
        spark.createDataFrame(values, "_lead int, _value string"), spark.createDataFrame(patterns, "_lead int, _pattern string"), 4)
    rows = [(r["_lead"], r["_pattern"], r["_value"]) for r in found.collect()]
    expected = {(a, p, v) for a, p in patterns for b, v in values if a == b and re.search(p.replace(r"\z", r"\Z"), v)}
    assert len(rows) == len(set(rows))
    assert set(rows) == expected


def test_index_of_nothing(spark):
    values = spark.createDataFrame([(0, "Niger")], "_lead int, _value string")
    patterns = spark.createDataFrame([(0, "Niger")], "_lead int, _pattern string")
    assert matching_values(values.limit(0), patterns, 4).count() == 0
    assert matching_values(values, patterns.limit(0), 4).count() == 0


def test_whole_values_are_looked_up(spark):
    patterns = spark.createDataFrame([(0, p) for p in WHOLE], "_lead int, _pattern string")
    assert {r["_pattern"]: r["texts"] for r in patterns.withColumn("texts", whole_texts(F.col("_pattern"))).collect()} == WHOLE
    values = spark.createDataFrame([(0, v) for v in VALUES], "_lead int, _value string")
    found = matching_values(values, patterns.where(r"_pattern != '\\A(?:\\Q)\\z'"), 4).collect()
    assert sorted((r["_pattern"], r["_value"]) for r in found) == sorted([
        *((p, v) for p, texts in WHOLE.items() for v in texts or []), ("Niger", "Niger"), ("Niger", "Nigeria"),
        (r"\A(?:\Qab\E|(?!)|\Q(draft)\E)\z", "ab"), (r"\A(?:\Qab\E|(?!)|\Q(draft)\E)\z", "(draft)")])
