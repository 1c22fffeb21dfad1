"""Distances and terms of sources against a plain computation, on invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from trafficlens.llm import source_divergence
from trafficlens.llm.source_divergence import audit_sources

SCHEMA = "text string, lang string, source string, term string, n int"


def _corpus():
    """Sources that share some words, one of them hot; odd rows and clashing columns."""
    rng = random.Random(5)
    words = ["the", "The", "été", "ÉTÉ", "naïve", "日本", "x", "of", "and", "data", "spark", "rare1word", "don't", "straße"]
    rows = []
    for i in range(400):
        source = rng.choice(["hot", "hot", "a", "b", "c", None])
        chosen = words[: 8 if source == "hot" else 14] if source != "a" else words[4:]
        rows.append((" ".join(rng.choices(chosen, k=rng.randint(0, 40))), rng.choice(["en", "en", "fr"]), source, "t", 1))
    rows += [(None, "en", "silent", None, None), ("few words", "xx", "one", None, None), ("1 2 3", "xx", "two", None, None)]
    return [*rows, ("the " * 20_000, None, "long", None, None), rows[1], rows[1]]


def _expected(rows, least, reported):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= least]
        groups = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            whole = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // whole for t in kept}

        p = {source: shares(c) for source, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for source in groups:
            pairs = [(-sum(abs(p[source][t] - p[other][t]) for t in kept), other) for other in groups if other != source]
            more = [(q[t] - p[source][t], t) for t in kept if groups[source][t] and p[source][t] > q[t]]
            for part, found, most in ("pair", pairs, len(pairs)), ("term", more, reported):
                found.sort(key=lambda one: (one[0], one[1].encode()))
                out |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(found[:most])}
    return out


@pytest.mark.parametrize(("block", "merged", "least", "reported"), [(400_000, 50_000, 30, 50), (10, 5, 1, 3)])
def test_audit(spark, monkeypatch, block, merged, least, reported):
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", block)
    monkeypatch.setattr(source_divergence, "MERGED_ROWS", merged)
    rows = _corpus()
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), least, reported).collect()
    assert len(found) == len({*map(tuple, found)})
    assert {*map(tuple, found)} == _expected(rows, least, reported)


def test_empty(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
