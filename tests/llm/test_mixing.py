"""Targets, uses and order of mixed documents against a plain computation, on invented texts."""

import random
import re
from collections import defaultdict

import pytest

from trafficlens.llm import mixing
from trafficlens.llm.mixing import place_documents, training_texts

SCHEMA = "doc_id long, text string, source string, size string, target int, `position` string"


def _corpus():
    """One source holds most documents, one is tiny, one has no words; odd rows and clashing columns."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        source = "hot" if i % 3 else f"s{i % 5}"
        rows.append((i, "word " * rng.randint(0, 60), source, "x", 1, "y"))
    rows += [(900, "a few words", "tiny", None, None, None), (901, None, "empty", None, None, None)]
    rows += [(902, "no source here\tat all", None, None, None, None), (903, "long " * 5000, "Übrig", None, None, None)]
    return [*rows, rows[1], rows[1], (None, "no id", "s1", None, None, None)]


def _size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def _targets(sizes):
    """Targets by sharing again and again what exceeds the bounds."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [s for s in sizes if s is None]
    weights = {source: 1 + i % 3 for i, source in enumerate(order)}
    bounded, left = {}, dict(weights)
    while left:
        rest = sum(sizes.values()) - sum(bounded.values())
        shares = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = [s for s in shares if shares[s] > 3 * sizes[s]]
        if not over:
            return bounded | shares
        for s in over:
            bounded[s] = 3 * sizes[s]
            del left[s]
    return bounded


@pytest.mark.parametrize("slice_documents", [50, 50_000])
def test_places(spark, monkeypatch, slice_documents):
    monkeypatch.setattr(mixing, "SLICE_DOCUMENTS", slice_documents)
    rows = _corpus()
    sizes = defaultdict(int)
    for row in rows:
        sizes[row[2]] += _size(row[1])
    targets = _targets(sizes)
    found = place_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in rows)
    source_of = {row[0]: row[2] for row in rows}
    taken = defaultdict(int)
    for r in found:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * r.size
        assert r.taken == sum(use.words for use in r.uses)
        assert all(0 <= use.position <= 1 for use in r.uses)
        taken[source] += r.taken
    assert taken == {source: round(target) for source, target in targets.items()}
    positions = [r.position for r in found if r.position is not None]
    assert positions == sorted(positions)
    again = place_documents(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_schedule(spark):
    """A source that only starts at half time comes up in the second half only, evenly."""
    docs = spark.createDataFrame([(i, "five words in this text", "ab"[i % 2]) for i in range(2000)], "doc_id long, text string, source string")
    curriculum = spark.createDataFrame(
        [("a", [(0.0, 1.0), (1.0, 1.0)]), ("b", [(0.0, 0.0), (0.5, 0.0), (0.5, 2.0), (1.0, 2.0)])],
        "source string, schedule array<struct<time:double,weight:double>>")
    found = place_documents(docs, curriculum).collect()
    for source, start in (0, 0.0), (1, 0.5):
        positions = [r.position for r in found if r.doc_id % 2 == source]
        middle = sorted(positions)[500]
        assert min(positions) == pytest.approx(start) and middle == pytest.approx((start + 1) / 2, abs=0.01)


def test_texts(spark):
    rows = [(1, "one two  three", "a"), (2, "four five", "b"), (2, "four five", "b"), (3, None, "b"), (4, "six seven eight nine ten", "c")]
    found = training_texts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    # Targets are 2, 4 and 6 of the 12 words.
    words = lambda source: sum(_size(r.text) for r in found if r.doc_id in source)
    assert (words({1}), words({2, 3}), words({4})) == (2, 4, 6)
    assert [r.text for r in found if r.doc_id == 1] == ["one two"]


def test_empty(spark):
    assert place_documents(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
    wordless = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert [(r.size, r.target, r.taken, r.position) for r in place_documents(wordless).collect()] == [(0, 0.0, 0, None)] * 2
