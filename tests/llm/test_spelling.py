"""Spelling variants against a comparison of all words, on invented texts."""

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from trafficlens.llm import spelling
from trafficlens.llm.spelling import group_variants

SCHEMA = "doc_id long, text string, word string, n int"


def _corpus():
    """Words over few letters, so that many are near; odd rows and clashing columns."""
    rng = random.Random(11)
    made = lambda: "".join(rng.choice("abAé") for _ in range(rng.randint(3, 8)))
    stock = [made() for _ in range(300)]
    rows = [(i, " ".join(rng.choices(stock, range(1, 301), k=rng.randint(0, 60))), "w", 1) for i in range(300)]
    rows += [(300, "colour colour colour, color! color?color color color color", None, None), (301, None, None, None), (302, "", None, None)]
    rows += [(303, "Łódź×Łódź naïve÷naïve NAÏVE naive 日本", None, None), (304, "aabab" * 3000, None, None)]
    return [*rows, rows[2], rows[2], (None, "colour colouur colouur colouur", None, None)]


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 97 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    n = {word: c for word, c in counts.items() if len(word) >= 5 and c >= 3}
    near = {word: [other for other in n if _one_edit(word, other)] for word in n}
    form = {word: min(near[word], key=lambda other: (-n[other], other), default=None) for word in n}
    form = {word: best if best and n[best] >= 2 * n[word] else None for word, best in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(word, form[word], root(word), n[word], len(near[word]), n.get(form[word])) for word in n}


@pytest.mark.parametrize(("part", "block"), [(2000, 400_000), (7, 50)])
def test_variants(spark, monkeypatch, part, block):
    monkeypatch.setattr(spelling, "PART_WORDS", part)
    monkeypatch.setattr(spelling, "BLOCK_COUNTS", block)
    rows = _corpus()
    found = group_variants(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len({*map(tuple, found)})
    expected = _expected(rows)
    assert {*map(tuple, found)} == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_empty(spark):
    assert group_variants(spark.createDataFrame([], SCHEMA)).collect() == []
