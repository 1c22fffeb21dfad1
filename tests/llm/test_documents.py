"""Near-duplicate documents, repeated passages and packing against brute force, on invented texts."""

import hashlib
import random
import re
import tracemalloc

import pandas as pd

from trafficlens.llm import substring_dedup
from trafficlens.llm.packing import best_fit, pack_documents, packed_sequences
from trafficlens.llm.substring_dedup import WINDOW, remove_repeats, summarize_repeats

SCHEMA = "doc_id long, text string, source string, n_words int"


def _corpus():
    """Random texts, copies, near copies with more and more changes, shared passages, and odd rows."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    prose = lambda n: [word() for _ in range(n)]
    texts = [" ".join(prose(rng.randint(5, 300))) for _ in range(30)]
    texts += [texts[3], texts[3].upper(), "  " + texts[4].replace(" ", "\n\t")]
    for changes in (1, 3, 5, 7, 9, 12):
        words = prose(150) if changes == 1 else words
        changed = list(words)
        for i in range(changes):
            changed[12 * i + 3] = word() + "x"
        texts.append(" ".join(changed))
    passage = prose(70)
    texts += [" ".join(prose(40) + passage[:n] + prose(30)) for n in (49, 50, 51, 70, 70)]
    texts += [None, "", " \n", "one", "one", "One two", "one two three four", "same " * 3000, "same " * 2000, "ab" * 30_000]
    rows = [(i, text, f"s{i % 3}" if i % 2 else "hot", 1) for i, text in enumerate(texts)]
    return [*rows, rows[3], (None, texts[0], None, 1), (5, texts[6], "x", 1)]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats(spark):
    rows = _corpus()
    first = {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - WINDOW + 1) if doc_id is not None else ():
            key = tuple(words[i : i + WINDOW])
            first[key] = min(first.get(key, doc_id), doc_id)
    expected = []
    for doc_id, text, *_ in rows:
        words = _words(text)
        gone = set()
        for i in range(len(words) - WINDOW + 1) if doc_id is not None else ():
            if first[tuple(words[i : i + WINDOW])] < doc_id:
                gone.update(range(i, i + WINDOW))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((-1 if doc_id is None else doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = [(-1 if r["doc_id"] is None else r["doc_id"], *tuple(r)[1:]) for r in summarize_repeats(docs).collect()]
    assert sorted(found) == sorted(expected)
    assert sum(e[2] for e in expected) > 200
    texts = remove_repeats(docs)
    assert texts.columns == docs.columns
    digests = [hashlib.sha256(" ".join(_words(r["text"])).encode()).hexdigest() for r in texts.collect()]
    assert sorted(digests) == sorted(e[3] for e in expected if e[1] == 0 or e[2] < e[1])
    assert summarize_repeats(docs.limit(0)).count() == 0


def test_searching_passages_takes_little_more_memory_than_their_words():
    rng = random.Random(6)
    texts = [" ".join(f"word-number-{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4000)]
    rows = pd.DataFrame({"anchor": range(4000), "doc_id": range(4000), "start": 0, "n": 31, "text_hash": 0, "passage": texts})
    tracemalloc.start()
    try:
        assert substring_dedup._search_shard(rows).empty
        assert tracemalloc.get_traced_memory()[1] < 200 * 80 * len(texts)
    finally:
        tracemalloc.stop()


def test_passage_of_many_documents_is_not_indexed_at_once(spark, monkeypatch):
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = prose(90)
    texts = [" ".join(prose(30) + passage[i % 7 :] + prose(30)) for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[8]), (None, texts[9])], "doc_id long, text string")
    expected = sorted(map(str, summarize_repeats(docs).collect()))
    search = substring_dedup._search_shard

    def search_few(rows):
        assert rows["anchor"].value_counts().max() <= 20
        return search(rows)

    monkeypatch.setattr(substring_dedup, "_search_shard", search_few)
    monkeypatch.setattr(substring_dedup, "ANCHOR_PASSAGES", 20, raising=False)
    assert sorted(map(str, summarize_repeats(docs).collect())) == expected


def test_packing(spark):
    rows = _corpus()
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = pack_documents(docs, capacity=1000).collect()
    assert sum(r["n_chars"] for r in placed) == sum(len(r[1] or "") for r in rows)
    assert len({(r["doc_id"], r["text_hash"]) for r in placed}) == len({r[:2] for r in rows})
    sources = {r[0]: r[2] for r in rows if r[0] not in (None, 5)}
    bins = {}
    for r in placed:
        bins.setdefault(r["bin_id"], []).append(r)
    for held in bins.values():
        held.sort(key=lambda r: (r["bin_start"], r["n_chars"]))
        assert sum(r["n_chars"] for r in held) <= 1000
        assert [r["bin_start"] for r in held] == [sum(x["n_chars"] for x in held[:i]) for i in range(len(held))]
        known = [sources[r["doc_id"]] for r in held if r["doc_id"] in sources]
        assert len(known) == len(set(known))
    texts = {r["bin_id"]: r["text"] for r in packed_sequences(docs, capacity=1000).collect()}
    assert sum(map(len, texts.values())) == sum(len(r[1] or "") for r in rows)
    assert pack_documents(docs.limit(0)).count() == 0


def test_best_fit_against_all_bins():
    """Each piece goes to the fullest bin with room and without a conflict, or to a new one."""
    rng = random.Random(5)
    for _ in range(50):
        lengths = sorted((rng.randint(0, 60) for _ in range(80)), reverse=True)
        sources, clusters = ([rng.choice([0, 1, 2, 4, 8]) for _ in lengths] for _ in range(2))
        bins, starts = best_fit(lengths, sources, clusters, 100)
        used, marks = [], []
        for length, source, cluster, found, start in zip(lengths, sources, clusters, bins, starts):
            fits = [b for b, full in enumerate(used) if full < 100 and full + length <= 100 and not (marks[b][0] & source or marks[b][1] & cluster)]
            best = min(fits, key=lambda b: (-used[b], b), default=len(used))
            if best == len(used):
                used.append(0)
                marks.append((0, 0))
            assert (found, start) == (best, used[best])
            used[best] += length
            marks[best] = marks[best][0] | source, marks[best][1] | cluster


def test_packing_by_given_lengths_and_clusters(spark):
    rows = [(1, "one text", "a", 30, 7), (2, "another", "b", 30, 7), (3, "third", "c", 40, None), (4, None, "d", None, None), (5, "long", "e", 250, 8)]
    rows += [(6, "copy", None, 1, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int, component_id long")
    placed = pack_documents(docs, capacity=100, length="n_tokens", cluster="component_id").collect()
    bins = {i: {r["bin_id"] for r in placed if r["doc_id"] == i} for i in range(1, 7)}
    assert not bins[1] & bins[2]
    assert sorted((r["start"], r["n_chars"]) for r in placed if r["doc_id"] == 5) == [(0, 100), (100, 100), (200, 50)]
    assert sum(r["doc_id"] == 6 for r in placed) == 3
    assert sum(r["n_chars"] for r in placed) == 353
