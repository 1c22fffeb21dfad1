"""The whole pipeline on a small invented table with odd rows and columns named like the operators' own."""

import os
import random

import corpus_pipeline

STOCK = {
    "en": "the house and garden of our friends is near the old river where they walk with their children every morning",
    "de": "das haus und der garten unserer freunde liegt am alten fluss wo sie jeden morgen mit ihren kindern spazieren",
}
OWN = ["_id", "_hash", "row", "key", "spans", "secret_spans", "repeated_ranges", "text_hash", "chosen", "id", "hash", "n.dotted"]


def test_pipeline(spark, scratch):
    rng = random.Random(2)
    prose = lambda lang, n: " ".join(rng.choices(STOCK[lang].split(), k=n))
    texts = [(prose(lang, 80), lang) for _ in range(30) for lang in STOCK]
    passage = prose("en", 70)
    texts += [texts[0], (texts[1][0] + " ende", "de"), (f"{prose('en', 60)} {passage}", "en"), (f"{passage} {prose('en', 60)}", "en")]
    # A key made up for the test.
    texts += [(prose("en", 40) + " password=abc123def", "en"), ("12345 67890", "en"), (None, None), ("", "de")]
    rows = [(i, text, lang, f"s{i % 4}", len(text or ""), *["own"] * len(OWN)) for i, (text, lang) in enumerate(texts)]
    rows += [rows[5], (None, prose("de", 50), "de", None, 1, *[None] * len(OWN))]
    names = ["doc_id", "text", "lang", "source", "n_chars", *OWN]
    types = ["long", "string", "string", "string", "int", *["string"] * len(OWN)]
    docs = spark.createDataFrame(rows, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, types, strict=True)))
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(os.path.join(scratch, name))
        docs = spark.read.parquet(os.path.join(scratch, name))
        kept[name] = docs
        if name != "packing":
            assert docs.columns == names
    ids = lambda name: sorted(r.doc_id for r in kept[name].select("doc_id").collect() if r.doc_id is not None)
    assert ids("language_id") == sorted([*range(65), 5])
    assert ids("ngram_join") == [i for i in range(65) if i not in (60, 61)]
    assert ids("substring_dedup") == ids("ngram_join")
    masked = {r.doc_id: r.text for r in kept["secret_scan"].collect()}
    assert passage in masked[62] and passage not in masked[63]
    assert "abc123def" not in masked[64] and "[SECRET]" in masked[64]
    assert {r.doc_id for r in kept["packing"].collect()} == {*masked}
    assert corpus_pipeline.run(spark, scratch).count() == kept["packing"].count()
