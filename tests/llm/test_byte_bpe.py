"""Byte-level BPE against the tiktoken library, and exact round trips."""

import hashlib
import os

import pytest
import tiktoken

from trafficlens.llm.byte_bpe import SPLIT_PATTERN, PrefixEncoding, TextEncoder, Vocabulary, encode_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [
    "", " ", "  ", "a  b", " a\n\n  b c", "x ", "it's 'S don't'll we've", "=====  ====", "a\tb 　 c", "Zürich, naïve ciónñ",
    "日本語 テキスト 😀 😀", "12345 6,7", "ab" * 3000, "=" * 3000, " \n" * 500, "antidisestablishmentarianism unhappily",
]


@pytest.fixture(scope="module")
def vocabulary():
    with open(RANKS, encoding="ascii") as lines:
        return Vocabulary.from_lines(lines)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_ids_equal_the_library(vocabulary, library):
    encoder = TextEncoder(vocabulary)
    for text in TEXTS:
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert vocabulary.decode(ids).decode() == text


def test_append_and_replace_equal_encoding_anew(vocabulary):
    encoding = PrefixEncoding(vocabulary, b"unhap")
    encoding.append(b"piness")
    assert encoding.ids() == vocabulary.encode_short(b"unhappiness")
    encoding.replace(2, 5, b"luck")
    assert encoding.data == b"unluckpiness"
    assert encoding.ids() == vocabulary.encode_short(b"unluckpiness")


def test_documents(spark, library):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(0, "", "x"), (None, None, "x"), (99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = sorted((r["doc_id"] or -1, *tuple(r)[1:]) for r in encode_documents(docs, RANKS).collect())
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id or -1, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert found == sorted(expected)
    assert encode_documents(docs.limit(0), RANKS).count() == 0
