"""Byte-level BPE encoding by a prefix dynamic programme.

For each prefix of a piece of text there is exactly one token that can end its
encoding. Storing that token per prefix makes the encoding appendable: more
bytes extend the table, and after an edit only the prefixes behind it are
computed again. A token can follow another one exactly if merging the bytes of
the two gives the two back, so each step needs the previous prefix only.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stretches of text and prefixes that a Python worker remembers; bounds its memory.
REMEMBERED = 500_000
#: Longer pieces keep a table of their own, so that remembered prefixes stay small.
SHORT_BYTES = 64
_SPACE_AFTER_SPACE = regex.compile(r"\s ")

ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


class Vocabulary:
    """Ranks of a byte-level BPE vocabulary, and the last token of each prefix met so far."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            lengths.setdefault(token[-3:], set()).add(len(token))
        self._lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self._candidates: dict[bytes, list[int]] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._last: dict[bytes, int] = {b"": -1}

    @classmethod
    def from_lines(cls, lines: Iterable[str]) -> Vocabulary:
        """From the lines of a rank file: base64 of the token's bytes, a space, its rank."""
        pairs = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merge(self, data: bytes) -> list[int]:
        """Encode by repeated merging of the lowest-ranked neighbours; quadratic, for short strings."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], 1 << 60))
            if parts[best] + parts[best + 1] not in self.ranks:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return [self.ranks[p] for p in parts]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether an encoding can hold ``right`` directly after ``left`` (-1: at the start)."""
        known = self._follows.get((left, right))
        if known is None:
            before = b"" if left < 0 else self.tokens[left]
            expected = [right] if left < 0 else [left, right]
            known = self._follows[left, right] = self.merge(before + self.tokens[right]) == expected
        return known

    def candidate_lengths(self, ending: bytes) -> list[int]:
        """Lengths of the tokens that can end a text with these last three bytes, longest first."""
        known = self._candidates.get(ending)
        if known is None:
            tails = [ending[i:] for i in range(len(ending))]
            known = self._candidates[ending] = [n for tail in tails for n in self._lengths.get(tail, ())]
        return known

    def last_token(self, prefix: bytes) -> int:
        """The one token that can end the encoding of a short prefix; each prefix is worked out once."""
        token = self._last.get(prefix)
        if token is None:
            for length in self.candidate_lengths(prefix[-3:]):
                token = self.ranks.get(prefix[-length:])
                if token is not None and self.can_follow(self.last_token(prefix[:-length]), token):
                    break
            self._last[prefix] = token
        return token

    def encode_short(self, data: bytes) -> list[int]:
        """Ids of a piece of up to ``SHORT_BYTES``, read off from its last token backwards."""
        out = []
        while data:
            out.append(self.last_token(data))
            data = data[: -len(self.tokens[out[-1]])]
        return out[::-1]

    def forget(self, most: int) -> None:
        """Clear the tables that have grown beyond ``most`` entries."""
        if len(self._last) > most:
            self._last = {b"": -1}
        if len(self._follows) > most:
            self._follows.clear()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixEncoding:
    """The encoding of one piece of any length, which can be appended to and edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        vocabulary, last, begun = self.vocabulary, self.last, len(self.data)
        data = self.data = self.data + more
        for end in range(begun + 1, len(data) + 1):
            for length in vocabulary.candidate_lengths(data[max(0, end - 3) : end]):
                token = vocabulary.ranks.get(data[end - length : end]) if length <= end else None
                if token is not None and vocabulary.can_follow(last[end - length], token):
                    last.append(token)
                    break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of bytes ``start`` to ``end``; prefixes before it stay as they are."""
        tail = self.data[end:]
        self.data, self.last = self.data[:start], self.last[: start + 1]
        self.append(new + tail)

    def ids(self) -> list[int]:
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.tokens[self.last[at]])
        return out[::-1]


class TextEncoder:
    """Encodes whole texts: the split pattern's matches, each encoded on its own.

    No match holds a space after another character that isn't white space, so
    the pattern splits the stretches between such spaces one by one, and most
    stretches are known from earlier texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._known: dict[str, list[int]] = {}

    def encode_stretch(self, text: str) -> list[int]:
        out: list[int] = []
        for piece in self._pattern.findall(text):
            data = piece.encode()
            short = len(data) <= SHORT_BYTES
            out += self.vocabulary.encode_short(data) if short else PrefixEncoding(self.vocabulary, data).ids()
        return out

    def encode(self, text: str) -> list[int]:
        if _SPACE_AFTER_SPACE.search(text):
            return self.encode_stretch(text)
        first, *rest = text.split(" ")
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        self.vocabulary.forget(REMEMBERED)
        for part in set(rest).difference(known):
            known[part] = self.encode_stretch(" " + part)
        return self.encode_stretch(first) + list(chain.from_iterable(map(known.__getitem__, rest)))


@lru_cache(maxsize=2)
def _worker_encoder(lines: tuple[str, ...]) -> TextEncoder:
    return TextEncoder(Vocabulary.from_lines(lines))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded ids, per row of ``docs`` (doc_id, text).

    ``rank_file`` is read where the job is started; a vocabulary is under 1 MB
    and is broadcast. A null text counts as empty: no tokens, digests of
    nothing. Repeated rows and null doc_ids give one row each; other columns
    of ``docs`` are ignored.
    """
    with open(rank_file, encoding="ascii") as file:
        lines = docs.sparkSession.sparkContext.broadcast(tuple(file))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _worker_encoder(lines.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = encoder.encode(text) if text else []
                rows.append((
                    doc_id,
                    len(ids),
                    hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                    hashlib.sha256(encoder.vocabulary.decode(ids)).hexdigest(),
                ))
            out = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(encode, ENCODED_SCHEMA)


def encode_documents_job(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode the whole ``documents`` table with the 50k byte-level vocabulary."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), rank_file)
