"""Grouping the spelling variants of a corpus's words.

1. Each task counts the words of its documents; Spark adds up the counts.
2. Words are near if one letter is inserted, deleted or replaced. That leaves one
   half of the word as it is, so words of a length and the next one meet in blocks
   that share their first or their last half.
3. In a block, the product of the words' letter counts (a Gram matrix) gives the
   squared distances of all pairs. It is 1 after an insertion and 2 after a
   replacement, so pairs up to 2 are kept and their letters compared. Large blocks
   are split into tiles of bounded size.
4. Each word's form is its most frequent near word, if that is frequent enough.
   Forms are followed to the last one by jumps of doubling length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.words import whole_groups
from trafficlens.session import shared_work_dir

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A form is so many times as frequent as its variant.
FORM_RATIO = 2
#: One in so many words of a document loses a letter, as if mistyped.
TYPO_RATE = 97
#: Most words in a part of a large block; two parts make a tile.
PART_WORDS = 2000
#: Different words that a task counts before it sends them off.
BLOCK_COUNTS = 400_000
#: Rows that are compared in one go, at least.
COMPARED_ROWS = 20_000

# Letters are A to Z, in lower case, and the characters C0 to FF of Latin-1; the rest parts words.
_LETTERS = bytes(b if b >= 0xC0 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    """The words of a text, in Latin-1, so that each letter is one byte."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def mistyped(word: bytes, doc: int) -> bytes:
    """``word`` as a document has it that may have lost a letter; ``doc`` is the checksum of the document's id and a colon."""
    chance = crc32(word if word.isascii() else word.decode("latin-1").encode(), doc)
    if chance % TYPO_RATE:
        return word
    at = chance % len(word)
    return word[:at] + word[at + 1 :]


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of all words of ``docs`` (doc_id, text) that are long and frequent enough."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        frame = lambda: pd.DataFrame({"word": [w.decode("latin-1") for w in total], "n": [*total.values()]})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc = crc32(f"{doc_id}:".encode())
                for word, n in Counter(words(text)).items():
                    if len(word) >= least_letters:
                        typed = mistyped(word, doc)
                        if len(typed) >= least_letters:
                            total[typed] += n
                if len(total) > BLOCK_COUNTS:
                    yield frame()
                    total.clear()
        if total:
            yield frame()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("doc_id", "text")])
    counts = filled.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def share_halves(vocabulary: DataFrame) -> DataFrame:
    """Each word of ``vocabulary`` (word, n) in its blocks.

    A block holds the words of ``length`` letters, and those with one more, that
    share the first half of ``length`` letters or the last half.
    """
    half = lambda length: F.floor(length / 2).cast("int")
    first = lambda length: F.struct(length.alias("length"), F.lit(True).alias("is_first"), F.left("word", half(length)).alias("letters"))
    last = lambda length: F.struct(length.alias("length"), F.lit(False).alias("is_first"), F.right("word", length - half(length)).alias("letters"))
    length = F.length("word")
    blocks = F.array(first(length), last(length), first(length - 1), last(length - 1))
    return vocabulary.select("word", "n", F.inline(blocks))


def tile_blocks(members: DataFrame) -> DataFrame:
    """Members with their ``tile`` and their ``part``; blocks of over ``PART_WORDS`` words make a tile for each pair of parts."""
    block = ["length", "is_first", "letters"]
    sizes = members.groupBy(*block).agg(F.count("*").alias("size")).where("size > 1")
    sized = members.join(sizes, block)
    parts = F.ceil(F.col("size") / PART_WORDS)
    own = F.pmod(F.xxhash64("word"), parts)
    pair = lambda other: F.xxhash64(*block, F.least(own, other), F.greatest(own, other))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), pair)
    return sized.select("word", "n", *block, own.alias("part"), F.explode(tiles).alias("tile"))


def _letter_counts(spelled: np.ndarray) -> np.ndarray:
    """How often each word (a row of bytes, padded with 0) has each letter."""
    letters, place = np.unique(spelled, return_inverse=True)
    at = np.arange(len(spelled))[:, None] * len(letters) + place.reshape(spelled.shape)
    counts = np.bincount(at.ravel(), minlength=len(spelled) * len(letters)).reshape(len(spelled), -1)
    return counts[:, letters > 0].astype(np.float32)


def _near_pairs(spelled: np.ndarray, sizes: np.ndarray, length: int, is_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words of a block that differ by one edit, of which one at least has ``length`` letters."""
    counts = _letter_counts(spelled)
    squares = (counts * counts).sum(1)
    short = np.flatnonzero(sizes == length)
    distances = squares[short, None] + squares - 2 * (counts[short] @ counts.T)
    a, b = np.nonzero(distances <= 2)
    a = short[a]
    once = (sizes[b] > length) | (a < b)
    a, b = a[once], b[once]
    x, y = spelled[a, :length], spelled[b]
    same = x == y[:, :length]
    replaced = same.sum(1) == length - 1
    # With a letter more, the words agree up to it and, moved by one, from it on.
    before = np.logical_and.accumulate(same, 1).sum(1)
    after = np.logical_and.accumulate((x == y[:, 1 : length + 1])[:, ::-1], 1).sum(1)
    near = np.where(sizes[b] > length, before + after >= length, replaced)
    if not is_first:
        # These pairs meet in the block of their first half, too.
        near &= ~same[:, : length // 2].all(1)
    return a[near], b[near]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): each word of ``vocabulary`` (word, n) with each word that one edit leads to."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "tile", COMPARED_ROWS):
            # Two blocks may have the same tile number.
            rows = rows.sort_values(["tile", "length", "is_first", "letters"], ignore_index=True)
            starts = np.flatnonzero((rows[["tile", "length", "is_first", "letters"]] != rows[["tile", "length", "is_first", "letters"]].shift()).any(axis=1))
            names, n, part = rows["word"].to_numpy(), rows["n"].to_numpy(), rows["part"].to_numpy()
            sizes = rows["word"].str.len().to_numpy()
            lengths, firsts = rows["length"].to_numpy(), rows["is_first"].to_numpy()
            found = []
            for start, end in zip(starts, np.append(starts[1:], len(rows)), strict=True):
                length = int(lengths[start])
                if end - start < 2:
                    continue
                spelled = "".join(w.ljust(length + 1, "\0") for w in names[start:end]).encode("latin-1")
                spelled = np.frombuffer(spelled, np.uint8).reshape(-1, length + 1)
                a, b = _near_pairs(spelled, sizes[start:end], length, bool(firsts[start]))
                parts = part[start:end]
                if parts.min() != parts.max():
                    # Pairs within a part are found in the part's own tile.
                    apart = parts[a] != parts[b]
                    a, b = a[apart], b[apart]
                found.append(np.stack((a, b)) + start)
            a, b = np.concatenate([np.empty((2, 0), np.int64), *found], 1)
            yield pd.DataFrame({"word": names[np.append(a, b)], "near": names[np.append(b, a)], "near_n": n[np.append(b, a)]})

    tiles = tile_blocks(share_halves(vocabulary)).repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInPandas(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): where the forms lead in the end.

    Each form is more frequent than its word, so there are no circles. Every
    step doubles the reach and is written to the shared checkpoint folder.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = moved.checkpoint()
        if not moved.where("moved").head(1):
            return reached
        reached = moved.select("word", "root")


def group_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Each word of ``docs`` (doc_id, text) with its form, its root and its number of near words.

    ``form`` is the near word that occurs most often (of equal ones, the first in
    code-point order), if it occurs at least ``FORM_RATIO`` times as often as the
    word, else null. ``root`` is the last form that forms lead to.

    Null and empty texts have no words; a missing doc_id counts as an empty one.
    Repeated rows count as often as they occur. An empty table gives no rows.
    """
    shared_work_dir(docs.sparkSession)
    vocabulary = count_words(docs, least_letters, least_count).checkpoint()
    most = F.min(F.struct((-F.col("near_n")).alias("rest"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    frequent = -F.col("most.rest") >= FORM_RATIO * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("most.near")).alias("form"), F.when(frequent, -F.col("most.rest")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def group_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in the whole ``documents`` table."""
    return group_variants(spark.read.parquet(f"{folder}/documents.parquet"))
