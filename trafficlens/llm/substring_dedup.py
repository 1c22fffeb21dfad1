"""Removal of long passages that a document with a smaller id holds already.

A window is a fixed number of consecutive words. Two equal windows have the
same smallest shingle hash, their anchor, so documents can only share windows
under anchors that several of them have. The passages around those are dealt
to shards by anchor. Each shard puts its passages into an FM-index over words:
the Burrows-Wheeler transform in a wavelet matrix of packed bits. Backward
search runs all passages through the index, and where a match reaches the
window's length, the smallest doc_id among the places of that match tells
whether the window repeats an earlier document. Under an anchor with very many
passages, each window is dealt by its own hash instead, and the rows of equal
windows are read in the order of their doc_ids, without an index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.rows import unwrap_rows, wrap_rows
from trafficlens.llm.words import grouped, shingle_hashes, whole_groups, word_hashes

WINDOW = 50
#: Words of the shingles whose smallest hash is a window's anchor.
ANCHOR_WORDS = 10
#: Most windows in a passage; longer runs with one anchor are cut up.
RUN = 64
#: Passages that an index holds at least, if the shard has as many; anchors aren't spread over indexes.
SHARD_PASSAGES = 4000
#: Most passages with one anchor in an index.
ANCHOR_PASSAGES = 20_000

KEY = ["doc_id", "text_hash"]
RUNS = "anchor long, doc_id long, text_hash long, start int, n int"
RANGES = "doc_id long, text_hash long, first int, end int"


class FMIndex:
    """Searches word sequences in passages of words, given as numbers from 1 on."""

    def __init__(self, passages: list[np.ndarray], window: int):
        end = np.zeros(1, np.int64)
        text = np.concatenate([x for p in passages for x in (p, end)])
        self.lengths = np.array([*map(len, passages)])
        order, block = self._sort(text, window)
        self.passage = np.repeat(np.arange(len(passages)), self.lengths + 1)[order]
        #: For each place in the order the number of its block of equal windows.
        self.block = block
        symbols = int(text.max()) + 1
        self.first = np.cumsum(np.bincount(text, minlength=symbols)) - np.bincount(text, minlength=symbols)
        self.levels = []
        bwt = text[order - 1]
        origin = np.zeros(symbols, np.int64)
        number = np.arange(symbols)
        for shift in range(int(symbols).bit_length() - 1, -1, -1):
            bit = (bwt >> shift & 1).astype(bool)
            packed = np.packbits(np.pad(bit, (0, 64 + -len(bit) % 64)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((shift, packed, before, int((~bit).sum())))
            origin = self._descend(self.levels[-1], number, origin)
            bwt = np.concatenate((bwt[~bit], bwt[bit]))
        self.origin = origin

    @staticmethod
    def _sort(text: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix array by prefix doubling, and its blocks of equal first ``window`` words.

        Passage ends differ from each other, so no comparison goes past one.
        """
        n, ends = len(text), text == 0
        rank = np.where(ends, np.cumsum(ends) - 1, text + ends.sum())
        size, part = 1, None
        while True:
            if size * 2 > window and part is None:
                part = np.stack((rank, np.append(rank[window - size :], np.full(window - size, -1))))
            key = rank * (n + int(ends.sum()) + 2) + np.append(rank[size:], np.full(min(size, n), -1))[:n] + 1
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            rank = np.empty(n, np.int64)
            rank[order] = new
            size *= 2
            if new[-1] == n - 1 and part is not None:
                break
        return order, np.cumsum((np.diff(part[:, order], axis=1, prepend=-2) != 0).any(0)) - 1

    @staticmethod
    def _descend(level, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        shift, packed, before, zeros = level
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        ones = before[word] + np.bitwise_count(packed[word] & below)
        return np.where(symbols >> shift & 1, zeros + ones, places - ones)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of matches after putting a word before each; empty if there is no such match."""
        both, twice = np.concatenate((low, high)), np.concatenate((symbols, symbols))
        for level in self.levels:
            both = self._descend(level, twice, both)
        both += self.first[twice] - self.origin[twice]
        return both[: len(low)], both[len(low) :]

    def window_blocks(self, passages: list[np.ndarray], window: int) -> np.ndarray:
        """Search passages from their ends; the block of the window at each start, passage by passage.

        -1 stands for windows that the index doesn't hold.
        """
        lengths = np.array([*map(len, passages)])
        starts = np.cumsum(lengths) - lengths
        text = np.concatenate(passages)
        found = np.full(len(text), -1)
        low, high = np.zeros(len(passages), np.int64), np.full(len(passages), len(self.block))
        for done in range(int(lengths.max(initial=0))):
            lanes = np.flatnonzero((lengths > done) & (high > low))
            at = starts[lanes] + lengths[lanes] - 1 - done
            low[lanes], high[lanes] = self.extend(text[at], low[lanes], high[lanes])
            if done + 1 >= window:
                held = high[lanes] > low[lanes]
                found[at[held]] = self.block[low[lanes[held]]]
        return found


def _with_key(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("text_hash", F.xxhash64(text)).withColumn("text", text)


def anchored_runs(docs: DataFrame) -> DataFrame:
    """Runs of windows with one anchor: the anchor, the document, the first window's word and the number."""
    spread = WINDOW - ANCHOR_WORDS + 1

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in grouped(texts):
                words, bounds, *_ = word_hashes(texts[part])
                least, size = shingle_hashes(words, ANCHOR_WORDS), 1
                if len(least) < spread:
                    continue
                while size * 2 <= spread:
                    least, size = np.minimum(least[:-size], least[size:]), size * 2
                least = np.minimum(least[: len(least) - spread + size], least[spread - size :])
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
                window = np.flatnonzero(np.arange(len(least)) + WINDOW <= bounds[owner + 1])
                least, owner, start = least[window], owner[window], window - bounds[owner[window]]
                new = np.flatnonzero((np.diff(least, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0))
                place = np.arange(len(least)) - np.repeat(new, np.diff(new, append=len(least)))
                new = np.flatnonzero(place % RUN == 0)
                rows = batch.iloc[part].iloc[owner[new]]
                yield pd.DataFrame({
                    "anchor": least[new].astype(np.int64), "doc_id": rows["doc_id"].to_numpy(), "text_hash": rows["text_hash"].to_numpy(),
                    "start": start[new], "n": np.diff(new, append=len(least)),
                })

    return docs.select(*KEY, "text").mapInPandas(find, RUNS)


def shared_runs(runs: DataFrame) -> DataFrame:
    """The runs whose anchor occurs under several doc_ids, and whether it has too many for an index."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "anchor"):
            anchor, doc = rows["anchor"].to_numpy(), rows["doc_id"].to_numpy()
            first = np.flatnonzero(np.diff(anchor, prepend=anchor[0] ^ 1))
            several = np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first)
            counts = np.diff(first, append=len(doc))
            yield rows.assign(many=np.repeat(counts > ANCHOR_PASSAGES, counts))[np.repeat(several, counts)]

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(keep, f"{RUNS}, many boolean")


def repeated_words(docs: DataFrame) -> DataFrame:
    """Per document with repeats: doc_id, text_hash and its ranges of repeated words (first, end), unmerged."""
    docs = _with_key(docs.select("doc_id", "text").filter("doc_id is not null"))
    runs = shared_runs(anchored_runs(docs)).groupBy(*KEY).agg(F.collect_set(F.struct("anchor", "start", "n", "many")).alias("runs"))
    passages = "anchor long, doc_id long, start int, n int, text_hash long, passage string"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in grouped(texts):
                words, bounds, starts, ends, data = word_hashes(texts[part])
                rows = []
                for first, (doc_id, text_hash, *runs) in zip(
                    bounds[:-1], batch.iloc[part][[*KEY, "anchor", "start", "n", "many"]].itertuples(index=False), strict=True
                ):
                    for anchor, start, n, many in zip(*runs, strict=True):
                        a = first + start
                        if many:
                            windows = shingle_hashes(words[a : a + n + WINDOW - 1], WINDOW).astype(np.int64).tolist()
                            rows += [(w, doc_id, start + i, 1, text_hash, None) for i, w in enumerate(windows)]
                            continue
                        passage = data[starts[a] : ends[a + n + WINDOW - 2]].decode()
                        rows.append((anchor, doc_id, start, n, text_hash, passage))
                yield pd.DataFrame(rows, columns=["anchor", "doc_id", "start", "n", "text_hash", "passage"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            single = batch["passage"].isna()
            if single.any():
                found, last = _later_windows(batch[single], last)
                yield found
            if not single.all():
                for rows in whole_groups(_in_pieces(chain([batch[~single]], batches)), "anchor", SHARD_PASSAGES):
                    yield _search_shard(rows)

    # An array per field takes Python much less memory than an array of structs.
    dealt = docs.join(runs, KEY).select(*KEY, "runs.anchor", "runs.start", "runs.n", "runs.many", "text").mapInPandas(cut, passages)
    dealt = dealt.repartition("anchor").sortWithinPartitions(F.col("passage").isNotNull(), "anchor", "doc_id")
    ranges = dealt.mapInPandas(search, RANGES)
    return ranges.groupBy(*KEY).agg(F.collect_set(F.struct("first", "end")).alias("ranges"))


def _in_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames no larger than an index needs to be."""
    for batch in batches:
        for start in range(0, len(batch), SHARD_PASSAGES):
            yield batch.iloc[start : start + SHARD_PASSAGES]


def _numbered_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers from 1 on, and the texts' bounds in them.

    Hashing takes a multiple of the texts' size, so it is done in groups.
    """
    hashes, lengths = [], [np.zeros(1, np.int64)]
    for part in grouped(texts):
        found, bounds, *_ = word_hashes(texts[part])
        hashes.append(found)
        lengths.append(np.diff(bounds))
    return np.unique(np.concatenate(hashes), return_inverse=True)[1] + 1, np.cumsum(np.concatenate(lengths))


def _later_windows(rows: pd.DataFrame, last: tuple[int, int] | None) -> tuple[pd.DataFrame, tuple[int, int]]:
    """Ranges of single windows, sorted by hash and doc_id, that a smaller doc_id holds, too.

    ``last`` is the last hash of the rows before and its smallest doc_id; those of these rows are returned.
    """
    window, doc = rows["anchor"].to_numpy(), rows["doc_id"].to_numpy()
    first = np.flatnonzero(np.diff(window, prepend=window[0] ^ 1))
    smallest = doc[first]
    if last and last[0] == window[0]:
        smallest[0] = last[1]
    later = rows[np.repeat(smallest, np.diff(first, append=len(doc))) < doc]
    found = pd.DataFrame({"doc_id": later["doc_id"], "text_hash": later["text_hash"], "first": later["start"], "end": later["start"] + WINDOW})
    return found, (int(window[-1]), int(smallest[-1]))


def _search_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Ranges of words in windows that a passage of a smaller doc_id holds, too."""
    number, texts = pd.factorize(rows["passage"])
    words, bounds = _numbered_words(list(texts))
    passages = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    index = FMIndex(passages, WINDOW)
    doc = rows["doc_id"].to_numpy()
    smallest = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(smallest, number, doc)
    holder = np.full(int(index.block[-1]) + 1, np.iinfo(np.int64).max)
    np.minimum.at(holder, index.block, smallest[index.passage])
    blocks = index.window_blocks(passages, WINDOW)

    n = rows["n"].to_numpy()
    row = np.repeat(np.arange(len(rows)), n)
    window = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    repeats = holder[blocks[bounds[number[row]] + window]] < doc[row]
    row, window = row[repeats], window[repeats]
    new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(window, prepend=-1) != 1))
    first = rows["start"].to_numpy()[row] + window
    last = np.append(new[1:], len(row)) - 1
    return pd.DataFrame({
        "doc_id": doc[row[new]], "text_hash": rows["text_hash"].to_numpy()[row[new]],
        "first": first[new], "end": first[last[: len(new)]] + WINDOW,
    })


def _kept(n: int, ranges) -> np.ndarray:
    steps = np.zeros(n + 1, np.int64)
    for x in ranges if ranges is not None else ():
        steps[x["first"]] += 1
        steps[x["end"]] -= 1
    return np.cumsum(steps)[:-1] == 0


def _join_ranges(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``repeated_ranges`` and nothing else changed; null without repeats."""
    found = repeated_words(docs).toDF("_id", "_hash", "repeated_ranges")
    same = (docs["doc_id"] == found["_id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["_hash"])
    return docs.join(found, same, "left").drop("_id", "_hash")


def summarize_repeats(docs: DataFrame) -> DataFrame:
    """Words, removed words and digest of the kept words for each row of ``docs`` (doc_id, text).

    A word goes if a window that covers it also starts in a document with a
    smaller doc_id; windows are judged on the input. Null texts have no words.
    Rows with one doc_id don't remove from each other, and rows without doc_id
    neither remove nor lose anything. Repeated rows give a row each.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(batch["doc_id"], batch["text"], batch["repeated_ranges"], strict=True):
                words = (text or "").encode().split()
                kept = words
                if ranges is not None:
                    kept = [w for w, keep in zip(words, _kept(len(words), ranges), strict=True) if keep]
                rows.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])

    found = _join_ranges(docs.select(F.col("doc_id"), "text")).withColumn("doc_id", F.col("doc_id").cast("string"))
    out = found.mapInPandas(summarize, "doc_id string, n_words long, n_removed long, kept_sha256 string")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; documents that lose all their words go."""

    @F.pandas_udf("string")
    def cut_out(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, ranges, strict=True):
            if found is None:
                out.append(text)
                continue
            _, _, starts, _, data = word_hashes([text])
            kept = _kept(len(starts), found)
            pieces = [data[a:b] for a, b, keep in zip(starts, np.append(starts[1:], len(data)), kept, strict=True) if keep]
            out.append(b"".join(pieces).rstrip().decode())
        return pd.Series(out)

    found = _join_ranges(wrap_rows(docs))
    text = F.when(F.col("repeated_ranges").isNotNull(), cut_out("text", "repeated_ranges")).otherwise(F.col("text"))
    changed = found.withColumn("text", text).filter("repeated_ranges is null or text != ''")
    return unwrap_rows(changed, docs.columns)


def summarize_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return summarize_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
