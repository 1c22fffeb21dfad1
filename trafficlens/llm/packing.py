"""Best-fit packing of documents into training sequences of equal length.

Sequences mix their sources: no two pieces in a bin come from one source, nor
from one cluster of duplicates. Documents are dealt at random to shards of a few
thousand, so each shard sees the corpus in small, however large one source is.
In a shard, the longest pieces go first. Bins are ordered by the room they have
left and carry bitmaps of their sources and clusters; from the tightest bin that
has room, the search goes on until one has no conflict.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters in a sequence.
CAPACITY = 8192
#: Documents that are packed together in one task.
SHARD_DOCUMENTS = 4000

PLACED = "doc_id long, piece int, start long, n_chars long, bin_id long, bin_start long, text_hash long"


def _bitmaps(keys: pd.Series) -> list[int]:
    """A bit for each value that occurs several times; none for other values and null."""
    several = keys.where(keys.duplicated(keep=False))
    return [0 if number < 0 else 1 << int(number) for number in pd.factorize(several)[0]]


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and start in the bin of each piece; ``lengths`` must fall, and the bitmaps hold one bit at most."""
    room: list[tuple[int, int]] = []  # (left, bin), in order
    held: list[tuple[int, int]] = []
    bins, starts = [], []
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        for at in range(bisect_left(room, (length, -1)), len(room)):
            left, found = room[at]
            if not (held[found][0] & source or held[found][1] & cluster):
                del room[at]
                break
        else:
            left, found = capacity, len(held)
            held.append((0, 0))
        held[found] = held[found][0] | source, held[found][1] | cluster
        bins.append(found)
        starts.append(capacity - left)
        if left > length or not length:
            insort(room, (left - length, found))
    return bins, starts


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, length: str | None = None, cluster: str | None = None) -> DataFrame:
    """Where each piece of each row of ``docs`` (doc_id, text, source) goes.

    Texts longer than ``capacity`` are cut into pieces; ``start`` is the piece's
    first character in the text, ``bin_start`` that in the bin. Null and empty
    texts are pieces without length. Rows without source conflict by duplicates
    only; duplicates are texts that differ in case and white space at most.
    Repeated rows are packed as often as they occur.

    ``length`` names a column with each text's length in another unit, such as
    tokens; ``capacity`` and all places are in that unit then, and null counts as
    0. ``cluster`` names a column whose equal values mark duplicates, such as the
    components of near-duplicates; null marks none.
    """
    text = F.coalesce("text", F.lit(""))
    same_text = F.when(F.length(text) > 0, F.xxhash64(F.translate(F.lower(text), " \t\r\n", "")))
    rows = docs.select(
        F.col("doc_id").cast("string"), "source", (F.coalesce(length, F.lit(0)) if length else F.length(text)).cast("long").alias("n"),
        (F.col(cluster) if cluster else same_text).cast("string").alias("cluster"), F.xxhash64(text).alias("text_hash"))
    # Equal rows are numbered, so that many of them don't meet in one shard.
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copies")
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))
    last = F.greatest(F.ceil(F.col("n") / capacity) - 1, F.lit(0)).cast("int")
    pieces = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), last))).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "text_hash", "piece", "copy"), F.lit(shards)))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        start = rows["piece"] * capacity
        rows = rows.assign(start=start, n_chars=(rows["n"] - start).clip(upper=capacity))
        rows = rows.sort_values(["n_chars", "text_hash", "doc_id", "piece"], ascending=[False, True, True, True])
        bins, starts = best_fit(rows["n_chars"].tolist(), _bitmaps(rows["source"]), _bitmaps(rows["cluster"]), capacity)
        rows = rows.assign(bin_id=[(int(shard) << 32) + b for shard, b in zip(rows["shard"], bins, strict=True)], bin_start=starts)
        return rows[["doc_id", "piece", "start", "n_chars", "bin_id", "bin_start", "text_hash"]]

    placed = pieces.groupBy("shard").applyInPandas(pack, PLACED.replace("doc_id long", "doc_id string"))
    return placed.withColumn("doc_id", F.col("doc_id").cast("long"))


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The sequences themselves: bin_id, text and the doc_ids of the pieces, in order."""
    placed = pack_documents(docs, capacity).withColumnRenamed("doc_id", "id")
    # Repeated rows have a place each, so their text is needed once.
    docs = docs.select("doc_id", "text").distinct()
    same = docs["doc_id"].eqNullSafe(placed["id"]) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == placed["text_hash"])
    piece = F.substring(F.coalesce(docs["text"], F.lit("")), placed["start"].cast("int") + 1, placed["n_chars"].cast("int"))
    found = docs.join(placed, same).select("bin_id", F.struct("bin_start", "n_chars", "id", piece.alias("text")).alias("piece"))
    inside = F.array_sort(F.collect_list("piece"))
    return found.groupBy("bin_id").agg(inside.alias("pieces")).select(
        "bin_id", F.array_join("pieces.text", "").alias("text"), F.col("pieces.id").alias("doc_ids"))


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the whole ``documents`` table in sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
