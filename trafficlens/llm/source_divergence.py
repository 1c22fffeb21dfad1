"""How far the sources of a language differ in their words.

1. Each task reads its documents once and counts terms by language and source in
   memory. When that is full, the counts are sent off as a run, sorted by term.
2. Spark deals the runs to shards by a hash of the term and merges them in order,
   and each shard streams its terms to sum up their frequencies.
3. The distance of two sources starts from the value it had if no term occurred in
   either. Terms that occur in one of them correct it by their number for each
   frequency; terms that occur in both are streamed once more and correct each
   pair of their sources.

Probabilities are whole billionths, so all sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.words import whole_groups
from trafficlens.session import shared_work_dir

#: Terms are kept that so many documents of the language hold.
LEAST_DOCUMENTS = 30
#: Added to each count, so that no probability is 0.
SMOOTHING = 5
#: Terms reported for each source.
REPORTED_TERMS = 50
#: Counts that a task holds before it sends them off.
BLOCK_COUNTS = 400_000
#: Rows that are merged at once, at least.
MERGED_ROWS = 50_000

# Letters are A to Z, in lower case, and all bytes of other scripts' characters; the rest parts terms.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

_RUN = "lang string, source string, term string, n long, documents long"
_FREQUENCY = "lang string, source string, term string, n long, total long, counted long"


def terms(text: str) -> list[bytes]:
    """The terms of a text, in UTF-8."""
    return text.encode().translate(_LETTERS).split()


def count_blocks(docs: DataFrame) -> DataFrame:
    """Runs of counts, sorted by term: occurrences (``n``) and documents, by language and source.

    Each (language, source) also has a row with an empty term.
    """

    def run(occurrences: dict, documents: dict) -> pd.DataFrame:
        rows = [(lang, source, term.decode(), n, documents[lang, source][term])
                for (lang, source), counts in occurrences.items() for term, n in counts.items()]
        rows += [(lang, source, "", 0, 0) for lang, source in occurrences]
        return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "documents"]).sort_values("term")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        occurrences, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                found, counts = terms(text), occurrences[lang, source]
                held -= len(counts)
                counts.update(found)
                documents[lang, source].update(set(found))
                held += len(counts)
                if held > BLOCK_COUNTS:
                    yield run(occurrences, documents)
                    occurrences, documents, held = defaultdict(Counter), defaultdict(Counter), 0
        if occurrences:
            yield run(occurrences, documents)

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return filled.mapInPandas(count, _RUN)


def merge_runs(runs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Frequencies ``n`` of the kept terms by language and source, and each one's ``total`` in the language.

    ``counted`` is 1 in one row of each language and term. The rows with an
    empty term stay, so that sources without terms aren't lost.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "term", MERGED_ROWS):
            summed = rows.groupby(["term", "lang", "source"], as_index=False, sort=False)[["n", "documents"]].sum()
            of_term = summed.groupby(["term", "lang"], sort=False)
            summed["total"] = of_term["n"].transform("sum")
            named = summed["term"] != ""
            summed["counted"] = ((of_term.cumcount() == 0) & named).astype(np.int64)
            kept = summed[~named | (of_term["documents"].transform("sum") >= least_documents)]
            yield kept[["lang", "source", "term", "n", "total", "counted"]]

    return runs.repartition("term").sortWithinPartitions("term").mapInPandas(merge, _FREQUENCY)


def _billionths(count: str, words: str, kept: str) -> Column:
    """Smoothed probability of a term, in billionths; null without terms."""
    return F.expr(
        f"1 + (CAST({count} + {SMOOTHING} AS DECIMAL(25, 0)) * 1000000000) div "
        f"nullif(CAST({words} AS DECIMAL(25, 0)) + {SMOOTHING} * {kept}, 0)")


def _sources(frequencies: DataFrame) -> DataFrame:
    """Of each (lang, source): its number of words, the language's words and kept terms, and ``absent``, a missing term's value."""
    by_lang = Window.partitionBy("lang")
    summed = frequencies.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.sum("counted").alias("counted"))
    whole = summed.select("lang", "source", "words", F.sum("words").over(by_lang).alias("lang_words"), F.sum("counted").over(by_lang).alias("kept"))
    return whole.withColumn("absent", _billionths("0", "words", "kept"))


def _joint_corrections(present: DataFrame) -> DataFrame:
    """What terms that two sources hold add to the sources' distance: (lang, a, b, value), a before b, summed by shard."""

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "term", MERGED_ROWS):
            rows = rows.sort_values(["term", "lang", "source"], ignore_index=True)
            group = rows.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
            names = rows[["lang", "source"]].iloc[np.unique(group, return_index=True)[1]]
            term = rows.groupby(["term", "lang"], sort=False).ngroup().to_numpy()
            p, absent = rows["p"].to_numpy(), rows["absent"].to_numpy()
            sums: dict[int, int] = defaultdict(int)
            for apart in range(1, len(rows)):
                a = np.flatnonzero(term[apart:] == term[:-apart])
                if not len(a):
                    break
                b = a + apart
                value = abs(p[a] - p[b]) - abs(p[a] - absent[b]) - abs(absent[a] - p[b]) + abs(absent[a] - absent[b])
                pairs, place = np.unique(group[a] * len(names) + group[b], return_inverse=True)
                added = np.zeros(len(pairs), np.int64)
                np.add.at(added, place, value)
                for pair, one in zip(pairs.tolist(), added.tolist(), strict=True):
                    sums[pair] += one
            pairs = np.array([*sums], np.int64)
            a, b = names.iloc[pairs // len(names)], names.iloc[pairs % len(names)]
            yield pd.DataFrame({"lang": a["lang"].to_numpy(), "a": a["source"].to_numpy(), "b": b["source"].to_numpy(), "value": [*sums.values()]})

    rows = present.select("lang", "source", "term", "p", "absent").repartition("term").sortWithinPartitions("term")
    return rows.mapInPandas(correct, "lang string, a string, b string, value long")


def source_distances(present: DataFrame, sources: DataFrame) -> DataFrame:
    """Distance of each source to each other one of its language: (lang, source, item, value).

    ``present`` has the value ``p`` of each kept term in each source that holds it.
    """
    one = sources.select("lang", F.col("source").alias("a"), F.col("absent").alias("absent_a"), "kept")
    other = sources.select("lang", F.col("source").alias("b"), F.col("absent").alias("absent_b"))
    pairs = one.join(other, "lang").where("a != b")
    base = F.col("kept") * F.abs(F.col("absent_a") - F.col("absent_b"))
    bases = pairs.select("lang", "a", "b", F.coalesce(base, F.lit(0)).alias("value"))

    # Terms of a against their absence in b: equal frequencies are corrected at once.
    levels = present.groupBy("lang", F.col("source").alias("a"), "p").agg(F.count("*").alias("terms"))
    apart = F.abs(F.col("p") - F.col("absent_b")) - F.abs(F.col("absent_a") - F.col("absent_b"))
    single = pairs.join(levels, ["lang", "a"]).groupBy("lang", "a", "b").agg(F.sum(F.col("terms") * apart).alias("value"))
    joint = _joint_corrections(present)
    turned = lambda df: df.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    parts = bases.union(single).union(turned(single)).union(joint).union(turned(joint))
    return parts.groupBy("lang", F.col("a").alias("source"), F.col("b").alias("item")).agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, reported: int = REPORTED_TERMS) -> DataFrame:
    """What sets each source of ``docs`` (text, lang, source) apart from the others of its language.

    Rows of part ``pair`` hold the source's distance to each other one: the sum
    over all kept terms of the difference of their probabilities, in billionths.
    Those of part ``term`` hold the terms that are more frequent in the source
    than in its language, with the difference, up to rank ``reported``.

    Null text, lang and source count as empty ones. A language without kept
    terms has distances of 0. Repeated rows count as often as they occur. An
    empty table gives no rows.
    """
    shared_work_dir(docs.sparkSession)
    frequencies = merge_runs(count_blocks(docs), least_documents).checkpoint()
    sources = _sources(frequencies).checkpoint()
    present = frequencies.where("term != ''").join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "absent", _billionths("n", "words", "kept").alias("p"), _billionths("total", "lang_words", "kept").alias("q"))
    distances = source_distances(present, sources)
    more = present.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(distances, "pair").union(ranked(more, "term").where(F.col("rank") <= reported))


def audit_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Differences of the sources in the whole ``documents`` table."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet"))
