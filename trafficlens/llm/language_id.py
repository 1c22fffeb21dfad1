"""Language identification by the nearest of several centroids per language.

A text is the bag of its letter pairs and triples (word edges included),
hashed to a fixed number of features, weighted by TF-IDF and normalised.
Spherical k-means gives each language several centroids, so that one language
may hold different kinds of text. The cosine to the nearest centroid decides,
and texts far from all of them are marked as rejected. How far is learned too:
short texts are less like their language's centroids than long ones, so the
bound follows the number of n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURE_BITS = 14
#: Bound of the labelled sample that the centroids are fitted on.
SAMPLE_ROWS_PER_LANGUAGE = 400
CENTROIDS_PER_LANGUAGE = 4
#: Numbers of n-grams that are drawn from the sample's texts to see how like their language shorter texts are.
DRAWN_NGRAMS = (8, 32, 128, 512, 2048)
#: A text is rejected below this share of the cosine that all but ``LOW_QUANTILE`` of the sample reach at its length.
REJECT_SHARE = 0.4
LOW_QUANTILE = 0.01
UNDETERMINED = "und"

PREDICTION_SCHEMA = "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean"


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and counts of a whole text's letter n-grams; none without a letter."""
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not text:
        return none
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return none
    chars = np.where(letter, points, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one space after each word
    chars = np.concatenate(([32], chars[keep], [32])).astype(np.uint64)
    pairs = chars[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    triples = pairs[:-1] * np.uint64(0x165667B19E3779F9) + chars[2:] * np.uint64(0x27D4EB2F165667C5)
    shift = np.uint64(64 - FEATURE_BITS)
    counts = np.bincount((np.concatenate((pairs, triples)) >> shift).astype(np.int64), minlength=1 << FEATURE_BITS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Languages of the centroids (one per row), the centroids and the features' IDF.

    ``low_cosines`` are those that few texts of the learned languages stay
    below, by number of n-grams (those of ``DRAWN_NGRAMS`` that the sample has).
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    low_cosines: tuple[float, ...] = ()

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[found]
        return weights / max(np.linalg.norm(weights), 1e-12)

    def least_cosine(self, ngrams: int, share: float) -> float:
        """The cosine below which a text of so many n-grams is rejected."""
        if not self.low_cosines:
            return 0.0
        return share * float(np.interp(np.log(ngrams), np.log(DRAWN_NGRAMS[: len(self.low_cosines)]), self.low_cosines))

    def predict(self, text: str | None, reject_share: float = REJECT_SHARE) -> tuple[str, float, bool]:
        """The nearest centroid's language, the cosine and whether the text is rejected; ``und``, 0 and true without a letter."""
        found, counts = ngram_counts(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = self.centroids[:, found] @ self.vector(found, counts)
        best = int(cosines.argmax())
        cosine = float(min(1.0, max(0.0, cosines[best])))
        return self.languages[best], cosine, cosine <= 0 or cosine < self.least_cosine(int(counts.sum()), reject_share)

    def learn_low_cosines(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Set ``low_cosines`` from n-grams drawn at random (always the same ones) from each of the sample's texts."""
        draw = np.random.default_rng(0)
        low = []
        for size in DRAWN_NGRAMS:
            cosines = []
            for found, counts in texts:
                if counts.sum() >= size:
                    drawn = draw.multivariate_hypergeometric(counts, size)
                    kept = drawn > 0
                    cosines.append((self.centroids[:, found[kept]] @ self.vector(found[kept], drawn[kept])).max())
            if not cosines:
                break
            low.append(float(np.quantile(cosines, LOW_QUANTILE)))
        self.low_cosines = tuple(low)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from farthest-first starts; fewer centroids for fewer vectors."""
    starts = [0]
    nearest = vectors @ vectors[0]
    while len(starts) < min(k, len(vectors)):
        starts.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[starts[-1]])
    centroids = vectors[starts]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[own == c].sum(0) for c in range(len(centroids))])
        length = np.linalg.norm(sums, axis=1)
        centroids = sums[length > 0] / length[length > 0, None]
    return centroids


def fit_languages(
    labelled: DataFrame,
    rows_per_language: int = SAMPLE_ROWS_PER_LANGUAGE,
    centroids: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on at most ``rows_per_language`` rows of each language of ``labelled`` (doc_id, text, lang).

    The rows are those with the smallest hashes of their doc_id. Their whole
    texts are counted on the executors; the driver gets the sparse counts. Rows
    without text, lang or doc_id are left out; without any row the model knows
    no language.
    """
    known = labelled.select("doc_id", "text", "lang").dropna()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        known.select("lang", "doc_id").withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= rows_per_language).select("doc_id", "lang").distinct()
    )
    sample = known.join(F.broadcast(chosen), ["doc_id", "lang"]).dropDuplicates(["doc_id", "lang"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [ngram_counts(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "lang": batch["lang"],
                "found": [p[0].astype(np.int32) for p in pairs],
                "counts": [p[1].astype(np.int32) for p in pairs],
            })

    rows = sample.mapInPandas(count, "doc_id long, lang string, found array<int>, counts array<int>").collect()
    rows = sorted((r for r in rows if r["found"]), key=lambda r: (r["lang"], r["doc_id"]))
    size = 1 << FEATURE_BITS
    seen = np.zeros(size)
    for row in rows:
        seen[row["found"]] += 1
    model = LanguageModel([], np.zeros((0, size), np.float32), np.log((1 + len(rows)) / (1 + seen)) + 1)
    for language in dict.fromkeys(r["lang"] for r in rows):
        own = [r for r in rows if r["lang"] == language]
        vectors = np.zeros((len(own), size), np.float32)
        for i, row in enumerate(own):
            vectors[i, row["found"]] = model.vector(np.array(row["found"]), np.array(row["counts"]))
        found = _cluster(vectors, centroids)
        model.languages += [language] * len(found)
        model.centroids = np.vstack((model.centroids, found))
    model.learn_low_cosines([(np.array(r["found"]), np.array(r["counts"])) for r in rows])
    return model


def is_held_out():
    """Rows that are kept from fitting: a quarter of all doc_ids, by checksum; false for null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel, reject_share: float = REJECT_SHARE) -> DataFrame:
    """Predicted language, score and rejection per row of ``docs`` (doc_id, text).

    Null texts and texts without a letter give ``und``, score 0, rejected. Ties
    go to the language that sorts first. Repeated rows give a row each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(text, reject_share) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"),
                "held_out": batch["held_out"],
                "lang_pred": [f[0] for f in found],
                "score": [f[1] for f in found],
                "rejected": [f[2] for f in found],
            })

    return docs.select("doc_id", is_held_out().alias("held_out"), "text").mapInPandas(predict, PREDICTION_SCHEMA)


def keep_known_languages(docs: DataFrame, model: LanguageModel, reject_share: float = REJECT_SHARE) -> DataFrame:
    """``docs`` without the rows whose text is rejected; nothing else changes."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        return pd.Series([not shared.value.predict(text, reject_share)[2] for text in texts], dtype=bool)

    return docs.filter(known("text"))


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from the rows that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return identify_languages(docs, fit_languages(docs.filter(~is_held_out())))
