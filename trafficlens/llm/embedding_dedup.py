"""Near-duplicate vectors by product quantisation.

Coarse centroids cut the vectors into inverted lists. A list holds, for each of
its vectors, a short code of the residual in each subspace, and how far the code
is off. A vector probes each list that a near one can lie in. There its
distances to all members are sums of a few table entries; members whose
distance, less their code's error, is small enough are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.components import connected_components, spanning_links
from trafficlens.llm.vectors import is_usable, matrix
from trafficlens.session import shared_work_dir

MIN_COSINE = 0.9
#: Bound of the sample that centroids and codes are fitted on.
SAMPLE_VECTORS = 8192
MOST_LISTS = 512
SUBSPACE, CODES = 8, 256
#: A near vector differs in no particular direction. Probed lists are those it can lie in if the part of the
#: difference towards their centroid is up to this many standard deviations.
DEVIATIONS = 3.0
#: Members of a list, and vectors that probe it, that meet in one task.
PER_TASK = 4000


def _centroids(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """k-means from rows at even distances."""
    found = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        own = (np.square(found).sum(1) - 2 * rows @ found.T).argmin(1)
        counts = np.bincount(own, minlength=len(found))
        sums = np.zeros_like(found)
        np.add.at(sums, own, rows)
        found = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], found)
    return found


@dataclass
class Quantizer:
    """Centroids of the inverted lists, and the codes of the residuals' subspaces."""

    lists: np.ndarray
    codes: list[np.ndarray]

    @classmethod
    def fit(cls, unit: np.ndarray, n_lists: int) -> Quantizer:
        lists = _centroids(unit, n_lists)
        own = (np.square(lists).sum(1) - 2 * unit @ lists.T).argmin(1)
        left = unit - lists[own]
        return cls(lists, [_centroids(left[:, i : i + SUBSPACE], CODES) for i in range(0, unit.shape[1], SUBSPACE)])

    def encode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and the codes' error of each vector."""
        own = (np.square(self.lists).sum(1) - 2 * unit @ self.lists.T).argmin(1)
        left = unit - self.lists[own]
        parts = [left[:, i * SUBSPACE : (i + 1) * SUBSPACE] for i in range(len(self.codes))]
        codes = np.stack([(np.square(c).sum(1) - 2 * p @ c.T).argmin(1) for c, p in zip(self.codes, parts, strict=True)], 1)
        error = sum(np.square(p - c[codes[:, i]]).sum(1) for i, (c, p) in enumerate(zip(self.codes, parts, strict=True)))
        return own, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, unit: np.ndarray, own: np.ndarray, radius: float) -> np.ndarray:
        """For each vector and list, whether a vector within ``radius`` can lie in the list."""
        off = np.square(self.lists).sum(1) - 2 * unit @ self.lists.T
        between = np.linalg.norm(self.lists[own][:, None] - self.lists, axis=2)
        towards = (off - off[np.arange(len(unit)), own][:, None]) / (2 * np.maximum(between, 1e-12))
        return towards <= radius * min(1.0, DEVIATIONS / np.sqrt(unit.shape[1]))

    def distances(self, unit: np.ndarray, which: int, codes: np.ndarray) -> np.ndarray:
        """From each vector to each coded member of a list."""
        left = unit - self.lists[which]
        total = np.zeros((len(unit), len(codes)), np.float32)
        for i, c in enumerate(self.codes):
            part = left[:, i * SUBSPACE : (i + 1) * SUBSPACE]
            table = np.square(part).sum(1)[:, None] + np.square(c).sum(1) - 2 * part @ c.T
            total += np.take(table.astype(np.float32), codes[:, i], axis=1)
        return np.sqrt(np.maximum(total, 0))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = matrix(vectors)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def fit_quantizer(vectors: DataFrame, n: int) -> Quantizer:
    """Fit on the ``SAMPLE_VECTORS`` of ``n`` vectors that have the smallest hashes of their ids."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    return Quantizer.fit(_unit(sample["embedding"]), int(np.clip(np.sqrt(n) / 3, 1, MOST_LISTS)))


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> tuple[DataFrame, DataFrame]:
    """Links of ``vectors`` (vec_id, embedding): (vec_id, n_links), and links (a, b) that connect the same."""
    n = vectors.count()
    if not n:
        schema = "a long, b long"
        return vectors.sparkSession.createDataFrame([], "vec_id long, n_links long"), vectors.sparkSession.createDataFrame([], schema)
    model = vectors.sparkSession.sparkContext.broadcast(fit_quantizer(vectors, n))
    radius = float(np.sqrt(2 - 2 * min_cosine))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = batch.iloc[start : start + 1000]
                unit = _unit(rows["embedding"])
                own, codes, error = model.value.encode(unit)
                probes = model.value.probes(unit, own, radius)
                yield rows.assign(
                    own=own, codes=[c.tobytes() for c in codes], error=error, probes=[np.flatnonzero(p).astype(np.int32) for p in probes])

    kind = dict(vectors.dtypes)["embedding"]
    schema = f"vec_id long, embedding {kind}, own int, codes binary, error double, probes array<int>"
    encoded = vectors.mapInPandas(encode, schema).checkpoint()
    # A row for each list: how many blocks its members and its visitors fill.
    blocks = lambda name: F.ceil(F.count("*") / PER_TASK).cast("int").alias(name)
    sizes = encoded.groupBy(F.col("own").alias("list")).agg(blocks("members")).join(
        encoded.select(F.explode("probes").alias("list")).groupBy("list").agg(blocks("visitors")), "list")
    sizes = F.broadcast(sizes)
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["vec_id", "embedding", "own", "codes", "error", "probes"]
    members = encoded.withColumn("list", F.col("own")).join(sizes, "list").select(
        "list", block("members").alias("i"), every("visitors").alias("j"), F.lit(False).alias("visits"), *columns)
    visitors = encoded.withColumn("list", F.explode("probes")).join(sizes, "list").select(
        "list", every("members"), block("visitors"), F.lit(True), *columns)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        here, visits = rows[~rows["visits"]], rows[rows["visits"]]
        none = pd.DataFrame({"a": [], "b": [], "n": []})
        if here.empty or visits.empty:
            return none
        unit, other = _unit(here["embedding"]), _unit(visits["embedding"])
        ids, other_ids, homes = here["vec_id"].to_numpy(), visits["vec_id"].to_numpy(), visits["own"].to_numpy()
        codes = np.frombuffer(b"".join(here["codes"]), np.uint8).reshape(len(here), -1)
        reach = (radius + here["error"].to_numpy() + 1e-4).astype(np.float32)
        returns = np.zeros((len(here), len(model.value.lists)), bool)  # whether a member probes a list itself
        returns[np.repeat(np.arange(len(here)), here["probes"].map(len)), np.concatenate(here["probes"].tolist())] = True
        linked = np.zeros((len(visits), len(here)), bool)
        for start in range(0, len(visits), 256):
            part = slice(start, start + 256)
            near = model.value.distances(other[part], int(rows["list"].iloc[0]), codes) <= reach
            a, b = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            exact = other[part][a] @ unit[b].T >= min_cosine
            linked[np.ix_(a + start, b)] = exact & near[np.ix_(a, b)] & (other_ids[part][a][:, None] != ids[b])
        a, b = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        if not len(a):
            return none
        linked = linked[np.ix_(a, b)]
        # Each link counts for its visitor; for the member only where that doesn't find it on a visit of its own.
        missed = linked & ~returns[b][:, homes[a]].T
        both = np.concatenate((other_ids[a], ids[b]))
        counts = np.concatenate((linked.sum(1), missed.sum(0)))

        def neighbours(i: int, rest: np.ndarray) -> np.ndarray:
            found = np.zeros(len(both), bool)
            if i < len(a):
                found[len(a) :] = linked[i]
            else:
                found[: len(a)] = linked[:, i - len(a)]
            return found[rest]

        pairs = both[np.array(spanning_links(len(both), neighbours), np.int64).reshape(-1, 2)]
        return pd.concat((
            pd.DataFrame({"a": both, "b": both, "n": counts}), pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1], "n": 0})))

    found = members.union(visitors).groupBy("list", "i", "j").applyInPandas(compare, "a long, b long, n long").checkpoint()
    return found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links")), found.select("a", "b").filter("a != b")


def deduplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links and component of each row of ``vectors`` (vec_id, embedding), and whether it is the one to keep.

    Vectors with a cosine of at least ``min_cosine`` link. Vectors that are null
    or zero or hold null or non-finite components link with nothing, nor do
    rows without vec_id. Rows of one vec_id count as one vector; each is
    returned. All vectors must have the same length.
    """
    shared_work_dir(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding")
    usable = F.col("vec_id").isNotNull() & is_usable("embedding") & F.exists("embedding", lambda x: x != 0)
    counts, links = near_vectors(vectors.filter(usable).dropDuplicates(["vec_id"]), min_cosine)
    components = connected_components(links).toDF("vec_id", "component_id")
    found = vectors.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def deduplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates in the whole ``embeddings`` table."""
    return deduplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
