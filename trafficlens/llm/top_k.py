"""Exact top-k search by inner product, by branch and bound over columns.

Candidates lie in columns, one array for each dimension. Scores grow block of
dimensions by block; what the dimensions still to come can add is at most the
product of the two vectors' lengths in them. Candidates that can't reach the
best k any more are dropped, so later blocks touch few of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.vectors import is_usable, matrix

K = 20
#: Components are scaled by this and rounded down, which makes scores exact integers.
SCALE = 64
#: Dimensions in a block of columns.
BLOCK = 16
#: Queries and candidates that meet in one task.
QUERIES_PER_TASK, CANDIDATES_PER_TASK = 2000, 20_000


def best_candidates(
    queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k highest scores: (row of the query, row of the candidate, score).

    Candidates with the query's id are left out; ties go to the smaller id.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    order = np.argsort(ids, kind="stable")
    columns, ids = np.ascontiguousarray(candidates[order].T), ids[order]
    if largest >= 2**53:  # doubles would round
        queries, columns = queries.astype(np.int64), columns.astype(np.int64)
    cuts = range(0, len(columns), BLOCK)
    rest = lambda x, axis: [np.sqrt(np.square(x[c + BLOCK :].astype(np.float64)).sum(axis)) * (1 + 1e-9) for c in cuts]
    rests, query_rests = rest(columns, 0), rest(queries.T, 0)
    first = queries[:, :BLOCK] @ columns[:BLOCK]
    out = []
    for row, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[row])
        score = first[row, alive]
        if len(alive) > k:  # scores of promising candidates set the bar
            hope = alive[np.argpartition(-score, k)[: 4 * k]]
            bar = np.sort(query @ columns[:, hope])[::-1][min(k, len(hope)) - 1]
            for i, cut in enumerate(cuts):
                if i:
                    score = score + query[cut : cut + BLOCK] @ columns[cut : cut + BLOCK, alive]
                can = score + query_rests[i][row] * rests[i][alive] >= bar
                alive, score = alive[can], score[can]
        else:
            score = query @ columns[:, alive]
        best = np.argsort(-score, kind="stable")[:k]
        out.append((np.full(len(best), row), order[alive[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def search(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best candidates; both tables: (vec_id, embedding).

    The score is the inner product of the scaled, rounded-down vectors. All
    vectors must have the same length. Vectors that are null, empty or hold
    null or non-finite components take no part, nor do rows without vec_id. A
    query isn't its own candidate. Repeated rows count once.
    """
    tables = []
    for table, limit in ((queries, QUERIES_PER_TASK), (candidates, CANDIDATES_PER_TASK)):
        usable = table.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & is_usable("embedding")).distinct()
        tables.append((usable, max(1, -(-usable.count() // limit))))
    (asked, n_asked), (known, n_known) = tables
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = asked.select("*", F.lit(True).alias("asks"), block(n_asked).alias("i"), every(n_known).alias("j")).union(
        known.select("*", F.lit(False), every(n_asked), block(n_known)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [rows[rows["asks"]], rows[~rows["asks"]]]
        if parts[0].empty or parts[1].empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        (q, q_ids), (c, c_ids) = ((np.floor(SCALE * matrix(p["embedding"])), p["vec_id"].to_numpy()) for p in parts)
        row, found, score = best_candidates(q, q_ids, c, c_ids, k)
        return pd.DataFrame({"query_id": q_ids[row], "vec_id": c_ids[found], "score": score.astype(np.int64)})

    found = met.groupBy("i", "j").applyInPandas(compare, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The best 20 of all ``embeddings`` for each vector whose vec_id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(vectors.filter("vec_id % 20 = 0"), vectors)
